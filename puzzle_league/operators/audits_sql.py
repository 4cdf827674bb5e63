"""Reference SQL (DuckDB) of the export and live bot checks."""

from __future__ import annotations

from puzzle_league.functions.sql_text import HEADER_RE, as_puzzle, score_of, strip
from puzzle_league.operators.extract_sql import EXPORT_RESULTS_CTES
from puzzle_league.operators.live_sql import LIVE_TABLE_CTES
from puzzle_league.operators.merge_sql import MERGE_CTES

# CTE `headed`: the export results with the text of their nearest header.
HEADED_CTES = f"""{EXPORT_RESULTS_CTES},
headed AS (
  SELECT r.*, h.line AS header
  FROM export_results r
  JOIN nearest n ON n.source = r.source AND n.line_no = r.line_no
  LEFT JOIN marks h ON h.source = n.source AND h.line_no = n.header_no
)"""

LATE_RESULTS_SQL = f"""WITH {HEADED_CTES},
parts AS (
  SELECT h.*, f.date_order, split_part(split_part(header, ',', 1), '/', 1) AS a,
    split_part(split_part(header, ',', 1), '/', 2) AS b, split_part(split_part(header, ',', 1), '/', 3) AS y
  FROM headed h JOIN export_files f ON f.source = h.source
),
dated AS (
  SELECT *, CASE date_order
      WHEN 'MDY' THEN TRY_CAST('20' || y || '-' || lpad(a, 2, '0') || '-' || lpad(b, 2, '0') AS DATE)
      WHEN 'DMY' THEN TRY_CAST('20' || y || '-' || lpad(b, 2, '0') || '-' || lpad(a, 2, '0') AS DATE) END AS posted_on
  FROM parts
)
SELECT league_id, source, line_no, player, puzzle, score_raw, posted_on,
  (posted_on - DATE '2021-06-19') - puzzle AS days_late
FROM dated WHERE (posted_on - DATE '2021-06-19') - puzzle >= 1"""

PLAYER_NAME_COLLISIONS_SQL = f"""WITH {HEADED_CTES},
named AS (
  SELECT DISTINCT league_id, player, {strip("split_part(substr(header, strpos(header, '-') + 1), ':', 1)")} AS full_name, puzzle
  FROM headed WHERE player IS NOT NULL
)
SELECT league_id, player, full_name, CAST(count(*) AS BIGINT) AS puzzles,
  CAST(count(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM named o WHERE o.league_id = n.league_id AND o.player = n.player
      AND o.puzzle = n.puzzle AND o.full_name <> n.full_name)) AS BIGINT) AS colliding
FROM named n
WHERE (SELECT count(DISTINCT full_name) FROM named o WHERE o.league_id = n.league_id AND o.player = n.player) > 1
GROUP BY league_id, player, full_name"""

EXPORT_FILE_AUDIT_SQL = f"""WITH {EXPORT_RESULTS_CTES},
files AS (
  SELECT league_id, source, count(*) AS lines, count(*) FILTER (WHERE regexp_matches(line, '{HEADER_RE}')) AS headers
  FROM chat_lines GROUP BY ALL
),
found AS (SELECT source, count(*) AS n, count(*) FILTER (WHERE player IS NULL) AS nobody, min(puzzle) AS lo, max(puzzle) AS hi
          FROM export_results GROUP BY source),
rejected AS (SELECT source, count(*) AS n FROM export_matches WHERE {as_puzzle("run")} IS NULL GROUP BY source)
SELECT league_id, source, lines, headers, coalesce(r.n, 0) AS results, coalesce(r.nobody, 0) AS unattributed,
  coalesce(j.n, 0) AS rejects, r.lo AS first_puzzle, r.hi AS last_puzzle
FROM files LEFT JOIN found r USING (source) LEFT JOIN rejected j USING (source)"""

LIVE_EXPORT_AGREEMENT_SQL = f"""WITH {MERGE_CTES},{LIVE_TABLE_CTES},
live AS (SELECT league_id, player, puzzle, {score_of('score')} AS score FROM live_table)
SELECT league_id, player, puzzle, l.score AS live_score, m.score AS merged_score, l.score = m.score AS agree,
  l.league_id IS NULL AND EXISTS (
    SELECT 1 FROM posted p WHERE p.league_id = m.league_id AND p.player = m.player AND p.puzzle = m.puzzle) AS missed_by_bot
FROM live l FULL JOIN merged m USING (league_id, player, puzzle)"""
