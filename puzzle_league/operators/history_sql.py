"""Reference SQL (DuckDB) of the merged chat history and the queries that read it."""

from __future__ import annotations

from puzzle_league.functions.sql_text import RESULT_RE, WS, score_of, strip
from puzzle_league.operators.extract_sql import EXPORT_RESULTS_CTES, LIVE_PLAYER
from puzzle_league.operators.live_sql import LIVE_TABLE_CTES
from puzzle_league.operators.standings_sql import standings_ctes

HEAD_RE = rf"^\x{{FEFF}}?([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}}|[0-9]{{2}}), ([0-9]{{1,2}}):([0-9]{{2}})(?:[{WS}]([AP]M))? - "
LIVE_TIME_RE = r"^\[([0-9]{1,2}):([0-9]{2}), ([0-9]{2})/([0-9]{2})/([0-9]{4})\]"


def _minute(year: str, month: str, day: str, hour: str, minute: str) -> str:
    return (f"TRY_CAST({year} || '-' || lpad({month}, 2, '0') || '-' || lpad({day}, 2, '0') || ' ' || "
            f"lpad(CAST({hour} AS VARCHAR), 2, '0') || ':' || {minute} || ':00' AS TIMESTAMP)")


# CTE `history`: every message of a league once; `history_lines` holds the lines of each.
HISTORY_CTES = f"""
chat AS (
  SELECT c.*, f.date_order, regexp_matches(line, '{HEAD_RE}') AS dated,
    regexp_extract(line, '{HEAD_RE}', ['a', 'b', 'y', 'h', 'm', 'half']) AS p
  FROM chat_lines c JOIN export_files f ON f.source = c.source
),
timed AS (
  SELECT *, CASE WHEN p.half = '' THEN TRY_CAST(p.h AS INT) WHEN TRY_CAST(p.h AS INT) BETWEEN 1 AND 12
      THEN TRY_CAST(p.h AS INT) % 12 + CASE p.half WHEN 'PM' THEN 12 ELSE 0 END END AS hour
  FROM chat
),
posted_lines AS (
  SELECT *, CASE WHEN dated THEN {_minute("CASE WHEN length(p.y) = 2 THEN '20' || p.y ELSE p.y END",
      "CASE date_order WHEN 'MDY' THEN p.a WHEN 'DMY' THEN p.b END", "CASE date_order WHEN 'MDY' THEN p.b WHEN 'DMY' THEN p.a END",
      "hour", "p.m")} END AS posted_at, regexp_replace(line, '{HEAD_RE}', '') AS rest
  FROM timed
),
owned AS (
  SELECT *, max(CASE WHEN posted_at IS NOT NULL THEN line_no END) OVER (
    PARTITION BY source ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS head_no
  FROM posted_lines
),
message_lines AS (
  SELECT league_id, source, head_no, line_no, CASE WHEN posted_at IS NULL THEN line
      WHEN strpos(rest, ':') > 0 THEN regexp_replace(substr(rest, strpos(rest, ':') + 1), '^ ', '') ELSE rest END AS line
  FROM owned WHERE head_no IS NOT NULL
),
whole AS (
  SELECT m.league_id, m.source, m.head_no AS line_no, h.posted_at,
    CASE WHEN strpos(h.rest, ':') > 0 THEN {strip("split_part(h.rest, ':', 1)")} END AS sender,
    string_agg(m.line, chr(10) ORDER BY m.line_no) AS text
  FROM message_lines m JOIN owned h ON h.source = m.source AND h.line_no = m.head_no GROUP BY ALL
),
held AS (SELECT *, count(*) OVER (PARTITION BY league_id, posted_at, sender, text, source) AS n FROM whole),
history AS (
  SELECT league_id, source, line_no, posted_at, sender, text FROM held
  QUALIFY source = first_value(source) OVER (PARTITION BY league_id, posted_at, sender, text ORDER BY n DESC, source)
)"""

MERGE_CHAT_EXPORTS_SQL = f"WITH {HISTORY_CTES}\nSELECT * FROM history"

DOTTED_RE = RESULT_RE.replace(r"[\p{Nd},", r"[\p{Nd},.")

# CTE `recovered_results`: every possible result of the history.
RECOVERED_CTES = f"""{HISTORY_CTES},{EXPORT_RESULTS_CTES},
history_results AS (
  SELECT h.league_id, h.source, l.line_no, h.posted_at, h.sender AS player,
    TRY_CAST(regexp_replace(regexp_extract(l.line, '{DOTTED_RE}', 1), '[^0-9]', '', 'g') AS BIGINT) AS puzzle,
    {score_of(f"regexp_extract(l.line, '{DOTTED_RE}', 2)")} AS score
  FROM history h JOIN message_lines l ON l.source = h.source AND l.head_no = h.line_no
  WHERE h.sender IS NOT NULL AND regexp_matches(l.line, '{DOTTED_RE}')
),
recovered_results AS (
  SELECT *, NOT EXISTS (SELECT 1 FROM export_results e
    WHERE e.source = r.source AND e.line_no = r.line_no AND e.player IS NOT NULL) AS recovered
  FROM history_results r
  WHERE puzzle IS NOT NULL AND puzzle - (CAST(posted_at AS DATE) - DATE '2021-06-19') <= 1
)"""

RECOVER_RESULTS_SQL = f"WITH {RECOVERED_CTES}\nSELECT * FROM recovered_results"

# CTE `matched_names`.
MATCHED_CTES = f"""
live_posts AS (
  SELECT DISTINCT league_id, {_minute("t.y", "t.mo", "t.d", "t.h", "t.m")} AS posted_at, {strip("text")} AS text, player AS live_name
  FROM (SELECT *, {LIVE_PLAYER} AS player, regexp_extract(header, '{LIVE_TIME_RE}', ['h', 'm', 'd', 'mo', 'y']) AS t
        FROM messages WHERE regexp_matches(text, '{RESULT_RE}') AND regexp_matches(header, '{LIVE_TIME_RE}'))
  WHERE player <> 'Unknown'
),
export_posts AS (
  SELECT DISTINCT league_id, posted_at, {strip("text")} AS text, sender AS export_name
  FROM history WHERE sender IS NOT NULL AND regexp_matches({strip("text")}, '{RESULT_RE}')
),
name_pairs AS (
  SELECT league_id, live_name, export_name, count(*) AS shared FROM live_posts JOIN export_posts USING (league_id, posted_at, text) GROUP BY ALL
),
matched_names AS (SELECT * FROM name_pairs QUALIFY shared = max(shared) OVER (PARTITION BY league_id, live_name))"""

MATCH_PLAYER_NAMES_SQL = f"WITH {HISTORY_CTES},{MATCHED_CTES}\nSELECT * FROM matched_names"

LAST_EXPORTED_CTES = """
last_exported AS (
  SELECT league_id, player, puzzle, score FROM recovered_results
  QUALIFY row_number() OVER (PARTITION BY league_id, player, puzzle ORDER BY posted_at DESC, source DESC, line_no DESC) = 1
)"""

DIFFICULTY_ADJUSTED_SCORES_SQL = f"""WITH {RECOVERED_CTES},{LAST_EXPORTED_CTES}
SELECT league_id, player, count(*) AS played, avg(score) AS mean_score, avg(difficulty) AS field_score
FROM last_exported JOIN (SELECT puzzle, avg(score) AS difficulty FROM last_exported GROUP BY puzzle) USING (puzzle)
GROUP BY league_id, player"""

COMBINED_STANDINGS_SQL = f"""WITH {RECOVERED_CTES},{MATCHED_CTES},{LAST_EXPORTED_CTES},{LIVE_TABLE_CTES},
live_usable AS (
  SELECT league_id, player, puzzle, {score_of("score")} AS score FROM live_table
  WHERE player <> 'Unknown' AND puzzle - (saved_on - DATE '2021-06-19') <= 1
),
live_named AS (
  SELECT l.league_id, l.puzzle, min(l.score) AS score, CASE
      WHEN EXISTS (SELECT 1 FROM recovered_results r WHERE r.league_id = l.league_id AND r.player = l.player) THEN l.player
      ELSE coalesce((SELECT min(export_name) FROM matched_names m WHERE m.league_id = l.league_id AND m.live_name = l.player
                     HAVING count(*) = 1), l.player) END AS player
  FROM live_usable l GROUP BY ALL
),
keys AS (
  SELECT league_id, player, puzzle FROM last_exported UNION SELECT league_id, player, puzzle FROM live_named
  UNION SELECT league_id, player, puzzle FROM scores
),
ends AS (SELECT league_id, min(puzzle) AS lo, max(puzzle) AS hi FROM keys GROUP BY league_id),
pairs AS (
  SELECT k.league_id, k.player, unnest(generate_series(e.lo, e.hi)) AS puzzle, e.hi
  FROM (SELECT DISTINCT league_id, player FROM keys) k JOIN ends e ON e.league_id = k.league_id
),
everything AS (
  SELECT p.league_id, p.player, p.puzzle, coalesce(x.score, l.score, s.score, CASE WHEN p.puzzle < p.hi THEN 7 END) AS score
  FROM pairs p LEFT JOIN last_exported x USING (league_id, player, puzzle)
  LEFT JOIN (SELECT league_id, player, puzzle, min(score) AS score FROM live_named GROUP BY ALL) l USING (league_id, player, puzzle)
  LEFT JOIN scores s USING (league_id, player, puzzle)
),{standings_ctes("everything")}
SELECT * FROM standings_new"""
