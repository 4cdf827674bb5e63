"""Laws of the panel, the ranks and the merges, over small random leagues."""

# The posted results are generated at random for the tests.

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st_
from pyspark.sql import functions as F

from puzzle_league.operators import merge, panel
from puzzle_league.operators import standings as st
from puzzle_league.schemas import SCORES

from .conftest import bag

RESULTS = "league_id bigint, source string, line_no bigint, player string, puzzle bigint, score_raw string"

players = st_.sampled_from(["Ann", "Ben", "Cy", "Di", None])
posts = st_.lists(
    st_.tuples(st_.integers(1, 2), players, st_.integers(1700, 1712), st_.sampled_from(["1", "2", "3", "4", "5", "6", "X", "x"])),
    min_size=1,
    max_size=25,
)
laws = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _results(spark, rows):
    return spark.createDataFrame(
        [(league, f"exports/{league}/chat.txt", i + 1, p, n, s) for i, (league, p, n, s) in enumerate(rows)], RESULTS
    )


@laws
@given(posts)
def test_grid_has_players_times_span_cells_and_keeps_every_post(spark, rows):
    res = _results(spark, rows)
    dense = panel.clean_export_results(res)
    spans = {r.league_id: r.cells for r in panel.grid_spans(res).collect()}
    cells = {r[0]: r[1] for r in dense.groupBy("league_id").agg(F.countDistinct("player", "puzzle")).collect()}
    assert cells == spans
    assert dense.where(F.col("source").isNotNull()).count() == len(rows)
    top = {r[0]: r[1] for r in dense.groupBy("league_id").agg(F.max("puzzle")).collect()}
    for r in dense.where(F.col("score").isNull()).collect():
        assert r.puzzle == top[r.league_id]


@laws
@given(posts)
def test_ranks_sum_and_totals_carry(spark, rows):
    scores = merge.merge_missing_scores(
        spark.createDataFrame([], SCORES), panel.clean_export_results(_results(spark, rows))
    )
    ranked = st.rank_weeks(st.weekly_scores(scores))
    for total, n in ranked.groupBy("league_id", "week_start").agg(F.sum("rank"), F.count("*")).select("sum(rank)", "count(1)").collect():
        assert total == n * (n + 1) / 2
    last = {(r.league_id, r.player): r.AT_score for r in st.latest_per_player(st.running_standings(ranked)).collect()}
    totals = {(r.league_id, r.player): float(r.total_score) for r in st.total_scores(scores).collect()}
    assert last == totals


@laws
@given(posts, posts)
def test_merge_is_idempotent_and_keeps_stored_scores(spark, first, second):
    stored = merge.merge_missing_scores(spark.createDataFrame([], SCORES), panel.clean_export_results(_results(spark, first)))
    incoming = panel.clean_export_results(_results(spark, second))
    once = merge.merge_missing_scores(stored, incoming)
    assert bag(merge.merge_missing_scores(once, incoming).collect()) == bag(once.collect())
    kept = {(r.league_id, r.player, r.puzzle): r.score for r in stored.collect() if r.score is not None}
    for r in once.collect():
        if (r.league_id, r.player, r.puzzle) in kept:
            assert r.score == kept[(r.league_id, r.player, r.puzzle)]
    audit = merge.merge_audit(stored, incoming).collect()
    per_league = {r[0]: r[1] for r in incoming.groupBy("league_id").count().collect()}
    new_keys = incoming.select("league_id", "player", "puzzle").distinct().join(
        stored, ["league_id", "player", "puzzle"], "left_anti"
    )
    absent = {r[0]: r[1] for r in new_keys.groupBy("league_id").count().collect()}
    for league, inserted, updated, existing in audit:
        assert inserted + updated + existing == per_league[league]
        assert inserted == absent.get(league, 0)
