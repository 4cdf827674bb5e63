"""Weekly totals, tie-averaged ranks and running standings."""

# The players and scores here are made up for the tests.

from __future__ import annotations

from pyspark.sql import functions as F

from puzzle_league.operators import standings as st
from puzzle_league.schemas import SCORES

from .conftest import rows_of

# Ann, Ben and Cy over puzzles 1861..1863 after cleaning; Ben has not played 1863 yet.
CASE = [
    ("Ann", 1861, 3), ("Ann", 1862, 4), ("Ann", 1863, 2),
    ("Ben", 1861, 4), ("Ben", 1862, 3), ("Ben", 1863, None),
    ("Cy", 1861, 7), ("Cy", 1862, 7), ("Cy", 1863, 5),
]


def _scores(spark, rows=CASE, league=1):
    return spark.createDataFrame([(league, p, n, s) for p, n, s in rows], SCORES)


def test_standings_case(spark):
    got = rows_of(
        st.standings_from_scores(_scores(spark)).select(
            "player", "week_start", "week_end", "score", "rank", "overall_rank", "overall_score"
        ),
        ["week_start", "overall_score", "player"],
    )
    assert got == [
        ("Ann", 1856, 1862, 7, 1.5, 1.5, 7.0),
        ("Ben", 1856, 1862, 7, 1.5, 1.5, 7.0),
        ("Cy", 1856, 1862, 14, 3.0, 3.0, 14.0),
        ("Ben", 1863, 1869, 0, 1.0, 2.5, 7.0),
        ("Ann", 1863, 1869, 2, 2.0, 3.5, 9.0),
        ("Cy", 1863, 1869, 5, 3.0, 6.0, 19.0),
    ]


def test_totals_and_last_overall_score(spark):
    scores = _scores(spark)
    totals = dict((p, t) for _, p, t in rows_of(st.total_scores(scores)))
    assert totals == {"Ann": 9, "Ben": 7, "Cy": 19}
    latest = {r[1]: r[6] for r in rows_of(st.latest_per_player(st.standings_from_scores(scores)))}
    assert latest == {"Ann": 9.0, "Ben": 7.0, "Cy": 19.0}


def test_rank_sum_law(spark):
    rows = [(f"p{i}", 1700 + d, (i * 7 + d) % 7 + 1) for i in range(11) for d in range(5)]
    ranked = st.rank_weeks(st.weekly_scores(_scores(spark, rows)))
    sums = rows_of(ranked.groupBy("week_start").agg(F.sum("rank"), F.count("*")))
    for _, total, n in sums:
        assert total == n * (n + 1) / 2


def test_absent_week_keeps_totals(spark):
    rows = [("Ann", 1856, 3), ("Ben", 1856, 4), ("Ann", 1863, 5), ("Ben", 1870, 1), ("Ann", 1870, 2)]
    got = rows_of(st.standings_from_scores(_scores(spark, rows)).where("player = 'Ben'").select("week_start", "overall_score", "overall_rank"), ["week_start"])
    assert got == [(1856, 4.0, 2.0), (1870, 5.0, 3.0)]


def test_current_leaders_and_winners(spark):
    standings = st.standings_from_scores(_scores(spark))
    current = st.current_standings(standings)
    assert rows_of(current.select("player", "position"), ["position"]) == [("Ben", 1), ("Ann", 2), ("Cy", 3)]
    assert rows_of(st.league_current_leaders(current).select("player", "overall_score")) == [("Ben", 7.0)]
    winners = rows_of(st.weekly_winners(st.rank_weeks(st.weekly_scores(_scores(spark)))).select("week_start", "player", "rank"), ["week_start", "player"])
    assert winners == [(1856, "Ann", 1.5), (1856, "Ben", 1.5), (1863, "Ben", 1.0)]


def test_observed_weeks_skip_gaps(spark):
    rows = [("Ann", 1856, 3), ("Ann", 1870, None)]
    assert rows_of(st.observed_weeks(_scores(spark, rows)), ["week_start"]) == [(1, 1856, 1862), (1, 1870, 1876)]


def test_history_keeps_both_versions(spark):
    new = st.standings_from_scores(_scores(spark))
    hist = st.standings_history(new, new)
    assert hist.count() == 2 * new.count()


def test_current_standings_by_rank(spark):
    current = st.current_standings(st.standings_from_scores(_scores(spark)), measure="overall_rank")
    assert rows_of(current.select("player", "position"), ["position"]) == [("Ben", 1), ("Ann", 2), ("Cy", 3)]
