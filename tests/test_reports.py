"""Report texts, compared character for character."""

# The players and scores here are made up for the tests.

from __future__ import annotations

from puzzle_league.operators import live, reports
from puzzle_league.operators import standings as st
from puzzle_league.schemas import LEAGUES, LIVE_SCORES, SCORES

from .conftest import rows_of
from .test_standings import CASE


def _standings(spark):
    scores = spark.createDataFrame([(1, p, n, s) for p, n, s in CASE], SCORES)
    return st.standings_from_scores(scores)


def test_weekly_and_overall(spark):
    current = st.current_standings(_standings(spark))
    weekly = rows_of(reports.weekly_report(current))
    assert weekly == [(1, 1863, "Player     Week     Score   Rank\nBen    1863 - 1869     0   1.0\nAnn    1863 - 1869     2   2.0\nCy     1863 - 1869     5   3.0")]
    overall = rows_of(reports.overall_report(current))
    assert overall == [(1, 1863, "Player  AT Score  AT Rank\nBen           7.0      2.5\nAnn           9.0      3.5\nCy           19.0      6.0")]


def test_history_has_every_week(spark):
    hist = rows_of(reports.weekly_report_history(_standings(spark)), ["week_start"])
    assert [r[1] for r in hist] == [1856, 1863]
    assert hist[0][2].split("\n")[1] == "Ann    1856 - 1862     7   1.5"


def test_long_names_are_never_cut(spark):
    scores = spark.createDataFrame([(1, "Maximilian \U0001f31e", 1861, 3)], SCORES)
    text = rows_of(reports.overall_report(st.current_standings(st.standings_from_scores(scores))))[0][2]
    assert text.split("\n")[1] == "Maximilian \U0001f31e        3.0      1.0"


def test_summary(spark):
    latest = st.latest_per_player(_standings(spark))
    (league, by_score, by_rank), = rows_of(reports.progress_summary(latest))
    assert by_score == "Wordle week 1863 - 1869\nBen - Score: 0, AT_score: 7.0\nAnn - Score: 2, AT_score: 9.0\nCy - Score: 5, AT_score: 19.0"
    assert by_rank.split("\n")[1] == "Ben - Rank: 1.0, AT_rank: 2.5"


def test_medals(spark):
    import datetime as dt

    day = dt.date(2026, 1, 1)
    rows = [(1, "Ann", 1, "3", day), (1, "Ben", 1, "3", day), (1, "Ben", 2, "4", day), (1, "Cy", 1, "X", day),
            (1, "Cy", 2, "5", day), (1, "Di", 1, "6", day), (1, "Di", 2, "x", day)]
    live_scores = spark.createDataFrame(rows, LIVE_SCORES)
    leagues = spark.createDataFrame([(1, "g", dt.datetime(2025, 1, 1)), (2, None, dt.datetime(2025, 1, 1))], LEAGUES)
    got = dict(rows_of(reports.medal_report(leagues, live.average_leaderboard(live_scores))))
    assert got[1] == "\U0001f3c6 Wordle Leaderboard\n\n\U0001f947 Ann: 3.00\n\U0001f948 Ben: 3.50\n\U0001f949 Cy: 6.00\n4. Di: 6.50\n"
    assert got[2] == "No scores yet."


def test_two_decimals_round_the_binary_value(spark):
    from puzzle_league.functions.text import double_text, two_decimals

    df = spark.createDataFrame([(4.125,), (3.5,), (4.025,), (2.675,), (1.0e7,), (2.5,), (-0.5,)], "x double")
    got = rows_of(df.select(two_decimals(df.x), double_text(df.x)))
    assert got == [("4.12", "4.125"), ("3.50", "3.5"), ("4.03", "4.025"), ("2.67", "2.675"),
                   ("10000000.00", "10000000.0"), ("2.50", "2.5"), ("-0.50", "-0.5")]
    assert [f"{v:.2f}" for (v,) in df.collect()] == [r[0] for r in got]


def test_tied_players_do_not_share_a_medal(spark):
    import datetime as dt

    day = dt.date(2026, 1, 1)
    rows = [(7, name, 1, "4", day) for name in ["Zed", "Amy", "Moe", "Bob"]]
    board = live.average_leaderboard(spark.createDataFrame(rows, LIVE_SCORES))
    leagues = spark.createDataFrame([(7, "g", dt.datetime(2025, 1, 1))], LEAGUES)
    (text,) = [r.report for r in reports.medal_report(leagues, board).collect()]
    assert text.split("\n")[2:6] == ["\U0001f947 Amy: 4.00", "\U0001f948 Bob: 4.00", "\U0001f949 Moe: 4.00", "4. Zed: 4.00"]
