"""Football model against DuckDB, plus the name-splitting and profile edge cases."""

from __future__ import annotations

import math

import pytest

from starforge.functions.text import split_names
from starforge.models import football
from starforge.operators.quality import null_profile
from starforge.plans import football as plans
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (plans.player_appearance_wide, football.PLAYER_APPEARANCE_WIDE_SQL),
    (plans.split_player_names, football.SPLIT_PLAYER_NAMES_SQL),
    (plans.dim_players, football.DIM_PLAYERS_SQL),
    (plans.dim_match_dates, football.DIM_MATCH_DATES_SQL),
    (plans.dim_games, football.DIM_GAMES_SQL),
    (plans.dim_clubs, football.DIM_CLUBS_SQL),
    (plans.dim_competitions, football.DIM_COMPETITIONS_SQL),
    (plans.dim_countries, football.DIM_COUNTRIES_SQL),
    (plans.fact_player_appearance, football.FACT_PLAYER_APPEARANCE_SQL),
    (plans.player_season_stats, football.PLAYER_SEASON_STATS_SQL),
    (plans.club_season_results, football.CLUB_SEASON_RESULTS_SQL),
    (plans.competition_goal_summary, football.COMPETITION_GOAL_SUMMARY_SQL),
    (plans.top_scorers_by_competition, football.TOP_SCORERS_BY_COMPETITION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, small_dir, query, sql):
    assert_same_rows(query(spark, small_dir), duck_rows(small_dir, sql))


def test_null_profile_matches_brute_force(spark, small_dir):
    wide = plans.player_appearance_wide(spark, small_dir)
    rows = wide.collect()
    expected = []
    for c in wide.columns:
        n = sum(1 for r in rows if r[c] is None or (isinstance(r[c], float) and math.isnan(r[c])))
        if 100.0 * n / len(rows) > 10:
            expected.append((c, n, 100.0 * n / len(rows)))
    assert_same_rows(plans.null_profile(spark, small_dir), expected)


def test_null_profile_edges(spark):
    # NaN counts as missing, empty text does not, exactly 10% is not above the threshold.
    rows = [(float("nan") if i < 2 else 1.0, "" if i < 5 else "x", None, None if i == 0 else 1)
            for i in range(10)]
    df = spark.createDataFrame(rows, "f double, s string, n string, t int")
    got = {r.column_name: (r.null_count, r.null_pct) for r in null_profile(df).collect()}
    assert got == {"f": (2, 20.0), "n": (10, 100.0)}
    assert null_profile(df.limit(0)).count() == 0


def test_split_names_edges(spark):
    df = spark.createDataFrame(
        [(1, "Ann Lee"), (2, "Cher"), (3, "Jean Luc Picard"), (4, "Bo  Li"), (5, " Al Bo"), (6, None)],
        "player_id int, name string").selectExpr("*", "'x' AS first_name", "'y' AS last_name")
    got = {r.player_id: (r.first_name, r.last_name) for r in split_names(df).collect()}
    assert got == {1: ("Ann", "Lee"), 2: ("Cher", None), 3: ("Jean", "Luc"), 4: ("Bo", ""),
                   5: ("", "Al"), 6: (None, None)}
    kept = split_names(df.selectExpr("player_id", "name", "CAST(NULL AS STRING) AS first_name",
                                     "'Kept' AS last_name"), only_missing=True)
    assert {r.player_id: r.last_name for r in kept.collect()}[1] == "Kept"


def test_offset_date_parts_agree(spark):
    df = spark.createDataFrame([("2021-03-14T00:30:00+01:00",), ("2021-03-14",), (None,)], "date string")
    got = {r.date: (r.hour, r.day, r.weekday) for r in football.dim_match_dates(df).collect()}
    assert got["2021-03-14T00:30:00+01:00"] == (23, 13, 7)
    assert got["2021-03-14"] == (0, 14, 1)
    assert got[None] == (None, None, None)
