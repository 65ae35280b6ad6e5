"""Activity reports against DuckDB, and the approximate reports against exact counts."""

from __future__ import annotations

import pytest

from starforge.models import activity
from starforge.plans import activity as plans
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (plans.song_play_counts, activity.SONG_PLAY_COUNTS_SQL),
    (plans.top_artists_by_listeners, activity.TOP_ARTISTS_BY_LISTENERS_SQL),
    (plans.plays_by_hour_and_level, activity.PLAYS_BY_HOUR_AND_LEVEL_SQL),
    (plans.daily_active_users, activity.DAILY_ACTIVE_USERS_SQL),
    (plans.session_summary, activity.SESSION_SUMMARY_SQL),
    (plans.user_level_history, activity.USER_LEVEL_HISTORY_SQL),
    (plans.log_duplicate_report, activity.LOG_DUPLICATE_REPORT_SQL),
    (plans.catalogue_match_rate, activity.CATALOGUE_MATCH_RATE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, small_dir, query, sql):
    assert_same_rows(query(spark, small_dir), duck_rows(small_dir, sql))


def test_level_history_with_tiny_buckets_matches(spark, small_dir):
    """Runs that cross many bucket borders give the same intervals."""
    log = spark.read.parquet(f"{small_dir}/log_data.parquet")
    assert_same_rows(activity.user_level_history(log, bucket_ms=60_000),
                     duck_rows(small_dir, activity.USER_LEVEL_HISTORY_SQL))


def test_approx_daily_listeners_within_five_percent(spark, small_dir):
    exact = dict(duck_rows(small_dir, """
        SELECT CAST(make_timestamp(ts * 1000) AS DATE), count(DISTINCT userId)
        FROM log_data WHERE page = 'NextSong' GROUP BY 1"""))
    got = {r.play_date: r.listeners for r in plans.approx_daily_listeners(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, small_dir):
    ns = sorted(n for (n,) in duck_rows(small_dir, """
        SELECT count(DISTINCT itemInSession) FROM log_data WHERE page = 'NextSong' GROUP BY sessionId"""))
    row = plans.approx_session_play_quantiles(spark, small_dir).collect()[0]
    assert row.sessions == len(ns)
    for q, value in ((0.5, row.p50), (0.9, row.p90)):
        lo = sum(1 for n in ns if n < value)
        hi = sum(1 for n in ns if n <= value)
        target = q * len(ns)
        slack = 0.01 * len(ns)
        assert lo - slack <= target <= hi + slack
