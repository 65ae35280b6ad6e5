"""Reports for data owners against the same results in SQL."""

from __future__ import annotations

import os

import pytest

from starforge.models import reports
from starforge.plans import reports as plans
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (plans.song_revisions, reports.SONG_REVISIONS_SQL),
    (plans.session_gaps, reports.SESSION_GAPS_SQL),
    (plans.player_minutes_by_position, reports.PLAYER_MINUTES_BY_POSITION_SQL),
    (plans.user_churn_by_level, reports.USER_CHURN_BY_LEVEL_SQL),
    (plans.missing_catalogue_songs, reports.MISSING_CATALOGUE_SONGS_SQL),
    (plans.weekly_user_retention, reports.WEEKLY_USER_RETENTION_SQL),
    (plans.check_football_references, reports.CHECK_FOOTBALL_REFERENCES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, data_root, folder, query, sql):
    path = os.path.join(data_root, folder)
    assert_same_rows(query(spark, path), duck_rows(path, sql))
