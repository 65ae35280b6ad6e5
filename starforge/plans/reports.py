"""Reports for data owners over a folder of raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.models import reports
from starforge.session import configure
from starforge.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(configure(spark), data_dir, name) for name in names]


def song_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.song_revisions(*_t(spark, data_dir, "song_data"))


def session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.session_gaps(*_t(spark, data_dir, "log_data"))


def player_minutes_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.player_minutes_by_position(*_t(spark, data_dir, "appearances", "games", "players"))


def user_churn_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_churn_by_level(*_t(spark, data_dir, "log_data"))


def missing_catalogue_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.missing_catalogue_songs(*_t(spark, data_dir, "log_data", "song_data"))


def weekly_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_user_retention(*_t(spark, data_dir, "log_data"))


def check_football_references(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ("appearances", "game_events", "games", "clubs", "competitions", "players")
    return reports.check_references(dict(zip(names, _t(spark, data_dir, *names))))
