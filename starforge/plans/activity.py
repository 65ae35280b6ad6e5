"""Activity reports over a folder of raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.models import activity, listening
from starforge.session import configure
from starforge.sources.tables import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(configure(spark), data_dir, "log_data")


def song_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.song_play_counts(_log(spark, data_dir))


def top_artists_by_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.top_artists_by_listeners(_log(spark, data_dir))


def plays_by_hour_and_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.plays_by_hour_and_level(_log(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_active_users(_log(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.session_summary(_log(spark, data_dir))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_level_history(_log(spark, data_dir))


def log_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.log_duplicate_report(_log(spark, data_dir))


def approx_daily_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.approx_daily_listeners(_log(spark, data_dir))


def approx_session_play_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.approx_session_play_quantiles(_log(spark, data_dir))


def catalogue_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.catalogue_match_rate(_log(spark, data_dir), read_table(spark, data_dir, "song_data"))


def song_at_thumbs_up(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.song_at_thumbs_up(_log(spark, data_dir))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.peak_concurrent_sessions(_log(spark, data_dir))


def upgrade_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions on the way from an advert to buying an upgrade."""
    return listening.page_paths(_log(spark, data_dir), ("Roll Advert", "Upgrade", "Submit Upgrade"))


def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.related_artists(_log(spark, data_dir))


def play_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.play_totals(_log(spark, data_dir))


def recommend_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.recommend_artists(_log(spark, data_dir))
