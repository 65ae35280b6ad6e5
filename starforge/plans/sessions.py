"""Session-table queries over a folder of raw inputs (the ``event_csv`` export)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starforge.models import sessions
from starforge.operators.sinks import write_clustered
from starforge.session import configure, run_folder
from starforge.sources.tables import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(configure(spark), data_dir, "event_csv")


def _extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.clean_session_extract(_events(spark, data_dir))


def clean_session_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return _extract(spark, data_dir)


def cast_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.cast_session_events(_events(spark, data_dir))


def _stored(rows: DataFrame, name: str, key: list[str], order: list[str]) -> DataFrame:
    """The rows as a table hashed into buckets by ``key`` and sorted by key and ``order``."""
    folder = run_folder(rows.sparkSession, name)
    return write_clustered(rows, f"{name}_{uuid.uuid4().hex[:10]}", f"{folder}/{name}", key, key + order)


def plays_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(sessions.plays_by_session(_extract(spark, data_dir)), "plays_by_session", ["session_id"], ["item_in_session"])


def plays_by_user_session(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = sessions.plays_by_user_session(_extract(spark, data_dir))
    return _stored(rows, "plays_by_user_session", ["user_id", "session_id"], ["item_in_session"])


def listeners_by_song(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(sessions.listeners_by_song(_extract(spark, data_dir)), "listeners_by_song", ["song"], ["user_id"])


def song_at_session_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.song_at_session_item(sessions.plays_by_session(_extract(spark, data_dir)))


def session_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_playlist(sessions.plays_by_user_session(_extract(spark, data_dir)))


def song_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.song_listeners(sessions.listeners_by_song(_extract(spark, data_dir)))
