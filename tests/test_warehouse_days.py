"""The dated warehouse load, callers' checks, damaged lines and bucket files."""

from __future__ import annotations

import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starforge.functions.time import epoch_to_timestamp
from starforge.operators.sinks import write_clustered
from starforge.plans import jobs
from starforge.streaming import songplays

DAYS = (date(2024, 11, 14), date(2024, 11, 15))


@pytest.fixture
def days(spark, small_dir, tmp_path):
    """Raw files of two days, and the arguments of a load of either."""
    log = spark.read.parquet(f"{small_dir}/log_data.parquet")
    for day in DAYS:
        log.where(F.to_date(epoch_to_timestamp("ts", "ms")) == F.lit(day)).write.json(f"{tmp_path}/log/{day}")
    spark.read.parquet(f"{small_dir}/song_data.parquet").write.json(f"{tmp_path}/songs")
    database = f"days_{uuid.uuid4().hex[:8]}"
    yield (f"{tmp_path}/songs", f"{tmp_path}/log/{{ds}}", f"{tmp_path}/tables", database)
    spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


def test_days_loaded_one_by_one_keep_all_users(spark, days):
    spark.range(3).createOrReplaceTempView("users")  # a view of the caller, which the load must neither use nor replace
    for day in (*DAYS, DAYS[0]):
        jobs.run_warehouse(spark, *days, run_date=day)
    users, fact = spark.table(f"{days[3]}.users"), spark.table(f"{days[3]}.songplays")
    assert fact.join(users, "user_id", "left_anti").count() == 0 and users.count() == users.distinct().count()
    assert fact.select(F.to_date("start_time")).distinct().count() == 2 and spark.table("users").count() == 3
    spark.catalog.dropTempView("users")


def test_a_failing_check_of_the_caller_stops_the_load(spark, days):
    with pytest.raises(Exception, match="scheduled load checks"):
        jobs.run_warehouse(spark, *days, run_date=DAYS[0], checks=[("no_songs", "SELECT count(*) FROM songs", 0)])


@pytest.mark.parametrize("stream", [songplays.plays_per_hour, songplays.user_upsert])
def test_a_damaged_line_stops_a_stream_until_it_is_repaired(spark, tmp_path, stream):
    line = '{"sessionId": 1, "itemInSession": %d, "page": "NextSong", "userId": "7", "level": "free", "ts": %d}'  # made up for the test
    arrived = Path(tmp_path, "incoming", "log.json")
    arrived.parent.mkdir()
    arrived.write_text("\n".join([line % (0, 1_731_628_800_000), '{"sessionId": 1, "itemIn']))
    paths = (str(arrived.parent), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    with pytest.raises(Exception):
        stream(spark, *paths)
    arrived.write_text("\n".join([line % (0, 1_731_628_800_000), line % (1, 1_731_628_900_000)]))
    stream(spark, *paths)
    if stream is songplays.plays_per_hour:
        assert [r.plays for r in songplays.read_plays_per_hour(spark, paths[1]).collect()] == [2]
    if stream is songplays.user_upsert:
        assert [r.user_id for r in songplays.read_users(spark, paths[1]).collect()] == [7]


def test_a_bucket_is_one_file(spark, tmp_path):
    table = f"buckets_{uuid.uuid4().hex[:8]}"
    write_clustered(spark.range(5000, numPartitions=6), table, f"{tmp_path}/t", ["id"], ["id"], buckets=16)
    assert len([*Path(tmp_path, "t").glob("*.parquet")]) == 16
    spark.sql(f"DROP TABLE {table}")


def test_streamed_songplays_are_stored_compactly(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/log_data.parquet").limit(2000).write.json(f"{tmp_path}/log")
    songs = spark.read.parquet(f"{small_dir}/song_data.parquet")
    songplays.incremental_songplays(spark, f"{tmp_path}/log", songs, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    stored = [*Path(tmp_path, "out").glob("*.parquet")]
    assert stored and all(".zstd." in file.name for file in stored)
