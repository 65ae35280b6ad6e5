"""Streaming loads over a folder of arriving JSON log files.

Each job runs with ``trigger(availableNow=True)``: it processes every file
not yet recorded in its checkpoint and stops, so an hourly scheduler can
start it again and again. Stopping at any point and restarting neither loses
nor repeats work: the file source records which files each micro-batch read,
the Parquet sink commits each batch exactly once, and the keyed merges are
idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.time import epoch_to_timestamp
from starforge.models import music
from starforge.operators import loads
from starforge.operators.sinks import REPETITIVE_ROWS
from starforge.plans.loads import merge_users
from starforge.session import configure
from starforge.specs import LOG_RECORD_SCHEMA, SONGPLAYS_HASHED, USERS

USERS_VERSIONED = ("user_id int, first_name string, last_name string, gender string, level string, "
                   "ts bigint, session_id bigint, item_in_session bigint")


def log_stream(spark: SparkSession, log_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New log files. A damaged line fails the run before its batch is committed, so a restart after the repair reads it again."""
    reader = spark.readStream.schema(LOG_RECORD_SCHEMA).option("mode", "FAILFAST")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(log_dir)


def incremental_songplays(spark: SparkSession, log_dir: str, songs: DataFrame, out: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Append songplays (scheduled-load rules) for log files not yet processed.

    The log is a file stream read with a declared schema; the song catalogue
    is a static table joined to each micro-batch. Rows go to a Parquet sink
    whose commit log makes every batch land exactly once. Its files are written
    as ``REPETITIVE_ROWS``, which halves the room of the hash keys.
    """
    configure(spark)
    fact = music.fact_songplays_scheduled(log_stream(spark, log_dir, max_files_per_trigger), songs)
    query = (fact.writeStream.format("parquet").options(**REPETITIVE_ROWS).option("path", out)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_songplays(spark: SparkSession, out: str) -> DataFrame:
    """The streamed songplays table (only committed files are read)."""
    return spark.read.schema(SONGPLAYS_HASHED.schema).parquet(out)


def plays_per_hour(spark: SparkSession, log_dir: str, out: str, checkpoint: str) -> None:
    """Keep the play events of all arrived files for counting by hour, however late they are.

    The stream appends the key and time of each play to a Parquet sink that commits
    every batch exactly once. Copies of an event can arrive any time apart, so they
    are told apart when the counts are read, not by a state that would have to end.
    """
    configure(spark)
    events = music.plays(log_stream(spark, log_dir)).select(
        "sessionId", "itemInSession", epoch_to_timestamp("ts", "ms").alias("start_time"))
    query = (events.writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_plays_per_hour(spark: SparkSession, out: str) -> DataFrame:
    """Play events in each one-hour window that has any."""
    events = spark.read.schema("sessionId long, itemInSession long, start_time timestamp_ntz").parquet(out)
    return (events.groupBy("sessionId", "itemInSession").agg(F.min("start_time").alias("start_time"))
            .groupBy(F.window("start_time", "1 hour").alias("hour")).agg(F.count(F.lit(1)).alias("plays"))
            .select(F.col("hour.start").alias("hour_start"), "plays"))


def user_upsert(spark: SparkSession, log_dir: str, out: str, checkpoint: str) -> None:
    """Keep a keyed users table at the attributes of each user's latest play.

    Each micro-batch is reduced to its newest play per user and merged with
    the table by (ts, sessionId, itemInSession), so a late row never replaces
    a newer one and replaying a batch after a restart changes nothing.
    """
    configure(spark)

    def merge(batch: DataFrame, batch_id: int) -> None:
        current = loads.read_current(batch.sparkSession, out, USERS_VERSIONED)
        loads.replace_with(merge_users(current, music.plays(batch)), out)

    query = (log_stream(spark, log_dir).writeStream.foreachBatch(merge)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_users(spark: SparkSession, out: str) -> DataFrame:
    return loads.read_current(spark, out, USERS_VERSIONED).select(*USERS.schema.fieldNames())
