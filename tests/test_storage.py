"""What jobs write, read and move between tasks, on small rows that the tests make up."""

from __future__ import annotations

import gzip
import uuid
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.models import music
from starforge.operators import loads
from starforge.operators.sinks import write_parquet_partitioned
from starforge.plans import jobs
from starforge.specs import LOG_RECORD_SCHEMA, SONG_RECORD_SCHEMA, TableSpec


def _joins(rows):
    return [line for line in rows._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]


def _inputs(spark, folder):
    return [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("log_data", "song_data")]


def test_repetitive_rows_take_little_space(spark, tmp_path):
    rows = spark.range(200_000, numPartitions=1).select("id", F.concat(F.lit("song "), F.col("id") % 500).alias("song"), F.lit(2024).alias("year"))
    write_parquet_partitioned(rows, f"{tmp_path}/t", ["year"])
    assert sum(f.stat().st_size for f in Path(tmp_path, "t").rglob("*.parquet")) < 50_000
    assert spark.read.parquet(f"{tmp_path}/t").select("id", "song", "year").exceptAll(rows.withColumn("year", F.lit(2024))).isEmpty()


def test_song_joins_do_not_move_texts(spark, tiny_dir):
    for fact in (music.fact_songplays_scheduled, music.fact_songplays_warehouse):
        joins = _joins(fact(*_inputs(spark, tiny_dir)))
        assert joins and not any("song#" in line or "title#" in line for line in joins)


def test_a_rerun_appends_no_file(spark, tmp_path):
    database = f"appends_{uuid.uuid4().hex[:8]}"
    table = loads.create_table(spark, TableSpec("numbers", T.StructType.fromDDL("n int, t string")), f"{tmp_path}/numbers", database)
    files = lambda: {f.name for f in Path(tmp_path, "numbers").glob("part-*")}
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "n int, t string")
    loads.append_unseen(rows.where("n = 1"), table, ["n"])
    loads.append_unseen(rows, table, ["n"])
    stored = files()
    loads.append_unseen(rows, table, ["n"])
    assert files() == stored and sorted(r.n for r in spark.table(table).collect()) == [1, 1, 2]
    spark.sql(f"DROP DATABASE {database} CASCADE")


def test_a_refresh_computes_its_rows_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)
    values = [(1, None, "x"), (2, "y", None)]
    rows = spark.createDataFrame(spark.sparkContext.parallelize(values, 2).map(lambda r: (computed.add(1), r)[1]), "n int, a string, b string")
    assert loads.refresh(rows, f"{tmp_path}/t") == (0, 2, 0, 2) and computed.value == 2
    moved = rows.select("n", F.col("b").alias("a"), F.col("a").alias("b"))
    assert loads.refresh(moved, f"{tmp_path}/t") == (2, 2, 2, 2)
    assert loads.refresh(moved, f"{tmp_path}/t") == (2, 0, 0, 2) and not Path(tmp_path, "t", "version-2").exists()


def test_a_keyed_merge_stores_equal_texts_side_by_side(spark, tmp_path, monkeypatch):
    # Plays made up for the test: two users in turn.
    plays = [(i, "NextSong", i % 2, f"agent {i % 2}") for i in range(40)]
    log = spark.createDataFrame(plays, "ts long, page string, userId string, userAgent string").coalesce(1)
    log.select("*", F.lit(1).alias("sessionId"), F.col("ts").alias("itemInSession")).write.json(f"{tmp_path}/log")
    spark.createDataFrame([], SONG_RECORD_SCHEMA).write.json(f"{tmp_path}/songs")
    monkeypatch.setattr(jobs, "run_folder", lambda spark, name: f"{tmp_path}/run")
    jobs.merge_keyed_batch(spark, f"{tmp_path}/songs", f"{tmp_path}/log", f"{tmp_path}/star")
    agents = [r.userAgent for r in spark.read.schema(LOG_RECORD_SCHEMA).parquet(f"{tmp_path}/run/plays").collect()]
    assert len(agents) == 40 and agents == sorted(agents)


def test_plays_of_a_user_are_dealt_out_side_by_side(spark, tiny_dir):
    plan = music.fact_songplays_warehouse(*_inputs(spark, tiny_dir))._jdf.queryExecution().optimizedPlan().toString()
    sort = [line for line in plan.splitlines() if "Sort [userAgent" in line]
    assert len(sort) == 1 and "start_time" not in plan.split(sort[0])[1]


def test_a_preview_matches_plays_once(spark, tiny_dir):
    assert len(_joins(music.fact_songplays_warehouse(*_inputs(spark, tiny_dir), first=5))) == 1
