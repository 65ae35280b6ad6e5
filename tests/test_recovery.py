"""Interrupted merges, damaged input and missing tables, on small rows that the tests make up."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.time import text_to_utc_timestamp
from starforge.operators import loads
from starforge.operators.transforms import cast_to_schema
from starforge.plans import loads as load_plans
from starforge.streaming import songplays

USER = {"page": "NextSong", "sessionId": 1, "itemInSession": 0, "ts": 1_730_000_000_000, "level": "free", "firstName": "Ann"}


def arrive(folder, name, users):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("".join(json.dumps(USER | {"userId": str(user), "sessionId": user}) + "\n" for user in users))


def test_a_failed_merge_keeps_all_earlier_users(spark, tmp_path, monkeypatch):
    incoming, out, checkpoint = tmp_path / "in", str(tmp_path / "users"), str(tmp_path / "checkpoint")
    arrive(incoming, "a.json", [1, 2])
    songplays.user_upsert(spark, str(incoming), out, checkpoint)
    arrive(incoming, "b.json", [3])
    with monkeypatch.context() as broken:
        merge = songplays.merge_users
        fails = F.raise_error(F.lit("the write breaks")).cast("string")
        broken.setattr(songplays, "merge_users", lambda *rows: merge(*rows).withColumn("level", F.when(F.col("user_id") == 3, fails).otherwise("free")))
        with pytest.raises(Exception):
            songplays.user_upsert(spark, str(incoming), out, checkpoint)
    assert {r.user_id for r in songplays.read_users(spark, out).collect()} == {1, 2}
    songplays.user_upsert(spark, str(incoming), out, checkpoint)
    assert {r.user_id for r in songplays.read_users(spark, out).collect()} == {1, 2, 3}


def test_an_uncommitted_version_does_not_count(spark, tmp_path):
    path = str(tmp_path / "table")
    assert loads.read_current(spark, path, "k int").count() == 0
    loads.replace_with(spark.createDataFrame([(1,)], "k int"), path)
    (tmp_path / "table" / "version-1").mkdir()
    assert loads.read_current(spark, path, "k int").count() == 1
    assert loads.replace_with(spark.createDataFrame([(1,), (2,)], "k int"), path).count() == 2
    assert loads.read_current(spark, path, "k int").count() == 2


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_casts_keep_or_refuse_a_value(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        schema = T.StructType.fromDDL("n bigint")
        cast = lambda *texts: [r.n for r in cast_to_schema(spark.createDataFrame([(t,) for t in texts], "n string"), schema).collect()]
        assert cast("12", "1.73287E+12", "", None, "12.0") == [12, 1732870000000, None, None, 12]
        for text in ("12.5", "x", "1E+40"):
            with pytest.raises(Exception):
                cast(text)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_missing_tables_are_all_reported(spark, tmp_path, tiny_dir):
    games = spark.read.parquet(f"{tiny_dir}/games.parquet")
    games.where("false").write.parquet(f"{tmp_path}/games.parquet")
    with pytest.raises(ValueError) as error:
        load_plans.check_not_empty(spark, str(tmp_path))
    assert all(name in str(error.value) for name in ("players", "games", "clubs", "countries"))


def test_offsets_in_any_spelling(spark):
    texts = ["2019-09-14 20:45:00+01:00", "2019-09-14T20:45:00+0100", "2019-09-14T20:45:00.000+01", "2019-09-14T19:45:00Z"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(text_to_utc_timestamp("t").cast("string").alias("t")).collect()
    assert {r.t for r in rows} == {"2019-09-14 19:45:00"}
