"""Load modes and data-quality queries."""

from __future__ import annotations

import uuid

import pytest

from starforge.operators import loads, quality
from starforge.plans import loads as plans
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (plans.table_row_counts, plans.TABLE_ROW_COUNTS_SQL),
    (plans.load_append_songplays, plans.LOAD_APPEND_SONGPLAYS_SQL),
    (plans.load_dimension_truncate, plans.LOAD_DIMENSION_TRUNCATE_SQL),
    (plans.upsert_users_last_wins, plans.UPSERT_USERS_LAST_WINS_SQL),
    (plans.insert_songs_if_absent, plans.INSERT_SONGS_IF_ABSENT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, small_dir, query, sql):
    assert_same_rows(query(spark, small_dir), duck_rows(small_dir, sql))


def test_check_reports(spark, small_dir):
    assert all(r.passed for r in plans.check_not_empty(spark, small_dir).collect())
    assert {(r.check_name, r.actual, r.passed) for r in plans.check_sql_expectations(spark, small_dir).collect()} \
        == {("null_user_ids", 0, True), ("null_song_ids", 0, True)}
    keys = {r.table_name: r for r in plans.check_primary_key(spark, small_dir).collect()}
    assert keys["songplays"].passed and keys["time"].passed
    users_repeats = duck_rows(small_dir, """SELECT count(*) FROM (SELECT userId FROM
        (SELECT DISTINCT userId, firstName, lastName, gender, level FROM log_data WHERE page='NextSong')
        GROUP BY userId HAVING count(*) > 1)""")[0][0]
    assert keys["users"].repeated_keys == users_repeats
    contract = {(r.table_name, r.column_name): r for r in plans.check_column_contract(spark, small_dir).collect()}
    assert contract[("songplays", "start_time")].type_ok
    assert contract[("users", "user_id")].null_count == 0
    over = duck_rows(small_dir, "SELECT count(*) FROM (SELECT DISTINCT song_id, title, artist_id, year, duration "
                                "FROM song_data) WHERE length(title) > 256")[0][0]
    assert contract[("songs", "title")].over_length == over


def test_checks_fail_after_reporting_everything(spark):
    empty = spark.createDataFrame([], "col1 string, col2 int")
    one = spark.createDataFrame([("a", 1)], "col1 string, col2 int")
    report = quality.check_not_empty(spark, {"a": empty, "b": None, "c": one})
    assert {r.table_name: (r.row_count, r.passed) for r in report.collect()} == {
        "a": (0, False), "b": (None, False), "c": (1, True)}
    with pytest.raises(quality.DataQualityError) as err:
        quality.gate(report)
    assert "'a'" in str(err.value) and "'b'" in str(err.value)
    one.createOrReplaceTempView("t_one")
    checks = [("rows", "SELECT count(*) FROM t_one", 2), ("none", "SELECT col2 FROM t_one WHERE col2 > 5", 0),
              ("ok", "SELECT count(*) FROM t_one", 1)]
    got = {r.check_name: (r.actual, r.passed) for r in quality.check_sql_expectations(spark, checks).collect()}
    assert got == {"rows": (1, False), "none": (None, False), "ok": (1, True)}


def test_upsert_and_insert_if_absent_rules(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 10)], "k int, v string, ts int")
    batch = spark.createDataFrame([(1, "new", 20), (1, "newer", 30), (2, "late", 5), (3, "c", 1)],
                                  "k int, v string, ts int")
    merged = loads.upsert_last_wins(target, batch, ["k"], ["ts"])
    assert sorted(map(tuple, merged.collect())) == [(1, "newer", 30), (2, "b", 10), (3, "c", 1)]
    again = loads.upsert_last_wins(merged, batch, ["k"], ["ts"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    kept = loads.insert_if_absent(target, batch, ["k"], ["ts"])
    assert sorted(map(tuple, kept.collect())) == [(1, "a", 10), (2, "b", 10), (3, "c", 1)]


def test_a_small_load_is_compared_with_stored_keys_of_its_own_range(spark, tmp_path):
    table = f"unseen_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {table} (k INT, at INT) USING parquet LOCATION '{tmp_path}/{table}'")
    spark.createDataFrame([(1, 1), (1, 2), (1, 3), (None, 2)], "k int, at int").write.insertInto(table)
    batch = spark.createDataFrame([(1, 2), (2, 2), (2, 3), (None, 2)], "k int, at int")
    loads.append_unseen(batch, table, ["k", "at"], within="at")
    rows = sorted(((r.k or 0, r.at) for r in spark.table(table).collect()))
    assert rows == [(0, 2), (0, 2), (1, 1), (1, 2), (1, 3), (2, 2), (2, 3)]
    loads.append_unseen(batch.where("k = 1"), table, ["k", "at"], within="at")
    assert spark.table(table).count() == 7
    spark.sql(f"DROP TABLE {table}")
