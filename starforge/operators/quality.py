"""Data-quality reports and gates.

Each check returns a small report DataFrame computed by one aggregation per
table. :func:`gate` turns failed report rows into one error raised after the
whole report has been computed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.specs import TableSpec


class DataQualityError(ValueError):
    """Raised when a data-quality gate finds failed checks."""


def row_counts(spark: SparkSession, tables: Mapping[str, DataFrame | None],
               exclude: Sequence[str] = ()) -> DataFrame:
    """Row count per table, skipping names containing any ``exclude`` substring, plus a
    total row with ``table_name`` NULL. A missing (``None``) table counts as NULL."""
    kept = {n: t for n, t in tables.items() if not any(word in n for word in exclude)}
    parts = []
    for name, table in kept.items():
        if table is None:
            parts.append(spark.createDataFrame([(name, None)], "table_name string, row_count bigint"))
        else:
            parts.append(table.agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(name).alias("table_name"), "row_count"))
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    counts = reduce(DataFrame.unionByName, parts)
    total = counts.agg(F.sum("row_count").cast("bigint").alias("row_count")).select(
        F.lit(None).cast("string").alias("table_name"), "row_count")
    return counts.unionByName(total)


def null_profile(df: DataFrame, threshold_pct: float = 10.0) -> DataFrame:
    """Columns whose share of missing values is strictly above ``threshold_pct``.

    Missing means NULL, or NaN in a floating column; empty strings are not
    missing. All columns are profiled in a single aggregation.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"__m{i}"))
    counts = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"__m{i}").alias("null_count"))
        for i, f in enumerate(df.schema.fields)
    ])).alias("__c")
    return (
        counts.select("__rows", stacked)
        .select(
            "__c.column_name",
            F.col("__c.null_count").cast("bigint").alias("null_count"),
            F.try_divide(F.lit(100.0) * F.col("__c.null_count"), F.col("__rows")).alias("null_pct"),
        )
        .where(F.col("null_pct") > F.lit(float(threshold_pct)))
    )


def check_not_empty(spark: SparkSession, tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """One row per table: ``row_count`` (NULL when the table is missing) and
    ``passed = row_count > 0``."""
    counts = row_counts(spark, tables).where(F.col("table_name").isNotNull())
    return counts.select(
        "table_name", "row_count",
        F.coalesce(F.col("row_count") > 0, F.lit(False)).alias("passed"),
    )


def check_sql_expectations(spark: SparkSession, checks: Sequence[tuple[str, str, int | None]]) -> DataFrame:
    """Run every check query and compare its first cell with the expected value.

    ``checks`` holds ``(check_name, sql, expected)``. ``actual`` is the first
    cell of the first row, NULL when the query returns no row; a missing row
    fails. NULLs compare equal.
    """
    rows = []
    for name, sql, expected in checks:
        first = spark.sql(sql).limit(1).collect()
        actual = None if not first else first[0][0]
        passed = bool(first) and (actual == expected)
        rows.append((name, None if actual is None else int(actual), expected, passed))
    return spark.createDataFrame(rows, "check_name string, actual bigint, expected bigint, passed boolean")


def check_primary_key(df: DataFrame, table_name: str, key: Sequence[str]) -> DataFrame:
    """One row: rows with a NULL key part, distinct non-NULL keys on more than one row,
    and ``passed`` when both are zero."""
    key = list(key)
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("__n")).withColumn("__null", any_null)
    report = per_key.agg(
        F.coalesce(F.sum(F.when(F.col("__null"), F.col("__n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(~F.col("__null") & (F.col("__n") > 1)).cast("bigint").alias("repeated_keys"),
    )
    return report.select(
        F.lit(table_name).alias("table_name"), F.lit(",".join(key)).alias("key_column"),
        "null_keys", "repeated_keys",
        ((F.col("null_keys") == 0) & (F.col("repeated_keys") == 0)).alias("passed"),
    )


_TYPE_FAMILIES = {
    "int": (T.IntegerType, T.LongType),
    "double": (T.DoubleType,),
    "timestamp": (T.TimestampType, T.TimestampNTZType),
    "string": (T.StringType,),
}


def check_column_contract(df: DataFrame, table_name: str, expected_types: Mapping[str, str],
                          required: Sequence[str] = (), text_limit: int | None = 256) -> DataFrame:
    """One row per declared column: whether its type is allowed, NULLs in a required
    column, text values over ``text_limit`` characters, and ``passed``.

    ``expected_types`` maps a column to a type family: ``int`` (int or bigint),
    ``double``, ``timestamp`` (with or without zone) or ``string``.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    aggs, meta = [], []
    for i, (column, family) in enumerate(expected_types.items()):
        dtype = actual.get(column)
        type_ok = dtype is not None and isinstance(dtype, _TYPE_FAMILIES[family])
        c = F.col(f"`{column}`")
        nulls = F.count_if(c.isNull()) if (column in required and dtype is not None) else F.lit(0)
        over = (F.count_if(F.length(c) > text_limit)
                if (text_limit and isinstance(dtype, T.StringType)) else F.lit(0))
        aggs += [nulls.cast("bigint").alias(f"__n{i}"), over.cast("bigint").alias(f"__o{i}")]
        meta.append((i, column, type_ok))
    counts = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(column).alias("column_name"), F.lit(type_ok).alias("type_ok"),
                 F.col(f"__n{i}").alias("null_count"), F.col(f"__o{i}").alias("over_length"))
        for i, column, type_ok in meta
    ])).alias("__c")
    return counts.select(stacked).select(
        F.lit(table_name).alias("table_name"), "__c.column_name", "__c.type_ok",
        "__c.null_count", "__c.over_length",
        (F.col("__c.type_ok") & (F.col("__c.null_count") == 0) & (F.col("__c.over_length") == 0))
        .alias("passed"),
    )


def gate(report: DataFrame, what: str = "data-quality check") -> DataFrame:
    """Compute the whole (small) report, then raise once if any row has ``passed`` false.

    Returns the report rebuilt from its computed rows so that callers do not
    recompute the checks.
    """
    rows = report.collect()
    failed = [r.asDict() for r in rows if not r["passed"]]
    if failed:
        raise DataQualityError(f"{what} failed for {len(failed)} of {len(rows)} rows: {failed}")
    return report.sparkSession.createDataFrame(rows, report.schema)


def spec_types(spec: TableSpec) -> dict[str, str]:
    """Type families of a spec's columns for :func:`check_column_contract`."""
    families = {}
    for f in spec.schema.fields:
        for family, kinds in _TYPE_FAMILIES.items():
            if isinstance(f.dataType, kinds):
                families[f.name] = family
    return families
