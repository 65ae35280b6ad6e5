"""Load modes: append, truncate-and-insert, upsert (last wins) and insert-if-absent.

Tables live in the session catalog as Parquet tables at explicit locations.
Merged tables are kept in versions: :func:`replace_with` writes every merge to a
new folder, which counts only once its write has been committed, so an
interrupted merge leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.sinks import REPETITIVE_ROWS
from starforge.specs import TableSpec


def create_table(spark: SparkSession, spec: TableSpec, location: str, database: str | None = None,
                 drop: bool = False) -> str:
    """Create the spec's table at ``location`` if it does not exist; drop it first when asked.

    The table is unpartitioned so that positional inserts keep the declared
    column order. Its files are written as ``REPETITIVE_ROWS``.
    """
    name = f"{database}.{spec.name}" if database else spec.name
    if database:
        parent = location.rstrip("/").rsplit("/", 1)[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{parent}/_database'")
    if drop:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    options = ", ".join(f"'{key}' '{value}'" for key, value in REPETITIVE_ROWS.items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({spec.ddl}) USING parquet OPTIONS ({options}) LOCATION '{location}'")
    return name


def load_append(df: DataFrame, table: str) -> None:
    """Append a query's rows to ``table`` by column position, with no deduplication."""
    df.write.insertInto(table, overwrite=False)


def load_dimension(df: DataFrame, table: str, truncate: bool = False) -> None:
    """Insert into a dimension; with ``truncate`` the table first loses all it held."""
    df.write.insertInto(table, overwrite=truncate)


def append_unseen(df: DataFrame, table: str, key: Sequence[str], within: str | None = None) -> None:
    """Append only rows whose key is not already in ``table`` (reruns add nothing).

    The keys are compared by themselves first: whole rows move only if some are in the table and others are not.
    A row with a NULL in its key is never taken to be in the table.

    ``within`` names a column of the key, such as a time, whose values in ``df`` lie close together. Only
    stored keys from its smallest to its largest value are compared then, so that a small load into a large table stays small.
    """
    existing = df.sparkSession.table(table).select(*key)
    if within:
        existing = existing.where(F.col(within).between(df.agg(F.min(within)).scalar(), df.agg(F.max(within)).scalar()))
    existing = existing.distinct()
    keys = df.select(*key).distinct().join(existing.withColumn("__stored", F.lit(True)), list(key), "left")
    unseen, seen = keys.agg(F.count_if(F.col("__stored").isNull()), F.count("__stored")).first()
    if unseen:
        rows = df.join(existing, list(key), "left_anti").select(df.columns) if seen else df
        rows.write.insertInto(table, overwrite=False)


def upsert_last_wins(target: DataFrame, batch: DataFrame, key: Sequence[str],
                     order_by: Sequence[str]) -> DataFrame:
    """One row per key over target and batch together: the row greatest by ``order_by``.

    Equal ordering values prefer the batch row. The reduction is a
    ``max(struct(...))`` aggregation, so partial aggregation absorbs hot keys
    and the result does not depend on input order. Merging the same batch
    again gives the same rows.
    """
    columns = target.columns
    tagged = target.select(*columns, F.lit(0).alias("__from_batch")).unionByName(
        batch.select(*columns, F.lit(1).alias("__from_batch"))
    )
    rest = [c for c in columns if c not in key and c not in order_by]
    packed = F.max(F.struct(*order_by, "__from_batch", *rest)).alias("__row")
    return tagged.groupBy(*key).agg(packed).select(
        *key, *[F.col(f"__row.{c}").alias(c) for c in list(order_by) + rest]
    ).select(*columns)


def first_per_key(df: DataFrame, key: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """The smallest row per key by ``order_by`` then all remaining columns."""
    order_by = list(order_by or [])
    rest = [c for c in df.columns if c not in key and c not in order_by]
    packed = F.min(F.struct(*order_by, *rest)).alias("__row")
    return df.groupBy(*key).agg(packed).select(
        *key, *[F.col(f"__row.{c}").alias(c) for c in order_by + rest]
    ).select(*df.columns)


def insert_if_absent(target: DataFrame, batch: DataFrame, key: Sequence[str],
                     order_by: Sequence[str] | None = None) -> DataFrame:
    """Target plus the batch's first row for every key the target lacks.

    An existing key is never overwritten (``ON CONFLICT DO NOTHING``), and the
    winner within the batch is its smallest row by ``order_by`` then the
    remaining columns. Loading the same batch again adds nothing.
    """
    fresh = first_per_key(batch.select(*target.columns), key, order_by)
    unseen = fresh.join(target.select(*key).distinct(), list(key), "left_anti")
    return target.unionByName(unseen)


def _versions(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    """Number of each version folder under ``path`` and whether its write was committed."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(root):
        return []
    folders = [f.getPath() for f in files.listStatus(root) if f.getPath().getName().startswith("version-")]
    return sorted((int(f.getName().removeprefix("version-")), files.exists(jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS")))
                  for f in folders)


def read_current(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The latest complete version of the table at ``path``; no rows if none was ever completed."""
    complete = [number for number, committed in _versions(spark, path) if committed]
    if not complete:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/version-{complete[-1]}")


def _next_version(spark: SparkSession, path: str) -> str:
    return f"{path}/version-{max([number for number, _ in _versions(spark, path)], default=-1) + 1}"


def replace_with(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the next version of the table at ``path`` and return it as read back.

    ``df`` may read the current version (a merge). Earlier versions stay until the
    owner of the table removes them, so readers of one are not disturbed.
    """
    spark = df.sparkSession
    version = _next_version(spark, path)
    df.write.options(**REPETITIVE_ROWS).parquet(version)
    return spark.read.schema(df.schema).parquet(version).select(*df.columns)


def changes(before: DataFrame, after: DataFrame) -> tuple[int, int, int, int]:
    """Rows before, added, removed and after. Rows are compared on all columns, NULLs equal, each repeat counting as a row.

    Two hashes, 16 bytes together, stand for a row, so that whole rows need not move.
    """
    sides = before.select("*", F.lit(1).alias("__before"), F.lit(0).alias("__after")).unionByName(
        after.select("*", F.lit(0).alias("__before"), F.lit(1).alias("__after")))
    values = [value for c in after.columns for value in (F.isnull(c), F.col(c))]  # a hash alone passes over NULLs
    row = [F.xxhash64(F.lit(seed), *values).alias(f"__row{seed}") for seed in (1, 2)]
    counts = (sides.select(*row, "__before", "__after").groupBy("__row1", "__row2")
              .agg(F.sum("__before").alias("b"), F.sum("__after").alias("a")))
    more = lambda x, y: F.sum(F.greatest(F.col(x) - F.col(y), F.lit(0)))
    return tuple(n or 0 for n in counts.agg(F.sum("b"), more("a", "b"), more("b", "a"), F.sum("a")).first())


def refresh(df: DataFrame, path: str) -> tuple[int, int, int, int]:
    """Make the table at ``path`` hold exactly the rows of ``df``, and return its :func:`changes`.

    ``df`` is computed once, into a folder that becomes the new version only if a row differs and goes otherwise.
    """
    spark = df.sparkSession
    before, version = read_current(spark, path, df.schema), _next_version(spark, path)
    df.write.options(**REPETITIVE_ROWS).option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(version)
    found = changes(before, spark.read.schema(df.schema).parquet(version))
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(version)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if found[1] or found[2]:
        files.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")).close()
    else:
        files.delete(folder, True)
    return found
