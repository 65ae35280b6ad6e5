"""Writers: Parquet (plain and partitioned), JSON lines, quoted CSV, clustered
tables and JDBC."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Parquet settings for rows that repeat their neighbours' values: differences instead of values, and dictionaries and pages
#: large enough to show the repeats to the compression.
REPETITIVE_ROWS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.dictionary.page.size": str(16 << 20),
    "parquet.page.size": str(4 << 20),
}


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Replace (or ``mode``) an unpartitioned Parquet table."""
    df.write.mode(mode).parquet(path)


def write_repetitive(df: DataFrame, path: str, order: Sequence[str]) -> None:
    """Replace an unpartitioned Parquet table whose rows repeat many values, each file sorted so that equal ones meet."""
    df.sortWithinPartitions(*order).write.mode("overwrite").options(**REPETITIVE_ROWS).parquet(path)


def write_parquet_partitioned(df: DataFrame, path: str, by: Sequence[str],
                              files_per_partition: int | None = None, mode: str = "overwrite") -> None:
    """Replace a whole Parquet table stored in one directory per value of ``by``.

    Repartitioning on ``by`` alone would put each directory's rows into one
    task (a month of a year-month layout is far too big for one task at scale).
    By default no shuffle is added: every task writes one file per directory it
    touches. With ``files_per_partition`` the rows are spread over that many tasks
    per directory by a deterministic hash of the row, bounding the file count per
    directory.

    Rows keep their order, and each file stores the differences between neighbouring
    values: rows that follow each other and share most values take next to no space.
    """
    by = list(by)
    if files_per_partition:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_partition))
        df = df.repartition(*[F.col(c) for c in by], salt)
    (df.write.mode(mode).option("partitionOverwriteMode", "static").options(**REPETITIVE_ROWS).partitionBy(*by).parquet(path))


def write_json(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write JSON lines. The default mode fails if ``path`` exists; NULL fields are omitted."""
    df.write.mode(mode).json(path)


CSV_WRITE_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Options to read back a file written by write_csv_quoted with every value intact:
# no field is taken for NULL, so a quoted empty field stays an empty string.
CSV_READ_BACK_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nullValue": "\u0000",
}


def write_csv_quoted(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """UTF-8 CSV with a header, every field in double quotes and inner quotes doubled.

    Whitespace is kept as is; each task writes its own part file.
    """
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def write_clustered(df: DataFrame, table: str, path: str, distribute_by: Sequence[str],
                    sort_by: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Save ``df`` as a table hashed into ``buckets`` by ``distribute_by`` and sorted within
    each bucket by ``sort_by`` - the layout of a partition key plus clustering columns.

    ``buckets`` defaults to the session's number of shuffle partitions. Rows are brought together by bucket first, so each
    bucket is one file. Later joins and aggregations on ``distribute_by`` read the buckets without a shuffle, and the sort
    order gives Parquet min/max statistics for pruning.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(buckets, *distribute_by).write.mode("overwrite").bucketBy(buckets, *distribute_by).sortBy(*sort_by)
     .option("path", path).format("parquet").saveAsTable(table))
    return df.sparkSession.table(table)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: Mapping[str, str] | None = None, batch_size: int = 10000,
               partitions: int | None = None) -> None:
    """Load rows into a relational table in batched INSERTs, one connection per task.

    ``mode="overwrite"`` truncates the table (keeping its definition) and inserts
    the new rows. ``partitions`` bounds the number of concurrent connections.
    """
    props = {"batchsize": str(batch_size), "truncate": "true"}
    props.update(properties or {})
    if partitions:
        df = df.coalesce(partitions)
    df.write.jdbc(url, table, mode=mode, properties=props)
