"""CSV sources: folders of daily exports and inferred-type inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Reader options for exports with a header line, double-quoted fields that may
# hold commas and doubled quotes, and CRLF or LF line ends. Whitespace is kept.
CSV_EXPORT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def union_csv_files(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All data rows of every CSV file under ``folder``, headers skipped, as one table.

    Columns are taken by position under the declared ``schema`` (no
    inference pass); an empty field is NULL. A malformed line fails the read.
    """
    return (spark.read.schema(schema).options(**CSV_EXPORT_OPTIONS)
            .option("recursiveFileLookup", "true").csv(folder))


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A CSV with a header and inferred column types (one extra pass to infer)."""
    return (spark.read.options(**{k: v for k, v in CSV_EXPORT_OPTIONS.items() if k != "mode"})
            .option("inferSchema", "true").csv(path))
