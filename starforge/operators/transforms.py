"""Projections, filters, casts, deduplication and previews."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project_rename(df: DataFrame, mapping: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Select ``source`` columns under ``target`` names, in mapping order. Duplicates are kept."""
    pairs = mapping.items() if isinstance(mapping, Mapping) else mapping
    return df.select([F.col(src).alias(dst) for src, dst in pairs])


def filter_equals(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Keep rows where every column equals its literal. Case-sensitive; NULL never matches."""
    predicate = F.lit(True)
    for column, value in conditions.items():
        predicate = predicate & (F.col(column) == F.lit(value))
    return df.where(predicate)


def filter_nonblank(df: DataFrame, column: str, keep: Sequence[str]) -> DataFrame:
    """Drop rows whose ``column`` is empty or NULL (no trimming) and keep the ``keep`` columns."""
    return df.where(F.col(column) != F.lit("")).select(*keep)


def typed_or_null(c: Column, target: T.DataType) -> Column:
    """Text as another type; NULL if it is empty or does not fit.

    Integral targets also accept decimal and scientific notation such as
    ``1.73287E+12``, as long as it names a whole number.
    """
    if isinstance(target, T.StringType):
        return c
    text = F.nullif(c, F.lit(""))
    value = text.try_cast(target)
    if isinstance(target, T.IntegralType):
        exact = text.try_cast(T.DecimalType(38, 12))
        value = F.coalesce(value, F.when(exact == F.floor(exact), exact.try_cast(target)))
        value = F.when(exact == F.floor(exact), value)
    return value


def _parsed(c: Column, target: T.DataType) -> Column:
    """Text as another type; an empty field is NULL and one that does not fit fails, whatever the session's ANSI setting."""
    text, value = F.nullif(c, F.lit("")), typed_or_null(c, target)
    misfit = F.raise_error(F.concat(F.lit(f"not a value of type {target.simpleString()}: "), text)).cast(target)
    return F.when(text.isNull(), F.lit(None)).when(value.isNotNull(), value).otherwise(misfit)


def cast_to_schema(df: DataFrame, schema: T.StructType, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Give ``df`` the declared ``schema``: select, rename and cast, in schema order.

    ``renames`` maps a target name to its source column when they differ.
    Text converted to another type treats an empty field as NULL; any other value
    that does not fit raises an error, so no value is lost silently.
    """
    renames = dict(renames or {})
    sources = {f.name: f.dataType for f in df.schema.fields}
    columns = []
    for field in schema.fields:
        source = renames.get(field.name, field.name)
        c = F.col(source)
        if isinstance(sources.get(source), T.StringType) and not isinstance(field.dataType, T.StringType):
            c = _parsed(c, field.dataType)
        elif sources.get(source) != field.dataType:
            c = c.cast(field.dataType)
        columns.append(c.alias(field.name))
    return df.select(columns)


def select_distinct(df: DataFrame, columns: Iterable[str | Column]) -> DataFrame:
    """Project, then drop whole-row duplicates (NULLs compare equal)."""
    return df.select(*columns).distinct()


def one_row_per_key(df: DataFrame, key: Sequence[str], prefer: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per ``key``: the greatest by ``prefer`` then the remaining columns.

    This is a plain hash aggregation of ``max(struct(...))``, so the map-side
    partial aggregation collapses a hot key before the shuffle, and the result
    is deterministic whatever the input order.
    """
    prefer = list(prefer or [])
    rest = [c for c in df.columns if c not in key and c not in prefer]
    packed = F.max(F.struct(*[F.col(c) for c in prefer + rest])).alias("__row")
    out = df.groupBy(*key).agg(packed)
    return out.select(*key, *[F.col(f"__row.{c}").alias(c) for c in prefer + rest]).select(*df.columns)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a distributed top-n)."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
