"""Surrogate keys: content hashes and dense sequence numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hash_key(session_id, start_time) -> Column:
    """Lower-case hex MD5 of the session id's text followed directly by the start time
    as ``yyyy-MM-dd HH:mm:ss``. NULL when either part is NULL."""
    sid = F.col(session_id) if isinstance(session_id, str) else session_id
    st = F.col(start_time) if isinstance(start_time, str) else start_time
    return F.md5(F.concat(sid.cast("string"), F.date_format(st, "yyyy-MM-dd HH:mm:ss")))


def sequence_key(
    df: DataFrame,
    order_by: Sequence[str],
    bucket: Column,
    name: str = "id",
    start: int = 0,
    weight: str | None = None,
) -> DataFrame:
    """Number the rows ``start, start + 1, ...`` in the total order ``order_by``.

    A global ``row_number()`` would pull every row into one task. Instead rows
    are numbered among those that share the first ordering column, such as a
    time in milliseconds, and shifted by the number of rows before that value.
    The shifts come from one row per distinct value, summed within ordered
    buckets and then across them; ``bucket`` is computed from the first
    ordering column and must not decrease with it, for example the epoch hour.
    The numbering is the same under any partitioning and on recomputation,
    because ties on ``order_by`` are required to be otherwise equal rows.

    The first ordering column must not be NULL; rows without it are left out.

    With ``weight`` each row reserves that many consecutive numbers and gets
    the first one, so a row standing for several output rows can be numbered
    before it is expanded.
    """
    lead, *rest = order_by
    size = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    keyed = df.where(F.col(lead).isNotNull()).withColumn("__size", size)
    counts = (keyed.groupBy(lead).agg(F.sum("__size").alias("__n"))
              .withColumn("__bucket", bucket).where(F.col("__bucket").isNotNull()))
    earlier = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (counts.groupBy("__bucket").agg(F.sum("__n").alias("__n"))
               .select("__bucket", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before_bucket")))
    in_bucket = Window.partitionBy("__bucket").orderBy(lead).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.withColumn("__before", F.coalesce(F.sum("__n").over(in_bucket), F.lit(0)))
               .join(buckets, "__bucket")
               .select(lead, (F.col("__before") + F.col("__before_bucket")).alias("__offset")))
    within = (Window.partitionBy(lead).orderBy(*[F.col(c).asc_nulls_first() for c in rest])
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = keyed.withColumn("__pos", F.sum("__size").over(within) - F.col("__size"))
    return (
        numbered.join(offsets, lead)
        .withColumn(name, (F.col("__offset") + F.col("__pos") + F.lit(start)).cast("long"))
        .drop("__pos", "__offset", "__size")
    )
