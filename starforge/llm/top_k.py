"""Exact top-k inner-product search by exhaustive term-at-a-time accumulation.

Vectors are sparse rows of integer weights. Candidates are dealt into blocks, and each block is turned into posting
lists: for every dimension, the rows that have it and their weights. A query adds each of its weights times the
matching list to a dense array of scores, whose best entries are selected by partition. The best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Candidates and queries that meet in one task.
CANDIDATE_BLOCK = 1 << 14
QUERY_BLOCK = 1 << 12


def terms_of(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, dimension and weight of each non-zero component, by dimension."""
    weights = rows.column("weights").combine_chunks()
    sizes = np.diff(weights.offsets.to_numpy())
    values = weights.flatten().to_numpy()
    row = np.repeat(np.arange(len(sizes)), sizes)
    dimension = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    used = np.flatnonzero(values)
    used = used[np.argsort(dimension[used], kind="stable")]
    return row[used], dimension[used], values[used]


def best_of_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The k best candidates of the block for each query: highest score, then smallest id."""
    rows, dimensions, weights = terms_of(candidates)
    width = int(dimensions[-1]) + 1 if len(dimensions) else 0
    borders = np.searchsorted(dimensions, np.arange(width + 1))
    ids = candidates.column("id").to_numpy()
    found: list[tuple[np.ndarray, ...]] = []
    for query, vector in zip(queries.column("id").to_numpy(), queries.column("weights").combine_chunks()):
        scores = np.zeros(len(ids), np.int64)
        for dimension, weight in enumerate(vector.values.to_numpy()[:width]):
            if weight:
                postings = slice(borders[dimension], borders[dimension + 1])
                if borders[dimension + 1] - borders[dimension] == len(ids):  # every row, in order
                    scores += weight * weights[postings]
                else:
                    scores[rows[postings]] += weight * weights[postings]
        others = np.flatnonzero(ids != query)
        if len(others) > k:
            own = scores[others]
            others = others[own >= np.partition(own, len(own) - k)[len(own) - k]]
        others = others[np.lexsort((ids[others], -scores[others]))[:k]]
        found.append((np.full(len(others), query), ids[others], scores[others]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id and score of each query's k best candidates other than itself.

    Both inputs have `id` long and `weights` array<long>; shorter rows have zeros at the end. Ties go to the smaller id.
    Rows whose id or weights are null take no part, nor do rows that hold a null. A query without other candidates has no rows.
    """
    usable = F.col("id").isNotNull() & F.col("weights").isNotNull() & ~F.coalesce(F.exists("weights", lambda w: w.isNull()), F.lit(False))
    queries, candidates = (rows.where(usable).select("id", "weights") for rows in (queries, candidates))
    candidate_blocks = candidates.count() // CANDIDATE_BLOCK + 1
    query_blocks = queries.count() // QUERY_BLOCK + 1

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        rows = rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int"))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))).groupBy("candidate_block", "query_block")

    pairs = dealt(queries, "query_block", query_blocks, "candidate_block", candidate_blocks).cogroup(
        dealt(candidates, "candidate_block", candidate_blocks, "query_block", query_blocks)
    )
    best = pairs.applyInArrow(lambda q, c: best_of_block(q, c, k), "query_id long, vec_id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """id and integer weights of float vectors: floor(scale * x). Vectors with a null or non-finite component are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(F.coalesce(finite, F.lit(False))).select(F.col("vec_id").alias("id"), weights.alias("weights"))
