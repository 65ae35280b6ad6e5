"""Placement of documents by a weighted hash tree of regions, racks and shards.

A document descends the tree. At each level every child draws a number from the hash of the document and the child's
name, scaled by the child's weight, and the lowest draw wins. A child's draw depends on nothing else, so a change of
weights moves documents only into or out of the subtrees whose weights change. A new shard is a region of its own:
it takes documents from all others and moves none between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RACK_SHARDS = 4
REGION_RACKS = 2

#: A shard number, or the children of a node.
Tree = int | tuple["Tree", ...]


def shard_tree(shards: int) -> Tree:
    """Regions of racks of shards 0 to `shards` - 1."""
    racks = [tuple(range(i, min(i + RACK_SHARDS, shards))) for i in range(0, shards, RACK_SHARDS)]
    return tuple(tuple(racks[i : i + REGION_RACKS]) for i in range(0, len(racks), REGION_RACKS))


def grown(tree: Tree) -> Tree:
    """The tree with one more shard, in a region of its own."""
    return (*tree, ((weight(tree),),))


def weight(tree: Tree) -> int:
    """Shards below a node."""
    return 1 if isinstance(tree, int) else sum(map(weight, tree))


def placed(key: Column, tree: Tree, name: str = "") -> Column:
    """The shard that a key descends to."""
    if isinstance(tree, int):
        return F.lit(tree)
    if len(tree) == 1:
        return placed(key, tree[0], f"{name}/0")
    uniform = [(F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{name}/{i}")), 12) + 0.5) / 2.0**52 for i in range(len(tree))]
    draws = [F.struct((-F.ln(u) / weight(child)).alias("draw"), F.lit(i).alias("child")) for i, (u, child) in enumerate(zip(uniform, tree))]
    winner = F.array_min(F.array(*draws)).child
    if all(isinstance(child, int) for child in tree):
        return F.element_at(F.array(*map(F.lit, tree)), winner + 1)
    chosen = F.when(winner == 0, placed(key, tree[0], f"{name}/0"))
    for i, child in enumerate(tree[1:], 1):
        chosen = chosen.when(winner == i, placed(key, child, f"{name}/{i}"))
    return chosen


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """doc_id, size, text_crc32, shard, slot and grown_shard of each document.

    size is the UTF-8 length of the text plus 8, slot numbers a shard's documents from 0 without gaps, and grown_shard
    is the shard after one more is added. A null text counts as empty. Rows with equal doc_id share a shard; a null
    doc_id is a key like any other. Other columns of `docs` are ignored.

    Slots are counted in blocks of hashed ids, as many as there are shuffle partitions, so no task sees a whole shard.
    """
    blocks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tree = shard_tree(shards)
    text = F.coalesce("text", F.lit(""))
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        placed(key, tree).alias("shard"),
        placed(key, grown(tree)).alias("grown_shard"),
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"),
    )
    in_shard = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("shard", "block").count()
    firsts = counts.select("shard", "block", F.coalesce(F.sum("count").over(in_shard), F.lit(0)).alias("first"))
    in_block = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    numbered = rows.withColumn("place", F.row_number().over(in_block) - 1)
    slots = numbered.join(F.broadcast(firsts), ["shard", "block"])  # at most one row for each shard and block
    return slots.select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot"), "grown_shard")
