"""Near-duplicate groups by MinHash with sequential Bayesian verification.

Documents with equal sets of shingles form classes at once. Class representatives whose signatures agree in a band share
a bucket, and in each bucket every document is compared with the bucket's hub, the one that meets most others in all its
buckets. Comparing with hubs links a large group in as many comparisons as it has documents. Only where a bucket still
holds documents of different components are these compared with each other, in blocks.

A comparison reads the signatures batch by batch and ends as soon as the posterior probability that the pair is similar
enough falls below the miss probability. What survives is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.text import mix, shingle_sets, small_batches
from starforge.session import checkpoint_root

HASHES = 128
#: Bands of 5 hashes: a pair of similarity 0.8 shares none with a probability of 0.00005.
ROWS = 5
BANDS = HASHES // ROWS
#: Hashes of a signature read at once in a comparison.
BATCH = 32
#: Probability below which a pair is given up as too different.
MISS = 1e-4
#: Documents of a bucket that are compared with each other in one task.
BLOCK = 1 << 11
#: Tasks over which the members of a class of equal documents are dealt.
PARTS = 16

SIGNED = "doc_id long, n_shingles long, set_a long, set_b long, signature binary, bands array<long>"


@lru_cache
def fewest_matches(similarity: float) -> np.ndarray:
    """Matching hashes that a pair needs after each batch to stay in question, from a uniform prior."""
    grid = (np.arange(20000) + 0.5) / 20000
    needed = []
    for n in range(BATCH, HASHES + 1, BATCH):
        for matches in range(n + 1):
            log = matches * np.log(grid) + (n - matches) * np.log1p(-grid)
            density = np.exp(log - log.max())
            if density[grid >= similarity].sum() >= MISS * density.sum():
                break
        needed.append(matches)
    return np.array(needed)


def plausible(left: np.ndarray, right: np.ndarray, similarity: float) -> np.ndarray:
    """Positions of the pairs of signature rows that no batch rules out."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
    for batch, needed in enumerate(fewest_matches(similarity)):
        part = slice(batch * BATCH, (batch + 1) * BATCH)
        matches = matches + (left[alive, part] == right[alive, part]).sum(axis=1)
        alive, matches = alive[matches >= needed], matches[matches >= needed]
    return alive


def signatures(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, HASHES)


def signed(docs: DataFrame) -> DataFrame:
    """Set size, set fingerprint, signature and band keys of each document's shingles. Those without shingles are left out."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
        places = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in small_batches(batches):
            sizes, sums, lowest = [], [], []
            for shingles in shingle_sets(batch.column("text")):
                sizes.append(len(shingles))
                sums.append((shingles.sum(dtype=np.uint64), mix(shingles + np.uint64(1)).sum(dtype=np.uint64)))
                if len(shingles):
                    parts = [(shingles[i : i + 4096, None] * factors).min(axis=0) for i in range(0, len(shingles), 4096)]
                    lowest.append(np.min(parts, axis=0))
            filled = np.flatnonzero(sizes)
            if not len(filled):
                continue
            lowest, sums = np.array(lowest) >> np.uint64(32), np.array(sums, np.uint64)[filled].view(np.int64)
            bands = mix((lowest[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS) * places).sum(axis=2) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(filled)),
                    pa.array(np.array(sizes)[filled]),
                    pa.array(sums[:, 0]),
                    pa.array(sums[:, 1]),
                    pa.array([row.tobytes() for row in mix(lowest).astype("<u2")], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, BANDS), pa.int32()), pa.array(bands.ravel())),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature", "bands"],
            )

    return docs.mapInArrow(sign, SIGNED)


def full_sets(docs: DataFrame) -> DataFrame:
    """doc_id and the sorted shingle hashes of each document, packed."""

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [shingles.tobytes() for shingles in shingle_sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "shingles"])

    return docs.mapInArrow(sets, "doc_id long, shingles binary")


def similar(left: bytes, right: bytes, percent: int) -> bool:
    a, b = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def confirmed(pairs: DataFrame, signs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of ids a and b whose sets have 100 * intersection >= percent * union."""

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alive = plausible(signatures(batch.column("value_a")), signatures(batch.column("value_b")), percent / 100)
            yield batch.select(["a", "b"]).take(pa.array(alive))

    def checked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "value_a"):
            links = [similar(a.as_py(), b.as_py(), percent) for a, b in zip(batch.column("value_a"), batch.column("value_b"))]
            yield batch.select(["a", "b"]).filter(pa.array(links, pa.bool_()))

    def beside(rows: DataFrame, values: DataFrame, value: str) -> DataFrame:
        for side in ("a", "b"):
            rows = rows.join(values.select(F.col("doc_id").alias(side), F.col(value).alias(f"value_{side}")), side)
        return rows.select("a", "b", "value_a", "value_b")

    survivors = beside(pairs, signs, "signature").mapInArrow(compared, "a long, b long")
    return beside(survivors, sets, "shingles").mapInArrow(checked, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """doc_id and component, the smallest id that links lead to, of each document with a link to a smaller one.

    Rounds of two steps turn each component into a star: every document hands its larger neighbours to its smallest one,
    then its smaller neighbours. Long chains halve with every round.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        edges = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        handed = edges.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = lowest.withColumnRenamed("low", "b").unionByName(handed).distinct().checkpoint()
        if edges.join(edges.select(F.col("b").alias("a")), "a", "left_semi").isEmpty():
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component"))


def with_component(rows: DataFrame, found: DataFrame, column: str = "doc_id") -> DataFrame:
    """The rows with the component of a document, itself if it has no link."""
    found = found.select(F.col("doc_id").alias(column), F.col("component").alias("found"))
    return rows.join(found, column, "left").withColumn("component", F.coalesce("found", column)).drop("found")


def open_blocks(members: DataFrame) -> DataFrame:
    """Members of buckets that hold several components, dealt into the blocks in which they are compared.

    Documents outside a bucket's largest component are compared with all others, so a block pairs a part of them (`few`)
    with a part of the whole bucket (`many`).
    """
    sizes = members.groupBy("band", "component").agg(F.count("*").alias("n"))
    buckets = sizes.groupBy("band").agg(F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("n")).where("n > top.n")
    part = lambda n: F.pmod(F.xxhash64("doc_id"), (n / BLOCK).cast("int") + 1).cast("int")
    others = F.col("n") - F.col("top.n")
    rows = members.select("band", "doc_id", "component").join(buckets, "band").select(
        "band", "doc_id", "component",
        part(F.col("n")).alias("in_many"),
        F.when(F.col("component") != F.col("top.component"), part(others)).alias("in_few"),
        F.sequence(F.lit(0), (F.col("n") / BLOCK).cast("int")).alias("many"),
        F.sequence(F.lit(0), (others / BLOCK).cast("int")).alias("few"),
    )
    as_many = F.transform("few", lambda few: F.struct(few.alias("few"), F.col("in_many").alias("many")))
    as_few = F.transform("many", lambda many: F.struct(F.col("in_few").alias("few"), many.alias("many")))
    blocks = F.when(F.col("in_few").isNull(), as_many).otherwise(F.array_union(as_many, as_few))
    rows = rows.select("band", "doc_id", "component", "in_many", "in_few", F.explode(blocks).alias("block"))
    return rows.select(
        F.xxhash64("band", "block").alias("block"), "doc_id", "component",
        (F.col("in_many") == F.col("block.many")).alias("of_many"), F.coalesce(F.col("in_few") == F.col("block.few"), F.lit(False)).alias("of_few"),
    )


def whole_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole blocks from batches sorted by block."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        last = int(np.searchsorted(blocks, blocks[-1])) if len(blocks) else 0
        if last or rest and len(blocks) and rest[-1].column("block")[-1].as_py() != blocks[0]:
            yield pa.Table.from_batches([*rest, batch.slice(0, last)])
            rest = []
        rest.append(batch.slice(last))
    if rest:
        yield pa.Table.from_batches(rest)


def open_pairs(table: pa.Table, size: int = 1 << 17) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pairs to compare: of one block and different components, at least one of the few."""
    block, component, many, few = (table.column(c).to_numpy() for c in ("block", "component", "of_many", "of_few"))
    ends = np.searchsorted(block, block, "right")
    counts = ends - np.arange(len(block)) - 1
    groups = (np.cumsum(counts) - counts) // size
    for group in np.unique(groups[counts > 0]):
        rows = np.flatnonzero((groups == group) & (counts > 0))
        i = np.repeat(rows, counts[rows])
        j = i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(counts[rows]) - counts[rows], counts[rows])
        use = (component[i] != component[j]) & (few[i] & many[j] | many[i] & few[j])
        yield i[use], j[use]


def remaining_links(members: DataFrame, signs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between different components within the buckets; of several between two components, one is enough."""
    block = "block long, doc_id long, component long, of_many boolean, of_few boolean"

    def plausible_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches):
            signs, use = signatures(table.column("signature")), np.zeros(table.num_rows, bool)
            for i, j in open_pairs(table):
                alive = plausible(signs[i], signs[j], percent / 100)
                use[i[alive]] = use[j[alive]] = True
            yield from table.drop_columns("signature").filter(pa.array(use)).to_batches()

    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches):
            shingles = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
            found_a, found_b = [], []
            ids, component = table.column("doc_id").to_numpy(), table.column("component").to_numpy()
            block_of = table.column("block").to_numpy()
            for start in np.unique(block_of, return_index=True)[1]:
                end = np.searchsorted(block_of, block_of[start], "right")
                sizes, both = shared_shingles(shingles[start:end])
                for i, j in open_pairs(table.slice(start, end - start)):
                    linked = 100 * both[i, j] >= percent * (sizes[i] + sizes[j] - both[i, j])
                    i, j = i[linked] + start, j[linked] + start
                    pairs = np.unique(np.column_stack([component[i], component[j]]), axis=0, return_index=True)[1]
                    found_a.append(ids[i[pairs]])
                    found_b.append(ids[j[pairs]])
            if found_a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found_a)), pa.array(np.concatenate(found_b))], ["a", "b"])

    rows = open_blocks(members).join(signs.select("doc_id", "signature"), "doc_id").select("block", "doc_id", "component", "of_many", "of_few", "signature")
    rows = rows.repartition("block").sortWithinPartitions("block").mapInArrow(plausible_rows, block)
    rows = rows.join(sets, "doc_id").select("block", "doc_id", "component", "of_many", "of_few", "shingles")
    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(links, "a long, b long")


def shared_shingles(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Size of each set, and the number of shingles that each two share."""
    sizes = np.array([len(s) for s in sets])
    distinct, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    common = np.cumsum(counts > 1) - 1
    use = counts[place] > 1
    owner, place = owner[use], common[place[use]]
    both = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    for low in range(0, int(common[-1]) + 1, 2048):
        part = slice(*np.searchsorted(place, [low, low + 2048]))
        held = np.zeros((len(sets), 2048), np.float32)
        held[owner[part], place[part] - low] = 1
        both += held @ held.T
    return sizes, both.astype(np.int64)


def near_duplicates(docs: DataFrame, percent: int = 80, column: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest id that links lead to, of each document.

    Words are runs without ASCII white space, with A-Z lower-cased; a document's set holds its runs of five words, or all
    its words if it has fewer. Documents are linked where 100 * intersection >= percent * union. Null and empty texts
    have no shingles and no links. Rows with a null id are linked with nothing and have a null component_id. Other columns of
    `docs` are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", F.col(column).alias("text"))
    nameless = full_sets(docs.where(F.col("doc_id").isNull())).select("doc_id", (F.length("shingles") / 8).cast("long").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    docs = docs.where(F.col("doc_id").isNotNull())
    all_signs = signed(docs).checkpoint()
    equal = ["set_a", "set_b", "n_shingles"]
    classes = all_signs.groupBy(*equal).agg(F.min("doc_id").alias("class"), F.count("*").alias("n")).where("n > 1")
    classes = classes.select(*equal, "class", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    dealt = all_signs.select("doc_id", *equal, F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int").alias("part"))
    same = dealt.join(classes, [*equal, "part"], "left").select("doc_id", "n_shingles", F.coalesce("class", "doc_id").alias("class")).checkpoint()
    signs = all_signs.join(same.where("doc_id = class").select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    bands = signs.select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = bands.join(shared, "band").checkpoint()
    signs = signs.select("doc_id", "signature").join(members.select("doc_id").distinct(), "doc_id", "left_semi").checkpoint()
    sets = full_sets(docs.join(signs.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])).checkpoint()

    met = members.groupBy("doc_id").agg(F.sum("n").alias("met"))
    hubs = members.join(met, "doc_id").groupBy("band").agg(F.max_by("doc_id", F.struct("met", "doc_id")).alias("hub"))
    pairs = members.join(hubs, "band").where("doc_id != hub").select(F.greatest("doc_id", "hub").alias("a"), F.least("doc_id", "hub").alias("b"))
    links = confirmed(pairs.distinct(), signs, sets, percent).checkpoint()
    found = components(links)
    rest = remaining_links(with_component(members, found), signs, sets, percent)
    found = components(links.unionByName(rest))

    found = found.select(F.col("doc_id").alias("class"), "component")
    linked = same.join(found, "class", "left").select("doc_id", "n_shingles", F.coalesce("component", "class").alias("component_id"))
    empty = docs.select("doc_id").join(same.select("doc_id"), "doc_id", "left_anti")
    empty = empty.select("doc_id", F.lit(0).cast("long").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return linked.unionByName(empty).unionByName(nameless)
