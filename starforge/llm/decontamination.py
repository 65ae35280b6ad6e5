"""Benchmark passages in documents, found by q-gram counting and confirmed by alignment.

A passage of m characters that holds an item with at most k edits shares at least m + 1 - q - k * q of the item's
q-grams with it, all near one diagonal of document and item positions. Shared q-grams are counted in overlapping bands of
diagonals; bands that meet the bound are aligned within the band. Nothing with k edits or fewer is missed.
Characters are UTF-8 bytes, with A-Z lower-cased and any white space as a space.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.text import WHITESPACE, mix, small_batches, text_bytes

Q = 10
#: Edits allowed, as a share of an item's length.
EDITS = 0.06
#: Bytes of benchmark text searched for in one pass; a larger benchmark takes more passes.
BENCHMARK_BLOCK = 1 << 22

#: Shared q-grams counted at once.
SLICE = 1 << 20

_TABLE_BITS = 22
_STEP = 1 << 32

FOUND = "doc_id long, item_id long, start_byte long, end_byte long, edits int"


def folded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a column with letter case and kinds of white space made equal, and the offset of each text."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(WHITESPACE)] = 32
    data, offsets = text_bytes(texts)
    return table[data], offsets


def qgrams(data: np.ndarray) -> np.ndarray:
    """Hash of the q-gram that starts at each byte."""
    codes = np.zeros(max(0, len(data) - Q + 1), np.uint64)
    for i in range(0, Q, 5):  # five bytes at a time fit the multiplication
        part = np.zeros(len(codes), np.uint64)
        for j in range(i, min(i + 5, Q)):
            part = (part << np.uint64(8)) | data[j : j + len(codes)]
        codes = (codes ^ part) * np.uint64(0x9E3779B97F4A7C15)
        codes ^= codes >> np.uint64(29)
    return codes * np.uint64(0xBF58476D1CE4E5B9)


@dataclass
class BenchmarkIndex:
    ids: np.ndarray
    items: list[np.ndarray]
    edits: np.ndarray
    bounds: np.ndarray
    table: np.ndarray
    hashes: np.ndarray
    item_of: np.ndarray
    place_of: np.ndarray


def index_of(ids: list[int], texts: list[str]) -> BenchmarkIndex:
    data, offsets = folded(pa.array(texts, pa.string()))
    sizes = np.diff(offsets)
    edits = np.minimum((EDITS * sizes).astype(int), np.maximum((sizes - Q) // Q, 0))
    codes, at = qgrams(data), np.arange(max(0, len(data) - Q + 1))
    item = np.searchsorted(offsets, at, "right") - 1
    inside = at + Q <= offsets[item + 1]
    codes, at, item = codes[inside], at[inside], item[inside]
    order = np.argsort(codes, kind="stable")
    table = np.zeros(1 << _TABLE_BITS, bool)
    table[codes >> np.uint64(64 - _TABLE_BITS)] = True
    items = [data[a:b] for a, b in zip(offsets, offsets[1:])]
    return BenchmarkIndex(np.array(ids), items, edits, sizes + 1 - Q - edits * Q, table, codes[order], item[order], (at - offsets[item])[order])


def aligned(item: np.ndarray, text: np.ndarray, low: int, width: int) -> tuple[int, int, int]:
    """Fewest edits between the item and a passage whose diagonals lie in [low, low + width), with its start and end.

    Each cell holds edits and start of its best alignment in one number, the edits in the upper half.
    """
    columns = np.arange(width)
    padded = np.concatenate([np.zeros(max(0, -low), np.uint8), text[max(0, low) :], np.zeros(max(0, low + width + len(item) - len(text)), np.uint8)])
    far = np.int64(1 << 62)
    places = low + columns
    cells = np.where((places >= 0) & (places <= len(text)), np.maximum(places, 0), far)
    for i, letter in enumerate(item):
        places = low + i + 1 + columns
        changed = np.where(padded[i : i + width] == letter, cells, cells + _STEP)
        dropped = np.append(cells[1:], far) + _STEP
        cells = np.minimum(np.where(places >= 1, changed, far), dropped)
        cells = np.minimum.accumulate(cells - columns * _STEP) + columns * _STEP
        cells = np.where((places >= 0) & (places <= len(text)), cells, far)
    end = int(cells.argmin())
    return int(cells[end]) // _STEP, int(cells[end]) % _STEP, low + len(item) + end


def shared_diagonals(index: BenchmarkIndex, at: np.ndarray, row: np.ndarray, low: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, item, diagonal and number of the q-grams that texts share with items.

    `at` are places in texts, and `low` and `counts` say where the same q-grams stand in the index. Repetitive texts share
    each of theirs with many places, so these are counted slice by slice and never all held at once.
    """
    longest = int(index.place_of.max(initial=0))
    span, width = int(at.max()) + longest + 1, len(index.items)
    names, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
    slices = (np.cumsum(counts) - counts) // SLICE
    borders = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(at)]
    for part in map(slice, borders, borders[1:]):
        n = counts[part]
        posting = np.repeat(low[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
        diagonal = np.repeat(at[part], n) - index.place_of[posting] + longest
        found, more = np.unique((np.repeat(row[part], n) * width + index.item_of[posting]) * span + diagonal, return_counts=True)
        names, place = np.unique(np.concatenate([names, found]), return_inverse=True)
        times = np.bincount(place, np.concatenate([times, more]), len(names)).astype(np.int64)
    return names // span // width, names // span % width, names % span - longest, times


def leaks_in(texts: pa.Array, index: BenchmarkIndex) -> list[tuple[int, int, int, int, int]]:
    """Row, item id, start, end and edits of each passage that holds an item, one for each row, item and start."""
    data, offsets = folded(texts)
    codes = qgrams(data)
    at = np.flatnonzero(index.table[codes >> np.uint64(64 - _TABLE_BITS)])
    low, high = (np.searchsorted(index.hashes, codes[at], side) for side in ("left", "right"))
    row = np.searchsorted(offsets, at, "right") - 1
    use = (high > low) & (at + Q <= offsets[row + 1])
    at, low, counts, row = at[use], low[use], (high - low)[use], row[use]
    if not len(at):
        return []
    row, item, diagonal, times = shared_diagonals(index, at - offsets[row], row, low, counts)
    band = diagonal // (2 * index.edits[item] + 1)
    keys = np.concatenate([np.column_stack([row, item, band]), np.column_stack([row, item, band - 1])])
    order = np.lexsort(keys.T[::-1])
    keys, diagonals, times = keys[order], np.concatenate([diagonal, diagonal])[order], np.concatenate([times, times])[order]
    starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
    sizes = np.diff(starts, append=len(keys))
    found: dict[tuple[int, int, int], tuple[int, int]] = {}
    enough = np.add.reduceat(times, starts) >= index.bounds[keys[starts, 1]]
    for start, size in zip(starts[enough], sizes[enough]):
        row, item, band = keys[start].tolist()
        text, wanted = data[offsets[row] : offsets[row + 1]], index.items[item]
        likely = int(diagonals[start + times[start : start + size].argmax()])
        if likely >= 0 and np.array_equal(text[likely : likely + len(wanted)], wanted):
            edits, begin, end = 0, likely, likely + len(wanted)
        else:
            width = 2 * int(2 * index.edits[item] + 1)
            edits, begin, end = aligned(wanted, text, band * width // 2, width)
        if edits <= index.edits[item]:
            found[row, item, begin] = min(found.get((row, item, begin), (edits, end)), (edits, end))
    return [(row, int(index.ids[item]), begin, end, edits) for (row, item, begin), (edits, end) in found.items()]


def indexes_of(benchmark: DataFrame) -> Iterator[BenchmarkIndex]:
    """Indexes of the benchmark's items, block by block. Items shorter than a q-gram are too short to tell and left out."""
    items = benchmark.where(F.octet_length("text") >= Q).select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BENCHMARK_BLOCK + 1
    for block in range(blocks):
        rows = sorted(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect(), key=lambda r: (r.item_id is None, r.item_id, r.text))
        if rows:
            yield index_of([-1 if r.item_id is None else r.item_id for r in rows], [r.text for r in rows])


def find_leaks(docs: DataFrame, benchmark: DataFrame, column: str = "text") -> DataFrame:
    """doc_id, item_id, start_byte, end_byte and edits of every passage that holds a benchmark item.

    `benchmark` has item_id and text; a null item_id is reported as -1. Null and empty texts hold nothing. Other columns
    of `docs` are ignored.
    """
    docs = docs.select("doc_id", F.col(column).alias("text"))
    found = docs.sparkSession.createDataFrame([], FOUND)
    for index in indexes_of(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def searched(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                leaks = leaks_in(batch.column("text"), shared.value)
                rows, *others = zip(*leaks) if leaks else [()] * 5
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows, pa.int64())), *map(pa.array, others, kinds)],
                    ["doc_id", "item_id", "start_byte", "end_byte", "edits"],
                )

        found = found.unionByName(docs.mapInArrow(searched, FOUND))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, column: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    schema = docs.schema
    for index in indexes_of(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def kept(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, column):
                clean = np.ones(batch.num_rows, bool)
                clean[[leak[0] for leak in leaks_in(batch.column(column), shared.value)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(kept, schema)
    return docs
