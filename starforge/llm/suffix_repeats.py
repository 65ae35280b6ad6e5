"""Removal of byte strings that an earlier document holds, by suffix arrays.

Suffixes are sorted by the difference-cover method: the triples at two of three places are sorted and named, the names are
sorted by recursion, and the remaining suffixes are merged in. Adjacent suffixes are then compared: those that agree in
WIDTH bytes hold the same string. The recursion ends where a name spans WIDTH bytes, since no later byte matters.

The work is dealt by anchors. The anchor of a string of WIDTH bytes is the one of its GRAM-byte sequences with the smallest
hash, so equal strings have equal anchors wherever they stand. The strings around one anchor form a piece of text. At first
only hashes of anchors and pieces travel: a piece that a smaller id also has is repeated as a whole. Only where an anchor
has different pieces do these travel, once each, to a task that sorts their suffixes. Documents that one task reads together
settle equal pieces among themselves and pass on only the spans these cover, so a passage that a third of all documents hold
is no large group anywhere.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.near_duplicates import whole_blocks
from starforge.llm.text import mix, powers_of, small_batches, text_bytes

#: Bytes of the shortest string that counts as repeated, and of an anchor.
WIDTH = 50
GRAM = 16
#: Bytes of text whose documents settle equal pieces among themselves.
BLOCK = 1 << 18

_BASE = 0xD1B54A32D192ED03
_INVERSE = pow(_BASE, -1, 1 << 64)

#: A question, with end 0, or a span of the text whose version stands in place of the piece.
ASKED = "anchor long, piece long, doc_id long, start long, end long"
PIECES = "block long, piece binary, doc_id long, version long, start long, end long"
SPANS = "doc_id long, version long, start long, end long"
KEPT = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"


def suffix_order(values: np.ndarray, depth: int) -> np.ndarray:
    """The places of an array of positive numbers, sorted by the `depth` numbers or more that follow each."""
    n, base = len(values), int(values.max(initial=0)) + 1
    values = np.concatenate([values, np.zeros(4, np.int64)])
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    pairs = values[sample] * base + values[sample + 1]
    if base >= 1 << 20:
        pairs = np.unique(pairs, return_inverse=True)[1]
    distinct, names = np.unique(pairs * base + values[sample + 2], return_inverse=True)
    if len(distinct) < len(names) and depth > 3:
        order = suffix_order(names + 1, -(-depth // 3))
        names[order] = np.arange(len(order))
    else:
        order = np.argsort(names, kind="stable")
    ranks = np.zeros(n + 4, np.int64)
    ranks[sample] = names + 1
    size = len(sample) + 2

    def by_one(places: np.ndarray) -> np.ndarray:
        return values[places] * size + ranks[places + 1]

    def by_two(places: np.ndarray) -> np.ndarray:
        pairs = values[places] * base + values[places + 1]
        return (pairs if heads is None else np.searchsorted(heads, pairs)) * size + ranks[places + 2]

    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(by_one(rest), kind="stable")]
    sample = sample[order]
    sample = sample[sample < n]
    heads = np.sort(values[:n] * base + values[1 : n + 1]) if base * base * size >= 1 << 62 else None
    smaller = np.where(sample % 3 == 1, np.searchsorted(by_one(rest), by_one(sample)), np.searchsorted(by_two(rest), by_two(sample)))
    merged = np.full(n, -1)
    merged[np.arange(len(sample)) + np.maximum.accumulate(smaller)] = sample
    merged[merged < 0] = rest
    return merged


@dataclass
class Pieces:
    """Stretches of strings of WIDTH bytes with one anchor: hashes of anchor and bytes, text, start and end. Those of a text overlap."""

    anchor: np.ndarray
    piece: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def taken(self, rows: np.ndarray) -> Pieces:
        return Pieces(*(getattr(self, field.name)[rows] for field in fields(self)))


def anchored(data: np.ndarray, offsets: np.ndarray) -> Pieces:
    """The pieces of the texts, in order."""
    if len(data) < WIDTH:
        return Pieces(*[np.zeros(0, np.int64)] * 5)
    codes = data.astype(np.uint64)
    for width in (1, 2, 4):
        codes = codes[:-width] | codes[width:] << np.uint64(8 * width)
    codes = mix(codes)
    lowest = mix(codes[:-8] + np.uint64(3) * codes[8:])
    width, wanted = 1, WIDTH - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    counts = np.maximum(np.diff(offsets) - WIDTH + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    starts = np.arange(len(text)) + np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts)
    lowest = lowest[starts]
    new = np.ones(len(text), bool)
    new[1:] = (lowest[1:] != lowest[:-1]) | (text[1:] != text[:-1])
    new = np.flatnonzero(new)
    start, end = starts[new], starts[np.append(new[1:], len(text))[: len(new)] - 1] + WIDTH
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers_of(_BASE, len(codes)), out=sums[1:])
    piece = mix((sums[end - 7] - sums[start]) * powers_of(_INVERSE, len(codes))[start] + (end - start).astype(np.uint64))
    # Six bytes tell anchors apart well enough: two that agree by chance only share a task. Zeros beside zeros take no room in a shuffle.
    return Pieces((lowest[new] << np.uint64(16)).view(np.int64), piece.view(np.int64), text[new], start, end)


def stretches(found: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last piece of each stretch of a text that pieces cover without a gap."""
    new = np.ones(len(found.text), bool)
    new[1:] = (found.text[1:] != found.text[:-1]) | (found.start[1:] > found.end[:-1])
    first = np.flatnonzero(new)
    return first, np.append(first[1:], len(new))[: len(first)] - 1


def ids_of(batch: pa.RecordBatch, text: np.ndarray) -> np.ndarray:
    return batch.column("doc_id").to_numpy()[text]


def asked_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different pieces of each document, and the spans of those that a smaller id of its block also has, which ask no further."""
    for batch in small_batches(batches, size=BLOCK):
        data, offsets = text_bytes(batch.column("text"))
        found = anchored(data, offsets)
        ids = ids_of(batch, found.text)
        order = np.lexsort((found.text, ids, found.piece))
        piece, text, own = found.piece[order], found.text[order], ids[order]
        new = np.ones(len(order), bool)
        new[1:] = piece[1:] != piece[:-1]
        repeated = own > own[np.flatnonzero(new)][np.cumsum(new) - 1]
        single = new.copy()
        single[1:] |= text[1:] != text[:-1]
        asked, settled = found.taken(np.sort(order[single & ~repeated])), found.taken(np.sort(order[repeated]))
        first, last = stretches(settled)
        text, start, end = settled.text[first], settled.start[first] - offsets[settled.text[first]], settled.end[last] - offsets[settled.text[first]]
        spread = mix(ids_of(batch, text).astype(np.uint64)).view(np.int64)
        none = np.zeros(len(asked.text), np.int64)
        columns = [(asked.anchor, spread), (asked.piece, batch.column("version").to_numpy()[text]), (ids_of(batch, asked.text), ids_of(batch, text)), (none, start), (none, end)]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(parts).astype(np.int64)) for parts in columns], ["anchor", "piece", "doc_id", "start", "end"])


def listed(found: Pieces, lists: pa.ListArray) -> np.ndarray:
    """Whether each piece is in its text's list."""
    row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    own = lambda piece, text: piece ^ mix(text.astype(np.uint64) + np.uint64(1)).view(np.int64)
    return np.isin(own(found.piece, found.text), own(lists.flatten().to_numpy(), row))


def pieces_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The settled spans of each document, those that its repeated pieces cover, and its unsettled pieces with their bytes."""
    names = ["block", "piece", "doc_id", "version", "start", "end"]
    for batch in small_batches(batches, size=BLOCK):
        lists = batch.column("settled")
        text, (_, start, end) = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), lists.flatten().flatten()
        spread = mix(ids_of(batch, text).astype(np.uint64)).view(np.int64)
        key = (batch.column(c).take(pa.array(text)) for c in ("doc_id", "version"))
        yield pa.RecordBatch.from_arrays([pa.array(spread), pa.nulls(len(text), pa.binary()), *key, start, end], names)
        data, offsets = text_bytes(batch.column("text"))
        found = anchored(data, offsets)
        own, unsettled = (found.taken(listed(found, batch.column(c))) for c in ("repeated", "unsettled"))
        first, last = stretches(own)
        whole = data.tobytes()
        pieces = [None] * len(first) + [whole[a:b] for a, b in zip(unsettled.start.tolist(), unsettled.end.tolist())]
        spread = mix(ids_of(batch, own.text[first]).astype(np.uint64)).view(np.int64)
        block, text = np.concatenate([spread, unsettled.anchor]), np.concatenate([own.text[first], unsettled.text])
        start, end = np.concatenate([own.start[first], unsettled.start]), np.concatenate([own.end[last], unsettled.end])
        columns = [pa.array(block), pa.array(pieces, pa.binary()), *(batch.column(c).take(pa.array(text)) for c in ("doc_id", "version"))]
        columns += [pa.array(start - offsets[text]), pa.array(end - offsets[text])]
        yield pa.RecordBatch.from_arrays(columns, names)


def first_holders(pieces: list[bytes], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each string of WIDTH bytes, piece by piece, the smallest id of those with its piece or another that holds it.

    The place of each piece's first string comes second, the end included.
    """
    sizes = np.array([len(piece) for piece in pieces])
    ends = np.cumsum(sizes + 1)
    text = np.frombuffer(b"\0".join(pieces) + b"\0" * (WIDTH + 8), np.uint8)
    order = suffix_order(text[: ends[-1]].astype(np.int64) + 1, WIDTH)
    owner = np.repeat(np.arange(len(pieces)), sizes + 1)
    order = order[order + WIDTH < ends[owner[order]]]
    eight = text.astype(np.uint64)
    for width in (1, 2, 4):
        eight = eight[:-width] | eight[width:] << np.uint64(8 * width)
    new = np.zeros(len(order), bool)
    new[:1] = True
    for place in (*range(0, WIDTH - 8, 8), WIDTH - 8):
        part = eight[order + place]
        new[1:] |= part[1:] != part[:-1]
    groups = np.flatnonzero(new)
    lowest = np.minimum.reduceat(ids[owner[order]], groups)
    strings = sizes - WIDTH + 1
    firsts = np.concatenate([[0], np.cumsum(strings)])
    found = np.empty(len(order), np.int64)
    found[order - (ends - sizes - 1)[owner[order]] + firsts[owner[order]]] = np.repeat(lowest, np.diff(np.append(groups, len(order))))
    return found, firsts


def repeated_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spans of each document that consist of strings of smaller ids. Batches are sorted by block."""
    for table in whole_blocks(batches):
        settled = table.column("piece").is_null()
        yield from table.filter(settled).select(["doc_id", "version", "start", "end"]).combine_chunks().to_batches()
        table = table.filter(table.column("piece").is_valid())
        if not table.num_rows:
            continue
        ids, starts = table.column("doc_id").to_numpy(), table.column("start").to_numpy()
        pieces = table.column("piece").combine_chunks().dictionary_encode()
        pieces = pieces.combine_chunks() if isinstance(pieces, pa.ChunkedArray) else pieces
        piece = pieces.indices.to_numpy()
        lowest = np.full(len(pieces.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(lowest, piece, ids)
        holders, firsts = first_holders(pieces.dictionary.to_pylist(), lowest)
        counts = np.diff(firsts)[piece]
        row = np.repeat(np.arange(len(piece)), counts)
        place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        repeated = np.flatnonzero(holders[firsts[piece[row]] + place] < ids[row])
        row, place = row[repeated], place[repeated]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(row))[: len(first)] - 1
        columns = [table.column(c).combine_chunks().take(pa.array(row[first])) for c in ("doc_id", "version")]
        columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns]
        begin = starts[row[first]]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(begin + place[first]), pa.array(begin + place[last] + WIDTH)], ["doc_id", "version", "start", "end"])


def without_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each text outside its spans, which are merged where they meet."""
    for batch in small_batches(batches):
        texts = [(text or "").encode() for text in batch.column("text").to_pylist()]
        merged, kept = [], []
        for text, spans in zip(texts, batch.column("spans").to_pylist()):
            runs: list[dict[str, int]] = []
            for span in sorted(spans or [], key=lambda span: span["start"]):
                if runs and span["start"] <= runs[-1]["end"]:
                    runs[-1]["end"] = max(runs[-1]["end"], span["end"])
                else:
                    runs.append(span)
            borders = [0, *(border for run in runs for border in (run["start"], run["end"])), len(text)]
            merged.append(runs)
            kept.append(b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2])))
        sizes = np.array([len(text) for text in texts], np.int64)
        removed = sizes - np.array([len(text) for text in kept], np.int64)
        spans = pa.array(merged, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), pa.array(removed), spans, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "spans", "kept"])


def remove_repeats(docs: DataFrame, column: str = "text") -> DataFrame:
    """doc_id, n_bytes, n_removed, spans and kept, the remaining bytes, of each document.

    Every byte goes that a string of WIDTH bytes covers which also starts in a document with a smaller id; strings are judged
    on the input. Rows with equal ids leave each other alone. A row with a null id stays whole, and others do not lose what
    it holds. A null text counts as empty. Other columns of `docs` are ignored.
    """
    # Without a needless alias both joins below read one shuffle of the texts.
    text = F.col("text") if column == "text" else F.col(column).alias("text")
    docs = docs.select("doc_id", text).withColumn("version", F.coalesce(F.xxhash64("text"), F.lit(0)))
    known = docs.where("doc_id is not null")
    own_spans = lambda name: F.filter(name, lambda span: span.version == F.col("version")).alias(name)

    asked, same = Window.partitionBy("anchor"), Window.partitionBy("anchor", "piece")
    bounds = [bound(c).over(asked).alias(f"{name}_{c}") for c in ("piece", "doc_id") for name, bound in (("first", F.min), ("last", F.max))]
    answers = known.select("doc_id", "version", "text").mapInArrow(asked_of, ASKED).select("*", *bounds)
    answers = answers.withColumn("repeated", F.col("doc_id") > F.min("doc_id").over(same))
    answers = answers.where("end > 0 or repeated or first_piece < last_piece and first_doc_id < last_doc_id")
    answers = answers.select("piece", "doc_id", "start", "end", "repeated")
    lists = [F.collect_set(F.when((F.col("end") == 0) & which, F.col("piece"))).alias(name) for which, name in ((F.col("repeated"), "repeated"), (~F.col("repeated"), "unsettled"))]
    settled = F.collect_list(F.when(F.col("end") > 0, F.struct(F.col("piece").alias("version"), "start", "end"))).alias("settled")
    answers = answers.repartition("doc_id").groupBy("doc_id").agg(*lists, settled)

    pieces = known.join(answers, "doc_id").select("doc_id", "version", "text", "repeated", "unsettled", own_spans("settled")).mapInArrow(pieces_of, PIECES)
    spans = pieces.repartition("block").sortWithinPartitions("block").mapInArrow(repeated_spans, SPANS)
    spans = spans.repartition("doc_id").groupBy("doc_id").agg(F.collect_list(F.struct("version", "start", "end")).alias("spans"))
    found = known.join(spans, "doc_id", "left").select("doc_id", "text", own_spans("spans"))
    whole = docs.where("doc_id is null").select("doc_id", "text", F.lit(None).cast("array<struct<version: long, start: long, end: long>>").alias("spans"))
    return found.unionByName(whole).mapInArrow(without_spans, KEPT)
