"""Document quality from a conditional random field over lines.

Every line is labelled good or bad from its own make-up and that of the lines beside it, with learned transitions. The
probabilities of the lines, weighted by their lengths, make the score of the document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.crf import fit, label_probabilities
from starforge.llm.text import WHITESPACE, small_batches, text_bytes, word_spans

#: Labelled documents to learn from, about; more do not change the model.
SAMPLE = 4000
STEPS = 150

#: Bytes counted in a line, as shares of its length.
CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b"!?", b"#$%&*+=@^~_", b"|<>{}[]\\/", b",;:'\"()-", b".", WHITESPACE,
)
FEATURES = len(CLASSES) + 4


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    transitions: np.ndarray


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of each line of a column, and the position of each text's first line, the end included."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros((0, 3 * FEATURES)), np.zeros(0), np.zeros(len(offsets), np.int64)
    filled = offsets[:-1][np.diff(offsets) > 0]
    breaks = np.flatnonzero(data[:-1] == 10) + 1
    starts = np.union1d(filled, breaks)
    sizes = np.diff(starts, append=len(data))
    found = [np.log1p(sizes) / 10]
    for members in CLASSES:
        table = np.zeros(256, np.uint8)
        table[list(members)] = 1
        found.append(np.add.reduceat(table[data], starts, dtype=np.int32) / sizes)
    begin, end, hashes = (np.concatenate(parts) for parts in zip(*word_spans(data, offsets, WHITESPACE)))
    line = np.searchsorted(starts, begin, "right") - 1
    words = np.maximum(np.bincount(line, minlength=len(starts)), 1)
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])) + 1
    short = np.flatnonzero(end - begin <= 3)
    found += [np.bincount(line[again], minlength=len(starts)) / words, np.bincount(line[short], minlength=len(starts)) / words]
    found.append(np.bincount(line, end - begin, minlength=len(starts)) / words / 10)
    own = np.column_stack(found)
    firsts = np.searchsorted(starts, offsets)
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    filled_firsts = np.searchsorted(starts, filled)
    before[filled_firsts], after[filled_firsts - 1] = 0, 0
    return np.hstack([own, before, after]), sizes, firsts


def expanded(features: np.ndarray) -> np.ndarray:
    """Features with their roots, which tell small shares apart, and a constant."""
    return np.hstack([features, np.sqrt(features), np.ones((len(features), 1))])


def scores_of(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Quality of each text from 0 to 1; 0 for an empty one."""
    features, sizes, firsts = line_features(texts)
    good = label_probabilities(expanded(features) @ model.weights, firsts, model.transitions)[:, 1] if len(features) else sizes
    sums = np.concatenate([[0.0], np.cumsum(good * sizes)])
    lengths = np.concatenate([[0], np.cumsum(sizes)])
    return np.clip((sums[firsts[1:]] - sums[firsts[:-1]]) / np.maximum(lengths[firsts[1:]] - lengths[firsts[:-1]], 1), 0, 1)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Learns from about `sample` labelled documents, picked by a hash of their ids.

    `labels` has doc_id and quality 0 or 1; rows with a null take no part. Only line features reach the driver.
    """
    labels = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("labelled"), F.col("quality").cast("int").alias("quality"))
    place = F.pmod(F.xxhash64("labelled"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    picked = labels.where(place * labels.count() < sample)
    chosen = docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("labelled"))  # about `sample` short rows

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found, _, firsts = line_features(batch.column("text"))
            rows = [found[a:b].astype("<f4").tobytes() for a, b in zip(firsts, firsts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(rows, pa.binary())], ["doc_id", "quality", "features"])

    rows = chosen.select("doc_id", "quality", "text").mapInArrow(features, "doc_id long, quality int, features binary").collect()
    rows = sorted((r for r in rows if r.features), key=lambda r: (r.doc_id, r.quality, bytes(r.features)))
    if not rows:
        return QualityModel(np.zeros((6 * FEATURES + 1, 2)), np.zeros((2, 2)))
    lines = [np.frombuffer(r.features, "<f4").reshape(-1, 3 * FEATURES) for r in rows]
    x = expanded(np.concatenate(lines).astype(float))
    sizes = np.array([len(part) for part in lines])
    truth = np.repeat([r.quality for r in rows], sizes)
    weights, transitions = fit(lambda w: x @ w, lambda e: x.T @ e, (x.shape[1], 2), truth, np.concatenate([[0], np.cumsum(sizes)]), STEPS)
    return QualityModel(weights, transitions)


def score_quality(docs: DataFrame, model: QualityModel, column: str = "text") -> DataFrame:
    """doc_id and score of each document. Null and empty texts score 0. Other columns of `docs` are ignored."""

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores_of(batch.column("text"), model))], ["doc_id", "score"])

    return docs.select("doc_id", F.col(column).alias("text")).mapInArrow(scored, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float, column: str = "text") -> DataFrame:
    """The documents that score `least` or more, with all their columns. Null and empty texts go."""

    def kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, column):
            yield batch.filter(pa.array(scores_of(batch.column(column), model) >= least))

    return docs.mapInArrow(kept, docs.schema)


def in_fold(doc_id: Column | str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of an id's decimal text leaves `fold` when divided by `folds`. A null id is in no fold."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary") if isinstance(doc_id, str) else doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))
