"""Language of texts from word labels in code-switched text.

A conditional random field labels every word with a language. Its features are the affixes and n-grams of the word's
bytes and the word itself; transitions are learned from made-up code-switched sequences, which join stretches of texts
in different languages. The label probabilities of all words, summed, decide the language of a text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.crf import fit, label_probabilities
from starforge.llm.text import WHITESPACE, mix, small_batches, text_bytes, word_hashes

#: Texts of each language to learn from, about.
SAMPLE = 100
STEPS = 60

BUCKETS = 1 << 16
BATCH = 1 << 22
#: Words remembered by a Python worker; beyond that it starts afresh.
CACHED = 400_000

UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Models are equal if their weights have the same digest."""

    languages: tuple[str, ...] = field(compare=False)
    weights: np.ndarray = field(compare=False)
    transitions: np.ndarray = field(compare=False)
    digest: str = field(init=False)

    def __post_init__(self):
        object.__setattr__(self, "digest", hashlib.sha256(self.weights.tobytes() + self.transitions.tobytes()).hexdigest())


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of the words, and the position of each word's first feature.

    Words are set between marks, so the n-grams at their borders are their affixes.
    """
    data, offsets = text_bytes(pa.array([f"\x02{word}\x03" for word in words], pa.string()))
    padded = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.uint64)
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    codes = [word_hashes(pa.array(words, pa.string()), b" ")[0]]
    owners = [np.arange(len(words))]
    owner = np.repeat(np.arange(len(words)), np.diff(offsets))
    code = np.zeros(len(data), np.uint64)
    for n in range(1, 5):
        code = (code << np.uint64(8)) | padded[n - 1 : n - 1 + len(data)]
        if n > 1:
            codes.append(mix(code[left >= n] + np.uint64(n << 40)))
            owners.append(owner[left >= n])
    order = np.argsort(np.concatenate(owners), kind="stable")
    return (np.concatenate(codes)[order] % np.uint64(BUCKETS)).astype(np.int64), np.searchsorted(np.concatenate(owners)[order], np.arange(len(words)))


class WordScores(dict):
    """Row of each word in a growing table of label scores. Row 0 is for runs without a letter."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.table = np.zeros((1, len(model.languages)), np.float32)
        self.new: list[str] = []

    def forget(self) -> None:
        self.clear()
        self.table = self.table[:1]

    def __missing__(self, run: str) -> int:
        word = "".join(filter(str.isalpha, run))
        if word:
            self.new.append(word)
        self[run] = row = len(self.table) + len(self.new) - 1 if word else 0
        return row

    def of(self, text: str) -> np.ndarray:
        words = text.lower().split()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def scores(self) -> np.ndarray:
        if self.new:
            buckets, firsts = word_features(self.new)
            self.table = np.vstack([self.table, np.add.reduceat(self.model.weights[buckets], firsts)])
            self.new = []
        return self.table


@lru_cache(maxsize=1)
def word_scores(model: LanguageModel) -> WordScores:
    return WordScores(model)


def fit_language(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learns from the whole texts of about `sample` documents of each lang, picked by a hash; of all if a lang has fewer."""
    known = docs.where(F.col("lang").isNotNull()).select("doc_id", "lang", "text")
    sizes = known.groupBy("lang").agg(F.count("*").alias("size"))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    # One row for each language, of which the model holds a column of weights.
    picked = known.join(F.broadcast(sizes), "lang").where(place * F.col("size") < sample).select("lang", "text")

    def cleaned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                words = ["".join(filter(str.isalpha, run)) for run in (text or "").lower().split()]
                found.append(" ".join(filter(None, words)))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(found, pa.string())], ["lang", "words"])

    rows = sorted((r.lang, r.words) for r in picked.mapInArrow(cleaned, "lang string, words string").collect() if r.words)
    languages = tuple(sorted({lang for lang, _ in rows}))
    if not languages:
        return LanguageModel((UNKNOWN,), np.zeros((BUCKETS, 1), np.float32), np.zeros((1, 1)))
    random = np.random.default_rng(0)
    pieces = [(lang, part) for lang, text in rows for part in np.array_split(text.split(), 1 + text.count(" ") // int(random.integers(5, 50)))]
    random.shuffle(pieces)
    words = np.concatenate([part for _, part in pieces])
    labels = np.repeat([languages.index(lang) for lang, _ in pieces], [len(part) for _, part in pieces])
    distinct, places = np.unique(words, return_inverse=True)
    buckets, firsts = word_features(distinct.tolist())
    owners = np.repeat(np.arange(len(distinct)), np.diff(firsts, append=len(buckets)))

    def gradient(errors: np.ndarray) -> np.ndarray:
        by_word = [np.bincount(places, e, len(distinct)) for e in errors.T]
        return np.column_stack([np.bincount(buckets, e[owners], BUCKETS) for e in by_word])

    sequences = np.append(np.arange(0, len(words), 200), len(words))
    weights, transitions = fit(
        lambda w: np.add.reduceat(w[buckets], firsts)[places], gradient, (BUCKETS, len(languages)), labels, sequences, STEPS, rate=0.05, penalty=1e-6
    )
    return LanguageModel(languages, weights.astype(np.float32), transitions)


def detect_language(docs: DataFrame, model: LanguageModel, column: str = "text") -> DataFrame:
    """doc_id, lang_pred and score of each document.

    score is the mean probability of the language over the words. A null text and one without a letter are `und` with
    score 0. Other columns of `docs` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def detected(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_scores(shared.value)
        names = np.array([*words.model.languages, UNKNOWN])
        for batch in small_batches(batches, size=BATCH):
            if len(words) > CACHED:
                words.forget()
            rows = [words.of(text or "") for text in batch.column("text").to_pylist()]
            sizes = np.array([len(r) for r in rows])
            firsts, flat = np.concatenate([[0], np.cumsum(sizes)]), np.concatenate(rows)
            labels = label_probabilities(words.scores()[flat], firsts, words.model.transitions) * (flat > 0)[:, None]
            sums = np.concatenate([np.zeros((1, labels.shape[1])), np.cumsum(labels, axis=0)])
            sums = sums[firsts[1:]] - sums[firsts[:-1]]
            totals = sums.sum(axis=1)
            best = np.where(totals > 0, sums.argmax(axis=1), -1)
            score = np.clip(sums.max(axis=1) / np.maximum(totals, 1e-9), 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best].tolist(), pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", F.col(column).alias("text")).mapInArrow(detected, "doc_id long, lang_pred string, score double")
