"""Runs of periodically repeated words, found through Lyndon roots.

A run with period q repeats a Lyndon word of q words, under one of two opposite orders of the vocabulary. Baier's
grouping, the first phase of a suffix sorter, gives the longest Lyndon word that starts at each place: suffixes are
grouped by their first word, and from the last group to the first, each group's word is appended to the words of the
nearest earlier suffixes of smaller groups. Each Lyndon word is then extended to both sides as far as words q apart agree.

A run of 2 * HALF words or more holds every HALF words of its first part once more. A place that no such repetition covers
is in no run, so only the stretches between such places are grouped, each by itself.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.text import mix, small_batches

#: Half the words of the shortest run.
HALF = 6

FOUND = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place, by Baier's grouping."""
    n = len(ranks)
    suffixes = sorted(range(n), key=ranks.__getitem__)
    place, group, end = [0] * n, [0] * n, [0] * n  # a group is named by the place of its first suffix
    first = 0
    for i, suffix in enumerate(suffixes):
        if ranks[suffix] != ranks[suffixes[first]]:
            first = i
        place[suffix], group[suffix], end[first] = i, first, i + 1
    lengths, earlier = [1] * n, [-1] * n
    top = n
    while top:
        low = group[suffixes[top - 1]]
        members = sorted(suffixes[low:top])
        for suffix in members:
            before = suffix - 1
            while before >= 0 and group[before] >= low:
                before = earlier[before]
            earlier[suffix] = before
        top, length = low, lengths[members[0]]
        takers: dict[int, list[int]] = defaultdict(list)
        for suffix, times in Counter([earlier[suffix] for suffix in members]).items():
            if suffix >= 0:
                lengths[suffix] += times * length
                if end[group[suffix]] - group[suffix] > 1:
                    takers[times].append(suffix)
        for times in sorted(takers, reverse=True):  # those that take the word more often come later
            ends = {group[suffix]: end[group[suffix]] for suffix in takers[times]}
            for suffix in takers[times]:
                end[group[suffix]] -= 1
                old, new = place[suffix], end[group[suffix]]
                other = suffixes[new]
                suffixes[old], suffixes[new], place[other], place[suffix] = other, suffix, old, new
            firsts = {old: end[old] for old in ends}
            for suffix in takers[times]:
                group[suffix] = firsts[group[suffix]]
            for old, last in ends.items():
                end[firsts[old]] = last
    return lengths


def repeated_names(words: np.ndarray) -> list[np.ndarray]:
    """For 1, 2, 4, ... words, a number for the sequence from each place on, as long as any sequence repeats."""
    levels, width = [words], 1
    while 2 * width <= len(words):
        pairs = levels[-1][:-width] * np.int64(len(words) + 1) + levels[-1][width:]
        distinct, names = np.unique(pairs, return_inverse=True)
        if len(distinct) == len(pairs):
            break
        levels.append(names)
        width *= 2
    return levels


def common_words(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """Number of equal words from the places a and b on, to the right for step 1, to the left for -1."""
    total = np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        names, width = levels[level], 1 << level
        left = a + total if step > 0 else a - total - width + 1
        right = left + b - a
        inside = np.flatnonzero((left >= 0) & (right < len(names)))
        total[inside[names[left[inside]] == names[right[inside]]]] += width
    return total


def runs_of(words: np.ndarray) -> np.ndarray:
    """Start, length and period of each run of at least 2 * HALF words, by start and period."""
    words = np.unique(words, return_inverse=True)[1]
    levels, found = repeated_names(words), []
    places = np.arange(len(words))
    for ranks in (words, -words):
        periods = np.array(lyndon_lengths(ranks.tolist()))
        right = common_words(levels, places, places + periods, 1)
        left = common_words(levels, places - 1, places + periods - 1, -1)
        lengths = left + periods + right
        use = lengths >= np.maximum(2 * HALF, 2 * periods)
        found.append(np.column_stack([places - left, lengths, periods])[use])
    found = np.unique(np.concatenate(found), axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def repetitive_stretches(words: np.ndarray, texts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of the stretches that can hold runs, of words that stand in the numbered texts."""
    places, stretches = np.arange(len(words)), texts
    factors = mix(np.arange(1, HALF + 1, dtype=np.uint64)) | np.uint64(1)
    while len(places) >= 2 * HALF:
        starts = np.flatnonzero(stretches[: 1 - HALF] == stretches[HALF - 1 :])
        sums = mix(stretches[starts].astype(np.uint64))
        for i, factor in enumerate(factors):
            sums += mix(words[places[starts + i]].astype(np.uint64) + np.uint64(1)) * factor
        _, name, times = np.unique(sums, return_inverse=True, return_counts=True)
        starts = starts[times[name] > 1]
        covered = np.zeros(len(places) + 1, np.int64)
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + HALF, -1)
        covered = np.cumsum(covered[:-1]) > 0
        if covered.all():
            break
        places, stretches = places[covered], stretches[covered]
        borders = (np.diff(places) > 1) | (np.diff(stretches) != 0)
        stretches = np.concatenate([[0], np.cumsum(borders)])[: len(places)]
    else:
        return
    borders = np.flatnonzero(np.diff(stretches)) + 1
    for start, end in zip([0, *borders], [*borders, len(places)]):
        yield int(places[start]), int(places[end - 1]) + 1


def collapse_runs(docs: DataFrame, column: str = "text") -> DataFrame:
    """doc_id, runs and collapsed, the text without repetitions, of each document.

    Words are runs without ASCII white space, numbered from 0. A run is a stretch of at least 2 * HALF words and two periods
    that cannot be extended; its start, length and smallest period are given, by start and period. `collapsed` leaves out
    all words of a run after its first period and has one space between words. A null text counts as empty. Every row is
    taken by itself, also if its id is null or repeated; other columns of `docs` are ignored.
    """

    def collapsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [(text or "").encode().split() for text in batch.column("text").to_pylist()]
            numbers: dict[bytes, int] = defaultdict(count().__next__)
            words = np.fromiter((numbers[word] for text in texts for word in text), np.int64)
            firsts = np.cumsum([0, *map(len, texts)])
            runs: list[list[dict[str, int]]] = [[] for _ in texts]
            dropped = np.zeros(len(words), bool)
            for start, end in repetitive_stretches(words, np.repeat(np.arange(len(texts)), np.diff(firsts))):
                text = int(np.searchsorted(firsts, start, "right")) - 1
                for begin, length, period in runs_of(words[start:end]).tolist():
                    runs[text].append({"start": start + begin - int(firsts[text]), "length": length, "period": period})
                    dropped[start + begin + period : start + begin + length] = True
            kept = []
            for text, found, first in zip(texts, runs, firsts):
                if found:
                    text = [word for word, gone in zip(text, dropped[first : first + len(text)]) if not gone]
                kept.append(b" ".join(text).decode())
            columns = [batch.column("doc_id"), pa.array(runs, pa.list_(pa.struct({k: pa.int64() for k in ("start", "length", "period")}))), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", F.col(column).alias("text")).mapInArrow(collapsed, FOUND)
