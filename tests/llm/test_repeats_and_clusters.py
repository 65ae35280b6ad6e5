"""Periodic runs, repeated strings and centroid clustering against plain versions, on rows that the tests make up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from starforge.llm import centroids, periodic_runs, suffix_repeats

WORDS = "the of and river stone light under over many small birds sing".split()


def plain_lyndon(ranks):
    ends = []
    for i in range(len(ranks)):
        end = i + 1
        while end < len(ranks) and ranks[end:] > ranks[i:]:
            end += 1
        ends.append(end - i)
    return ends


def plain_runs(words):
    periods = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > i and end - i + q >= max(12, 2 * q):
                periods.setdefault((i, end - i + q), q)
            i = max(end, i + 1)
    return sorted(((start, length, q) for (start, length), q in periods.items()), key=lambda run: (run[0], run[2]))


def repetitive(rng):
    if rng.random() < 0.5:
        return [rng.randrange(3) for _ in range(rng.randint(1, 40))]
    words = ([rng.randrange(4) for _ in range(rng.randint(1, 8))] * 40)[: rng.randint(1, 40)]
    words[rng.randrange(len(words))] = rng.randrange(4)
    return words


def test_lyndon_words_match_their_definition():
    rng = random.Random(1)
    for _ in range(1500):
        words = repetitive(rng)
        assert periodic_runs.lyndon_lengths(words) == plain_lyndon(words)


def test_runs_and_collapsed_texts_match_a_plain_search(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "once", "a\x1cb " * 20, "Ab ab " * 9]
    texts += [rng.choice([" ", "  ", "\n"]).join([*(WORDS[w] for w in repetitive(rng)), "end", *(WORDS[w] for w in repetitive(rng))]) for _ in range(150)]
    table = spark.createDataFrame([(i if i % 9 else None, t, "r") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs.collapse_runs(table).collect()]
    wanted = []
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain_runs(words)
        gone = {place for start, length, q in runs for place in range(start + q, start + length)}
        wanted.append((i if i % 9 else None, runs, b" ".join(w for n, w in enumerate(words) if n not in gone).decode()))
    assert sorted(found, key=str) == sorted(wanted, key=str)
    assert any(len(runs) > 1 for _, runs, _ in wanted) and periodic_runs.collapse_runs(table.where("false")).count() == 0


def test_suffixes_are_sorted_by_their_prefixes():
    rng = np.random.default_rng(1)
    for _ in range(1500):
        values, depth = rng.integers(1, rng.integers(2, 5), rng.integers(1, 60)), int(rng.integers(1, 30))
        order = suffix_repeats.suffix_order(values, depth).tolist()
        prefixes = [values[i : i + depth].tolist() for i in order]
        assert sorted(order) == list(range(len(values))) and prefixes == sorted(prefixes)


def plain_repeats(docs):
    width = suffix_repeats.WIDTH
    first, found = {}, {}
    for doc_id, text in sorted(docs.items()):
        data = (text or "").encode()
        for i in range(len(data) - width + 1):
            first.setdefault(data[i : i + width], doc_id)
    for doc_id, text in docs.items():
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - width + 1):
            if first[data[i : i + width]] < doc_id:
                gone |= set(range(i, i + width))
        found[doc_id] = (len(data), len(gone), sum(i - 1 not in gone for i in gone), bytes(b for i, b in enumerate(data) if i not in gone))
    return found


@pytest.mark.parametrize("block", [1 << 21, 3000])
def test_repeated_strings_go_from_later_documents(spark, monkeypatch, block):
    monkeypatch.setattr(suffix_repeats, "BLOCK", block)
    rng = random.Random(3)
    sentence = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    passages = [*(sentence(rng.randint(8, 40)) for _ in range(10)), "-" * 300, "é" * 60, "ab" * 100, "x" * 49]
    docs = {-5: None, 0: "", 1: "-" * 51}
    for i in range(2, 150):
        parts = [rng.choice(passages)[rng.randint(0, 5) :] + rng.choice(["", " ", "\n"]) for _ in range(rng.randint(0, 4))]
        docs[3 * i] = rng.choice([*docs.values()]) if rng.random() < 0.2 else sentence(rng.randint(0, 20)).join(parts)
    table = spark.createDataFrame([(i, t, "v") for i, t in docs.items()], "doc_id long, text string, version string").repartition(4)
    found = {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in suffix_repeats.remove_repeats(table).collect()}
    assert found == plain_repeats(docs)


def test_rows_with_null_or_equal_ids_keep_their_texts(spark):
    text = "a sentence that is long enough to be found again elsewhere"
    table = spark.createDataFrame([(None, text), (None, text), (1, text), (1, text), (1, f"{text} more"), (2, text)], "doc_id long, text string")
    found = [(r.doc_id, r.n_removed) for r in suffix_repeats.remove_repeats(table).collect()]
    assert sorted(found, key=str) == [(1, 0), (1, 0), (1, 0), (2, len(text)), (None, 0), (None, 0)]
    assert suffix_repeats.remove_repeats(table.where("false")).count() == 0


def plain_clusters(rows, count, rounds):
    order = sorted((i for i, (vec_id, _) in enumerate(rows) if vec_id is not None), key=lambda i: hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest())
    vectors = np.array([vector for _, vector in rows])
    centers = vectors[order[:count]].copy()
    for number in range(rounds + 1):
        distances = ((vectors[:, None] - centers) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for center in set(nearest.tolist()) if number < rounds else ():
            centers[center] = vectors[nearest == center].sum(axis=0) // (nearest == center).sum()
    lowest = distances.min(axis=1)
    return [(rows[i][0], int(c), int(lowest[i]), int(lowest[nearest == c].sum()), int(lowest.sum()), centers[c].tolist()) for i, c in enumerate(nearest)]


def test_clusters_match_distances_computed_anew(spark):
    rng = np.random.default_rng(5)
    rows = [(i if i % 20 else None, rng.integers(-9, 9, 6).tolist()) for i in range(300)]
    rows += rows[:30]  # repeated rows, ties included
    table = spark.createDataFrame([(i, v, "c") for i, v in rows], "id long, weights array<long>, cluster string")
    for count, rounds in ((7, 3), (400, 1), (1, 0)):
        found = [tuple(r) for r in centroids.cluster_vectors(table.dropDuplicates(["id", "weights"]) if count == 400 else table, count, rounds).collect()]
        wanted = plain_clusters(rows[:300] if count == 400 else rows, count, rounds)
        assert sorted(found, key=str) == sorted(wanted, key=str)
    assert centroids.cluster_vectors(table.where("false"), 4, 3).count() == 0
    with pytest.raises(Exception, match="too large for exact distances"):
        centroids.cluster_vectors(spark.createDataFrame([(1, [1 << 40])], "id long, weights array<long>"), 1, 0)
