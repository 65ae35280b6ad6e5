"""Corpus operators against plain versions of the same rules, on small rows that the tests make up."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random
import re
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starforge.llm import byte_bpe, crf, decontamination, language, licenses, line_templates, near_duplicates, quality, sharding, token_counts, top_k

WORDS = "the of and river stone light under over many small birds sing while rain falls on old green hills".split()
LONG = "  ".join(["Möwen fly\nover 12 hills!"] * 4000)
TEXTS = [
    None, "", " ", "\n\n", "One.", "They've we'll  you're it's ''s", "Στόχος ΟΔΟΣ é ﬁ <|endoftext|> x", "a\x1cb \x85 c", "same text twice here now", "same text twice here now",
    "Released under the MIT License. Apache License, Version 2.0; CC BY-NC 4.0", "x" * 5000 + "   end", LONG,
]
SCHEMA = "doc_id long, text string, score string, n_dropped string, component_id string, band string, chunk string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "s", "d", "c", "b", "k") for i, text in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ing", "ed"]) for _ in range(n))


def test_token_prefixes_match_the_library(docs, none):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    rows = {r.doc_id: r for r in token_counts.token_prefixes(docs, path).collect()}
    for i, text in enumerate(TEXTS):
        assert (rows[i].n_bytes, rows[i].n_tokens) == (len((text or "").encode()), count(text or ""))
    for i in (5, 7, 10):
        whole = token_counts.normalised(TEXTS[i])
        assert rows[i].prefix_tokens == [count(whole[: n + 1]) for n in range(len(whole))]
    assert token_counts.token_prefixes(none, path).count() == 0


def test_longest_prefix_fits_the_budget(docs):
    counted = token_counts.token_prefixes(docs, tokenizer_path("word_bpe_49k.json"))
    for row in counted.withColumn("fits", token_counts.longest_prefix(6)).collect():
        assert row.fits == max([i + 1 for i, n in enumerate(row.prefix_tokens) if n <= 6], default=0)


def test_encoding_matches_the_library_and_decodes_to_the_text(docs, none):
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert len(LONG) > byte_bpe.CHUNK
    for row in byte_bpe.decode(byte_bpe.encode(docs, path), path).collect():
        text = TEXTS[row.doc_id] or ""
        ids = np.array(library.encode_ordinary(text), "<u4")
        assert row.n_tokens == len(ids)
        assert hashlib.sha256(row.ids).digest() == hashlib.sha256(ids.tobytes()).digest()
        assert bytes(row.decoded) == text.encode()
    assert byte_bpe.encode(none, path).count() == 0


def test_long_rows_with_equal_ids_stay_apart(spark):
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    rows = [(None, LONG), (None, LONG), (None, LONG + " other"), (1, LONG), (1, LONG + " end")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r.doc_id, bytes(r.decoded).decode()) for r in byte_bpe.decode(byte_bpe.encode(table, path), path).collect()]
    assert sorted(found, key=str) == sorted(rows, key=str)


def test_long_texts_without_spaces_are_cut_at_punctuation(spark):
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        library = byte_bpe.tokens(file.read())
    text = "".join(random.Random(3).choices(["山川草木", "なつくさや", "。", "、", "don't", "x!'s", "(12)", "“é”"], k=50_000))
    for start in range(0, 40_000, 997):
        border = byte_bpe.BORDER.search(text, start).start()
        assert library.encode_ordinary(text[start:border]) + library.encode_ordinary(text[border : border + 50]) == library.encode_ordinary(text[start : border + 50])
    encoded = byte_bpe.encode(spark.createDataFrame([(1, text)], "doc_id long, text string"), path)
    assert np.frombuffer(encoded.collect()[0].ids, "<u4").tolist() == library.encode_ordinary(text)


def test_license_phrases_match_a_plain_search(docs, none):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    for row in licenses.scan_licenses(docs).collect():
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (TEXTS[row.doc_id] or "").translate(lower))
        places = [(i, label) for p, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(places), ",".join(sorted({label for _, label in places})))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
    assert licenses.scan_licenses(none).count() == 0


def test_license_templates_need_their_mandatory_words(spark):
    plain = lambda template: re.sub(r"\{.*?\}", "Some Body", re.sub(r"\[non.*?\]", "noninfringement", re.sub(r"\[(?!non).*?\] ?", "", template)))
    texts = {label: plain(template) for label, template in reversed(licenses.TEMPLATES) if len(template) > 500}
    changed = texts["mit"].replace("the software is provided", "the software shall be used for good not evil the software is provided")
    assert changed != texts["mit"] and {"mit", "isc", "zlib", "bsd-2-clause", "bsd-3-clause", "bsd-4-clause"} == set(texts)
    rows = [*texts.items(), ("", changed), ("", texts["isc"][:-9]), ("all-rights-reserved", "Copyright 2020 Some Body. All rights reserved."), ("", "all rights")]
    found = licenses.scan_licenses(spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string"))
    assert [r.labels for r in found.orderBy("doc_id").collect()] == [label for label, _ in rows]


def test_top_k_matches_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(top_k, "CANDIDATE_BLOCK", 40)
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 10)
    rng = np.random.default_rng(3)
    vectors = {i: rng.integers(-2, 3, rng.integers(0, 6)).astype(float).tolist() for i in range(150)}
    rows = [*vectors.items(), (900, None), (901, [1.0, None]), (902, [float("nan")]), (903, [float("inf")])]
    table = top_k.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 1)
    found = defaultdict(list)
    for row in top_k.top_k(table.where("id % 5 = 0"), table, 4).orderBy("query_id", "rank").collect():
        found[row.query_id].append((row.vec_id, row.score))
    assert set(found) == {i for i in vectors if i % 5 == 0}
    for query, best in found.items():
        scores = [(-int(sum(a * b for a, b in zip(vectors[query], v))), i) for i, v in vectors.items() if i != query]
        assert best == [(i, -score) for score, i in sorted(scores)[:4]]
    assert top_k.top_k(table.where("false"), table, 4).count() == 0


def test_shards_keep_their_documents_when_one_is_added(spark, docs, none):
    rows = sharding.assign_shards(spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text")), 24).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
        assert row["size"] == 10 and row.grown_shard in (row.shard, 24)
    assert len(slots) == 24 and max(map(len, slots.values())) < 2 * min(map(len, slots.values()))
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert any(row.grown_shard == 24 for row in rows)
    assert sharding.assign_shards(docs, 3).count() == len(TEXTS) and sharding.assign_shards(none, 24).count() == 0


def brute_components(texts, percent):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    sets = {}
    for i, text in texts.items():
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(lower))
        sets[i] = {tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and component[a] > component[b]:
                    component[a], changed = component[b], True
    return {i: (len(sets[i]), component[i]) for i in texts}


def test_near_duplicate_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    rng = random.Random(4)
    base = [sentence(rng, 90).split() for _ in range(3)]
    texts = dict(enumerate([*TEXTS[:10], *(sentence(rng, 12) for _ in range(20))]))
    for i in range(30, 150):  # edited copies of three texts, some too far from their source but near to each other
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(90)] = rng.choice(["alpha", "beta", "gamma"])
        texts[i] = " ".join(words)
    table = spark.createDataFrame([(i, t, "b") for i, t in texts.items()], "doc_id long, text string, band string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(table, 85).collect()}
    assert found == brute_components(texts, 85)
    assert near_duplicates.near_duplicates(table.where("false")).count() == 0


def test_components_of_a_chain(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in near_duplicates.components(links).collect()} == {0}


def test_recurring_lines_keep_their_first_place(spark, docs, none):
    rng = random.Random(8)
    template = "Posted by {} in the section for local news on day {} of the week"
    shared = sentence(rng, 60)
    texts = {i: "\n".join([f"start {sentence(rng, 15)}", template.format(name, i), shared, "The end."]) for i, name in enumerate(["ann", "bob", "carl"])}
    texts |= {3: None, 4: "", 5: f"{shared}\n{shared}", 6: "unique line\nThe end."}
    rows = {r.doc_id: r for r in line_templates.drop_recurring_lines(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()}
    assert {i: r.n_dropped for i, r in rows.items()} == {0: 0, 1: 2, 2: 2, 3: 0, 4: 0, 5: 2, 6: 0}
    assert rows[0].text == texts[0] and rows[3].text is None and rows[4].text == "" and rows[5].text == "" and rows[6].text == texts[6]
    assert rows[1].text == texts[1].split("\n")[0] + "\nThe end."
    assert line_templates.drop_recurring_lines(docs).count() == len(TEXTS) and line_templates.drop_recurring_lines(none).count() == 0


def without_templates(spark, texts, **options):
    rows = line_templates.drop_recurring_lines(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), **options).collect()
    return [r.text for r in sorted(rows, key=lambda r: r.doc_id)]


def test_passages_recur_wherever_they_stand_in_a_line(spark):
    rng = random.Random(9)
    passage = " ".join(f"{sentence(rng, 12)}." for _ in range(5))
    start, end = f"{sentence(rng, 14)}.", f"{sentence(rng, 13)}."
    assert without_templates(spark, [passage, f"{start} {passage} {end}"]) == [passage, f"{start} {end}"]


def test_lines_with_different_data_stay(spark):
    rng = random.Random(10)
    start, end = sentence(rng, 20), sentence(rng, 20)
    texts = ["12 45 7 88 9", "3 4 5 6 7", f"{start} {sentence(rng, 15)} {end}", f"{start} {sentence(rng, 15)} {end}"]
    assert without_templates(spark, texts) == texts


def test_short_lines_and_unspaced_scripts_recur(spark):
    chinese = "本网站的所有内容均受版权保护未经许可不得转载"
    assert without_templates(spark, [f"one\n{chinese}\nAll rights reserved", f"two\n{chinese}\nAll rights reserved"]) == [f"one\n{chinese}\nAll rights reserved", "two"]


def test_near_copies_stay_whole_where_asked(spark):
    rng = random.Random(11)
    lines, shared = [sentence(rng, 15) for _ in range(8)], sentence(rng, 16)
    texts = [f"{sentence(rng, 15)}\n{sentence(rng, 15)}\n{shared}", "\n".join([*lines, shared]), "\n".join([*lines[:7], sentence(rng, 15), shared])]
    assert without_templates(spark, texts, keep_near_copies=True) == [texts[0], *(text.removesuffix(f"\n{shared}") for text in texts[1:])]


def edit_distance(item, text):
    before = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        row = [i]
        for j, b in enumerate(text, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
        before = row
    return min(before)


def test_leaks_are_those_within_the_edit_budget(spark, docs, none):
    rng = random.Random(6)
    items = [(i, sentence(rng, 18)) for i in range(12)]
    texts, wanted = [], set()
    for n in range(40):
        item, letters = rng.randrange(12), list(items[n % 12][1])
        item = n % 12
        for _ in range(rng.randint(0, 10)):
            place = rng.randrange(len(letters))
            letters[place : place + rng.choice([0, 1])] = rng.choice(["", "q", "z"])
        texts.append((n, sentence(rng, rng.choice([1, 20])) + " " + "".join(letters).upper() + "\n" + sentence(rng, 5)))
        if edit_distance(items[item][1], texts[-1][1].lower().replace("\n", " ")) <= int(decontamination.EDITS * len(items[item][1])):
            wanted.add((n, item))
    benchmark = spark.createDataFrame([*items, (99, None), (98, "short")], "item_id long, text string")
    table = spark.createDataFrame(texts, "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table, benchmark).collect()}
    assert found == wanted and wanted
    assert {r.doc_id for r in decontamination.drop_contaminated(table, benchmark).collect()} == set(range(40)) - {doc for doc, _ in wanted}
    assert decontamination.drop_contaminated(docs, benchmark).count() == len(TEXTS)
    assert decontamination.find_leaks(none, benchmark).count() == 0 and decontamination.find_leaks(docs, benchmark.where("false")).count() == 0


def test_repetitive_texts_are_counted_in_bounded_memory():
    index = decontamination.index_of([1, 2], ["-" * 200, "a passage that stands nowhere else in here"])
    tracemalloc.start()
    leaks = decontamination.leaks_in(pa.array(["-" * 300_000, "text"]), index)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 400 << 20 and {(row, item) for row, item, *_ in leaks} == {(0, 1)}


def test_quality_and_language_hold_on_unseen_texts(spark, small_dir, docs, none):
    table = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    model = quality.fit_quality(table, labels.where(~quality.in_fold("doc_id", 4, 2)))
    unseen = quality.score_quality(table, model).join(labels.where(quality.in_fold("doc_id", 4, 2)), "doc_id").collect()
    assert np.mean([(r.score >= 0.7) == (r.quality == 1) for r in unseen]) > 0.95
    odd = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert odd[0] == odd[1] == 0 and len(odd) == len(TEXTS) and all(0 <= s <= 1 for s in odd.values())
    assert quality.keep_good(docs, model, 0.0).columns == docs.columns and quality.keep_good(none, model, 0.5).count() == 0

    voices = language.fit_language(table.where(~quality.in_fold("doc_id", 3, 1)))
    unseen = language.detect_language(table, voices).join(table.where(quality.in_fold("doc_id", 3, 1)), "doc_id").where("lang is not null").collect()
    assert np.mean([r.lang_pred == r.lang for r in unseen]) > 0.95
    odd = {r.doc_id: r.lang_pred for r in language.detect_language(docs, voices).collect()}
    assert [odd[i] for i in range(4)] == ["und"] * 4 and odd[12] in voices.languages
    assert language.detect_language(none, voices).count() == 0


def test_label_probabilities_match_all_paths_and_do_not_change_at_cuts():
    rng = np.random.default_rng(5)
    transitions, scores = rng.normal(size=(3, 3)), rng.normal(size=(60, 3))
    weights = {path: np.exp(scores[range(7), path].sum() + transitions[path[:-1], path[1:]].sum()) for path in itertools.product(range(3), repeat=7)}
    expected = np.zeros((7, 3))
    for path, weight in weights.items():
        expected[range(7), path] += weight / sum(weights.values())
    assert np.allclose(crf.forward_backward(scores[:7], np.array([0, 7]), transitions)[0], expected)
    firsts = np.array([0, 0, 7, 8, 40, 40, 60])
    whole = crf.forward_backward(scores, firsts, transitions)[0]
    for span in (1, 3, 8, 32, 100):
        assert np.allclose(crf.label_probabilities(scores, firsts, transitions, span), whole)


def test_rare_languages_are_learned(spark):
    texts = [(i, "rare" if i % 500 == 7 else "common", ("zu wo ki " if i % 500 == 7 else "the old river ") * 5) for i in range(3000)]
    assert language.fit_language(spark.createDataFrame(texts, "doc_id long, lang string, text string"), 40).languages == ("common", "rare")


def test_rows_without_an_id_or_with_a_repeated_one(spark):
    rows = [(None, "no id here"), (None, "no id here"), (1, "one and the same text"), (1, "one and the same text"), (2, "a text of its own")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in corpus_pipeline.keep_one_of_near_duplicates(spark, table, "").collect()]
    assert sorted(found, key=str) == sorted([*rows[:3], rows[4]], key=str)
    groups = [tuple(r) for r in near_duplicates.near_duplicates(table).collect()]
    assert sorted(groups, key=str) == sorted([(None, 1, None)] * 2 + [(1, 1, 1)] * 2 + [(2, 1, 2)], key=str)


def test_batches_of_text_keep_every_row():
    batch = pa.RecordBatch.from_pydict({"text": ["a" * 10, None, "", "b" * 30, "c"]})
    from starforge.llm.text import small_batches

    assert [t for part in small_batches([batch], size=12) for t in part.column("text").to_pylist()] == batch.column("text").to_pylist()
