"""Session reports against DuckDB and, with small blocks, against themselves; spelling matches against brute force."""

from __future__ import annotations

import random
import re

import pytest

from starforge.models import listening
from starforge.operators.spelling import closest_pairs
from starforge.plans import activity as plans
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (plans.song_at_thumbs_up, listening.SONG_AT_THUMBS_UP_SQL),
    (plans.peak_concurrent_sessions, listening.PEAK_CONCURRENT_SESSIONS_SQL),
    (plans.upgrade_paths, listening.UPGRADE_PATHS_SQL),
    (plans.related_artists, listening.RELATED_ARTISTS_SQL),
    (plans.play_totals, listening.PLAY_TOTALS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, small_dir, query, sql):
    assert_same_rows(query(spark, small_dir), duck_rows(small_dir, sql))


def test_long_sessions_are_handled_in_blocks(spark, small_dir):
    log = spark.read.parquet(f"{small_dir}/log_data.parquet")
    assert_same_rows(listening.song_at_thumbs_up(log, item_block=3), duck_rows(small_dir, listening.SONG_AT_THUMBS_UP_SQL))
    assert_same_rows(listening.related_artists(log, artist_block=3), duck_rows(small_dir, listening.RELATED_ARTISTS_SQL))
    pages = ("Roll Advert", "Upgrade", "Submit Upgrade")
    assert_same_rows(listening.page_paths(log, pages, item_block=2), duck_rows(small_dir, listening.UPGRADE_PATHS_SQL))


def test_sessions_that_touch_are_open_together(spark):
    hour = 3_600_000
    rows = [(1, 10), (1, hour), (2, hour), (2, 3 * hour + 5), (3, 5 * hour - 1), (4, 5 * hour)]
    log = spark.createDataFrame(rows, "sessionId long, ts long")
    found = {r.hour_start.hour: r.peak_sessions for r in listening.peak_concurrent_sessions(log).collect()}
    assert found == {0: 1, 1: 2, 2: 1, 3: 1, 4: 1, 5: 1}


def test_a_page_that_stands_twice_needs_two_events(spark):
    log = spark.createDataFrame([(1, 0, "A"), (1, 0, "A"), (2, 0, "A"), (2, 5, "A"), (2, 7, "B"), (3, 1, "B"), (3, 2, "A")], "sessionId long, itemInSession long, page string")
    assert [tuple(r) for r in listening.page_paths(log, ("A", "A", "B", "C")).orderBy("step").collect()] == [(1, "A", 3), (2, "A", 1), (3, "B", 1), (4, "C", 0)]


def edit_distance(a, b):
    before = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        before = row
    return before[-1]


def test_closest_pairs_match_brute_force(spark):
    rng = random.Random(5)
    word = lambda low, high: "".join(rng.choice("abé") for _ in range(rng.randint(low, high)))
    known = {(word(0, 5), word(0, 7)) for _ in range(150)}
    wanted = {(word(0, 5), word(0, 7)) for _ in range(150)} - known
    expected = []
    for a, b in wanted:
        near = [(edit_distance(a, c) + edit_distance(b, d), c, d) for c, d in known]
        expected += [(a, b, c, d, edits) for edits, c, d in near if edits == min(near)[0] and edits <= 2]
    found = closest_pairs(spark.createDataFrame([*wanted], "a string, b string"), spark.createDataFrame([*known], "c string, d string"), ("a", "b"), ("c", "d"))
    assert sorted(tuple(r) for r in found.select("a", "b", "c", "d", "edits").collect()) == sorted(expected)
    assert expected


def test_artist_numbers_follow_the_names(spark):
    # Names made up for this test, some of them alike in their first letters.
    names = ["The Bb", "The Ba", "the Ba", "Émile", "Emile", "", "Z", "😀", "￮", "The B"]
    log = spark.createDataFrame([(1, i, "NextSong", name) for i, name in enumerate([*names, *names, None])], "sessionId long, itemInSession long, page string, artist string")
    assert {r.artist: r.number for r in listening._numbered_artists(log).collect()} == {name: i for i, name in enumerate(sorted(names))}


def test_names_do_not_travel_with_pairs_of_artists(spark, small_dir):
    log = spark.read.parquet(f"{small_dir}/log_data.parquet")
    assert "string" not in dict(listening._most_shared(log, listening._numbered_artists(log), 2).dtypes).values()


def test_texts_do_not_travel_with_their_keys(spark):
    one, other = spark.createDataFrame([("a", "b")], "a string, b string"), spark.createDataFrame([("a", "bc")], "c string, d string")
    plan = closest_pairs(one, other, ("a", "b"), ("c", "d"))._jdf.queryExecution().executedPlan().toString()
    kept = re.findall(r"\), \[([^\[\]]*)\], false, \[key#", plan)
    assert kept and all(re.fullmatch(r"__(wanted|known)#\d+L", columns) for columns in kept)
