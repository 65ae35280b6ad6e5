"""Text repair, lines set aside, refreshes after late input, and the comparison and recommendation reports."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from starforge.models import football, listening
from starforge.operators.quality import DataQualityError
from starforge.plans import football as football_plans
from tests.conftest import assert_same_rows, duck_rows


def repaired(text):
    while text is not None and any(c > "\x7f" for c in text) and all(c <= "\xff" for c in text):
        try:
            text = text.encode("latin-1").decode()
        except UnicodeDecodeError:
            break
    return text


def test_players_are_compared_with_their_position(spark, small_dir):
    assert_same_rows(football_plans.player_peer_comparison(spark, small_dir), duck_rows(small_dir, football.PLAYER_PEER_COMPARISON_SQL))


def test_listeners_get_unheard_artists_of_their_taste(spark):
    # Made-up plays: sessions of two kinds of music, and listeners who know all but one artist of theirs.
    rows = [(s, str(100 + s), f"{'rock' if s % 2 else 'jazz'} {a}") for s in range(12) for a in range(4)]
    rows += [(20, "1", f"rock {a}") for a in range(3)] + [(21, "2", f"jazz {a}") for a in (0, 2, 3)] + [(21, "2", "rock 0"), (22, "", "rock 1")]
    log = spark.createDataFrame(rows, "sessionId long, userId string, artist string").withColumn("page", F.lit("NextSong")).withColumn("ts", F.lit(1))
    found = listening.recommend_artists(log).collect()
    assert {r.user_id: r.artist for r in found if r.rank == 1 and r.user_id < 100} == {1: "rock 3", 2: "jazz 1"}
    assert not {(str(r.user_id), r.artist) for r in found} & {(user, artist) for _, user, artist in rows}
