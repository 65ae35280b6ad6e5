"""Music star builders against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from starforge.models import music


def test_lake_plays_are_numbered_without_their_texts(spark, monkeypatch):
    # Plays made up for the test: one has no session, one arrives twice; their artist has two songs.
    play = "page string, sessionId long, itemInSession long, ts long, userId string, level string, location string, userAgent string, artist string"
    rows = [("NextSong", session, 0, ts, "7", "free", "here", "agent", "A") for session, ts in ((None, 5), (1, 5), (1, 5))]
    songs = spark.createDataFrame([("A", "S1", "A1"), ("A", "S2", "A1")], "artist_name string, song_id string, artist_id string")
    numbered, number = [], music.sequence_key
    monkeypatch.setattr(music, "sequence_key", lambda df, *args, **options: numbered.append(df.columns) or number(df, *args, **options))
    fact = music.fact_songplays_lake(spark.createDataFrame(rows, play), songs).collect()
    assert sorted((r.songplay_id, r.session_id, r.song_id, r.user_agent) for r in fact) == [
        (i, session, song, "agent") for i, (session, song) in enumerate([(None, "S1"), (None, "S2"), (1, "S1"), (1, "S1"), (1, "S2"), (1, "S2")])]
    assert not {"location", "userAgent"} & set(numbered[0])
