"""The play-to-song matchers on rows built for the test, checked by brute force."""

from __future__ import annotations

from starforge.operators.matching import (
    join_exact_song,
    join_left_rounded,
    join_lookup_first,
    join_on_artist,
)

# Made-up plays and songs: no match, one match, two matches, a match only after rounding.
PLAYS = [("p1", "Tune", "Ann", 200.4), ("p2", "Song", "Bob", 100.0), ("p3", "Gone", "Ann", 10.0),
         ("p4", "Song", "Bob", 99.6)]
SONGS = [("S1", "Tune", "A1", "Ann", 200.0), ("S2", "Song", "B1", "Bob", 100.0),
         ("S3", "Song", "B2", "Bob", 100.0), ("S4", "Other", "A1", "Ann", 50.0)]


def _frames(spark):
    plays = spark.createDataFrame(PLAYS, "play string, song string, artist string, length double")
    songs = spark.createDataFrame(SONGS, "song_id string, title string, artist_id string, "
                                         "artist_name string, duration double")
    return plays, songs


def _brute(rule, keep_unmatched):
    out = []
    for play, song, artist, length in PLAYS:
        hits = [(sid, aid) for sid, title, aid, name, dur in SONGS if rule(song, artist, length, title, name, dur)]
        out += [(play, sid, aid) for sid, aid in hits] or ([(play, None, None)] if keep_unmatched else [])
    return sorted(out, key=str)


def _rows(df):
    return sorted(((r.play, r.song_id, r.artist_id) for r in df.collect()), key=str)


def test_artist_only(spark):
    plays, songs = _frames(spark)
    assert _rows(join_on_artist(plays, songs)) == _brute(lambda s, a, l, t, n, d: a == n, False)


def test_exact(spark):
    plays, songs = _frames(spark)
    assert _rows(join_exact_song(plays, songs)) == _brute(
        lambda s, a, l, t, n, d: (s, a, l) == (t, n, d), False)


def test_rounded_keeps_every_play(spark):
    plays, songs = _frames(spark)
    def half_up(x):
        return int(x + 0.5)

    assert _rows(join_left_rounded(plays, songs)) == _brute(
        lambda s, a, l, t, n, d: (s, a, half_up(l)) == (t, n, half_up(d)), True)


def test_lookup_gives_one_row_per_play(spark):
    plays, songs = _frames(spark)
    dims_songs = songs.select("song_id", "title", "artist_id", "duration")
    artists = songs.selectExpr("artist_id", "artist_name AS name").distinct()
    got = _rows(join_lookup_first(plays, dims_songs, artists))
    assert got == sorted([("p1", None, None), ("p2", "S2", "B1"), ("p3", None, None), ("p4", None, None)], key=str)
