"""The joins that tie plays to the song catalogue, and the football denormalisation.

The four play matchers answer "which song was this play?" in different ways
and return different rows, so each is its own function.

Plays carry ``song``, ``artist`` and ``length``; song records carry
``title``, ``artist_name``, ``duration``, ``song_id`` and ``artist_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _recording(title: str, artist: str, seconds: Column) -> Column:
    """16 bytes that stand for a title, an artist name and a length, NULL if any is. Joins on them need not move the values."""
    length = (seconds + F.lit(0.0)).cast("string")  # the sum turns -0.0 into 0.0
    return F.unhex(F.md5(F.concat(F.length(title).cast("string"), F.lit(":"), title, artist, F.lit(":"), length)))


def join_on_artist(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Inner join on artist name alone: a play repeats once per song record of that artist."""
    cat = songs.select(F.col("artist_name").alias("__artist_name"), "song_id", "artist_id")
    return plays.join(cat, plays["artist"] == cat["__artist_name"], "inner").drop("__artist_name")


def join_exact_song(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Inner join on title, artist name and exact duration. Unmatched plays are dropped."""
    plays = plays.withColumn("__recording", _recording("song", "artist", F.col("length")))
    cat = songs.select(_recording("title", "artist_name", F.col("duration")).alias("__recording"), "song_id", "artist_id")
    return plays.join(cat, "__recording", "inner").drop("__recording")


def join_left_rounded(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Left join on title, artist name and both durations rounded to whole seconds
    (halves away from zero). Unmatched plays keep NULL ids; several matches repeat the play."""
    plays = plays.withColumn("__recording", _recording("song", "artist", F.round("length", 0)))
    cat = songs.select(_recording("title", "artist_name", F.round("duration", 0)).alias("__recording"), "song_id", "artist_id")
    return plays.join(cat, "__recording", "left").drop("__recording")


def join_lookup_first(plays: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Exactly one row per play: the smallest (song_id, artist_id) among song and artist
    dimension rows with the play's title, artist name and exact duration, else NULLs.

    The candidates are reduced to one row per lookup key before the join, so the
    join cannot multiply plays.
    """
    candidates = (
        songs.select("song_id", "title", "artist_id", "duration")
        .join(artists.select("artist_id", "name"), "artist_id")
        .groupBy("title", "name", "duration")
        .agg(F.min(F.struct("song_id", "artist_id")).alias("__pick"))
        .select(
            _recording("title", "name", F.col("duration")).alias("__recording"),
            F.col("__pick.song_id").alias("song_id"),
            F.col("__pick.artist_id").alias("artist_id"),
        )
    )
    plays = plays.withColumn("__recording", _recording("song", "artist", F.col("length")))
    return plays.join(candidates, "__recording", "left").drop("__recording")


def join_left_chain(players: DataFrame, appearances: DataFrame, game_events: DataFrame) -> DataFrame:
    """Players left-joined to appearances on ``player_id``, then to events on
    ``(player_id, game_id)``; ``player_id`` and ``game_id`` appear once.

    Appearances are joined to their events first (a near-unique key). A player
    with many appearances would make the outer join's non-preserved side
    skewed, which adaptive execution cannot split, so the outer join is written
    as an inner join (whose skewed partitions can be split) plus the players
    that have no appearance at all, found with an anti join against the
    pre-aggregated set of player ids.
    """
    with_events = appearances.join(game_events, ["player_id", "game_id"], "left")
    matched = players.join(with_events, "player_id", "inner")
    appearing = appearances.select("player_id").distinct()
    unmatched = players.join(appearing, "player_id", "left_anti")
    wide = matched.unionByName(unmatched, allowMissingColumns=True)
    ordered = (
        ["player_id", "game_id"]
        + [c for c in players.columns if c != "player_id"]
        + [c for c in appearances.columns if c not in ("player_id", "game_id")]
        + [c for c in game_events.columns if c not in ("player_id", "game_id")]
    )
    return wide.select(*ordered)
