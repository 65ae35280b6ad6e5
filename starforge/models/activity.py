"""Listening-activity reports over the raw log and the song catalogue.

A *play event* is a distinct ``(sessionId, itemInSession)`` among play rows:
rows sharing that pair are copies of one delivered event, so repeats count
once. Dates and hours are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.time import epoch_to_timestamp
from starforge.models.music import HOUR_MS, play_events, plays


def _utc_date(ts="ts"):
    return F.to_date(epoch_to_timestamp(ts, "ms"))


def distinct_events(log: DataFrame) -> DataFrame:
    """One row per delivered event ``(sessionId, itemInSession)``, copies dropped."""
    return log.dropDuplicates(["sessionId", "itemInSession"])


def song_play_counts(log: DataFrame) -> DataFrame:
    """Play events and distinct listeners per (song, artist) as logged."""
    return play_events(log).groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("userId").alias("listeners"))


SONG_PLAY_COUNTS_SQL = """
SELECT song, artist, count(*) AS plays, count(DISTINCT userId) AS listeners
FROM (SELECT DISTINCT ON (sessionId, itemInSession) * FROM log_data WHERE page = 'NextSong')
GROUP BY song, artist
"""


def top_artists_by_listeners(log: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` artists with the most distinct listeners (then most plays, then smallest
    name), ranked from 1. Aggregation is distributed; only the top-n is ordered."""
    per_artist = play_events(log).groupBy("artist").agg(
        F.count_distinct("userId").alias("listeners"), F.count(F.lit(1)).alias("plays"))
    order = [F.col("listeners").desc(), F.col("plays").desc(), F.col("artist").asc()]
    top = per_artist.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "artist", "listeners", "plays")


TOP_ARTISTS_BY_LISTENERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY listeners DESC, plays DESC, artist) AS INTEGER) AS rank,
       artist, listeners, plays
FROM (SELECT artist, count(DISTINCT userId) AS listeners, count(*) AS plays
      FROM (SELECT DISTINCT ON (sessionId, itemInSession) * FROM log_data WHERE page = 'NextSong')
      GROUP BY artist)
ORDER BY listeners DESC, plays DESC, artist LIMIT 20
"""


def plays_by_hour_and_level(log: DataFrame) -> DataFrame:
    """Play events per UTC hour of day and subscription level."""
    return play_events(log).groupBy(
        F.hour(epoch_to_timestamp("ts", "ms")).cast("int").alias("hour"), "level"
    ).agg(F.count(F.lit(1)).alias("plays"))


PLAYS_BY_HOUR_AND_LEVEL_SQL = """
SELECT CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour, level, count(*) AS plays
FROM (SELECT DISTINCT ON (sessionId, itemInSession) * FROM log_data WHERE page = 'NextSong')
GROUP BY 1, 2
"""


def daily_active_users(log: DataFrame) -> DataFrame:
    """Per UTC day: distinct signed-in users, distinct paying users and play events."""
    events = distinct_events(log)
    signed_in = F.col("userId") != F.lit("")
    return events.groupBy(_utc_date().alias("activity_date")).agg(
        F.count_distinct(F.when(signed_in, F.col("userId"))).alias("active_users"),
        F.count_distinct(F.when(signed_in & (F.col("level") == "paid"), F.col("userId"))).alias("paid_users"),
        F.count_if(F.col("page") == "NextSong").alias("plays"),
    )


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS activity_date,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS active_users,
       count(DISTINCT CASE WHEN userId <> '' AND level = 'paid' THEN userId END) AS paid_users,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN (sessionId, itemInSession) END) AS plays
FROM log_data GROUP BY 1
"""


def session_summary(log: DataFrame) -> DataFrame:
    """One row per session: owner, distinct events and plays, first and last time, duration."""
    events = distinct_events(log)
    summary = events.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.max(F.nullif(F.col("userId"), F.lit(""))).cast("int").alias("user_id"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("page") == "NextSong").alias("plays"),
        F.min("ts").alias("__first"),
        F.max("ts").alias("__last"),
    )
    return summary.select(
        "session_id", "user_id", "events", "plays",
        epoch_to_timestamp("__first", "ms").alias("first_ts"),
        epoch_to_timestamp("__last", "ms").alias("last_ts"),
        ((F.col("__last") - F.col("__first")) / F.lit(1000.0)).alias("duration_seconds"),
    )


SESSION_SUMMARY_SQL = """
SELECT sessionId AS session_id, CAST(max(NULLIF(userId, '')) AS INTEGER) AS user_id,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       make_timestamp(min(ts) * 1000) AS first_ts, make_timestamp(max(ts) * 1000) AS last_ts,
       (max(ts) - min(ts)) / 1000.0 AS duration_seconds
FROM (SELECT DISTINCT ON (sessionId, itemInSession) * FROM log_data)
GROUP BY sessionId
"""


def user_level_history(log: DataFrame, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Each user's subscription level as validity intervals, one row per run of equal level.

    Runs are found without a window over a whole user, which would put a user
    owning a large share of the log into one task. Rows are ordered within
    (user, time bucket) partitions; a per-bucket summary (one row per user and
    bucket) carries the level and row count across bucket borders. Only run
    starts, a small fraction of the rows, are then ordered per user.
    """
    order = ["ts", "sessionId", "itemInSession"]
    rows = (
        distinct_events(log.where(F.col("userId") != F.lit("")))
        .select(F.col("userId").cast("int").alias("user_id"), "level", *order)
        .withColumn("__bucket", F.floor(F.col("ts") / F.lit(bucket_ms)))
    )
    local = Window.partitionBy("user_id", "__bucket").orderBy(*order)
    rows = rows.withColumn("__prev", F.lag("level").over(local)).withColumn("__pos", F.row_number().over(local))

    buckets = rows.groupBy("user_id", "__bucket").agg(
        F.count(F.lit(1)).alias("__n"),
        F.max(F.struct(*order, "level")).alias("__last"),
    )
    across = Window.partitionBy("user_id").orderBy("__bucket")
    buckets = buckets.select(
        "user_id", "__bucket",
        F.lag("__last.level").over(across).alias("__prev_bucket_level"),
        F.coalesce(F.sum("__n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("__offset"),
        F.sum("__n").over(Window.partitionBy("user_id")).alias("__total"),
    )
    positioned = rows.join(buckets, ["user_id", "__bucket"]).select(
        "user_id", "level", "ts",
        (F.col("__offset") + F.col("__pos")).alias("__g"),
        "__total",
        F.when(F.col("__pos") == 1, F.col("__prev_bucket_level")).otherwise(F.col("__prev")).alias("__before"),
    )
    starts = positioned.where(F.col("__before").isNull() | (F.col("__before") != F.col("level")))
    per_user = Window.partitionBy("user_id").orderBy("__g")
    return starts.select(
        "user_id", "level",
        epoch_to_timestamp("ts", "ms").alias("valid_from"),
        epoch_to_timestamp(F.lead("ts").over(per_user), "ms").alias("valid_to"),
        (F.coalesce(F.lead("__g").over(per_user), F.col("__total") + 1) - F.col("__g")).alias("events"),
    )


USER_LEVEL_HISTORY_SQL = """
WITH r AS (
  SELECT CAST(userId AS INTEGER) AS user_id, level, ts, sessionId, itemInSession
  FROM (SELECT DISTINCT ON (sessionId, itemInSession) * FROM log_data WHERE userId <> '')),
f AS (
  SELECT *, CASE WHEN lag(level) OVER w IS DISTINCT FROM level THEN 1 ELSE 0 END AS s
  FROM r WINDOW w AS (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession)),
g AS (
  SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession
                         ROWS UNBOUNDED PRECEDING) AS seg FROM f),
segs AS (
  SELECT user_id, seg, arg_min(level, (ts, sessionId, itemInSession)) AS level,
         min((ts, sessionId, itemInSession))[1] AS first_ts, count(*) AS events
  FROM g GROUP BY user_id, seg)
SELECT user_id, level, make_timestamp(first_ts * 1000) AS valid_from,
       make_timestamp(lead(first_ts) OVER (PARTITION BY user_id ORDER BY seg) * 1000) AS valid_to,
       events
FROM segs
"""


def log_duplicate_report(log: DataFrame) -> DataFrame:
    """Per UTC day: log rows, distinct events and rows that repeat an event already delivered."""
    per_event = log.groupBy(_utc_date().alias("event_date"), "sessionId", "itemInSession").agg(
        F.count(F.lit(1)).alias("__copies"))
    return per_event.groupBy("event_date").agg(
        F.sum("__copies").cast("bigint").alias("log_rows"),
        F.count(F.lit(1)).alias("events"),
    ).withColumn("repeated_rows", F.col("log_rows") - F.col("events"))


LOG_DUPLICATE_REPORT_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS event_date, count(*) AS log_rows,
       count(DISTINCT (sessionId, itemInSession)) AS events,
       count(*) - count(DISTINCT (sessionId, itemInSession)) AS repeated_rows
FROM log_data GROUP BY 1
"""


def approx_daily_listeners(log: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per UTC day, a HyperLogLog estimate of distinct listeners among plays.

    The DataSketches HLL sketch keeps a sparse coupon list while a day has few
    listeners (practically exact there) and switches to ``2**lg_config_k``
    registers beyond that; ``lg_config_k=14`` gives a relative standard error
    near 0.8%, keeping estimates well inside a 5% bound. Sketches merge
    map-side, so a day's shuffle is one small sketch per task, not one row per
    listener.
    """
    return plays(log).groupBy(_utc_date().alias("play_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userId", lg_config_k)).cast("double").alias("listeners"))




def approx_session_play_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Number of sessions with plays and approximate median and 90th percentile of play
    events per session. ``accuracy`` bounds the rank error to ``1/accuracy`` of the count."""
    per_session = play_events(log).groupBy("sessionId").agg(F.count(F.lit(1)).alias("n"))
    return per_session.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx("n", [0.5, 0.9], accuracy).alias("__q"),
    ).select("sessions", F.col("__q")[0].cast("double").alias("p50"), F.col("__q")[1].cast("double").alias("p90"))


def catalogue_match_rate(log: DataFrame, song_raw: DataFrame) -> DataFrame:
    """Per UTC day: play events, and how many find a catalogue record under each
    matching rule (exact, rounded duration, artist name only).

    Each rule's keys are reduced to distinct values first, so the left joins
    mark events without multiplying them. Events are counted per day and song
    before the joins, so a popular song or artist is a few rows there.
    """
    events = (play_events(log).groupBy(_utc_date().alias("play_date"), "song", "artist", "length")
              .agg(F.count(F.lit(1)).alias("__plays"))
              .withColumn("__rounded_length", F.round("length", 0)))
    exact = song_raw.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"),
                            F.col("duration").alias("length")).distinct().withColumn("__exact", F.lit(True))
    rounded = song_raw.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"),
                              F.round("duration", 0).alias("__rounded_length")).distinct() \
        .withColumn("__rounded", F.lit(True))
    artists = song_raw.select(F.col("artist_name").alias("artist")).distinct().withColumn("__artist", F.lit(True))
    marked = (events.join(exact, ["song", "artist", "length"], "left")
              .join(rounded, ["song", "artist", "__rounded_length"], "left")
              .join(artists, ["artist"], "left"))
    return marked.groupBy("play_date").agg(
        F.sum("__plays").alias("plays"),
        *[F.sum(F.when(F.col(mark), F.col("__plays")).otherwise(0)).alias(name)
          for mark, name in (("__exact", "exact_matches"), ("__rounded", "rounded_matches"), ("__artist", "artist_matches"))],
    )


CATALOGUE_MATCH_RATE_SQL = """
SELECT CAST(make_timestamp(p.ts * 1000) AS DATE) AS play_date, count(*) AS plays,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM song_data s WHERE s.title = p.song
                   AND s.artist_name = p.artist AND s.duration = p.length)) AS exact_matches,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM song_data s WHERE s.title = p.song
                   AND s.artist_name = p.artist AND round(s.duration) = round(p.length))) AS rounded_matches,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM song_data s WHERE s.artist_name = p.artist)) AS artist_matches
FROM (SELECT DISTINCT ON (sessionId, itemInSession) * FROM log_data WHERE page = 'NextSong') p
GROUP BY 1
"""
