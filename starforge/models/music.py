"""Music star schema: songs, artists, users, time and the songplay fact.

Inputs are the raw song records (``song_data`` layout) and the raw activity
log (``log_data`` layout). A play is a log row whose ``page`` is exactly
``NextSong``. Every builder is a pure DataFrame transformation; writers and
jobs live elsewhere.

Each builder has a DuckDB statement beside it (``*_SQL``) that states the same
result over tables named ``song_data`` and ``log_data``; the tests compare
the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.keys import hash_key, sequence_key
from starforge.functions.time import calendar_parts, epoch_to_second, epoch_to_text, epoch_to_timestamp
from starforge.operators.matching import (
    join_exact_song,
    join_left_rounded,
    join_lookup_first,
)
from starforge.operators.transforms import filter_equals, preview

PLAY_PAGE = "NextSong"
HOUR_MS = 3_600_000
#: Parts over which each artist's plays are dealt where they meet the artist's songs.
ARTIST_PARTS = 32

FACT_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                "session_id", "location", "user_agent"]


def plays(log: DataFrame) -> DataFrame:
    """Log rows that are song plays (``page`` exactly ``NextSong``); repeats stay."""
    return filter_equals(log, {"page": PLAY_PAGE})


def play_events(log: DataFrame) -> DataFrame:
    """One row per distinct play event ``(sessionId, itemInSession)``.

    Rows sharing that pair are copies of one delivered event, so keeping any
    one of them loses nothing.
    """
    return plays(log).dropDuplicates(["sessionId", "itemInSession"])


PLAYS_ONLY_SQL = "SELECT * FROM log_data WHERE page = 'NextSong'"


def dim_songs(song_raw: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration); NULLs compare equal."""
    return song_raw.select("song_id", "title", "artist_id", "year", "duration").distinct()


DIM_SONGS_SQL = "SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_data"


def dim_artists(song_raw: DataFrame) -> DataFrame:
    """Distinct artist attributes; an artist with two spellings of its location has two rows."""
    return song_raw.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


DIM_ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_data
"""


def _user_columns(df: DataFrame) -> list:
    return [
        F.col("userId").cast("int").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    ]


def dim_users(log: DataFrame) -> DataFrame:
    """Distinct user attributes over plays: a user seen as free and paid has two rows."""
    return plays(log).select(_user_columns(log)).distinct()


DIM_USERS_SQL = """
SELECT DISTINCT CAST(userId AS INTEGER) AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level
FROM log_data WHERE page = 'NextSong'
"""


def latest_user_rows(play_rows: DataFrame) -> DataFrame:
    """One row per user: attributes of the play with the greatest (ts, sessionId, itemInSession).

    A ``max(struct(...))`` hash aggregation: map-side partial aggregation
    reduces a user who owns a large share of all rows before the shuffle, and
    arrival order plays no part.
    """
    latest = F.max(F.struct("ts", "sessionId", "itemInSession", "firstName", "lastName",
                            "gender", "level")).alias("__latest")
    return (
        play_rows.groupBy(F.col("userId").cast("int").alias("user_id"))
        .agg(latest)
        .select(
            "user_id",
            F.col("__latest.firstName").alias("first_name"),
            F.col("__latest.lastName").alias("last_name"),
            F.col("__latest.gender").alias("gender"),
            F.col("__latest.level").alias("level"),
        )
    )


def dim_users_current(log: DataFrame) -> DataFrame:
    """One row per user with the attributes and level of the user's latest play."""
    return latest_user_rows(plays(log))


DIM_USERS_CURRENT_SQL = """
SELECT user_id, first_name, last_name, gender, level FROM (
  SELECT CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name,
         gender, level,
         row_number() OVER (PARTITION BY CAST(userId AS INTEGER)
                            ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS rn
  FROM log_data WHERE page = 'NextSong')
WHERE rn = 1
"""


def dim_time(log: DataFrame, precision: str = "ms", weekday: str = "sun1") -> DataFrame:
    """Distinct play start times with calendar parts.

    ``precision="ms"`` keeps milliseconds (lake, row loader); ``"s"`` drops
    them, matching the scheduled load's fact times. ``weekday`` picks the
    weekday numbering (see :mod:`starforge.functions.time`).
    """
    start = epoch_to_timestamp("ts", "ms") if precision == "ms" else epoch_to_second("ts")
    times = plays(log).select(start.alias("start_time")).distinct()
    return times.select("start_time", *calendar_parts("start_time", weekday))


_TIME_PARTS_SQL = """
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST({weekday} AS INTEGER) AS weekday
FROM (SELECT DISTINCT {start} AS start_time FROM log_data WHERE page = 'NextSong')
"""
DIM_TIME_SQL = _TIME_PARTS_SQL.format(start="make_timestamp(ts * 1000)", weekday="dayofweek(start_time) + 1")
DIM_TIME_SECONDS_SQL = _TIME_PARTS_SQL.format(
    start="make_timestamp((ts // 1000) * 1000000)", weekday="dayofweek(start_time)")
DIM_TIME_MONDAY_SQL = _TIME_PARTS_SQL.format(start="make_timestamp(ts * 1000)", weekday="isodow(start_time) - 1")


def _fact_columns(df: DataFrame, start, *extra: str) -> DataFrame:
    return df.select(
        *extra,
        start.alias("start_time"),
        F.col("userId").cast("int").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").cast("int").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        "ts",
        "sessionId",
        "itemInSession",
    )


def _numbered(df: DataFrame, order_by: list[str]) -> DataFrame:
    numbered = sequence_key(df, order_by, F.floor(F.col("ts") / F.lit(HOUR_MS)), name="songplay_id")
    return numbered


def fact_songplays_scheduled(log: DataFrame, song_raw: DataFrame) -> DataFrame:
    """Hourly-load fact: plays left-joined to every song record equal on title and artist
    and on rounded duration; unmatched plays kept; whole-second start time; MD5 key."""
    joined = join_left_rounded(plays(log), song_raw)
    start = epoch_to_second("ts")
    rows = _fact_columns(joined, start)
    return rows.select(hash_key("sessionId", "start_time").alias("songplay_id"), *FACT_COLUMNS[1:])


FACT_SONGPLAYS_SCHEDULED_SQL = """
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(make_timestamp((p.ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S'))
         AS songplay_id,
       make_timestamp((p.ts // 1000) * 1000000) AS start_time,
       CAST(p.userId AS INTEGER) AS user_id, p.level, s.song_id, s.artist_id,
       CAST(p.sessionId AS INTEGER) AS session_id, p.location, p.userAgent AS user_agent
FROM (SELECT * FROM log_data WHERE page = 'NextSong') p
LEFT JOIN song_data s
  ON p.song = s.title AND p.artist = s.artist_name AND round(p.length) = round(s.duration)
"""


def fact_songplays_warehouse(log: DataFrame, song_raw: DataFrame, first: int | None = None) -> DataFrame:
    """Warehouse fact: plays inner-joined to song records on exact title, artist and
    duration; millisecond start time; dense key in (start_time, sessionId,
    itemInSession, song_id, artist_id) order. With ``first``, only so many of the
    earliest rows, chosen before they are numbered."""
    joined = join_exact_song(plays(log), song_raw)
    order = ["ts", "sessionId", "itemInSession", "song_id", "artist_id"]
    if first is None:
        # Plays of one user follow each other where they are dealt out again, so that their equal texts take little space.
        narrow = joined.select("userId", "level", "location", "userAgent", *order)
        numbered = _numbered(narrow.sortWithinPartitions("userAgent", "location", "userId", "ts"), order)
        return _fact_columns(numbered, epoch_to_timestamp("ts", "ms"), "songplay_id").select(*FACT_COLUMNS)
    rows = _fact_columns(joined, epoch_to_timestamp("ts", "ms"))
    few = preview(rows, first, order)
    return few.withColumn("songplay_id", (F.row_number().over(Window.orderBy(*order)) - 1).cast("long")).select(*FACT_COLUMNS)


FACT_SONGPLAYS_WAREHOUSE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY p.ts, p.sessionId, p.itemInSession, s.song_id, s.artist_id) - 1
            AS BIGINT) AS songplay_id,
       make_timestamp(p.ts * 1000) AS start_time, CAST(p.userId AS INTEGER) AS user_id, p.level,
       s.song_id, s.artist_id, CAST(p.sessionId AS INTEGER) AS session_id, p.location,
       p.userAgent AS user_agent
FROM (SELECT * FROM log_data WHERE page = 'NextSong') p
JOIN song_data s ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
"""


def fact_songplays_lake(log: DataFrame, song_raw: DataFrame) -> DataFrame:
    """Lake fact: plays joined to song records on artist name alone (a play repeats per
    record of its artist); millisecond start time; dense key; year and month columns.

    The join multiplies rows by the artist's catalogue size, so the numbering
    is done before the expansion, on narrow play rows without their texts: copies of one play are
    collapsed with their multiplicity, each play reserves ``copies x songs``
    consecutive ids, and every expanded row's id follows from its song's rank
    within the artist and its copy number. Only play rows are sorted; the
    expanded rows are produced by a join and a small explode.

    One artist can own a large share of all plays. Each artist's plays are
    dealt over ``ARTIST_PARTS`` parts, and its few songs are copied to each,
    so both joins spread a popular artist over many tasks.
    """
    parts = F.explode(F.sequence(F.lit(0), F.lit(ARTIST_PARTS - 1))).alias("__part")
    songs = song_raw.select(F.col("artist_name").alias("__artist"), "song_id", "artist_id")
    ranked = songs.withColumn(
        "__rank", F.row_number().over(Window.partitionBy("__artist").orderBy("song_id", "artist_id")) - 1)
    per_artist = songs.groupBy("__artist").agg(F.count(F.lit(1)).alias("__songs"))
    # Structs are equal when their fields are, NULLs included, so an event without a session or item finds itself again.
    event = F.struct("sessionId", "itemInSession").alias("__event")
    copies = plays(log).groupBy(event).agg(
        F.count(F.lit(1)).alias("__copies"),
        F.max(F.struct("ts", "userId", "level", "location", "userAgent", F.col("artist").alias("__artist"))).alias("__p")
    ).select("__event", "__event.*", "__copies", "__p.*", F.pmod(F.hash("__event"), F.lit(ARTIST_PARTS)).alias("__part"))
    weighted = (copies.select("__event", "__copies", "ts", "__artist", "__part").join(per_artist.select("*", parts), ["__artist", "__part"])
                .select("__event", "ts", (F.col("__copies") * F.col("__songs")).alias("__ids")))
    numbers = sequence_key(weighted, ["ts", "__event"], F.floor(F.col("ts") / F.lit(HOUR_MS)), name="__first", weight="__ids")
    # Plays of one user follow each other where they are dealt out to the songs, so that their equal texts take little space.
    numbered = (copies.join(numbers.select("__event", "__first"), "__event")
                .sortWithinPartitions("userAgent", "location", "userId", "ts"))
    # All that depends on the play alone is computed before the join repeats it for every song.
    one_each = numbered.withColumn("__copy", F.explode(F.sequence(F.lit(0), F.col("__copies") - 1)))
    rows = one_each.select(
        "__artist", "__part", "__copies", (F.col("__first") + F.col("__copy")).alias("__first"),
        epoch_to_timestamp("ts", "ms").alias("start_time"), F.col("userId").cast("int").alias("user_id"), "level",
        F.col("sessionId").cast("int").alias("session_id"), "location", F.col("userAgent").alias("user_agent"))
    rows = rows.withColumns({"year": F.year("start_time").cast("int"), "month": F.month("start_time").cast("int")})
    songplay_id = (F.col("__first") + F.col("__rank") * F.col("__copies")).cast("long").alias("songplay_id")
    return rows.join(ranked.select("*", parts), ["__artist", "__part"]).select(songplay_id, *FACT_COLUMNS[1:], "year", "month")


FACT_SONGPLAYS_LAKE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY p.ts, p.sessionId, p.itemInSession, s.song_id, s.artist_id) - 1
            AS BIGINT) AS songplay_id,
       make_timestamp(p.ts * 1000) AS start_time, CAST(p.userId AS INTEGER) AS user_id, p.level,
       s.song_id, s.artist_id, CAST(p.sessionId AS INTEGER) AS session_id, p.location,
       p.userAgent AS user_agent,
       CAST(year(make_timestamp(p.ts * 1000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(p.ts * 1000)) AS INTEGER) AS month
FROM (SELECT * FROM log_data WHERE page = 'NextSong') p
JOIN song_data s ON p.artist = s.artist_name
"""


def fact_songplays_row_loader(log: DataFrame, song_raw: DataFrame) -> DataFrame:
    """Row-loader fact: exactly one row per play, song and artist from the smallest
    matching (song, artist) dimension pair on title, name and exact duration."""
    joined = join_lookup_first(plays(log), dim_songs(song_raw), dim_artists(song_raw))
    rows = _fact_columns(joined, epoch_to_timestamp("ts", "ms"))
    numbered = _numbered(rows, ["ts", "sessionId", "itemInSession"])
    return numbered.select(*FACT_COLUMNS)


FACT_SONGPLAYS_ROW_LOADER_SQL = """
WITH cand AS (
  SELECT s.title, a.name, s.duration, min((s.song_id, s.artist_id)) AS pick
  FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_data) s
  JOIN (SELECT DISTINCT artist_id, artist_name AS name, artist_location, artist_latitude, artist_longitude
        FROM song_data) a ON s.artist_id = a.artist_id
  GROUP BY s.title, a.name, s.duration)
SELECT CAST(row_number() OVER (ORDER BY p.ts, p.sessionId, p.itemInSession) - 1 AS BIGINT) AS songplay_id,
       make_timestamp(p.ts * 1000) AS start_time, CAST(p.userId AS INTEGER) AS user_id, p.level,
       c.pick[1] AS song_id, c.pick[2] AS artist_id, CAST(p.sessionId AS INTEGER) AS session_id,
       p.location, p.userAgent AS user_agent
FROM (SELECT * FROM log_data WHERE page = 'NextSong') p
LEFT JOIN cand c ON p.song = c.title AND p.artist = c.name AND p.length = c.duration
"""


def play_time_strings(log: DataFrame) -> DataFrame:
    """Each distinct play ``ts`` in the lake job's two UTC text forms."""
    return plays(log).select("ts").distinct().select(
        "ts",
        epoch_to_text("ts").alias("start_text"),
        epoch_to_text("ts", fraction=True).alias("datetime_text"),
    )


PLAY_TIME_STRINGS_SQL = """
SELECT ts, strftime(make_timestamp((ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S') AS start_text,
       CASE WHEN ts % 1000 = 0 THEN strftime(make_timestamp((ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S')
            ELSE strftime(make_timestamp((ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S') || '.'
                 || lpad(CAST((ts % 1000) * 1000 AS VARCHAR), 6, '0') END AS datetime_text
FROM (SELECT DISTINCT ts FROM log_data WHERE page = 'NextSong')
"""


def artist_location_conflicts(song_raw: DataFrame) -> DataFrame:
    """Artists recorded with more than one spelling of their location, blank ones aside.

    Each such artist gives two or more rows in the artist dimension; this
    report lists the spellings (sorted), how many there are and how many
    distinct songs carry one, so the catalogue can be cleaned at the
    source. Spellings per artist are few, so collecting them per group is
    bounded.
    """
    return (song_raw.where(F.trim("artist_location") != "").groupBy("artist_id").agg(
        F.max("artist_name").alias("name"),
        F.array_sort(F.collect_set("artist_location")).alias("locations"),
        F.count_distinct("artist_location").alias("location_count"),
        F.count_distinct("song_id").alias("songs"))
        .where(F.col("location_count") > 1))


ARTIST_LOCATION_CONFLICTS_SQL = """
SELECT artist_id, max(artist_name) AS name, list_sort(list_distinct(list(artist_location))) AS locations,
       count(DISTINCT artist_location) AS location_count, count(DISTINCT song_id) AS songs
FROM song_data WHERE trim(artist_location) != '' GROUP BY artist_id HAVING count(DISTINCT artist_location) > 1
"""
