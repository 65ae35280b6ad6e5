"""Load-mode and data-quality queries over a folder of raw inputs.

Tables written here live in a fresh folder under the session's checkpoint
folder; each query returns the loaded table or the check report.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.models import football, music
from starforge.operators import loads, quality
from starforge.session import configure, run_folder
from starforge.sources.tables import read_table
from starforge.specs import ARTISTS, SONGPLAYS, SONGPLAYS_HASHED, SONGS, USERS, TableSpec

# Cut-over instants used by the two-batch loads (UTC epoch milliseconds).
NOV_01_2024_MS = 1_730_419_200_000
NOV_15_2024_MS = 1_731_628_800_000

RAW_TABLES = ("song_data", "log_data", "event_csv", "players", "games", "appearances", "game_events",
              "clubs", "competitions")


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(configure(spark), data_dir, name)


def _db(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw input and in total, skipping names that contain ``events``."""
    tables = {name: _t(spark, data_dir, name) for name in RAW_TABLES}
    return quality.row_counts(spark, tables, exclude=["events"])


def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every football star table has rows; the report is complete before any failure is raised.

    A table whose input is missing is reported with a NULL count.
    """
    def wide() -> DataFrame:
        return football.player_appearance_wide(*[_t(spark, data_dir, name) for name in ("players", "appearances", "game_events")])

    def built(build, *inputs) -> DataFrame | None:
        try:
            return build(*[source() if callable(source) else _t(spark, data_dir, source) for source in inputs])
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    tables = {
        "players": built(football.dim_players, wide),
        "time": built(football.dim_match_dates, wide),
        "games": built(football.dim_games, "games"),
        "clubs": built(football.dim_clubs, "clubs"),
        "competitions": built(football.dim_competitions, "competitions"),
        "countries": built(football.dim_countries, "competitions"),
        "player_appearance": built(football.fact_player_appearance, wide),
    }
    return quality.gate(quality.check_not_empty(spark, tables), "non-empty check")


# Checks shipped with the scheduled load: (name, query, expected first cell).
SCHEDULED_LOAD_CHECKS = (
    ("null_user_ids", "SELECT COUNT(*) FROM users WHERE user_id IS NULL", 0),
    ("null_song_ids", "SELECT COUNT(*) FROM songs WHERE song_id IS NULL", 0),
)


def check_sql_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the shipped checks over freshly built users and songs dimensions, in a session that has no views of the caller."""
    session = spark.newSession()
    music.dim_users(_t(session, data_dir, "log_data")).createTempView("users")
    music.dim_songs(_t(session, data_dir, "song_data")).createTempView("songs")
    return quality.gate(quality.check_sql_expectations(session, SCHEDULED_LOAD_CHECKS), "SQL expectations")


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared keys of the star tables checked against the data (warnings, not failures)."""
    log, songs = _t(spark, data_dir, "log_data"), _t(spark, data_dir, "song_data")
    reports = [
        quality.check_primary_key(music.fact_songplays_warehouse(log, songs), "songplays", SONGPLAYS.key),
        quality.check_primary_key(music.dim_users(log), "users", USERS.key),
        quality.check_primary_key(music.dim_songs(songs), "songs", SONGS.key),
        quality.check_primary_key(music.dim_artists(songs), "artists", ARTISTS.key),
        quality.check_primary_key(music.dim_time(log), "time", ("start_time",)),
    ]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def check_column_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types, required columns and 256-character text limits of four star tables."""
    log, songs = _t(spark, data_dir, "log_data"), _t(spark, data_dir, "song_data")
    tables = [
        ("users", music.dim_users(log), USERS),
        ("songs", music.dim_songs(songs), SONGS),
        ("artists", music.dim_artists(songs), ARTISTS),
        ("songplays", music.fact_songplays_scheduled(log, songs), SONGPLAYS_HASHED),
    ]
    out = None
    for name, df, spec in tables:
        report = quality.check_column_contract(df, name, quality.spec_types(spec), spec.required)
        out = report if out is None else out.unionByName(report)
    return out


def _released(spark: SparkSession, database: str, location: str, spec: TableSpec) -> DataFrame:
    """The table's files, after its database has been dropped from the catalog."""
    spark.sql(f"DROP DATABASE {database} CASCADE")
    return spark.read.schema(spec.schema).parquet(location)


def load_append_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the scheduled fact twice to an empty songplays table, by column position."""
    folder = run_folder(spark, "load_append")
    db = _db("append")
    table = loads.create_table(spark, SONGPLAYS_HASHED, f"{folder}/songplays", database=db, drop=True)
    fact = music.fact_songplays_scheduled(_t(spark, data_dir, "log_data"), _t(spark, data_dir, "song_data"))
    # Stored first, so that the plays are matched once for both appends.
    fact.write.parquet(f"{folder}/rows")
    fact = spark.read.schema(fact.schema).parquet(f"{folder}/rows")
    loads.load_append(fact, table)
    loads.load_append(fact, table)
    return _released(spark, db, f"{folder}/songplays", SONGPLAYS_HASHED)


def load_dimension_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load users from early plays, then truncate-and-load from all plays."""
    folder = run_folder(spark, "load_dimension")
    db = _db("dimension")
    table = loads.create_table(spark, USERS, f"{folder}/users", database=db, drop=True)
    log = _t(spark, data_dir, "log_data")
    loads.load_dimension(music.dim_users(log.where(F.col("ts") < NOV_01_2024_MS)), table)
    loads.load_dimension(music.dim_users(log), table, truncate=True)
    return _released(spark, db, f"{folder}/users", USERS)


_USER_VERSION = ["ts", "session_id", "item_in_session"]


def versioned_users(play_rows: DataFrame) -> DataFrame:
    """Latest attributes per user together with the version (ts, session, item) they came from."""
    latest = F.max(F.struct("ts", "sessionId", "itemInSession", "firstName", "lastName", "gender",
                            "level")).alias("__l")
    return play_rows.groupBy(F.col("userId").cast("int").alias("user_id")).agg(latest).select(
        "user_id", F.col("__l.firstName").alias("first_name"), F.col("__l.lastName").alias("last_name"),
        F.col("__l.gender").alias("gender"), F.col("__l.level").alias("level"),
        F.col("__l.ts").alias("ts"), F.col("__l.sessionId").alias("session_id"),
        F.col("__l.itemInSession").alias("item_in_session"))


def merge_users(target: DataFrame, play_rows: DataFrame) -> DataFrame:
    """Upsert a batch of plays into a versioned users table: the newest play per user wins."""
    return loads.upsert_last_wins(target, versioned_users(play_rows), ["user_id"], _USER_VERSION)


def upsert_users_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users built from plays before 15 Nov 2024, then merged with the later plays."""
    folder = run_folder(spark, "upsert_users")
    path = f"{folder}/users"
    plays = music.plays(_t(spark, data_dir, "log_data"))
    loads.replace_with(versioned_users(plays.where(F.col("ts") < NOV_15_2024_MS)), path)
    batch = plays.where(F.col("ts") >= NOV_15_2024_MS)
    current = loads.read_current(spark, path, versioned_users(plays).schema)
    merged = loads.replace_with(merge_users(current, batch), path)
    return merged.select(*USERS.schema.fieldNames())


def insert_songs_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs loaded in two batches (year 0 first) where the first row seen for a key wins."""
    folder = run_folder(spark, "insert_songs")
    path = f"{folder}/songs"
    songs = music.dim_songs(_t(spark, data_dir, "song_data"))
    order = ["title", "artist_id", "year", "duration"]
    empty = spark.createDataFrame([], SONGS.schema)
    loads.replace_with(loads.insert_if_absent(empty, songs.where(F.col("year") == 0), ["song_id"], order), path)
    current = loads.read_current(spark, path, SONGS.schema)
    later = songs.where(F.col("year") != 0)
    return loads.replace_with(loads.insert_if_absent(current, later, ["song_id"], order), path)


TABLE_ROW_COUNTS_SQL = """
SELECT table_name, row_count FROM (
  SELECT 'song_data' AS table_name, count(*) AS row_count FROM song_data UNION ALL
  SELECT 'log_data', count(*) FROM log_data UNION ALL
  SELECT 'event_csv', count(*) FROM event_csv UNION ALL
  SELECT 'players', count(*) FROM players UNION ALL
  SELECT 'games', count(*) FROM games UNION ALL
  SELECT 'appearances', count(*) FROM appearances UNION ALL
  SELECT 'clubs', count(*) FROM clubs UNION ALL
  SELECT 'competitions', count(*) FROM competitions)
UNION ALL
SELECT NULL, (SELECT count(*) FROM song_data) + (SELECT count(*) FROM log_data)
  + (SELECT count(*) FROM event_csv) + (SELECT count(*) FROM players) + (SELECT count(*) FROM games)
  + (SELECT count(*) FROM appearances) + (SELECT count(*) FROM clubs) + (SELECT count(*) FROM competitions)
"""

LOAD_APPEND_SONGPLAYS_SQL = (
    "SELECT f.* FROM (" + music.FACT_SONGPLAYS_SCHEDULED_SQL + ") f, (SELECT 1 UNION ALL SELECT 2) AS twice(n)"
)

LOAD_DIMENSION_TRUNCATE_SQL = music.DIM_USERS_SQL

UPSERT_USERS_LAST_WINS_SQL = music.DIM_USERS_CURRENT_SQL

INSERT_SONGS_IF_ABSENT_SQL = """
SELECT song_id, pick[1] AS title, pick[2] AS artist_id, pick[3] AS year, pick[4] AS duration FROM (
  SELECT song_id, min((title, artist_id, year, duration)) FILTER (WHERE year = 0) AS first_load,
         min((title, artist_id, year, duration)) AS any_load
  FROM song_data GROUP BY song_id) t,
LATERAL (SELECT coalesce(first_load, any_load) AS pick)
"""
