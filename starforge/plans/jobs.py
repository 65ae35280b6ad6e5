"""Whole jobs: read raw files, build and write the tables, check them, report.

Every job takes its input and output locations as arguments, writes whole
tables (replacing or merging as its load rules say), and returns a small
report DataFrame with one row per written table.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.keys import sequence_key
from starforge.functions.text import split_names
from starforge.functions.time import calendar_parts, epoch_to_timestamp
from starforge.models import football, music, sessions
from starforge.operators import loads, quality, sinks
from starforge.operators.matching import join_lookup_first
from starforge.plans.loads import SCHEDULED_LOAD_CHECKS, merge_users
from starforge.session import configure, run_folder
from starforge.sources.csv_files import scan_csv_inferred, union_csv_files
from starforge.sources.json_files import render_run_path, scan_json_tree, stage_json_by_name, stage_json_by_paths
from starforge.specs import (
    ARTISTS, EVENT_CSV_SCHEMA, LOG_JSON_PATHS, LOG_RECORD_SCHEMA, SESSION_EXTRACT_COLUMNS, SONG_RECORD_SCHEMA,
    SONGPLAYS, SONGPLAYS_HASHED, SONGS, STAGING_EVENTS, STAGING_SONGS, TIME, USERS, TableSpec,
)

log = logging.getLogger(__name__)

REPORT_SCHEMA = "table_name string, row_count bigint, passed boolean"


def _count_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    return quality.check_not_empty(spark, tables)


def run_lake(spark: SparkSession, song_path: str, log_path: str, out: str) -> DataFrame:
    """Raw song and log JSON trees to five Parquet star tables, each fully replaced.

    songs are partitioned by year, time and songplays by year and month, users
    and artists are unpartitioned. Both sources are read with declared
    schemas, so no inference pass runs and no value is silently retyped.
    """
    configure(spark)
    song_raw = scan_json_tree(spark, song_path, SONG_RECORD_SCHEMA)
    log_raw = scan_json_tree(spark, log_path, LOG_RECORD_SCHEMA)
    time = music.dim_time(log_raw, precision="ms", weekday="sun1")
    layout = {
        "songs": (music.dim_songs(song_raw), ["year"]),
        "artists": (music.dim_artists(song_raw), []),
        "users": (music.dim_users(log_raw), []),
        "time": (time, ["year", "month"]),
        "songplays": (music.fact_songplays_lake(log_raw, song_raw), ["year", "month"]),
    }
    written = {}
    for name, (df, by) in layout.items():
        path = f"{out}/{name}"
        if by:
            sinks.write_parquet_partitioned(df, path, by)
        else:
            sinks.write_parquet(df, path)
        written[name] = spark.read.schema(df.schema).parquet(path)
    return quality.gate(_count_report(spark, written), "lake load")


def staged_as_log(staging_events: DataFrame) -> DataFrame:
    """Staged events under the raw log's column names, so the star builders apply."""
    return staging_events.select(
        "artist", "auth", F.col("first_name").alias("firstName"), "gender",
        F.col("item_in_session").alias("itemInSession"), F.col("last_name").alias("lastName"),
        "length", "level", "location", "method", "page", "registration",
        F.col("session_id").alias("sessionId"), "song", "status", "ts",
        F.col("user_agent").alias("userAgent"), F.col("user_id").alias("userId"),
    )


def run_warehouse(spark: SparkSession, song_path: str, log_path: str, location: str, database: str,
                  preset: str = "scheduled", run_date: date | None = None,
                  checks: Sequence[tuple[str, str, int | None]] = SCHEDULED_LOAD_CHECKS) -> DataFrame:
    """Create, stage, load the fact, load the dimensions and check, in one of two presets.

    ``scheduled`` (hourly load): creates missing tables, replaces both staging
    tables, appends only songplays whose ``songplay_id`` is not loaded yet
    (matching on rounded duration, unmatched plays kept), truncates and
    reloads the four dimensions (time at whole seconds from the loaded fact),
    then runs the SQL expectations and fails the run if one fails.

    ``warehouse`` (rebuild): drops and recreates every table and rebuilds the
    fact (exact matching, dense key) and the dimensions from scratch.

    With ``run_date``, ``log_path`` is a template such as ``logs/{year}/{month}/{ds}``
    and only that run's slice is staged, so any past day can be loaded again. Users of other
    days then stay, and those of the slice are added. ``checks`` are (name, query, expected
    first cell); queries name the tables of the load plainly, such as ``users``.
    """
    configure(spark)
    if run_date:
        log_path = render_run_path(log_path, run_date)
    if preset not in ("scheduled", "warehouse"):
        raise ValueError(f"unknown preset {preset!r}")
    rebuild = preset == "warehouse"
    fact_spec = SONGPLAYS_HASHED if preset == "scheduled" else SONGPLAYS
    specs: list[TableSpec] = [STAGING_EVENTS, STAGING_SONGS, fact_spec, USERS, SONGS, ARTISTS, TIME]
    names = {spec.name: loads.create_table(spark, spec, f"{location}/{spec.name}", database, drop=rebuild)
             for spec in specs}

    # Events of one user follow each other, so that their equal texts take little space here and wherever they move from here.
    staged = stage_json_by_paths(spark, log_path, STAGING_EVENTS, LOG_JSON_PATHS).sortWithinPartitions("user_agent", "location", "user_id", "ts")
    loads.load_dimension(staged, names["staging_events"], truncate=True)
    loads.load_dimension(stage_json_by_name(spark, song_path, STAGING_SONGS), names["staging_songs"],
                         truncate=True)
    events = staged_as_log(spark.table(names["staging_events"]))
    songs = spark.table(names["staging_songs"])

    if preset == "scheduled":
        fact = music.fact_songplays_scheduled(events, songs)
        # The hash songplay_id stands for these two columns, which take less space.
        loads.append_unseen(fact, names["songplays"], ["session_id", "start_time"], within="start_time" if run_date else None)
        loaded = spark.table(names["songplays"]).select("start_time").distinct()
        time = loaded.select("start_time", *calendar_parts("start_time", "sun0"))
    else:
        fact = music.fact_songplays_warehouse(events, songs)
        loads.load_dimension(fact, names["songplays"], truncate=True)
        time = music.dim_time(events, precision="ms", weekday="sun1")

    if run_date and not rebuild:
        loads.load_append(music.dim_users(events).subtract(spark.table(names["users"])), names["users"])
    else:
        loads.load_dimension(music.dim_users(events), names["users"], truncate=True)
    loads.load_dimension(music.dim_songs(songs), names["songs"], truncate=True)
    loads.load_dimension(music.dim_artists(songs), names["artists"], truncate=True)
    loads.load_dimension(time.select(*TIME.schema.fieldNames()), names["time"], truncate=True)

    tables = {spec.name: spark.table(names[spec.name]) for spec in specs}
    report = _count_report(spark, tables)
    if preset == "scheduled":
        # A session of its own, where table names mean those of the load and no view of the caller hides one.
        session = configure(spark.newSession())
        session.catalog.setCurrentDatabase(database)
        outcome = quality.check_sql_expectations(session, checks)
        failing = {"null_user_ids": "users", "null_song_ids": "songs"}
        quality.gate(outcome.where(~F.col("check_name").isin([*failing])), "scheduled load checks")
        bad = [failing[r.check_name] for r in outcome.collect() if not r.passed and r.check_name in failing]
        report = report.withColumn("passed", F.col("passed") & ~F.col("table_name").isin(bad))
        return quality.gate(report, "scheduled load")
    return quality.gate(report, "warehouse load")


KEYED_SONGPLAYS_KEY = ("session_id", "item_in_session")
KEYED_SCHEMAS = {
    "users": T.StructType([*USERS.schema.fields, T.StructField("ts", T.LongType()),
                           T.StructField("session_id", T.LongType()), T.StructField("item_in_session", T.LongType())]),
    "songs": SONGS.schema, "artists": ARTISTS.schema, "time": TIME.schema,
    "songplays": T.StructType([*SONGPLAYS.schema.fields, T.StructField("item_in_session", T.IntegerType())]),
}


def merge_keyed_batch(spark: SparkSession, song_root: str, log_root: str, out: str) -> None:
    """Merge one batch of song and log files into a star whose keys stay unique.

    users: newest play per user wins. songs, artists, time and songplays:
    only unseen keys are inserted, the smallest row winning within the batch.
    songplays are keyed by (session_id, item_in_session), found by the
    title-name-duration lookup, and numbered after the highest existing id.
    Re-merging a batch changes nothing.
    """
    song_raw = scan_json_tree(spark, song_root, SONG_RECORD_SCHEMA)
    log_raw = scan_json_tree(spark, log_root, LOG_RECORD_SCHEMA)
    # Stored once, as the merge reads the plays several times; those of one user follow each other and take little space.
    folder = f"{run_folder(spark, 'keyed_plays')}/plays"
    sinks.write_repetitive(music.plays(log_raw), folder, ["userAgent", "location", "userId", "ts"])
    plays = spark.read.schema(LOG_RECORD_SCHEMA).parquet(folder)
    users = loads.read_current(spark, f"{out}/users", KEYED_SCHEMAS["users"])
    loads.replace_with(merge_users(users, plays), f"{out}/users")

    songs = loads.read_current(spark, f"{out}/songs", SONGS.schema)
    songs = loads.replace_with(loads.insert_if_absent(songs, music.dim_songs(song_raw), ["song_id"]),
                               f"{out}/songs")
    artists = loads.read_current(spark, f"{out}/artists", ARTISTS.schema)
    artists = loads.replace_with(loads.insert_if_absent(artists, music.dim_artists(song_raw), ["artist_id"]),
                                 f"{out}/artists")
    time = loads.read_current(spark, f"{out}/time", TIME.schema)
    loads.replace_with(loads.insert_if_absent(time, music.dim_time(plays, "ms", "mon0"), ["start_time"]),
                       f"{out}/time")

    fact_schema = KEYED_SCHEMAS["songplays"]
    current = loads.read_current(spark, f"{out}/songplays", fact_schema)
    events = plays.select(
        F.col("userId").cast("int").alias("user_id"), "level", F.col("sessionId").cast("int").alias("session_id"),
        "location", F.col("userAgent").alias("user_agent"), F.col("itemInSession").cast("int").alias("item_in_session"),
        "ts", "song", "artist", "length")
    unseen = events.join(current.select(*KEYED_SONGPLAYS_KEY), list(KEYED_SONGPLAYS_KEY), "left_anti")
    fresh = join_lookup_first(loads.first_per_key(unseen, list(KEYED_SONGPLAYS_KEY), ["ts"]), songs, artists)
    start = current.agg(F.max("songplay_id")).collect()[0][0]
    numbered = sequence_key(fresh.drop("song", "artist", "length").sortWithinPartitions("user_agent", "location", "user_id", "ts"),
                            ["ts", "session_id", "item_in_session"],
                            F.floor(F.col("ts") / F.lit(music.HOUR_MS)), name="songplay_id",
                            start=0 if start is None else start + 1)
    numbered = numbered.withColumn("start_time", epoch_to_timestamp("ts", "ms"))
    merged = current.unionByName(numbered.select(*fact_schema.fieldNames()))
    loads.replace_with(merged, f"{out}/songplays")


def run_keyed_load(spark: SparkSession, batches: Sequence[tuple[str, str]], out: str) -> DataFrame:
    """Merge batches of (song file tree, log file tree) into a keyed star, then check
    primary keys (reported as ``passed``) and column contracts (logged as warnings)."""
    configure(spark)
    for song_root, log_root in batches:
        merge_keyed_batch(spark, song_root, log_root, out)
    keys = {"users": ("user_id",), "songs": ("song_id",), "artists": ("artist_id",),
            "time": ("start_time",), "songplays": KEYED_SONGPLAYS_KEY}
    rows = []
    tables = {name: loads.read_current(spark, f"{out}/{name}", schema) for name, schema in KEYED_SCHEMAS.items()}
    for name, key in keys.items():
        table = tables[name]
        check = quality.check_primary_key(table, name, key).collect()[0]
        rows.append((name, table.count(), bool(check.passed)))
    contracts = {"users": USERS, "songs": SONGS, "artists": ARTISTS, "songplays": SONGPLAYS}
    for name, spec in contracts.items():
        report = quality.check_column_contract(tables[name], name, quality.spec_types(spec), spec.required)
        for r in report.where(~F.col("passed")).collect():
            log.warning("column contract: %s", r.asDict())
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def run_sessions(spark: SparkSession, csv_dir: str, out: str, database: str, buckets: int | None = None) -> DataFrame:
    """Daily CSV exports to one quoted CSV extract and three keyed, bucketed tables of ``database``.

    The whole answers of the three lookups (song at a session item, a user's session
    playlist, a song's listeners) are taken from the stored tables and written under
    ``{out}/answers``. The tables' files lie under ``out``.
    """
    configure(spark)
    events = union_csv_files(spark, csv_dir, EVENT_CSV_SCHEMA)
    extract_path = f"{out}/event_datafile_new"
    sinks.write_csv_quoted(sessions.clean_session_extract(events), extract_path)
    extract = (spark.read.schema(_extract_schema()).options(**sinks.CSV_READ_BACK_OPTIONS)
               .csv(extract_path))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{out}/_database'")
    stored = {}
    layouts = {
        "artist_songs_by_session": (sessions.plays_by_session(extract), ["session_id"], ["item_in_session"]),
        "artist_song_user_by_session": (sessions.plays_by_user_session(extract), ["user_id", "session_id"],
                                        ["item_in_session"]),
        "user_for_song": (sessions.listeners_by_song(extract), ["song"], ["user_id"]),
    }
    for name, (df, distribute, order) in layouts.items():
        stored[name] = sinks.write_clustered(df, f"{database}.{name}", f"{out}/{name}", distribute,
                                             distribute + order, buckets)
    answers = {"song_at_session_item": sessions.song_at_session_item(stored["artist_songs_by_session"]),
               "session_playlist": sessions.session_playlist(stored["artist_song_user_by_session"]),
               "song_listeners": sessions.song_listeners(stored["user_for_song"])}
    for name, answer in answers.items():
        sinks.write_parquet(answer, f"{out}/answers/{name}")
    tables = {"event_datafile_new": extract, **stored}
    return quality.row_counts(spark, tables).where(F.col("table_name").isNotNull())


def _extract_schema() -> T.StructType:
    """The extract's eleven text columns, in extract order."""
    fields = {f.name: f for f in EVENT_CSV_SCHEMA.fields}
    return T.StructType([fields[c] for c in SESSION_EXTRACT_COLUMNS])


def run_football(spark: SparkSession, wide_json: str, csv_dir: str, out: str) -> DataFrame:
    """Denormalised football JSON plus games, clubs and competitions CSVs to seven
    Parquet tables: names fixed first, a missing-value profile written beside the
    tables, every table replaced, and the run failed if a table is empty."""
    configure(spark)
    wide = split_names(spark.read.schema(football.WIDE_SCHEMA).option("mode", "FAILFAST").json(wide_json))
    sinks.write_parquet(quality.null_profile(wide), f"{out}/_profile/null_profile")
    games = scan_csv_inferred(spark, f"{csv_dir}/games")
    clubs = scan_csv_inferred(spark, f"{csv_dir}/clubs")
    competitions = scan_csv_inferred(spark, f"{csv_dir}/competitions")
    written = {}
    for name, df in football.star(wide, games, clubs, competitions).items():
        path = f"{out}/{name}"
        if name == "time":
            sinks.write_parquet_partitioned(df, path, ["year"])
        else:
            sinks.write_parquet(df, path)
        written[name] = spark.read.schema(df.schema).parquet(path)
    return quality.gate(_count_report(spark, written), "football load")
