"""Reports for data owners: revisions, gaps, retention, churn, missing and misspelt songs and broken references."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.time import epoch_to_timestamp
from starforge.models.music import play_events, plays
from starforge.operators.spelling import closest_pairs

DAY_MS = 86_400_000


def song_revisions(song_raw: DataFrame) -> DataFrame:
    """Every (title, year) version of the songs that have more than one."""
    versions = song_raw.select("song_id", "title", "year").distinct()
    revised = versions.groupBy("song_id").agg(F.count("*").alias("versions")).where("versions > 1")
    return versions.join(revised, "song_id", "left_semi")


SONG_REVISIONS_SQL = """
SELECT DISTINCT song_id, title, year FROM song_data WHERE song_id IN (
  SELECT song_id FROM (SELECT DISTINCT song_id, title, year FROM song_data) GROUP BY song_id HAVING count(*) > 1)
"""


def session_gaps(log: DataFrame) -> DataFrame:
    """Per day of a session's first play: sessions, those whose play items skip numbers, and the numbers skipped."""
    per_session = play_events(log).groupBy("sessionId").agg(
        F.min("ts").alias("ts"), (F.max("itemInSession") - F.min("itemInSession") + 1 - F.count("*")).alias("skipped"))
    return per_session.groupBy(F.to_date(epoch_to_timestamp("ts", "ms")).alias("session_date")).agg(
        F.count("*").alias("sessions"), F.count_if(F.col("skipped") > 0).alias("sessions_with_gaps"),
        F.sum("skipped").alias("skipped_items"))


SESSION_GAPS_SQL = """
SELECT CAST(make_timestamp(first_ts * 1000) AS DATE) AS session_date, count(*) AS sessions,
       count(*) FILTER (WHERE skipped > 0) AS sessions_with_gaps, CAST(sum(skipped) AS BIGINT) AS skipped_items
FROM (SELECT sessionId, min(ts) AS first_ts,
             max(itemInSession) - min(itemInSession) + 1 - count(DISTINCT itemInSession) AS skipped
      FROM log_data WHERE page = 'NextSong' GROUP BY sessionId)
GROUP BY 1
"""


def player_minutes_by_position(appearances: DataFrame, games: DataFrame, players: DataFrame) -> DataFrame:
    """Minutes, goals and goals per 90 minutes of each position and season; unknown players have a NULL position.

    Players are summed up before they meet their positions, so a busy player is one row in the join.
    """
    per_player = appearances.distinct().join(games.select("game_id", "season"), "game_id").groupBy("player_id", "season").agg(
        F.sum("minutes_played").alias("minutes_played"), F.sum("goals").alias("goals"))
    totals = per_player.join(players.select("player_id", "position"), "player_id", "left").groupBy("position", "season").agg(
        F.sum("minutes_played").alias("minutes_played"), F.sum("goals").alias("goals"))
    return totals.withColumn("goals_per_90", F.try_divide(F.lit(90.0) * F.col("goals"), F.col("minutes_played")))


PLAYER_MINUTES_BY_POSITION_SQL = """
SELECT position, season, CAST(sum(minutes_played) AS BIGINT) AS minutes_played, CAST(sum(goals) AS BIGINT) AS goals,
       90.0 * sum(goals) / nullif(sum(minutes_played), 0) AS goals_per_90
FROM (SELECT DISTINCT * FROM appearances) JOIN games USING (game_id) LEFT JOIN players USING (player_id)
GROUP BY position, season
"""


def user_churn_by_level(log: DataFrame, days: int = 30) -> DataFrame:
    """Users by current level, and those whose last event is more than ``days`` days before the newest of the log."""
    now = log.agg(F.max("ts").alias("now"))
    last = log.where(F.col("userId") != "").groupBy("userId").agg(F.max(F.struct("ts", "sessionId", "itemInSession", "level")).alias("last"))
    latest = last.select("last.ts", "last.level").join(F.broadcast(now))  # one row
    return latest.groupBy("level").agg(F.count("*").alias("users"), F.count_if(F.col("now") - F.col("ts") > days * DAY_MS).alias("churned_users"))


USER_CHURN_BY_LEVEL_SQL = """
SELECT last[4] AS level, count(*) AS users,
       count(*) FILTER (WHERE (SELECT max(ts) FROM log_data) - last[1] > 2592000000) AS churned_users
FROM (SELECT max((ts, sessionId, itemInSession, level)) AS last FROM log_data WHERE userId != '' GROUP BY userId)
GROUP BY 1
"""


def missing_catalogue_songs(log: DataFrame, song_raw: DataFrame) -> DataFrame:
    """Played (artist, song) pairs that the catalogue lacks, compared in lower case without outer spaces.

    Plays are summed up per pair before the joins, so a popular song is one row in them.
    """
    plain = lambda c: F.trim(F.lower(c))
    played = play_events(log).where(F.col("song").isNotNull() & F.col("artist").isNotNull()).groupBy(
        plain("artist").alias("artist"), plain("song").alias("song")).agg(F.count("*").alias("plays"), F.count_distinct("userId").alias("listeners"))
    known = song_raw.select(plain("artist_name").alias("artist"), plain("title").alias("song")).distinct()
    artists = known.select("artist", F.lit(True).alias("artist_known")).distinct()
    missing = played.join(known, ["artist", "song"], "left_anti").join(artists, "artist", "left")
    return missing.select("artist", "song", "plays", "listeners", F.coalesce("artist_known", F.lit(False)).alias("artist_known"))


MISSING_CATALOGUE_SONGS_SQL = """
SELECT lower(trim(artist)) AS artist, lower(trim(song)) AS song, count(*) AS plays, count(DISTINCT userId) AS listeners,
       lower(trim(artist)) IN (SELECT lower(trim(artist_name)) FROM song_data) AS artist_known
FROM (SELECT DISTINCT ON (sessionId, itemInSession) * FROM log_data WHERE page = 'NextSong')
WHERE artist IS NOT NULL AND song IS NOT NULL AND (lower(trim(artist)), lower(trim(song))) NOT IN
  (SELECT (lower(trim(artist_name)), lower(trim(title))) FROM song_data)
GROUP BY 1, 2
"""


def weekly_user_retention(log: DataFrame) -> DataFrame:
    """Of the users who first played in a week, those who play in each later week. Weeks start on Monday, UTC."""
    week = F.date_trunc("week", epoch_to_timestamp("ts", "ms")).cast("date")
    active = plays(log).where(F.col("userId") != "").select("userId", week.alias("week")).distinct()
    first = active.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    size = first.groupBy("cohort_week").agg(F.count("*").alias("cohort_users"))
    weeks = active.join(first, "userId").groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_since"))
    return weeks.agg(F.count("*").alias("active_users")).join(size, "cohort_week").select("cohort_week", "weeks_since", "cohort_users", "active_users")


WEEKLY_USER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT userId, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week
                FROM log_data WHERE page = 'NextSong' AND userId != ''),
     cohorts AS (SELECT userId, min(week) AS cohort_week FROM active GROUP BY userId)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_since,
       (SELECT count(*) FROM cohorts c WHERE c.cohort_week = cohorts.cohort_week) AS cohort_users, count(*) AS active_users
FROM active JOIN cohorts USING (userId) GROUP BY 1, 2
"""

#: Referring table and column, and the table and key referred to.
FOOTBALL_REFERENCES = (
    ("appearances", "game_id", "games", "game_id"),
    ("appearances", "player_id", "players", "player_id"),
    ("appearances", "player_club_id", "clubs", "club_id"),
    ("appearances", "competition_id", "competitions", "competition_id"),
    ("game_events", "game_id", "games", "game_id"),
    ("game_events", "player_id", "players", "player_id"),
    ("game_events", "player_in_id", "players", "player_id"),
    ("game_events", "club_id", "clubs", "club_id"),
    ("games", "home_club_id", "clubs", "club_id"),
    ("games", "away_club_id", "clubs", "club_id"),
    ("games", "competition_id", "competitions", "competition_id"),
    ("clubs", "domestic_competition_id", "competitions", "competition_id"),
)


def check_references(tables: Mapping[str, DataFrame], references: tuple[tuple[str, str, str, str], ...] = FOOTBALL_REFERENCES) -> DataFrame:
    """One row per referring column: rows with a value, and rows and distinct values that the target's key lacks.

    Values are counted before they are looked up, so a frequent one is one row in the join.
    """
    def report(table: str, column: str, target: str, key: str) -> DataFrame:
        values = tables[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
        keys = tables[target].select(F.col(key).alias("value"), F.lit(True).alias("found")).distinct()
        orphan = F.col("found").isNull()
        sums = values.join(keys, "value", "left").agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("checked_rows"), F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_keys"))
        names = [F.lit(v).alias(n) for v, n in ((table, "table_name"), (column, "column_name"), (target, "target_table"))]
        return sums.select(*names, "checked_rows", "orphan_rows", "orphan_keys", (F.col("orphan_rows") == 0).alias("passed"))

    return reduce(DataFrame.unionByName, [report(*reference) for reference in references])


CHECK_FOOTBALL_REFERENCES_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{target}' AS target_table, count({column}) AS checked_rows,
       count({column}) FILTER (WHERE {column} NOT IN (SELECT {key} FROM {target})) AS orphan_rows,
       count(DISTINCT {column}) FILTER (WHERE {column} NOT IN (SELECT {key} FROM {target})) AS orphan_keys, orphan_rows = 0 AS passed
FROM {table}"""
    for table, column, target, key in FOOTBALL_REFERENCES
)


def misspelt_plays(log: DataFrame, song_raw: DataFrame) -> DataFrame:
    """Catalogue songs within two letters of the plays that have none, the nearest ones for each, with the number of plays.

    Texts are compared in lower case without leading and trailing spaces.
    """
    def plain(c: str):
        return F.trim(F.lower(c))

    known = song_raw.select(plain("artist_name").alias("catalogue_artist"), plain("title").alias("catalogue_title")).distinct()
    played = play_events(log.where("artist is not null and song is not null"))
    played = played.groupBy(plain("artist").alias("artist"), plain("song").alias("song")).agg(F.count("*").alias("plays"))
    unknown = played.join(known, (F.col("artist") == F.col("catalogue_artist")) & (F.col("song") == F.col("catalogue_title")), "left_anti")
    found = closest_pairs(unknown, known, ("artist", "song"), ("catalogue_artist", "catalogue_title"))
    return found.select("artist", "song", "catalogue_artist", "catalogue_title", "edits", "plays")
