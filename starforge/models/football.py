"""Football appearance star and season statistics.

Inputs are the raw ``players``, ``appearances``, ``game_events``, ``games``,
``clubs`` and ``competitions`` tables. The denormalised *wide* table joins
players to their appearances and each appearance to its match events; the
star's player, date and appearance tables are derived from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.text import split_names
from starforge.functions.time import calendar_parts, text_to_utc_timestamp
from starforge.operators.matching import join_left_chain

WIDE_COLUMNS = [
    "player_id", "game_id", "name", "first_name", "last_name", "date_of_birth", "country_of_birth",
    "country_of_citizenship", "height_in_cm", "foot", "position", "sub_position", "appearance_id",
    "player_club_id", "date", "competition_id", "yellow_cards", "red_cards", "goals", "assists",
    "minutes_played", "game_event_id", "minute", "type", "club_id", "description", "player_in_id",
]


WIDE_SCHEMA = T.StructType([T.StructField(name, kind, True) for name, kind in [
    ("player_id", T.LongType()), ("game_id", T.LongType()), ("name", T.StringType()),
    ("first_name", T.StringType()), ("last_name", T.StringType()), ("date_of_birth", T.StringType()),
    ("country_of_birth", T.StringType()), ("country_of_citizenship", T.StringType()),
    ("height_in_cm", T.LongType()), ("foot", T.StringType()), ("position", T.StringType()),
    ("sub_position", T.StringType()), ("appearance_id", T.StringType()), ("player_club_id", T.LongType()),
    ("date", T.StringType()), ("competition_id", T.StringType()), ("yellow_cards", T.LongType()),
    ("red_cards", T.LongType()), ("goals", T.LongType()), ("assists", T.LongType()),
    ("minutes_played", T.LongType()), ("game_event_id", T.StringType()), ("minute", T.LongType()),
    ("type", T.StringType()), ("club_id", T.LongType()), ("description", T.StringType()),
    ("player_in_id", T.LongType()),
]])


def player_appearance_wide(players: DataFrame, appearances: DataFrame, game_events: DataFrame) -> DataFrame:
    """Players left-joined to appearances, then to the events of each appearance."""
    return join_left_chain(players, appearances, game_events).select(*WIDE_COLUMNS)


PLAYER_APPEARANCE_WIDE_SQL = """
SELECT p.player_id, a.game_id, p.name, p.first_name, p.last_name, p.date_of_birth, p.country_of_birth,
       p.country_of_citizenship, p.height_in_cm, p.foot, p.position, p.sub_position, a.appearance_id,
       a.player_club_id, a.date, a.competition_id, a.yellow_cards, a.red_cards, a.goals, a.assists,
       a.minutes_played, e.game_event_id, e.minute, e.type, e.club_id, e.description, e.player_in_id
FROM players p
LEFT JOIN appearances a ON p.player_id = a.player_id
LEFT JOIN game_events e ON p.player_id = e.player_id AND a.game_id = e.game_id
"""


def split_player_names(players: DataFrame) -> DataFrame:
    """player_id, name and first and last name re-derived from ``name``."""
    return split_names(players.select("player_id", "name", "first_name", "last_name"))


SPLIT_PLAYER_NAMES_SQL = """
SELECT player_id, name, string_split(name, ' ')[1] AS first_name, string_split(name, ' ')[2] AS last_name
FROM players
"""


def dim_players(wide: DataFrame) -> DataFrame:
    """Distinct player attributes with renamed birth and citizenship columns and split names.

    Works on the wide table or directly on ``players``: every player appears
    in the wide table with the same attributes.
    """
    named = split_names(wide.select("player_id", "name", "first_name", "last_name", "date_of_birth",
                                    "country_of_birth", "country_of_citizenship", "height_in_cm", "foot",
                                    "position", "sub_position"))
    return named.select(
        "player_id",
        F.col("date_of_birth").alias("birth_date"),
        F.col("country_of_birth").alias("birth_country"),
        F.col("country_of_citizenship").alias("citizenship"),
        "first_name", "last_name",
        F.col("height_in_cm").alias("height"),
        "foot", "position", "sub_position",
    ).distinct()


DIM_PLAYERS_SQL = """
SELECT DISTINCT player_id, date_of_birth AS birth_date, country_of_birth AS birth_country,
       country_of_citizenship AS citizenship, string_split(name, ' ')[1] AS first_name,
       string_split(name, ' ')[2] AS last_name, height_in_cm AS height, foot, position, sub_position
FROM players
"""


def dim_match_dates(wide: DataFrame) -> DataFrame:
    """Distinct appearance date texts with calendar parts of the one UTC instant each names
    (weekday 1 = Sunday). A player without games contributes a NULL date."""
    dates = wide.select("date").distinct()
    instant = text_to_utc_timestamp("date")
    return dates.select("date", *calendar_parts(instant, "sun1"))


_DATE_INSTANT_SQL = ("CASE WHEN length(date) = 10 THEN CAST(date AS TIMESTAMP) "
                     "ELSE make_timestamp(epoch_us(CAST(date AS TIMESTAMPTZ))) END")

DIM_MATCH_DATES_SQL = f"""
SELECT date, CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day,
       CAST(week(t) AS INTEGER) AS week, CAST(month(t) AS INTEGER) AS month,
       CAST(year(t) AS INTEGER) AS year, CAST(dayofweek(t) + 1 AS INTEGER) AS weekday
FROM (SELECT date, {_DATE_INSTANT_SQL} AS t
      FROM (SELECT DISTINCT date FROM ({PLAYER_APPEARANCE_WIDE_SQL})))
"""


def dim_games(games: DataFrame) -> DataFrame:
    return games.select(
        "game_id", "home_club_id", "away_club_id", "home_club_goals", "away_club_goals",
        "home_club_position", "away_club_position",
        F.col("home_club_manager_name").alias("home_club_manager"),
        F.col("away_club_manager_name").alias("away_club_manager"),
        "stadium", "attendance", "referee",
    ).distinct()


DIM_GAMES_SQL = """
SELECT DISTINCT game_id, home_club_id, away_club_id, home_club_goals, away_club_goals, home_club_position,
       away_club_position, home_club_manager_name AS home_club_manager,
       away_club_manager_name AS away_club_manager, stadium, attendance, referee
FROM games
"""

CLUB_COLUMNS = ["club_id", "name", "squad_size", "average_age", "foreigners_percentage",
                "national_team_players", "stadium_name", "stadium_seats", "coach_name"]


def dim_clubs(clubs: DataFrame) -> DataFrame:
    return clubs.select(*CLUB_COLUMNS).distinct()


DIM_CLUBS_SQL = f"SELECT DISTINCT {', '.join(CLUB_COLUMNS)} FROM clubs"


def dim_competitions(competitions: DataFrame) -> DataFrame:
    return competitions.select("competition_id", "name", "type", "country_id").distinct()


DIM_COMPETITIONS_SQL = "SELECT DISTINCT competition_id, name, type, country_id FROM competitions"


def dim_countries(competitions: DataFrame) -> DataFrame:
    return competitions.select("country_id", "country_name", "country_latitude", "country_longitude").distinct()


DIM_COUNTRIES_SQL = ("SELECT DISTINCT country_id, country_name, country_latitude, country_longitude "
                     "FROM competitions")

FACT_COLUMNS = ["appearance_id", "player_id", "competition_id", "game_id", "club_id", "yellow_cards",
                "red_cards", "minute", "minutes_played", "goals", "assists", "date"]


def fact_player_appearance(wide: DataFrame) -> DataFrame:
    """Distinct appearance rows at the grain of the event join (event minute and club)."""
    return wide.select(*FACT_COLUMNS).distinct()


FACT_PLAYER_APPEARANCE_SQL = f"""
SELECT DISTINCT {', '.join(FACT_COLUMNS)} FROM ({PLAYER_APPEARANCE_WIDE_SQL})
"""


def star(wide: DataFrame, games: DataFrame, clubs: DataFrame, competitions: DataFrame) -> dict[str, DataFrame]:
    """The seven tables of the football star by name."""
    return {
        "players": dim_players(wide), "time": dim_match_dates(wide), "games": dim_games(games), "clubs": dim_clubs(clubs),
        "competitions": dim_competitions(competitions), "countries": dim_countries(competitions),
        "player_appearance": fact_player_appearance(wide),
    }


def _appearances_with_season(appearances: DataFrame, games: DataFrame) -> DataFrame:
    return appearances.distinct().join(
        games.select("game_id", "season", F.col("competition_id").alias("game_competition_id")), "game_id")


def player_season_stats(appearances: DataFrame, games: DataFrame) -> DataFrame:
    """Per (player, season): appearances counted once, and summed goals, assists, cards and minutes."""
    return _appearances_with_season(appearances, games).groupBy("player_id", "season").agg(
        F.count_distinct("appearance_id").alias("appearances"),
        F.sum("goals").alias("goals"),
        F.sum("assists").alias("assists"),
        F.sum("yellow_cards").alias("yellow_cards"),
        F.sum("red_cards").alias("red_cards"),
        F.sum("minutes_played").alias("minutes_played"),
    )


PLAYER_SEASON_STATS_SQL = """
SELECT a.player_id, g.season, count(DISTINCT a.appearance_id) AS appearances,
       CAST(sum(a.goals) AS BIGINT) AS goals, CAST(sum(a.assists) AS BIGINT) AS assists,
       CAST(sum(a.yellow_cards) AS BIGINT) AS yellow_cards, CAST(sum(a.red_cards) AS BIGINT) AS red_cards,
       CAST(sum(a.minutes_played) AS BIGINT) AS minutes_played
FROM (SELECT DISTINCT * FROM appearances) a JOIN games g ON a.game_id = g.game_id
GROUP BY 1, 2
"""


def club_season_results(games: DataFrame) -> DataFrame:
    """Per (club, season): games, wins, draws, losses, goals for and against, points."""
    sides = F.explode(F.array(
        F.struct(F.col("home_club_id").alias("club_id"), F.col("home_club_goals").alias("gf"),
                 F.col("away_club_goals").alias("ga")),
        F.struct(F.col("away_club_id").alias("club_id"), F.col("away_club_goals").alias("gf"),
                 F.col("home_club_goals").alias("ga")),
    )).alias("__side")
    rows = games.select("season", sides).select("season", "__side.*")
    win, draw, loss = F.col("gf") > F.col("ga"), F.col("gf") == F.col("ga"), F.col("gf") < F.col("ga")
    return rows.groupBy("club_id", "season").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(win).alias("wins"),
        F.count_if(draw).alias("draws"),
        F.count_if(loss).alias("losses"),
        F.sum("gf").cast("bigint").alias("goals_for"),
        F.sum("ga").cast("bigint").alias("goals_against"),
    ).withColumn("points", F.col("wins") * 3 + F.col("draws"))


CLUB_SEASON_RESULTS_SQL = """
SELECT club_id, season, count(*) AS played, count(*) FILTER (WHERE gf > ga) AS wins,
       count(*) FILTER (WHERE gf = ga) AS draws, count(*) FILTER (WHERE gf < ga) AS losses,
       CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against,
       3 * count(*) FILTER (WHERE gf > ga) + count(*) FILTER (WHERE gf = ga) AS points
FROM (SELECT home_club_id AS club_id, season, home_club_goals AS gf, away_club_goals AS ga FROM games
      UNION ALL
      SELECT away_club_id, season, away_club_goals, home_club_goals FROM games)
GROUP BY 1, 2
"""


def competition_goal_summary(games: DataFrame, competitions: DataFrame) -> DataFrame:
    """Per competition in ``games``: its name and type, games, goals and goals per game."""
    per = games.groupBy("competition_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(F.col("home_club_goals") + F.col("away_club_goals")).cast("bigint").alias("goals"),
    )
    return per.join(competitions.select("competition_id", "name", "type"), "competition_id", "left").select(
        "competition_id", "name", "type", "games", "goals",
        (F.col("goals") / F.col("games")).alias("goals_per_game"))


COMPETITION_GOAL_SUMMARY_SQL = """
SELECT g.competition_id, c.name, c.type, count(*) AS games,
       CAST(sum(home_club_goals + away_club_goals) AS BIGINT) AS goals,
       sum(home_club_goals + away_club_goals) / count(*) AS goals_per_game
FROM games g LEFT JOIN competitions c ON g.competition_id = c.competition_id
GROUP BY g.competition_id, c.name, c.type
"""


def top_scorers_by_competition(appearances: DataFrame, games: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` top scorers (goals > 0) per competition and season, ties to the smaller player id.

    Goals are first summed per (competition, season, player), so the ranking
    window sees one row per player rather than one per appearance.
    """
    goals = (_appearances_with_season(appearances, games)
             .groupBy(F.col("game_competition_id").alias("competition_id"), "season", "player_id")
             .agg(F.sum("goals").alias("goals"))
             .where(F.col("goals") > 0))
    w = Window.partitionBy("competition_id", "season").orderBy(F.col("goals").desc(), F.col("player_id").asc())
    return (goals.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
            .select("competition_id", "season", "rank", "player_id", "goals"))


TOP_SCORERS_BY_COMPETITION_SQL = """
SELECT competition_id, season, rank, player_id, goals FROM (
  SELECT g.competition_id, g.season, a.player_id, CAST(sum(a.goals) AS BIGINT) AS goals,
         CAST(row_number() OVER (PARTITION BY g.competition_id, g.season
                                 ORDER BY sum(a.goals) DESC, a.player_id) AS INTEGER) AS rank
  FROM (SELECT DISTINCT * FROM appearances) a JOIN games g ON a.game_id = g.game_id
  GROUP BY 1, 2, 3 HAVING sum(a.goals) > 0)
WHERE rank <= 3
"""


def player_peer_comparison(appearances: DataFrame, games: DataFrame, players: DataFrame) -> DataFrame:
    """Goals, assists and cards per 90 minutes of each player and season, beside those of all players of the position.

    The position's rates come from summed goals and minutes, the player's own included; a rate over 0 minutes is NULL.
    Appearances are summed per player first, so the comparison reads one row for each player and season.
    """
    kinds = {"goals": F.col("goals"), "assists": F.col("assists"), "cards": F.col("yellow_cards") + F.col("red_cards")}
    per_90 = lambda kind, minutes: F.try_divide(90.0 * F.col(kind), F.col(minutes))
    own = _appearances_with_season(appearances, games).groupBy("player_id", "season").agg(
        *[F.sum(c).alias(kind) for kind, c in kinds.items()], F.sum("minutes_played").alias("minutes"))
    positions = players.groupBy("player_id").agg(F.max("position").alias("position"))
    own = own.join(positions, "player_id", "left")
    peers = own.groupBy(F.col("position").alias("__position"), F.col("season").alias("__season")).agg(
        *[F.sum(c).alias(f"all_{c}") for c in (*kinds, "minutes")])
    compared = own.join(peers, F.col("position").eqNullSafe(F.col("__position")) & F.col("season").eqNullSafe(F.col("__season")))
    return compared.select("player_id", "season", "position", *[per_90(kind, "minutes").alias(f"{kind}_per_90") for kind in kinds],
                           *[per_90(f"all_{kind}", "all_minutes").alias(f"position_{kind}_per_90") for kind in kinds])


PLAYER_PEER_COMPARISON_SQL = """
WITH own AS (
  SELECT a.player_id, g.season, any_value(p.position) AS position, sum(goals) AS goals, sum(assists) AS assists,
         sum(yellow_cards + red_cards) AS cards, sum(minutes_played) AS minutes
  FROM (SELECT DISTINCT * FROM appearances) a JOIN games g ON a.game_id = g.game_id
  LEFT JOIN (SELECT player_id, max(position) AS position FROM players GROUP BY 1) p ON a.player_id = p.player_id
  GROUP BY 1, 2)
SELECT player_id, season, position, 90.0 * goals / nullif(minutes, 0) AS goals_per_90,
       90.0 * assists / nullif(minutes, 0) AS assists_per_90, 90.0 * cards / nullif(minutes, 0) AS cards_per_90,
       90.0 * sum(goals) OVER w / nullif(sum(minutes) OVER w, 0) AS position_goals_per_90,
       90.0 * sum(assists) OVER w / nullif(sum(minutes) OVER w, 0) AS position_assists_per_90,
       90.0 * sum(cards) OVER w / nullif(sum(minutes) OVER w, 0) AS position_cards_per_90
FROM own WINDOW w AS (PARTITION BY position, season)
"""
