"""Football queries over a folder of raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.models import football, standings
from starforge.operators.quality import null_profile as profile_missing
from starforge.session import configure
from starforge.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(configure(spark), data_dir, name)


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return football.player_appearance_wide(
        _t(spark, data_dir, "players"), _t(spark, data_dir, "appearances"), _t(spark, data_dir, "game_events"))


def player_appearance_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wide(spark, data_dir)


def split_player_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return football.split_player_names(_t(spark, data_dir, "players"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_missing(_wide(spark, data_dir), threshold_pct=10.0)


def dim_players(spark: SparkSession, data_dir: str) -> DataFrame:
    # Every player is in the wide table with unchanged attributes, so the
    # dimension reads players alone and skips the appearance and event joins.
    return football.dim_players(_t(spark, data_dir, "players"))


def dim_match_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return football.dim_match_dates(_wide(spark, data_dir))


def dim_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return football.dim_games(_t(spark, data_dir, "games"))


def dim_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    return football.dim_clubs(_t(spark, data_dir, "clubs"))


def dim_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return football.dim_competitions(_t(spark, data_dir, "competitions"))


def dim_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return football.dim_countries(_t(spark, data_dir, "competitions"))


def fact_player_appearance(spark: SparkSession, data_dir: str) -> DataFrame:
    return football.fact_player_appearance(_wide(spark, data_dir))


def player_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return football.player_season_stats(_t(spark, data_dir, "appearances"), _t(spark, data_dir, "games"))


def club_season_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return football.club_season_results(_t(spark, data_dir, "games"))


def competition_goal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return football.competition_goal_summary(_t(spark, data_dir, "games"), _t(spark, data_dir, "competitions"))


def top_scorers_by_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    return football.top_scorers_by_competition(_t(spark, data_dir, "appearances"), _t(spark, data_dir, "games"))


def club_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings.club_strength(_t(spark, data_dir, "games"))


def league_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings.league_tables(_t(spark, data_dir, "games"), _t(spark, data_dir, "competitions"))


def player_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return football.player_peer_comparison(_t(spark, data_dir, "appearances"), _t(spark, data_dir, "games"), _t(spark, data_dir, "players"))
