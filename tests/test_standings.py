"""Club ratings against Newton's method, league tables against DuckDB."""

from __future__ import annotations

import numpy as np
from starforge.plans import football as plans


def newton_strengths(games):
    clubs = sorted({club for game in games for club in game[:2]})
    at = {club: i for i, club in enumerate(clubs)}
    log, points, meetings = np.zeros(len(clubs)), np.full(len(clubs), 0.5), np.zeros((len(clubs), len(clubs)))
    for home, away, scored, conceded in games:
        won = 0.5 + 0.5 * np.sign(scored - conceded)
        points[at[home]] += won
        points[at[away]] += 1 - won
        meetings[at[home], at[away]] += 1
        meetings[at[away], at[home]] += 1
    for _ in range(100):
        chance = 1 / (1 + np.exp(log[None, :] - log[:, None]))
        alone = 1 / (1 + np.exp(-log))
        slope = points - (meetings * chance).sum(axis=1) - alone
        curve = -meetings * chance * (1 - chance)
        curve += np.diag(-curve.sum(axis=1) + alone * (1 - alone))
        log += np.clip(np.linalg.solve(curve, slope), -1, 1)
    return dict(zip(clubs, np.exp(log)))


def test_strengths_solve_the_equations(spark, small_dir):
    games = spark.read.parquet(f"{small_dir}/games.parquet")
    rows = games.select("home_club_id", "away_club_id", "home_club_goals", "away_club_goals").collect()
    wanted = newton_strengths([tuple(r) for r in rows])
    found = {r.club_id: r for r in plans.club_strength(spark, small_dir).collect()}
    assert set(found) == set(wanted)
    for club, strength in wanted.items():
        assert abs(found[club].strength - strength) < 0.0005 * strength
        assert found[club].games == sum(club in (r[0], r[1]) for r in rows)
