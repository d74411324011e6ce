"""Approximate answers stay within their error bounds; ratings equal brute-force
computations over the same games."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from courtstats.plans import feed, teams
from courtstats.sources.tables import read_table
from tests.conftest import data_dir


def game_log(spark, scale="sf0.01"):
    return read_table(spark, data_dir(scale), "game_log")


def test_quantiles_within_rank_error(spark):
    g = game_log(spark)
    got = feed.approx_scoring_quantiles(g).collect()
    cur = feed.current_rows(g).where(F.col("season_type") == "Regular Season")
    per = cur.groupBy("player_id", "season").agg(F.count("min").alias("gp"), F.sum("pts").alias("pts"))
    ppg = per.where("gp > 0").select("season", (F.col("pts") / F.col("gp")).alias("ppg")).where("ppg IS NOT NULL")
    by_season: dict[str, list[float]] = {}
    for r in ppg.collect():
        by_season.setdefault(r.season, []).append(r.ppg)
    assert {r.season for r in got} == set(by_season)
    for r in got:
        values = sorted(by_season[r.season])
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks, "value must be a points-per-game of that season"
        assert any(abs(k - r.q * n) <= 0.01 * n + 1 for k in ranks)


def test_distinct_players_within_five_percent(spark):
    g = game_log(spark)
    got = {(r.team_id, r.season): r.players for r in feed.approx_distinct_players(g).collect()}
    rows = feed.without_pseudo_player(feed.played(feed.current_rows(g))).where(F.col("team_id").isNotNull())
    exact = {(r.team_id, r.season): r.n for r in rows.groupBy("team_id", "season").agg(F.count_distinct("player_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def brute_force_games(spark, scale, season_types):
    return teams.rated_games(game_log(spark, scale), season_types).toPandas()


def test_elo_equals_sequential_replay(spark):
    pdf = brute_force_games(spark, "sf0.01", ["Regular Season", "Playoffs"])
    expected = {}
    for season, games in pdf.groupby("season"):
        rating, played = {}, {}
        for _, g in games.sort_values(["game_date", "game_id"]).iterrows():
            h, a = g.home_team_id, g.away_team_id
            rh, ra = rating.get(h, 1500.0), rating.get(a, 1500.0)
            e = 1 / (1 + 10 ** ((ra - rh - 100) / 400))
            d = 20 * ((1.0 if g.home_won else 0.0) - e)
            rating[h], rating[a] = rh + d, ra - d
            played[h] = played.get(h, 0) + 1
            played[a] = played.get(a, 0) + 1
        for t in rating:
            expected[(season, t)] = (played[t], rating[t])
    got = {(r.season, r.team_id): (r.games, r.final_rating) for r in teams.elo_team_ratings(game_log(spark)).collect()}
    assert got.keys() == expected.keys()
    for k, (n, rating) in expected.items():
        assert got[k][0] == n and math.isclose(got[k][1], rating, rel_tol=1e-9)


def test_strength_ratings_are_min_norm_least_squares(spark):
    pdf = brute_force_games(spark, "sf0.01", ["Regular Season"])
    got = {(r.season, r.team_id): (r.games, r.rating) for r in teams.team_strength_ratings(game_log(spark)).collect()}
    for season, games in pdf.groupby("season"):
        ids = sorted(set(games.home_team_id) | set(games.away_team_id))
        col = {t: i for i, t in enumerate(ids)}
        x = np.zeros((len(games), len(ids)))
        for row, (h, a) in enumerate(zip(games.home_team_id, games.away_team_id)):
            x[row, col[h]], x[row, col[a]] = 1, -1
        y = (games.home_pts - games.away_pts).to_numpy()
        r = np.linalg.lstsq(x, y, rcond=None)[0]
        for t in ids:
            n = int((games.home_team_id == t).sum() + (games.away_team_id == t).sum())
            assert got[(season, t)][0] == n
            assert math.isclose(got[(season, t)][1], r[col[t]], rel_tol=1e-6, abs_tol=1e-6)
