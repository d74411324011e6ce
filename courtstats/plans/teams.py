"""Team views built from player rows: one line per side of each game, standings,
head-to-head records, points allowed and team ratings.

A side is (game_id, is_home).  Sides come from one aggregation of the current
rows grouped by game (a game holds a few dozen rows), so home and away are
computed together and a side can see its opponent without a self-join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstats.functions.rates import guarded_ratio
from courtstats.operators.ranking import RankSpec, with_ranks
from courtstats.plans.feed import REGULAR_SEASON, current_rows
from courtstats.schemas import TEAM_PSEUDO_PLAYER_ID


def _side_fields(home: bool) -> list:
    mine = F.col("is_home") == F.lit(home)
    is_player = (F.col("player_id") != F.lit(TEAM_PSEUDO_PLAYER_ID)) & F.col("min").isNotNull()
    p = "h_" if home else "a_"
    return [
        F.max(F.when(mine, 1)).alias(f"{p}rows"),
        F.max(F.when(mine, F.col("team_id"))).alias(f"{p}team_id"),
        F.max(F.when(mine, F.col("opponent_team_id"))).alias(f"{p}opponent_team_id"),
        F.max(F.when(mine, F.col("game_date"))).alias(f"{p}game_date"),
        F.max(F.when(mine, F.col("season"))).alias(f"{p}season"),
        F.max(F.when(mine, F.col("season_type"))).alias(f"{p}season_type"),
        F.max(F.when(mine, F.col("won"))).alias(f"{p}won"),
        F.sum(F.when(mine, F.col("pts"))).alias(f"{p}pts"),
        F.count(F.when(mine & is_player, 1)).alias(f"{p}players"),
    ]


def games(current: DataFrame) -> DataFrame:
    """One row per game with the fields of both sides (``h_*`` home, ``a_*`` away)."""
    return current.groupBy("game_id").agg(*_side_fields(True), *_side_fields(False))


def sides(current: DataFrame) -> DataFrame:
    """One row per side that has rows: its team, opponent, date, season, result,
    points, players used, and the other side's points (``opp_pts``, with
    ``opp_present`` telling whether the other side has rows)."""
    g = games(current)

    def side(home: bool):
        p, o = ("h_", "a_") if home else ("a_", "h_")
        return F.struct(
            F.lit(home).alias("is_home"),
            F.col(f"{p}rows").isNotNull().alias("_present"),
            F.col(f"{p}team_id").alias("team_id"),
            F.col(f"{p}opponent_team_id").alias("opponent_team_id"),
            F.col(f"{p}game_date").alias("game_date"),
            F.col(f"{p}season").alias("season"),
            F.col(f"{p}season_type").alias("season_type"),
            F.col(f"{p}won").alias("won"),
            F.col(f"{p}pts").cast("bigint").alias("pts"),
            F.col(f"{p}players").cast("int").alias("players"),
            F.col(f"{o}pts").cast("bigint").alias("opp_pts"),
            F.col(f"{o}rows").isNotNull().alias("opp_present"),
        )

    return (
        g.select("game_id", F.explode(F.array(side(True), side(False))).alias("s"))
        .select("game_id", "s.*")
        .where("_present")
        .drop("_present")
    )


def team_game_scores(game_log: DataFrame) -> DataFrame:
    return sides(current_rows(game_log, ["game_id"])).select(
        "game_id", "is_home", "team_id", "opponent_team_id", "game_date", "season", "season_type", "won", "pts", "players"
    )


def team_standings(game_log: DataFrame, teams: DataFrame) -> DataFrame:
    """Standings per team, season and season type, ranked inside the conference."""
    s = sides(current_rows(game_log, ["game_id"])).where(F.col("team_id").isNotNull())
    rec = s.groupBy("team_id", "season", "season_type").agg(
        F.count(F.lit(1)).cast("int").alias("games"), F.count(F.when(F.col("won"), 1)).cast("int").alias("wins")
    )
    conf = teams.select(F.col("team_id").alias("_tid"), "conference")
    rec = rec.join(conf, rec["team_id"] == conf["_tid"], "left").drop("_tid").select(
        "team_id", "season", "season_type", "conference", "games", "wins",
        (F.col("games") - F.col("wins")).cast("int").alias("losses"),
        guarded_ratio("wins", "games", 3).alias("win_pct"),
    )
    ranked = with_ranks(rec, [RankSpec("win_pct", "conference_rank", True)], ["season", "season_type", "conference"])
    return ranked.select(
        "team_id", "season", "season_type", "conference", "games", "wins", "losses", "win_pct", "conference_rank"
    )


def head_to_head_records(game_log: DataFrame) -> DataFrame:
    s = sides(current_rows(game_log, ["game_id"])).where(F.col("team_id").isNotNull())
    return s.groupBy("season", "team_id", "opponent_team_id").agg(
        F.count(F.lit(1)).cast("int").alias("games"),
        F.count(F.when(F.col("won"), 1)).cast("int").alias("wins"),
        F.count(F.when(~F.col("won"), 1)).cast("int").alias("losses"),
    )


def team_points_allowed(game_log: DataFrame) -> DataFrame:
    s = sides(current_rows(game_log, ["game_id"])).where(F.col("team_id").isNotNull())
    against = F.when(F.col("opp_present"), F.col("opp_pts")).otherwise(F.lit(0).cast("bigint"))
    agg = s.groupBy("team_id", "season", "season_type").agg(
        F.count(F.lit(1)).cast("int").alias("games"),
        F.sum("pts").cast("bigint").alias("pts_for"),
        F.sum(against).cast("bigint").alias("pts_against"),
    )
    return agg.select(
        "*",
        guarded_ratio("pts_for", "games", 2).alias("pts_for_per_game"),
        guarded_ratio("pts_against", "games", 2).alias("pts_against_per_game"),
    )


# --- ratings -----------------------------------------------------------------------


def rated_games(game_log: DataFrame, season_types: list[str]) -> DataFrame:
    """Games of the given season types whose two sides both have a team."""
    g = games(current_rows(game_log, ["game_id"]))
    return g.where(
        F.col("h_team_id").isNotNull()
        & F.col("a_team_id").isNotNull()
        & F.col("h_season_type").isin(*season_types)
    ).select(
        "game_id",
        F.col("h_season").alias("season"),
        F.col("h_game_date").alias("game_date"),
        F.col("h_team_id").alias("home_team_id"),
        F.col("a_team_id").alias("away_team_id"),
        F.col("h_won").alias("home_won"),
        F.coalesce(F.col("h_pts"), F.lit(0)).cast("double").alias("home_pts"),
        F.coalesce(F.col("a_pts"), F.lit(0)).cast("double").alias("away_pts"),
    )


ELO_SCHEMA = "season string, team_id bigint, games bigint, final_rating double"


def replay_seasons(start: float = 1500.0, k: float = 20.0, home_advantage: float = 100.0):
    """Replay games sorted by season and date, keeping only the ratings of the current season."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        season, rating, played = None, {}, {}

        def finished() -> pd.DataFrame:
            rows = [(season, team, played[team], rating[team]) for team in rating]
            return pd.DataFrame(rows, columns=["season", "team_id", "games", "final_rating"])

        for games in batches:
            for now, home, away, won in zip(games["season"], games["home_team_id"], games["away_team_id"], games["home_won"]):
                if now != season:
                    yield finished()
                    season, rating, played = now, {}, {}
                ours, theirs = rating.get(home, start), rating.get(away, start)
                expected = 1.0 / (1.0 + 10.0 ** ((theirs - ours - home_advantage) / 400.0))
                delta = k * ((1.0 if won else 0.0) - expected)
                rating[home], rating[away] = ours + delta, theirs - delta
                played[home] = played.get(home, 0) + 1
                played[away] = played.get(away, 0) + 1
        yield finished()

    return run


def elo_team_ratings(game_log: DataFrame) -> DataFrame:
    """Elo ratings replayed game by game within each season.

    The update is sequential, so a season's games go to one task, but only as a
    sorted stream of batches: what a task holds are the teams' ratings.
    """
    g = rated_games(game_log, [REGULAR_SEASON, "Playoffs"]).select(
        "season", "game_date", "game_id", "home_team_id", "away_team_id", "home_won"
    )
    in_order = g.repartition("season").sortWithinPartitions("season", "game_date", "game_id")
    return in_order.mapInPandas(replay_seasons(), ELO_SCHEMA)


STRENGTH_SCHEMA = "season string, team_id bigint, games bigint, rating double"


def _solve_season(pdf: pd.DataFrame) -> pd.DataFrame:
    teams = sorted(set(pdf["i"]).union(set(pdf["j"].dropna().astype("int64"))))
    index = {t: n for n, t in enumerate(teams)}
    a = np.zeros((len(teams), len(teams)))
    b = np.zeros(len(teams))
    for kind, i, j, v in zip(pdf["kind"], pdf["i"], pdf["j"], pdf["v"]):
        if kind == "a":
            a[index[i], index[int(j)]] += v
        elif kind == "b":
            b[index[i]] += v
    counts = dict(zip(pdf.loc[pdf["kind"] == "g", "i"], pdf.loc[pdf["kind"] == "g", "v"]))
    rating = np.linalg.pinv(a) @ b
    return pd.DataFrame(
        {"season": pdf["season"].iloc[0], "team_id": teams, "games": [int(counts.get(t, 0)) for t in teams], "rating": rating}
    )


def team_strength_ratings(game_log: DataFrame) -> DataFrame:
    """Least-squares ratings explaining regular-season margins, minimum-norm.

    Spark reduces the games to the normal equations of each season - the
    team-by-team matrix XᵀX and the vector Xᵀy - by distributed aggregation;
    only that small system (teams x teams) is solved per season, with the
    pseudo-inverse, which gives the minimum-norm least-squares solution.
    """
    g = rated_games(game_log, [REGULAR_SEASON]).withColumn("margin", F.col("home_pts") - F.col("away_pts"))
    h, a = F.col("home_team_id"), F.col("away_team_id")
    entries = F.array(
        F.struct(F.lit("a").alias("kind"), h.alias("i"), h.alias("j"), F.lit(1.0).alias("v")),
        F.struct(F.lit("a").alias("kind"), a.alias("i"), a.alias("j"), F.lit(1.0).alias("v")),
        F.struct(F.lit("a").alias("kind"), h.alias("i"), a.alias("j"), F.lit(-1.0).alias("v")),
        F.struct(F.lit("a").alias("kind"), a.alias("i"), h.alias("j"), F.lit(-1.0).alias("v")),
        F.struct(F.lit("b").alias("kind"), h.alias("i"), F.lit(None).cast("bigint").alias("j"), F.col("margin").alias("v")),
        F.struct(F.lit("b").alias("kind"), a.alias("i"), F.lit(None).cast("bigint").alias("j"), (-F.col("margin")).alias("v")),
        F.struct(F.lit("g").alias("kind"), h.alias("i"), F.lit(None).cast("bigint").alias("j"), F.lit(1.0).alias("v")),
        F.struct(F.lit("g").alias("kind"), a.alias("i"), F.lit(None).cast("bigint").alias("j"), F.lit(1.0).alias("v")),
    )
    system = (
        g.select("season", F.explode(entries).alias("e"))
        .select("season", "e.*")
        .groupBy("season", "kind", "i", "j")
        .agg(F.sum("v").alias("v"))
    )
    return system.groupBy("season").applyInPandas(_solve_season, STRENGTH_SCHEMA)
