"""How players will do next season, from how players of their age and production developed before."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtstats.plans.feed import current_rows, regular_season

FORECAST = ["pts", "reb", "ast"]
#: What a forecast weighs; the first is the constant.
INPUTS = ["1D", "pts", "reb", "ast", "min", "age", "age * age"]


def season_lines(game_log: DataFrame, season: str) -> DataFrame:
    """Per player and regular season up to ``season``: mean production, age, and the means of the season after.

    ``next_*`` is null where the player has no line in the very next season.
    """
    rows = current_rows(regular_season(game_log).where(F.col("season") <= season)).where("min > 0 and min <= 80")
    means = [F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in (*FORECAST, "min")]
    lines = rows.groupBy("player_id", "season").agg(*means, F.max("age").alias("age")).where("age is not null")
    year = F.substring("season", 1, 4).cast("int")
    later = Window.partitionBy("player_id").orderBy("season")
    follows = F.lead(year).over(later) == year + 1
    return lines.select("*", *[F.when(follows, F.lead(c).over(later)).alias(f"next_{c}") for c in ("season", *FORECAST)])


def development_weights(lines: DataFrame, penalty: float = 1.0) -> dict[str, np.ndarray]:
    """Weights of ``INPUTS`` for each forecast: least squared errors plus ``penalty`` times the squared weights.

    Spark sums the products of all inputs; seven equations are left to solve.
    """
    known = lines.where("next_season is not null")
    columns = [F.expr(c) for c in (*INPUTS, *[f"next_{c}" for c in FORECAST])]
    n = len(INPUTS)
    cells = [(i, j) for i in range(n) for j in range(i, len(columns))]
    sums = known.agg(*[F.coalesce(F.sum(columns[i] * columns[j]), F.lit(0.0)).alias(f"s{i}_{j}") for i, j in cells]).first()
    table = np.zeros((n, len(columns)))
    for (i, j), value in zip(cells, sums, strict=True):
        table[i, j] = value
        if j < n:
            table[j, i] = value
    square = table[:, :n] + penalty * np.eye(n)
    scale = np.sqrt(np.diag(square))  # inputs differ by orders of magnitude
    solved = np.linalg.solve(square / np.outer(scale, scale), table[:, n:] / scale[:, None]) / scale[:, None]
    return dict(zip(FORECAST, solved.T, strict=True))


def _forecast(weights: np.ndarray) -> Column:
    return sum((F.lit(float(w)) * F.expr(x) for w, x in zip(weights, INPUTS, strict=True)), F.lit(0.0))


def player_development_forecast(lines: DataFrame, season: str) -> DataFrame:
    """Every player of ``season`` with the means forecast for the season after."""
    weights = development_weights(lines)
    return lines.where(F.col("season") == season).select(
        "player_id", "age", F.col("pts").alias("pts_per_game"), *[_forecast(weights[c]).alias(f"forecast_{c}_per_game") for c in FORECAST]
    )


def forecast_errors(lines: DataFrame, season: str) -> DataFrame:
    """Mean absolute errors of forecasting ``season`` from earlier seasons only, beside those of expecting no change."""
    weights = development_weights(lines.where(F.col("next_season") < season))
    errors = [F.avg(F.abs(_forecast(weights[c]) - F.col(f"next_{c}"))).alias(f"{c}_error") for c in FORECAST]
    unchanged = [F.avg(F.abs(F.col(c) - F.col(f"next_{c}"))).alias(f"{c}_error_if_unchanged") for c in FORECAST]
    return lines.where(F.col("next_season") == season).agg(F.count(F.lit(1)).alias("players"), *errors, *unchanged)
