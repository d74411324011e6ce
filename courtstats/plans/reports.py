"""Dashboard datasets and analytical reads over the curated player tables."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstats.operators.ranking import rows_at_best, top_k, top_k_with_ties
from courtstats.schemas import PER_GAME_RATES

RATE_COLUMNS = [rate for rate, _ in PER_GAME_RATES] + ["pts_per_shot"]


def with_profile(stats: DataFrame, metadata: DataFrame, how: str = "left") -> DataFrame:
    """Stats rows joined to the profile with the same non-null player_id.

    Both tables hold each non-null key once, so the join never multiplies rows;
    equality is not null-safe, so a NULL id never matches.  Profile columns are
    prefixed ``m_``.
    """
    m = metadata.select([F.col(c).alias(f"m_{c}") for c in metadata.columns])
    return stats.join(m, stats["player_id"] == m["m_player_id"], how)


def top_scorer_country(stats: DataFrame, metadata: DataFrame) -> DataFrame:
    """Every player tied for the highest points per game, with the profile country."""
    best = rows_at_best(stats, "pts_per_game")
    return with_profile(best, metadata).select("player_name", "pts_per_game", F.col("m_country").alias("country"))


def stats_with_profile(stats: DataFrame, metadata: DataFrame) -> DataFrame:
    return with_profile(stats, metadata).select(
        "player_id", "player_name", "team_abbreviation",
        F.col("m_player_name").alias("profile_name"),
        F.col("m_team_name").alias("team_name"),
        F.col("m_position").alias("position"),
        F.col("m_country").alias("country"),
        F.col("m_height_cm").alias("height_cm"),
        F.col("m_weight_kg").alias("weight_kg"),
        F.col("m_draft_year").alias("draft_year"),
        "pts_per_game",
    )


def players_without_profile(stats: DataFrame, metadata: DataFrame) -> DataFrame:
    """Stats players that no profile row has: the misses of the profile lookup."""
    ids = metadata.select("player_id").where(F.col("player_id").isNotNull())
    return stats.where(F.col("player_id").isNotNull()).join(ids, "player_id", "left_anti").select("player_id", "player_name")


def report_totals_averages(stats: DataFrame) -> DataFrame:
    totals = ["gp", "pts", "reb", "ast", "tov", "stl", "blk", "min"]
    return stats.select("player_id", "player_name", "team_abbreviation", *totals, *[r for r, _ in PER_GAME_RATES])


def report_shooting(stats: DataFrame, min_attempts: int = 0) -> DataFrame:
    return stats.where(F.col("fga").isNotNull() & (F.col("fga") >= min_attempts)).select(
        "player_id", "player_name", "fgm", "fga", "fg_pct", "fg3m", "fg3a", "fg3_pct", "ftm", "fta", "ft_pct"
    )


def report_efficiency(stats: DataFrame, min_attempts: int = 0) -> DataFrame:
    """Points per shot against scoring volume, with the ranks as stored (ranked
    within each row's own extract, not recomputed after the filter)."""
    return stats.where(F.col("fga").isNotNull() & (F.col("fga") >= min_attempts)).select(
        "player_id", "player_name", "fga", "pts_per_game", "pts_per_shot", "pts_per_game_rank", "pts_per_shot_rank"
    )


def top_players(stats: DataFrame, metric: str = "pts_per_game", k: int = 10, ascending: bool = False) -> DataFrame:
    """The first k players by ``metric``, ties broken by player id."""
    if metric not in stats.columns:
        raise ValueError(f"unknown metric {metric}")
    rows = stats.where(F.col("player_id").isNotNull()).select(
        "player_id", "player_name", F.col(metric).cast("double").alias("metric_value")
    )
    return top_k(rows, "metric_value", k, ["player_id"], ascending).select("position", "player_id", "player_name", "metric_value")


def rate_leaders(stats: DataFrame) -> DataFrame:
    """Per curated rate, every player tied for the best value (fewest turnovers
    is best).  All rates are unpivoted once and ranked together."""
    cells = F.explode(
        F.array(*[F.struct(F.lit(r).alias("metric"), F.col(r).alias("value")) for r in RATE_COLUMNS])
    ).alias("c")
    long = stats.select("player_id", "player_name", cells).select("c.metric", "player_id", "player_name", "c.value")
    # Fewest turnovers is best: negate so that "highest" selects the minimum.
    keyed = long.withColumn("_key", F.when(F.col("metric") == "tov_per_game", -F.col("value")).otherwise(F.col("value")))
    return rows_at_best(keyed, "_key", ["metric"]).select("metric", "player_id", "player_name", "value")


def country_leaders(stats: DataFrame, metadata: DataFrame, k: int = 3) -> DataFrame:
    joined = with_profile(stats, metadata, "inner").where(
        F.col("m_country").isNotNull() & F.col("pts_per_game").isNotNull()
    ).select(F.col("m_country").alias("country"), "player_id", "player_name", "pts_per_game")
    best = top_k_with_ties(joined, "pts_per_game", k, "country_rank", ["country"])
    return best.select("country", "country_rank", "player_id", "player_name", "pts_per_game")


def position_averages(stats: DataFrame, metadata: DataFrame) -> DataFrame:
    joined = with_profile(stats, metadata, "inner")
    return joined.groupBy(F.col("m_position").alias("position")).agg(
        F.count(F.lit(1)).alias("players"),
        F.avg("pts_per_game").alias("avg_pts_per_game"),
        F.avg("reb_per_game").alias("avg_reb_per_game"),
        F.avg("ast_per_game").alias("avg_ast_per_game"),
    )


def draft_class_summary(stats: DataFrame, metadata: DataFrame) -> DataFrame:
    joined = with_profile(stats, metadata, "inner")
    return joined.groupBy(F.col("m_draft_year").alias("draft_year")).agg(
        F.count(F.lit(1)).alias("players"),
        F.avg("pts_per_game").alias("avg_pts_per_game"),
        F.max("pts_per_game").alias("best_pts_per_game"),
    )


def body_metrics_by_position(metadata: DataFrame) -> DataFrame:
    return metadata.groupBy("position").agg(
        F.count(F.lit(1)).alias("players"),
        F.avg("height_cm").alias("avg_height_cm"),
        F.min("height_cm").alias("min_height_cm"),
        F.max("height_cm").alias("max_height_cm"),
        F.avg("weight_kg").alias("avg_weight_kg"),
    )


def team_mismatch(stats: DataFrame, metadata: DataFrame, teams: DataFrame) -> DataFrame:
    """Players whose profile team differs exactly from the team of their stats."""
    names = teams.select(F.col("team_id").alias("_tid"), F.col("team_name").alias("stats_team"))
    joined = with_profile(stats, metadata, "inner")
    named = joined.join(names, joined["team_id"] == names["_tid"], "inner")
    return named.where(
        F.col("m_team_name").isNotNull() & (F.col("stats_team") != F.col("m_team_name"))
    ).select("player_id", "player_name", "stats_team", F.col("m_team_name").alias("profile_team"))


def metric_correlations(stats: DataFrame, metrics: list[str] = RATE_COLUMNS) -> DataFrame:
    """Pearson correlation of every pair of rates over rows where both are present.

    Each row is unpivoted into one (pair, x, y) row per pair with both values
    present; one grouped pass then computes the count and the population
    variances and covariance per pair with Spark's numerically stable streaming
    moments (combined map-side).  A pair with fewer than two rows or a constant
    side has no correlation.
    """
    pairs = list(combinations(sorted(metrics), 2))
    cells = F.explode(
        F.array(
            *[
                F.struct(F.lit(a).alias("metric_a"), F.lit(b).alias("metric_b"), F.col(a).alias("x"), F.col(b).alias("y"))
                for a, b in pairs
            ]
        )
    ).alias("c")
    long = stats.select(cells).select("c.*").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    moments = long.groupBy("metric_a", "metric_b").agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"), F.covar_pop("x", "y").alias("c")
    )
    pearson = F.when(
        (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0), F.col("c") / F.sqrt(F.col("vx") * F.col("vy"))
    )
    # Pairs with no complete row still get a row, with n = 0.
    all_pairs = stats.sparkSession.createDataFrame(pairs, "metric_a string, metric_b string")
    joined = all_pairs.join(moments, ["metric_a", "metric_b"], "left")
    return joined.select(
        "metric_a", "metric_b", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), pearson.alias("pearson")
    )


def team_production(stats: DataFrame, teams: DataFrame) -> DataFrame:
    """Production of the players of each team, and who leads it in points per game; players without a team are a group."""
    rates = ["pts_per_game", "reb_per_game", "ast_per_game"]
    own = stats.select("team_id", "player_name", "pts", *rates).checkpoint()
    totals = own.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("players"), F.sum("pts").alias("pts"), *[F.avg(r).alias(f"avg_{r}") for r in rates],
        F.max("pts_per_game").alias("top_pts_per_game"),
    )
    leaders = rows_at_best(own, "pts_per_game", ["team_id"]).groupBy(F.col("team_id").alias("_team")).agg(
        F.sort_array(F.collect_list("player_name")).alias("top_scorers")
    )
    named = teams.select("team_id", "team_name", "conference")
    return totals.join(leaders, F.col("team_id").eqNullSafe(F.col("_team")), "left").join(named, "team_id", "left").select(
        "team_id", "team_name", "conference", "players", "pts", *[f"avg_{r}" for r in rates], "top_pts_per_game",
        F.coalesce("top_scorers", F.array().cast("array<string>")).alias("top_scorers"),
    )
