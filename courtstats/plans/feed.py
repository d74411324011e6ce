"""Analytics over the per-game box-score feed.

The feed repeats rows: identical re-sends, later corrections and late arrivals.
Every report starts from the *current rows*: per (player_id, game_id, is_home)
the delivery with the latest ``ingested_at``.  That step shuffles on the full
row key, so the team pseudo-player (a tenth of all rows) never lands in one
task; the per-player and per-team aggregations after it combine map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtstats.functions.calendar import month_start, week_start
from courtstats.functions.rates import guarded_ratio
from courtstats.functions.text import name_normal_form
from courtstats.operators.dedupe import latest_rows
from courtstats.operators.ranking import rows_at_best, top_k_with_ties
from courtstats.schemas import COUNT_COLUMNS, GAME_LOG_COLUMNS, GAME_ROW_KEY, TEAM_PSEUDO_PLAYER_ID

REGULAR_SEASON = "Regular Season"
# Counting columns that can never be negative in a valid box score.
NON_NEGATIVE_COUNTS = [
    "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast", "tov", "stl",
    "blk", "blka", "pf", "pfd", "pts", "dd2", "td3",
]


def current_rows(game_log: DataFrame, together: list[str] | None = None) -> DataFrame:
    """The current version of every player game row, all feed columns unchanged.

    Filters on game attributes (season, season type, game date) may be applied
    to the feed before this step: every delivery of a row belongs to the same
    game, so the result is the same and the filter reaches the scan.  Reports that
    group the rows by game name it in ``together``.
    """
    return latest_rows(game_log, GAME_ROW_KEY, "ingested_at", together).select(*GAME_LOG_COLUMNS)


def regular_season(game_log: DataFrame) -> DataFrame:
    return game_log.where(F.col("season_type") == REGULAR_SEASON)


def played(rows: DataFrame) -> DataFrame:
    """Rows in which the player took the floor (minutes recorded)."""
    return rows.where(F.col("min").isNotNull())


def without_pseudo_player(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("player_id") != F.lit(TEAM_PSEUDO_PLAYER_ID))


def _sum_long(c: str) -> Column:
    return F.sum(c).cast("bigint").alias(c)


# --- row-level checks ----------------------------------------------------------


def validation_reasons() -> Column:
    """Names of the box-score rules a row breaks, sorted; rules whose inputs are
    NULL are not checked, so a did-not-play row breaks nothing."""
    c = F.col
    rules = [
        ("fg_made_gt_att", c("fgm") > c("fga")),
        ("fg3_made_gt_att", c("fg3m") > c("fg3a")),
        ("ft_made_gt_att", c("ftm") > c("fta")),
        ("fg3_gt_fg", c("fg3m") > c("fgm")),
        ("reb_sum", c("reb") != c("oreb") + c("dreb")),
        ("pts_sum", c("pts") != 2 * c("fgm") + c("fg3m") + c("ftm")),
        ("negative_count", F.least(*[c(x) for x in NON_NEGATIVE_COUNTS]) < 0),
        ("minutes_range", (c("min") < 0) | (c("min") > 80)),
    ]
    return F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])))


def validate(current: DataFrame) -> DataFrame:
    """Current rows with a ``reasons`` array (empty when the row passes)."""
    return current.withColumn("reasons", validation_reasons())


def game_log_validation(game_log: DataFrame) -> DataFrame:
    """Quarantine: current rows breaking at least one rule, with every broken rule."""
    checked = validate(current_rows(game_log))
    return checked.where(F.size("reasons") > 0).select(*GAME_ROW_KEY, "ingested_at", "reasons")


def write_validated(game_log: DataFrame, path: str) -> DataFrame:
    """Write current rows with their broken rules to ``path``, passing and failing
    ones in folders of their own, ``passed=true`` and ``passed=false``.
    Returns the keys and reasons of the failing rows."""
    checked = validate(current_rows(game_log))
    checked.withColumn("passed", F.size("reasons") == 0).write.partitionBy("passed").parquet(path)
    rows = game_log.sparkSession.read.schema(checked.schema.add("passed", "boolean")).parquet(path)
    return rows.where(~F.col("passed")).select(*GAME_ROW_KEY, "ingested_at", "reasons")


def late_game_rows(game_log: DataFrame, lag_days: float = 2.0) -> DataFrame:
    """Deliveries that arrived more than ``lag_days`` after midnight of game day."""
    delay = F.expr("timestampdiff(MICROSECOND, CAST(game_date AS TIMESTAMP_NTZ), ingested_at)") / F.lit(86_400_000_000.0)
    return (
        game_log.select(*GAME_ROW_KEY, "game_date", "ingested_at", delay.alias("delay_days"))
        .where(F.col("delay_days") > lag_days)
        .distinct()
    )


def stat_corrections(game_log: DataFrame) -> DataFrame:
    """Every statistic that a delivery changed from the delivery before it, with both values.

    Copies of a delivery lie next to it in order and change nothing.
    """
    stats = ["min", *COUNT_COLUMNS]
    before = F.lag(F.struct(*stats)).over(Window.partitionBy(*GAME_ROW_KEY).orderBy("ingested_at"))
    pairs = [
        F.struct(F.lit(c).alias("stat"), F.col(f"before.{c}").cast("double").alias("old_value"), F.col(c).cast("double").alias("new_value"))
        for c in stats
    ]
    later = game_log.select(*GAME_ROW_KEY, "ingested_at", *stats, before.alias("before")).where(F.col("before").isNotNull())
    cells = later.select(*GAME_ROW_KEY, F.col("ingested_at").alias("corrected_at"), F.inline(F.array(*pairs)))
    return cells.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def unknown_team_rows(game_log: DataFrame, teams: DataFrame) -> DataFrame:
    """Current rows whose team is missing or unknown, or whose opponent is unknown."""
    known = teams.select("team_id")
    cur = current_rows(game_log)
    t = known.select(F.col("team_id").alias("_t"), F.lit(True).alias("_team_known"))
    o = known.select(F.col("team_id").alias("_o"), F.lit(True).alias("_opp_known"))
    joined = cur.join(t, cur["team_id"] == t["_t"], "left").join(o, cur["opponent_team_id"] == o["_o"], "left")
    reason = (
        F.when(F.col("team_id").isNull(), "team_missing")
        .when(F.col("_team_known").isNull(), "team_unknown")
        .when(F.col("_opp_known").isNull(), "opponent_unknown")
    )
    return joined.select(*GAME_ROW_KEY, "team_id", "opponent_team_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def double_double_audit(game_log: DataFrame) -> DataFrame:
    """Current rows whose double-double or triple-double flag disagrees with the counts."""
    stats = ["pts", "reb", "ast", "stl", "blk"]
    cur = current_rows(game_log)
    complete = F.lit(True)
    for c in stats + ["dd2", "td3"]:
        complete = complete & F.col(c).isNotNull()
    big = sum(F.when(F.col(c) >= 10, 1).otherwise(0) for c in stats)
    out = cur.where(complete).select(
        *GAME_ROW_KEY,
        "dd2",
        F.when(big >= 2, 1).otherwise(0).cast("int").alias("expected_dd2"),
        "td3",
        F.when(big >= 3, 1).otherwise(0).cast("int").alias("expected_td3"),
    )
    return out.where((F.col("dd2") != F.col("expected_dd2")) | (F.col("td3") != F.col("expected_td3")))


def player_name_variants(game_log: DataFrame) -> DataFrame:
    """Players spelled more than one way, and how many spellings remain once
    case, spacing and Unicode composition are normalized.  The normal form is
    computed on distinct (player, spelling) pairs, not on every row."""
    spellings = game_log.groupBy("player_id", "player_name").agg(F.count(F.lit(1)).alias("_rows"))
    normal = spellings.withColumn("_normal", name_normal_form("player_name"))
    return (
        normal.groupBy("player_id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("raw_spellings"),
            F.count_distinct("_normal").cast("int").alias("normal_spellings"),
            F.min_by("player_name", F.struct(-F.col("_rows"), F.col("player_name"))).alias("usual_name"),
        )
        .where(F.col("raw_spellings") > 1)
    )


# --- per player and season -------------------------------------------------------


def dnp_counts(game_log: DataFrame) -> DataFrame:
    cur = without_pseudo_player(current_rows(game_log))
    return cur.groupBy("player_id", "season").agg(
        F.count(F.lit(1)).cast("int").alias("rows"),
        F.count(F.when(F.col("min").isNull(), 1)).cast("int").alias("dnp_rows"),
        F.count("min").cast("int").alias("played_rows"),
    )


SEASON_SUMS = ["pts", "reb", "ast", "stl", "blk", "tov", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "dd2", "td3"]


def season_totals_by_season(game_log: DataFrame) -> DataFrame:
    """Totals and points per game per player, season and season type."""
    cur = current_rows(game_log)
    on_floor = F.col("min").isNotNull()
    agg = cur.groupBy("player_id", "season", "season_type").agg(
        F.count("min").cast("int").alias("gp"),
        F.count(F.when(on_floor & F.col("won"), 1)).cast("int").alias("w"),
        F.count(F.when(on_floor & ~F.col("won"), 1)).cast("int").alias("l"),
        F.sum("min").alias("min"),
        *[_sum_long(c) for c in SEASON_SUMS],
    )
    return agg.withColumn("pts_per_game", guarded_ratio("pts", "gp", 1))


def per36_rates(game_log: DataFrame) -> DataFrame:
    rows = played(current_rows(game_log))
    agg = rows.groupBy("player_id", "season", "season_type").agg(
        F.sum("min").alias("min"), *[F.sum(c).alias(f"_{c}") for c in ["pts", "reb", "ast"]]
    )
    return agg.select(
        "player_id", "season", "season_type", "min",
        *[guarded_ratio(F.lit(36) * F.col(f"_{c}"), F.col("min"), 1).alias(f"{c}_per36") for c in ["pts", "reb", "ast"]],
    )


def monthly_player_averages(game_log: DataFrame) -> DataFrame:
    rows = played(current_rows(game_log))
    agg = rows.groupBy("player_id", month_start("game_date").alias("month")).agg(
        F.count(F.lit(1)).cast("int").alias("games"), _sum_long("pts")
    )
    return agg.withColumn("pts_per_game", guarded_ratio("pts", "games", 2))


def home_away_splits(game_log: DataFrame) -> DataFrame:
    rows = played(current_rows(game_log))
    agg = rows.groupBy("player_id", "season", "is_home").agg(F.count(F.lit(1)).cast("int").alias("games"), _sum_long("pts"))
    return agg.withColumn("pts_per_game", guarded_ratio("pts", "games", 1))


def season_scoring_leaders(game_log: DataFrame, min_games: int = 10) -> DataFrame:
    """Every player tied for the best points per game of each season and type."""
    rows = without_pseudo_player(played(current_rows(game_log)))
    per_player = rows.groupBy("player_id", "season", "season_type").agg(
        F.count(F.lit(1)).alias("games"), F.sum("pts").alias("_pts")
    )
    qualified = per_player.where(F.col("games") >= min_games).withColumn("ppg", guarded_ratio("_pts", "games", 1))
    return rows_at_best(qualified, "ppg", ["season", "season_type"]).select(
        "season", "season_type", "player_id", "games", "ppg"
    )


def back_to_back_splits(game_log: DataFrame) -> DataFrame:
    """Scoring on the second night of back-to-backs against other games."""
    cur = current_rows(game_log)
    team_days = cur.where(F.col("team_id").isNotNull()).select(
        F.col("team_id").alias("_team"), F.date_add("game_date", 1).alias("_next_day")
    ).distinct().withColumn("_b2b", F.lit(True))
    rows = without_pseudo_player(played(cur)).where(F.col("team_id").isNotNull())
    flagged = rows.join(
        team_days, (rows["team_id"] == team_days["_team"]) & (rows["game_date"] == team_days["_next_day"]), "left"
    ).withColumn("back_to_back", F.coalesce(F.col("_b2b"), F.lit(False)))
    agg = flagged.groupBy("player_id", "season", "back_to_back").agg(F.count(F.lit(1)).alias("games"), _sum_long("pts"))
    return agg.withColumn("pts_per_game", guarded_ratio("pts", "games", 1))


def weekly_fantasy_leaders(game_log: DataFrame, k: int = 5) -> DataFrame:
    """Each week's top-k fantasy scorers, ties kept.  Fantasy points carry one
    decimal, so they are summed as decimals to keep ties exact."""
    rows = without_pseudo_player(played(current_rows(game_log)))
    per_week = rows.groupBy(week_start("game_date").alias("week"), "player_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(F.col("nba_fantasy_pts").cast("decimal(18,1)")).cast("double").alias("fantasy"),
    )
    best = top_k_with_ties(per_week, "fantasy", k, "week_rank", ["week"])
    return best.select("week", "week_rank", "player_id", "games", "fantasy")


def career_highs(game_log: DataFrame) -> DataFrame:
    """Career high per player in points, rebounds and assists, with the first game reaching it.

    A career is bounded by the calendar, so a player's rows go to one task; the
    pseudo-player's are left out before that, as the filter reaches the scan.
    """
    rows = without_pseudo_player(played(current_rows(game_log, ["player_id"])))
    cells = F.explode(F.array(*[F.struct(F.lit(s).alias("stat"), F.col(s).alias("value")) for s in ["pts", "reb", "ast"]]))
    long = rows.select("player_id", "game_id", "game_date", cells.alias("c")).select(
        "player_id", "game_id", "game_date", "c.stat", "c.value"
    ).where(F.col("value").isNotNull())
    first_best = F.min_by(F.struct("game_id", "game_date"), F.struct(-F.col("value"), F.col("game_date"), F.col("game_id")))
    agg = long.groupBy("player_id", "stat").agg(F.max("value").cast("int").alias("high"), first_best.alias("g"))
    return agg.select("player_id", "stat", "high", "g.game_id", "g.game_date")


def _by_game_order(partition: list[str]) -> Window:
    return Window.partitionBy(*partition).orderBy("game_date", "game_id")


def rolling_ten_game_points(game_log: DataFrame) -> DataFrame:
    """Scoring average over each player's last ten games played, at every game.
    The window is per player: a career is bounded by the calendar."""
    rows = played(current_rows(game_log))
    w = _by_game_order(["player_id"]).rowsBetween(-9, Window.currentRow)
    return rows.select(
        "player_id", "game_id", "game_date", "pts",
        F.count("pts").over(w).cast("int").alias("games_in_window"),
        F.avg("pts").over(w).alias("avg_pts_last10"),
    )


def scoring_streaks(game_log: DataFrame, threshold: int = 20) -> DataFrame:
    """Longest run of consecutive regular-season games at or above ``threshold``
    points per player and season (gaps and islands over the game order)."""
    rows = played(current_rows(regular_season(game_log)))
    hit = F.coalesce(F.col("pts") >= threshold, F.lit(False))
    order = _by_game_order(["player_id", "season"])
    numbered = rows.select("player_id", "season", "game_id", "game_date", hit.alias("_hit")).withColumn(
        "_n", F.row_number().over(order)
    )
    hits = numbered.where("_hit").withColumn("_island", F.col("_n") - F.row_number().over(order))
    runs = hits.groupBy("player_id", "season", "_island").agg(
        F.count(F.lit(1)).alias("_len"), F.min("game_date").alias("start_date"), F.max("game_date").alias("end_date")
    )
    best = F.min_by(F.struct("start_date", "end_date", "_len"), F.struct(-F.col("_len"), F.col("start_date")))
    return runs.groupBy("player_id", "season").agg(best.alias("b")).select(
        "player_id", "season", F.col("b._len").cast("int").alias("longest"), "b.start_date", "b.end_date"
    )


def cumulative_player_points(game_log: DataFrame) -> DataFrame:
    rows = played(current_rows(regular_season(game_log)))
    w = _by_game_order(["player_id", "season"]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(
        "player_id", "season", "game_id", "game_date",
        F.count(F.lit(1)).over(w).cast("int").alias("cum_gp"),
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(w).cast("bigint").alias(f"cum_{c}") for c in ["pts", "reb", "ast"]],
    )


def player_team_stints(game_log: DataFrame) -> DataFrame:
    rows = without_pseudo_player(played(current_rows(game_log))).where(F.col("team_id").isNotNull())
    stints = rows.groupBy("player_id", "season", "team_id").agg(
        F.count(F.lit(1)).cast("int").alias("games"),
        F.min("game_date").alias("first_game_date"),
        F.max("game_date").alias("last_game_date"),
    )
    w = Window.partitionBy("player_id", "season")
    return stints.withColumn("teams_in_season", F.count(F.lit(1)).over(w).cast("int"))


def age_scoring_curve(game_log: DataFrame) -> DataFrame:
    rows = played(current_rows(game_log)).where(F.col("age").isNotNull())
    agg = rows.groupBy("age").agg(
        F.count_distinct("player_id").alias("players"), F.count(F.lit(1)).alias("games"), _sum_long("pts")
    )
    return agg.withColumn("pts_per_game", guarded_ratio("pts", "games", 2))


# --- approximate, for distribution charts at scale -----------------------------------

QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def approx_scoring_quantiles(game_log: DataFrame, quantiles: list[float] = QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of regular-season points per game per season, from
    mergeable sketches (rank error about 1/accuracy of the players)."""
    cur = current_rows(regular_season(game_log))
    per_player = cur.groupBy("player_id", "season").agg(F.count("min").alias("gp"), F.sum("pts").alias("pts"))
    ppg = per_player.where(F.col("gp") > 0).select("season", (F.col("pts") / F.col("gp")).alias("ppg"))
    qs = ppg.groupBy("season").agg(F.percentile_approx("ppg", quantiles, accuracy).alias("values"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("q"), F.col("values").alias("value"))
    return qs.select("season", F.explode(pairs).alias("p")).select("season", "p.q", "p.value")


def approx_distinct_players(game_log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct players per team and season (HyperLogLog++)."""
    rows = without_pseudo_player(played(current_rows(game_log))).where(F.col("team_id").isNotNull())
    return rows.groupBy("team_id", "season").agg(F.approx_count_distinct("player_id", rsd).alias("players"))
