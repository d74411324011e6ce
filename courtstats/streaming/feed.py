"""The game feed as a stream.

Each micro-batch of deliveries competes with the stored rows of its months: per
(player, game, side) the latest ``ingested_at`` wins, so arrival order and
lateness never matter and nothing is dropped.  Tables derived from current rows
- season totals, team scores per side, the validation quarantine - are worked
out again from the new current rows of the months or seasons the batch touched:
a correction replaces the superseded row's values instead of adding to them.
The files of other months and seasons stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtstats.functions.rates import guarded_ratio
from courtstats.operators.dedupe import in_bounded_tasks, latest_rows
from courtstats.plans.feed import validate
from courtstats.plans.teams import sides
from courtstats.schemas import GAME_LOG_COLUMNS, GAME_LOG_SCHEMA, GAME_ROW_KEY
from courtstats.streaming.runner import MONTH, StreamTables, month_of, replace_groups, run_to_completion, touched

CURRENT = "game_log_current"
SEASON_TOTALS = "season_totals"
TEAM_SCORES = "team_scores"
QUARANTINE = "quarantine"
SEASON_KEY = ["player_id", "season", "season_type"]


def season_totals(current: DataFrame) -> DataFrame:
    agg = current.groupBy(*SEASON_KEY).agg(
        F.count("min").cast("int").alias("gp"),
        *[F.sum(c).cast("bigint").alias(c) for c in ["pts", "reb", "ast"]],
    )
    return agg.withColumn("pts_per_game", guarded_ratio("pts", "gp", 1))


def side_scores(current: DataFrame) -> DataFrame:
    return sides(in_bounded_tasks(current, ["game_id"])).select("game_id", "is_home", "team_id", "game_date", "pts")


def quarantined(rows: DataFrame) -> DataFrame:
    return validate(rows).where(F.size("reasons") > 0).select(*GAME_ROW_KEY, "ingested_at", "reasons", MONTH)


#: Derived tables: partition column, and rows from current rows.
VIEWS = {
    SEASON_TOTALS: ("season", season_totals),
    TEAM_SCORES: (MONTH, lambda current: side_scores(current).withColumn(MONTH, month_of("game_date"))),
    QUARANTINE: (MONTH, quarantined),
}


def maintain_feed_tables(stream: DataFrame, root: str, views: set[str] = frozenset(), once: bool = True) -> StreamTables:
    """Run the feed stream, keeping current rows and the requested derived
    tables (``season_totals``, ``team_scores``, ``quarantine``) under ``root``."""
    spark = stream.sparkSession
    schema = T.StructType([*GAME_LOG_SCHEMA.fields, T.StructField(MONTH, T.StringType())])
    layouts = {name: (derive(spark.createDataFrame([], schema)).schema, by) for name, (by, derive) in VIEWS.items()}
    tables = StreamTables(spark, f"{root}/tables", {CURRENT: (schema, MONTH), **layouts})

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = batch.select(*GAME_LOG_COLUMNS, month_of("game_date").alias(MONTH))
        groups = {MONTH: touched(incoming, MONTH)}
        if not groups[MONTH]:
            return
        table = tables.table(CURRENT)
        stored = table.read_below(batch_id).where(F.col(MONTH).isin(groups[MONTH]))
        table.replace(latest_rows(stored.unionByName(incoming), GAME_ROW_KEY, "ingested_at"), batch_id)
        current = table.read(batch_id)
        groups["season"] = touched(current.where(F.col(MONTH).isin(groups[MONTH])), "season") if SEASON_TOTALS in views else []
        for name in views:
            by, derive = VIEWS[name]
            tables.table(name).replace(derive(current.where(F.col(by).isin(groups[by]))), batch_id, groups[by])

    run_to_completion(stream, on_batch, f"{root}/checkpoint", once=once)
    return tables


ARRIVALS = "arrivals"


def arrivals_by_hour(stream: DataFrame, root: str, lag_days: float = 2.0, once: bool = True) -> DataFrame:
    """Deliveries per one-hour window of ``ingested_at``, with distinct games and
    late deliveries.  A stateful aggregation per (hour, game) - no watermark, so
    no delivery is ever dropped - emits its updated counts each trigger; the
    sink replaces those (hour, game) rows and the hourly figures are summed
    from them."""
    spark = stream.sparkSession
    delay = F.expr("timestampdiff(MICROSECOND, CAST(game_date AS TIMESTAMP_NTZ), ingested_at)") / F.lit(86_400_000_000.0)
    per_game = stream.groupBy(F.window("ingested_at", "1 hour").start.alias("window_start"), "game_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count(F.when(delay > lag_days, 1)).alias("late_deliveries")
    )
    per_game = per_game.withColumn(MONTH, month_of("window_start"))
    tables = StreamTables(spark, f"{root}/tables", {ARRIVALS: (per_game.schema, MONTH)})
    key = ["window_start", "game_id"]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Updated rows of a stateful aggregation: checkpointed, not cached.
        updated = batch.checkpoint(eager=True)
        if not updated.isEmpty():
            table = tables.table(ARRIVALS)
            stored = table.read_below(batch_id).where(F.col(MONTH).isin(touched(updated, MONTH)))
            table.replace(replace_groups(stored, updated, updated, key), batch_id)

    run_to_completion(per_game, on_batch, f"{root}/checkpoint", output_mode="update", once=once)
    pairs = tables.latest(ARRIVALS)
    return pairs.groupBy("window_start").agg(
        F.sum("deliveries").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_games"),
        F.sum("late_deliveries").cast("bigint").alias("late_deliveries"),
    )
