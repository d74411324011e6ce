"""Streams give the batch result whatever the batching, and survive restarts."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from courtstats.operators import dedupe
from courtstats.plans import feed, teams
from courtstats.schemas import GAME_LOG_SCHEMA
from courtstats.sources.tables import read_table, stream_table
from courtstats.streaming import feed as stream_feed
from tests.conftest import data_dir, made_up_feed


def land_in_pieces(src: str, table: str, dest: str, pieces: int, order: str, first: int = 0, last: int | None = None) -> None:
    """Copy a table into ``pieces`` arrival files in ``order``, writing pieces [first, last)."""
    t = pq.read_table(os.path.join(src, f"{table}.parquet"))
    t = t.take(pc.sort_indices(t, sort_keys=[(order, "ascending")]))
    size = -(-t.num_rows // pieces)
    os.makedirs(dest, exist_ok=True)
    for i in range(first, pieces if last is None else last):
        pq.write_table(t.slice(i * size, size), os.path.join(dest, f"{table}-{i:03d}.parquet"))


def same(a, b) -> bool:
    b = b.select(*a.columns)
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def feed_stream(spark, landing):
    return stream_table(spark, landing, "game_log", schema=GAME_LOG_SCHEMA, pattern="game_log-*.parquet", maxFilesPerTrigger="1")


def test_feed_tables_match_batch_across_restarts(spark, scratch):
    src = data_dir("sf0.001")
    landing, root = f"{scratch}/landing", f"{scratch}/out"
    views = {stream_feed.SEASON_TOTALS, stream_feed.TEAM_SCORES, stream_feed.QUARANTINE}
    # Deliveries arrive in ingestion order, in five files; stop after three.
    land_in_pieces(src, "game_log", landing, 5, "ingested_at", 0, 3)
    stream_feed.maintain_feed_tables(feed_stream(spark, landing), root, views)
    land_in_pieces(src, "game_log", landing, 5, "ingested_at", 3)
    tables = stream_feed.maintain_feed_tables(feed_stream(spark, landing), root, views)
    versions = tables.table(stream_feed.CURRENT).versions()
    assert len(versions) == 5
    # A restart with no new files writes nothing.
    stream_feed.maintain_feed_tables(feed_stream(spark, landing), root, views)
    assert tables.table(stream_feed.CURRENT).versions() == versions

    game_log = read_table(spark, src, "game_log")
    current = feed.current_rows(game_log)
    assert same(current, tables.latest(stream_feed.CURRENT))
    assert same(stream_feed.season_totals(current), tables.latest(stream_feed.SEASON_TOTALS))
    assert same(teams.team_game_scores(game_log).select("game_id", "is_home", "team_id", "game_date", "pts"),
                tables.latest(stream_feed.TEAM_SCORES))
    assert same(feed.game_log_validation(game_log), tables.latest(stream_feed.QUARANTINE))


@pytest.mark.parametrize("name", ["game_log_current", "season_totals", "team_scores", "quarantine"])
def test_streams_pick_current_rows_in_tasks_of_bounded_size(spark, scratch, monkeypatch, name):
    monkeypatch.setattr(dedupe, "TASK_ROWS", 200)
    found = []

    def counted(rows, *by):
        latest = dedupe.latest_rows(rows, *by)
        found.append((rows.count(), latest.rdd.getNumPartitions()))
        return latest

    monkeypatch.setattr(stream_feed, "latest_rows", counted)
    stream = stream_table(spark, data_dir("sf0.001"), "game_log")
    tables = stream_feed.maintain_feed_tables(stream, scratch, {name} & set(stream_feed.VIEWS))
    assert found and all(8 < rows / 200 <= tasks for rows, tasks in found)
    assert tables.latest(name).count() > 0


def test_stream_sums_team_scores_in_tasks_of_bounded_size(spark, monkeypatch):
    current = made_up_feed(spark)
    whole = stream_feed.side_scores(current)
    monkeypatch.setattr(dedupe, "TASK_ROWS", 200)
    parts = stream_feed.side_scores(current)
    assert parts.rdd.getNumPartitions() == 20
    assert same(whole, parts)


def test_late_older_delivery_never_replaces_newer(spark, scratch):
    src = data_dir("sf0.001")
    landing = f"{scratch}/landing"
    # Newest deliveries first: every later file holds older versions.
    t = pq.read_table(os.path.join(src, "game_log.parquet"))
    t = t.take(pc.sort_indices(t, sort_keys=[("ingested_at", "descending")]))
    os.makedirs(landing)
    half = t.num_rows // 2
    pq.write_table(t.slice(0, half), f"{landing}/game_log-000.parquet")
    pq.write_table(t.slice(half), f"{landing}/game_log-001.parquet")
    tables = stream_feed.maintain_feed_tables(feed_stream(spark, landing), f"{scratch}/out")
    assert same(feed.current_rows(read_table(spark, src, "game_log")), tables.latest(stream_feed.CURRENT))


def test_arrivals_by_hour_across_batches(spark, scratch):
    src = data_dir("sf0.001")
    landing = f"{scratch}/landing"
    land_in_pieces(src, "game_log", landing, 3, "ingested_at")
    got = stream_feed.arrivals_by_hour(feed_stream(spark, landing), f"{scratch}/out")
    from pyspark.sql import functions as F

    g = read_table(spark, src, "game_log")
    late = F.expr("timestampdiff(MICROSECOND, CAST(game_date AS TIMESTAMP_NTZ), ingested_at)") / 86_400_000_000.0 > 2
    expected = g.groupBy(F.date_trunc("hour", "ingested_at").cast("timestamp_ntz").alias("window_start")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct("game_id").alias("distinct_games"),
        F.count(F.when(late, 1)).alias("late_deliveries"),
    )
    assert same(expected, got)


def extract_stream(spark, landing, schema, name):
    return stream_table(spark, landing, name, schema=schema, pattern=f"{name}-*.parquet")
