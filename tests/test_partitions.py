"""Tables of which a write replaces only the partitions it changes."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import types as T
from courtstats.plans.feed import current_rows
from courtstats.schemas import GAME_LOG_SCHEMA
from courtstats.sources.tables import read_table, stream_table
from courtstats.streaming import feed as stream_feed
from tests.conftest import data_dir
from tests.test_streaming import same

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("part", T.StringType())])


def files(root: str) -> dict[str, int]:
    """Every data file under a folder with the time it was written."""
    found = (os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet"))
    return {path: os.stat(path).st_mtime_ns for path in found}


def test_a_batch_leaves_other_months_alone(spark, scratch):
    src, landing = data_dir("sf0.001"), f"{scratch}/landing"
    os.makedirs(landing)
    log = pq.read_table(os.path.join(src, "game_log.parquet"))
    later = pc.greater_equal(log["game_date"], pc.cast("2025-01-01", log["game_date"].type))
    views = {stream_feed.SEASON_TOTALS, stream_feed.TEAM_SCORES, stream_feed.QUARANTINE}

    def run():
        stream = stream_table(spark, landing, "game_log", schema=GAME_LOG_SCHEMA, pattern="game_log-*.parquet")
        return stream_feed.maintain_feed_tables(stream, f"{scratch}/out", views)

    pq.write_table(log.filter(pc.invert(later)), f"{landing}/game_log-0.parquet")
    tables = run()
    before = files(f"{scratch}/out/tables")
    pq.write_table(log.filter(later), f"{landing}/game_log-1.parquet")
    tables = run()
    assert before.items() <= files(f"{scratch}/out/tables").items()
    for name in (stream_feed.CURRENT, *views):
        old, new = (tables.table(name).partitions(v) for v in (0, 1))
        changed = {part for part in new if new[part] != old.get(part)}
        assert changed and all(part >= ("season=2024-25" if part.startswith("season") else "month=2025-01") for part in changed)
    assert same(current_rows(read_table(spark, src, "game_log")), tables.latest(stream_feed.CURRENT))
