"""Upsert semantics, versioned snapshots and the conflict rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courtstats.operators import dedupe
from courtstats.operators.merge import apply_in_order, upsert
from courtstats.operators.snapshots import SnapshotTable, UnknownVersionError
from courtstats.plans import stats
from courtstats.sources.tables import read_table
from tests.conftest import data_dir


def _key(r):
    return (r[0] is None, r[0] or 0, r[1] is None, r[1] or 0)


def rows(df):
    return sorted(((r.player_id, r.pts) for r in df.collect()), key=_key)


def test_merge_scenario(spark):
    s1 = spark.createDataFrame([(1, 100), (2, 50), (3, 30)], "player_id bigint, pts int")
    incoming = spark.createDataFrame([(1, 140), (2, None), (4, 10), (None, 5)], "player_id bigint, pts int")
    s2 = upsert(s1, incoming, "player_id")
    key = _key
    assert sorted(rows(s2), key=key) == sorted([(1, 140), (2, None), (3, 30), (4, 10), (None, 5)], key=key)
    again = upsert(s2, incoming, "player_id")
    assert sorted(rows(again), key=key) == sorted([(1, 140), (2, None), (3, 30), (4, 10), (None, 5), (None, 5)], key=key)


def test_one_pass_equals_sequential_upserts(spark):
    inc = spark.createDataFrame(
        [(1, 1, 10), (1, 2, 20), (1, None, 1), (2, 1, 11), (2, 3, 33), (3, 2, 22), (3, None, 1)],
        "extract_id bigint, player_id bigint, pts int",
    )
    table = spark.createDataFrame([], "player_id bigint, pts int")
    for k in (1, 2, 3):
        table = upsert(table, inc.where(F.col("extract_id") == k).drop("extract_id"), "player_id")
    key = _key
    assert sorted(rows(apply_in_order(inc, "player_id", "extract_id").drop("extract_id")), key=key) == sorted(rows(table), key=key)


def test_versions_are_snapshots_and_unknown_fails(spark, scratch):
    raw = read_table(spark, data_dir("sf0.01"), "totals_extract")
    table = stats.run_stats_curation(spark, raw, scratch, "2025-01-01")
    ids = table.versions()
    assert ids == sorted(r[0] for r in raw.select("extract_id").distinct().collect())
    staged = spark.read.parquet(f"{scratch}/staged")
    for k in ids:
        expected = stats.final_stats(staged, upto=k)
        got = table.read(k)
        assert got.exceptAll(expected.select(*got.columns)).count() == 0
        assert expected.select(*got.columns).exceptAll(got).count() == 0
    with pytest.raises(UnknownVersionError):
        table.read(max(ids) + 1)
    # A version written incrementally after the others equals the one-job write.
    inc = SnapshotTable(spark, f"{scratch}/incremental")
    for k in ids:
        stats.apply_extracts(inc, staged.where(F.col("extract_id") == k), [k])
    last = table.read(ids[-1])
    assert inc.read(ids[-1]).select(*last.columns).exceptAll(last).count() == 0


def test_conflicting_rows_in_one_extract_fail(spark):
    raw = read_table(spark, _odd(), "totals_extract")
    with pytest.raises(Exception, match="conflicting rows"):
        stats.stage_stats_extracts(raw).collect()


def _odd():
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_half_written_version_is_invisible_and_replaced(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/t")
    rows = spark.createDataFrame([(1, 10), (2, 20)], "player_id bigint, pts int")
    table.write(rows, 1)
    # A folder left behind by a write that died before committing.
    rows.write.parquet(f"{scratch}/t/snapshot_id=2/attempt")
    assert table.versions() == [1]
    with pytest.raises(UnknownVersionError):
        table.read(2)
    # The replayed write of version 2 replaces the leftovers whole.
    table.write(upsert(table.read(1), spark.createDataFrame([(2, 25)], "player_id bigint, pts int"), "player_id"), 2)
    assert table.versions() == [1, 2]
    assert rows_of(table.read(2)) == [(1, 10), (2, 25)]


def rows_of(df):
    return sorted((r.player_id, r.pts) for r in df.collect())


def test_current_versions_are_found_in_tasks_of_bounded_size(spark, monkeypatch):
    rows = [(i % 900, i % 2 == 0, i // 900, f"v{i}") for i in range(2700)] * 2
    log = spark.createDataFrame(rows, "id bigint, home boolean, sent int, value string")
    whole = dedupe.latest_rows(log, ["id", "home"], "sent")
    monkeypatch.setattr(dedupe, "TASK_ROWS", 100)
    parts = dedupe.latest_rows(log, ["id", "home"], "sent")
    assert parts.rdd.getNumPartitions() == 54
    assert sorted(parts.collect()) == sorted(whole.collect()) == sorted(set(r for r in rows if r[2] == 2))
