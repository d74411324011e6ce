"""Whole-feed rebuilds, tables found by name, and what line-ups tell."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from courtstats import catalog, jobs, storage
from courtstats.functions.casts import lenient_double
from courtstats.operators.snapshots import SnapshotTable
from courtstats.plans import feed, lineups
from courtstats.schemas import COUNT_COLUMNS
from courtstats.sources.tables import read_table
from tests.conftest import data_dir
from tests.test_streaming import same


def test_curated_tables_answer_by_name(spark, scratch):
    spark.sql(f"CREATE DATABASE by_name LOCATION '{scratch}'")
    catalog.declare_tables(spark, "by_name")
    empty = catalog.column_profile(spark, "by_name").collect()
    assert len(empty) == 96 and not any(r["rows"] or r["nulls"] or r["distinct_values"] for r in empty)
    assert spark.sql("SELECT count(pts_per_shot_rank) FROM by_name.player_stats").first()[0] == 0
    row = spark.createDataFrame([(7, "Ana")], "player_id bigint, player_name string")
    full = row.select("*", *[F.lit(None).alias(f.name) for f in catalog.CURATED["player_metadata"].fields[2:]])
    catalog.publish(full, "player_metadata", "by_name")
    catalog.declare_tables(spark, "by_name")
    assert spark.sql("SELECT player_name FROM by_name.player_metadata").collect() == [("Ana",)]
    profile = {r["column_name"]: tuple(r)[3:] for r in catalog.column_profile(spark, "by_name").where("rows = 1").collect()}
    assert profile["player_id"] == (1, 0, 1) and profile["country"] == (1, 1, 0)


def test_impact_ratings_match_a_direct_solution(spark):
    log = read_table(spark, data_dir("sf0.001"), "game_log").where("season = '2024-25'")
    got = {r["player_id"]: r for r in lineups.player_impact_ratings(log).collect()}
    rows = feed.current_rows(log).where("season_type = 'Regular Season'").toPandas()
    on_floor = rows[(rows["min"] > 0) & (rows["min"] <= 80)]
    games = [g for g, own in on_floor.groupby("game_id") if own["is_home"].nunique() == 2]
    used = on_floor[on_floor["game_id"].isin(games)]
    players = sorted(used["player_id"].unique())
    design = np.zeros((len(games), len(players) + 1))
    design[:, -1] = 1
    for r in used.itertuples():
        design[games.index(r.game_id), players.index(r.player_id)] += (1 if r.is_home else -1) * r.min / 48
    points = rows.assign(pts=rows["pts"].fillna(0) * np.where(rows["is_home"], 1, -1)).groupby("game_id")["pts"].sum()
    penalty = np.diag([10.0] * len(players) + [0.0])
    direct = np.linalg.solve(design.T @ design + penalty, design.T @ points[games].to_numpy(float))
    assert sorted(got) == players
    assert max(abs(got[p]["rating"] - value) for p, value in zip(players, direct)) < 0.001
    assert {p: r["games"] for p, r in got.items()} == used.groupby("player_id").size().to_dict()


def test_game_context_knows_nothing_of_later_games(spark):
    log = read_table(spark, data_dir("sf0.001"), "game_log").where("season = '2024-25'")
    cut = "game_date <= '2025-01-15'"
    full, early = lineups.team_game_context(log), lineups.team_game_context(log.where(cut))
    assert same(full.where(cut), early)
    before = F.col("game_date") < "2025-01-15"
    turned = log.withColumn("won", F.when(before, F.col("won")).otherwise(~F.col("won")))
    assert same(full.where(before), lineups.team_game_context(turned).where(before))


def test_game_context_needs_few_columns(spark, monkeypatch):
    log = read_table(spark, data_dir("sf0.001"), "game_log").where("season = '2024-25'")
    full = lineups.team_game_context(log)
    few = feed.current_rows(log).drop("player_name", "nickname", "age", *[c for c in COUNT_COLUMNS if c != "pts"])
    monkeypatch.setattr(lineups, "current_rows", lambda rows: few)
    assert same(full, lineups.team_game_context(log))


def test_routed_events_leave_curated_tables(spark, monkeypatch, scratch):
    monkeypatch.setattr(storage, "new_work_dir", lambda spark, label: f"{scratch}/{label}")
    src = data_dir("sf0.001")
    routed = jobs.stream_object_routing(spark, src)
    root = f"{scratch}/stream-routing/curated"
    stats, profiles = SnapshotTable(spark, f"{root}/player_stats"), SnapshotTable(spark, f"{root}/player_metadata")
    keys = {r["key"] for r in routed.collect()}
    for table, name in ((stats, "totals_extract"), (profiles, "profile_extract")):
        announced = read_table(spark, src, name).where(F.col("source_file").isin(*keys)).select("extract_id").distinct()
        assert table.versions() == sorted(r[0] for r in announced.collect())
    versions = stats.versions()
    jobs.stream_object_routing(spark, src)  # the same folder: a restart
    assert stats.versions() == versions


def test_only_decimal_text_is_a_number(spark):
    texts = [" 12.5 ", "-.5", "7.", "1e3", "NaN", "Infinity", "1.5d", "1.5f", "", "n/a", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(lenient_double("t")).collect()
    assert [r[0] for r in got] == [12.5, -0.5, 7.0, 1000.0, *[None] * 7]
