"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from courtstats.operators import dedupe
from courtstats.plans import feed, stats, teams
from courtstats.sources.tables import read_table
from tests.conftest import data_dir, made_up_feed
from tests.test_streaming import same


def plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_ranked_staging_has_no_single_partition_exchange_or_python(spark):
    staged = stats.stage_stats_extracts(read_table(spark, data_dir("sf0.01"), "totals_extract"), "2025-01-01")
    final = stats.final_stats(staged)
    text = plan_text(final)
    assert "SinglePartition" not in text
    assert "EvalPython" not in text
    assert "BroadcastHashJoin" in text  # the checked rank lookup


def test_feed_reports_read_only_needed_columns(spark):
    text = plan_text(feed.dnp_counts(read_table(spark, data_dir("sf0.01"), "game_log")))
    scan = [line for line in text.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scan and all("nickname" not in line and "nba_fantasy_pts" not in line for line in scan)


def test_history_read_prunes_to_one_version(spark, scratch):
    from pyspark.sql import functions as F

    table = stats.run_stats_curation(spark, read_table(spark, data_dir("sf0.001"), "totals_extract"), scratch, "2025-01-01")
    one = table.history().where(F.col("snapshot_id") == table.versions()[0])
    text = plan_text(one)
    assert "PartitionFilters: [isnotnull(snapshot_id" in text
    assert one.count() == table.read(table.versions()[0]).count()


@pytest.mark.parametrize("report", [feed.career_highs, teams.elo_team_ratings])
def test_reports_pick_current_rows_in_tasks_of_bounded_size(spark, monkeypatch, report):
    log = read_table(spark, data_dir("sf0.001"), "game_log")
    whole = report(log)
    monkeypatch.setattr(dedupe, "TASK_ROWS", 200)
    parts = report(log)
    tasks = -(-log.count() // 200)
    assert f", {tasks}), REPARTITION_BY_NUM" in plan_text(parts)
    assert same(whole, parts)


@pytest.mark.parametrize("report", [feed.career_highs, teams.elo_team_ratings, teams.team_game_scores])
def test_reports_group_current_rows_in_the_tasks_that_picked_them(spark, monkeypatch, report):
    monkeypatch.setattr(dedupe, "TASK_ROWS", 200)
    text = plan_text(report(made_up_feed(spark)))
    assert "REPARTITION_BY_NUM" in text and "ENSURE_REQUIREMENTS" not in text


def test_the_pseudo_player_is_left_out_of_career_highs_before_the_shuffle(spark, scratch):
    made_up_feed(spark).write.parquet(f"{scratch}/game_log.parquet")
    text = plan_text(feed.career_highs(read_table(spark, scratch, "game_log")))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and all("Not(EqualTo(player_id,39000000000))" in line for line in pushed)
