"""Expired table versions, player ids found by name, and forecasts of the coming season."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtstats import jobs, storage
from courtstats.operators.snapshots import SnapshotTable, UnknownVersionError
from courtstats.plans import feed, forecast, recovery
from courtstats.plans.sql import query_sql
from courtstats.plans.versions import expire_versions
from courtstats.sources.tables import read_table
from tests.compare import close, duckdb_over, first_difference, rows_of_duckdb, rows_of_spark
from tests.conftest import data_dir


def test_expired_versions_are_gone_and_kept_ones_unchanged(spark):
    root = storage.new_work_dir(spark, "retention")
    table = SnapshotTable(spark, f"{root}/table")
    for version in range(1, 6):
        table.write(spark.range(version), version)
    days = {1: "2024-01-05", 2: "2024-01-31", 3: "2025-01-01", 4: "2024-02-01", 5: "2024-02-02"}
    landed = spark.createDataFrame(list(days.items()), "version bigint, day string").select(
        "version", F.col("day").cast("timestamp_ntz").alias("landed_at")
    )
    got = {r["version"]: (r["table_rows"], r["kept"]) for r in expire_versions(table, landed, f"{root}/first").collect()}
    assert got == {1: (1, False), 2: (2, True), 3: (3, True), 4: (4, False), 5: (5, True)}
    assert table.versions() == [2, 3, 5] and not storage.exists(spark, table.path(4))
    assert [table.read(v).count() for v in (2, 3, 5)] == [2, 3, 5] and table.read().count() == 5
    with pytest.raises(UnknownVersionError):
        table.read(4)
    assert expire_versions(table, landed, f"{root}/second").where("not kept").count() == 0
    assert table.versions() == [2, 3, 5]


def test_only_folders_of_this_run_can_be_removed(spark, scratch):
    table = SnapshotTable(spark, scratch)
    table.write(spark.range(3), 1)
    own = storage.new_work_dir(spark, "own")
    for path in (own, f"{own}/../other", f"{own}-more/x"):
        with pytest.raises(PermissionError):
            storage.remove_own(spark, path)
    with pytest.raises(PermissionError):
        table.drop(1)
    assert table.read(1).count() == 3


def _landed(spark, name: str, rows: list[tuple]):
    """Made-up extract rows: (extract, id, name), all other columns as in one real row."""
    one = read_table(spark, data_dir("sf0.001"), name).limit(1).drop("extract_id", "PLAYER_ID", "PLAYER_NAME")
    return spark.createDataFrame(rows, "extract_id bigint, PLAYER_ID string, PLAYER_NAME string").crossJoin(F.broadcast(one))


def test_ids_are_recovered_by_name(spark):
    totals = _landed(spark, "totals_extract", [
        (1, "7.0", "Zoë Ray"), (2, None, " ZOË  ray"), (2, None, " ZOË  ray"),  # one row, sent twice
        (3, "n/a", "Zoë Ray"), (3, "7", "Zoë Ray"),  # the id is taken in this extract
        (4, None, "Zoë Ray"), (4, None, "zoë ray"),  # two different rows
        (1, "8", "Al Bo"), (1, "9", "al bo"), (2, None, "Al Bo"),  # two players of one name
        (2, None, None), (2, None, "Nobody"),
        (5, None, "Zoë Ray"), (5, None, "Z. Ray"),  # two names of one player
    ])
    profiles = _landed(spark, "profile_extract", [(1, "7", "Z. Ray"), (1, None, "Zoë Ray"), (2, None, "zoë ray")])
    recovered = recovery.recoverable_ids(totals, profiles).checkpoint()
    got = {(r["dataset"], r["extract_id"], r["name_form"]): (r["landed_rows"], r["candidates"], r["player_id"]) for r in recovered.collect()}
    assert got == {
        ("stats", 2, "zoë ray"): (2, 1, 7), ("stats", 3, "zoë ray"): (1, 1, None), ("stats", 4, "zoë ray"): (2, 1, None),
        ("stats", 2, "al bo"): (1, 2, None), ("stats", 2, None): (1, 0, None), ("stats", 2, "nobody"): (1, 0, None),
        ("stats", 5, "zoë ray"): (1, 1, 7), ("stats", 5, "z. ray"): (1, 1, 7),
        ("profiles", 1, "zoë ray"): (1, 1, None), ("profiles", 2, "zoë ray"): (1, 1, 7),
    }
    filled = recovery.with_recovered_ids(totals, recovered, "stats")
    assert filled.columns == totals.columns and filled.count() == totals.count()
    assert filled.where("extract_id = 2 and PLAYER_ID = '7'").count() == 2
    left = recovery.still_without_id(filled).groupBy("extract_id").count()
    assert {r[0]: r[1] for r in left.collect()} == {2: 3, 3: 1, 4: 2, 5: 2}


def test_recoverable_ids_match_their_sql_on_odd_rows(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    report = recovery.recoverable_ids(read_table(spark, odd, "totals_extract"), read_table(spark, odd, "profile_extract"))
    got = rows_of_spark(report.select(*recovery.REPORT_COLUMNS))
    _, expected = rows_of_duckdb(duckdb_over(odd), query_sql("recover_player_ids"))
    assert got and close(got, expected), first_difference(got, expected)


def _direct(lines, known):
    """Weights from stacked equations, the penalty as further rows."""
    def inputs(rows):
        return np.column_stack([np.ones(len(rows)), rows[["pts", "reb", "ast", "min", "age"]], rows["age"] ** 2])

    left = np.vstack([inputs(known), np.eye(7)])
    right = np.vstack([known[["next_pts", "next_reb", "next_ast"]], np.zeros((7, 3))])
    return inputs(lines) @ np.linalg.lstsq(left, right, rcond=None)[0]


def test_forecasts_match_a_direct_solution(spark):
    log = read_table(spark, data_dir("sf0.01"), "game_log")
    got = jobs.player_development_forecast(spark, data_dir("sf0.01")).toPandas().set_index("player_id").sort_index()
    rows = feed.current_rows(log).where("season_type = 'Regular Season' and min > 0 and min <= 80 and season <= '2024-25'").toPandas()
    lines = rows.groupby(["player_id", "season"]).agg({**dict.fromkeys(["pts", "reb", "ast", "min"], "mean"), "age": "max"})
    lines = lines.fillna({c: 0 for c in ("pts", "reb", "ast", "min")}).dropna(subset="age").reset_index()
    lines["year"] = lines["season"].str[:4].astype(int)
    later = lines.assign(year=lines["year"] - 1)[["player_id", "year", "pts", "reb", "ast"]]
    known = lines.merge(later.rename(columns={c: f"next_{c}" for c in ("pts", "reb", "ast")}), on=["player_id", "year"])
    now = lines[lines["season"] == "2024-25"].set_index("player_id").sort_index()
    assert len(known) and list(got.index) == list(now.index)
    np.testing.assert_allclose(got.filter(like="forecast").to_numpy(), _direct(now, known), rtol=1e-6)
    np.testing.assert_allclose(got["pts_per_game"], now["pts"])
    # The error of the last season comes from weights that have not seen it.
    errors = forecast.forecast_errors(forecast.season_lines(log, "2024-25").checkpoint(), "2024-25").first()
    last = known["year"] == 2023
    expected = np.abs(_direct(known[last], known[~last]) - known[last][["next_pts", "next_reb", "next_ast"]]).mean()
    assert errors["players"] == last.sum()
    np.testing.assert_allclose([errors[f"{c}_error"] for c in ("pts", "reb", "ast")], expected, rtol=1e-6)
