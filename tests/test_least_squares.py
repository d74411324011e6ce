"""Ridge regression whose unknowns are dealt into parts."""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from courtstats.operators import least_squares


def made_up_cells(systems: int, rows: int, unknowns: int) -> pd.DataFrame:
    rng = np.random.default_rng(7)
    own = [(f"s{s}", r, float(rng.normal(3, 9)), int(u), float(rng.uniform(-1, 1)))
           for s in range(systems) for r in range(rows) for u in rng.choice(unknowns, 6, replace=False)]
    cells = pd.DataFrame(own, columns=["system", "row", "target", "unknown", "weight"])
    cells["target"] = cells.groupby(["system", "row"])["target"].transform("first")
    return cells


def test_unknowns_in_many_parts_solve_the_same_system(spark, monkeypatch):
    monkeypatch.setattr(least_squares, "PART_CELLS", 150)
    cells = made_up_cells(systems=2, rows=90, unknowns=25)
    table = spark.createDataFrame(cells)
    unknowns = table.groupBy("system", "unknown").agg((F.first("unknown") % 4).alias("near"), F.count(F.lit(1)).alias("cells"))
    got = {(r["system"], r["unknown"]): r["value"] for r in least_squares.sparse_ridge(table, unknowns, 2.0).collect()}
    for system, own in cells.groupby("system"):
        design = own.pivot(index="row", columns="unknown", values="weight").fillna(0.0)
        names, design = list(design.columns), np.column_stack([design, np.ones(len(design))])
        penalty = np.diag([2.0] * len(names) + [0.0])
        direct = np.linalg.solve(design.T @ design + penalty, design.T @ own.groupby("row")["target"].first())
        assert np.allclose([got.pop((system, name)) for name in names], direct[:-1], atol=0.001)
    assert not got


def test_a_part_sends_one_sum_a_row():
    cells = made_up_cells(systems=1, rows=10, unknowns=8).assign(part=0, block=lambda c: c["row"] % 3)
    packed = least_squares._pack(cells).iloc[0]
    assert len(pickle.loads(packed["numbers"])["weight"]) == 60
    assert len(pickle.loads(packed["rows"])) == 10


def test_no_cells_no_values(spark):
    cells = spark.createDataFrame([], "system string, row bigint, target double, unknown bigint, weight double")
    unknowns = spark.createDataFrame([], "system string, unknown bigint, near bigint, cells bigint")
    assert least_squares.sparse_ridge(cells, unknowns, 1.0).collect() == []
