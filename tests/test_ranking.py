"""Ranks computed from value counts equal rank() over the rows, and the rate
and rank example of the curated stats table."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from courtstats.operators.ranking import RankSpec, rows_at_best, top_k, top_k_with_ties, with_ranks
from courtstats.plans.stats import stage_stats_extracts
from courtstats.schemas import RAW_TOTALS_COLUMNS


def test_rates_and_ranks_example(spark):
    rows = [  # player_id, gp, pts, fga, tov
        ("1", "4", "101", "80", "8"),
        ("2", "10", "253", "200", "20"),
        ("3", "2", "23", "40", "1"),
        ("4", "1", "2", "0", "0"),
        ("5", "0", "0", "0", "0"),
    ]
    data = []
    for pid, gp, pts, fga, tov in rows:
        rec = {c: None for c in RAW_TOTALS_COLUMNS}
        rec.update(PLAYER_ID=pid, GP=gp, PTS=pts, FGA=fga, TOV=tov)
        data.append((1, *[rec[c] for c in RAW_TOTALS_COLUMNS]))
    schema = "extract_id bigint, " + ", ".join(f"{c} string" for c in RAW_TOTALS_COLUMNS)
    staged = stage_stats_extracts(spark.createDataFrame(data, schema), "2025-01-01")
    got = {
        r.player_id: (r.pts_per_game, r.pts_per_game_rank, r.pts_per_shot, r.pts_per_shot_rank, r.tov_per_game, r.tov_per_game_rank)
        for r in staged.collect()
    }
    assert got == {
        1: (25.3, 1, 1.26, 2, 2.0, 4),
        2: (25.3, 1, 1.27, 1, 2.0, 4),
        3: (11.5, 3, 0.58, 3, 0.5, 3),
        4: (2.0, 4, None, 4, 0.0, 2),
        5: (None, 5, None, 4, None, 1),
    }


values = st.lists(st.one_of(st.none(), st.integers(min_value=-3, max_value=6)), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(values=values, groups=st.integers(min_value=1, max_value=3))
def test_value_count_rank_equals_window_rank(spark, values, groups):
    rows = [(i, i % groups, None if v is None else v / 2) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id int, g int, v double")
    specs = [RankSpec("v", "r_desc", True), RankSpec("v", "r_asc", False), RankSpec("v", "r_asc_last", False, nulls_first=False)]
    got = with_ranks(df, specs, ["g"]).orderBy("id").collect()
    w = Window.partitionBy("g")
    expected = df.select(
        "id",
        F.rank().over(w.orderBy(F.col("v").desc_nulls_last())).alias("r_desc"),
        F.rank().over(w.orderBy(F.col("v").asc_nulls_first())).alias("r_asc"),
        F.rank().over(w.orderBy(F.col("v").asc_nulls_last())).alias("r_asc_last"),
    ).orderBy("id").collect()
    assert [(r.r_desc, r.r_asc, r.r_asc_last) for r in got] == [(r.r_desc, r.r_asc, r.r_asc_last) for r in expected]


def test_top_k_with_ties_and_best(spark):
    df = spark.createDataFrame(
        [("a", 1, 10.0), ("a", 2, 10.0), ("a", 3, 8.0), ("a", 4, 7.0), ("b", 5, None), ("b", 6, 3.0)], "g string, id int, v double"
    )
    top2 = {(r.g, r.id, r.rank) for r in top_k_with_ties(df, "v", 2, "rank", ["g"]).collect()}
    assert top2 == {("a", 1, 1), ("a", 2, 1), ("b", 6, 1)}
    best = {r.id for r in rows_at_best(df, "v", ["g"]).collect()}
    assert best == {1, 2, 6}
    lowest = {r.id for r in rows_at_best(df, "v", ["g"], highest=False).collect()}
    assert lowest == {4, 6}


def test_top_k_breaks_ties_by_id(spark):
    rows = [(i, float(random.Random(i).choice([1, 2, 3]))) for i in range(50)]
    df = spark.createDataFrame(rows, "id int, v double")
    got = [(r.position, r.id) for r in top_k(df, "v", 5, ["id"]).orderBy("position").collect()]
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))[:5]
    assert got == [(i + 1, r[0]) for i, r in enumerate(expected)]
