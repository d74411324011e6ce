"""Lenient casts and profile cleaning on hand-made edge values."""

from __future__ import annotations

import pytest

from courtstats.functions import (
    birthdate_from_text,
    draft_value,
    guarded_ratio,
    height_to_cm,
    lenient_integer,
    weight_to_kg,
)


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_integer_text(spark):
    cases = {"215": 215, "215.0": 215, "215.7": 215, "-3.7": -3, " 12 ": 12, "+7": 7, "": None, "Undrafted": None,
             "1e2": None, "3000000000": None, "1_0": None, "n/a": None, None: None}
    got = one_column(spark, list(cases)).select("v", lenient_integer("v").alias("i")).collect()
    assert {r.v: r.i for r in got} == cases


def test_integer_text_as_bigint(spark):
    got = one_column(spark, ["40000000123.0", " 3000000000 "]).select(lenient_integer("v", "bigint").alias("i")).collect()
    assert [r.i for r in got] == [40000000123, 3000000000]


def test_draft_sentinel(spark):
    cases = {"2003": 2003, "0": 0, "Undrafted": None, "undrafted": None, None: None, "7.0": 7}
    got = one_column(spark, list(cases)).select("v", draft_value("v").alias("d")).collect()
    assert {r.v: r.d for r in got} == cases


def test_birthdate(spark):
    import datetime as dt

    cases = {"1990-02-03T00:00:00": dt.date(1990, 2, 3), "1990-02-30T00:00:00": None, "1990-2-3": None,
             "junk": None, "": None, "unknown": None, None: None}
    got = one_column(spark, list(cases)).select("v", birthdate_from_text("v").alias("d")).collect()
    assert {r.v: r.d for r in got} == cases


def test_height(spark):
    cases = {"6-9": 205.7, " 6 - 9 ": 205.7, "7-0": 213.4, "6-13": 215.9, "+6-+2": 188.0, "6": None, "6-": None,
             "6-9-1": None, "6-9.5": None, "": None, None: None}
    got = one_column(spark, list(cases)).select("v", height_to_cm("v").alias("h")).collect()
    assert {r.v: r.h for r in got} == cases


def test_weight(spark):
    got = one_column(spark, [250, 215, 0, None], "int").select(weight_to_kg("v").alias("k")).collect()
    assert [r.k for r in got] == [113.4, 97.5, 0.0, None]


@pytest.mark.parametrize(
    "num,den,scale,expected",
    [(101, 4, 1, 25.3), (253, 10, 1, 25.3), (23, 40, 2, 0.58), (23, 2, 1, 11.5), (5, 0, 1, None), (5, -2, 1, None), (None, 3, 1, None)],
)
def test_guarded_ratio_rounds_half_up(spark, num, den, scale, expected):
    df = spark.createDataFrame([(num, den)], "n int, d int")
    assert df.select(guarded_ratio("n", "d", scale).alias("r")).first().r == expected


def test_name_normal_form(spark):
    from courtstats.functions import name_normal_form

    # Composed and decomposed forms of the same made-up name, with odd spacing and case.
    names = ["José  Ramos", " JOSÉ RAMOS ", "José Ramos"]
    got = {r.n for r in one_column(spark, names).select(name_normal_form("v").alias("n")).collect()}
    assert got == {"josé ramos"}
