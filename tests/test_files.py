"""Header CSV landing and scanning: values survive, headers are checked."""

from __future__ import annotations

import os

import pytest

from courtstats.operators.mapping import apply_mapping

COLUMNS = ["PLAYER_ID", "PLAYER_NAME", "NICKNAME"]


def test_mapping_matches_case_drops_extras_and_requires_columns(spark):
    df = spark.createDataFrame([("7.0", "x", "extra")], "player_id string, Player_Name string, OTHER string")
    typed = apply_mapping(df, [("PLAYER_ID", "bigint"), ("PLAYER_NAME", "string")])
    assert typed.columns == ["player_id", "player_name"]
    assert typed.first().player_id == 7
    with pytest.raises(ValueError, match="NICKNAME"):
        apply_mapping(df, [("PLAYER_ID", "bigint"), ("NICKNAME", "string")])
