"""Shared Spark session and table folders for the tests.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1 table
folders; it must be set.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from courtstats.schemas import GAME_LOG_SCHEMA, TEAM_PSEUDO_PLAYER_ID


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("courtstats-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="courtstats-ckpt-"))
    yield session


def made_up_feed(spark):
    """4,000 box-score rows of 200 games, made up for the tests; each game has a row of the pseudo-player."""
    n = F.col("id")
    known = {
        "player_id": F.when(n % 20 == 0, TEAM_PSEUDO_PLAYER_ID).otherwise(n * 7 % 300),
        "game_id": F.floor(n / 20),
        "is_home": n % 2 == 0,
        "team_id": n % 2 + 1,
        "opponent_team_id": 2 - n % 2,
        "game_date": F.date_add(F.lit("2024-01-01"), F.floor(n / 200).cast("int")),
        "season": F.lit("2023-24"),
        "season_type": F.lit("Regular Season"),
        "won": n % 2 == 0,
        "min": F.lit(20.0),
        "pts": n % 31,
        "ingested_at": F.lit("2024-06-01 00:00:00"),
    }
    cells = [known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in GAME_LOG_SCHEMA]
    return spark.range(4000).select(*cells)


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
