"""Classifiers that jobs fit learn nothing from held-out documents."""

import os

import duckdb
import pytest

from courtstats.llm import jobs
from tests.conftest import data_dir

HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 4 = 2"


@pytest.mark.parametrize(
    ("job", "table", "column", "turned"),
    [
        (jobs.toxicity_scores, "labels", "toxic", "1 - toxic"),
        (jobs.document_languages, "documents", "lang", "'xx'"),
    ],
)
def test_held_out_labels_change_nothing(spark, scratch, job, table, column, turned):
    source = data_dir("sf0.001")
    for name in ("documents", "labels"):
        path = os.path.join(source, f"{name}.parquet")
        rows = spark.read.parquet(path)
        if name == table:
            rows = rows.selectExpr("* EXCEPT (" + column + ")", f"IF({HELD_OUT}, {turned}, {column}) AS {column}").select(*rows.columns)
            assert rows.exceptAll(spark.read.parquet(path)).count() > 10
            # One file in the same order, so that only the labels differ.
            duckdb.from_arrow(rows.coalesce(1).toArrow()).write_parquet(f"{scratch}/{name}.parquet")
        else:
            os.symlink(path, f"{scratch}/{name}.parquet")
    one, other = (sorted(map(tuple, job(spark, folder).collect())) for folder in (source, scratch))
    assert one == other
