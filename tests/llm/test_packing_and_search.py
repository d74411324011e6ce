"""Packing round trips and bounds; nearest neighbours against brute force; the jobs and the pipeline."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.conftest import data_dir

import corpus_pipeline
from courtstats.llm import jobs, neighbours, packing

TEXTS = [None, "", "  ", "Hello, it's 42 degrees", "<|endoftext|> a b\x1cc", "word " * 7, "İstanbul ΟΔΟΣ ñandú " * 900]


@pytest.fixture(scope="module")
def pieces(spark):
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, start string")
    return packing.tokenized(frame, jobs.tokenizer_text(), 64)


def test_pieces_hold_what_the_tokenizer_gives(pieces):
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(jobs.tokenizer_text())
    found = {}
    for r in pieces.orderBy("doc_id", "piece").collect():
        own = found.setdefault(r["doc_id"], [])
        assert (r["start"], r["piece"]) == (len(own), len(own) // 64)
        own += np.frombuffer(r["ids"], "<u4").tolist()
        assert r["length"] == len(r["ids"]) // 4 <= 64
    assert found == {i: [*model.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(TEXTS)}


def test_sequences_are_gapless_and_full(spark, pieces):
    rng = np.random.default_rng(6)
    rows = [(i, int(n)) for i, n in enumerate(rng.integers(1, 65, 3000))] + [(5000, 64)] * 40 + [(None, 1)] * 5
    lengths = spark.createDataFrame(rows, "doc_id bigint, length bigint")
    for frame in (pieces, lengths, lengths.limit(0)):
        placed = packing.packed(frame, 64)
        assert placed.columns == [*frame.columns, "sequence_id", "offset"]
        by = {}
        for r in placed.collect():
            by.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert sum(map(len, by.values())) == frame.count()
        for own in by.values():
            at = 0
            for offset, length in sorted(own):
                assert offset == at
                at += length
            assert at <= 64
        least = math.ceil((frame.agg(F.sum("length")).first()[0] or 0) / 64)
        assert len(by) <= least * 1.01 + 1


def test_no_length_is_ranked_in_one_task():
    few = np.array([0, 10, 3_000, 0, 90_000])
    assert packing.shares(few).tolist() == [0, 1, 3, 0, 90]
    for times in (1, 10**3, 10**6):
        parts = packing.shares(few * times)
        largest = (few[few > 0] * times / parts[few > 0]).max()
        assert largest <= max(1000, few.sum() * times / 20_000 + 1) and parts.sum() <= 20_000 + len(few)


def test_packed_columns_may_have_any_name(spark):
    rows = [(i, "x", i % 5 + 60, None, 1.5) for i in range(500)]
    frame = spark.createDataFrame(rows, "number int, row string, length bigint, share string, size double")
    placed = packing.packed(frame, 64)
    assert placed.columns == [*frame.columns, "sequence_id", "offset"]
    assert sorted(placed.drop("sequence_id", "offset").collect()) == sorted(frame.collect())
    assert placed.select("sequence_id").distinct().count() == 500  # no two of them fit together


def test_two_that_fit_better_replace_the_shortest():
    counts = np.zeros(101, np.int64)
    counts[[60, 30, 22, 18]] = 1
    # 60 + 30 leaves 10; 22 + 18 fill the room of 30 and 10.
    pattern, copies = packing.best_two_fit(counts, 100)[0]
    assert (sorted(pattern), copies) == ([18, 22, 60], 1)


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 24))
    rows = [(i, (centres[i % 40] + 0.4 * rng.normal(size=24)).tolist()) for i in range(2000)]
    rows += [(2000 + i, rows[50][1]) for i in range(7)] + [(50, rows[50][1])]
    rows += [(3000, None), (3050, [0.0] * 24), (3100, [1.0, None] * 12), (3150, [float("nan")] * 24), (3200, [1.0] * 3), (None, rows[3][1])]
    return spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<float>, score string")


def test_neighbours_are_those_of_a_full_comparison(vectors):
    rows = {r[0]: np.array(r[1], float) for r in vectors.where("vec_id < 3000").collect()}
    keys, matrix = np.array(list(rows)), np.stack(list(rows.values()))
    units = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    found = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    assert set(found) == {k for k in rows if k % 50 == 0}
    for query, own in found.items():
        scores = units @ units[list(keys).index(query)]
        best = [int(keys[i]) for i in np.lexsort((keys, -scores.round(12))) if keys[i] != query][:5]
        hits += len({k for k, _ in own} & set(best))
        assert len(own) == 5 and query not in dict(own)
        assert all(score == pytest.approx(scores[list(keys).index(k)]) for k, score in own)
    assert hits / (5 * len(found)) >= 0.9
    assert [k for k, _ in found[50]] == [2000, 2001, 2002, 2003, 2004]  # equal vectors: smaller keys first


def test_fewer_vectors_than_asked_for(vectors):
    few = vectors.where("vec_id IN (0, 1, 2, 3000, 3200)")
    got = neighbours.nearest(few, few.where("vec_id = 0")).collect()
    assert sorted(r["vec_id"] for r in got) == [1, 2]
    assert neighbours.nearest(few, few.limit(0)).count() == 0


def test_blocks_of_queries_are_done_before_the_next(spark, vectors, monkeypatch):
    some = vectors.where("vec_id < 300")
    whole = neighbours.nearest(some, some.where("vec_id % 10 = 0")).orderBy("query_id", "rank").collect()
    monkeypatch.setattr(neighbours, "QUERIES", 12)
    blocks = neighbours.nearest(some, some.where("vec_id % 10 = 0"))
    assert "MapInArrow" not in blocks._jdf.queryExecution().toString()  # its function would hold the block's vectors
    assert [r[:3] for r in blocks.orderBy("query_id", "rank").collect()] == [r[:3] for r in whole]


def test_probes_start_with_the_nearest_boundary():
    order = neighbours.probe_order(4, 12)
    assert order[0] == [0] and order[1] == [1]
    assert len({tuple(s) for s in order}) == 12
    assert all(7 - step not in steps for steps in order for step in steps)


JOBS = {
    "toxicity_scores": ("documents", ["doc_id", "held_out", "score", "predicted"]),
    "near_duplicate_groups": ("documents", ["doc_id", "fingerprint", "component_id"]),
    "benchmark_contamination": ("documents", ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]),
    "document_languages": ("documents", ["doc_id", "held_out", "lang_pred", "score"]),
    "page_texts": ("pages", ["page_id", "url", "text", "n_chars"]),
    "url_verdicts": ("pages", ["page_id", "host", "path", "rule", "verdict"]),
}


@pytest.mark.parametrize("name", JOBS)
def test_jobs_give_one_row_for_each_row(spark, name):
    table, columns = JOBS[name]
    got = getattr(jobs, name)(spark, data_dir("sf0.001"))
    assert got.columns == columns
    assert got.count() == spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{table}.parquet")).count()


def test_pipeline_keeps_columns_and_packs_what_is_left(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, folder)
        assert kept.columns == columns or name == "packing"
        ids = {r[0] for r in kept.select("doc_id").collect()}
        assert 0.8 * count <= len(ids) <= count
        docs, count = kept, len(ids)
    assert docs.agg(F.sum("length")).first()[0] == docs.agg(F.sum(F.length("ids"))).first()[0] // 4
