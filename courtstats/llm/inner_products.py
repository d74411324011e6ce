"""Exact search for the largest inner products with MaxScore.

Dimensions are terms: each has a list of the vectors that use it and the most it
can add to a score.  With the ``k`` best scores so far as a threshold, the
weakest terms of a query together cannot lift a vector above it.  So only
vectors in the lists of the other, essential terms are candidates, and the weak terms
are looked up for a candidate just as long as it can still win.

The vectors are split into shards of bounded size and the queries into blocks;
every pair of the two is one task, and the best of all shards are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a shard and queries in a block, on average.
SHARD = 16_384
BLOCK = 4_096
#: Vectors of a shard that are scored first, for a threshold to start from.
SEEDS = 2_048


def finite(vector: Column) -> Column:
    """Whether a vector is not null and has no null or non-finite component."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def scaled(vector: Column, scale: int) -> Column:
    """Every component times ``scale``, rounded down; null for a vector that is not finite."""
    return F.when(finite(vector), F.transform(vector, lambda x: F.floor(scale * x.cast("double"))))


class Shard:
    """An index of integer vectors: a posting list and score limits for every dimension."""

    def __init__(self, keys: np.ndarray, vectors: np.ndarray):
        self.keys, self.vectors = keys, vectors
        self.postings = [np.flatnonzero(column) for column in vectors.T]
        self.values = [column[rows] for column, rows in zip(vectors.T, self.postings, strict=True)]
        self.highest = vectors.max(axis=0, initial=0)
        self.lowest = vectors.min(axis=0, initial=0)

    def best(self, key: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys and scores of the ``k`` highest scores, ties to the smaller key, without the row ``key, query`` itself."""
        others = np.ones(len(self.keys), bool)
        same = np.flatnonzero(self.keys == key)
        others[same[(self.vectors[same] == query).all(axis=1)][:1]] = False
        seeds = self.vectors[:SEEDS][others[:SEEDS]] @ query
        least = np.partition(seeds, -k)[-k] if len(seeds) >= k else None
        most = np.maximum(query * self.highest, query * self.lowest)
        terms = np.argsort(most)
        together = np.cumsum(most[terms])
        weak = 0 if least is None else int(np.searchsorted(together, least))
        scores, met = np.zeros(len(self.keys), np.int64), np.full(len(self.keys), least is None or least <= 0)
        for term in terms[weak:]:
            rows = self.postings[term]
            scores[rows] += query[term] * self.values[term]
            met[rows] = True
        at = np.flatnonzero(met & others)
        for place in range(weak - 1, -1, -1):
            at = at[scores[at] + together[place] >= least]
            scores[at] += query[terms[place]] * self.vectors[at, terms[place]]
        order = np.lexsort((self.keys[at], -scores[at]))[:k]
        return self.keys[at][order], scores[at][order]


def largest_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "vector"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of every query, or all if fewer.

    Vectors are arrays of whole numbers.  Ties go to the smaller key.  A query
    finds every row but its own, that with its key and vector.  Null keys and null
    vectors take no part, and only vectors of equal length are compared.  Rows that
    repeat a key all count, copies too: each can be found, and each query row has
    ranks of its own.  Scores are exact within 64 bits.
    """
    rows, asked = (
        df.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).select(
            F.col(key).cast("long").alias("key"), F.col(vector).cast("array<bigint>").alias("v"), F.size(vector).alias("size")
        )
        for df in (vectors, queries)
    )
    asked = asked.withColumn("copy", F.row_number().over(Window.partitionBy("key").orderBy("v")))
    shards, blocks = max(1, -(-rows.count() // SHARD)), max(1, -(-asked.count() // BLOCK))
    own_shard, own_block = F.pmod(F.xxhash64("key"), F.lit(shards)), F.pmod(F.xxhash64("key", F.lit(1)), F.lit(blocks))
    dealt = rows.select("*", own_shard.alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    sent = asked.select("*", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), own_block.alias("block"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 4]
        if len(left) and len(right):
            shard = Shard(*_arrays(left))
            for one, query, copy in zip(*_arrays(right), right["copy"].to_pylist(), strict=True):
                keys, scores = shard.best(one, query, k)
                found.append((np.full(len(keys), one), np.full(len(keys), copy), keys, scores))
        columns = [pa.array(np.concatenate(column)) for column in zip(*found, strict=True)]
        return pa.table(columns, ["query_id", "copy", "vec_id", "score"])

    pair = ["size", "shard", "block"]
    found = sent.groupBy(*pair).cogroup(dealt.groupBy(*pair))
    best = found.applyInArrow(lambda asked, rows: search(rows, asked), "query_id bigint, copy bigint, vec_id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("query_id", "copy").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Keys and their vectors."""
    keys = table["key"].to_numpy()
    return keys, table["v"].combine_chunks().flatten().to_numpy().reshape(len(keys), table["size"][0].as_py())
