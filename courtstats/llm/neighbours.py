"""Approximate nearest neighbours by cosine, with multiprobe p-stable hashing.

On vectors of length one, the largest cosine is the smallest Euclidean
distance, for which projections on normal directions, cut into equal steps, are
a locality-sensitive hash.  A query visits its own bucket of every table and
then neighbouring buckets, the likeliest to hold near vectors first; what the
tables give is merged and ranked by exact cosine.

Vectors stay where they are: blocks of queries travel to them, and every task
returns its best few for each query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtstats.llm.tables import settled

#: Queries sent to the vectors at once.
QUERIES = 10_000
#: Vectors and queries compared at once within a task.
ROWS = 4096
LANES = 1024


class Tables(NamedTuple):
    """``tables`` hashes of ``projections`` steps each, ``width`` standard deviations of a projection wide."""

    tables: int = 20
    projections: int = 8
    width: float = 2.0
    probes: int = 60


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def probe_order(projections: int, probes: int) -> list[list[int]]:
    """Sets of steps to a neighbouring bucket, by the estimated chance that a near vector lies there.

    Steps are numbered by how close the query is to the boundary they cross, of
    two for each projection.  A set's score is the sum of the expected squared
    distances, and the two steps of one projection exclude each other.
    """
    m = projections
    near = [j * (j + 1) / (4 * (m + 1) * (m + 2)) for j in range(1, m + 1)]
    far = [1 - j / (m + 1) + j * (j + 1) / (4 * (m + 1) * (m + 2)) for j in range(m, 0, -1)]
    cost, found = near + far, []
    heap = [(cost[0], [0])]
    while heap and len(found) < probes:
        score, steps = heapq.heappop(heap)
        if not any(2 * m - 1 - step in steps for step in steps):
            found.append(steps)
        last = steps[-1]
        if last + 1 < 2 * m:
            heapq.heappush(heap, (score - cost[last] + cost[last + 1], [*steps[:-1], last + 1]))
            heapq.heappush(heap, (score + cost[last + 1], [*steps, last + 1]))
    return found


class _Hashes:
    def __init__(self, dimensions: int, setting: Tables):
        rng = np.random.default_rng(5)
        self.setting = setting
        size = (setting.tables, setting.projections)
        self.directions = rng.normal(size=(setting.tables, dimensions, setting.projections))
        self.directions /= np.linalg.norm(self.directions, axis=1, keepdims=True)
        self.shift = rng.random((size[0], 1, size[1]))
        self.mix = rng.integers(1, 1 << 62, size=(size[0], size[1])) * 2 + 1

    def steps(self, table: int, vectors: np.ndarray) -> np.ndarray:
        spread = 1 / np.sqrt(vectors.shape[1])  # of a unit vector along a unit direction
        return vectors @ self.directions[table] / (self.setting.width * spread) + self.shift[table]

    def buckets(self, table: int, vectors: np.ndarray) -> np.ndarray:
        return (np.floor(self.steps(table, vectors)).astype(np.int64) * self.mix[table]).sum(1)

    def probed(self, table: int, queries: np.ndarray) -> np.ndarray:
        """Bucket numbers to visit, (query, probe), in order."""
        place = self.steps(table, queries)
        cell = np.floor(place).astype(np.int64)
        inside = place - cell
        order = np.argsort(np.concatenate([inside, 1 - inside], axis=1), axis=1)
        moves = np.concatenate([-self.mix[table], self.mix[table]])[order]
        own = (cell * self.mix[table]).sum(1)
        sets = probe_order(self.setting.projections, self.setting.probes)
        return np.stack([own, *(own + moves[:, steps].sum(1) for steps in sets)], axis=1)


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    key: str = "vec_id",
    vector: str = "embedding",
    setting: Tables = Tables(),
) -> DataFrame:
    """``query_id, rank, vec_id, score``: up to ``k`` vectors with the largest cosine found for each query.

    Ties go to the smaller key.  A query never finds rows with its own key, and
    rows that repeat a key are found once.  Of query rows that share a key one
    is used.  Null keys and vectors without a direction take no part, and only
    vectors of equal length are compared.  A query whose buckets hold fewer
    than ``k`` vectors of a batch is compared with the whole batch, so ``k``
    neighbours are found wherever that many exist.
    """
    value = F.col(vector).cast("array<double>")
    asked = queries.where(F.col(key).isNotNull() & usable(F.col(vector))).groupBy(F.col(key).alias("key")).agg(F.min(value).alias("v"))
    rows = vectors.where(F.col(key).isNotNull() & usable(F.col(vector))).select(F.col(key).alias("key"), value.alias("v"))
    kind = "query_id bigint, vec_id bigint, score double"
    found = vectors.sparkSession.createDataFrame([], kind)
    for size, count in asked.groupBy(F.size("v")).count().collect():
        blocks = -(-count // QUERIES)
        for block in range(blocks):
            own = asked.where((F.size("v") == size) & (F.pmod(F.xxhash64("key"), F.lit(blocks)) == block)).toArrow()
            ids, directions = own["key"].to_numpy(), _matrix(own["v"].combine_chunks(), size)
            near = rows.where(F.size("v") == size).mapInArrow(_searcher(ids, directions, k, setting), kind)
            found = found.unionByName(settled(near, "neighbours"))  # the driver need not keep the block
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    distinct = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = distinct.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _matrix(lists: pa.Array, size: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(1))


def _searcher(ids: np.ndarray, queries: np.ndarray, k: int, setting: Tables):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes(queries.shape[1], setting)
        lengths = _lengths(queries)
        units = queries / lengths[:, None]
        probed = [hashes.probed(table, units) for table in range(setting.tables)]
        best: list[list[tuple[float, int]]] = [[] for _ in ids]
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                keys, vectors = part["key"].to_numpy(), _matrix(part["v"], queries.shape[1])
                sizes = _lengths(vectors)
                near = vectors / sizes[:, None]
                buckets = [np.unique(hashes.buckets(t, near), return_inverse=True) for t in range(setting.tables)]
                for first in range(0, len(ids), LANES):
                    lanes = slice(first, first + LANES)
                    met = _visited([p[lanes] for p in probed], buckets)
                    met &= keys != ids[lanes, None]
                    for i, row in enumerate(met, first):
                        at = np.flatnonzero(row)
                        if len(at) < k:
                            at = np.flatnonzero(keys != ids[i])
                        rough = near[at] @ units[i]
                        if len(at) > k:  # exact scores only for what may be among the best
                            at = at[rough >= np.partition(rough, -k)[-k] - 1e-9]
                        scores = (vectors[at] * queries[i]).sum(1) / (sizes[at] * lengths[i])
                        best[i] = _top(best[i], scores, keys[at], k)
        rows = [(int(ids[i]), key, -score) for i, own in enumerate(best) for score, key in own]
        if rows:
            yield pa.record_batch([pa.array(x) for x in zip(*rows, strict=True)], ["query_id", "vec_id", "score"])

    return search


def _visited(probed: list[np.ndarray], buckets: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Which vectors lie in a probed bucket of any table, (query, vector)."""
    met = np.zeros((len(probed[0]), len(buckets[0][1])), bool)
    for wanted, (names, member) in zip(probed, buckets, strict=True):
        at = np.minimum(np.searchsorted(names, wanted), len(names) - 1)
        query, probe = np.nonzero(names[at] == wanted)
        visits = np.zeros((len(wanted), len(names)), bool)
        visits[query, at[query, probe]] = True
        met |= visits[:, member]
    return met


def _top(best: list[tuple[float, int]], scores: np.ndarray, keys: np.ndarray, k: int) -> list[tuple[float, int]]:
    """The ``k`` best of both, as (negative score, key), each key once."""
    order = np.lexsort((keys, -scores))
    out: dict[int, float] = {}
    for score, key in sorted([*best, *zip((-scores[order]).tolist(), keys[order].tolist(), strict=True)]):
        out.setdefault(key, score)
        if len(out) == k:
            break
    return [(score, key) for key, score in out.items()]
