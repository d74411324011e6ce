"""Sparse ridge regression over tables, by preconditioned conjugate gradients.

The unknowns are dealt into parts of bounded size, and every cell stays in the part
of its unknown.  A step only sends what each part adds to the sum of a row, and the
whole sum back, so unknowns that often share rows belong in the same part.  Neither
the matrix nor a vector of all unknowns is ever held in one place; only a few sums
per system reach the driver.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A system that needs more steps is ill-posed.
MOST_STEPS = 500

#: Cells of one part, on average.
PART_CELLS = 500_000

#: Steps between two checkpoints of the unknowns.
CHECKPOINT_STEPS = 10


def sparse_ridge(cells: DataFrame, unknowns: DataFrame, penalty: float, tolerance: float = 1e-4) -> DataFrame:
    """``system, unknown, value``: the minimum of the squared errors plus ``penalty`` times each squared value.

    ``cells`` (``system, row, target, unknown, weight``) holds the non-zero entries,
    each once, and what its row should sum to besides a constant of the system, which
    is fitted without penalty.  ``unknowns`` (``system, unknown, near, cells``) holds
    each unknown once: those with the same ``near`` often share rows, which saves
    traffic but does not change the result, and ``cells`` counts its entries.
    Systems are solved side by side.  Steps end when the scaled residual is below
    ``tolerance``.
    """
    spark = cells.sparkSession
    kinds = {c: cells.schema[c].dataType.simpleString() for c in ("system", "unknown")}
    schema = f"system {kinds['system']}, unknown {kinds['unknown']}, value double"
    n = -(-(unknowns.agg(F.sum("cells")).first()[0] or 0) // PART_CELLS)
    if not n:
        return spark.createDataFrame([], schema)
    dealt = unknowns.repartitionByRange(n, "system", "near", "unknown").select("system", "unknown", F.spark_partition_id().alias("part"))
    placed = cells.join(dealt.checkpoint(), ["system", "unknown"]).withColumn("block", F.pmod(F.hash("system", "row"), F.lit(n)))
    packed = placed.groupBy("part").applyInPandas(_pack, "part int, numbers binary, names binary, rows binary").checkpoint()
    parts = _unpacked(packed, "numbers").partitionBy(n).persist(StorageLevel.MEMORY_AND_DISK)
    blocks = _unpacked(packed, "rows").flatMap(_rows_of_blocks).groupByKey(n).mapValues(_index_rows).persist(StorageLevel.MEMORY_AND_DISK)
    rows = blocks.flatMap(lambda b: b[1]["systems"].items()).reduceByKey(np.add, 1).collectAsMap()
    means = {system: total / count for system, (count, total) in rows.items()}
    own, before = parts.mapValues(lambda part: (part, _start(part, means, penalty))), None
    for step in range(1, MOST_STEPS + 1):
        state = _with_product(own, blocks, penalty, n).persist(StorageLevel.MEMORY_AND_DISK)
        if step % CHECKPOINT_STEPS == 0:
            state.checkpoint()
        sums = state.flatMap(lambda x: x[1][1]).reduceByKey(np.add, 1).collectAsMap()
        if before:
            before.unpersist()
        before, moves = state, {}
        for system, (size, cross, turn, rest_ones, product_ones, ones, bend, move_ones) in sums.items():
            level = move_ones / rows[system][0]  # what the constant takes off every row
            bend -= level * move_ones
            if size > tolerance**2 and bend > 0:
                length = size / bend
                cross -= level * rest_ones
                turn += level**2 * ones - 2 * level * product_ones
                moves[system] = length, max(0.0, 1 - 2 * length * cross / size + length**2 * turn / size), level
        if not moves:
            values = _unpacked(packed, "names").join(state, n).flatMap(lambda x: zip(*x[1][0], x[1][1][0][0].tolist()))
            solved = spark.createDataFrame(values, schema, verifySchema=False).checkpoint()
            for done in (parts, blocks, state):
                done.unpersist()
            return solved
        own = parts.join(state, n).mapValues(lambda x, moves=moves: (x[0], _moved(x[0], x[1][0], moves, penalty)))
    raise RuntimeError(f"no solution after {MOST_STEPS} steps")


def _unpacked(packed: DataFrame, content: str) -> RDD:
    return packed.select("part", content).rdd.map(lambda r: (r[0], pickle.loads(r[1])))


def _pack(cells: pd.DataFrame) -> pd.DataFrame:
    """The cells of a part as arrays: positions of unknown and row, and weight; rows are sorted by block."""
    own = cells.groupby(["system", "unknown"])
    rows = cells.groupby(["block", "system", "row"])
    weight = cells["weight"].to_numpy()
    unknown = own.ngroup().to_numpy(np.int32)
    names = own.size().index
    systems, system_of = np.unique(names.get_level_values(0).to_numpy(object), return_inverse=True)
    sums = {name: np.bincount(unknown, w) for name, w in (
        ("ones", weight), ("squares", weight**2), ("aims", weight * cells["target"].to_numpy()),
    )}
    sent = rows["target"].first().reset_index()
    blocks, starts = np.unique(sent["block"].to_numpy(), return_index=True)
    numbers = sums | {
        "at": unknown, "row": rows.ngroup().to_numpy(np.int32), "weight": weight, "blocks": blocks.tolist(), "starts": starts,
        "systems": systems.tolist(), "system_of": system_of,
    }
    contents = {"numbers": numbers, "names": [names.get_level_values(i).tolist() for i in (0, 1)], "rows": sent}
    return pd.DataFrame({"part": [cells["part"].iloc[0]]} | {name: [pickle.dumps(content)] for name, content in contents.items()})


def _rows_of_blocks(part: tuple[int, pd.DataFrame]) -> Iterator[tuple[int, tuple[int, pd.DataFrame]]]:
    for block, rows in part[1].groupby("block"):
        yield int(block), (part[0], rows[["system", "row", "target"]])


def _index_rows(pieces: Iterable[tuple[int, pd.DataFrame]]) -> dict:
    """Where the rows that each part sends are among the rows of a block, and number and sum of targets by system."""
    pieces = list(pieces)
    rows = pd.concat([piece for _, piece in pieces])
    at = rows.groupby(["system", "row"]).ngroup().to_numpy(np.int32)
    ends = np.cumsum([len(piece) for _, piece in pieces])
    systems = rows.drop_duplicates(["system", "row"]).groupby("system")["target"].agg(["size", "sum"])
    return {
        "at": dict(zip([part for part, _ in pieces], np.split(at, ends[:-1]))),
        "systems": {system: np.array(numbers, float) for system, *numbers in systems.itertuples()},
    }


def _by_unknown(part: dict, numbers: dict) -> np.ndarray:
    """The number of its system for every unknown of the part; 0 for a system without one."""
    return np.array([numbers.get(system, 0.0) for system in part["systems"]])[part["system_of"]]


def _start(part: dict, means: dict[str, float], penalty: float) -> np.ndarray:
    """Value, rest and move of every unknown."""
    rest = part["aims"] - part["ones"] * _by_unknown(part, means)
    return np.stack([np.zeros(len(rest)), rest, rest / (part["squares"] + penalty)])


def _with_product(own: RDD, blocks: RDD, penalty: float, n: int) -> RDD:
    """What every part knows of its unknowns, with the product of the normal matrix and the move before
    the constant is taken off, and the sums that the next move follows from."""

    def send(x):
        number, (part, now) = x
        sums = np.bincount(part["row"], part["weight"] * now[2][part["at"]])
        for block, piece in zip(part["blocks"], np.split(sums, part["starts"][1:])):
            yield block, (number, piece)

    def add_up(x):
        number, (indexes, pieces) = x
        (index,), pieces = indexes, list(pieces)
        at = index["at"]
        sums = np.bincount(np.concatenate([at[part] for part, _ in pieces]), np.concatenate([piece for _, piece in pieces]))
        for part, _ in pieces:
            yield part, (number, sums[at[part]])

    def multiply(x):
        ((part, now),), pieces = x
        sums = np.concatenate([piece for _, piece in sorted(pieces, key=lambda piece: piece[0])])
        back = np.bincount(part["at"], part["weight"] * sums[part["row"]])
        state = np.vstack([now, back + penalty * now[2]])
        return state, list(_sums(part, state, penalty))

    sums = blocks.cogroup(own.flatMap(send).partitionBy(n), n).flatMap(add_up)
    return own.cogroup(sums.partitionBy(n), n).mapValues(multiply)


def _sums(part: dict, state: np.ndarray, penalty: float) -> Iterator[tuple[str, np.ndarray]]:
    """What the length of the next move follows from, by system."""
    _, rest, move, product = state
    ones, scale = part["ones"], part["squares"] + penalty
    terms = (
        rest * rest / scale, rest * product / scale, product * product / scale,
        rest * ones / scale, product * ones / scale, ones * ones / scale, move * product, move * ones,
    )
    return zip(part["systems"], np.stack([np.bincount(part["system_of"], term) for term in terms], axis=1))


def _moved(part: dict, state: np.ndarray, moves: dict[str, tuple[float, float, float]], penalty: float) -> np.ndarray:
    """Value, rest and move after a step; a solved system stays as it is."""
    value, rest, move, product = state
    length, turn, level = (_by_unknown(part, {system: m[i] for system, m in moves.items()}) for i in range(3))
    rest = rest - length * (product - level * part["ones"])
    return np.stack([value + length * move, rest, rest / (part["squares"] + penalty) + turn * move])
