"""Near-duplicate documents by SimHash, joined in a grid of segment bit counts.

A 64-bit fingerprint is embedded as the bit counts of its 32 two-bit segments.
The Manhattan distance of two embeddings never exceeds the number of bits in
which the fingerprints differ.  Split into groups of segments, two embeddings
within distance d differ in at most d groups, so they share a grid cell in some
choice of the others.  Only fingerprints of one cell, with total counts within
d, are compared, bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstats.llm.arrays import slices
from courtstats.llm.components import components
from courtstats.llm.tables import settled

SEGMENTS = 32
#: Fewest groups that a cell is made of.
SHARED_GROUPS = 3
#: Fingerprints in an average cell, beyond which cells are made of more groups.
CELL = 64
#: Fingerprints of one cell in one task; larger cells are compared block by block.
BLOCK = 100_000


def simhash(text: Column | str = "text", width: int = 4) -> Column:
    """The 64-bit SimHash of a text's ``width``-word shingles, as a signed long.

    Words are split at ASCII white space, with A-Z lower-cased.  A text of
    fewer words is one shingle; a null text or one without words gives 0.
    """

    @F.arrow_udf("bigint")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *(_simhashes(part, width) for part in slices(texts, 1 << 18))]))

    return fingerprint(text)


def _simhashes(texts: list[bytes], width: int) -> np.ndarray:
    digest, hashed, counts = xxhash.xxh64_intdigest, [], []
    for text in texts:
        words = text.lower().split()
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        begins = [0, *(ends[:-1] + 1).tolist()] if words else []
        last = ends[width - 1 :].tolist() or ([len(joined)] if words else [])
        hashed += [digest(joined[a:b], 42) for a, b in zip(begins, last, strict=False)]
        counts.append(len(last))
    sizes, out = np.array(counts), np.zeros(len(texts), np.int64)
    full = sizes > 0
    if hashed:
        bits = np.unpackbits(np.array(hashed, np.uint64).astype(">u8").view(np.uint8)).reshape(-1, 64)
        ones = np.add.reduceat(bits, (np.cumsum(sizes) - sizes)[full], axis=0, dtype=np.int64)
        out[full] = np.packbits(ones * 2 > sizes[full][:, None], axis=1).view(">i8").ravel()
    return out


def shared_groups(count: int, distance: int) -> int:
    """How many groups a cell is made of, so that cells get finer as fingerprints become more.

    A segment's bit count is 0, 1 or 2 with odds of 1:2:1, which is 1.5 bits.
    """
    bits = 1.5 * SEGMENTS
    fine = (n for n in range(SHARED_GROUPS, SEGMENTS - distance) if count <= CELL * 2 ** (bits * n / (distance + n)))
    return next(fine, SEGMENTS - distance)


def _cells(fingerprint: Column, distance: int, shared: int) -> Column:
    """The grid cells of a fingerprint's embedding, one for each choice of ``shared`` groups."""
    low = F.lit(0x5555555555555555)
    shifted = F.shiftrightunsigned(fingerprint, 1)
    one, two = fingerprint.bitwiseXOR(shifted).bitwiseAND(low), fingerprint.bitwiseAND(shifted).bitwiseAND(low)
    counts = one.bitwiseOR(F.shiftleft(two, 1))
    groups = [sum(3 << (2 * int(s)) for s in own) for own in np.array_split(np.arange(SEGMENTS), distance + shared)]
    masks = np.array([sum(own) for own in combinations(groups, shared)], np.uint64).view(np.int64)
    return F.array(*[F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(int(m)))) for i, m in enumerate(masks)])


def _links(members: np.ndarray, distance: int) -> list[np.ndarray]:
    """Links that connect the same members as all pairs within the distance do; at most one to each member."""
    weights = np.bitwise_count(members).astype(np.int64)
    order = np.argsort(weights, kind="stable")
    waiting, weights, out = members[order], weights[order], []
    while len(waiting):
        reached, waiting, weights = [waiting[0]], waiting[1:], weights[1:]
        while reached and len(waiting):
            member = reached.pop()
            weight = int(member).bit_count()
            low, high = np.searchsorted(weights, [weight - distance, weight + distance + 1])
            near = low + np.flatnonzero(np.bitwise_count(waiting[low:high] ^ member) <= distance)
            if len(near):
                found = waiting[near]
                out.append(np.stack([np.full(len(found), member), found]))
                reached.extend(found)
                waiting, weights = np.delete(waiting, near), np.delete(weights, near)
    return out


def fingerprint_links(fingerprints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints within ``distance`` bits.

    They connect exactly what all such pairs would, without listing every pair
    of a large group.  ``fingerprints`` has one distinct long column.
    """
    name = fingerprints.columns[0]
    shared = shared_groups(fingerprints.count(), distance)
    cells = fingerprints.select(F.explode(_cells(F.col(name), distance, shared)).alias("cell"), F.col(name).alias("a"))
    crowded = settled(cells.groupBy("cell").count().where(F.col("count") > BLOCK), "crowded-cells")
    if crowded.isEmpty():
        dealt = cells.withColumn("block", F.lit(0))
    else:
        blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("int")
        own = F.pmod(F.xxhash64("a"), blocks).cast("int")
        other = F.explode(F.sequence(F.lit(0), blocks - 1))
        dealt = cells.join(crowded, "cell", "left").select("cell", "a", blocks.alias("n"), own.alias("own"), other.alias("other"))
        dealt = dealt.select("cell", "a", (F.least("own", "other") * F.col("n") + F.greatest("own", "other")).alias("block"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((3, 0), np.int64)
        for batch in batches:
            kept = np.concatenate([kept, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            new = np.flatnonzero((np.diff(kept[:2]) != 0).any(0)) + 1
            if len(new):  # the last group may go on in the next batch
                yield from _compared(kept[:, : new[-1]], new[:-1])
                kept = kept[:, new[-1] :]
        yield from _compared(kept, np.zeros(0, np.int64))

    def _compared(rows: np.ndarray, new: np.ndarray) -> Iterator[pa.RecordBatch]:
        begins = np.concatenate([[0], new])
        sizes = np.diff(np.append(begins, rows.shape[1]))
        members = rows[2].view(np.uint64)
        pairs = begins[sizes == 2]
        close = pairs[np.bitwise_count(members[pairs] ^ members[pairs + 1]) <= distance]
        found = [np.stack([members[close], members[close + 1]])]
        for begin, size in zip(begins[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
            found += _links(members[begin : begin + size], distance)
        a, b = np.concatenate(found, axis=1).view(np.int64)
        if len(a):
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    dealt = dealt.select("cell", F.col("block").cast("long"), "a").repartition("cell", "block")
    return dealt.sortWithinPartitions("cell", "block").mapInArrow(compare, "a bigint, b bigint").distinct()


def duplicate_groups(fingerprints: DataFrame, distance: int = 4, key: str = "doc_id", name: str = "fingerprint") -> DataFrame:
    """``(fingerprint, group, component_id)`` for every distinct fingerprint.

    ``component_id`` is the smallest non-null key reachable over links of near
    fingerprints.  Rows with a null key take part; a group of only such rows
    has a null id.  ``group`` is the group's smallest fingerprint.
    """
    smallest = settled(fingerprints.groupBy(name).agg(F.min(key).alias("_key")), "fingerprints")
    found = components(fingerprint_links(smallest.select(name), distance))
    labelled = smallest.join(found, F.col(name) == F.col("node"), "left")
    labelled = labelled.select(name, "_key", F.coalesce("component", name).alias("group"))
    groups = labelled.groupBy("group").agg(F.min("_key").alias("component_id"))
    return labelled.join(groups, "group").select(name, "group", "component_id")


def one_of_each(
    documents: DataFrame, distance: int = 4, width: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The documents with one of each near-duplicate group: that with the smallest non-null key.

    Documents with equal keys are told apart by a hash of their text.
    """
    identity = F.xxhash64(F.col(key), F.col(text))
    prints = documents.select(F.col(key), identity.alias("_doc"), simhash(text, width).alias("fingerprint"))
    prints = settled(prints, "simhashes")
    groups = duplicate_groups(prints, distance, key)
    order = F.struct(F.col(key).isNull(), F.col(key), "_doc")
    first = prints.join(groups, "fingerprint").groupBy("group").agg(F.min(order)["_doc"].alias("_doc"))
    rows = documents.select(F.struct("*").alias("row"), identity.alias("_doc"))
    kept = rows.join(settled(first.select("_doc"), "kept"), "_doc", "left_semi")
    # Only rows that stand in the table more than once have to be brought together.
    repeated = settled(prints.groupBy("_doc").count().where("count > 1").select("_doc"), "repeated-rows")
    if not repeated.isEmpty():
        once = kept.join(repeated, "_doc", "left_anti")
        kept = once.unionByName(kept.join(repeated, "_doc", "left_semi").dropDuplicates(["_doc"]))
    return kept.select("row.*")
