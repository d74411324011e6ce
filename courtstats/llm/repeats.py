"""Passages that repeat across documents, by a sparse suffix array.

Word suffixes are kept only where a minimiser of the text starts, so equal
passages keep equal suffixes wherever they stand.  The kept suffixes are sorted
over the whole corpus and each is compared with its neighbour.  Every passage
of at least ``LEAST`` words that repeats has a kept suffix in both places.

A neighbour may share less of the passage than a document further off.  So
where neighbours do not already account for the text around a shared suffix,
whole windows of the least length are sorted and compared in the same way, and
equal neighbours then always share a full passage.  Suffixes and windows are
sorted by hash, so the words of every passage are compared before it counts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtstats.llm.arrays import grams, hashes, room, slices
from courtstats.llm.tables import settled

#: Words by which kept suffixes are sorted and found equal.
PREFIX = 26
#: Neighbouring positions of which at least one suffix is kept.
REACH = 25
LEAST = PREFIX + REACH - 1

SUFFIXES = "array<struct<suffix:bigint,at:int>>"


def minimisers(hashed: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Positions whose ``PREFIX``-word hash is the smallest of some ``REACH`` neighbours in one text."""
    rolled = grams(hashed, PREFIX)
    lowest = _running(np.minimum, rolled, REACH)
    if not len(lowest):
        return np.zeros(0, np.int64)
    lowest = np.where(left[: len(lowest)] >= LEAST, lowest, 0)
    padding = np.zeros(REACH - 1, np.uint64)
    highest = _running(np.maximum, np.concatenate([padding, lowest, padding]), REACH)
    return np.flatnonzero((highest == rolled) & (highest > 0))


def _running(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` over every run of ``width`` values; empty if there are fewer."""
    if len(values) < width:
        return values[:0]
    step = 1
    while step * 2 <= width:
        values = pick(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def _suffixes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        ends, found, places = [np.zeros(1, np.int64)], [], []
        for part in slices(texts):
            split = [text.split() for text in part]
            counts = np.array([len(words) for words in split], np.int64)
            hashed = hashes([word for words in split for word in words])
            kept, first = minimisers(hashed, room(counts)), np.cumsum(counts) - counts
            row = np.searchsorted(first, kept, "right") - 1
            found.append(grams(hashed, PREFIX)[kept].view(np.int64))
            places.append((kept - first[row]).astype(np.int32))
            ends.append(ends[-1][-1] + np.cumsum(np.bincount(row, minlength=len(part))))
        table = [np.concatenate([np.zeros(0, kind), *x]) for kind, x in ((np.int64, found), (np.int32, places))]
        rows = pa.StructArray.from_arrays([pa.array(x) for x in table], ["suffix", "at"])
        yield pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), rows)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted suffixes that equal one of the document before, with its place.

    The document before may have been sorted into the task before.  So the rows
    of the task's first document also come without a neighbour, and its last
    row marked as such, to be matched once all tasks are done.
    """
    names = ["suffix", "doc", "at", "other", "other_at", "last"]
    kept = None  # the last row of the document before and that of the current one

    def rows(columns: list[np.ndarray], others: list[np.ndarray] | None, last: bool) -> pa.RecordBatch:
        n = len(columns[0])
        other = [pa.array(x) for x in others] if others else [pa.nulls(n, pa.int64()), pa.nulls(n, pa.int32())]
        return pa.record_batch([*map(pa.array, columns), *other, pa.array(np.full(n, last))], names)

    opening = True
    for batch in batches:
        if not batch.num_rows:
            continue
        new = [column.to_numpy() for column in batch.columns]
        carried = len(kept[0]) if kept else 0
        suffix, doc, at = (np.concatenate(x) for x in zip(kept, new, strict=True)) if kept else new
        starts = np.concatenate([[True], (suffix[1:] != suffix[:-1]) | (doc[1:] != doc[:-1])])
        before = np.maximum.accumulate(np.where(starts, np.arange(len(doc)), 0)) - 1
        if opening:
            first = np.flatnonzero(before[carried:] < 0) + carried
            yield rows([x[first] for x in (suffix, doc, at)], None, False)
            opening = before[-1] < 0
        same = np.flatnonzero((before >= 0) & (suffix == suffix[before]))
        same = same[same >= carried]
        yield rows([x[same] for x in (suffix, doc, at)], [x[before[same]] for x in (doc, at)], False)
        keep = [i for i in (before[-1], len(doc) - 1) if i >= 0]
        kept = [x[keep] for x in (suffix, doc, at)]
    if kept:
        yield rows([x[-1:] for x in kept], None, True)


def _matches(suffixes: DataFrame) -> DataFrame:
    """``suffix, doc, at, other, other_at``: suffixes that equal one of the document before in the sorted order."""
    ordered = suffixes.select("suffix", "doc", "at").repartitionByRange("suffix", "doc")
    ordered = ordered.sortWithinPartitions("suffix", "doc", "at")
    kind = "suffix bigint, doc bigint, at int, other bigint, other_at int, last boolean"
    compared = settled(ordered.mapInArrow(_neighbours, kind), "neighbours")
    # A few rows of each task are left, which may equal the last row of the task before.
    before = Window.orderBy("suffix", "doc", "at", "last").rowsBetween(Window.unboundedPreceding, -1)
    end = F.last(F.when(F.col("last"), F.struct("suffix", "doc", "at")), ignorenulls=True).over(before)
    across = compared.where("other IS NULL").select("suffix", "doc", "at", "last", end.alias("end"))
    across = across.where("NOT last AND suffix = end.suffix AND doc <> end.doc")
    across = across.select("suffix", "doc", "at", F.col("end.doc").alias("other"), F.col("end.at").alias("other_at"))
    return compared.where("other IS NOT NULL").drop("last").unionByName(across)


def _stretches(matches: DataFrame, width: int) -> DataFrame:
    """``doc, other, shift, start, end`` of matches that are ``width`` words long."""
    return matches.select("doc", "other", (F.col("at") - F.col("other_at")).alias("shift"), F.col("at").alias("start"), (F.col("at") + width).alias("end"))


def _merged(stretches: DataFrame) -> DataFrame:
    """Stretches that touch or overlap along one diagonal as one."""
    along = Window.partitionBy("doc", "other", "shift").orderBy("start")
    reached = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    parts = stretches.withColumn("_new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    parts = parts.withColumn("_part", F.sum("_new").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    return parts.groupBy("doc", "other", "shift", "_part").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("_part")


def _windows(width: int) -> Callable[[pa.Array, pa.Array, pa.Array], pa.Array]:
    """Windows of ``width`` words that hold a shared suffix and do not lie in a stretch already found."""

    def find(texts: pa.Array, shared: pa.Array, found: pa.Array) -> pa.Array:
        counts, windows, places = [0], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        asked = zip(shared, found, strict=True)
        for part in slices(texts):
            for text in part:
                suffixes, stretches = next(asked)
                hashed = hashes(text.split())
                rolled = grams(hashed, width).view(np.int64)
                held = np.isin(grams(hashed, PREFIX).view(np.int64), suffixes.values.to_numpy())
                until = np.concatenate([[0], np.cumsum(held)])
                left = until[width - PREFIX + 1 :][: len(rolled)] > until[: len(rolled)]
                for stretch in stretches.as_py():
                    left[stretch["start"] : stretch["end"] - width + 1] = False
                at = np.flatnonzero(left)
                counts.append(len(at))
                windows.append(rolled[at])
                places.append(at.astype(np.int32))
        rows = pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in (windows, places)], ["suffix", "at"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), rows)

    return find


def _suffix_table(texts: DataFrame) -> DataFrame:
    return settled(texts.select("doc", "key", F.inline(F.arrow_udf(_suffixes, SUFFIXES)("text"))), "suffixes")


def _repeats(texts: DataFrame, suffixes: DataFrame, least: int) -> DataFrame:
    """``doc, other, shift, start, end``: every run of ``least`` words that an earlier document has lies in one.

    Documents are ordered by ``doc``.  The first that has a run is never listed
    with it, so each run stays somewhere.
    """
    matches = _matches(suffixes)
    long = settled(_merged(_stretches(matches, PREFIX)).where(F.col("end") - F.col("start") >= least), "stretches")
    known = F.struct("start", "end")
    nothing = F.lit(None).cast("struct<start:int,end:int>")
    asked = (
        matches.select("doc", "suffix", nothing.alias("known"))
        .unionByName(matches.select(F.col("other").alias("doc"), "suffix", nothing.alias("known")))
        .unionByName(long.select("doc", F.lit(None).cast("bigint").alias("suffix"), known.alias("known")))
    )
    # No more of either than the text has room for.
    asked = asked.groupBy("doc").agg(F.collect_set("suffix").alias("shared"), F.collect_set("known").alias("known"))
    windows = F.arrow_udf(_windows(least), SUFFIXES)("text", "shared", "known")
    full = _matches(settled(texts.join(asked, "doc").select("doc", F.inline(windows)), "windows"))
    return _same_words(texts, settled(_merged(long.unionByName(_stretches(full, least))), "repeats"))


def _digests(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each span of a text with a digest of its words."""
    out, asked = [], iter(spans.to_pylist())
    for part in slices(texts):
        for text in part:
            words = text.split()
            out.append([span | {"digest": xxhash.xxh3_128_digest(b" ".join(words[span["start"] : span["end"]]))} for span in next(asked)])
    return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("digest", pa.binary())])))


def _same_words(texts: DataFrame, repeats: DataFrame) -> DataFrame:
    """The repeats that hold the same words in both documents."""
    sides = repeats.select("doc", "start", "end").unionByName(
        repeats.select(F.col("other").alias("doc"), *[(F.col(c) - F.col("shift")).alias(c) for c in ("start", "end")])
    )
    asked = sides.groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    digests = F.arrow_udf(_digests, "array<struct<start:int,end:int,digest:binary>>")("text", "spans")
    words = settled(texts.join(asked, "doc").select("doc", F.inline(digests)), "words").distinct()
    others = words.select(F.col("doc").alias("other"), F.col("start").alias("_start"), F.col("end").alias("_end"), "digest")
    at_other = repeats.withColumns({"_start": F.col("start") - F.col("shift"), "_end": F.col("end") - F.col("shift")})
    both = at_other.join(words, ["doc", "start", "end"]).join(others, ["other", "_start", "_end", "digest"])
    return both.select(*repeats.columns)


def identity(key: str = "doc_id", text: str = "text") -> Column:
    """What tells documents apart here: rows with equal key and text count as one document."""
    return F.xxhash64(F.col(key), F.col(text))


def _identified(documents: DataFrame, key: str, text: str, least: int) -> DataFrame:
    if least < LEAST:
        raise ValueError(f"passages must have at least {LEAST} words")
    return documents.select(identity(key, text).alias("doc"), F.col(key).alias("key"), F.col(text).alias("text"))


def repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST) -> DataFrame:
    """``doc, key, start, end, other_key``: passages that also stand in another document, which keeps them.

    ``start`` and ``end`` number the words between white space.  Of the
    documents that share a passage all but one are listed, each with the key of
    another that has it; which one keeps it depends on a hash of the documents.
    Where parts of a passage stand in different documents, it may be listed in
    parts that overlap, each of at least ``least`` words.
    What repeats within one document only is not listed.  ``least``
    must be at least ``LEAST``.  Null, empty and shorter texts have none.
    """
    texts = _identified(documents, key, text, least)
    suffixes = _suffix_table(texts)
    keys = suffixes.select("doc", "key").distinct()
    others = keys.select(F.col("doc").alias("other"), F.col("key").alias("other_key"))
    return _repeats(texts, suffixes, least).join(keys, "doc").join(others, "other").select("doc", "key", "start", "end", "other_key")


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    asked = iter(spans.to_pylist())
    for part in slices(texts):
        for text in part:
            own = next(asked)
            if not own:
                out.append(text.decode())
                continue
            begins = [m.start() for m in re.finditer(rb"[^\x20\x09-\x0D]+", text)] + [len(text)]
            kept, at = [], 0
            for span in sorted(own, key=lambda s: s["start"]):
                if begins[span["start"]] > at:
                    kept.append(text[at : begins[span["start"]]])
                at = max(at, begins[span["end"]])
            out.append(b"".join([*kept, text[at:]]).decode())
    return pa.array(out, pa.string())


def without_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST) -> DataFrame:
    """The documents with each repeated passage left in one place only.

    Texts without repeats stay as they are, and so do all other columns.  A
    document of which nothing is left goes.
    """
    texts = _identified(documents, key, text, least)
    spans = _repeats(texts, _suffix_table(texts), least).groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    rows = documents.select(F.struct("*").alias("row"), identity(key, text).alias("doc"))
    marked = rows.join(settled(spans, "spans"), "doc", "left")
    without = F.arrow_udf(_without, "string").asNondeterministic()  # else the filter below cuts every text a second time
    whole = F.col("row")[text]
    cut = F.when(F.col("spans").isNull(), whole).otherwise(without(whole, "spans"))
    kept = marked.withColumn("cut", cut).where(F.col("spans").isNull() | (F.trim("cut") != ""))
    return kept.select(*[F.col("cut").alias(c) if c == text else F.col("row")[c].alias(c) for c in documents.columns])
