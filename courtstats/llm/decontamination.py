"""Benchmark decontamination: a broadcast set of benchmark word windows, scanned over every text.

Benchmarks are small beside a corpus, so their windows travel to the documents
and the documents are never shuffled.  Windows beyond ``MOST_WINDOWS`` are
scanned for in further passes, each with its own bounded set.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstats.llm.arrays import grams, hashes, plain_words, room, slices

#: Windows in one broadcast set, about 200 bytes each.
MOST_WINDOWS = 500_000

HITS = "struct<n_words:bigint,hit_words:array<int>,items:array<string>>"


def windows(items: DataFrame, width: int = 10, key: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct (item, window) rows: ``width`` words each, or all words of a shorter item."""

    @F.arrow_udf("array<string>")
    def cut(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            for words in map(plain_words, part):
                n = min(width, len(words))
                runs = {b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)} if n else ()
                out.append([run.decode() for run in runs])
        return pa.array(out, pa.list_(pa.string()))

    return items.select(F.col(key).cast("string").alias("item"), F.explode(cut(F.col(text))).alias("window")).distinct()


def _scanner(found: list[tuple[str | None, str]]):
    """A column function that finds these (item, window) pairs in a text."""
    owners: dict[tuple[bytes, ...], set[str | None]] = defaultdict(set)
    for item, window in found:
        owners[tuple(window.encode().split())].add(item)
    by_width: dict[int, list[tuple[bytes, ...]]] = defaultdict(list)
    for run in owners:
        by_width[len(run)].append(run)

    @F.arrow_udf(HITS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        keys = {
            width: np.sort(grams(hashes([word for run in runs for word in run]), width)[::width])
            for width, runs in by_width.items()
        }
        seen = {width: np.zeros(1 << 20, bool) for width in keys}
        for width, own in keys.items():
            seen[width][own >> np.uint64(44)] = True
        for texts in batches:
            totals, hit, items = [], [], []
            for part in slices(texts):
                split = [plain_words(text) for text in part]
                words = [word for own in split for word in own]
                counts = np.array([len(own) for own in split], np.int64)
                first, left, hashed = np.cumsum(counts) - counts, room(counts), hashes(words)
                at, named = [set() for _ in part], [set() for _ in part]
                for width, own in keys.items():
                    rolled = grams(hashed, width)
                    maybe = np.flatnonzero(seen[width][rolled >> np.uint64(44)] & (left[: len(rolled)] >= width))
                    for i in maybe[np.isin(rolled[maybe], own)].tolist():
                        who = owners.get(tuple(words[i : i + width]))
                        if who:
                            row = int(np.searchsorted(first, i, "right")) - 1
                            at[row].update(range(i - int(first[row]), i - int(first[row]) + width))
                            named[row] |= who
                totals += counts.tolist()
                hit += map(sorted, at)
                items += [sorted(x for x in own if x is not None) for own in named]
            yield pa.StructArray.from_arrays(
                [
                    pa.array(totals, pa.int64()),
                    pa.array(hit, pa.list_(pa.int32())),
                    pa.array(items, pa.list_(pa.string())),
                ],
                ["n_words", "hit_words", "items"],
            )

    return scan


def benchmark_hits(
    benchmark: DataFrame,
    text: Column | str = "text",
    width: int = 10,
    key: str = "item_id",
    benchmark_text: str = "text",
    most: int = MOST_WINDOWS,
) -> Column:
    """Where a text holds any benchmark window, as ``struct<n_words, hit_words, items>``.

    ``hit_words`` numbers the words inside any occurrence, from 0; ``items``
    names the items found, as sorted strings.  A null
    or empty text or item has no words and no hits.  An item without an id
    gives hits but no name.
    """
    every = windows(benchmark, width, key, benchmark_text)
    parts = max(1, -(-every.count() // most))
    found = []
    for part in range(parts):
        own = every.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part)
        found.append(_scanner([(r["item"], r["window"]) for r in own.collect()])(text))
    if len(found) == 1:
        return found[0]
    return F.struct(
        found[0]["n_words"].alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[x["hit_words"] for x in found])))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[x["items"] for x in found])))).alias("items"),
    )


def clean_documents(documents: DataFrame, benchmark: DataFrame, width: int = 10, text: str = "text") -> DataFrame:
    """The documents that hold no benchmark window, unchanged."""
    return documents.where(F.size(benchmark_hits(benchmark, F.col(text), width)["hit_words"]) == 0)
