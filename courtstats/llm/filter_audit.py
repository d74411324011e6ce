"""How the filters of a corpus overlap: what each removes in every order they can run in.

One pass over the bytes of a text measures all that the filters ask for.  The
documents are then counted by the set of filters they fail, and those few
counts answer for every order, so no order reads the documents again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtstats.llm.arrays import slices

MEASURES = "struct<words:bigint,distinct_words:bigint,capitals:bigint,chars:bigint,symbols:bigint>"

#: Kinds of byte, as the transducer reads them.
LETTER, INNER, CAPITAL, SYMBOL, SPACE, END = range(6)
#: What it writes down at a byte.
WORD_STARTS, WORD_ENDS, IS_CAPITAL, IS_CHAR, IS_SYMBOL = 1, 2, 4, 8, 16

#: Ends a text; no byte of UTF-8 has this value.
END_BYTE = b"\xff"


def _kinds() -> np.ndarray:
    kinds = np.full(256, LETTER, np.uint8)
    kinds[0x80:0xC0] = INNER
    kinds[ord("A") : ord("Z") + 1] = CAPITAL
    kinds[list(b"#$%&*|")] = SYMBOL
    kinds[list(b" \t\n\v\f\r")] = SPACE
    kinds[0xFF] = END
    return kinds


def _writes() -> np.ndarray:
    """What is written in each state, outside (0) or inside (1) a word, at each kind of byte."""
    every = {LETTER: IS_CHAR, INNER: 0, CAPITAL: IS_CHAR | IS_CAPITAL, SYMBOL: IS_CHAR | IS_SYMBOL, SPACE: IS_CHAR, END: 0}
    table = np.array([list(every.values())] * 2, np.uint8)
    table[0, : SPACE] |= WORD_STARTS
    table[1, SPACE:] |= WORD_ENDS
    return table


KINDS, WRITES = _kinds(), _writes()


def _measured(texts: list[bytes]) -> list[np.ndarray]:
    data = END_BYTE.join([*texts, b""])
    kinds = KINDS[np.frombuffer(data, np.uint8)]
    inside = np.zeros(len(kinds), np.uint8)  # the state before a byte follows from the byte before
    inside[1:] = kinds[:-1] < SPACE
    written = WRITES[inside, kinds]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    first = np.cumsum(sizes) - sizes

    def count(mark: int) -> np.ndarray:
        return np.add.reduceat((written & mark) != 0, first, dtype=np.int64)

    starts, ends = np.flatnonzero(written & WORD_STARTS), np.flatnonzero(written & WORD_ENDS)
    spans = map(slice, starts.tolist(), ends.tolist())
    words = count(WORD_STARTS)
    distinct = np.empty(len(texts), np.int64)
    for row, n in enumerate(words.tolist()):
        # A set compares whole words where hashes agree, so it never takes two words for one.
        distinct[row] = len({data[next(spans)] for _ in range(n)})
    return [words, distinct, count(IS_CAPITAL), count(IS_CHAR), count(IS_SYMBOL)]


def text_measures(text: Column | str = "text") -> Column:
    """Words, distinct words, capitals A-Z, code points and symbols ``#$%&*|`` of a text.

    Words are runs of anything but ASCII white space, and upper and lower case
    differ.  A null text counts as empty: all zero.
    """

    @F.arrow_udf(MEASURES)
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [_measured(part) for part in slices(texts)]
            columns = [np.concatenate(column) for column in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 5
            yield pa.StructArray.from_arrays(
                [pa.array(column) for column in columns], ["words", "distinct_words", "capitals", "chars", "symbols"]
            )

    return measure(text)


def filter_interactions(
    documents: DataFrame,
    labels: DataFrame,
    filters: dict[str, Callable[[Column], Column]],
    repeats: str,
    key: str = "doc_id",
    text: str = "text",
    part: str = "lang",
) -> DataFrame:
    """What each filter removes, at each step of every order, in each part of the corpus.

    ``filters`` maps a filter's letter to its condition of failure, given the
    ``text_measures``.  The filter named by the letter ``repeats`` is failed by
    a document whose text a smaller key also has, anywhere in the corpus.  There is
    one row for every part, ``filter_order`` and ``step``, counting documents:

    - ``kept`` after the step and ``removed`` by it,
    - ``redundant``: failing this filter but already gone,
    - ``unique_fails``: failing this filter and no other,
    - ``good_lost`` and ``toxic_lost``: removed though of good quality, or toxic,
    - ``shapley``: removed by this filter at any step, summed over all orders.

    A null part is the empty string, and a null text an empty one.  A null key counts as
    the smallest.  Rows that repeat a key are separate documents, none of which
    repeats the other.  A document with several labels is good or toxic if any
    label says so.  Without documents there are no parts and no rows.
    """
    measured = documents.select(
        F.col(key).alias("doc"),
        F.coalesce(F.col(part), F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("digest"),
        text_measures(F.col(text)).alias("measures"),
    )
    failed = F.array_compact(F.array(*[F.when(fails(F.col("measures")), F.lit(name)) for name, fails in filters.items()]))
    marked = labels.groupBy(F.col(key).alias("doc")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    alike = ["digest", "part", "fails", "good", "toxic"]
    rows = (
        measured.select("doc", "part", "digest", failed.alias("fails"))
        .join(marked, "doc", "left")
        .fillna(False, ["good", "toxic"])
        .groupBy("doc", *alike)
        .count()
    )
    # Copies are counted before they meet, so a text that fills the corpus is a few rows here.
    copies = rows.groupBy(*alike).agg(F.min(F.struct("doc", "count")).alias("least"), F.sum("count").alias("n"))
    first = F.min(F.struct("least.doc")).over(Window.partitionBy("digest"))
    copies = copies.withColumn("first", first)
    originals = F.when(F.col("least.doc").eqNullSafe(F.col("first.doc")), F.col("least.count")).otherwise(0)
    either = F.array(
        F.struct(F.col("fails"), originals.alias("n")),
        F.struct(F.array_append("fails", F.lit(repeats)).alias("fails"), (F.col("n") - originals).alias("n")),
    )
    split = copies.withColumn("either", either).select("part", "good", "toxic", F.inline("either"))
    sets = split.groupBy("part", "fails").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"),
    )
    return _in_every_order(sets, [*filters, repeats])


def _in_every_order(sets: DataFrame, names: list[str]) -> DataFrame:
    """The report from documents counted by part and by the set of filters they fail."""
    orders = ["".join(order) for order in permutations(names)]
    steps = sets.select("*", F.explode(F.lit(orders)).alias("filter_order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(names)))).alias("step")
    )
    own = F.substring("filter_order", F.col("step"), F.lit(1))
    before = F.split(F.substring("filter_order", F.lit(1), F.col("step") - 1), "")
    fails, gone = F.array_contains("fails", own), F.arrays_overlap("fails", before)

    def total(where: Column, value: Column | str = "n") -> Column:
        return F.sum(F.when(where, value).otherwise(0)).cast("long")

    n = F.col("n")
    # Each of the filters that a document fails comes first of them in an equal share of the orders.
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~gone & ~fails, n).alias("kept"),
        total(~gone & fails, n).alias("removed"),
        total(gone & fails, n).alias("redundant"),
        total(fails & (F.size("fails") == 1), n).alias("unique_fails"),
        total(~gone & fails, F.col("good")).alias("good_lost"),
        total(~gone & fails, F.col("toxic")).alias("toxic_lost"),
        total(fails, n * F.expr(f"{len(orders)} div size(fails)")).alias("shapley"),
    )
