"""Draw the documents most like a target text set, by importance weights over hashed word runs.

Runs of words are counted by bucket in the corpus and in the target.  A bucket's
gain is the log of how much more usual it is in the target, and a document
weighs the sum of its gains.  Noise from its key turns taking the highest
scores into sampling without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtstats.llm.arrays import plain_words, slices
from courtstats.llm.tables import settled

WEIGHED = "struct<n_words:bigint,n_features:bigint,weight:bigint>"
#: Ranks known to about one part in this many, by the sketch of the scores.
SKETCH = 10_000


def buckets(words: list[bytes], longest: int, count: int) -> np.ndarray:
    """Bucket of every run of 1 to ``longest`` words, by the CRC-32 of its words joined by spaces."""
    found, follow = [], [b" " + word for word in words]
    sums = list(map(crc32, words))
    for width in range(1, min(longest, len(words)) + 1):
        found.append(np.array(sums, np.int64) % count)
        sums = list(map(crc32, follow[width:], sums))  # each run goes on from the sum of the run less its last word
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def bucket_counts(texts: DataFrame, text: str, longest: int, count: int) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(count, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                for body in part:
                    seen += np.bincount(buckets(plain_words(body), longest, count), minlength=count)
        used = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(used), pa.array(seen[used])], ["bucket", "n"])

    own = texts.select(F.col(text).cast("string")).mapInArrow(tally, "bucket bigint, n bigint")
    total = np.zeros(count, np.int64)
    for row in own.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of each bucket's share of the target over that of the corpus, rounded down."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def weighed(gain: np.ndarray, longest: int, text: Column | str = "text") -> Column:
    """``struct<n_words, n_features, weight>`` of a text."""

    @F.arrow_udf(WEIGHED)
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for part in slices(texts):
                for words in map(plain_words, part):
                    found = buckets(words, longest, len(gain))
                    rows.append((len(words), len(found), int(gain[found].sum())))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_words", "n_features", "weight"])

    return weigh(text)


def noise(key: Column, seed: int) -> Column:
    """A thousand times a standard Gumbel value drawn from the seed and the key, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def importance_sample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 5,
    least_words: int = 20,
    longest: int = 3,
    count: int = 10_000,
    seed: int = 42,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``key, n_features, weight, score, rank``: every document, ranked if drawn.

    Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred are drawn, rounded down: those with the highest scores, and of
    equal scores those with the smaller keys.  A null or empty text has no words and weighs 0.
    A null key is the smallest and its noise is that of an empty one.  Rows that
    repeat a key are drawn one by one, in no fixed order.
    """
    gain = gains(bucket_counts(documents, text, longest, count), bucket_counts(target, text, longest, count))
    found = documents.select(F.col(key), weighed(gain, longest, F.col(text)).alias("found"))
    score = F.col("found.weight") + noise(F.col(key), seed)
    scored = settled(found.select(key, "found.*", score.alias("score")), "importance")
    long_enough = F.col("n_words") >= least_words
    take = percent * scored.where(long_enough).count() // 100
    least = nth_highest(scored.where(long_enough), "score", take)
    near = long_enough & (F.col("score") >= least) if take else F.lit(False)
    undrawn = scored.where(~near).withColumn("rank", F.lit(None).cast("long"))
    ranked = with_rank(scored.where(near), F.desc("score"), F.asc(key))
    drawn = ranked.withColumn("rank", F.when(F.col("rank") <= take, F.col("rank")))
    return drawn.unionByName(undrawn).select(key, "n_features", "weight", "score", "rank")


def nth_highest(rows: DataFrame, value: str, n: int, accuracy: int = SKETCH) -> int | None:
    """The ``n``-th highest value, with only the values next to it sorted; null for ``n`` of 0.

    A quantile sketch proposes a bracket around it.  An exact count of the rows
    above and inside tells whether the value lies there; if not, the bracket is widened.
    """
    total = rows.count()
    if not 0 < n <= total:
        return None
    at, margin = 1 - n / total, 2 / accuracy
    while True:
        ends = [max(0.0, at - margin), min(1.0, at + margin)]
        low, high = rows.agg(F.percentile_approx(value, ends, accuracy)).first()[0]
        inside = F.lit(True) if margin >= 1 else F.col(value).between(low, high)
        above = 0 if margin >= 1 else rows.where(F.col(value) > high).count()
        if above < n <= above + rows.where(inside).count():
            break
        margin *= 8
    for row in rows.where(inside).groupBy(value).count().orderBy(F.desc(value)).toLocalIterator():
        above += row["count"]
        if above >= n:
            return row[value]


def with_rank(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` numbered from 1 in this order, as ``rank``, sorted in many tasks.

    Every task sorts one range of values and numbers it from where the ranges before end.
    """
    dealt = settled(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return dealt.join(F.broadcast(starts), "_range").withColumn("rank", F.col("_before") + place).drop("_range", "_before")
