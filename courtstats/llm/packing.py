"""Best-fit packing of tokenized documents into training sequences.

Only lengths matter to packing, and there are no more lengths than tokens in a
sequence.  So the documents are counted by length, the driver packs those
counts - at most ``capacity`` numbers, whatever the corpus - into patterns of
lengths with a number of copies each, and every piece finds its place by its
rank among pieces of equal length.  Pieces as long as a sequence need no rank.
"""

from __future__ import annotations

import os
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtstats.llm.arrays import slices
from courtstats.llm.tables import settled

#: Words whose tokens a worker remembers, about 200 bytes each.
REMEMBERED = 1_000_000
#: Pieces of one length that are ranked together, and the most such shares in a large corpus.
SHARE = 1000
MOST_SHARES = 20_000


@lru_cache(1)
def _memory(tokenizer: str) -> tuple:
    """The tokenizer and the tokens of words met so far, kept between the tasks of a Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer), {}


def _encoded(model, words: list[str]) -> dict[str, bytes]:
    """The ids of each word, encoded as one list, which costs half as much as word by word."""
    out = {}
    for i in range(0, len(words), 1000):  # an encoding takes far more memory than its ids
        some = words[i : i + 1000]
        found = model.encode(some, is_pretokenized=True, add_special_tokens=False)
        ids = array("I", found.ids).tobytes()
        ends = (4 * np.cumsum(np.bincount(np.array(found.word_ids, np.int64), minlength=len(some)))).tolist()
        out.update({word: ids[a:b] for word, a, b in zip(some, [0, *ends], ends, strict=False)})
    return out


def _token_ids(texts: list[bytes], tokenizer: str, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, each closed by ``end``, and how many each text has."""
    model, known = _memory(tokenizer)
    split = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
    words = split.values.dictionary_encode()
    distinct = words.dictionary.to_pylist()
    fresh = _encoded(model, [word for word in distinct if word not in known])
    if len(known) < REMEMBERED:  # the words met first are mostly the frequent ones
        known.update(fresh)
    ids = [fresh[word] if word in fresh else known[word] for word in distinct] + [np.uint32(end).tobytes()]
    table, sizes = np.frombuffer(b"".join(ids), np.uint32), np.array([len(x) // 4 for x in ids])
    closes = split.offsets.to_numpy()[1:]
    word = np.insert(words.indices.to_numpy(), closes, len(distinct))
    counts = sizes[word]
    ends = np.cumsum(counts)
    place = np.repeat((np.cumsum(sizes) - sizes)[word] - (ends - counts), counts) + np.arange(ends[-1])
    return table[place], np.diff(ends[closes + np.arange(len(texts))], prepend=0)


def tokenized(
    documents: DataFrame, tokenizer: str, capacity: int = 2048, text: str = "text", end: int = 0
) -> DataFrame:
    """Every other column of the documents, with one row per piece: ``piece, start, length, ids``.

    A document is its tokens and then the token ``end``; a null text has only
    that.  Documents of more than ``capacity`` tokens are cut into pieces of
    that many, the last one shorter.  ``ids`` holds unsigned 32-bit
    little-endian numbers.  ``tokenizer`` is the content of a tokenizer's JSON
    file whose pre-tokenizer never joins words across white space, which lets
    a worker tokenize each distinct word once.
    """

    added = ("piece", "start", "length", "ids")
    others = [c for c in documents.columns if c not in (text, *added)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for part in slices(batch[text]):
                ids, sizes = _token_ids(part, tokenizer, end)
                pieces = -(-sizes // capacity)
                number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                lengths = np.minimum(np.repeat(sizes, pieces) - number * capacity, capacity)
                ends = np.concatenate([[0], 4 * np.cumsum(lengths)]).astype(np.int32)
                table = [
                    pa.array(number.astype(np.int32)),
                    pa.array(number * capacity),
                    pa.array(lengths),
                    pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(ids)]),
                ]
                kept = batch.select(others).take(pa.array(row + np.repeat(np.arange(len(part)), pieces)))
                row += len(part)
                yield pa.RecordBatch.from_arrays([*kept.columns, *table], [*others, *added])

    rows = documents.select(*[F.col(f"`{c}`") for c in others], F.col(text))
    kind = T.StructType([f for f in rows.schema.fields if f.name != text])
    for name, value in zip(added, (T.IntegerType(), T.LongType(), T.LongType(), T.BinaryType()), strict=True):
        kind = kind.add(name, value)
    return rows.mapInArrow(encode, kind)


def best_two_fit(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths and how many sequences follow each; ``counts[n]`` documents have length ``n``.

    A sequence takes the longest document that fits until none does.  Then its
    shortest document makes way for the two waiting ones that fill its room
    best, if together they are longer.  The same choices hold for further
    sequences until a length runs out, so they are taken as one pattern.
    """
    left = np.zeros(capacity + 1, np.int64)
    left[: len(counts)] = counts
    sizes = np.arange(capacity + 1)
    patterns = []

    def fits() -> np.ndarray:
        return np.maximum.accumulate(np.where(left > 0, sizes, 0))

    longest = fits()
    while longest[capacity]:
        pattern, gap, swapped, spare = [], capacity, False, 0
        while True:
            while size := int(longest[gap]):
                pattern.append(size)
                left[size] -= 1
                gap -= size
                if not left[size]:
                    longest = fits()
            if swapped or not gap or not pattern:
                break
            swapped, spare = True, min(pattern)
            room = gap + spare
            first = sizes[1:room][left[1:room] > 0]
            second = longest[room - first]
            good = (second > 0) & ((second != first) | (left[first] > 1)) & (first + second > spare)
            if good.any():
                best = int(np.argmax(np.where(good, first + second, 0)))
                pattern.remove(spare)
                left[spare] += 1
                for size in (int(first[best]), int(second[best])):
                    pattern.append(size)
                    left[size] -= 1
                gap = capacity - sum(pattern)
                longest = fits()
        need = Counter(pattern)
        more = min((int(left[size]) - (size == spare)) // n for size, n in need.items())
        if more > 0:
            for size, n in need.items():
                left[size] -= n * more
            longest = fits()
        patterns.append((pattern, 1 + max(0, more)))
    return patterns


def shares(counts: np.ndarray) -> np.ndarray:
    """Into how many shares the pieces of each length are dealt for ranking.

    No share has many more than ``SHARE`` pieces or, in a large corpus, its part of ``MOST_SHARES``.
    """
    return -(-counts // max(SHARE, -(-int(counts.sum()) // MOST_SHARES)))


def packed(pieces: DataFrame, capacity: int = 2048, length: str = "length") -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``: gapless from 0 within sequences of at most ``capacity``.

    Lengths must be from 1 to ``capacity``.  Equal pieces may trade places.
    Pieces that fill a sequence stay where they are; their sequences have negative ids.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    row = F.struct(*[F.col(f"`{c}`") for c in names]).alias("row")
    # The number is written with the row, so it stays the same whoever reads it.
    rows = settled(pieces.select(row, F.col(length).cast("int").alias("size"), F.monotonically_increasing_id().alias("number")), "pieces")
    full = rows.where(F.col("size") == capacity).select("row.*", (-1 - F.col("number")).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))

    short = rows.where(F.col("size") < capacity)
    counts = np.zeros(capacity, np.int64)
    for size, count in short.groupBy("size").count().collect():
        counts[size] = count
    parts = shares(counts)
    sizes = np.flatnonzero(parts)
    first = np.cumsum(parts) - parts
    deal = pieces.sparkSession.createDataFrame(
        [(int(n), int(first[n]), int(parts[n])) for n in sizes], "size int, first int, parts int"
    )
    share = F.col("first") + F.pmod(F.xxhash64("number"), "parts").cast("int")
    dealt = short.join(F.broadcast(deal), "size").select("row", "number", share.alias("share"))  # a row for each length
    held = np.zeros(parts.sum(), np.int64)
    for number, count in dealt.groupBy("share").count().collect():
        held[number] = count
    ranked_from = np.cumsum(held) - held

    slots, sequence = [], 0
    for pattern, copies in best_two_fit(counts, capacity):
        offset = 0
        for size in pattern:
            slots.append((size, copies, sequence, offset))
            offset += size
        sequence += copies
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    slot_from = np.cumsum(table[:, 1]) - table[:, 1]

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(own: pa.Array, ranks: pa.Array) -> pa.Array:
        at = ranked_from[own.to_numpy()] + ranks.to_numpy() - 1
        slot = np.searchsorted(slot_from, at, "right") - 1
        found = [table[slot, 2] + at - slot_from[slot], table[slot, 3]]
        return pa.StructArray.from_arrays([pa.array(x) for x in found], ["sequence_id", "offset"])

    ranked = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("share").orderBy("number")))
    placed = ranked.select("row", place("share", "rank").alias("place"))
    return full.unionByName(placed.select("row.*", "place.sequence_id", "place.offset"))
