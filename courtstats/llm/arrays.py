"""Words and rolling hashes of whole texts, in bounded slices of an Arrow column.

A null text has no words, like an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text that are worked on at once; a longer text stands alone.
SLICE_BYTES = 1 << 20

#: Odd multiplier of the rolling hashes.
BASE = 0x9E3779B97F4A7C15

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
PLAIN = bytes(
    ord(chr(b).lower()) if b < 0x80 and chr(b).isalnum() else b if b >= 0x80 else 0x20 for b in range(256)
)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The column's texts as UTF-8 bytes, in order, ``size`` bytes or one text at a time."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < len(texts):
        limit = (ends[start - 1] if start else 0) + size
        stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        part = texts.slice(start, stop - start).cast(pa.binary())
        yield [text or b"" for text in part.to_pylist()]
        start = stop


def plain_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of all non-ASCII characters, A-Z lower-cased."""
    return text.translate(PLAIN).split()


def hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def grams(hashed: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive items; empty if there are fewer."""
    done, reach, power, step = None, 0, hashed, 1
    while True:
        if width & step:
            done = power if done is None else _joined(done, reach, power, step)
            reach += step
        if reach == width:
            return done
        power = _joined(power, step, power, step)
        step *= 2


def _joined(left: np.ndarray, left_width: int, right: np.ndarray, right_width: int) -> np.ndarray:
    n = max(0, len(right) - left_width)
    return left[:n] * np.uint64(pow(BASE, right_width, 1 << 64)) + right[left_width : left_width + n]


def room(counts: np.ndarray) -> np.ndarray:
    """For each word of texts with these word counts, how many words follow in its text, itself included."""
    total = int(counts.sum())
    return np.repeat(np.cumsum(counts), counts) - np.arange(total)
