"""URL allow and block rules in a sorted array of 64-bit digests.

The array is one file that Spark hands to every executor.  Tasks memory-map it,
so all workers of a machine share one copy, look URLs up by binary search and
compare the stored rule itself, which rules out digest collisions.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtstats.llm.tables import write_bytes

#: Rules in one array; more rules make more arrays.
MOST_RULES = 5_000_000

FOUND = "struct<length:int,rule:string,allowed:boolean>"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _packed(rules: list[tuple[str, bool]]) -> bytes:
    """Digests ascending, then each rule's end in the text, its verdict, and the text."""
    keyed = sorted((xxhash.xxh64_intdigest(rule), rule.encode(), allowed) for rule, allowed in rules)
    ends = np.cumsum([len(rule) for _, rule, _ in keyed], dtype=np.int64)
    parts = [
        np.array([len(keyed)], np.int64),
        np.array([key for key, _, _ in keyed], np.uint64),
        ends,
        np.array([allowed for _, _, allowed in keyed], np.uint8),
    ]
    return b"".join(part.tobytes() for part in parts) + b"".join(rule for _, rule, _ in keyed)


class _Digests:
    def __init__(self, file: str):
        data = np.memmap(file, np.uint8, "r")
        n = int(data[:8].view(np.int64)[0])
        self.keys = data[8 : 8 + 8 * n].view(np.uint64)
        self.ends = data[8 + 8 * n : 8 + 16 * n].view(np.int64)
        self.allowed = data[8 + 16 * n : 8 + 17 * n]
        self.text = data[8 + 17 * n :]

    def find(self, probes: list[str]) -> list[int]:
        """The rule that equals each probe, or -1."""
        wanted = np.fromiter(map(xxhash.xxh64_intdigest, probes), np.uint64, len(probes))
        at = np.searchsorted(self.keys, wanted)
        out = np.full(len(probes), -1)
        for i in np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] == wanted).tolist():
            k = int(at[i])
            while k < len(self.keys) and self.keys[k] == wanted[i]:
                if self.rule(k) == probes[i]:
                    out[i] = k
                    break
                k += 1
        return out.tolist()

    def rule(self, k: int) -> str:
        return bytes(self.text[int(self.ends[k - 1]) if k else 0 : int(self.ends[k])]).decode()


def _lookup(spark: SparkSession, rules: list[tuple[str, bool]]):
    """A column function from host and path to the longest fitting rule of one array."""
    name = f"url-rules-{uuid.uuid4().hex[:12]}"
    spark.sparkContext.addFile(write_bytes(spark, name, _packed(rules)))
    reaches = sorted({len(rule) - len(rule.split("/", 1)[0]) for rule, _ in rules})

    @F.arrow_udf(FOUND)
    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        digests = _Digests(SparkFiles.get(name))
        for hosts, paths in batches:
            probes, owner = [], []
            for i, (own, rest) in enumerate(zip(hosts.to_pylist(), paths.to_pylist(), strict=True)):
                labels = own.split(".")
                for k in range(len(labels) if own else 0):
                    domain = ".".join(labels[k:])
                    fitting = [domain + rest[:reach] for reach in reaches if reach <= len(rest)]
                    probes += fitting
                    owner += [i] * len(fitting)
            best: list[dict | None] = [None] * len(hosts)
            for i, probe, k in zip(owner, probes, digests.find(probes), strict=True):
                if k >= 0 and (best[i] is None or len(probe) > best[i]["length"]):
                    best[i] = {"length": len(probe), "rule": probe, "allowed": bool(digests.allowed[k])}
            fields = [("length", pa.int32()), ("rule", pa.string()), ("allowed", pa.bool_())]
            yield pa.array(best, pa.struct(fields))

    return find


def judged(
    urls: DataFrame, rules: DataFrame, host: Column | str = "host", path: Column | str = "path", most: int = MOST_RULES
) -> Column:
    """``struct<length, rule, allowed>`` of the longest rule that fits, or null if none does.

    ``rules`` has a ``host``, a ``path`` and ``allowed``.  A rule fits its host
    and all subdomains when the URL's path starts with the rule's.  Of two rows
    for one rule the blocking one holds; rows with a null are no rules.  An
    empty host fits none.
    """
    every = rules.where("host <> '' AND path IS NOT NULL AND allowed IS NOT NULL")
    every = every.groupBy(F.concat("host", "path").alias("rule")).agg(F.min("allowed").alias("allowed"))
    parts = -(-every.count() // most)
    found = []
    for part in range(parts):
        own = every.where(F.pmod(F.xxhash64("rule"), F.lit(parts)) == part).collect()
        if own:
            found.append(_lookup(urls.sparkSession, [(r["rule"], r["allowed"]) for r in own])(host, path))
    return F.array_max(F.array(*found)) if found else F.lit(None).cast(FOUND)
