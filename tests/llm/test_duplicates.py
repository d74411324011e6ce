"""Near-duplicate groups, repeated passages and connected components against brute force."""

from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from courtstats.llm import near_duplicates, repeats
from courtstats.llm.components import components


def joined(links, nodes):
    """Smallest member of each node's component, by plain union-find."""
    top = {n: n for n in nodes}

    def find(n):
        while top[n] != n:
            n = top[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        top[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("shape", ["chain", "hub", "random"])
def test_components(spark, shape):
    rng = np.random.default_rng(4)
    if shape == "chain":
        links = [(i, i + 1) for i in range(-40, 40)]
    elif shape == "hub":
        links = [(7, i) for i in range(300)]
    else:
        links = [tuple(map(int, x)) for x in rng.integers(0, 400, size=(300, 2))]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    want = joined(links, {n for link in links if link[0] != link[1] for n in link})
    assert got == want


def test_components_of_no_links(spark):
    assert components(spark.createDataFrame([], "a bigint, b bigint")).collect() == []


def plain_simhash(text, width=4):
    words = (text or "").encode().lower().split()
    runs = [words[i : i + width] for i in range(max(1, len(words) - width + 1))] if words else []
    values = [xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs]
    bits = [2 * sum(v >> b & 1 for v in values) > len(values) for b in range(64)]
    return sum(1 << b for b, on in enumerate(bits) if on)


def test_simhash_of_each_text(spark):
    texts = [None, "", " \n ", "One", "one two three", "A b C d", "a b c d e f g a b c d", "Ünï  code\tÉ a b", "x y " * 30_000]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = [r[0] & (1 << 64) - 1 for r in frame.orderBy("doc_id").select(near_duplicates.simhash()).collect()]
    assert got == [plain_simhash(t) for t in texts]


def fingerprints():
    """Random ones, a dense family around one centre, a chain, and both signs of extreme values."""
    rng = np.random.default_rng(9)
    values = {int(x) for x in rng.integers(-(1 << 63), (1 << 63) - 1, 300)} | {0, -1, -(1 << 63), (1 << 63) - 1}
    for centre in list(values)[:3]:
        values |= {centre ^ sum(1 << int(b) for b in rng.choice(62, 3, replace=False)) for _ in range(60)}
    step = 12345
    for b in range(0, 60, 4):
        step ^= 0b1111 << b
        values.add(step)
    return sorted(values)


@pytest.mark.parametrize("block", [100_000, 20])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    values = fingerprints()
    pairs = [(a, b) for i, a in enumerate(values) for b in values[i + 1 :] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    links = [tuple(r) for r in near_duplicates.fingerprint_links(frame).collect()]
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 4 for a, b in links)
    assert joined(links, values) == joined(pairs, values)


def test_finer_cells_lose_no_link(spark, monkeypatch):
    values = fingerprints()
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    usual = joined([tuple(r) for r in near_duplicates.fingerprint_links(frame).collect()], values)
    monkeypatch.setattr(near_duplicates, "SHARED_GROUPS", 6)
    assert joined([tuple(r) for r in near_duplicates.fingerprint_links(frame).collect()], values) == usual
    groups = [near_duplicates.shared_groups(10**n, 4) for n in range(13)]
    assert groups == sorted(groups) and groups[0] == 6 < groups[-1]


def test_groups_carry_the_smallest_key(spark):
    rows = [(5, 0), (3, 1), (None, 3), (9, 1 << 40), (9, 1 << 40), (None, -1), (2, 0x7777777700000000)]
    frame = spark.createDataFrame(rows, "doc_id bigint, fingerprint bigint")
    got = {r["fingerprint"]: r["component_id"] for r in near_duplicates.duplicate_groups(frame).collect()}
    assert got == {0: 3, 1: 3, 3: 3, 1 << 40: 3, -1: None, 0x7777777700000000: 2}


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(4, text, "a"), (2, text, "b"), (2, text, "b"), (7, text + " end", "c"), (8, "other words here", "d"), (None, None, "e")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    kept = near_duplicates.one_of_each(frame)
    assert kept.columns == frame.columns
    assert sorted(r["fingerprint"] for r in kept.collect()) == ["b", "d", "e"]
    assert near_duplicates.one_of_each(frame.limit(0)).count() == 0


def words(seed, n):
    return [f"{seed}{i}" for i in range(n)]


@pytest.fixture(scope="module")
def documents(spark):
    shared, long = words("s", 55), words("l", 400)
    texts = {
        1: words("a", 30) + shared + words("b", 40),
        2: words("c", 80) + shared,
        3: words("d", 10) + shared[:49] + words("e", 60),  # one word too few
        4: long,
        5: words("f", 3) + long[100:300] + words("g", 3),
        6: words("h", 60) * 2,  # repeats within itself only
        7: words("k", 200),
        8: long,
    }
    rows = [(k, " ".join(t), "x") for k, t in texts.items()]
    rows += [(9, None, "x"), (10, "", "x"), (11, "few words", "x"), (7, rows[6][1], "x")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, start string")


def test_repeated_passages_are_found_in_full(documents):
    found = defaultdict(set)
    for r in repeats.repeated_passages(documents).collect():
        found[r["key"], r["other_key"]] |= set(range(r["start"], r["end"]))
    places = {1: set(range(30, 85)), 2: set(range(80, 135))}
    assert len({1, 2} & {a for a, _ in found}) == 1
    for (a, b), covered in found.items():
        if {a, b} == {1, 2}:
            assert covered == places[a]
    assert {k for pair in found for k in pair} == {1, 2, 4, 5, 8}


def test_passages_are_found_past_documents_that_hold_less(spark):
    texts = []
    for p in range(8):
        shared = words(f"p{p}_", 55)
        texts += [words(f"a{p}_", 30) + shared + words(f"b{p}_", 30), words(f"c{p}_", 40) + shared]
        texts += [words(f"d{p}_{i}_", 20) + shared[5:50] + words(f"e{p}_{i}_", 20) for i in range(12)]
        texts += [words(f"f{p}_{i}_", 20) + shared[3:53] + words(f"g{p}_{i}_", 20) for i in range(p % 2)]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = defaultdict(set)
    for r in repeats.repeated_passages(frame).collect():
        run = texts[r["key"]][r["start"] : r["end"]]
        assert len(run) >= 50 and " ".join(run) in " ".join(texts[r["other_key"]])
        found[r["key"]] |= set(range(r["start"], r["end"] - 49))
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for at in range(len(text) - 49):
            holders[tuple(text[at : at + 50])].add((i, at))
    for places in holders.values():
        assert sum(at not in found[i] for i, at in places) == 1


def test_each_passage_stays_once(documents):
    kept = {r["doc_id"]: (r["text"] or "").split() for r in repeats.without_repeats(documents).collect()}
    every = [word for text in kept.values() for word in text]
    for word in words("s", 49) + words("l", 400):
        assert every.count(word) == 1 + (word in words("s", 49))  # document 3 holds 49 of them as well
    assert kept[6] == words("h", 60) * 2 and kept[7] == words("k", 200) and kept[11] == ["few", "words"]
    assert len(kept[1]) + len(kept[2]) == 70 + 80 + 55
    assert {9, 10} <= set(kept) and len({4, 8} & set(kept)) >= 1


def test_no_documents_no_passages(documents):
    assert repeats.repeated_passages(documents.limit(0)).count() == 0
    assert repeats.without_repeats(documents.limit(0)).count() == 0
    assert documents.where(F.col("text").isNull()).transform(repeats.without_repeats).count() == 1


def test_minimisers_leave_no_gap():
    rng = np.random.default_rng(2)
    hashed = rng.integers(0, 1 << 63, 3000).astype(np.uint64)
    kept = repeats.minimisers(hashed, np.arange(3000, 0, -1))
    assert np.diff(kept).max() <= repeats.REACH
    assert kept[0] < repeats.REACH and kept[-1] > 3000 - repeats.LEAST - 1


def test_columns_may_have_any_name(spark, documents):
    names = ["_doc", "_spans", "_cut", "doc", "row", "spans", "cut", "key", "fingerprint", "group"]
    more = documents.select("*", *[F.lit(i).alias(name) for i, name in enumerate(names) if name not in documents.columns])
    for operator in (repeats.without_repeats, near_duplicates.one_of_each):
        kept = operator(more)
        assert kept.columns == more.columns
        assert sorted(map(str, kept.select(*documents.columns).collect())) == sorted(map(str, operator(documents).collect()))
        assert {r["_spans"] for r in kept.collect()} == {1}


def test_equal_hashes_of_different_words_are_no_repeat(spark):
    texts = spark.createDataFrame([(1, "x a b c d"), (2, "a b c d"), (2, "a b c d"), (3, "a b X d")], "doc bigint, text string")
    found = [(1, 2, 1, 1, 5), (1, 3, 1, 1, 5), (2, 3, 0, 0, 2)]
    stretches = spark.createDataFrame(found, "doc bigint, other bigint, shift int, start int, end int")
    assert sorted(map(tuple, repeats._same_words(texts, stretches).collect())) == [found[0], found[2]]
