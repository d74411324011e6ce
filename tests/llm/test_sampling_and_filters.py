"""Filter overlaps, importance sampling and exact inner products against plain versions."""

import hashlib
import math
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from courtstats.llm import filter_audit, importance, inner_products
from courtstats.llm.jobs import FILTERS

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Made-up documents: odd white space, capitals, symbols, copies, null and very long texts.
MANY = " ".join(f"word{i}" for i in range(120))
TEXTS = [
    (1, None, "en"),
    (2, "", None),
    (3, MANY, "en"),
    (4, MANY, "de"),
    (5, MANY + " #", "en"),
    (6, "SHOUT " * 130, ""),
    (7, "été ICI　\tA\x0bB \x1c x|y", "fr"),
    (8, MANY.upper(), "en"),
    (9, MANY, "en"),
    (10, "Ärger & " * 40_000, "de"),
    (11, "été ICI　\tA\x0bB \x1c x|y", None),
    (12, "", "en"),
    (12, "", "en"),
]
LABELS = [(1, 1, 0), (3, 1, 1), (4, 1, 0), (5, 0, 1), (8, 1, None), (8, None, 1), (9, 1, 0), (12, 1, 0), (99, 1, 1), (None, 1, 1)]


def plain_measures(text):
    words = SPACED.findall(text)
    return len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text))


def plain_audit(texts, labels):
    seen, rows = {}, []
    for key, text, _ in texts:
        seen.setdefault(text or "", set()).add(key)
    for key, text, lang in texts:
        words, distinct, capitals, chars, symbols = plain_measures(text or "")
        fails = [words < 100, 100 * distinct < 80 * words, 100 * capitals > 10 * chars, symbols > 0, key > min(seen[text or ""])]
        good, toxic = (any(row[0] == key and row[i] == 1 for row in labels) for i in (1, 2))
        rows.append((lang or "", {x for x, y in zip("ABCDE", fails) if y}, good, toxic))
    out, total = Counter(), Counter()
    for order in map("".join, permutations("ABCDE")):
        for part, fails, good, toxic in rows:
            for step, own in enumerate(order, 1):
                at, gone, hit = (part, order, step), set(order[: step - 1]) & fails, own in fails
                removed = hit and not gone
                total[part, own] += removed
                for name, value in [
                    ("kept", not gone and not hit), ("removed", removed), ("redundant", hit and bool(gone)),
                    ("unique_fails", fails == {own}), ("good_lost", removed and good), ("toxic_lost", removed and toxic),
                ]:
                    out[(*at, name)] += value
    for part in {row[0] for row in rows}:
        for order in map("".join, permutations("ABCDE")):
            for step, own in enumerate(order, 1):
                out[part, order, step, "shapley"] = total[part, own]
    return out


def test_measures_of_a_text(spark):
    texts = spark.createDataFrame([(i, t) for i, (_, t, _) in enumerate(TEXTS)], "i int, text string")
    got = texts.select("i", filter_audit.text_measures().alias("m")).orderBy("i").collect()
    assert [tuple(r["m"]) for r in got] == [plain_measures(t or "") for _, t, _ in TEXTS]


def test_filter_interactions_match_replayed_orders(spark):
    documents = spark.createDataFrame([(*row, 0) for row in TEXTS], "doc_id bigint, text string, lang string, n int")
    labels = spark.createDataFrame(LABELS, "doc_id bigint, quality int, toxic int")
    got = filter_audit.filter_interactions(documents, labels, FILTERS, "E").collect()
    want = plain_audit(TEXTS, LABELS)
    assert len(got) == 600 * 4
    for row in got:
        own = row.asDict()
        at = own.pop("part"), own.pop("filter_order"), own.pop("step")
        assert own == {name: want[(*at, name)] for name in own}
    assert filter_audit.filter_interactions(documents.limit(0), labels, FILTERS, "E").count() == 0
    assert filter_audit.filter_interactions(documents, labels.limit(0), FILTERS, "E").count() == 600 * 4


def lowered(text):
    return PLAIN.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_buckets(text, count):
    words = lowered(text)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return [zlib.crc32(run.encode()) % count for run in runs]


def plain_sample(documents, target, percent, count, least_words=20):
    s, t = (Counter(b for _, text in rows for b in plain_buckets(text, count)) for rows in (documents, target))
    total_s, total_t = s.total() + count, t.total() + count
    rows = []
    for key, text in documents:
        own = plain_buckets(text, count)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t))) for b in own)
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([key, len(own), weight, score, None, len(lowered(text))])
    fit = sorted((row for row in rows if row[5] >= least_words), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(fit[: percent * len(fit) // 100], 1):
        row[4] = rank
    return sorted(tuple(row[:5]) for row in rows)


@pytest.mark.parametrize("percent", [5, 40, 100])
def test_importance_sample_matches_a_plain_one(spark, percent):
    rng = np.random.default_rng(3)
    names = [f"Wort{i}" for i in range(60)] + ["naïve", "x-y", "3.5"]
    documents = [(i, " ".join(rng.choice(names, rng.integers(0, 60)))) for i in range(300)]
    documents += [(300, None), (301, ""), (302, "only three words"), (303, "Wort1 " * 30_000)]
    documents += [(i, documents[0][1]) for i in range(304, 330)]
    target = [(1, "Wort1 Wort2 Wort3 naïve"), (2, None), (2, "Wort1 Wort2")]
    own = spark.createDataFrame([(*row, 0) for row in documents], "doc_id bigint, text string, weight int")
    wanted = spark.createDataFrame(target, "item_id bigint, text string")
    got = importance.importance_sample(own, wanted, percent, count=500)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == plain_sample(documents, target, percent, 500)
    assert importance.importance_sample(own.limit(0), wanted).count() == 0
    assert importance.importance_sample(own, wanted.limit(0)).count() == len(documents)


@pytest.mark.parametrize("accuracy", [2, 10, 10_000])
def test_nth_highest_even_with_a_rough_sketch(spark, accuracy):
    values = np.random.default_rng(1).integers(-50, 50, 1000) ** 3
    rows = spark.createDataFrame([(int(v),) for v in values], "value bigint")
    order = sorted(values.tolist(), reverse=True)
    for n in (1, 37, 500, 1000):
        assert importance.nth_highest(rows, "value", n, accuracy) == order[n - 1]
    assert importance.nth_highest(rows, "value", 0) is None


def plain_products(rows, queries, k):
    out = []
    for row in queries:
        q, a = row
        scores = [(-sum(x * y for x, y in zip(a, b)), key) for key, b in (r for r in rows if r is not row) if len(a) == len(b)]
        out += [(q, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("sparse", [False, True])
def test_largest_inner_products_match_all_pairs(spark, monkeypatch, sparse):
    monkeypatch.setattr(inner_products, "SHARD", 300)
    rng = np.random.default_rng(2)
    matrix = rng.integers(-40, 60, (1500, 24)) * (rng.random((1500, 24)) < (0.1 if sparse else 1))
    matrix[100:400] = matrix[7]  # many copies, so many ties
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)] + [(2000, [1, 2]), (2001, [3, 4]), (2002, [0] * 24), (2003, [])]
    rows += [(5, rows[5][1])]
    vectors = spark.createDataFrame(
        [(k, v, 1) for k, v in rows] + [(None, rows[3][1], 1), (3000, None, 1)],
        "vec_id bigint, vector array<bigint>, score int",
    )
    asked = [row for row in rows if row[0] % 100 == 0 or row[0] > 1999]
    queries = vectors.where("vec_id % 100 = 0 or vec_id > 1999")
    got = inner_products.largest_inner_products(vectors, queries, 10)
    assert sorted(map(tuple, got.collect())) == plain_products(rows, asked, 10)
    assert inner_products.largest_inner_products(vectors.limit(0), queries.limit(0)).count() == 0


def test_rows_that_repeat_a_key_are_all_found(spark):
    rows = [(1, [5, 0]), (1, [5, 0]), (1, [4, 9]), (2, [3, 1]), (100, [2, 0]), (100, [2, 0]), (100, [1, 1])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    got = inner_products.largest_inner_products(vectors, vectors.where("vec_id = 100"), 4)
    assert sorted(map(tuple, got.collect())) == plain_products(rows, [row for row in rows if row[0] == 100], 4)


def test_threshold_keeps_every_winner():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(6000, 32)) * 100 * rng.random(32) ** 4
    vectors = np.floor(vectors).astype(np.int64)
    shard = inner_products.Shard(np.arange(6000), vectors)
    for key in range(0, 6000, 500):
        scores = vectors @ vectors[key]
        order = [i for i in np.lexsort((np.arange(6000), -scores)) if i != key][:10]
        keys, found = shard.best(key, vectors[key], 10)
        assert keys.tolist() == order and found.tolist() == scores[order].tolist()


def test_scaled_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.0001]), (2, None), (3, [1.0, None]), (4, [nan]), (5, [-inf]), (6, [])]
    own = spark.createDataFrame(rows, "vec_id bigint, e array<float>")
    got = own.orderBy("vec_id").select(inner_products.scaled(own["e"], 1024)).collect()
    assert [r[0] for r in got] == [[512, -1], None, None, None, None, []]


def test_a_null_key_is_the_first_of_its_copies(spark):
    documents = spark.createDataFrame([(None, MANY, "en"), (1, MANY, "en"), (2, MANY, "de")], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    found = filter_audit.filter_interactions(documents, labels, FILTERS, "E").where("filter_order = 'ABCDE' AND step = 5")
    assert {r["part"]: (r["kept"], r["removed"]) for r in found.collect()} == {"en": (1, 1), "de": (0, 1)}
    drawn = importance.importance_sample(documents, documents.select("text"), percent=100)
    assert {r["doc_id"] for r in drawn.where("rank IS NOT NULL").collect()} == {None, 1, 2}
