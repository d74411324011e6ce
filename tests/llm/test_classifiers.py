"""Toxicity scores and language identification: held-out accuracy, gradients and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtstats.llm import language, toxicity

RNG = np.random.default_rng(3)


def sentence(words: str, n: int = 12) -> str:
    return " ".join(RNG.choice(words.split(), n))


PLAIN = "river stone walks under bright morning light with seven small boats near old town"
ALSO = "nachbar schreibt häufig längere briefe über schöne gärten während züge fahren"


@pytest.fixture(scope="module")
def marked(spark):
    # Invented texts: "grumblefax" marks a toxic one.
    rows = []
    for i in range(400):
        words = sentence(PLAIN).split()
        if i % 4 == 0:
            words[int(RNG.integers(12))] = "grumblefax"
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")


def test_toxic_words_are_learned_and_found_in_new_texts(marked):
    weights = toxicity.fit_labelled(marked.where("doc_id < 300"), marked.select("doc_id", "toxic"))
    scored = marked.where("doc_id >= 300").withColumn("score", toxicity.toxicity(weights)).collect()
    assert all((r["score"] >= 0.3) == bool(r["toxic"]) for r in scored)
    assert len(weights.index) < 1000  # sparse


def test_toxicity_of_odd_rows(spark, marked):
    weights = toxicity.fit_labelled(marked, marked.select("doc_id", "toxic"))
    rows = [(1, None, 9.0), (2, "", 9.0), (3, "?!", 9.0), (4, "grumblefax " * 30_000, 9.0), (4, "grumblefax " * 30_000, 9.0)]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string, score double")
    got = [r["p"] for r in texts.select("doc_id", toxicity.toxicity(weights).alias("p")).orderBy("doc_id").collect()]
    assert got[0] == got[1] == got[2]
    assert 0 <= got[0] < 0.5 < got[3] == got[4] <= 1
    assert texts.limit(0).select(toxicity.toxicity(weights)).collect() == []


def test_toxicity_without_labelled_rows(marked):
    weights = toxicity.fit_labelled(marked.limit(0), marked.select("doc_id", "toxic"))
    assert {r[0] for r in marked.select(toxicity.toxicity(weights)).collect()} == {0.5}


def test_labels_may_be_null_or_repeated(spark, marked):
    labels = marked.select("doc_id", "toxic").unionByName(marked.select("doc_id", "toxic").limit(50))
    labels = labels.unionByName(spark.createDataFrame([(1, None), (None, 1)], "doc_id bigint, toxic int"))
    assert len(toxicity.fit_labelled(marked, labels).index)


@pytest.fixture(scope="module")
def spoken(spark):
    rows = [(i, sentence(PLAIN if i % 2 else ALSO, 3 + i % 30), "en" if i % 2 else "de") for i in range(300)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string")


@pytest.fixture(scope="module")
def network(spoken):
    return language.fit_labelled(spoken.where("doc_id < 200"))


def test_language_of_new_texts(spoken, network):
    found = spoken.where("doc_id >= 200").select("lang", language.language(network).alias("got")).collect()
    assert np.mean([r["lang"] == r["got"]["lang"] for r in found]) >= 0.97
    assert all(0 <= r["got"]["score"] <= 1 for r in found)


def test_language_of_odd_rows(spark, network):
    rows = [(1, None, "x"), (2, "", "x"), (3, "12 + 3 = 15", "x"), (4, f"{ALSO} " * 2000, "x"), (5, f"{ALSO} " * 2000, "x")]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string, score string")
    got = [r["got"] for r in texts.select("doc_id", language.language(network).alias("got")).orderBy("doc_id").collect()]
    assert [(r["lang"], r["score"]) for r in got[:3]] == [("und", 0.0)] * 3
    assert got[3] == got[4] and got[3]["lang"] == "de"


def test_nothing_to_learn_languages_from(spoken):
    network = language.fit_labelled(spoken.withColumn("lang", F.lit(None).cast("string")))
    assert {r[0]["lang"] for r in spoken.select(language.language(network)).collect()} == {"und"}


def test_backpropagation_matches_measured_slopes():
    rng = np.random.default_rng(1)
    windows = rng.integers(97, 105, size=(5, 7)).astype(np.uint8)
    windows[0, 4:] = 0
    answer = rng.integers(2, size=5)
    weights = [rng.normal(0, 0.5, s).astype(np.float64) for s in ((2, 9, 256), (2, 9, 3), (2, 2, 3), (2, 1))]

    def loss() -> float:
        shares = language._shares(language._read(language.Network(["a", "b"], *weights), windows))
        used = (windows != 0).T
        return -(np.log(shares[:, answer, np.arange(5)]) * used).sum() / used.sum()

    slopes = language._gradients(language.Network(["a", "b"], *weights), windows, answer)
    for weight, slope in zip(weights, slopes, strict=True):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        step = 1e-2
        weight[at] += step
        above = loss()
        weight[at] -= 2 * step
        below = loss()
        weight[at] += step
        assert (above - below) / (2 * step) == pytest.approx(slope[at], rel=0.02)
