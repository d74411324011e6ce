"""Jobs over a folder of tables: each takes a session and the folder and returns a DataFrame.

Classifiers learn from documents of which ``crc32(doc_id) % 4`` is not 2; the
others are marked ``held_out`` and show how well a classifier does on new text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtstats.llm import decontamination, filter_audit, importance, inner_products, language, licenses
from courtstats.llm import near_duplicates, neighbours, packing, repeats, toxicity, url_rules, webtext
from courtstats.llm.tables import settled
from courtstats.sources.tables import read_table

#: Host, path and whether the rule allows or blocks.
URL_RULES = [
    ("org", "/", True),
    ("example.org", "/es/", False),
    ("example.org", "/en/1", False),
    ("com", "/fr/", True),
    ("com", "/de/", False),
]

#: Filters of the corpus by letter: when a document's measures fail them.
FILTERS = {
    "A": lambda text: text["words"] < 100,
    "B": lambda text: 100 * text["distinct_words"] < 80 * text["words"],
    "C": lambda text: 100 * text["capitals"] > 10 * text["chars"],
    "D": lambda text: text["symbols"] > 0,
}


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, and whether it is at least 0.3."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out())
    weights = toxicity.fit_labelled(documents.where(~held_out()), labels)
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None, capacity: int = 2048
) -> DataFrame:
    """The place of every tokenized document, or piece of a long one, in training sequences."""
    pieces = packing.tokenized(
        read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer_text(tokenizer_dir), capacity
    )
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.packed(checked, capacity)


def tokenizer_text(folder: str | None = None) -> str:
    """The word-level BPE tokenizer in ``folder``, by default that which TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    documents = read_table(spark, folder, "documents")
    prints = settled(documents.select("doc_id", near_duplicates.simhash().alias("fingerprint")), "simhashes")
    groups = near_duplicates.duplicate_groups(prints).select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(groups, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in windows of benchmark items, and of which items."""
    found = decontamination.benchmark_hits(read_table(spark, folder, "benchmark"))
    hits = read_table(spark, folder, "documents").select("doc_id", found.alias("hits"))
    return hits.select(
        "doc_id",
        "hits.n_words",
        F.size("hits.hit_words").cast("long").alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hits.items"), 256).alias("items_sha256"),
        (F.size("hits.hit_words") > 0).alias("contaminated"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the documents: template, share of it found and character span."""
    documents = read_table(spark, folder, "documents")
    return documents.select("doc_id", F.inline(licenses.license_matches()))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that also stand in another document."""
    found = repeats.repeated_passages(read_table(spark, folder, "documents"))
    return found.select(F.col("key").alias("doc_id"), "start", "end", F.col("other_key").alias("other_doc_id"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, folder, "pages")
    return pages.select("page_id", "url", webtext.extracted().alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    documents = read_table(spark, folder, "documents")
    network = language.fit_labelled(documents.where(~held_out()))
    found = documents.select("doc_id", held_out().alias("held_out"), language.language(network).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every vector whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL of every page is allowed, and the rule that says so; without a rule it is."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, allowed boolean")
    pages = read_table(spark, folder, "pages")
    pages = pages.select("page_id", url_rules.host(F.col("url")).alias("host"), url_rules.path(F.col("url")).alias("path"))
    found = pages.select("*", url_rules.judged(pages, rules).alias("found"))
    verdict = F.when(F.coalesce("found.allowed", F.lit(True)), "allow").otherwise("block")
    return found.select("page_id", "host", "path", "found.rule", verdict.alias("verdict"))


def filter_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """What the corpus filters remove in every order they can run in, for each language.

    A is for short texts, B for repetitive ones, C for many capitals, D for
    symbols and E for texts that an earlier document has.  Null texts count as empty.
    """
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return filter_audit.filter_interactions(documents, labels, FILTERS, repeats="E")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A sample of 5 % of the documents that favours those written like the benchmark texts.

    Null and empty texts weigh nothing and are never drawn.
    """
    return importance.importance_sample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every vector whose id is divisible by 100, in steps of 1/1024.

    Vectors that are null or hold null or non-finite components take no part.
    """
    vectors = read_table(spark, folder, "embeddings")
    whole = vectors.select("vec_id", inner_products.scaled(F.col("embedding"), 1024).alias("vector"))
    return inner_products.largest_inner_products(whole, whole.where(F.col("vec_id") % 100 == 0))
