"""Clean, deduplicate and pack a folder's documents into training sequences.

    from corpus_pipeline import run
    sequences = run(spark, "/data/tables")

Every stage takes the documents that the one before kept, written out and read
again, so a lost executor never sends the run back past its current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtstats.llm import decontamination, language, near_duplicates, packing, repeats
from courtstats.llm.jobs import held_out, tokenizer_text
from courtstats.llm.tables import settled
from courtstats.sources.tables import read_table

#: Mean probability below which no language counts as recognised.
LEAST_SCORE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a recognised language; those without letters or with no likely language go."""
    network = language.fit_labelled(docs.where(~held_out()))
    return docs.where(language.language(network)["score"] >= LEAST_SCORE)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id."""
    return near_duplicates.one_of_each(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less the passages that another document keeps."""
    changed = repeats.without_repeats(docs)
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.clean_documents(docs, read_table(spark, sf_dir, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, or piece of a long one, and their place in sequences of 2048 tokens."""
    pieces = packing.tokenized(docs.select("doc_id", "text"), tokenizer_text())
    return packing.packed(pieces)


STAGES = [
    ("language identification", known_language),
    ("near duplicates", one_of_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", without_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
