"""Preparation of language-model training data: filters, deduplication, search and packing.

Every operator takes and returns Spark DataFrames.  Python runs only inside
tasks, on Arrow batches, and never holds more than a bounded slice of a batch.
"""
