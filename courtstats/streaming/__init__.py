"""Structured Streaming versions of the incremental jobs.

Every stream writes through ``foreachBatch`` into versioned Parquet tables: the
micro-batch with id ``n`` writes version ``n`` of each table it maintains,
computed only from versions below ``n`` and the batch itself.  A batch replayed
after a failure therefore rewrites identical versions, and together with the
query checkpoint each delivery is applied exactly once.
"""
