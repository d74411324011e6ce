"""courtstats: player-statistics data work on Apache Spark.

The package turns landed game feeds and raw extracts into curated player tables
and the reports built on them.  Every step is a DataFrame -> DataFrame function
(or a Column -> Column expression) so it composes with ``df.transform`` and lets
Catalyst plan the work:

* ``functions``  column expressions: lenient casts, guarded rates, profile cleaning
* ``operators``  reusable DataFrame operators: mapping, dedupe, ranking, upsert,
                 snapshots, JSON response parsing, event routing, sequences
* ``sources``    table folders and header CSV landing/scanning
* ``plans``      the concrete jobs and reports over the player tables
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
