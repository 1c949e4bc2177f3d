"""quarry: batch analytics jobs written as Spark DataFrame plans.

The library covers delimited bank files (loading, validation, grouped
statistics), text frequency analysis, an airport route graph (PageRank,
leaderboards, common neighbours), market-basket mining (frequent itemsets and
association rules), a keyed cell table with newest-write-wins upserts, and
labelled digit images (validation, features, training and evaluation).

Subpackages:

* ``functions`` -- column expressions (tokenizers, byte decoding, arrays).
* ``sources``   -- readers, table helpers and sinks.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks per domain.
* ``plans``     -- whole jobs of signature ``(spark, data_dir) -> DataFrame``.
* ``streaming`` -- incremental versions of the counting and upsert jobs.
"""

__version__ = "0.1.0"
