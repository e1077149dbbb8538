"""kinora: a PySpark library that consolidates a film catalogue from several dirty sources.

Five sources land as they arrive (catalogue API pages, a bulk catalogue file, an operational
database, rating-site dumps and review-site pages).  kinora cleans each with explicit rules,
matches records across sources on identifiers and normalised business keys, builds the
entity, dimension, bridge and score tables of a small warehouse and loads them insert-only
with integrity checks and audit reports.  Everything is expressed as DataFrame,
Spark SQL and Structured Streaming operations.

Layout:

* ``kinora.functions`` - column expressions (slugs, keys, text, numbers, dates, lists, HTML).
* ``kinora.operators`` - DataFrame -> DataFrame building blocks (rules, dedup, joins,
  ranking, reports, date ranges, warehouse loading).
* ``kinora.sources`` - readers and writers (landed tables, CSV/TSV, XML sitemaps, JSON pages,
  JDBC, Parquet).
* ``kinora.plans`` - the catalogue jobs themselves, one function of ``(spark, source_dir)``
  per job.
* ``kinora.streaming`` - incremental jobs that survive restarts through checkpoints.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
