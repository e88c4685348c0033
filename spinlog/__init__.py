"""spinlog: listening-history ETL and reports on Spark.

Landed API responses (recently-played pages, artist lookups, ISRC and audio
feature lookup logs) are flattened, loaded incrementally into seven stored
tables, enriched with audio features, and turned into hour-of-day, weekday
and per-play reports. Every step is a DataFrame transformation, so the work
is partitioned and shuffled by Spark across many listeners.

Modules:

- ``spinlog.schemas``      stored-table and response-body schemas
- ``spinlog.sources``      landed responses, the table store, exports, JDBC
- ``spinlog.functions``    column expressions (rounding, scoring, parsing)
- ``spinlog.operators``    DataFrame -> DataFrame building blocks
- ``spinlog.plans``        the ingest, enrichment, report and refresh jobs
- ``spinlog.streaming``    the same loads driven by Structured Streaming
- ``spinlog.jobs``         one ``(spark, tables_dir)`` function per named job
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
