"""lakeclean: turn raw CRM and ERP extracts into clean, typed tables with Spark.

The package is organised by what each layer does:

* ``functions`` – column expressions for trimming, parsing and decoding raw text.
* ``sources``   – readers and writers: CSV, Parquet, partitioned overwrite, JDBC, landing folders.
* ``operators`` – reusable DataFrame building blocks (latest row per key, validity repair,
  size-checked joins, ranking, medians, connected components, merges).
* ``plans``     – the feed cleaning jobs and the analytical queries built on them.
* ``streaming`` – Structured Streaming versions of the ingest and monitoring jobs.
"""

__version__ = "0.1.0"
