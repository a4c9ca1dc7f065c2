"""logweave: log, clickstream and table analytics on Spark DataFrames.

The package is organised by role:

* ``functions`` -- column expressions (field splitting, strict number parsing,
  UTF-8 decoding, date helpers).
* ``sources`` -- readers and parsers for the raw logs, JSON records, catalog
  tables, JDBC and a replayable sharded stream source.
* ``operators`` -- reusable DataFrame transformations (filters, joins,
  grouping, ranking, partitioning).
* ``plans`` -- the batch jobs: news-site metrics, search keywords, device
  traffic, sales, students and word counts.
* ``streaming`` -- the Structured Streaming jobs: windowed counts, hot lists,
  live news metrics, topic ingestion and running word counts.

Every job is a function ``<name>_job(spark, tables_dir)``; ``python -m
logweave list`` shows them and ``python -m logweave run <name> <tables_dir>``
runs one (see :mod:`logweave.cli`).
"""

__version__ = "0.1.0"
