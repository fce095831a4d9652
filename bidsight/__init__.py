"""Public-procurement tender analytics on Apache Spark.

The package turns stored tender portal pages and raw bid records into
validated, cleaned and deduplicated tables, merges the technical and
financial seller evaluations of every tender, computes price gaps and
competition anomaly flags, and reports on vendors, buyers, categories,
risk and data quality, in batch or incrementally with Structured Streaming.

Layout:

* ``functions``  - ``Column -> Column`` cleaners (text, dates, amounts, ...).
* ``sources``    - declared-schema readers and writers, and the page parser.
* ``operators``  - ``DataFrame -> DataFrame`` building blocks.
* ``plans``      - batch jobs that read tables from a folder and chain operators.
* ``streaming``  - incremental jobs built on ``readStream`` and ``foreachBatch``.
"""

__version__ = "0.1.0"
