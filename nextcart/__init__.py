"""nextcart: next-basket recommendation and basket analytics on Apache Spark.

The library turns raw grocery order feeds into labelled user-product samples,
encodes and splits them by user, fits and applies a factorization machine, and
measures each user's top-K recommendations.  Every step is a Spark DataFrame
job: joins, grouping, windows and Structured Streaming, sized for clusters.

Subpackages:

* ``sources``   - declared schemas, table readers, ingest jobs, model storage.
* ``functions`` - reusable column expressions (normalisation, hashing, loss).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - named end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming ingest and running aggregates.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
