"""sextant: batch, SQL, streaming and model-training jobs over raw line tables, built on Spark.

The package turns headerless text lines (phone/base-station logs, station lists, word feeds,
person records, numeric training rows) into typed tables and runs the analyses on them as
DataFrame / Spark SQL / Structured Streaming / ``pyspark.ml`` jobs.

Layout:

* ``functions``  column expressions: field splitting, strict number parsing, split hashing.
* ``sources``    loaders that type raw lines and set aside the lines that fail, with a reason.
* ``operators``  relational building blocks (dwell sums, top stations, word counts, slices).
* ``plans``      execution helpers: size-checked broadcast, distributed positional index,
                 durable work folders.
* ``streaming``  Structured Streaming versions of the word count and dwell jobs.
* ``ml``         reproducible splits, naive Bayes, k-means, trees, gradient-descent regression
                 and classification metrics.
* ``jobs``       end-to-end jobs, each a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
