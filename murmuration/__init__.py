"""Spark-native analytics for short-post feeds, labelled reviews, geotagged posts,
station readings and integer draws.

Subpackages:

* ``functions`` -- Column -> Column helpers (tokens, UTF-16 lengths, hashtags, term hashing).
* ``sources``   -- readers for the raw tables and line formats, with quarantine of bad lines.
* ``operators`` -- DataFrame -> DataFrame building blocks (deduplication, windows,
  ranking, buckets, station readings, sketches, sentiment and clustering models).
* ``plans``     -- whole queries over a folder of tables, each ``(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming jobs over the post feed.
"""

__version__ = "0.1.0"
