"""issuepulse: what the news is about right now, computed with Spark.

The package turns landed news-feed pages into an article table, cleans and
tokenizes Korean and Latin-script headlines, ranks each category's words over
a trailing window that favours recent articles, extracts topic keywords with
TF-IDF and LDA, and scores keywords against search popularity.

Layout:

* ``sources``   -- declared schemas, table readers and writers (sinks).
* ``functions`` -- ``Column -> Column`` rules: text, time and JSON decoding.
* ``operators`` -- ``DataFrame -> DataFrame`` steps built from the functions.
* ``plans``     -- named jobs of ``(spark, tables_dir)`` that read the tables
  and return the result ``DataFrame``.
* ``streaming`` -- the same work over Structured Streaming sources.
"""

__version__ = "0.1.0"
