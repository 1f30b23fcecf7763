"""Per-headline text jobs: the rules the keyword rankings apply, one row per
distinct headline, for inspection and for reuse by other pipelines.

Each job de-duplicates titles once (one shuffle on the title); the token and
noun jobs then explode, filter through broadcast lookups and reassemble the
lists on the same partitioning, with no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuepulse.functions.text import cleanse, strip_tags
from issuepulse.operators.tokens import (explode_runs, explode_topic_tokens, lexicon_nouns,
                                         ordered_list, stopword_set)
from issuepulse.sources.tables import read_table


# A task works on about this many headlines, so its memory doesn't grow with the table.
TITLES_PER_TASK = 50_000


def distinct_titles(news: DataFrame) -> DataFrame:
    """Each non-null title once, dealt by title over tasks of bounded size."""
    tasks = news.count() // TITLES_PER_TASK + 1
    return news.select("title").where(F.col("title").isNotNull()).repartition(tasks, "title").distinct()


def title_tag_strip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(title, stripped)``: '[...]' tags removed, nothing else changed."""
    titles = distinct_titles(read_table(spark, tables_dir, "news"))
    return titles.select("title", strip_tags("title").alias("stripped"))


def title_cleanse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(title, cleansed)``: URL-like text out, only Hangul and Latin letters kept."""
    titles = distinct_titles(read_table(spark, tables_dir, "news"))
    return titles.select("title", cleanse("title").alias("cleansed"))


def stopword_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stopword list from its raw lines: trimmed, blanks dropped, distinct."""
    return stopword_set(read_table(spark, tables_dir, "stopwords"))


def title_topic_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(title, tokens)``: the token list the topic model sees, possibly empty."""
    titles = distinct_titles(read_table(spark, tables_dir, "news"))
    stop = stopword_set(read_table(spark, tables_dir, "stopwords"))
    tokens = explode_topic_tokens(titles, stop, keys=("title",), outer=True)
    return ordered_list(tokens, ("title",), "term", name="tokens")


def title_nouns_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(title, nouns)``: each word reduced to its noun by the lexicon rule."""
    titles = distinct_titles(read_table(spark, tables_dir, "news"))
    runs = explode_runs(titles, keys=("title",), outer=True)
    lexicon = read_table(spark, tables_dir, "noun_lexicon")
    words = runs.where(F.col("run").isNotNull())
    nouns = lexicon_nouns(words, ("title", "pos"), lexicon)
    # Titles without words keep a row (with a null noun) so they get an empty list.
    empty = runs.where(F.col("run").isNull()).select("title", "pos", F.lit(None).cast("string").alias("noun"))
    return ordered_list(nouns.select("title", "pos", "noun").unionByName(empty),
                        ("title",), "noun", name="nouns")
