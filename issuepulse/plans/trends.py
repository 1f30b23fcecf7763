"""Keyword evaluation: how much people searched for the words the news is about.

Each keyword gets an anchor-relative popularity for its day, from the saved
trend-service answers and, independently, from the raw search log; boards and
topic keywords are evaluated the same way.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuepulse.functions.timefns import DEFAULT_AS_OF, to_instant
from issuepulse.operators.bridges import bridged_scores
from issuepulse.operators.trends import (ANCHOR, anchor_relative, daily_search_volume,
                                         keywords_to_score, parse_trend_responses, trend_ratios)
from issuepulse.plans.boards import frequent_nouns_daily, frequent_words, frequent_words_daily
from issuepulse.plans.topics import daily_tfidf_model, topic_keywords
from issuepulse.session import run_folder, shared_folder
from issuepulse.sources.sinks import write_table
from issuepulse.sources.tables import read_table


def keyword_trend_scores(spark: SparkSession, tables_dir: str,
                         quarantine_dir: str | None = None) -> DataFrame:
    """``(category, day, keyword, ratio)`` from the saved trend-service answers.

    Answers whose body is not JSON are set aside in ``quarantine_dir``
    (default: a new folder below the shared checkpoint folder).
    """
    responses = read_table(spark, tables_dir, "trend_responses")
    rejects = parse_trend_responses(responses).where(
        F.col("body").isNotNull() & ~F.col("is_json")).drop("ratio", "is_json")
    write_table(rejects, quarantine_dir or run_folder(spark, "trend_response_rejects"),
                mode="overwrite")
    return trend_ratios(read_table(spark, tables_dir, "keywords"), responses)


def keyword_trend_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(category, day, trends)``: keyword-to-ratio map per category and day."""
    ratios = trend_ratios(read_table(spark, tables_dir, "keywords"),
                          read_table(spark, tables_dir, "trend_responses"))
    entry = F.when(F.col("ratio").isNotNull(), F.struct("keyword", "ratio"))
    return (ratios.groupBy("category", "day")
            .agg(F.map_from_entries(F.collect_list(entry)).alias("trends")))


def search_volume_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(day, query, searches)``: distinct searches per UTC day and normalised query."""
    return daily_search_volume(read_table(spark, tables_dir, "search_log"))


def keyword_anchor_scores(spark: SparkSession, tables_dir: str, anchor: str = ANCHOR) -> DataFrame:
    """``(category, day, keyword, volume, anchor_volume, score, ratio)`` from the search log."""
    keywords = keywords_to_score(read_table(spark, tables_dir, "keywords"))
    return anchor_relative(keywords, read_table(spark, tables_dir, "search_log"), anchor)


def keyword_scores_bridged(spark: SparkSession, tables_dir: str, anchor: str = ANCHOR) -> DataFrame:
    """``(category, day, keyword, volume, anchor_volume, bridges, error, score, ratio)``.

    Like ``keyword_anchor_scores``, with scores also on days when nobody searched for the anchor.
    """
    shared_folder(spark)
    keywords = keywords_to_score(read_table(spark, tables_dir, "keywords"))
    return bridged_scores(keywords, read_table(spark, tables_dir, "search_log"), anchor)


def trend_score_comparison(spark: SparkSession, tables_dir: str, anchor: str = ANCHOR) -> DataFrame:
    """``(category, day, keyword, service_ratio, log_score, difference)``."""
    keys = ["category", "day", "keyword"]
    service = trend_ratios(read_table(spark, tables_dir, "keywords"),
                           read_table(spark, tables_dir, "trend_responses"))
    log = keyword_anchor_scores(spark, tables_dir, anchor).select(*keys, F.col("score").alias("log_score"))
    joined = service.withColumnRenamed("ratio", "service_ratio").join(log, keys, "left")
    return joined.select(*keys, "service_ratio", "log_score",
                         (F.col("log_score") - F.col("service_ratio")).alias("difference"))


def board_day(as_of: dt.datetime | str) -> dt.date:
    """The UTC date a board ending at ``as_of`` reports on (the day before a midnight)."""
    return (to_instant(as_of) - dt.timedelta(microseconds=1)).date()


def frequent_words_evaluated(spark: SparkSession, tables_dir: str,
                             as_of: dt.datetime | str = DEFAULT_AS_OF,
                             anchor: str = ANCHOR) -> DataFrame:
    """The board with each word's anchor-relative search popularity on the board's day."""
    board = frequent_words(spark, tables_dir, as_of).withColumn("day", F.lit(board_day(as_of)))
    scored = anchor_relative(board, read_table(spark, tables_dir, "search_log"), anchor)
    return scored.drop("day")


def topic_keywords_evaluated(spark: SparkSession, tables_dir: str,
                             as_of: dt.datetime | str = DEFAULT_AS_OF,
                             anchor: str = ANCHOR) -> DataFrame:
    """Topic keywords with their anchor-relative search popularity on the same day.

    ``keyword_score`` is the topic score; ``score`` the popularity.
    """
    keywords = (topic_keywords(spark, tables_dir, as_of)
                .withColumnRenamed("score", "keyword_score")
                .withColumn("day", F.lit(board_day(as_of))))
    scored = anchor_relative(keywords, read_table(spark, tables_dir, "search_log"), anchor)
    return scored.drop("day")


def keyword_method_evaluation_daily(spark: SparkSession, tables_dir: str,
                                    first: dt.datetime | str = "2026-03-02T00:00:00",
                                    last: dt.datetime | str = "2026-03-31T00:00:00",
                                    anchor: str = ANCHOR) -> DataFrame:
    """How much people searched for the keywords that each method picked, day by day.

    Compares frequent words, frequent nouns and top TF-IDF terms at every midnight:
    ``(as_of, category, method, keywords, searched, mean_score)``. Keywords without
    searches score 0; the mean is null on days without searches for the anchor.
    """
    methods = {
        "words": frequent_words_daily(spark, tables_dir, first, last),
        "nouns": frequent_nouns_daily(spark, tables_dir, first, last),
        "tfidf": daily_tfidf_model(spark, tables_dir, first, last).top_terms().withColumnRenamed("term", "keyword"),
    }
    picked = [rows.select("as_of", "category", F.lit(method).alias("method"), "keyword")
              for method, rows in methods.items()]
    keywords = reduce(DataFrame.unionByName, picked).withColumn("day", F.date_sub(F.to_date("as_of"), 1))
    scored = anchor_relative(keywords, read_table(spark, tables_dir, "search_log"), anchor)
    return scored.groupBy("as_of", "category", "method").agg(
        F.count(F.lit(1)).alias("keywords"), F.count_if(F.col("volume") > 0).alias("searched"),
        F.avg("score").alias("mean_score"))


def keyword_evaluation_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The keyword-to-ratio maps written as JSON records, one per category and day."""
    report = keyword_trend_map(spark, tables_dir)
    out_dir = out_dir or run_folder(spark, "keyword_evaluation_report")
    report.write.mode("overwrite").json(os.path.join(out_dir, "json"))
    return spark.read.schema(report.schema).json(os.path.join(out_dir, "json"))
