"""The daily comparison of keyword methods equals scoring one day's lists by themselves."""

import pytest
from pyspark.sql import functions as F

from issuepulse.operators.trends import anchor_relative
from issuepulse.plans.boards import frequent_nouns, frequent_words
from issuepulse.plans.topics import tfidf_top_terms
from issuepulse.plans.trends import board_day, keyword_method_evaluation_daily
from issuepulse.sources.tables import read_table
from tests.conftest import tables_dir

SF = tables_dir("sf0.01")
DAY_END = "2026-03-12T00:00:00"


def test_daily_evaluation_equals_one_day_scored_alone(spark):
    daily = keyword_method_evaluation_daily(spark, SF, "2026-03-11T00:00:00", "2026-03-13T00:00:00")
    got = {(r.method, r.category): (r.keywords, r.searched, r.mean_score)
           for r in daily.where(F.col("as_of") == F.lit(DAY_END).cast("timestamp")).collect()}
    log = read_table(spark, SF, "search_log")
    lists = {"words": frequent_words, "nouns": frequent_nouns, "tfidf": tfidf_top_terms}
    expected = {}
    for method, job in lists.items():
        keywords = job(spark, SF, DAY_END).withColumnRenamed("term", "keyword").select(
            "category", "keyword", F.lit(board_day(DAY_END)).alias("day"))
        scores = {}
        for row in anchor_relative(keywords, log).collect():
            scores.setdefault(row.category, []).append((row.volume, row.score))
        for category, rows in scores.items():
            expected[method, category] = (len(rows), sum(v > 0 for v, _ in rows),
                                          pytest.approx(sum(s for _, s in rows) / len(rows)))
    assert len(expected) >= 15 and got == expected
