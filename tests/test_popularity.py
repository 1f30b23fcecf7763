"""Popularity of board words from two streams, and over bridges between days. Searches are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from issuepulse.operators.bridges import bridged_scores
from issuepulse.operators.trends import anchor_relative
from issuepulse.plans.boards import frequent_words_daily
from issuepulse.sources.tables import read_table
from issuepulse.streaming.popularity_stream import keyword_popularity_stream
from tests.test_streams import SMALL, land, split_by_time


def test_popularity_stream_equals_batch_on_closed_days(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    parts = {"news": split_by_time("news", "article_written_at"), "search_log": split_by_time("search_log", "searched_at")}
    for number in (0, 1):
        for name, halves in parts.items():
            land(landing, name, halves[number], number)
        streamed = keyword_popularity_stream(spark, landing, out)
        if number == 0:
            first = streamed.select("as_of").distinct().count()
    days = [r.as_of for r in streamed.select("as_of").distinct().collect()]
    assert len(days) > first > 5
    board = frequent_words_daily(spark, SMALL).withColumn("day", F.date_sub("as_of", 1)).where(F.col("as_of").isin(days))
    batch = anchor_relative(board, read_table(spark, SMALL, "search_log")).select(*streamed.columns)
    expected = sorted(map(str, batch.collect()))
    # The first board in the batch ends on the second of March; the stream also has the day before, if any.
    later = streamed.where(F.col("as_of") >= F.lit("2026-03-02").cast("timestamp"))
    assert sorted(map(str, later.collect())) == expected


def searches(spark, volumes):
    rows = [(dt.datetime(2026, 3, day, 12), query, n) for (day, query), n in volumes.items()]
    table = spark.createDataFrame(rows, "searched_at timestamp, query string, n int")
    return table.select("searched_at", "query", F.explode(F.sequence(F.lit(1), "n"))).withColumn(
        "search_id", F.monotonically_increasing_id())


def test_scores_without_anchor_searches(spark):
    """Day 1 has anchor searches; day 5 shares queries with it only through day 3, day 20 with none."""
    volumes = {(1, "포털"): 200, (1, "a"): 100, (1, "b"): 60, (3, "a"): 50, (3, "b"): 30, (3, "c"): 40, (3, "d"): 10,
               (5, "c"): 80, (5, "d"): 20, (5, "선거"): 50, (20, "선거"): 9}
    keywords = spark.createDataFrame([(dt.date(2026, 3, d), k) for d in (1, 3, 5, 20) for k in ("a", "선거")],
                                     "day date, keyword string")
    found = {(r.day.day, r.keyword): r for r in bridged_scores(keywords, searches(spark, volumes), reach=3).collect()}
    assert found[1, "a"].bridges == 0 and found[1, "a"].score == 50
    # Day 3 is half of day 1, and day 5 twice day 3.
    assert found[3, "a"].bridges == 1 and found[3, "a"].anchor_volume == pytest.approx(100, rel=1e-3)
    assert found[5, "선거"].bridges == 2 and found[5, "선거"].score == pytest.approx(25, rel=1e-3)
    assert found[5, "선거"].error > found[3, "a"].error > 0
    assert found[20, "선거"].volume == 9 and found[20, "선거"].score is None and found[20, "선거"].bridges is None
