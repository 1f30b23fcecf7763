"""The frequent-words board on hand-built rows around the window edges."""

import datetime as dt

from pyspark.sql import functions as F

from issuepulse.operators.keywords import nest_keywords
from issuepulse.operators.sliding import sliding_word_counts
from issuepulse.plans.boards import board
from issuepulse.sources.schemas import NEWS


def news_rows(spark, rows):
    full = [(i, title, None, dt.datetime.fromisoformat(t).replace(tzinfo=dt.timezone.utc),
             None, category, 0, 0, f"u{i}") for i, (t, category, title) in enumerate(rows)]
    return spark.createDataFrame(full, NEWS)


EDGE_ROWS = [
    ("2024-01-29T23:59:59", "정치", "선거 선거"),        # just too old
    ("2024-01-30T00:00:00", "정치", "[속보] 국회 예산"),  # lower bound is inclusive
    ("2024-01-30T20:59:59", "정치", "국회 등 선거"),      # just before the boost
    ("2024-01-30T21:00:00", "정치", "예산 예산 우리"),    # boost bound is inclusive
    ("2024-01-30T23:30:00", "정치", "[사진]"),            # empty after tag removal
    ("2024-01-30T23:59:59", "경제", "금리 예산"),
    ("2024-01-31T00:00:00", "정치", "국회"),              # as_of is exclusive
    ("2024-01-30T12:00:00", "정치", None),                # null title
]


def test_board_bounds_boost_and_ties(spark):
    result = board(news_rows(spark, EDGE_ROWS), as_of="2024-01-31T00:00:00")
    got = [(r.category, r.rank, r.keyword, r.counts) for r in result.orderBy("category", "rank").collect()]
    assert got == [
        ("경제", 1, "금리", 3), ("경제", 2, "예산", 3),
        ("정치", 1, "예산", 7), ("정치", 2, "우리", 3), ("정치", 3, "국회", 2),
        ("정치", 4, "등", 1), ("정치", 5, "선거", 1),
    ]


def test_board_weights_equal_repeated_rows(spark):
    rows = news_rows(spark, EDGE_ROWS)
    weighted = board(rows, as_of="2024-01-31T00:00:00", top=None)
    # The same board with the recent rows listed three times and no boost.
    recent = rows.where(F.col("article_written_at") >= F.lit(dt.datetime(2024, 1, 30, 21, tzinfo=dt.timezone.utc)))
    repeated = rows.unionByName(recent).unionByName(recent)
    plain = board(repeated, as_of="2024-01-31T00:00:00", top=None, boost=1)
    assert sorted(weighted.collect()) == sorted(plain.collect())


def test_sliding_counts_equal_one_board_per_end(spark):
    rows = news_rows(spark, EDGE_ROWS)
    slid = sliding_word_counts(rows, "2024-01-30T22:00:00", "2024-01-31T01:00:00", dt.timedelta(hours=1))
    for end in ["2024-01-30T22:00:00", "2024-01-31T00:00:00", "2024-01-31T01:00:00"]:
        single = board(rows, as_of=end, top=None).select("category", "keyword", "counts")
        at_end = slid.where(F.col("window_end") == F.lit(dt.datetime.fromisoformat(end).replace(
            tzinfo=dt.timezone.utc))).select("category", "keyword", "counts")
        assert sorted(single.collect()) == sorted(at_end.collect()), end


def test_nest_keywords_keeps_rank_order(spark):
    ranked = board(news_rows(spark, EDGE_ROWS), as_of="2024-01-31T00:00:00")
    nested = {r.category: [(k.keyword, k.counts) for k in r.keywords]
              for r in nest_keywords(ranked).collect()}
    assert nested["정치"] == [("예산", 7), ("우리", 3), ("국회", 2), ("등", 1), ("선거", 1)]
