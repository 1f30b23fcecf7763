"""Trailing windows over the news table and their recency weights."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuepulse.functions.timefns import DAY, DEFAULT_AS_OF, RECENT, to_instant, ts_lit

EVENT_TIME = "article_written_at"


def trailing_rows(news: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF,
                  window: dt.timedelta = DAY, time_col: str = EVENT_TIME) -> DataFrame:
    """Rows with ``as_of - window <= t < as_of``: lower bound in, ``as_of`` out.

    Both bounds are literals, so Parquet receives them as pushed filters.
    """
    as_of = to_instant(as_of)
    t = F.col(time_col)
    return news.where((t >= ts_lit(as_of - window)) & (t < ts_lit(as_of)))


def recency_weight(as_of: dt.datetime | str = DEFAULT_AS_OF, recent: dt.timedelta = RECENT,
                   boost: int = 3, time_col: str = EVENT_TIME):
    """``boost`` for rows at or after ``as_of - recent``, else 1."""
    as_of = to_instant(as_of)
    return F.when(F.col(time_col) >= ts_lit(as_of - recent), F.lit(boost)).otherwise(F.lit(1))


def recency_weighted(news: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF,
                     window: dt.timedelta = DAY, recent: dt.timedelta = RECENT,
                     boost: int = 3, category: str | None = None) -> DataFrame:
    """``(category, title, weight)`` for every row of the trailing window.

    A recent row counts ``boost`` times, which equals listing the window's rows
    once and the recent rows ``boost - 1`` more times, in one scan. Repeated
    rows are kept; ``category`` optionally keeps one category (exact match).
    """
    rows = trailing_rows(news, as_of, window)
    if category is not None:
        rows = rows.where(F.col("category") == category)
    return rows.select("category", "title",
                       recency_weight(as_of, recent, boost).cast("int").alias("weight"))


def daily_weighted(news: DataFrame, first: dt.datetime | str, last: dt.datetime | str) -> DataFrame:
    """``(as_of, category, title, weight)`` for the trailing days ending at each midnight.

    ``first`` and ``last`` are the first and last midnight. Days ending at consecutive
    midnights do not overlap, so each row belongs to exactly one of them.
    """
    first, last = to_instant(first), to_instant(last)
    t = F.col(EVENT_TIME)
    rows = news.where((t >= ts_lit(first - DAY)) & (t < ts_lit(last)))
    as_of = F.date_trunc("day", t) + F.expr("INTERVAL 1 DAY")
    weight = F.when(t >= as_of - F.lit(RECENT), 3).otherwise(1)
    return rows.select(as_of.alias("as_of"), "category", "title", weight.alias("weight"))


def weighted_documents(news: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF,
                       window: dt.timedelta = DAY, recent: dt.timedelta = RECENT,
                       boost: int = 3, category: str | None = None) -> DataFrame:
    """Distinct ``(category, title)`` documents with their summed recency weight.

    Identical headlines of a category are one document whose weight counts its
    rows, so ``title`` is a safe document key. A null title is an empty
    document: it has no words but still counts towards a category's total.
    """
    rows = recency_weighted(news, as_of, window, recent, boost, category)
    return rows.groupBy("category", "title").agg(F.sum("weight").cast("long").alias("weight"))
