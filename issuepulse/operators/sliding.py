"""Boards for many window ends at once, from pre-aggregated panes.

A board at window end ``E`` counts rows with ``E - window <= t < E`` and
boosts rows with ``t >= E - recent``. For ends every ``slide``, time is cut
into panes of ``gcd(window, slide, recent)``: every row of a pane has the same
weight in every window holding the pane. Words are counted once per pane
(with a map-side partial aggregation). A word's count in the sliding window is the
running sum of its changes, three for each pane, however many windows hold the pane.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuepulse.functions.text import title_words
from issuepulse.functions.timefns import DAY, RECENT, to_instant, ts_lit
from issuepulse.operators.keywords import Tokenizer

_MICROS = 1_000_000


def _micros(delta: dt.timedelta) -> int:
    return int(delta.total_seconds() * _MICROS)


def floor_to(t: Column, step_micros: int) -> Column:
    """``t`` floored to a multiple of ``step_micros`` since the epoch (as micros)."""
    m = F.unix_micros(t)
    return m - F.pmod(m, F.lit(step_micros))


def pane_word_counts(rows: DataFrame, pane: int, tokenizer: Tokenizer = title_words,
                     time_col: str = "article_written_at") -> DataFrame:
    """``(pane, category, keyword, n)``: word occurrences per pane (start in micros)."""
    t = F.col(time_col)
    return (rows.select("category", floor_to(t, pane).alias("pane"),
                        F.explode(tokenizer(F.col("title"))).alias("keyword"))
            .groupBy("pane", "category", "keyword").agg(F.count(F.lit(1)).alias("n")))


def fan_out_panes(panes: DataFrame, first_end_us: int | None, last_end_us: int | None, pane: int,
                  slide: dt.timedelta, window: dt.timedelta = DAY,
                  recent: dt.timedelta = RECENT, boost: int = 3) -> DataFrame:
    """``(window_end, category, keyword, counts)`` from pane counts.

    Each pane counts in the windows holding it (``end`` a multiple of ``slide``
    with ``pane + pane_len <= end <= pane + window``), limited to ends in
    ``[first_end_us, last_end_us]`` when given; a pane within ``recent`` of an
    end counts ``boost`` times there.
    """
    slide_us, window_us, recent_us = _micros(slide), _micros(window), _micros(recent)

    def last_end(t: Column) -> Column:
        return t - F.pmod(t, F.lit(slide_us))

    lo = last_end(F.col("pane") + F.lit(pane + slide_us - 1))
    hi = last_end(F.col("pane") + F.lit(window_us))
    if first_end_us is not None:
        lo = F.greatest(F.lit(first_end_us), lo)
    ends = (lo <= hi) if last_end_us is None else (lo <= hi) & (lo <= F.lit(last_end_us))
    # A word's count changes where a pane enters, where it stops being recent and where it leaves.
    not_recent = F.greatest(lo, last_end(F.col("pane") + F.lit(recent_us)) + slide_us)
    steps = F.array(F.struct(lo.alias("end_us"), (F.col("n") * boost).alias("change")),
                    F.struct(not_recent.alias("end_us"), (F.col("n") * (1 - boost)).alias("change")),
                    F.struct((hi + slide_us).alias("end_us"), (-F.col("n")).alias("change")))
    word = ["category", "keyword"]
    changes = (panes.where(ends).repartition(*word).select(*word, F.inline(steps))
               .groupBy(*word, "end_us").agg(F.sum("change").alias("change")).where("change != 0"))
    order = Window.partitionBy(*word).orderBy("end_us")
    until = F.lead("end_us").over(order) - slide_us
    if last_end_us is not None:
        until = F.least(until, F.lit(last_end_us))
    counted = changes.select(*word, "end_us", until.alias("until"), F.sum("change").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("long").alias("counts"))
    return (counted.where((F.col("counts") > 0) & (F.col("end_us") <= F.col("until")))
            .select(F.explode(F.sequence("end_us", "until", F.lit(slide_us))).alias("end_us"), *word, "counts")
            .select(F.timestamp_micros("end_us").alias("window_end"), *word, "counts"))


def pane_length(window: dt.timedelta, slide: dt.timedelta, recent: dt.timedelta) -> int:
    """Pane length in micros: the largest step that all three durations share."""
    return math.gcd(_micros(window), _micros(slide), _micros(recent))


def sliding_word_counts(news: DataFrame, first_end: dt.datetime | str, last_end: dt.datetime | str,
                        slide: dt.timedelta, window: dt.timedelta = DAY,
                        recent: dt.timedelta = RECENT, boost: int = 3,
                        tokenizer: Tokenizer = title_words,
                        time_col: str = "article_written_at") -> DataFrame:
    """``(window_end, category, keyword, counts)`` for every end from ``first_end``
    to ``last_end`` (multiples of ``slide`` since the epoch), both included.
    """
    first_end, last_end = to_instant(first_end), to_instant(last_end)
    pane = pane_length(window, slide, recent)
    t = F.col(time_col)
    rows = news.where((t >= ts_lit(first_end - window)) & (t < ts_lit(last_end)))
    panes = pane_word_counts(rows, pane, tokenizer, time_col)
    first_us = int(first_end.timestamp() * _MICROS)
    last_us = int(last_end.timestamp() * _MICROS)
    return fan_out_panes(panes, first_us, last_us, pane, slide, window, recent, boost)
