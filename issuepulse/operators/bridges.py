"""Search popularity on days when nobody searched for the anchor.

Other queries bridge the gap. If a day's searches for the queries that it shares with another
day are half as many as there, the anchor would have had half its searches too. The median over
the shared queries keeps single bursts out. Days so linked form a graph, and the path of the
best-measured links leads from a day without anchor searches to one that has them.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuepulse.functions.text import normalise_query
from issuepulse.operators.trends import ANCHOR, daily_search_volume

# Days further apart aren't linked directly: what people search for changes.
REACH_DAYS = 7


def day_links(volumes: DataFrame, reach: int = REACH_DAYS) -> DataFrame:
    """``(day, other, ratio, error)``: how many searches a day has for each one of the other day.

    ``error`` is the variance of the ratio's logarithm that counts of this size leave open.
    """
    near = volumes.withColumn("other", F.explode(F.array_remove(F.sequence(F.lit(-reach), F.lit(reach)), 0)))
    near = near.withColumn("other", F.expr("date_add(day, other)"))
    others = volumes.select("query", F.col("day").alias("other"), F.col("searches").alias("other_searches"))
    shared = near.join(others, ["query", "other"])
    weight = F.least("searches", "other_searches").cast("long")
    return shared.groupBy("day", "other").agg(
        F.exp(F.percentile(F.round(F.log(F.col("searches") / F.col("other_searches")), 4), 0.5, weight)).alias("ratio"),
        (1 / F.sum("searches") + 1 / F.sum("other_searches")).alias("error"))


def _best_paths(days: pd.DataFrame) -> pd.DataFrame:
    """The anchor's searches on every day that a path leads to, from the days that have some."""
    links: dict = {}
    for r in days[days["other"].notna()].itertuples():
        links.setdefault(r.other, []).append((r.day, r.ratio, r.error))
    measured = days[days["anchor"].notna()].drop_duplicates("day")
    heap = [(0.0, 0, day, float(anchor)) for day, anchor in zip(measured["day"], measured["anchor"])]
    heapq.heapify(heap)
    found = {}
    while heap:
        error, steps, day, anchor = heapq.heappop(heap)
        if day not in found:
            found[day] = (day, anchor, steps, error)
            for other, ratio, more in links.get(day, ()):
                if other not in found:
                    heapq.heappush(heap, (error + more, steps + 1, other, anchor * ratio))
    return pd.DataFrame(list(found.values()), columns=["day", "anchor_volume", "bridges", "error"])


def anchor_levels(volumes: DataFrame, anchor: str = ANCHOR, reach: int = REACH_DAYS) -> DataFrame:
    """``(day, anchor_volume, bridges, error)``; ``bridges`` is 0 where the anchor was searched.

    Days that no chain of shared queries links to the anchor are left out.
    """
    measured = volumes.where(F.col("query") == normalise_query(F.lit(anchor))).select("day", F.col("searches").alias("anchor"))
    links = day_links(volumes.where(F.col("query") != normalise_query(F.lit(anchor))), reach)
    schema = "day date, anchor_volume double, bridges int, error double"
    # At most 2 * reach + 1 rows a day, however many searches there are.
    rows = links.withColumn("anchor", F.lit(None).cast("long")).unionByName(measured, allowMissingColumns=True)
    return rows.groupBy().applyInPandas(_best_paths, schema)


def bridged_scores(keywords: DataFrame, search_log: DataFrame, anchor: str = ANCHOR, reach: int = REACH_DAYS) -> DataFrame:
    """``keywords`` plus ``volume, anchor_volume, bridges, error, score, ratio``.

    As ``anchor_relative``, but ``anchor_volume`` is estimated on days without anchor searches,
    over ``bridges`` links between days. ``error`` is the standard error of its logarithm from
    the sizes of the counts alone. All but ``volume`` are null where no chain reaches the anchor.
    """
    volumes = daily_search_volume(search_log).checkpoint()
    counts = volumes.select(F.col("day").alias("_day"), F.col("query").alias("_query"), F.col("searches").alias("volume"))
    levels = anchor_levels(volumes, anchor, reach)
    found = keywords.join(counts, (F.col("day") == F.col("_day")) & (normalise_query("keyword") == F.col("_query")), "left")
    volume = F.coalesce("volume", F.lit(0)).cast("long")
    score = F.when(F.col("anchor_volume").isNotNull(), 100 * F.col("volume") / F.greatest("volume", "anchor_volume"))
    return found.withColumn("volume", volume).join(levels, "day", "left").select(
        *keywords.columns, "volume", "anchor_volume", "bridges", F.sqrt("error").alias("error"), score.alias("score"),
        (F.col("volume") / F.col("anchor_volume")).alias("ratio"))
