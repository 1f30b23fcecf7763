"""Keyword popularity: saved trend-service answers and the raw search log.

Two sources score a keyword on a day. The trend service answered each request
with the keyword's ratio relative to an anchor query; those answers are parsed
here from their saved JSON. The search log lets us compute the same kind of
anchor-relative score ourselves: count the day's searches for the keyword and
for the anchor, and scale the larger of the pair to 100.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuepulse.functions.jsonfns import json_value, part, text_part
from issuepulse.functions.text import normalise_query

# The fixed anchor query every keyword is compared with.
ANCHOR = "포털"

def parse_trend_responses(responses: DataFrame) -> DataFrame:
    """Saved answers plus ``ratio`` and ``is_json``.

    ``ratio``: among the ``results`` titled exactly like the category, the
    last one, and the ``ratio`` of its first data point. Null when the body is
    null or not JSON, no title matches, ``data`` is empty or has no ratio.
    """
    value = json_value(F.col("body"))
    matching = F.filter(part(value, "$.results", "array<variant>"), lambda r: text_part(r, "$.title") == F.col("category"))
    last = F.try_element_at(matching, F.lit(-1))
    first_point = F.try_element_at(part(last, "$.data", "array<variant>"), F.lit(1))
    return responses.select("*", part(first_point, "$.ratio", "double").alias("ratio"), value.isNotNull().alias("is_json"))


def keywords_to_score(keywords: DataFrame) -> DataFrame:
    """Distinct ``(category, day, keyword)`` with a non-null keyword."""
    return keywords.where(F.col("keyword").isNotNull()).select("category", "day", "keyword").distinct()


def trend_ratios(keywords: DataFrame, responses: DataFrame) -> DataFrame:
    """``(category, day, keyword, ratio)`` for each keyword to score.

    A keyword's answer is the latest fetched one with the same category, day
    and exact keyword text; among answers fetched at the same instant, the one
    with the largest ratio.
    """
    parsed = parse_trend_responses(responses)
    best = (parsed.groupBy("category", "day", "keyword")
            .agg(F.max(F.struct("fetched_at", "ratio")).alias("_best")))
    return (keywords_to_score(keywords)
            .join(best, ["category", "day", "keyword"], "left")
            .select("category", "day", "keyword", F.col("_best.ratio").alias("ratio")))


def daily_search_volume(search_log: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """``(day, query, searches)``: distinct search ids per UTC day and normalised query.

    An event delivered twice has one ``search_id`` and counts once. Blank queries are left
    out, except where ``targets`` (``day, query``) ask for them: then only those pairs
    are counted, and the log is semi-joined to them before the shuffle, so only
    relevant events move.
    """
    query = normalise_query("query")
    events = (search_log.select(F.to_date("searched_at").alias("day"), query.alias("query"),
                                "search_id").where(F.col("query").isNotNull()))
    if targets is None:
        events = events.where(F.col("query") != "")
    else:
        events = events.join(targets.distinct(), ["day", "query"], "left_semi")
    return events.groupBy("day", "query").agg(F.countDistinct("search_id").alias("searches"))


def anchor_relative(scored: DataFrame, search_log: DataFrame | None, anchor: str = ANCHOR,
                    keyword_col: str = "keyword", day_col: str = "day", counted: DataFrame | None = None) -> DataFrame:
    """``scored`` plus ``volume, anchor_volume, score, ratio`` for each keyword and day.

    ``score = 100 * volume / max(volume, anchor_volume)`` and
    ``ratio = volume / anchor_volume``; both are null when the anchor has no
    searches that day. A keyword never searched has volume 0. Keywords and the
    anchor are counted together, in one pass over the log, unless ``counted`` already holds
    the searches, ``(day, query, searches)``.
    """
    keyed = scored.withColumn("_query", normalise_query(keyword_col))
    anchor_query = normalise_query(F.lit(anchor))
    targets = (keyed.select(F.col(day_col).alias("day"), F.explode(F.array("_query", anchor_query)).alias("query"))
               .where("day is not null and query is not null").distinct())
    of_day = Window.partitionBy("day")
    if counted is None:
        counted = daily_search_volume(search_log, targets)
    volumes = (targets.join(counted, ["day", "query"], "left")
               .select(F.col("day").alias("_day"), F.col("query").alias("_target"), F.col("searches").alias("_volume"),
                       F.max(F.when(F.col("query") == anchor_query, F.col("searches"))).over(of_day).alias("_anchor")))
    joined = keyed.join(volumes, (F.col(day_col) == F.col("_day")) & (F.col("_query") == F.col("_target")), "left")
    volume = F.coalesce(F.col("_volume"), F.lit(0)).cast("long")
    anchor_volume = F.coalesce(F.col("_anchor"), F.lit(0)).cast("long")
    score = F.when(anchor_volume > 0, 100 * volume / F.greatest(volume, anchor_volume))
    ratio = F.when(anchor_volume > 0, volume / anchor_volume)
    return joined.select(*scored.columns, volume.alias("volume"), anchor_volume.alias("anchor_volume"),
                         score.alias("score"), ratio.alias("ratio"))
