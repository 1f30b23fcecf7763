"""Feed pages to news rows: landing choice, page checks, items, slot filter.

Every page is checked by expressions over its item list, without exploding it;
only accepted pages are exploded into one row per item. The first rule a
page breaks is its quarantine reason:

1. ``body_not_json``   -- the body or its ``airsResult`` is missing or not JSON;
2. ``section_missing`` -- no item list under the page's section code;
3. ``bad_service_time``-- some item lacks an integer ``serviceTime``;
4. ``missing_field``   -- some item inside the slot lacks a required key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuepulse.functions import feed
from issuepulse.sources.schemas import NEWS_COLUMNS

PAGE_COLUMNS = ["page_key", "category_code", "scrap_time", "fetched_at", "body"]


def earliest_landings(pages: DataFrame) -> DataFrame:
    """Each ``page_key`` once, as first landed (earliest ``fetched_at``)."""
    first = pages.groupBy("page_key").agg(
        F.min_by(F.struct(*PAGE_COLUMNS), F.col("fetched_at")).alias("_p"))
    return first.select("_p.*")


def check_pages(pages: DataFrame) -> DataFrame:
    """Pages plus ``items`` (the decoded list) and ``reason`` (null if accepted)."""
    decoded = pages.withColumn("_d", feed.decoded_body(F.col("body")))
    items = feed.section_items(F.col("_d.result"), F.col("category_code"))
    reason = (F.when(~F.col("_d.ok"), F.lit("body_not_json"))
              .when(F.col("items").isNull(), F.lit("section_missing"))
              .when(feed.bad_service_time(F.col("items")), F.lit("bad_service_time"))
              .when(feed.missing_field(F.col("items"), F.col("scrap_time")), F.lit("missing_field")))
    return (decoded.withColumn("items", items).withColumn("reason", reason)
            .select(*PAGE_COLUMNS, "items", "reason"))


def page_items(pages: DataFrame) -> DataFrame:
    """One row per item of pages with an item list: page columns, ``position``,
    ``item``, ``service_millis`` and ``in_slot``.
    """
    exploded = pages.where(F.col("items").isNotNull()).select(
        *PAGE_COLUMNS, "reason", F.posexplode("items").alias("position", "item"))
    millis = feed.service_time_millis(F.col("item"))
    return (exploded.withColumn("service_millis", millis)
            .withColumn("in_slot", feed.in_slot(F.col("service_millis"), F.col("scrap_time"))))


def items_to_news(items: DataFrame, categories: DataFrame, base_url: str = feed.BASE_URL) -> DataFrame:
    """News rows from in-slot items, labelled through the category table."""
    labels = categories.select("category_code", "category")
    item = F.col("item")
    rows = items.join(labels, "category_code", "left").select(
        feed.item_value(item, "articleId").alias("id"),
        feed.item_value(item, "title").alias("title"),
        feed.item_value(item, "summary").alias("content"),
        F.timestamp_millis("service_millis").alias("article_written_at"),
        F.col("scrap_time").alias("scraped_at"),
        F.col("category"),
        F.lit(0).alias("hits"),
        F.lit(0).alias("comments"),
        feed.article_url(feed.item_value(item, "officeId"), feed.item_value(item, "articleId"),
                         base_url).alias("url"))
    return rows.select(*NEWS_COLUMNS)


def strict_batch(checked: DataFrame, categories: DataFrame) -> DataFrame:
    """News rows of accepted pages: every in-slot item."""
    accepted = page_items(checked.where(F.col("reason").isNull()))
    return items_to_news(accepted.where(F.col("in_slot")), categories)


def rejected_pages(checked: DataFrame) -> DataFrame:
    """``(page_key, category_code, scrap_time, fetched_at, reason)`` of rejected pages."""
    return checked.where(F.col("reason").isNotNull()).select(
        "page_key", "category_code", "scrap_time", "fetched_at", "reason")


def lenient_split(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Items of decodable pages, split into kept in-slot items and dropped items.

    A page is rejected only when it cannot be decoded; otherwise an item is
    dropped when its ``serviceTime`` is invalid, or when it is inside the slot
    and lacks a required key.
    """
    decodable = checked.where(~F.col("reason").isin("body_not_json", "section_missing")
                             | F.col("reason").isNull())
    items = page_items(decodable)
    complete = feed.has_required_keys(F.col("item"))
    bad = F.col("service_millis").isNull() | (F.col("in_slot") & ~complete)
    dropped = items.where(bad).select(
        "page_key", "category_code", "scrap_time", "fetched_at", "position",
        F.to_json("item").alias("item"),
        F.when(F.col("service_millis").isNull(), F.lit("bad_service_time"))
        .otherwise(F.lit("missing_field")).alias("reason"))
    kept = items.where(~bad & F.col("in_slot"))
    return kept, dropped
