"""What became of the feed: runs to repeat and articles that ingest never stored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuepulse.functions import feed
from issuepulse.functions.timefns import run_slot, ts_lit
from issuepulse.operators.ingest import check_pages, earliest_landings, page_items
from issuepulse.sources.tables import read_table


def feed_run_report(spark: SparkSession, tables_dir: str,
                    first: dt.datetime | str = "2026-03-01T00:20:00",
                    last: dt.datetime | str = "2026-03-31T00:10:00") -> DataFrame:
    """What each ten-minute ingest run from ``first`` to ``last`` brought, per category.

    ``(category_code, run_at, slot_end, category, pages, off_schedule, rejected, articles)``.
    A run without pages has zeros, so it shows up for a repeat. ``off_schedule`` counts pages
    that were fetched at a time whose run should have fetched another slot.
    """
    every = F.sequence(ts_lit(first), ts_lit(last), F.expr("INTERVAL 10 MINUTES"))
    runs = (read_table(spark, tables_dir, "categories").select("category_code", "category", F.explode(every).alias("run_at"))
            .withColumn("slot_end", run_slot("run_at")))
    pages = check_pages(earliest_landings(read_table(spark, tables_dir, "feed_pages")))
    accepted = F.col("reason").isNull()
    in_slot = F.filter("items", lambda item: feed.in_slot(feed.service_time_millis(item), F.col("scrap_time")))
    landed = pages.groupBy("category_code", F.col("scrap_time").alias("slot_end")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(run_slot("fetched_at") != F.col("scrap_time")).alias("off_schedule"),
        F.count_if(~accepted).alias("rejected"),
        F.sum(F.when(accepted, F.size(in_slot))).alias("articles"))
    counts = ["pages", "off_schedule", "rejected", "articles"]
    return (runs.join(landed, ["category_code", "slot_end"], "left").fillna(0, counts)
            .select("category_code", "run_at", "slot_end", "category", *counts))


def feed_missed_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles listed on some landed page that ingest never stored, one row per URL.

    ``(url, article_written_at, first_seen_at, last_seen_at, pages, in_slot)``. Ingest stores
    the items inside the slot of accepted first landings. With ``in_slot`` the article was
    listed in time, but on a rejected page or a later landing; otherwise it was listed late.
    """
    pages = read_table(spark, tables_dir, "feed_pages")
    # Only keys and times are read here, so page bodies are not shuffled.
    first = pages.groupBy("page_key").agg(F.min("fetched_at").alias("first_landing"))
    office, article = (feed.item_value(F.col("item"), key) for key in ("officeId", "articleId"))
    listings = (page_items(check_pages(pages))
                .where(office.isNotNull() & article.isNotNull() & F.col("service_millis").isNotNull())
                .select("page_key", "fetched_at", "in_slot", "service_millis", F.col("reason").isNull().alias("accepted"),
                        feed.article_url(office, article).alias("url")))
    stored = F.col("in_slot") & F.col("accepted") & (F.col("fetched_at") == F.col("first_landing"))
    return (listings.join(first, "page_key").groupBy("url")
            .agg(F.timestamp_millis(F.min("service_millis")).alias("article_written_at"),
                 F.min("fetched_at").alias("first_seen_at"), F.max("fetched_at").alias("last_seen_at"),
                 F.countDistinct("page_key").alias("pages"), F.bool_or("in_slot").alias("in_slot"),
                 F.bool_or(stored).alias("_stored"))
            .where(~F.col("_stored")).drop("_stored"))
