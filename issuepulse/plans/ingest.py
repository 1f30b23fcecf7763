"""Feed ingest: landed feed pages become rows of the news table.

Each landed page is one fetch of one section for one ten-minute slot. A page
is used once, as first landed; a malformed page is rejected whole and
quarantined with its reason; the items published inside the page's slot,
``(scrap_time - 10 min, scrap_time]``, become news rows, which are appended to
the news table partitioned by the UTC date they were written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuepulse.operators.ingest import (earliest_landings, items_to_news, check_pages,
                                         lenient_split, page_items, rejected_pages, strict_batch)
from issuepulse.session import run_folder, shared_folder
from issuepulse.sources.sinks import append_news, with_written_date, write_table
from issuepulse.sources.tables import path_exists, read_news, read_table


def checked_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First landing of every page, decoded and checked, cut from its lineage.

    The checkpoint (in the shared checkpoint folder) lets the batch, the
    quarantine and the append read the decoded pages without decoding twice,
    and survives the loss of executors.
    """
    shared_folder(spark)
    pages = read_table(spark, tables_dir, "feed_pages")
    return check_pages(earliest_landings(pages)).checkpoint()


def feed_ingest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The news rows of the accepted pages (no writes)."""
    checked = check_pages(earliest_landings(read_table(spark, tables_dir, "feed_pages")))
    return strict_batch(checked, read_table(spark, tables_dir, "categories"))


def feed_page_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(page_key, category_code, scrap_time, fetched_at, reason)`` per rejected page."""
    pages = read_table(spark, tables_dir, "feed_pages")
    return rejected_pages(check_pages(earliest_landings(pages)))


def feed_ingest(spark: SparkSession, tables_dir: str, news_table: str | None = None,
                quarantine: str | None = None) -> DataFrame:
    """Ingest the landed pages: quarantine rejects, append the batch, return it.

    ``news_table`` and ``quarantine`` default to new folders below the shared
    checkpoint folder. An empty batch appends nothing.
    """
    out = run_folder(spark, "feed_ingest")
    checked = checked_landings(spark, tables_dir)
    batch = strict_batch(checked, read_table(spark, tables_dir, "categories")).checkpoint()
    write_table(rejected_pages(checked), quarantine or os.path.join(out, "rejects"))
    append_news(batch, news_table or os.path.join(out, "news"))
    return batch


def feed_ingest_lenient(spark: SparkSession, tables_dir: str, news_table: str | None = None,
                        quarantine: str | None = None) -> DataFrame:
    """Ingest keeping a page's good items; only undecodable pages are rejected.

    Rejected pages and dropped items go to ``quarantine/pages`` and
    ``quarantine/items``.
    """
    out = run_folder(spark, "feed_ingest_lenient")
    quarantine = quarantine or os.path.join(out, "quarantine")
    checked = checked_landings(spark, tables_dir)
    kept, dropped = lenient_split(checked)
    batch = items_to_news(kept, read_table(spark, tables_dir, "categories")).checkpoint()
    undecodable = rejected_pages(checked).where(F.col("reason").isin("body_not_json", "section_missing"))
    write_table(undecodable, os.path.join(quarantine, "pages"))
    write_table(dropped, os.path.join(quarantine, "items"))
    append_news(batch, news_table or os.path.join(out, "news"))
    return batch


def feed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item of every distinct decodable page, with position and slot test."""
    pages = read_table(spark, tables_dir, "feed_pages").distinct()
    items = page_items(check_pages(pages))
    def value(key):
        return F.try_element_at(F.col("item"), F.lit(key))

    return items.select(
        "page_key", "fetched_at", F.col("position").cast("int").alias("position"),
        value("articleId").alias("article_id"), value("officeId").alias("office_id"),
        value("title").alias("title"), value("summary").alias("summary"),
        F.timestamp_millis("service_millis").alias("service_time"), "in_slot")


def feed_reject_replay(spark: SparkSession, tables_dir: str, news_table: str | None = None,
                       replayed: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Ingest quarantined pages from their re-fetched bodies and return the new news rows.

    A page whose first landing was rejected takes its earliest acceptable re-fetch. Its rows
    are appended to ``news_table`` and its key to ``replayed``, so a later replay leaves it
    alone; pages accepted at first landing or never landed are ignored. Pages still without a
    good body go to ``quarantine`` with the reason of their latest fetch. All three default
    to new folders below the shared checkpoint folder. A replay that stops between the two
    appends lists its rows again next time; ``news_dedup_by_url`` drops such repeats.
    """
    out = run_folder(spark, "feed_reject_replay")
    replayed = replayed or os.path.join(out, "replayed")
    waiting = rejected_pages(checked_landings(spark, tables_dir))
    if path_exists(spark, replayed):
        waiting = waiting.join(spark.read.schema("page_key STRING").parquet(replayed), "page_key", "left_anti")
    refetches = read_table(spark, tables_dir, "feed_refetches").join(waiting, "page_key", "left_semi")
    checked = check_pages(refetches).checkpoint()
    good = earliest_landings(checked.where(F.col("reason").isNull()))
    batch = strict_batch(check_pages(good), read_table(spark, tables_dir, "categories")).checkpoint()
    keys = good.select("page_key").checkpoint()

    fetches = waiting.unionByName(rejected_pages(checked)).join(keys, "page_key", "left_anti")
    latest = fetches.groupBy("page_key").agg(F.max_by(F.struct(*fetches.columns), "fetched_at").alias("_p"))
    write_table(latest.select("_p.*"), quarantine or os.path.join(out, "quarantine"))
    append_news(batch, news_table or os.path.join(out, "news"))
    write_table(keys, replayed)
    return batch


def news_append(spark: SparkSession, tables_dir: str, news_table: str | None = None) -> DataFrame:
    """The stored news with the ingested batch appended, with ``written_date``.

    The batch is appended to the partitioned table ``news_table``. Without one it goes to a
    new table below the shared checkpoint folder, read together with the stored rows, which
    are not copied.
    """
    checked = checked_landings(spark, tables_dir)
    batch = strict_batch(checked, read_table(spark, tables_dir, "categories")).checkpoint()
    if news_table is not None:
        append_news(batch, news_table)
        return read_news(spark, news_table)
    stored = with_written_date(read_table(spark, tables_dir, "news"))
    appended = os.path.join(run_folder(spark, "news_append"), "news")
    return stored.unionByName(read_news(spark, appended)) if append_news(batch, appended) else stored
