"""Continuous feed ingest over landed feed pages.

Each micro-batch takes the newly landed pages, keeps each page key's
earliest landing, drops keys an earlier batch already processed, and runs
the batch ingest rules (page checks, slot filter, news projection) on the
rest. Outputs are written under the batch id: the processed page keys, the
quarantined pages and the news rows (partitioned by batch and written date).
A replayed batch overwrites exactly its own partitions, and it checks page
keys only against earlier batches, so a restart neither skips nor repeats a
landing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuepulse.operators.ingest import (earliest_landings, check_pages, rejected_pages,
                                         strict_batch)
from issuepulse.session import run_folder, shared_folder
from issuepulse.sources.schemas import NEWS_COLUMNS
from issuepulse.sources.schemas import NEWS
from issuepulse.sources.sinks import replace_partitions, with_written_date
from issuepulse.sources.tables import path_exists, read_table
from issuepulse.streaming.sources import stream_table, trigger_options

KEYS_SCHEMA = "page_key STRING, batch_id BIGINT"


class IngestBatch:
    """``foreachBatch`` step: ingest the pages landed in one micro-batch."""

    def __init__(self, out: str, categories: DataFrame):
        self.out = out
        self.categories = categories
        self.keys_path = os.path.join(out, "page_keys")
        self.news_path = os.path.join(out, "news")
        self.rejects_path = os.path.join(out, "rejects")

    def __call__(self, landed: DataFrame, batch_id: int) -> None:
        spark = landed.sparkSession
        first = earliest_landings(landed)
        if path_exists(spark, self.keys_path):
            seen = (spark.read.schema(KEYS_SCHEMA).parquet(self.keys_path)
                    .where(F.col("batch_id") < batch_id).select("page_key"))
            first = first.join(seen, "page_key", "left_anti")
        checked = check_pages(first).checkpoint()
        tag = F.lit(batch_id).cast("long").alias("batch_id")
        replace_partitions(checked.select("page_key", tag), self.keys_path, "batch_id")
        replace_partitions(rejected_pages(checked).select("*", tag), self.rejects_path, "batch_id")
        rows = with_written_date(strict_batch(checked, self.categories)).select("*", tag)
        replace_partitions(rows, self.news_path, "batch_id", "written_date")


def start_feed_ingest(spark: SparkSession, landing_dir: str, categories: DataFrame, out: str,
                      trigger: str = "10 minutes", max_files_per_trigger: int | None = None):
    """Start the ingest stream over feed pages landing in ``landing_dir``."""
    shared_folder(spark)
    pages = stream_table(spark, landing_dir, "feed_pages", max_files_per_trigger)
    return (pages.writeStream.foreachBatch(IngestBatch(out, categories))
            .option("checkpointLocation", os.path.join(out, "checkpoint"))
            .trigger(**trigger_options(trigger)).start())


def feed_ingest_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       trigger: str = "available-now") -> DataFrame:
    """Run feed ingest as a stream until caught up; return the ingested news rows."""
    out = out_dir or run_folder(spark, "feed_ingest_stream")
    query = start_feed_ingest(spark, tables_dir, read_table(spark, tables_dir, "categories"), out,
                              trigger)
    query.awaitTermination()
    news_path = os.path.join(out, "news")
    if not path_exists(spark, news_path):
        return spark.createDataFrame([], NEWS)
    return spark.read.parquet(news_path).select(*NEWS_COLUMNS)
