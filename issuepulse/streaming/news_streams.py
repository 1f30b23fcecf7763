"""Streams over stored news and search events: slot counts, de-duplication,
daily search volumes and the live frequent-words board.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from issuepulse.functions.text import normalise_query, title_words
from issuepulse.functions.timefns import DAY, RECENT, SLOT
from issuepulse.operators.keywords import rank_counts
from issuepulse.operators.sliding import fan_out_panes, pane_length, pane_word_counts
from issuepulse.session import run_folder
from issuepulse.sources.schemas import NEWS_COLUMNS
from issuepulse.sources.sinks import replace_partitions
from issuepulse.sources.tables import path_exists
from issuepulse.streaming.sources import stream_table, trigger_options

LATENESS = "10 minutes"


def slot_counts(news: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """``(category, slot_end, articles)`` per closed ten-minute slot.

    Slots are closed on the right, so the window runs over the publish time
    minus one microsecond. A slot is emitted once, when the watermark passes
    its end; its URLs are kept in state only while it is open, one row for each.
    """
    shifted = (news.where(F.col("article_written_at").isNotNull())
               .withColumn("_t", F.col("article_written_at") - F.expr("INTERVAL 1 MICROSECOND"))
               .withWatermark("_t", lateness))
    urls = shifted.groupBy("category", F.window("_t", "10 minutes"), "url").agg(F.count(F.lit(1)).alias("_n"))
    counts = urls.groupBy("category", F.window(F.window_time("window"), "10 minutes")).agg(
        F.count("url").alias("articles"))
    return counts.select("category", F.col("window.end").alias("slot_end"), "articles")


def distinct_urls(news: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """News rows with repeated URLs dropped; seen URLs expire after ``lateness``."""
    return (news.withWatermark("article_written_at", lateness)
            .dropDuplicatesWithinWatermark(["url"]).select(*NEWS_COLUMNS))


def daily_volumes(searches: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """``(day, query, searches)`` per UTC day, once it is closed for ``lateness``.

    An event counts in its day however late it comes while the day is open, and a
    repeated delivery counts once: the day's events are grouped by their id first.
    """
    events = (searches.withWatermark("searched_at", lateness)
              .select("searched_at", "search_id", normalise_query("query").alias("query"))
              .where(F.col("query").isNotNull() & (F.col("query") != "")))
    once = events.groupBy(F.window("searched_at", "1 day"), "query", "search_id").agg(F.count(F.lit(1)).alias("_n"))
    counts = once.groupBy(F.window(F.window_time("window"), "1 day"), "query").agg(
        F.count(F.lit(1)).alias("searches"))
    return counts.select(F.to_date("window.start").alias("day"), "query", "searches")


def _run_to_files(df: DataFrame, out: str, trigger: str) -> StreamingQuery:
    return (df.writeStream.format("parquet").outputMode("append")
            .option("path", os.path.join(out, "rows"))
            .option("checkpointLocation", os.path.join(out, "checkpoint"))
            .trigger(**trigger_options(trigger)).start())


def _finish(spark: SparkSession, query: StreamingQuery, out: str, columns) -> DataFrame:
    query.awaitTermination()
    return spark.read.parquet(os.path.join(out, "rows")).select(*columns)


def slot_article_counts_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               trigger: str = "available-now") -> DataFrame:
    """Stream slot counts over the news rows in ``tables_dir`` into ``out_dir``."""
    out = out_dir or run_folder(spark, "slot_article_counts_stream")
    query = _run_to_files(slot_counts(stream_table(spark, tables_dir, "news")), out, trigger)
    return _finish(spark, query, out, ["category", "slot_end", "articles"])


def news_dedup_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      trigger: str = "available-now") -> DataFrame:
    """Stream the news rows, each URL emitted once, into ``out_dir``."""
    out = out_dir or run_folder(spark, "news_dedup_stream")
    query = _run_to_files(distinct_urls(stream_table(spark, tables_dir, "news")), out, trigger)
    return _finish(spark, query, out, NEWS_COLUMNS)


def search_volume_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         trigger: str = "available-now") -> DataFrame:
    """Stream daily search counts per normalised query into ``out_dir``."""
    out = out_dir or run_folder(spark, "search_volume_stream")
    query = _run_to_files(daily_volumes(stream_table(spark, tables_dir, "search_log")), out, trigger)
    return _finish(spark, query, out, ["day", "query", "searches"])


class BoardWriter:
    """``foreachBatch`` step of the live board.

    Each micro-batch brings the panes (ten-minute word counts) that the
    watermark closed. They are stored under their batch id; the board is then
    computed for every window end between the time that was closed before the
    batch and the time closed now: those windows are complete, and no earlier
    batch emitted them. A quiet stretch brings no panes, so :meth:`finish`
    emits the windows between the last pane and the stream's watermark.
    Every window end is written once, into the partition of its step; a
    replayed batch overwrites only its own partition.
    """

    def __init__(self, out: str, top: int = 20, slide: dt.timedelta = SLOT,
                 window: dt.timedelta = DAY, recent: dt.timedelta = RECENT):
        self.out, self.top = out, top
        self.slide, self.window, self.recent = slide, window, recent
        self.pane = pane_length(window, slide, recent)

    PANES = "pane BIGINT, category STRING, keyword STRING, n BIGINT, pane_day DATE, batch_id BIGINT"
    PROGRESS = "closed BIGINT, batch_id BIGINT"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tag = F.lit(batch_id).cast("long").alias("batch_id")
        # Pane counts are small; one file per day keeps the pane folders compact.
        panes = batch.select("*", F.to_date(F.timestamp_micros("pane")).alias("pane_day"), tag).repartition("pane_day")
        replace_partitions(panes, os.path.join(self.out, "panes"), "pane_day", "batch_id")
        stored = batch.sparkSession.read.schema(self.PANES).parquet(os.path.join(self.out, "panes"))
        last = stored.where(F.col("batch_id") == batch_id).agg(F.max("pane")).first()[0]
        if last is not None:
            self._emit(batch.sparkSession, batch_id, last + self.pane, F.col("batch_id") < batch_id)

    def finish(self, spark: SparkSession, batch_id: int, watermark: dt.datetime) -> None:
        """Emit the windows closed by ``watermark`` after the stream's last batch."""
        if path_exists(spark, os.path.join(self.out, "progress")):
            self._emit(spark, -1 - batch_id, int(watermark.timestamp()) * 1_000_000, F.lit(True))

    def _emit(self, spark: SparkSession, step: int, closed: int, earlier: Column) -> None:
        """Write the boards of all window ends after the earlier steps' and up to ``closed``."""
        progress_path = os.path.join(self.out, "progress")
        before = None
        if path_exists(spark, progress_path):
            before = spark.read.schema(self.PROGRESS).parquet(progress_path).where(earlier).agg(F.max("closed")).first()[0]
        if before is not None and closed <= before:
            return
        slide_us, window_us = (int(x.total_seconds() * 1_000_000) for x in (self.slide, self.window))
        panes = spark.read.schema(self.PANES).parquet(os.path.join(self.out, "panes"))
        first_end = None
        if before is not None:
            first_end = (before // slide_us + 1) * slide_us
            # Only panes inside some window being emitted are read; the day
            # bound prunes the pane folders to the last day or two.
            lower = first_end - window_us - self.pane
            lower_day = dt.datetime.fromtimestamp(lower / 1_000_000, dt.timezone.utc).date()
            panes = panes.where((F.col("pane_day") >= F.lit(lower_day)) & (F.col("pane") >= lower))
        counts = fan_out_panes(panes.select("pane", "category", "keyword", "n"), first_end,
                               closed, self.pane, self.slide, self.window, self.recent)
        board = rank_counts(counts, self.top, keys=("window_end", "category"))
        tag = F.lit(step).cast("long").alias("batch_id")
        replace_partitions(board.select("*", tag).sortWithinPartitions("window_end", "category", "rank"),
                           os.path.join(self.out, "board"), "batch_id")
        replace_partitions(spark.createDataFrame([(closed, step)], self.PROGRESS), progress_path, "batch_id")


def board_panes(news: DataFrame, lateness: str = LATENESS,
                pane: int = 10 * 60 * 1_000_000) -> DataFrame:
    """Closed ten-minute panes of word counts: ``(pane, category, keyword, n)``."""
    words = (news.where(F.col("article_written_at").isNotNull())
             .withWatermark("article_written_at", lateness)
             .select("category", "article_written_at",
                     F.explode(title_words(F.col("title"))).alias("keyword")))
    counts = words.groupBy(F.window("article_written_at", f"{pane // 60_000_000} minutes"),
                           "category", "keyword").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.unix_micros(F.col("window.start")).alias("pane"), "category", "keyword", "n")


def keyword_board_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         trigger: str = "available-now", top: int = 20) -> DataFrame:
    """The live board: top words per category for every 24-hour window sliding
    by ten minutes, as ``(window_end, category, rank, keyword, counts)``.
    """
    out = out_dir or run_folder(spark, "keyword_board_stream")
    writer = BoardWriter(out, top)
    query = (board_panes(stream_table(spark, tables_dir, "news")).writeStream
             .outputMode("append").foreachBatch(writer)
             .option("checkpointLocation", os.path.join(out, "checkpoint"))
             .trigger(**trigger_options(trigger)).start())
    query.awaitTermination()
    progress = query.lastProgress
    if progress and "watermark" in (progress["eventTime"] or {}):
        writer.finish(spark, progress["batchId"], dt.datetime.fromisoformat(progress["eventTime"]["watermark"]))
    board_path = os.path.join(out, "board")
    schema = "window_end TIMESTAMP, category STRING, rank INT, keyword STRING, counts BIGINT"
    if not path_exists(spark, board_path):
        return spark.createDataFrame([], schema)
    return (spark.read.parquet(board_path)
            .select("window_end", "category", "rank", "keyword", "counts"))
