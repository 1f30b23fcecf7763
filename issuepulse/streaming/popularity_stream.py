"""Board words with their search popularity, published once news and searches have passed the day.

The two streams close their days on their own: the news stream leaves each day's board, the
search stream each day's counts. After every step of either, the days that both have closed
and nobody has published yet are joined and published.
"""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuepulse.functions.text import title_words
from issuepulse.operators.keywords import rank_counts
from issuepulse.operators.trends import ANCHOR, anchor_relative
from issuepulse.session import run_folder
from issuepulse.sources.sinks import replace_partitions
from issuepulse.sources.tables import path_exists
from issuepulse.streaming.news_streams import daily_volumes
from issuepulse.streaming.sources import stream_table, trigger_options

BOARD = "category STRING, rank INT, keyword STRING, counts BIGINT, day DATE"
VOLUMES = "query STRING, searches BIGINT, day DATE"
POPULARITY = ("category STRING, rank INT, keyword STRING, counts BIGINT, volume BIGINT, anchor_volume BIGINT, "
              "score DOUBLE, ratio DOUBLE, day DATE")
COLUMNS = ["as_of", "category", "rank", "keyword", "counts", "volume", "anchor_volume", "score", "ratio"]


def daily_word_counts(news: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """``(day, category, keyword, counts)`` of each closed UTC day, the last three hours counted three times."""
    t = F.col("article_written_at")
    words = (news.where(t.isNotNull()).withWatermark("article_written_at", lateness)
             .select("category", "article_written_at", F.explode(title_words("title")).alias("keyword")))
    counts = words.groupBy(F.window(t, "1 day"), "category", "keyword").agg(
        F.sum(F.when(F.hour(t) >= 21, 3).otherwise(1)).cast("long").alias("counts"))
    return counts.select(F.to_date("window.start").alias("day"), "category", "keyword", "counts")


class DayPublisher:
    """Publishes each day once its board and its searches are complete."""

    def __init__(self, out: str, top: int, anchor: str):
        self.top, self.anchor, self.lock = top, anchor, threading.Lock()
        self.boards, self.volumes, self.rows = (os.path.join(out, name) for name in ("boards", "volumes", "popularity"))

    def keep_board(self, counts: DataFrame, batch_id: int) -> None:
        replace_partitions(rank_counts(counts, self.top, keys=("day", "category")), self.boards, "day")
        self.publish(counts.sparkSession)

    def keep_volumes(self, volumes: DataFrame, batch_id: int) -> None:
        replace_partitions(volumes, self.volumes, "day")
        self.publish(volumes.sparkSession)

    def _stored(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)

    def publish(self, spark: SparkSession) -> None:
        with self.lock:  # both streams publish, one at a time
            boards, volumes = self._stored(spark, self.boards, BOARD), self._stored(spark, self.volumes, VOLUMES)
            # Days close in order, so a day without any search is closed once a later one is.
            closed = volumes.agg(F.max("day")).first()[0]
            done = [r.day for r in self._stored(spark, self.rows, POPULARITY).select("day").distinct().collect()]
            due = boards.where((F.col("day") <= F.lit(closed)) & ~F.col("day").isin(done))
            if closed is not None and not due.isEmpty():
                replace_partitions(anchor_relative(due, None, self.anchor, counted=volumes), self.rows, "day")

    def published(self, spark: SparkSession) -> DataFrame:
        as_of = F.date_add("day", 1).cast("timestamp").alias("as_of")
        return self._stored(spark, self.rows, POPULARITY).select(as_of, *COLUMNS[1:])


def keyword_popularity_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              trigger: str = "available-now", top: int = 20, anchor: str = ANCHOR) -> DataFrame:
    """``(as_of, category, rank, keyword, counts, volume, anchor_volume, score, ratio)`` of each closed day.

    A day is published once the news have passed its end by ten minutes and the searches by an
    hour; later rows are dropped, and a search delivered again counts once. A step repeated
    after a failure replaces the same day's rows.
    """
    out = out_dir or run_folder(spark, "keyword_popularity_stream")
    publisher = DayPublisher(out, top, anchor)
    steps = {"news": (daily_word_counts(stream_table(spark, tables_dir, "news")), publisher.keep_board),
             "searches": (daily_volumes(stream_table(spark, tables_dir, "search_log")), publisher.keep_volumes)}
    running = [days.writeStream.outputMode("append").foreachBatch(step)
               .option("checkpointLocation", os.path.join(out, "checkpoint", name)).trigger(**trigger_options(trigger)).start()
               for name, (days, step) in steps.items()]
    for query in running:
        query.awaitTermination()
    return publisher.published(spark)
