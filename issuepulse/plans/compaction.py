"""Pack the many small files that frequent appends leave in the news table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuepulse.session import run_folder
from issuepulse.sources.schemas import NEWS_COLUMNS
from issuepulse.sources.sinks import replace_partitions
from issuepulse.sources.tables import read_news

TARGET_SIZE = 128 * 1024 * 1024


def stored_files(spark: SparkSession, news_table: str) -> DataFrame:
    """``(written_date, file, size, rows)`` for every data file that holds rows."""
    return read_news(spark, news_table).groupBy(
        "written_date", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")).agg(
        F.count(F.lit(1)).alias("rows"))


def _fingerprint(news: DataFrame) -> DataFrame:
    """``(written_date, rows, content)``, equal for equal rows in any order and number of files."""
    content = F.sum(F.xxhash64(*NEWS_COLUMNS).cast("decimal(38,0)"))
    return news.groupBy("written_date").agg(F.count(F.lit(1)).alias("rows"), content.alias("content"))


def compact_news(spark: SparkSession, news_table: str, target_size: int = TARGET_SIZE) -> DataFrame:
    """Rewrite the dates that hold two or more files below ``target_size``; all others stay untouched.

    A date's new files are of about ``target_size``, or one if it holds less. They are first
    written to the shared checkpoint folder and compared with the stored rows, so the table
    changes only when every packed date is complete there. Returns one row a date:
    ``written_date, stored_rows, files_before, files_after``.
    """
    before = stored_files(spark, news_table).groupBy("written_date").agg(
        F.sum("rows").alias("stored_rows"), F.count(F.lit(1)).alias("files_before"), F.sum("size").alias("size"),
        F.count_if(F.col("size") < target_size).alias("small"))
    # One row for each date that the table holds.
    dates = before.collect()
    parts = {r.written_date: max(1, round(r["size"] / target_size)) for r in dates if r.small > 1}
    if parts:
        starts, total = [], 0
        for date, n in parts.items():
            starts.append((date, total, n))
            total += n
        plan = spark.createDataFrame(starts, "written_date date, first_part int, parts int")
        table = read_news(spark, news_table).where(F.col("written_date").isin(list(parts)))
        number = F.col("first_part") + F.pmod(F.xxhash64("url", "scraped_at", "title"), F.col("parts")).cast("int")
        packed_path = run_folder(spark, "packed_news")
        (table.join(F.broadcast(plan), "written_date").repartitionById(total, number).select(*table.columns)
         .write.partitionBy("written_date").parquet(packed_path))
        packed = read_news(spark, packed_path)
        if not _fingerprint(table).exceptAll(_fingerprint(packed)).isEmpty():
            raise RuntimeError(f"the packed rows in {packed_path} differ from those of {news_table}, which is left as it was")
        # Files are taken over one by one: reading must not pack or split them again.
        files = packed.select("written_date", F.col("_metadata.file_path").alias("file")).distinct().collect()
        numbers = spark.createDataFrame([(r.file, i) for i, r in enumerate(files)], "file string, number int")
        moved = packed.withColumn("file", F.col("_metadata.file_path")).join(F.broadcast(numbers), "file")
        replace_partitions(moved.repartitionById(len(files), F.col("number")).select(*table.columns), news_table, "written_date")
    after = stored_files(spark, news_table).groupBy("written_date").agg(F.count(F.lit(1)).alias("files_after"))
    earlier = spark.createDataFrame([(r.written_date, r.stored_rows, r.files_before) for r in dates],
                                    "written_date date, stored_rows long, files_before long")
    return earlier.join(after, "written_date").select("written_date", "stored_rows", "files_before", "files_after")
