"""New headlines filed under the topics of a stored model as they arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuepulse.operators.stored_topics import headline_topics
from issuepulse.operators.tokens import stopword_set
from issuepulse.session import run_folder
from issuepulse.sources.sinks import replace_partitions
from issuepulse.sources.tables import path_exists, read_table
from issuepulse.streaming.sources import stream_table, trigger_options

ROWS = "category STRING, title STRING, topic INT, share DOUBLE"


def headline_topics_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           trigger: str = "available-now") -> DataFrame:
    """``(category, title, topic, share)`` of every distinct headline, by the model ``topic_weights``.

    Headlines seen before are known by the stream's state, which grows by one key a distinct
    headline. A step that is repeated after a failure replaces only its own rows.
    """
    out = out_dir or run_folder(spark, "headline_topics_stream")
    rows = os.path.join(out, "rows")
    stop, model = stopword_set(read_table(spark, tables_dir, "stopwords")), read_table(spark, tables_dir, "topic_weights")

    def publish(titles: DataFrame, batch_id: int) -> None:
        found = headline_topics(titles, stop, model)
        replace_partitions(found.withColumn("batch_id", F.lit(batch_id).cast("long")), rows, "batch_id")

    titles = stream_table(spark, tables_dir, "news").select("category", "title").where(
        F.col("title").isNotNull() & F.col("category").isNotNull()).dropDuplicates(["category", "title"])
    query = (titles.writeStream.outputMode("append").foreachBatch(publish)
             .option("checkpointLocation", os.path.join(out, "checkpoint")).trigger(**trigger_options(trigger)).start())
    query.awaitTermination()
    if not path_exists(spark, rows):
        return spark.createDataFrame([], ROWS)
    return spark.read.schema(f"{ROWS}, batch_id BIGINT").parquet(rows).drop("batch_id")
