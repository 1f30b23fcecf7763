"""The text jobs work in tasks of bounded size."""

from pyspark.sql import functions as F

from issuepulse.plans import text


def test_titles_are_dealt_over_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(text, "TITLES_PER_TASK", 50)
    news = spark.range(1000).select(F.concat(F.lit("t"), F.col("id") % 900).alias("title"))
    parts = text.distinct_titles(news).groupBy(F.spark_partition_id()).count().collect()
    assert sum(p["count"] for p in parts) == 900
    assert max(p["count"] for p in parts) < 100
