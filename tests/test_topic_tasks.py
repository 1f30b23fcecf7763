"""A topic fit works in tasks of bounded size, however few groups the headlines have."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from issuepulse.plans import topics as jobs
from issuepulse.sources.schemas import NEWS

TITLES = [f"alpha bravo w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400)]


def rows_per_task(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def test_a_days_documents_are_dealt_over_tasks_of_bounded_size(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(jobs, "DOCUMENTS_PER_TASK", 50)
    noon = dt.datetime(2026, 3, 10, 12, tzinfo=dt.timezone.utc)
    news = [(str(i), t, None, noon, noon, "c", 0, 0, str(i)) for i, t in enumerate(TITLES)]
    spark.createDataFrame(news, NEWS).write.parquet(str(tmp_path / "news.parquet"))
    spark.createDataFrame([("alpha",)], "word string").write.parquet(str(tmp_path / "stopwords.parquet"))
    docs = rows_per_task(jobs.daily_tfidf_model(spark, str(tmp_path)).docs)
    assert sum(docs) == 400
    assert max(docs) <= 100
