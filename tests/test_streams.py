"""Streams equal batch on closed windows, across a restart from the checkpoint."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from issuepulse.operators.ingest import earliest_landings, check_pages, strict_batch
from issuepulse.operators.keywords import rank_counts
from issuepulse.operators.sliding import sliding_word_counts
from issuepulse.operators.trends import daily_search_volume
from issuepulse.sources.tables import read_table
from issuepulse.streaming.ingest_stream import feed_ingest_stream
from issuepulse.streaming.news_streams import (keyword_board_stream, news_dedup_stream,
                                               search_volume_stream, slot_article_counts_stream)
from tests.conftest import tables_dir

UTC = dt.timezone.utc
SMALL = tables_dir("sf0.001")


def land(folder, name, table, part):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, f"{name}-{part}.parquet"))


def split_by_time(name, column):
    table = pq.read_table(os.path.join(SMALL, f"{name}.parquet"))
    cut = pc.min(table[column]).as_py() + (pc.max(table[column]).as_py() - pc.min(table[column]).as_py()) / 2
    early = pc.less(table[column], pa.scalar(cut, table[column].type))
    return table.filter(early), table.filter(pc.invert(early))


def news_table(rows):
    # Made-up articles for the slot case; only time, category and URL matter.
    ts = [dt.datetime.fromisoformat(f"2026-03-04T{t}:00").replace(tzinfo=UTC) for t, _ in rows]
    return pa.table({
        "id": pa.array([key for _, key in rows]), "title": pa.array(["제목"] * len(rows)),
        "content": pa.array([None] * len(rows), pa.string()),
        "article_written_at": pa.array(ts, pa.timestamp("us", tz="UTC")),
        "scraped_at": pa.array(ts, pa.timestamp("us", tz="UTC")),
        "category": pa.array(["정치"] * len(rows)), "hits": pa.array([0] * len(rows), pa.int32()),
        "comments": pa.array([0] * len(rows), pa.int32()),
        "url": pa.array([f"https://news.example.com/article/001/{key}" for _, key in rows]),
    })


def test_slot_counts_restart_and_late_row(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(landing, "news", news_table([("14:30", "a"), ("14:36", "b"), ("14:36", "b"),
                                      ("14:40", "c"), ("15:10", "d")]), 1)
    first = slot_article_counts_stream(spark, landing, out)
    got = sorted((r.slot_end.strftime("%H:%M"), r.articles) for r in first.collect())
    assert got == [("14:30", 1), ("14:40", 2)]
    land(landing, "news", news_table([("14:35", "late"), ("16:00", "e")]), 2)
    second = slot_article_counts_stream(spark, landing, out)
    got = sorted((r.slot_end.strftime("%H:%M"), r.articles) for r in second.collect())
    assert got == [("14:30", 1), ("14:40", 2), ("15:10", 1)]


def test_feed_ingest_stream_equals_batch_across_restart(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    early, late = split_by_time("feed_pages", "fetched_at")
    land(landing, "feed_pages", early, 1)
    pq.write_table(pq.read_table(os.path.join(SMALL, "categories.parquet")),
                   os.path.join(landing, "categories.parquet"))
    feed_ingest_stream(spark, landing, out)
    land(landing, "feed_pages", late, 2)
    streamed = feed_ingest_stream(spark, landing, out)
    pages = read_table(spark, SMALL, "feed_pages")
    batch = strict_batch(check_pages(earliest_landings(pages)), read_table(spark, SMALL, "categories"))
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_board_stream_equals_batch_on_closed_windows(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    early, late = split_by_time("news", "article_written_at")
    land(landing, "news", early, 1)
    keyword_board_stream(spark, landing, out)
    land(landing, "news", late, 2)
    streamed = keyword_board_stream(spark, landing, out)
    ends = streamed.agg(F.min("window_end"), F.max("window_end")).first()
    counts = sliding_word_counts(read_table(spark, SMALL, "news"), ends[0], ends[1],
                                 dt.timedelta(minutes=10))
    batch = rank_counts(counts, 20, keys=("window_end", "category"))
    assert streamed.count() > 0
    assert sorted(streamed.collect()) == sorted(batch.select(*streamed.columns).collect())


def test_dedup_stream_keeps_one_row_per_url(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(landing, "news", pq.read_table(os.path.join(SMALL, "news.parquet")), 1)
    result = news_dedup_stream(spark, landing, out)
    news = read_table(spark, SMALL, "news")
    assert result.count() == result.select("url").distinct().count() == news.select("url").distinct().count()


def test_search_volume_stream_equals_batch_on_closed_days(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    early, late = split_by_time("search_log", "searched_at")
    land(landing, "search_log", early, 1)
    search_volume_stream(spark, landing, out)
    land(landing, "search_log", late, 2)
    streamed = search_volume_stream(spark, landing, out)
    last_day = streamed.agg(F.max("day")).first()[0]
    batch = daily_search_volume(read_table(spark, SMALL, "search_log")).where(F.col("day") <= last_day)
    assert sorted(streamed.collect()) == sorted(batch.collect())
