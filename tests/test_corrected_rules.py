"""Hand-written cases of the text, page, trend and stream rules. All rows are made up."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from issuepulse.functions.text import particle_stem
from issuepulse.operators.analyser import particle_nouns
from issuepulse.operators.ingest import check_pages, lenient_split
from issuepulse.operators.tokens import explode_topic_tokens, ordered_list
from issuepulse.operators.trends import anchor_relative, parse_trend_responses
from issuepulse.sources.tables import read_table
from issuepulse.streaming.news_streams import keyword_board_stream, search_volume_stream, slot_article_counts_stream
from tests.conftest import tables_dir

SMALL = tables_dir("sf0.001")
SLOT_END = dt.datetime(2026, 3, 4, 12, 0, tzinfo=dt.timezone.utc)
MILLIS = int(SLOT_END.timestamp() * 1000)
GOOD = {"articleId": "1", "officeId": "2", "title": "t", "summary": "s", "serviceTime": MILLIS}


def body(section, **others):
    return json.dumps({"airsResult": json.dumps({"result": {"100": section, **others}}), "status": "ok"})


PAGES = {
    "good": (body([GOOD]), None),
    "fault in another section": (body([GOOD], **{"101": {"a": [1]}, "102": "x"}), None),
    "section not a list": (body({"a": 1}), "section_missing"),
    "no section": (json.dumps({"airsResult": json.dumps({"result": {}})}), "section_missing"),
    "item not an object": (body([GOOD, 5]), "bad_service_time"),
    "negative time": (body([{**GOOD, "serviceTime": -5}]), None),
    "minus in a string": (body([{**GOOD, "serviceTime": "-5"}]), "bad_service_time"),
    "long padded time": (body([{**GOOD, "serviceTime": str(MILLIS).zfill(30)}]), None),
    "line feed after digits": (body([{**GOOD, "serviceTime": f"{MILLIS}\n"}]), "bad_service_time"),
    "missing field": (body([{k: v for k, v in GOOD.items() if k != "title"}]), "missing_field"),
    "text after the body": (body([GOOD]) + " x", "body_not_json"),
    "second record after the body": (body([GOOD]) + ", {}", "body_not_json"),
    "single quotes": ("{'airsResult': '{}'}", "body_not_json"),
    "null": (None, "body_not_json"),
}


def test_page_reasons(spark):
    rows = [(key, 100, SLOT_END, SLOT_END, text) for key, (text, _) in PAGES.items()]
    pages = spark.createDataFrame(rows, "page_key string, category_code int, scrap_time timestamp, "
                                        "fetched_at timestamp, body string")
    checked = check_pages(pages)
    assert {r.page_key: r.reason for r in checked.collect()} == {k: reason for k, (_, reason) in PAGES.items()}
    kept, _ = lenient_split(checked)
    assert {r.page_key for r in kept.collect()} == {
        "good", "fault in another section", "item not an object", "long padded time", "line feed after digits"
    } - {"line feed after digits"}


def test_title_of_stopwords_keeps_its_row(spark):
    titles = spark.createDataFrame([("그리고 하지만",), ("그리고 국회",)], "title string")
    stop = spark.createDataFrame([("그리고",), ("하지만",)], "word string")
    tokens = ordered_list(explode_topic_tokens(titles, stop, ["title"], outer=True), ["title"], "term")
    assert {r.title: r.tokens for r in tokens.collect()} == {"그리고 하지만": [], "그리고 국회": ["국회"]}


def test_a_lone_particle_stays_whole(spark):
    runs = spark.createDataFrame([("으로",), ("집으로",), ("도",)], "run string")
    assert [r[0] for r in runs.select(F.coalesce(particle_stem("run"), "run")).collect()] == ["으로", "집", "도"]
    assert particle_nouns("으로 집으로 도") == ["으로", "집", "도"]


def test_blank_keywords_and_other_anchors_are_counted(spark):
    at = dt.datetime(2026, 3, 4, 5, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame([(i, at, q) for i, q in enumerate(["", " ", "Map", "map", "map", "news"])] + [(5, at, "news")],
                                "search_id long, searched_at timestamp, query string")
    keys = spark.createDataFrame([(at.date(), ""), (at.date(), "News"), (at.date(), "none")], "day date, keyword string")
    got = {r.keyword: (r.volume, r.anchor_volume) for r in anchor_relative(keys, log, anchor="MAP").collect()}
    assert got == {"": (2, 3), "News": (1, 3), "none": (0, 3)}
    plan = anchor_relative(keys, read_table(spark, SMALL, "search_log"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("search_id") and plan.count("Relation") == 1


@pytest.mark.parametrize("text, ratio, is_json", [
    ('{"results": [{"title": "a", "data": [{"ratio": "odd"}]}, {"title": "정치", "data": [{"ratio": 12.5}]}]}', 12.5, True),
    ('{"results": [{"title": "정치", "data": []}]}', None, True),
    ('{"results": []} x', None, False),
    ("[1, 2]", None, True),
    (None, None, False)])
def test_trend_answers(spark, text, ratio, is_json):
    rows = spark.createDataFrame([("정치", text)], "category string, body string")
    assert [tuple(r)[2:] for r in parse_trend_responses(rows).collect()] == [(ratio, is_json)]


def test_streams_read_folders_and_keep_earlier_batches(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    news = read_table(spark, SMALL, "news")
    cut = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")  # Spark's own default
    try:
        news.where(F.col("article_written_at") < cut).repartition(3).write.parquet(f"{landing}/news.parquet")
        first = keyword_board_stream(spark, landing, out).count()
        news.where(F.col("article_written_at") >= cut).repartition(3).write.parquet(f"{landing}/news-2.parquet")
        board = keyword_board_stream(spark, landing, out)
        assert board.count() > first > 0
        # Windows end every ten minutes up to the last that the watermark has closed.
        last = news.agg(F.max("article_written_at")).first()[0] - dt.timedelta(minutes=10)
        expected = last.replace(minute=last.minute // 10 * 10, second=0, microsecond=0)
        assert board.agg(F.max("window_end")).first()[0] == expected
        assert board.groupBy("window_end", "category", "rank").count().where("count > 1").isEmpty()
        assert slot_article_counts_stream(spark, landing, str(tmp_path / "slots")).count() > 0
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def test_late_search_counts_while_its_day_is_open(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)

    def land(part, rows):
        at = [(i, dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc), "지도") for i, day, hour in rows]
        full = spark.createDataFrame(at, "search_id long, searched_at timestamp, query string")
        names = read_table(spark, SMALL, "search_log").schema
        full.select(*[F.col(f.name) if f.name in full.columns else F.lit(None).cast(f.dataType).alias(f.name)
                      for f in names]).coalesce(1).write.parquet(f"{landing}/search_log-{part}.parquet")

    out = str(tmp_path / "out")
    land(1, [(1, 4, 9), (2, 4, 12)])
    search_volume_stream(spark, landing, out)
    land(2, [(3, 4, 9), (2, 4, 12), (4, 4, 13)])  # three hours late, and a repeated delivery
    search_volume_stream(spark, landing, out)
    land(3, [(5, 5, 9)])
    assert [r.searches for r in search_volume_stream(spark, landing, out).collect()] == [4]
