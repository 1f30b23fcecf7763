"""Feed-page checks and the slot rule on hand-built pages.

The pages, article ids and publishers below are made up for the test.
"""

import datetime as dt
import json

from issuepulse.operators.ingest import earliest_landings, check_pages, lenient_split, strict_batch
from issuepulse.operators.trends import parse_trend_responses
from issuepulse.sources.schemas import CATEGORIES, FEED_PAGES

UTC = dt.timezone.utc
SLOT = dt.datetime(2026, 3, 4, 14, 40, tzinfo=UTC)
END_MS = int(SLOT.timestamp() * 1000)
START_MS = END_MS - 600_000


def item(ms, **fields):
    base = {"articleId": "0000000001", "officeId": "007", "title": "국회 예산", "summary": "요약",
            "serviceTime": ms}
    base.update(fields)
    return {k: v for k, v in base.items() if v is not ...}


def body(items, code=100):
    return json.dumps({"airsResult": json.dumps({"result": {str(code): items}}), "status": "ok"})


def pages(spark, entries):
    rows = [(key, 100, SLOT, SLOT + dt.timedelta(minutes=10, seconds=i), b)
            for i, (key, b) in enumerate(entries)]
    return spark.createDataFrame(rows, FEED_PAGES)


def categories(spark):
    return spark.createDataFrame([(100, "정치"), (101, "경제")], CATEGORIES)


def reasons(spark, entries):
    checked = check_pages(pages(spark, entries))
    return {r.page_key: r.reason for r in checked.collect()}


def test_slot_edges(spark):
    items = [item(START_MS, articleId="a"), item(START_MS + 1, articleId="b"),
             item(END_MS, articleId="c"), item(END_MS + 1, articleId="d"),
             item(str(END_MS - 5), articleId="e")]
    batch = strict_batch(check_pages(pages(spark, [("p", body(items))])), categories(spark))
    assert sorted(r.id for r in batch.collect()) == ["b", "c", "e"]


def test_page_reasons_in_order(spark):
    entries = [
        ("ok", body([item(END_MS)])),
        ("empty", body([])),
        ("cut", body([item(END_MS)])[:40]),
        ("null_body", None),
        ("other_section", body([item(END_MS)], code=101)),
        ("text_time", body([item(END_MS), item("N/A")])),
        ("no_time", body([item(END_MS, serviceTime=...)])),
        ("no_title_in_slot", body([item(END_MS, title=...)])),
        ("no_title_outside", body([item(START_MS, title=...), item(END_MS)])),
        ("null_title", body([item(END_MS, title=None)])),
    ]
    assert reasons(spark, entries) == {
        "ok": None, "empty": None, "cut": "body_not_json", "null_body": "body_not_json",
        "other_section": "section_missing", "text_time": "bad_service_time",
        "no_time": "bad_service_time", "no_title_in_slot": "missing_field",
        "no_title_outside": None, "null_title": None,
    }


def test_only_whole_json_values_of_the_right_kind_count(spark):
    good = [item(END_MS)]
    inner = json.dumps({"result": {"100": good}})
    entries = [
        ("text_after_body", body(good) + "] x"),
        ("brace_after_body", body(good) + "} x"),
        ("text_after_inner", json.dumps({"airsResult": inner + "] x"})),
        ("brace_after_inner", json.dumps({"airsResult": inner + "} x"})),
        ("two_values", body(good) + "," + body(good)),
        ("blank", ""),
        ("inner_is_object", json.dumps({"airsResult": json.loads(inner)})),
        ("list_as_text", json.dumps({"airsResult": json.dumps({"result": {"100": json.dumps(good)}})})),
        ("item_as_text", body([json.dumps(good[0])])),
        ("item_is_list", body([good])),
        ("repeated_key", '{"status": 1, ' + body(good)[1:]),
        ("space_around", "\n " + body(good) + " \n"),
        ("minus_text", body([item("-5")])),
        ("minus_number", body([item(-5)])),
    ]
    not_json = dict.fromkeys(["text_after_body", "brace_after_body", "text_after_inner", "brace_after_inner",
                              "two_values", "blank", "inner_is_object"], "body_not_json")
    assert reasons(spark, entries) == not_json | {
        "list_as_text": "section_missing", "item_as_text": "bad_service_time", "item_is_list": "bad_service_time",
        "minus_text": "bad_service_time", "repeated_key": None, "space_around": None, "minus_number": None}


def test_trend_answers_are_whole_json_values(spark):
    good = '{"results": [{"title": "정치", "data": [{"ratio": 12.5}]}]}'
    bodies = {"good": good, "rest": good + "] x", "brace": good + "} x", "cut": good[:-2], "blank": "",
              "repeated_key": '{"results": 1, ' + good[1:], "title_is_no_text": good.replace('"정치"', "[1]")}
    rows = spark.createDataFrame([("정치", k, b) for k, b in bodies.items()], "category string, keyword string, body string")
    found = {r.keyword: (r.ratio, r.is_json) for r in parse_trend_responses(rows).collect()}
    assert found == {"good": (12.5, True), "repeated_key": (12.5, True), "title_is_no_text": (None, True),
                     **dict.fromkeys(["rest", "brace", "cut", "blank"], (None, False))}


def test_accepted_rows_and_nulls(spark):
    entries = [("p", body([item(END_MS, title=None, articleId="x", officeId="001")]))]
    row = strict_batch(check_pages(pages(spark, entries)), categories(spark)).first()
    assert row.title is None and row.category == "정치" and row.hits == 0
    assert row.url == "https://news.example.com/article/001/x"
    assert row.article_written_at == SLOT.replace(tzinfo=None)


def test_earliest_landing_wins(spark):
    first = body([item(END_MS, articleId="first")])
    later = body([item(END_MS, articleId="later")])
    landed = pages(spark, [("p", first), ("p", later)])
    batch = strict_batch(check_pages(earliest_landings(landed)), categories(spark))
    assert [r.id for r in batch.collect()] == ["first"]


def test_lenient_keeps_good_items(spark):
    items = [item(END_MS, articleId="good"), item("N/A", articleId="bad_time"),
             item(END_MS, articleId="no_summary", summary=...),
             item(START_MS, articleId="outside", summary=...)]
    kept, dropped = lenient_split(check_pages(pages(spark, [("p", body(items))])))
    assert [r.item["articleId"] for r in kept.collect()] == ["good"]
    assert sorted(r.reason for r in dropped.collect()) == ["bad_service_time", "missing_field"]
