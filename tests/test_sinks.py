"""Round trips through the writers: export, append and upsert."""

import datetime as dt
import os

from issuepulse.operators.keywords import nest_keywords
from issuepulse.plans.boards import frequent_words, keyword_results_export
from issuepulse.plans.ingest import feed_page_rejects, feed_reject_replay
from issuepulse.sources.tables import read_news
from tests.conftest import tables_dir

SF = tables_dir("sf0.01")
UTC = dt.timezone.utc


def test_export_round_trip(spark, tmp_path):
    out = str(tmp_path / "export")
    mart = keyword_results_export(spark, SF, out_dir=out)
    expected = nest_keywords(frequent_words(spark, SF))
    as_json = spark.read.schema(expected.schema).json(os.path.join(out, "json"))
    assert sorted(mart.collect()) == sorted(expected.collect()) == sorted(as_json.collect())


def article(key, scraped_hour, title):
    # A made-up stored article; only the fields the merge looks at vary.
    t = dt.datetime(2026, 3, 4, 9, tzinfo=UTC)
    return (key, title, None, t, t.replace(hour=scraped_hour), "정치", 0, 0, f"https://news.example.com/article/001/{key}")


def on_day(day, *args):
    row = list(article(*args))
    row[3] = row[3].replace(day=day)
    return tuple(row)


def files_by_date(table):
    return {date: sorted(os.listdir(os.path.join(table, date)))
            for date in os.listdir(table) if date.startswith("written_date=")}


def test_second_replay_appends_nothing(spark, tmp_path):
    places = {name: str(tmp_path / name) for name in ("news_table", "replayed")}
    first = feed_reject_replay(spark, SF, quarantine=str(tmp_path / "first"), **places)
    assert first.count() > 0 and read_news(spark, places["news_table"]).count() == first.count()
    assert feed_reject_replay(spark, SF, quarantine=str(tmp_path / "second"), **places).count() == 0
    assert read_news(spark, places["news_table"]).count() == first.count()
    waiting = {r.page_key for r in spark.read.parquet(str(tmp_path / "first")).where("reason is not null").collect()}
    done = {r.page_key for r in spark.read.parquet(places["replayed"]).collect()}
    assert not waiting & done
    assert waiting | done == {r.page_key for r in feed_page_rejects(spark, SF).collect()}
