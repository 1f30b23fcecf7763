"""Boards called from SQL equal the same boards built as DataFrames."""

from issuepulse.functions.text import strip_tags
from issuepulse.operators.analyser import analyser_tokenizer, particle_nouns
from issuepulse.plans.boards import board
from issuepulse.plans.sql_boards import boards_in_sql, register_boards
from issuepulse.sources.tables import read_table
from tests.conftest import tables_dir
from tests.test_boards import EDGE_ROWS, news_rows


def test_board_functions_equal_boards(spark):
    news = news_rows(spark, EDGE_ROWS)
    news.createOrReplaceTempView("edge_news")
    register_boards(spark, "edge_news")
    at = "TIMESTAMP '2024-01-31 00:00:00'"
    words = board(news, "2024-01-31T00:00:00").collect()
    nouns = board(news, "2024-01-31T00:00:00", tokenizer=analyser_tokenizer(particle_nouns)).collect()
    assert sorted(spark.sql(f"SELECT * FROM word_board({at})").collect()) == sorted(words)
    assert sorted(spark.sql(f"SELECT * FROM noun_board({at})").collect()) == sorted(nouns)
    top = spark.sql(f"SELECT * FROM word_board({at}, '정치', 2)").collect()
    assert sorted(top) == sorted(r for r in words if r.category == "정치" and r.rank <= 2)


def test_own_analyser_and_pushed_time_bounds(spark):
    read_table(spark, tables_dir("sf0.001"), "news").createOrReplaceTempView("stored_news")
    register_boards(spark, "stored_news", analyser=lambda title: title.split()[:1])
    call = "(TIMESTAMP '2026-03-20 00:00:00', top => 3)"
    firsts = spark.table("stored_news").select(strip_tags("title").alias("t")).collect()
    allowed = {r.t.split()[0] for r in firsts if r.t and r.t.split()}
    found = spark.sql(f"SELECT * FROM noun_board{call}").collect()
    assert found and {r.keyword for r in found} <= allowed
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = spark.sql(f"SELECT * FROM word_board{call}")._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(article_written_at" in plan and "LessThan(article_written_at" in plan


def test_boards_in_sql_lists_where_words_and_nouns_differ(spark):
    path = tables_dir("sf0.001")
    news = read_table(spark, path, "news")
    words = {(r.category, r.keyword): r.rank for r in board(news).collect()}
    nouns = {(r.category, r.keyword): r.rank for r in board(news, tokenizer=analyser_tokenizer(particle_nouns)).collect()}
    expected = {(*k, words.get(k), nouns.get(k)) for k in words | nouns if words.get(k) != nouns.get(k)}
    assert {tuple(r) for r in boards_in_sql(spark, path).collect()} == expected
