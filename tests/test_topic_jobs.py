"""Topic keyword jobs over small made-up news tables."""

import datetime as dt

import pytest

from issuepulse.plans.boards import frequent_words_custom_analyser
from issuepulse.plans.topics import topic_keywords, topic_keywords_daily, topic_keywords_nouns
from issuepulse.sources.schemas import NEWS

UTC = dt.timezone.utc
DAY_WORDS = {10: ["국회에서", "선거를", "예산이"], 11: ["태풍이", "지진으로", "폭우에"]}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Two days of invented headlines with words of their own; a later row closes the second."""
    folder = tmp_path_factory.mktemp("tables")
    rows = [(f"{category}{day}{i}", " ".join(words[i % 3:] + words[:i % 2]), dt.datetime(2026, 3, day, i % 24, tzinfo=UTC), category)
            for day, words in DAY_WORDS.items() for category in ("정치", "사회") for i in range(60)]
    rows.append(("later", "내일", dt.datetime(2026, 3, 12, 1, tzinfo=UTC), "정치"))
    news = [(key, title, None, t, t, category, 0, 0, key) for key, title, t, category in rows]
    spark.createDataFrame(news, NEWS).repartition(3).write.parquet(str(folder / "news.parquet"))
    spark.createDataFrame([("예산",)], "word string").write.parquet(str(folder / "stopwords.parquet"))
    spark.createDataFrame([("국회",), ("지진",)], "noun string").write.parquet(str(folder / "noun_lexicon.parquet"))
    return str(folder)


def keywords_by(rows, *keys):
    found = {}
    for row in rows:
        found.setdefault(tuple(row[k] for k in keys), set()).add(row.keyword)
    return found


def test_each_day_has_its_own_topics(spark, tables):
    daily = topic_keywords_daily(spark, tables, "2026-03-11T00:00:00", "2026-03-12T00:00:00").collect()
    assert keywords_by(daily, "as_of", "category") == {
        (dt.datetime(2026, 3, day + 1), category): set(words)
        for day, words in DAY_WORDS.items() for category in ("정치", "사회")}


def test_nouns_of_one_category(spark, tables):
    nouns = topic_keywords_nouns(spark, tables, "2026-03-11T00:00:00", category="정치").collect()
    assert keywords_by(nouns, "category") == {("정치",): {"국회", "선거"}}  # 예산 is a stopword
    plain = topic_keywords(spark, tables, "2026-03-11T00:00:00", category="정치").collect()
    assert keywords_by(plain, "category") == {("정치",): set(DAY_WORDS[10])}


def test_custom_analyser(spark, tables):
    def first_two_letters(text):
        return [word[:2] for word in text.split()]

    nouns = topic_keywords_nouns(spark, tables, "2026-03-12T00:00:00", analyser=first_two_letters).collect()
    assert keywords_by(nouns, "category") == {(c,): {"태풍", "지진", "폭우"} for c in ("정치", "사회")}
    board = frequent_words_custom_analyser(spark, tables, "2026-03-12T00:00:00", analyser=first_two_letters)
    assert keywords_by(board.collect(), "category") == {(c,): {"태풍", "지진", "폭우"} for c in ("정치", "사회")}
