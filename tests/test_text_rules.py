"""Headline text rules on hand-built Korean and Latin inputs."""

import unicodedata

import pytest

from issuepulse.functions.text import cleanse, normalise_query, strip_tags, title_words, topic_words
from issuepulse.operators.analyser import particle_nouns
from issuepulse.operators.tokens import explode_runs, lexicon_nouns, ordered_list

STRIP_AND_CLEANSE = [
    ("국회[속보]예산", "국회예산", "국회 속보 예산"),
    ("[a[b]c]", "c]", " a b c "),
    ("[열림", "[열림", " 열림"),
    ("[a\nb]", "[a\nb]", " a b "),
    ("[a\rb]", "", " a b "),
    ("문의 a@example.com 끝", "문의 a@example.com 끝", "문의 끝"),
    ("https://example.com/a?b=1&c=2 예산", "https://example.com/a?b=1&c=2 예산", " 예산"),
    ("end.Next one", "end.Next one", " one"),
    ("美 AI·반도체 3.5% ㅋㅋ", "美 AI·반도체 3.5% ㅋㅋ", " AI 반도체 "),
    ("café", "café", "caf "),
]


def one_column(spark, values, name="t"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_strip_tags_and_cleanse(spark):
    df = one_column(spark, [row[0] for row in STRIP_AND_CLEANSE])
    got = {r.t: (r.s, r.c) for r in df.select("t", strip_tags("t").alias("s"),
                                             cleanse("t").alias("c")).collect()}
    for text, stripped, cleansed in STRIP_AND_CLEANSE:
        assert got[text] == (stripped, cleansed), text


def test_words_keep_case_and_skip_decomposed_hangul(spark):
    nfd = "각"  # decomposed '각': jamo, not a syllable
    df = one_column(spark, ["[단독] Seoul 서울에서 AI가", nfd + " 뉴스", None, ""])
    got = [r.w for r in df.select(title_words("t").alias("w")).collect()]
    assert got == [["Seoul", "서울에서", "AI가"], ["뉴스"], None, []]


def test_topic_words_drop_urls_and_short_runs(spark):
    df = one_column(spark, ["[포토] 정부 a 발표 www.example.com 가"])
    assert df.select(topic_words("t").alias("w")).first().w == ["정부", "발표"]


def test_normalise_query(spark):
    df = one_column(spark, ["  Seoul   Tower ", "포털", "   ", None])
    got = [r.q for r in df.select(normalise_query("t").alias("q")).collect()]
    assert got == ["seoul tower", "포털", "", None]


def test_lexicon_nouns_prefer_lexicon_over_particles(spark):
    lexicon = one_column(spark, ["고양이", "거래", "국회"], "noun")
    titles = one_column(spark, ["고양이가 국회에서 거래를 학교로 의 Seoul", "[사진]"], "title")
    runs = explode_runs(titles, keys=("title",))
    nouns = lexicon_nouns(runs, ("title", "pos"), lexicon)
    lists = {r.title: r.nouns for r in ordered_list(nouns, ("title",), "noun", name="nouns").collect()}
    # '고양이가' -> lexicon prefix '고양이' (not '고양' by stripping '이가' rules);
    # '학교로' -> particle '로' removed; '의' alone stays; Latin words stay.
    assert lists["고양이가 국회에서 거래를 학교로 의 Seoul"] == ["고양이", "국회", "거래", "학교", "의", "Seoul"]
    assert "[사진]" not in lists


@pytest.mark.parametrize("text,expected", [
    ("학교에서 친구와 공부를", ["학교", "친구", "공부"]),
    ("의 도 이", ["의", "도", "이"]),
    ("서울로 Busan으로", ["서울", "Busan"]),
])
def test_python_particle_analyser(text, expected):
    assert particle_nouns(text) == expected


def test_python_analyser_matches_column_rule_without_lexicon(spark):
    titles = ["학교에서 친구와 공부를", "고양이가 거래를", "서울 부산으로 의", "AI가 Seoul"]
    df = one_column(spark, titles, "title")
    empty = spark.createDataFrame([], "noun string")
    runs = explode_runs(df, keys=("title",))
    nouns = lexicon_nouns(runs, ("title", "pos"), empty)
    lists = {r.title: r.nouns for r in ordered_list(nouns, ("title",), "noun", name="nouns").collect()}
    for title in titles:
        assert lists[title] == particle_nouns(title)
