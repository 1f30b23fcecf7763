"""Topics by a stored model and topics over days, on made-up models."""

import math

from issuepulse.operators.stored_topics import headline_topics, topic_threads
from issuepulse.streaming.headline_stream import headline_topics_stream
from tests.test_streams import SMALL, land, split_by_time

import pyarrow.parquet as pq


def digamma(x):
    return math.log(x) - 1 / (2 * x) - 1 / (12 * x**2) + 1 / (120 * x**4) - 1 / (252 * x**6) if x > 40 else digamma(x + 1) - 1 / x


def shares(tokens, model):
    """One document's topic shares, step by step."""
    topics = sorted(model)
    strength = {k: {w: math.exp(digamma(v) - digamma(sum(model[k].values()))) for w, v in model[k].items()} for k in topics}
    g = dict.fromkeys(topics, 1.0)
    while True:
        new = dict.fromkeys(topics, 0.1)
        for w in tokens:
            r = {k: math.exp(digamma(g[k])) * strength[k].get(w, 0.0) for k in topics}
            for k in topics:
                new[k] += r[k] / sum(r.values())
        if max(abs(new[k] - g[k]) for k in topics) <= 1e-8:
            return [new[k] / sum(new.values()) for k in topics]
        g = new


def test_headlines_get_the_shares_of_the_stored_model(spark):
    model = {0: {"국회": 5.0, "예산": 3.0, "금리": 0.2}, 2: {"금리": 9.0, "은행": 4.0}, 3: {"예산": 1.5, "은행": 0.5}}
    weights = spark.createDataFrame([("정치", k, w, v) for k in model for w, v in model[k].items()],
                                    "category string, topic int, term string, weight double")
    titles = ["국회 예산 국회", "[속보] 금리 은행 금리", "예산", "처음 보는 제목", ""]
    rows = spark.createDataFrame([("정치", t) for t in titles] + [("날씨", "국회")], "category string, title string")
    found = {}
    for r in headline_topics(rows, None, weights.union(weights)).orderBy("topic").collect():
        found.setdefault(r.title, []).append((r.topic, r.share))
    known = set().union(*model.values())
    assert found.keys() == set(titles)
    for title, got in found.items():
        expected = shares([w for w in title.split() if w in known], model)
        assert [k for k, _ in got] == [0, 2, 3]
        assert all(abs(a - b) < 1e-7 for (_, a), b in zip(got, expected))


def test_headline_stream_files_each_headline_once_across_a_restart(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    early, late = split_by_time("news", "article_written_at")
    land(str(landing), "news", early, 1)
    for name in ("stopwords", "topic_weights"):
        pq.write_table(pq.read_table(f"{SMALL}/{name}.parquet"), landing / f"{name}.parquet")
    headline_topics_stream(spark, str(landing), out)
    land(str(landing), "news", late, 2)
    rows = headline_topics_stream(spark, str(landing), out).toPandas()
    assert not rows.duplicated(["category", "title", "topic"]).any()
    assert ((rows.groupby(["category", "title"])["share"].sum() - 1).abs() < 1e-9).all()
    news = pq.read_table(f"{SMALL}/news.parquet").to_pandas()
    known = news[news["title"].notna() & news["category"].isin(rows["category"].unique())]
    assert len(rows.drop_duplicates(["category", "title"])) == len(known.drop_duplicates(["category", "title"]))


def test_a_lasting_topic_keeps_its_number(spark):
    """One topic lasts five days under changing positions, with a day's gap; another appears on day four."""
    rows = []
    for day in (1, 2, 3, 5, 6):
        lasting = {"선거": 9.0, "후보": 6.0 - day / 2, f"소식{day}": 2.0}
        other = {"지진": 8.0, "구조": 5.0} if day >= 5 else {f"가{day}": 5.0, f"나{day}": 4.0}
        for topic, terms in zip((0, 1) if day % 2 else (1, 0), (lasting, other)):
            rows += [(f"2026-03-{day:02} 00:00:00", "정치", topic, w, v) for w, v in terms.items()]
    terms = spark.createDataFrame(rows, "as_of string, category string, topic int, term string, weight double")
    found = topic_threads(terms.withColumn("as_of", terms.as_of.cast("timestamp"))).collect()
    lasting = sorted((r.as_of.day, r.thread, r.days) for r in found if "선거" in r.terms)
    assert [d for d, _, _ in lasting] == [1, 2, 3, 5, 6] and len({t for _, t, _ in lasting}) == 1
    assert [n for _, _, n in lasting] == [1, 2, 3, 4, 5]
    quake = {(r.thread, r.first_as_of.day) for r in found if "지진" in r.terms}
    assert len(quake) == 1 and next(iter(quake))[1] == 5
    assert len({r.thread for r in found}) == 5
