"""Passage removal, whitening and resampling against plain versions of the same rules.

All texts, ids and vectors are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from issuepulse.llm import repeated_passages, resampling, whitening

ODD_TEXTS = [None, "", " \t\n", "one", "é ü words", "x" * 50_000]


def passages(seed: int = 5) -> list[tuple[int, str | None]]:
    """Documents that share passages of 5 to 40 words, with odd texts among them."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["ß", "日本", "a,b"]
    shared = [" ".join(draw.choices(words, k=draw.randint(5, 40))) for _ in range(12)]
    rows = [(i * 3 % 101, "  ".join(draw.choice([*shared, " ".join(draw.choices(words, k=9))]) for _ in range(6)))
            for i in range(101)]
    return rows + [(200 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(300, "again and again " * 40)]


def without_repeats(rows):
    """Brute force: every window's first document, then every word under a later window."""
    words = {i: (t or "").encode().split() for i, t in rows}
    first = {}
    for i in sorted(words):
        for p in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][p:p + 13]), i)
    out = {}
    for i, w in words.items():
        gone = [False] * len(w)
        for p in range(len(w) - 12):
            if first[tuple(w[p:p + 13])] < i:
                gone[p:p + 13] = [True] * 13
        out[i] = (len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g).decode())
    return out


@pytest.mark.parametrize("unit_chars, shard, bucket", [(4_000_000, 400_000, 2_000_000), (300, 50, 500)])
def test_repeated_passages_equal_brute_force(spark, unit_chars, shard, bucket):
    """Also with tiny units, automata and buckets, so that passages cross all of them."""
    rows = passages()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("unit", F.lit("extra"))
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeated_passages.remove_repeats(
        docs, unit_chars=unit_chars, shard_words=shard, bucket_windows=bucket).collect()}
    assert got == without_repeats(rows)
    assert sum(n for _, n, _ in got.values()) > 1000


def test_repeated_rows_are_not_earlier_and_missing_ids_are_last(spark):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(4, text), (4, text), (None, text), (None, text), (9, text)], "doc_id long, text string")
    got = sorted(((r.doc_id is None, r.doc_id or 0, r.n_removed) for r in repeated_passages.remove_repeats(docs).collect()))
    assert got == [(False, 4, 0), (False, 4, 0), (False, 9, 20), (True, 0, 20), (True, 0, 20)]


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert repeated_passages.remove_repeats(docs).count() == 0
    assert resampling.resample(docs, docs).count() == 0
    assert whitening.whiten(vectors).count() == 0


def vectors(seed: int = 3, n: int = 300, size: int = 6) -> np.ndarray:
    draw = np.random.default_rng(seed)
    return (draw.standard_normal((n, size)) @ draw.standard_normal((size, size)) + 2).astype(np.float32)


def test_whitened_vectors_have_unit_covariance(spark):
    rows = vectors()
    odd = [None, [], [None] * 6, [math.nan] + [0.0] * 5, [math.inf] + [0.0] * 5, [1.0, 2.0]]
    table = [(i, r.tolist()) for i, r in enumerate(rows)] + [(1000 + i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame(table, "vec_id long, embedding array<float>").withColumn("component", F.lit("extra"))
    got = whitening.whiten(df, components=4).toPandas().sort_values(["vec_id", "component"])
    assert len(got) == 4 * len(rows) and set(got["n"]) == {len(rows)}

    steps = np.floor(rows.astype(float) * 64) + 1_000_000
    centred = steps - steps.mean(axis=0)
    covariance = centred.T @ centred / len(rows)
    values, directions = np.linalg.eigh(covariance)
    expected = centred @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    whitened = got["whitened"].to_numpy().reshape(-1, 4)
    np.testing.assert_allclose(np.abs(whitened), np.abs(expected), atol=1e-9)
    np.testing.assert_allclose(whitened.T @ whitened / len(rows), np.eye(4), atol=1e-9)
    np.testing.assert_allclose(got["explained"].to_numpy()[:4], values[::-1][:4] / np.trace(covariance), rtol=1e-12)
    assert got["identity_error"].max() < 1e-9
    whole = [[int(x) for x in row] for row in steps]
    sums = [sum(column) for column in zip(*whole)]
    assert got["deviation"].tolist()[::4] == [sum((len(rows) * x - s) ** 2 for x, s in zip(row, sums)) for row in whole]


def test_equal_vectors_have_no_components(spark):
    df = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, embedding array<float>")
    assert whitening.whiten(df).count() == 0


@pytest.mark.parametrize("size, wanted", [(1, 4), (5, 32), (40, 32), (70, 32)])
def test_contour_integration_finds_every_eigenvector(size, wanted):
    draw = np.random.default_rng(size)
    basis = np.linalg.qr(draw.standard_normal((size, size)))[0]
    for values in (np.linspace(1, 90, size), np.append(400.0, np.linspace(48, 68, size - 1)), np.repeat([7.0, 2.0], [size // 2, size - size // 2]), np.arange(size) // 2 * 1.0):
        matrix = (basis * values) @ basis.T
        matrix = (matrix + matrix.T) / 2
        expected = np.sort(values[values > 0])[::-1][:wanted]
        found, directions = whitening.main_components(matrix, wanted)
        assert len(found) == len(expected)
        if len(expected):
            np.testing.assert_allclose(found, expected, rtol=1e-11)
            np.testing.assert_allclose(matrix @ directions, directions * found, atol=1e-10 * found[0])
            np.testing.assert_allclose(directions.T @ directions, np.eye(len(found)), atol=1e-12)


def draw_by_sorting(docs, target):
    """Brute force of the draw: regular expressions, joined runs and one sort."""
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000
                            for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    def counts(texts):
        table = [0] * 10_000
        for text in texts:
            for b in features(text)[1]:
                table[b] += 1
        return table

    s, t = counts(x for _, x in docs), counts(target)
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10_000) / ((a + 1) * (sum(t) + 10_000)))) for a, b in zip(s, t)]
    rows, long_ = {}, []
    for i, text in docs:
        n, found = features(text)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = [len(found), weight, score, None]
        if n >= 20:
            long_.append((-score, i))
    for rank, (_, i) in enumerate(sorted(long_)[:len(long_) * 5 // 100], 1):
        rows[i][3] = rank
    return rows


@pytest.mark.parametrize("few", [10_000, 2])
def test_resampling_equals_a_full_sort(spark, monkeypatch, few):
    monkeypatch.setattr(resampling, "FEW_SCORES", few)
    draw = random.Random(2)
    words = ["Alpha", "beta", "GAMMA", "delta9", "él", "東京", "x-y", "omega"]
    docs = [(i, " ".join(draw.choices(words, k=draw.randint(0, 60)))) for i in range(400)]
    docs += [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    target = [" ".join(draw.choices(words[:4], k=30)) for _ in range(10)] + [None]
    got = resampling.resample(
        spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("extra")).repartition(7),
        spark.createDataFrame([(t,) for t in target], "text string"))
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in got.collect()} == draw_by_sorting(docs, target)


def test_cutoff_finds_any_place_among_ties(spark):
    rows = spark.range(0, 500, 1, 9).select((F.xxhash64("id") % 5).alias("score"), (F.col("id") % 3).alias("tie"),
                                            F.col("id").alias("row"))
    ordered = sorted((-r.score, r.tie, r.row) for r in rows.collect())
    for wanted in (1, 2, 250, 499, 500):
        score, tie, row = resampling.cutoff(rows, wanted)
        assert (-score, tie, row) == ordered[wanted - 1]
