"""Every corpus job on empty tables, and on made-up odd rows with columns of clashing names."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from issuepulse.llm import (common, decontamination, languages, mixing, near_duplicates, pages, quality,
                            repeated_passages, resampling, secrets, toxicity, vectors, whitening)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
TABLES = {
    "documents": DOCUMENTS, "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string", "embeddings": "vec_id long, embedding array<float>, label int",
}
ROWS = {
    "documents": [(1, None, None, None, None), (2, "", "en", "a", 0), (3, "½ ①", "en", "a", 3),
                  (4, "the same words here again and again", "en", None, 35),
                  (5, "the same words here again and again", None, "b", 35), (6, "\x00 x" * 30_000, "de", "b", 90_000)],
    "labels": [(1, None, None), (99, 1, 1)],
    "benchmark": [(1, None), (None, "the same words"), (3, "")],
    "pages": [(1, None, None), (2, "", ""), (3, "u", "<p>"), (4, "u", "no markup")],
    "embeddings": [(1, None, 1), (2, [], None), (3, [0.0, 0.0], 1), (4, [None, 1.0], 1), (5, [float("nan"), 1.0], 1),
                   (6, [1.0, 2.0], None)],
}
CLASHING = ["quality", "toxic", "leak_key", "row_key", "row_no", "near_copy_key", "unit", "score", "bucket", "h"]
JOBS = {
    "documents": [mixing.document_mix, near_duplicates.document_copies, secrets.document_secrets,
                  languages.document_languages, quality.document_quality, toxicity.document_toxicity,
                  repeated_passages.document_repeats, resampling.document_resample],
    "pages": [pages.page_texts],
    "embeddings": [vectors.embedding_links],
}


def write(spark, folder, rows, extra=()):
    for name, schema in TABLES.items():
        table = spark.createDataFrame(rows.get(name, []), schema)
        added = {c: F.lit("extra") for c in extra if c not in table.columns and name != "labels"}
        table.withColumns(added).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("empty") / "t", {})


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("odd") / "t", ROWS, CLASHING)


@pytest.mark.parametrize("table, job", [(t, j) for t, jobs in JOBS.items() for j in jobs], ids=lambda x: getattr(x, "__name__", x))
def test_job_handles_empty_and_odd_tables(spark, empty, odd, table, job):
    assert job(spark, empty).count() == 0
    assert len(job(spark, odd).collect()) == len(ROWS[table])


def test_jobs_without_a_row_for_each_input(spark, empty, odd):
    assert decontamination.document_leaks(spark, empty).count() == 0
    assert {(r.doc_id, r.item_id) for r in decontamination.document_leaks(spark, odd).collect()} == {(4, None), (5, None)}
    assert whitening.embedding_components(spark, empty).count() == 0
    assert {r.vec_id for r in whitening.embedding_components(spark, odd).collect()} == {3, 6}


def test_texts_without_letters_have_no_language(spark, odd):
    found = {r.doc_id: r.lang_pred for r in languages.document_languages(spark, odd).collect()}
    assert found[1] == found[2] == found[3] == "und" and found[6] != "und"


def test_pipeline_handles_empty_and_odd_tables(spark, empty, odd):
    assert corpus_pipeline.run(spark, empty).count() == 0
    assert corpus_pipeline.run(spark, odd).count() > 0


def test_filters_keep_columns_of_any_name(spark):
    rows = spark.createDataFrame([(1, "a b c d e f", "x"), (2, "a b c d e f", "y"), (3, None, "z")],
                                 "doc_id long, text string, row_key string").withColumn("ROW_NO", F.lit(7)).withColumn("leak_key", F.lit(8))
    kept = near_duplicates.drop_copies(rows)
    assert sorted(tuple(r) for r in kept.collect()) == [(1, "a b c d e f", "x", 7, 8), (3, None, "z", 7, 8)]
    items = spark.createDataFrame([(1, "b c d")], "item_id long, text string")
    assert [tuple(r) for r in decontamination.drop_leaking(rows, items).collect()] == [(3, None, "z", 7, 8)]


def test_shares_and_draws_hold_for_very_many_rows():
    limit = common.hash_limit(2500, 10**11)
    assert abs((limit + 2**63) / 2**64 * 10**11 - 2500) < 1
    assert common.hash_limit(5, 5) is None and common.hash_limit(10**17, 10**17 + 1) < 2**63

    counts = np.array([7 * 10**9, 2 * 10**9, 10**9, 0])
    draws = np.array([mixing.draw_part(counts, 4 * 10**9, np.random.default_rng(i)) for i in range(400)])
    assert (draws.sum(axis=1) == 4 * 10**9).all() and (draws >= 0).all() and (draws <= counts).all()
    share = counts / counts.sum()
    expected = np.sqrt(4e9 * share * (1 - share) * 0.6)
    np.testing.assert_allclose(draws.std(axis=0)[:3], expected[:3], rtol=0.15)
    np.testing.assert_allclose(draws.mean(axis=0), 4e9 * share, atol=expected.max() / 4)
