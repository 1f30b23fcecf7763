"""Topic keywords: TF-IDF and a topic model over the trailing day's headlines.

Headlines are cleansed into topic tokens (tags, URL-like text, one-letter
words and stopwords removed, lower-cased), weighted as documents, vectorised
with smoothed TF-IDF over each category's 500 most frequent terms, and fitted
with ten LDA topics per category. A category's keywords are the terms that
are among the five heaviest of some topic, scored by their summed rounded
weights. The TF-IDF tables and the post-fit scoring are exact; the fit starts at
random, so its output varies with the seed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuepulse.functions.timefns import DEFAULT_AS_OF
from issuepulse.operators.tfidf import VOCAB_SIZE, TermRule, TfidfModel, tfidf
from issuepulse.operators.tokens import analysed_terms, explode_topic_tokens, lexicon_terms, stopword_set
from issuepulse.operators.stored_topics import topic_threads
from issuepulse.operators.topics import TopicFit, topic_keyword_scores, topic_top_terms
from issuepulse.operators.windows import daily_weighted, weighted_documents
from issuepulse.session import saved
from issuepulse.sources.tables import read_table


# A task works out the terms of about this many documents, so its memory doesn't grow with the table.
DOCUMENTS_PER_TASK = 50_000


def tfidf_model(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str = DEFAULT_AS_OF,
                vocab_size: int = VOCAB_SIZE, category: str | None = None,
                explode_terms: TermRule = explode_topic_tokens) -> TfidfModel:
    """The TF-IDF tables of the boosted trailing day, per category (or for one ``category``)."""
    docs = weighted_documents(read_table(spark, tables_dir, "news"), as_of, category=category)
    stop = stopword_set(read_table(spark, tables_dir, "stopwords"))
    return TfidfModel(docs, stop, vocab_size, explode_terms=explode_terms)


def daily_tfidf_model(spark: SparkSession, tables_dir: str,
                      first: dt.datetime | str = "2026-03-02T00:00:00",
                      last: dt.datetime | str = "2026-03-31T00:00:00") -> TfidfModel:
    """The TF-IDF tables of the boosted day ending at each midnight, per ``as_of`` and category.

    The documents are stored once and dealt over tasks of bounded size, as each becomes many terms.
    """
    docs = saved(daily_weighted(read_table(spark, tables_dir, "news"), first, last)
                 .groupBy("as_of", "category", "title").agg(F.sum("weight").cast("long").alias("weight")), "daily_documents")
    docs = docs.repartition(docs.count() // DOCUMENTS_PER_TASK + 1, "as_of", "category", "title")
    stop = stopword_set(read_table(spark, tables_dir, "stopwords"))
    return TfidfModel(docs, stop, keys=["as_of", "category"])


def term_frequencies(spark: SparkSession, tables_dir: str,
                     as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """``(category, title, term, tf, doc_weight)`` for every document of the day."""
    return tfidf_model(spark, tables_dir, as_of).tf


def topic_vocabulary(spark: SparkSession, tables_dir: str,
                     as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """``(category, term, corpus_count, term_index)``: each category's 500 terms."""
    vocab = tfidf_model(spark, tables_dir, as_of).vocabulary
    return vocab.select("category", "term", "corpus_count", "term_index")


def term_idf(spark: SparkSession, tables_dir: str,
             as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """``(category, term, n_docs, df, idf)`` for each vocabulary term."""
    return tfidf_model(spark, tables_dir, as_of).idf.select("category", "term", "n_docs", "df", "idf")


def tfidf_vectors(spark: SparkSession, tables_dir: str,
                  as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """``(category, title, term, tfidf)``: unit-length TF-IDF of every document."""
    return tfidf_model(spark, tables_dir, as_of).vectors.select("category", "title", "term", "tfidf")


def tfidf_top_terms(spark: SparkSession, tables_dir: str,
                    as_of: dt.datetime | str = DEFAULT_AS_OF, top: int = 20) -> DataFrame:
    """``(category, rank, term, score)``: terms by recency-weighted total TF-IDF."""
    return tfidf_model(spark, tables_dir, as_of).top_terms(top)


def topic_top_terms_of_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(category, topic, rank, term, weight, rounded)`` from a stored topic-term table."""
    return topic_top_terms(read_table(spark, tables_dir, "topic_weights"))


def topic_keyword_scores_of_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(category, rank, keyword, counts, score)`` from a stored topic-term table."""
    return topic_keyword_scores(read_table(spark, tables_dir, "topic_weights"))


def fit_topics(spark: SparkSession, model: TfidfModel, seed: int = 7) -> TopicFit:
    """A topic model for each group of ``model``.

    The vocabulary is stored first: it needs all headlines, and so do the vectors made with it.
    """
    terms = saved(model.idf, "topic_vocabulary")
    return TopicFit(tfidf(model.tf, terms, model.keys), terms, model.keys, seed=seed)


def fit_day(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str = DEFAULT_AS_OF,
            seed: int = 7, category: str | None = None) -> tuple[TfidfModel, TopicFit]:
    """TF-IDF and one fitted topic model per category for the trailing day."""
    model = tfidf_model(spark, tables_dir, as_of, category=category)
    return model, fit_topics(spark, model, seed)


def lda_topic_fit(spark: SparkSession, tables_dir: str,
                  as_of: dt.datetime | str = DEFAULT_AS_OF, seed: int = 7) -> DataFrame:
    """``(category, topic, term, weight)``: unnormalised topic-term weights per category."""
    return fit_day(spark, tables_dir, as_of, seed)[1].topic_terms()


def document_topic_mixture(spark: SparkSession, tables_dir: str,
                           as_of: dt.datetime | str = DEFAULT_AS_OF,
                           seed: int = 7) -> DataFrame:
    """``(category, title, mixture, top_topic)``: each document's topic mixture."""
    model, fit = fit_day(spark, tables_dir, as_of, seed)
    return fit.mixtures(model.docs)


def topic_keywords(spark: SparkSession, tables_dir: str,
                   as_of: dt.datetime | str = DEFAULT_AS_OF, seed: int = 7,
                   category: str | None = None) -> DataFrame:
    """``(category, rank, keyword, counts, score)``: twenty topic keywords per category.

    ``category`` asks for one category: only its headlines are read and fitted.
    """
    return topic_keyword_scores(fit_day(spark, tables_dir, as_of, seed, category)[1].topic_terms())


def topic_keywords_nouns(spark: SparkSession, tables_dir: str,
                         as_of: dt.datetime | str = DEFAULT_AS_OF, category: str | None = None,
                         analyser: Callable[[str], list[str]] | None = None, seed: int = 7) -> DataFrame:
    """Topic keywords over nouns, so that a noun counts as one term whatever particle follows it.

    Nouns come from the lexicon (longest known prefix, else the word without its particle),
    or from ``analyser``, a Python callable from cleansed text to nouns. One-letter nouns and
    stopwords are dropped. ``category`` asks for one category only.
    """
    explode_terms = analysed_terms(analyser) if analyser else lexicon_terms(read_table(spark, tables_dir, "noun_lexicon"))
    model = tfidf_model(spark, tables_dir, as_of, category=category, explode_terms=explode_terms)
    return topic_keyword_scores(fit_topics(spark, model, seed).topic_terms())


def topic_keyword_spans(spark: SparkSession, tables_dir: str,
                        first: dt.datetime | str = "2026-03-02T00:00:00",
                        last: dt.datetime | str = "2026-03-31T00:00:00", seed: int = 7) -> DataFrame:
    """``(category, keyword, first_as_of, last_as_of, days, best_rank, peak_score)``.

    One row for each unbroken run of days on which a word is a topic keyword of its category.
    """
    daily = topic_keywords_daily(spark, tables_dir, first, last, seed)
    # Within a run the day and the position grow together, so their difference is constant.
    position = F.row_number().over(Window.partitionBy("category", "keyword").orderBy("as_of"))
    return (daily.withColumn("_run", F.unix_date(F.to_date("as_of")) - position).groupBy("category", "keyword", "_run")
            .agg(F.min("as_of").alias("first_as_of"), F.max("as_of").alias("last_as_of"), F.count(F.lit(1)).alias("days"),
                 F.min("rank").alias("best_rank"), F.max("score").alias("peak_score")).drop("_run"))


def topic_threads_daily(spark: SparkSession, tables_dir: str,
                        first: dt.datetime | str = "2026-03-02T00:00:00",
                        last: dt.datetime | str = "2026-03-31T00:00:00", seed: int = 7) -> DataFrame:
    """``(as_of, category, thread, topic, likeness, first_as_of, days, terms)`` at each midnight.

    A topic that lasts keeps its number, ``thread``, from day to day; see ``topic_threads``.
    """
    model = daily_tfidf_model(spark, tables_dir, first, last)
    return topic_threads(fit_topics(spark, model, seed).topic_terms())


def topic_keywords_daily(spark: SparkSession, tables_dir: str,
                         first: dt.datetime | str = "2026-03-02T00:00:00",
                         last: dt.datetime | str = "2026-03-31T00:00:00",
                         seed: int = 7) -> DataFrame:
    """``(as_of, category, rank, keyword, counts, score)`` at each midnight.

    The trailing days ending at consecutive midnights do not overlap, so each
    row belongs to one day; one model is fitted per day and category.
    """
    keys = ["as_of", "category"]
    model = daily_tfidf_model(spark, tables_dir, first, last)
    return topic_keyword_scores(fit_topics(spark, model, seed).topic_terms(), keys=keys)
