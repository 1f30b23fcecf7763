"""Topics of headlines by a stored topic model, and topics followed over days."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from issuepulse.operators.tokens import explode_topic_tokens
from issuepulse.operators.topics import PRIOR, document_chunks, document_entries, topic_top_terms
from issuepulse.operators.variational import stored_mixtures

# Two topics are the same issue if the cosine of their term weights is at least this.
LEAST_LIKENESS = 0.3


def headline_topics(titles: DataFrame, stopwords: DataFrame | None, topic_weights: DataFrame,
                    prior: float = PRIOR) -> DataFrame:
    """``(category, title, topic, share)`` of distinct headlines, without a fit.

    ``topic_weights`` is a fitted model, ``(category, topic, term, weight)``. Headlines of
    categories that it lacks are left out, one without known terms has equal shares.
    """
    model = topic_weights.dropDuplicates(["category", "topic", "term"])
    topics = model.select("category", "topic").distinct()
    cells = (model.select("category", "term").distinct().join(topics, "category")
             .join(model, ["category", "topic", "term"], "left").na.fill(0.0, ["weight"]))
    # One list for each category, as long as its vocabulary times its topics.
    table = cells.groupBy("category").agg(
        F.array_sort(F.collect_list(F.struct("term", "topic", "weight")))["weight"].alias("topics"),
        F.array_sort(F.collect_set("topic")).alias("numbers"))
    order = Window.partitionBy("category").orderBy("term")
    terms = model.select("category", "term").distinct().withColumn("term_index", F.row_number().over(order) - 1)
    tokens = explode_topic_tokens(titles, stopwords, ["category", "title"])
    counts = tokens.join(terms, ["category", "term"]).groupBy("category", "title", "term_index").agg(
        F.count(F.lit(1)).cast("double").alias("tfidf")).withColumn("doc_weight", F.lit(1))
    shares = stored_mixtures(prior)("terms", "values", "lengths", "topics", F.size("numbers"))
    known = (document_chunks(document_entries(counts, ["category"]), ["category"]).join(table, "category")
             .select("category", F.explode(F.arrays_zip("titles", shares.alias("shares"))).alias("d"))
             .select("category", "d.titles", "d.shares"))
    rows = (titles.select("category", "title").join(table.select("category", "numbers"), "category")
            .join(known.withColumnRenamed("titles", "title"), ["category", "title"], "left"))
    equal = F.transform("numbers", lambda n: F.lit(1.0) / F.size("numbers"))
    return rows.select("category", "title", F.explode(F.arrays_zip(
        F.col("numbers").alias("topic"), F.coalesce("shares", equal).alias("share"))).alias("t")).select(
        "category", "title", "t.topic", "t.share")


def _number_threads(max_gap: int, least: float):
    """The step that numbers a category's topics, day by day."""
    def number(key: tuple, pairs: pd.DataFrame) -> pd.DataFrame:
        rows, threads, last_seen = [], {}, {}
        for day, today in pairs.groupby("day"):
            free = set(today["topic"])
            found = today[(today["likeness"] >= least) & (today["day"] - today["day_before"] <= max_gap)]
            for r in found.sort_values(["likeness", "day_before", "topic", "topic_before"],
                                       ascending=[False, False, True, True]).itertuples():
                thread = threads.get((r.day_before, r.topic_before))
                # A thread goes on from the last day that had it, in one topic a day.
                if r.topic in free and thread is not None and last_seen[thread] == r.day_before:
                    free.remove(r.topic)
                    threads[day, r.topic], last_seen[thread] = thread, day
                    rows.append((day, r.topic, thread, r.likeness))
            for topic in sorted(free):
                thread = len(last_seen) + 1
                threads[day, topic], last_seen[thread] = thread, day
                rows.append((day, topic, thread, None))
        out = pd.DataFrame(rows, columns=["day", "topic", "thread", "likeness"])
        out.insert(0, "category", key[0])
        return out
    return number


def topic_threads(topic_terms: DataFrame, max_gap: int = 3, least: float = LEAST_LIKENESS,
                  prior: float = PRIOR) -> DataFrame:
    """``(as_of, category, thread, topic, likeness, first_as_of, days, terms)``: topics followed over days.

    ``topic_terms`` holds the fitted topics of each ``as_of``, a midnight, and category. A topic
    goes on with the number (``thread``) of the most similar topic up to ``max_gap`` days before,
    most similar pairs first; one that resembles none gets a new number. ``likeness`` is null
    there. ``days`` counts the days of the thread so far, ``terms`` are the topic's five heaviest.
    """
    keys = ["category", "as_of", "topic"]
    weight = F.greatest(F.col("weight") - prior, F.lit(0.0))
    length = F.sqrt(F.sum(weight * weight).over(Window.partitionBy(*keys)))
    terms = topic_terms.select(*keys, "term", F.try_divide(weight, length).alias("part")).where("part > 0")
    terms = terms.withColumn("day", F.unix_date(F.to_date("as_of")))
    before = terms.select("category", "term", F.col("topic").alias("topic_before"), F.col("day").alias("day_before"),
                          F.col("part").alias("part_before"))
    # Only topics of nearby days meet, over the terms that they share.
    near = terms.withColumn("day_before", F.explode(F.sequence(F.col("day") - max_gap, F.col("day") - 1)))
    pairs = (near.join(before, ["category", "term", "day_before"])
             .groupBy("category", "day", "topic", "day_before", "topic_before")
             .agg(F.sum(F.col("part") * F.col("part_before")).alias("likeness")))
    alone = topic_terms.select("category", F.unix_date(F.to_date("as_of")).alias("day"), "topic").distinct()
    schema = "category string, day int, topic int, thread int, likeness double"
    # A category has a row for each pair of topics on nearby days, however many articles there are.
    numbered = alone.join(pairs, ["category", "day", "topic"], "left").groupBy("category").applyInPandas(
        _number_threads(max_gap, least), schema)
    so_far = Window.partitionBy("category", "thread").orderBy("day")
    top = topic_top_terms(topic_terms, ["category", "as_of"]).groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("rank", "term")))["term"].alias("terms"))
    return (numbered.withColumn("first_as_of", F.timestamp_seconds(F.min("day").over(so_far) * F.lit(86_400)))
            .withColumn("days", F.row_number().over(so_far))
            .withColumn("as_of", F.timestamp_seconds(F.col("day") * F.lit(86_400)))
            .join(top, keys).select("as_of", "category", "thread", "topic", "likeness", "first_as_of", "days", "terms"))
