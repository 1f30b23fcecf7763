"""Weighted word counts, ranked boards and their nested export shape."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuepulse.functions.text import title_words
from issuepulse.operators.common import top_k

Tokenizer = Callable[[Column], Column]


def word_counts(weighted: DataFrame, tokenizer: Tokenizer = title_words,
                keys: Sequence[str] = ("category",), text_col: str = "title",
                weight_col: str = "weight", term_col: str = "keyword") -> DataFrame:
    """Sum of row weights over every occurrence of every word, per ``keys``.

    One explode and one aggregation; the partial (map-side) aggregation
    combines a hot word before the shuffle, so a word held by a third of all
    rows still sends one row per input partition.
    """
    exploded = weighted.select(*keys, F.col(weight_col).alias("_w"),
                               F.explode(tokenizer(F.col(text_col))).alias(term_col))
    return exploded.groupBy(*keys, term_col).agg(F.sum("_w").cast("long").alias("counts"))


def rank_counts(counts: DataFrame, top: int | None = 20, keys: Sequence[str] = ("category",),
                term_col: str = "keyword", count_col: str = "counts") -> DataFrame:
    """The ``top`` highest counts per ``keys``, ties by term in code-point order."""
    ranked = top_k(counts, list(keys), [F.desc(count_col), F.asc(term_col)], top)
    return ranked.select(*keys, "rank", term_col, count_col)


def nest_keywords(board: DataFrame, keys: Sequence[str] = ("category",),
                  term_col: str = "keyword", count_col: str = "counts") -> DataFrame:
    """One row per ``keys`` with ``keywords = [{keyword, counts}, ...]`` in rank order."""
    entries = F.struct(F.col("rank"), F.col(term_col).alias("keyword"),
                       F.col(count_col).alias("counts"))
    nested = board.groupBy(*keys).agg(F.array_sort(F.collect_list(entries)).alias("_ranked"))
    keywords = F.transform("_ranked", lambda e: F.struct(e["keyword"].alias("keyword"),
                                                         e["counts"].alias("counts")))
    return nested.select(*keys, keywords.alias("keywords"))
