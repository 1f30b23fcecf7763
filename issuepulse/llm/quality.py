"""Score documents for quality with gradient-boosted trees over their statistics.

The trees are grown on histograms of binned statistics and stored as arrays of equal
shape, so a batch of documents walks down all of them with a few numpy operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuepulse.llm.common import hash_limit, held_out, text_slices
from issuepulse.llm.languages import code_points
from issuepulse.sources.tables import read_table

# Labelled documents that a model learns from, at most.
TRAINING_DOCUMENTS = 40_000
LETTER, UPPER, DIGIT, SPACE, BREAK, STOP, SIGN = (1 << i for i in range(7))


def _sign_classes() -> np.ndarray:
    """The classes of the first 65,536 characters, as bits."""
    table = np.full(1 << 16, SIGN, dtype=np.uint8)
    for point in range(1 << 16):
        c = chr(point)
        if c.isalpha():
            table[point] = LETTER | (UPPER if c.isupper() else 0)
        elif c.isdigit():
            table[point] = DIGIT
        elif c == "\n":
            table[point] = SPACE | BREAK
        elif c.isspace():
            table[point] = SPACE
        elif c in ".,;:?!'\"":
            table[point] = STOP
    return table


def text_statistics(texts: list[str], classes: np.ndarray) -> np.ndarray:
    """One row of statistics for each text; an empty text has zeros."""
    # A line feed ends every text, so none is without characters.
    points = code_points("\n".join(texts) + "\n")
    length = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(length) - length
    kind = classes[np.minimum(points, (1 << 16) - 1)]

    def count(which: np.ndarray) -> np.ndarray:
        return np.add.reduceat(which, starts, dtype=np.int64)

    space = (kind & SPACE) > 0
    word_start = ~space
    word_start[1:] &= space[:-1]
    same = np.zeros(len(points), dtype=bool)
    same[1:] = (points[1:] == points[:-1]) & ~space[1:]
    after_letter = np.zeros(len(points), dtype=bool)
    after_letter[1:] = ((kind[1:] & SIGN) > 0) & ((kind[:-1] & LETTER) > 0)
    size, words = np.maximum(length - 1, 1), np.maximum(count(word_start), 1)
    lines, repeated, distinct = [], [], []
    for text in texts:
        rows = text.split("\n")
        unique = set(rows)
        lines.append(len(rows))
        repeated.append(1 - len(unique) / len(rows))
        tokens = text.split()
        distinct.append(len(set(tokens)) / max(len(tokens), 1))
    letters = count((kind & LETTER) > 0)
    return np.column_stack([
        np.log1p(length - 1), letters / size, count((kind & UPPER) > 0) / np.maximum(letters, 1),
        count((kind & DIGIT) > 0) / size, count(space) / size, count((kind & STOP) > 0) / words,
        count((kind & SIGN) > 0) / words, count(after_letter) / words, count(same) / size, letters / words,
        words / np.array(lines), np.array(repeated), np.array(distinct), count(points == ord("!")) / words])


class BoostedTrees:
    """Boosted trees of one depth for a yes-or-no label."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15,
                 bins: int = 64, smoothing: float = 2.0, least_rows: int = 8):
        if not len(y):  # nothing to learn from: every text is as likely good as not
            trees, x, y = 0, np.zeros((1, 1)), np.array([0.5])
        n, m = x.shape
        edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(m)]
        binned = np.stack([np.searchsorted(edges[f], x[:, f], "left") for f in range(m)])
        inner = 2**depth - 1
        self.depth = depth
        self.feature = np.zeros((trees, inner), dtype=np.int64)
        self.threshold = np.full((trees, inner), np.inf)
        self.value = np.zeros((trees, 2**depth))
        mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(mean / (1 - mean)))
        score = np.full(n, self.base)
        for t in range(trees):
            p = 1 / (1 + np.exp(-score))
            gradient, weight = y - p, p * (1 - p)
            node = np.zeros(n, dtype=np.int64)
            for level in range(depth):
                first, width = 2**level - 1, 2**level
                local = node - first
                best = np.full(width, 1e-6)
                for f in range(m):
                    cell = local * bins + binned[f]
                    g, h, c = (np.cumsum(np.bincount(cell, w, width * bins).reshape(width, bins), axis=1)
                               for w in (gradient, weight, None))
                    all_g, all_h, all_c = g[:, -1:], h[:, -1:], c[:, -1:]
                    gain = (g**2 / (h + smoothing) + (all_g - g)**2 / (all_h - h + smoothing)
                            - all_g**2 / (all_h + smoothing))
                    gain[(c < least_rows) | (all_c - c < least_rows)] = 0
                    gain = gain[:, :len(edges[f])]
                    at = gain.argmax(axis=1) if gain.shape[1] else np.zeros(width, int)
                    for k in range(width if gain.shape[1] else 0):
                        if gain[k, at[k]] > best[k]:
                            best[k] = gain[k, at[k]]
                            self.feature[t, first + k], self.threshold[t, first + k] = f, edges[f][at[k]]
                node = 2 * node + 1 + (x[np.arange(n), self.feature[t, node]] > self.threshold[t, node])
            leaf = node - inner
            self.value[t] = rate * np.bincount(leaf, gradient, 2**depth) / (
                np.bincount(leaf, weight, 2**depth) + smoothing)
            score += self.value[t][leaf]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of a yes for each row."""
        node = np.zeros((len(x), len(self.value)), dtype=np.int64)
        row, tree = np.arange(len(x))[:, None], np.arange(len(self.value))
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.threshold[tree, node])
        score = self.base + self.value[tree, node - (2**self.depth - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-score))


def _statistics(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    classes = _sign_classes()
    for texts in batches:
        texts = texts.fillna("")
        yield pd.Series([row.tolist() for part in text_slices(texts)
                         for row in text_statistics(texts.iloc[part].tolist(), classes)], dtype=object)


def _scores(model: BoostedTrees) -> Callable[[Iterator[pd.Series]], Iterator[pd.Series]]:
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        classes = _sign_classes()
        for texts in batches:
            texts = texts.fillna("")
            parts = [model.predict(text_statistics(texts.iloc[part].tolist(), classes)) for part in text_slices(texts)]
            yield pd.Series(np.concatenate([*parts, np.zeros(0)]))
    return score


def fit_quality(labelled: DataFrame, label_col: str, max_documents: int = TRAINING_DOCUMENTS,
                id_col: str = "doc_id", text_col: str = "text") -> BoostedTrees:
    """Learn a 0 or 1 label from at most about ``max_documents`` documents, taken by hash of their id.

    Without labelled documents the model scores every text 0.5.
    """
    rows = labelled.where(F.col(label_col).isNotNull())
    limit = hash_limit(max_documents, rows.count())
    if limit is not None:
        rows = rows.where(F.xxhash64(id_col) < limit)
    picked = rows.select(F.xxhash64(id_col).alias("h"), F.col(label_col).cast("double").alias("y"),
                         F.pandas_udf(_statistics, "array<double>")(text_col).alias("x")).collect()
    picked.sort(key=lambda r: (r.h, r.y, r.x))
    return BoostedTrees(np.array([r.x for r in picked]), np.array([r.y for r in picked]))


def quality_score(text: Column | str, model: BoostedTrees) -> Column:
    """Probability that a text is of good quality; null and empty texts are scored alike."""
    return F.pandas_udf(_scores(model), "double")(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a third, chosen by id, is held out of the learning."""
    docs = read_table(spark, tables_dir, "documents")
    out = held_out("doc_id", 3, 1)
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    model = fit_quality(docs.where(~out).select("doc_id", "text").join(labels, "doc_id"), "quality")
    scored = docs.select("doc_id", out.alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
