"""Helpers shared by the corpus operators: batches, word hashes, splits."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
# Texts are handled in slices of about this many characters, which bounds a
# task's memory whatever the batch size and the length of the documents.
SLICE_CHARS = 1_500_000
# Rows of a label that a model needs to know it by.
LEAST_OF_LABEL = 20


def text_slices(texts: Sequence[str], max_chars: int = SLICE_CHARS) -> Iterator[slice]:
    """Consecutive slices of ``texts`` of about ``max_chars`` characters each."""
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size >= max_chars:
            yield slice(start, end)
            start, size = end, 0
    if start < len(texts):
        yield slice(start, len(texts))


def hash_strings(words: Sequence[str]) -> np.ndarray:
    """A fixed 64-bit hash of each string, the same in every process."""
    array = np.empty(len(words), dtype=object)
    array[:] = words
    return pd.util.hash_array(array, categorize=False)


def word_hashes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-case words, end to end, and each text's word count."""
    words: list[str] = []
    counts = np.zeros(len(texts), dtype=np.int64)
    for i, text in enumerate(texts):
        found = WORD.findall(text.lower())
        counts[i] = len(found)
        words += found
    return hash_strings(words), counts


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that no model may learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def hash_limit(most: int, rows: int) -> int | None:
    """The 64-bit hash below which about ``most`` of ``rows`` rows lie; None if all may be taken.

    Hashes are spread evenly over all 64-bit integers, so this holds for any number of rows.
    """
    return min(int(-2**63 + most / rows * 2**64), 2**63 - 1) if rows > most else None


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def labelled_sample(docs: DataFrame, text_col: str, label: Column, max_rows: int,
                    keep: Column, order: Column) -> list[tuple[str, object]]:
    """At most about ``max_rows`` (text, label) rows to fit a model on.

    The rows with the smallest hashes are taken, so the same table always gives the
    same sample; the share to take follows from the number of labelled rows.
    """
    rows = docs.where(keep & label.isNotNull() & F.col(text_col).isNotNull())
    limit = hash_limit(max_rows, rows.count())
    if limit is not None:
        rows = rows.where(F.xxhash64(order) < limit)
    return _collected(rows, text_col, label, order)


def sample_of_each_label(docs: DataFrame, text_col: str, label: Column, max_rows: int,
                         keep: Column, order: Column) -> list[tuple[str, object]]:
    """Like ``labelled_sample``, with a fair part of the rows for each label.

    Labels with few rows give all of them; the others share what is left alike, and
    each gives at least about ``LEAST_OF_LABEL`` rows.
    """
    rows = docs.where(keep & label.isNotNull() & F.col(text_col).isNotNull())
    counts = {r.label: r.n for r in rows.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("n")).collect()}
    left, most = max_rows, 0
    for i, n in enumerate(sorted(counts.values())):
        most = max(left // (len(counts) - i), LEAST_OF_LABEL)
        left -= min(n, most)
    limits = {name: hash_limit(most, n) for name, n in counts.items() if n > most}
    if limits:
        limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])[label]
        rows = rows.where(limit.isNull() | (F.xxhash64(order) < limit))
    return _collected(rows, text_col, label, order)


def _collected(rows: DataFrame, text_col: str, label: Column, order: Column) -> list[tuple[str, object]]:
    picked = rows.select(F.col(text_col).alias("text"), label.alias("label"),
                         F.xxhash64(order).alias("h"))
    return [(r.text, r.label) for r in sorted(picked.collect(), key=lambda r: (r.h, r.text))]
