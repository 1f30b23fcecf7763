"""Draw the documents that resemble a target text collection.

Texts are compared by hashed word runs of one to three words. A bucket that is more
frequent in the target than in the documents has a positive gain; the gains of a text's
features add up to its weight, looked up in one array. Gumbel noise on the weights turns
"the highest scores" into a random draw in proportion to the weights, without replacement.

The lowest score that is still drawn is found without sorting the documents. Every partition
reports the median of the scores it has left and how many these are. The weighted median of
these medians has at least a quarter of the remaining scores on either side, so each pass
discards a guaranteed part of them. Only the drawn documents are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuepulse.sources.tables import read_table
from issuepulse.session import saved

BUCKETS = 10_000
LONGEST_RUN = 3
# So few remaining scores are sorted at once.
FEW_SCORES = 10_000
# Rows without an id come after all others in ties.
NO_ID = 2**63 - 1
# Bytes of a word: a-z after lower-casing A-Z, digits, and all of other scripts.
_WORD_BYTES = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20
    for c in range(256))


def feature_buckets(text: str | None) -> tuple[np.ndarray, int]:
    """The bucket of every run of one to three words, repeats included, and the number of words."""
    words = (text or "").encode().translate(_WORD_BYTES).split()
    spaced = [b" " + w for w in words]
    runs = hashes = list(map(crc32, words))
    for length in range(1, LONGEST_RUN):
        # The checksum of a longer run goes on from that of the run without its last word.
        runs = list(map(crc32, spaced[length:], runs))
        hashes = hashes + runs
    return np.array(hashes, dtype=np.int64) % BUCKETS, len(words)


def _count_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        for text in batch["text"]:
            counts += np.bincount(feature_buckets(text)[0], minlength=BUCKETS)
    found = np.flatnonzero(counts)
    yield pd.DataFrame({"bucket": found, "n": counts[found]})


def bucket_counts(texts: DataFrame, text_col: str = "text") -> list[int]:
    """Features of all texts in each bucket; a task sends one number a bucket."""
    counts = [0] * BUCKETS
    found = texts.select(F.col(text_col).alias("text")).mapInPandas(_count_buckets, "bucket long, n long")
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the logarithm of how much more frequent a bucket is in the target."""
    n_source, n_target = sum(source) + BUCKETS, sum(target) + BUCKETS
    return np.array([math.floor(1000 * math.log(float(t + 1) * n_source / (float(s + 1) * n_target)))
                     for s, t in zip(source, target)], dtype=np.int64)


def _weigh(gains: np.ndarray) -> Callable[[Iterator[pd.Series]], Iterator[pd.DataFrame]]:
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [(len(b), n, int(gains[b].sum())) for b, n in map(feature_buckets, texts)]
            yield pd.DataFrame(rows, columns=["n_features", "n_words", "weight"], dtype="int64")
    return weigh


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a standard Gumbel deviate, the same for equal keys."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


Key = tuple[int, int, int]


def _after(key: Key) -> Column:
    """Whether a row comes after ``key`` in the order of falling scores, rising ids and rows."""
    score, tie, row = key
    return (F.col("score") < score) | ((F.col("score") == score) & (
        (F.col("tie") > tie) | ((F.col("tie") == tie) & (F.col("row") > row))))


def _split_medians(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The size and median of the partition's rows on each side of the pivot."""
    parts = list(batches)
    rows = pd.concat(parts, ignore_index=True) if parts else pd.DataFrame()
    for after in (False, True) if len(rows) else ():
        side = rows[rows["after"] == after]
        if len(side):
            order = np.lexsort((side["row"], side["tie"], -side["score"]))
            middle = side.iloc[order[(len(side) - 1) // 2]]
            yield pd.DataFrame({"after": [after], "size": [len(side)], "score": [middle["score"]],
                                "tie": [middle["tie"]], "row": [middle["row"]]})


def _order(key: Key) -> Key:
    return -key[0], key[1], key[2]


def weighted_median(medians: list[tuple[Key, int]]) -> Key:
    """The first key, in order, up to which the keys hold at least half of the weight."""
    half, seen = sum(size for _, size in medians) / 2, 0
    for key, size in sorted(medians, key=lambda m: _order(m[0])):
        seen += size
        if seen >= half:
            return key
    raise ValueError("no keys")


def cutoff(rows: DataFrame, wanted: int) -> Key:
    """The last of the first ``wanted`` keys of ``score, tie, row``; no key may occur twice.

    ``wanted`` is from 1 to the number of rows. One row a partition comes to the driver in
    each pass, and a table of the remaining keys is written whenever they have become few.
    """
    left = rows.select("score", "tie", "row")
    schema = "after boolean, size long, score long, tie long, row long"
    pivot, stored = None, None
    while True:
        marked = left.withColumn("after", F.lit(False) if pivot is None else _after(pivot))
        sides: dict[bool, list[tuple[Key, int]]] = {False: [], True: []}
        for r in marked.mapInPandas(_split_medians, schema).collect():
            sides[r.after].append(((r.score, r.tie, r.row), r.size))
        before = sum(size for _, size in sides[False])
        if pivot is not None and wanted == before:
            return pivot
        keep_after = wanted > before
        if pivot is not None:
            left = left.where(_after(pivot) if keep_after else ~_after(pivot))
        if keep_after:
            wanted -= before
        size = sum(size for _, size in sides[keep_after])
        stored = stored or size
        if size <= FEW_SCORES:
            keys = sorted(((r.score, r.tie, r.row) for r in left.collect()), key=_order)
            return keys[wanted - 1]
        if size < stored / 4:
            left, stored = saved(left, "resampling_scores"), size
        pivot = weighted_median(sides[keep_after])


def resample(docs: DataFrame, target: DataFrame, *, percent: int = 5, least_words: int = 20, seed: int = 42,
             id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """Every document with its place in a draw that favours texts like those of ``target``.

    Returns ``doc_id, n_features, weight, score, rank``. ``percent`` of the documents with
    at least ``least_words`` words are drawn: those of the highest scores, ties to the smaller
    id. ``rank`` numbers them from 1 and is null for all others. Null and empty texts have no
    features and weight 0. Ids are integers; rows without an id share their noise and come
    last in ties. Repeated rows count each time. Without target texts all weights still
    follow from the documents' own counts.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, target_text_col))
    weigh = F.pandas_udf(_weigh(gains), "n_features long, n_words long, weight long")
    weighed = docs.select(F.col(id_col).cast("long").alias("doc_id"), weigh(F.col(text_col)).alias("w")).select("doc_id", "w.*")
    scored = saved(
        weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
        .withColumn("tie", F.coalesce("doc_id", F.lit(NO_ID))).withColumn("row", F.monotonically_increasing_id()),
        "resampling_scores")
    open_ = scored.where(F.col("n_words") >= least_words)
    wanted = percent * open_.count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if wanted == 0:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    last = cutoff(open_, wanted)
    drawn = (F.col("n_words") >= least_words) & ~_after(last)
    order = [F.desc("score"), F.asc("tie"), F.asc("row")]
    # Partitions hold ranges of the order, so a rank is a place in its partition plus the sizes before.
    ranged = saved(scored.where(drawn).repartitionByRange(*order).sortWithinPartitions(*order)
                   .select(*columns, F.monotonically_increasing_id().alias("place")), "resampling_drawn")
    part, place = F.shiftright("place", 33), F.col("place").bitwiseAND(2**33 - 1)
    sizes = sorted((r.part, r.n) for r in ranged.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect())
    starts = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    before = docs.sparkSession.createDataFrame([(p, s) for (p, _), s in zip(sizes, starts)], "part long, start long")
    ranked = ranged.join(F.broadcast(before), part == F.col("part")).select(
        *columns, (F.col("start") + place + 1).alias("rank"))
    return ranked.union(scored.where(~drawn).select(*columns, F.lit(None).cast("long")))


def document_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The draw of documents that resemble the benchmark's texts."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
