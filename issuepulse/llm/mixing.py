"""Mix sources to target weights.

Each source's documents are laid end to end and cut into blocks of a fixed number of
words. The mix is a sequence of output shards of equally many slots. How many
slots of a shard each source fills is a multinomial draw given the sources' totals, so
every shard holds about the target mixture and the whole mix holds it exactly. A slot
finds its block through a pseudorandom permutation of the source's block numbers; one
join by block number then brings the words.

Neither the draws nor the permutations need a pass over the data or a list of all
blocks: a shard works out its own counts by halving the range of shards down to itself.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuepulse.llm.common import mix
from issuepulse.sources.tables import read_table
from issuepulse.session import saved

# A word is a run of characters other than space, tab, line feed, vertical tab,
# form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_AND_SPACE = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
WORD = re.compile(WORD_PATTERN)
DOCS_PER_BUCKET = 1000
# numpy draws hypergeometric counts only below this total.
LARGEST_DRAW = 10**9


def cycled_weights(n_sources: int) -> list[float]:
    """The weights 1, 2, 3, repeating."""
    return [float(1 + i % 3) for i in range(n_sources)]


def target_words(sizes: Sequence[int], weights: Sequence[float], max_repeats: float = 3.0) -> list[float]:
    """Words wanted of each source: shares of all words by weight.

    No source gives more than ``max_repeats`` times its size. What that cuts off is
    shared by weight among the sources still below their limit, until none is above.
    """
    total, limits = float(sum(sizes)), [max_repeats * s for s in sizes]
    targets, open_ = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s > 0 and weights[i] > 0]
    left = total
    while open_:
        weight = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / weight > limits[i]]
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = limits[i]
        left -= sum(limits[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def permuted(position: np.ndarray, n: int, key: int) -> np.ndarray:
    """Where a pseudorandom permutation of 0..n-1 sends each position.

    Four Feistel rounds on the smallest even number of bits that holds ``n``; values
    that fall outside are sent on until they fall inside.
    """
    if n <= 1:
        return np.zeros_like(position)
    half = np.uint64(max(1, math.ceil(math.log2(n) / 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = position.astype(np.uint64)
    todo = np.ones(len(out), dtype=bool)
    while todo.any():
        x = out[todo]
        left, right = x >> half, x & mask
        for r in range(4):
            salt = mix(np.array([key * 4 + r + 1], dtype=np.uint64))
            left, right = right, left ^ (mix(right + salt) & mask)
        out[todo] = (left << half) | right
        todo = out >= np.uint64(n)
    return out.astype(np.int64)


def draw_part(counts: np.ndarray, size: int, draw: np.random.Generator) -> np.ndarray:
    """How many of each kind are among ``size`` things drawn from ``counts`` without replacement.

    Above ``LARGEST_DRAW`` a kind's number is a normal deviate of the same mean and variance,
    rounded, which at that size is as good as the exact distribution.
    """
    if counts.sum() < LARGEST_DRAW:
        return draw.multivariate_hypergeometric(counts, size, method="marginals")
    drawn, left = np.zeros_like(counts), int(counts.sum())
    for i, count in enumerate(counts.tolist()):
        if left == 0:
            break
        share = count / left
        spread = math.sqrt(size * share * (1 - share) * (left - size) / max(left - 1, 1))
        number = round(size * share + spread * draw.standard_normal())
        drawn[i] = min(max(number, size - (left - count), 0), count, size)
        left, size = left - count, size - int(drawn[i])
    return drawn


def shard_slots(shard: int, n_shards: int, shard_size: int, totals: np.ndarray,
                seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The sources' slot counts in one shard, and their counts in all shards before it.

    Starts from all shards and halves the range down to the one asked for. The counts
    of the left half are drawn given those of the range, from a generator seeded by the
    range, so every shard sees the same draws.
    """
    low, high, counts = 0, n_shards, totals.copy()
    before = np.zeros_like(totals)
    while high - low > 1:
        middle = (low + high) // 2
        n_left = min(int(counts.sum()), (middle - low) * shard_size)
        left = draw_part(counts, n_left, np.random.default_rng([seed, low, high]))
        if shard < middle:
            high, counts = middle, left
        else:
            low, before, counts = middle, before + left, counts - left
    return counts, before


def _plan_slots(sizes: list[int], words: list[int], block_words: int, shard_size: int,
                seed: int) -> tuple[int, Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]]:
    """The number of shards, and the function from shard numbers to their slots."""
    blocks = [-(-s // block_words) for s in sizes]
    totals = []
    for size, n_blocks, wanted in zip(sizes, blocks, words):
        passes, rest = divmod(wanted, size) if size else (0, 0)
        totals.append(passes * n_blocks + -(-rest // block_words))
    totals = np.array(totals, dtype=np.int64)
    n_shards = max(1, -(-int(totals.sum()) // shard_size))

    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                counts, before = shard_slots(int(shard), n_shards, shard_size, totals, seed)
                parts = []
                for s in np.flatnonzero(counts):
                    number = np.arange(before[s], before[s] + counts[s])
                    turn, place = np.divmod(number, blocks[s])
                    full = sizes[s] // block_words
                    block = place.copy()
                    for t in np.unique(turn):
                        # The short last block keeps its place, so the words before a
                        # place are known and the last slot can stop at the target.
                        now = (turn == t) & (place < full)
                        block[now] = permuted(place[now], full, seed * 1_000_003 + int(s) * 1009 + int(t))
                    taken = turn * sizes[s] + place * block_words
                    parts.append(pd.DataFrame({
                        "source_no": int(s), "block": block,
                        "slot_words": np.minimum(block_words, words[s] - taken)}))
                if parts:
                    out = pd.concat(parts, ignore_index=True)
                    order = np.random.default_rng([seed, int(shard), n_shards, 1]).permutation(len(out))
                    yield pd.DataFrame({"shard": int(shard), "slot": order, **out})

    return n_shards, slots


def _bucket_sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Words of each source by bucket, and how many of its words lie in earlier buckets.

    Buckets divide a source's documents by hash, about ``DOCS_PER_BUCKET`` of all
    documents in each, so the running sums of a large source are shared by many tasks.
    """
    n_buckets = max(1, -(-docs.count() // DOCS_PER_BUCKET))
    sizes = saved(
        docs.groupBy(F.col(source_col).cast("string").alias("mix_source"),
                     F.pmod(F.xxhash64(F.col(id_col), F.lit(7)), F.lit(n_buckets)).alias("bucket"))
        .agg(F.sum(_word_count(F.col(text_col))).alias("bucket_size")), "mix_bucket_sizes")
    before = Window.partitionBy("mix_source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn("bucket_start", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)))


def block_texts(text: str, start: int, block_words: int) -> list[str]:
    """``text`` cut where a block ends, if its first word is number ``start`` of its source.

    Parts keep the white space after their words.
    """
    edges = [word.start() for i, word in enumerate(WORD.finditer(text), start) if i == start or i % block_words == 0]
    return [text[a:b] for a, b in zip(edges, [*edges[1:], len(text)])]


def _cut(block_words: int) -> Callable[[Iterator[tuple[pd.Series, pd.Series]]], Iterator[pd.Series]]:
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, starts in batches:
            yield pd.Series([block_texts(t or "", s, block_words) for t, s in zip(texts, starts)], dtype=object)
    return cut


def _placed_words(docs: DataFrame, id_col: str, text_col: str, source_col: str, order: list,
                  buckets: DataFrame, block_words: int, with_text: bool) -> DataFrame:
    """One row for each part of a document that lies in one block of its source.

    ``with_text`` adds the part's text and leaves out documents without words.
    """
    # One row for each source, as collected for the targets.
    numbers = docs.sparkSession.createDataFrame(list(zip(order, range(len(order)))),
                                                "mix_source string, source_no int")
    n_buckets = max(1, -(-docs.count() // DOCS_PER_BUCKET))
    rows = docs.select(
        F.col(id_col).alias("mix_id"), F.col(text_col).alias("mix_text"),
        F.col(source_col).cast("string").alias("mix_source"),
        F.pmod(F.xxhash64(F.col(id_col), F.lit(7)), F.lit(n_buckets)).alias("bucket"))
    rows = (rows.withColumn("size", _word_count(F.col("mix_text")))
            .withColumn("h", F.xxhash64("mix_id", "mix_text")))
    if not with_text:
        rows = rows.drop("mix_text")
    in_bucket = Window.partitionBy("mix_source", "bucket").orderBy("h")
    rows = (rows.withColumn("at", F.sum("size").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("copy", F.row_number().over(in_bucket)))
    starts = buckets.join(F.broadcast(numbers), buckets["mix_source"].eqNullSafe(numbers["mix_source"])).select(
        buckets["mix_source"].alias("of_source"), F.col("bucket").alias("of_bucket"), "bucket_start", "source_no")
    rows = rows.join(starts, F.col("mix_source").eqNullSafe(F.col("of_source"))
                     & (F.col("bucket") == F.col("of_bucket")))
    start = F.col("bucket_start") + F.coalesce("at", F.lit(0))
    rows = rows.withColumn("start", start).withColumn("stop", start + F.col("size"))
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("stop") - 1) / block_words)
    blocks = F.sequence(first.cast("long"), last.cast("long"))
    if with_text:
        # Each text is cut once, before its parts become rows.
        texts = F.pandas_udf(_cut(block_words), "array<string>")("mix_text", "start")
        rows = rows.where("size > 0").withColumn("part", F.explode(F.arrays_zip(blocks.alias("block"), texts.alias("text"))))
        parts = rows.select(*[c for c in rows.columns if c not in ("mix_text", "part")], "part.block", "part.text")
    else:
        parts = rows.withColumn("block", F.explode_outer(F.when(F.col("size") > 0, blocks)))
    begin = F.greatest(F.col("start"), F.col("block") * block_words)
    end = F.least(F.col("stop"), (F.col("block") + 1) * block_words)
    return (parts.withColumn("first_word", begin - F.col("start"))
            .withColumn("part_words", end - begin)
            .withColumn("in_block", begin - F.col("block") * block_words))


def _word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _source_totals(buckets: DataFrame) -> tuple[list, list[int]]:
    """Sources in code-point order, null last, with their words.

    One row for each source comes to the driver, as a list of weights does.
    """
    rows = buckets.groupBy("mix_source").agg(F.sum("bucket_size").alias("words")).collect()
    rows.sort(key=lambda r: (r.mix_source is None, r.mix_source or ""))
    return [r.mix_source for r in rows], [r.words for r in rows]


def _mix_plan(spark: SparkSession, buckets: DataFrame, weights: Callable[[int], Sequence[float]] | dict,
              max_repeats: float, block_words: int, shard_blocks: int,
              seed: int) -> tuple[DataFrame, list, list[int], list[float]]:
    order, sizes = _source_totals(buckets)
    by_source = [weights.get(s, 0.0) for s in order] if isinstance(weights, dict) else weights(len(order))
    targets = target_words(sizes, by_source, max_repeats)
    words = [min(round(t), int(max_repeats * s)) for t, s in zip(targets, sizes)]
    n_shards, slots = _plan_slots(sizes, words, block_words, shard_blocks, seed)
    # A few shards for each task: their slots are made where they are used.
    shards = spark.range(0, n_shards, numPartitions=max(1, min(n_shards, 10_000)))
    plan = shards.mapInPandas(slots, "shard long, slot long, source_no int, block long, slot_words long")
    # Spark can't foresee how many slots a shard number becomes, and would broadcast them.
    return plan.hint("merge"), order, sizes, targets


def mix_sources(docs: DataFrame, weights: Callable[[int], Sequence[float]] | dict = cycled_weights, *,
                max_repeats: float = 3.0, block_words: int = 1024, shard_blocks: int = 4096, seed: int = 17,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: ``shard, slot, position, source, doc_id, first_word, n_words, text``.

    A slot's rows, in order of ``position``, make up one block of ``block_words`` words;
    the last block of a source may be shorter. ``text`` keeps the white space between
    words. ``weights`` maps sources to weights (0 if absent), or gives the weights of
    the sources in code-point order, null last. Documents without words give no rows;
    a null source is a source of its own; repeated rows count each time.
    """
    buckets = _bucket_sizes(docs, id_col, text_col, source_col)
    plan, order, _, _ = _mix_plan(docs.sparkSession, buckets, weights, max_repeats, block_words, shard_blocks, seed)
    parts = _placed_words(docs, id_col, text_col, source_col, order, buckets, block_words, with_text=True)
    parts = parts.select("source_no", "block", "in_block", "mix_id", "mix_source", "first_word", "part_words", "text")
    used = F.least("part_words", F.col("slot_words") - F.col("in_block"))
    # Only the last slot of a source ends inside a part.
    beginning = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD_AND_SPACE), F.lit(0)),
                                     F.lit(1), used.cast("int")), "")
    return (parts.join(plan, ["source_no", "block"]).where(used > 0)
            .select("shard", "slot", F.col("in_block").alias("position"), F.col("mix_source").alias("source"),
                    F.col("mix_id").alias("doc_id"), "first_word", used.alias("n_words"),
                    F.when(used < F.col("part_words"), beginning).otherwise(F.col("text")).alias("text")))


def mix_usage(docs: DataFrame, weights: Callable[[int], Sequence[float]] | dict = cycled_weights, *,
              max_repeats: float = 3.0, block_words: int = 1024, shard_blocks: int = 4096, seed: int = 17,
              id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How much of every document the mix of :func:`mix_sources` takes.

    One row for each document: ``doc_id, size, source, source_size, target, taken``,
    where ``taken`` counts words as often as the mix repeats them. Documents without
    words have size and taken 0.
    """
    buckets = _bucket_sizes(docs, id_col, text_col, source_col)
    plan, order, sizes, targets = _mix_plan(docs.sparkSession, buckets, weights, max_repeats, block_words,
                                            shard_blocks, seed)
    parts = _placed_words(docs, id_col, text_col, source_col, order, buckets, block_words, with_text=False)
    used = F.when(F.col("slot_words") > F.col("in_block"),
                  F.least("part_words", F.col("slot_words") - F.col("in_block")))
    taken = (parts.join(plan, ["source_no", "block"], "left")
             .groupBy("source_no", "bucket", "copy", "mix_id", "size")
             .agg(F.coalesce(F.sum(used), F.lit(0)).cast("long").alias("taken")))
    totals = docs.sparkSession.createDataFrame(
        list(zip(range(len(order)), order, sizes, targets)),
        "source_no int, source string, source_size long, target double")
    return (taken.join(F.broadcast(totals), "source_no")
            .select(F.col("mix_id").alias("doc_id"), "size", "source", "source_size", "target", "taken"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the 1, 2, 3, ... weighted mix takes of every document."""
    usage = mix_usage(read_table(spark, tables_dir, "documents"))
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")
