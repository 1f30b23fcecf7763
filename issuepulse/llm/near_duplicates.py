"""Group near copies of documents.

Texts are compared by their five-word shingles. A ProbMinHash sketch keeps, for each of
its registers, the shingle that arrives first when every shingle sends arrivals as a
Poisson process. All distinct shingles weigh the same, however often a text repeats them,
so two texts agree in a register with the Jaccard similarity of their shingle sets. Bands
of registers bring likely copies together, and the same similarity of the full sets decides.

Members of a band are not compared all with all. Each is compared with the band's hubs:
the text that shares most bands with others, as an original among its edited copies
does, and one more picked by hash. Where a band then still holds texts of different
groups, these are compared in blocks that pass on only which groups belong together, so
no link between groups is missed and no list of all pairs is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuepulse.llm.common import free_name, mix, text_slices, word_hashes
from issuepulse.llm.components import connected_components
from issuepulse.sources.tables import read_table
from issuepulse.session import saved

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Two texts of similarity 0.8 share at least one of 32 bands of 7 registers in all but
# five of ten thousand cases; at 0.4 they do in one of twenty.
BANDS, BAND_ROWS = 32, 7
# Texts of different groups are compared in blocks of about this many.
BLOCK_TEXTS = 400


def weighted_shingles(texts: list[str], k: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text number, hash and how often it occurs.

    A text of fewer than ``k`` words has one shingle of all its words; one without words has none.
    """
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    n_shingles = np.where(counts > 0, np.maximum(counts - k + 1, 1), 0)
    text = np.repeat(np.arange(len(texts)), n_shingles)
    first = np.arange(len(text)) - np.repeat(np.cumsum(n_shingles) - n_shingles, n_shingles)
    at = first + (ends - counts)[text]
    shingle = np.zeros(len(text), dtype=np.uint64)
    for j in range(k):
        inside = at + j < ends[text]
        word = np.where(inside, words[np.minimum(at + j, max(len(words) - 1, 0))], np.uint64(0))
        shingle = shingle * np.uint64(0x9E3779B97F4A7C15) + word
    shingle = mix(shingle)
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    starts = np.flatnonzero(new)
    return text[starts], shingle[starts], np.diff(np.append(starts, len(text)))


def prob_min_hash(text: np.ndarray, element: np.ndarray, weight: np.ndarray, n_texts: int,
                  registers: int, slack: float = 4.0) -> np.ndarray:
    """Sketches of ``n_texts`` weighted sets, one row each.

    Arrivals stop at the time by which all registers are expected to be taken (early
    termination); the few sets with a register still free then go on for longer.
    """
    total = np.bincount(text, weight, n_texts)
    until = registers * (np.log(registers) + slack) / np.maximum(total, 1e-300)
    best = np.full(n_texts * registers, np.inf)
    winner = np.zeros(n_texts * registers, dtype=np.uint64)
    found = []
    alive, time, done, block = np.arange(len(text)), np.zeros(len(text)), 0, 1
    while len(alive):
        # The next arrivals of every element still in time; blocks double in length.
        number = np.arange(done + 1, done + block + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        draw = mix(element[alive][:, None] + number[None, :])
        gap = -np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / weight[alive][:, None]
        times = time[:, None] + np.cumsum(gap, axis=1)
        row, column = np.nonzero(times < until[text[alive]][:, None])
        register = (mix(draw[row, column]) % np.uint64(registers)).astype(np.int64)
        key, when = text[alive[row]] * registers + register, times[row, column]
        np.minimum.at(best, key, when)
        found.append((key, when, element[alive[row]]))
        going = times[:, -1] < until[text[alive]]
        alive, time = alive[going], times[going, -1]
        done, block = done + block, max(1, done + block)
    for key, when, which in found:
        first = when == best[key]
        winner[key[first]] = which[first]
    sketch, free = winner.reshape(n_texts, registers), np.isinf(best).reshape(n_texts, registers).any(axis=1)
    again = free & (total > 0)
    if again.any():
        mine = again[text]
        sketch[again] = prob_min_hash((np.cumsum(again) - 1)[text[mine]], element[mine], weight[mine],
                                      int(again.sum()), registers, slack + 8)
    return sketch


def _bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part in text_slices(batch["text"]):
            texts = batch["text"].iloc[part].tolist()
            text, shingle, _ = weighted_shingles(texts)
            sketch = prob_min_hash(text, shingle, np.ones(len(text)), len(texts), BANDS * BAND_ROWS)
            band = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(len(texts), axis=0)
            for r in range(BAND_ROWS):
                band = mix(band * np.uint64(31) + sketch[:, r::BAND_ROWS])
            has_words = np.bincount(text, minlength=len(texts)) > 0
            yield pd.DataFrame({"text_key": batch["text_key"].iloc[part].to_numpy()[has_words],
                                "bands": pd.Series(list(band[has_words].astype(np.int64)), dtype=object)})


def _shingle_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    # Half of the hash is enough to compare two sets: for texts of ten thousand words, one
    # shingle in forty pairs of texts is taken for another.
    for batch in batches:
        for part in text_slices(batch["text"]):
            texts = batch["text"].iloc[part].tolist()
            text, shingle, _ = weighted_shingles(texts)
            ends = np.cumsum(np.bincount(text, minlength=len(texts)))[:-1]
            yield pd.DataFrame({"text_key": batch["text_key"].iloc[part].to_numpy(),
                                "shingles": pd.Series(np.split(shingle.astype(np.uint32).view(np.int32), ends), dtype=object)})


def text_key(text: Column) -> Column:
    """The same 64-bit key for equal texts; null for a null or empty text."""
    return F.when(F.length(text) > 0, F.xxhash64(text))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose shingle sets have the least similarity or more."""
    both = (pairs.join(sets.select(F.col("text_key").alias("a"), F.col("shingles").alias("a_set")), "a")
            .join(sets.select(F.col("text_key").alias("b"), F.col("shingles").alias("b_set")), "b"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    return both.where(common >= MIN_SIMILARITY * (F.size("a_set") + F.size("b_set") - common)).select("a", "b")


def _groups_that_meet(block: pd.DataFrame) -> pd.DataFrame:
    """Pairs of groups with two texts in the block that have the least similarity or more."""
    low, high = block["own"] == block["low"], block["own"] == block["high"]
    one, other = block[low], block[high]
    code = np.unique(np.concatenate(block["shingles"].to_list()), return_inverse=True)[1]
    ends = np.cumsum([len(x) for x in block["shingles"]])
    text = np.repeat(np.arange(len(block)), np.diff(ends, prepend=0))
    common = np.zeros((len(one), len(other)), dtype=np.float32)
    several = np.flatnonzero(np.bincount(code) > 1)
    row_of = [np.cumsum(side.to_numpy()) - 1 for side in (low, high)]
    for start in range(0, len(several), 8192):  # a part of the shingles at a time bounds the memory
        place = np.full(code.max() + 1, -1)
        part = several[start:start + 8192]
        place[part] = np.arange(len(part))
        here = place[code] >= 0
        held = [np.zeros((n, len(part)), dtype=np.float32) for n in (len(one), len(other))]
        for side, row, matrix in zip((low, high), row_of, held):
            mine = here & side.to_numpy()[text]
            matrix[row[text[mine]], place[code[mine]]] = 1
        common += held[0] @ held[1].T
    n_one, n_other = (x["shingles"].map(len).to_numpy() for x in (one, other))
    a, b = one["component"].to_numpy(), other["component"].to_numpy()
    near = common >= MIN_SIMILARITY * (n_one[:, None] + n_other[None, :] - common)
    x, y = np.nonzero(near & (a[:, None] != b[None, :]))
    return pd.DataFrame({"a": np.minimum(a[x], b[y]), "b": np.maximum(a[x], b[y])}).drop_duplicates()


def _through_one_hub(links: DataFrame) -> DataFrame:
    """Links of texts ``a`` to hubs ``b``, with one link a text and the rest as links between hubs.

    A text's hubs are at most two a band. What is connected stays so, but a large group
    keeps about one link a text.
    """
    first = links.withColumn("first", F.min("b").over(Window.partitionBy("a")))
    return first.select("a", F.col("first").alias("b")).union(first.where("b <> first").select("b", "first")).distinct()


def text_groups(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``text_key, component`` of the distinct texts that have near copies."""
    texts = docs.select(text_key(F.col(text_col)).alias("text_key"), F.col(text_col).alias("text")).where(
        "text_key is not null")
    sketches = texts.mapInPandas(_bands, "text_key long, bands array<long>").dropDuplicates(["text_key"])
    bands = saved(sketches.select("text_key", F.explode("bands").alias("band")), "near_copy_bands")
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = saved(bands.join(shared, "band"), "near_copy_bands")
    # The sum of a text's band sizes is highest for texts with many close copies.
    density = shared.groupBy("text_key").agg(F.sum("n").alias("density"))
    hubs = shared.join(density, "text_key").groupBy("band").agg(
        F.max(F.struct("density", "text_key"))["text_key"].alias("densest"),
        F.min(F.struct(F.xxhash64("text_key").alias("h"), "text_key"))["text_key"].alias("other"))
    # Both hubs go by the text alone, so bands of the same texts mostly have the same hubs.
    pairs = (shared.join(hubs, "band").select(F.col("text_key").alias("a"), F.explode(F.array("densest", "other")).alias("b"))
             .where("a <> b").distinct())
    wanted = shared.select("text_key").distinct()
    sets = saved(texts.join(wanted, "text_key", "left_semi").dropDuplicates(["text_key"])
                 .mapInPandas(_shingle_sets, "text_key long, shingles array<int>"), "near_copy_shingles")
    links = saved(_through_one_hub(_verified(pairs, sets)), "near_copy_links")
    groups = connected_components(links)
    # Bands that still hold several groups. Those with the same densest text are taken
    # together, as they hold much the same texts.
    member = (shared.select("band", "text_key").join(hubs.select("band", "densest"), "band")
              .join(groups.withColumnRenamed("node", "text_key"), "text_key", "left")
              .withColumn("component", F.coalesce("component", "text_key")))
    mixed = member.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    member = saved(member.join(mixed.select("band"), "band", "left_semi")
                   .select("densest", "text_key", "component").distinct(), "near_copy_rest")
    blocks = member.groupBy("densest").agg(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS).alias("blocks"))
    own, other = F.pmod(F.xxhash64("text_key"), F.col("blocks")), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = member.join(blocks, "densest").select("densest", "text_key", "component", own.alias("own"), other.alias("other"))
    more = saved(placed.join(sets, "text_key").select(
        "densest", "component", "shingles", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .groupBy("densest", "low", "high").applyInPandas(_groups_that_meet, "a long, b long").distinct(), "near_copy_links")
    if more.isEmpty():
        return groups.select(F.col("node").alias("text_key"), "component")
    return connected_components(links.union(more)).select(F.col("node").alias("text_key"), "component")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: ``doc_id, group_id, group_size, kept``.

    ``group_id`` is the smallest id among the document's exact and near copies, itself
    included, and ``kept`` marks the document with that id. Texts that are null or empty
    are copies of nothing, so such a document is a group of its own. A null id is never
    a ``group_id`` while its group has another.
    """
    groups = text_groups(docs, text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), text_key(F.col(text_col)).alias("text_key"))
    rows = rows.join(groups, "text_key", "left").select("doc_id", F.coalesce("component", "text_key").alias("label"))
    rows = saved(rows, "near_copy_members")
    firsts = rows.where("label is not null").groupBy("label").agg(
        F.min("doc_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    out = rows.join(firsts, "label", "left")
    group_id = F.when(F.col("label").isNull(), F.col("doc_id")).otherwise(F.col("group_id"))
    return out.select("doc_id", group_id.alias("group_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                      F.col("doc_id").eqNullSafe(group_id).alias("kept"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of exact and near copies: that of the smallest id.

    Documents with a null or empty text all stay. Of rows equal in id and text one stays.
    """
    groups = text_groups(docs, text_col)
    row_key, row_no = free_name(docs, "row_key"), free_name(docs, "row_no")
    key = text_key(F.col(text_col)).alias("near_copy_key")
    members = (docs.select(F.col(id_col).alias("near_copy_id"), key).where("near_copy_key is not null")
               .join(groups.withColumnRenamed("text_key", "near_copy_key"), "near_copy_key", "left"))
    first = F.min(F.struct(F.isnull("near_copy_id").alias("no_id"), "near_copy_id", "near_copy_key")).alias("first")
    kept = saved(members.groupBy(F.coalesce("component", "near_copy_key").alias("label")).agg(first)
                 .select("first.near_copy_id", "first.near_copy_key"), "near_copy_kept")
    same = Window.partitionBy(row_key, F.col(id_col)).orderBy(F.lit(0))
    keyed = docs.withColumn(row_key, key)
    chosen = keyed.join(kept, (F.col(row_key) == kept["near_copy_key"])
                        & F.col(id_col).eqNullSafe(kept["near_copy_id"]), "left_semi")
    chosen = chosen.withColumn(row_no, F.row_number().over(same)).where(F.col(row_no) == 1)
    return chosen.select(*docs.columns).union(keyed.where(F.col(row_key).isNull()).select(*docs.columns))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of exact and near copies that every document belongs to."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
