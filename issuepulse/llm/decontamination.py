"""Find test items that leaked into training documents.

Short word sequences of the test items serve as seeds. Where a document holds a seed and
enough of the item's words around it, a Smith-Waterman alignment of the item with these
words scores the passage, so edited and partly reworded copies count too. Every seed counts,
in however many documents it occurs, so an item is found in any number of copies.

Test items are sent to the tasks in blocks of a bounded number of words, and every block is
searched in all documents; documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuepulse.llm.common import free_name, mix, text_slices, word_hashes
from issuepulse.sources.tables import read_table
from issuepulse.session import saved

SEED_WORDS = 4
# Share of an item's words that must align, net of changed, missing and added words.
MIN_SCORE = 0.5
# Items of fewer words are too short to tell an edited copy from chance: only exact copies count.
MIN_ITEM_WORDS = 8
BLOCK_WORDS = 1_000_000
ALIGN_CELLS = 20_000_000
# Matches of seeds that are followed up at a time.
MAX_HITS = 1_000_000


def _seeds(words: np.ndarray, size: int = SEED_WORDS) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for j in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[j:j + n]
    return mix(out)


def align(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each row of ``items`` with the same row of ``passages``.

    Zeros pad both. A matching word gives 1; a changed, missing or added word costs 1.
    Returns the score and the place in the passage where the alignment ends.
    """
    place = np.arange(passages.shape[1] + 1, dtype=np.int32)
    above = np.zeros((len(items), passages.shape[1] + 1), dtype=np.int32)
    best, end = np.zeros(len(items), dtype=np.int32), np.zeros(len(items), dtype=np.int64)
    for i in range(items.shape[1]):
        word = items[:, i, None]
        row = np.zeros_like(above)
        row[:, 1:] = np.maximum(above[:, :-1] + np.where((passages == word) & (word != 0), 1, -1), above[:, 1:] - 1)
        np.maximum(row, 0, out=row)
        # Added words: the best earlier place, less one for each word in between.
        above = np.maximum.accumulate(row + place, axis=1) - place
        at = above.argmax(axis=1)
        top = above[np.arange(len(items)), at]
        end[top > best] = at[top > best]
        best = np.maximum(best, top)
    return best, end


class ItemBlock:
    """Some test items, ready to be looked for in documents."""

    def __init__(self, ids: list, texts: list[str]):
        self.words, self.length = word_hashes(texts)
        self.start = np.cumsum(self.length) - self.length
        self.ids = ids
        seeds = [_seeds(self.words[a:a + n]) if n >= MIN_ITEM_WORDS else self.words[:0]
                 for a, n in zip(self.start, self.length)]
        seed = np.concatenate([*seeds, np.zeros(0, np.uint64)])
        order = np.argsort(seed, kind="stable")
        self.seed = seed[order]
        self.item = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])[order]
        self.place = np.concatenate([np.arange(len(s)) for s in seeds] + [np.zeros(0, int)]).astype(np.int64)[order]
        self.seen = np.zeros(1 << 22, dtype=bool)  # most words of a document stop at this table
        self.seen[(self.seed & np.uint64((1 << 22) - 1)).astype(np.int64)] = True

        self.short: list[tuple[int, np.ndarray, np.ndarray]] = []  # number of words, sorted hashes, items
        for n in range(1, MIN_ITEM_WORDS):
            item = np.flatnonzero(self.length == n)
            if len(item):
                whole = np.concatenate([_seeds(self.words[a:a + n], n) for a in self.start[item]])
                order = np.argsort(whole, kind="stable")
                self.short.append((n, whole[order], item[order]))

    def exact_copies(self, words: np.ndarray, counts: np.ndarray) -> Iterator[pd.DataFrame]:
        """The first copy of each short item in each document."""
        ends = np.cumsum(counts)
        for n, whole, item in self.short:
            runs = _seeds(words, n)
            at = np.flatnonzero(whole[np.minimum(np.searchsorted(whole, runs), len(whole) - 1)] == runs)
            document = np.searchsorted(ends, at, "right")
            found = pd.DataFrame({"document": document, "at": at, "run": runs[at]})[at + n <= ends[document]]
            found = found.drop_duplicates(["document", "run"]).merge(pd.DataFrame({"run": whole, "item": item}), on="run")
            first = found["at"] - (ends - counts)[found["document"]]
            yield pd.DataFrame({"document": found["document"], "item": found["item"], "score": 1.0,
                                "first_word": first, "last_word": first + n - 1})

    def hits(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places in ``words`` and rows of the seed table that match, about ``MAX_HITS`` at a time."""
        seeds = _seeds(words)
        at = np.flatnonzero(self.seen[(seeds & np.uint64((1 << 22) - 1)).astype(np.int64)])
        low = np.searchsorted(self.seed, seeds[at], "left")
        n = np.searchsorted(self.seed, seeds[at], "right") - low
        for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(n) // MAX_HITS)) + 1):
            size = n[part]
            yield np.repeat(at[part], size), np.repeat(low[part] - (np.cumsum(size) - size), size) + np.arange(size.sum())


def _may_align(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Whether each passage holds as many of its item's words as the least score takes.

    Words are told apart by their place in a small table, so a passage may pass by chance
    but none that aligns is turned away.
    """
    size = np.uint64(8 * items.shape[1])
    row = np.arange(len(items))[:, None]
    held = np.zeros((len(items), int(size)), dtype=bool)
    held[row, (passages % size).astype(np.int64)] = True
    common = held[row, (items % size).astype(np.int64)] & (items != 0)
    return common.sum(axis=1) >= MIN_SCORE * (items != 0).sum(axis=1)


def _find_items(block: ItemBlock) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    length = block.length

    def aligned(words: np.ndarray, counts: np.ndarray, at: np.ndarray, row: np.ndarray) -> Iterator[pd.DataFrame]:
        ends = np.cumsum(counts)
        document = np.searchsorted(ends, at, "right")
        inside = at + SEED_WORDS <= ends[document]
        at, row, document = at[inside], row[inside], document[inside]
        item = block.item[row]
        # Where the item would begin, in steps of its length: one window for each step.
        begin = at - (ends - counts)[document] - block.place[row]
        windows = pd.DataFrame({"document": document, "item": item,
                                "step": np.floor_divide(begin, length[item])}).drop_duplicates()
        windows = windows.sort_values("item", key=lambda i: length[i], kind="stable")
        while len(windows):
            n = max(1, ALIGN_CELLS // (3 * int(length[windows["item"].iloc[-1]]) + 1))
            now, windows = windows.iloc[:n], windows.iloc[n:]
            size = length[now["item"]]
            longest = int(size.max())
            inner = np.arange(longest)
            wanted = np.where(inner < size[:, None], block.words[np.minimum(
                block.start[now["item"]][:, None] + inner, len(block.words) - 1)], np.uint64(0))
            start = np.maximum(now["step"].to_numpy() * size - size // 2, 0)
            where = start[:, None] + np.arange(3 * longest)
            here = now["document"].to_numpy()
            valid = (where < counts[here][:, None]) & (np.arange(3 * longest) < 3 * size[:, None])
            text = np.where(valid, words[np.minimum((ends - counts)[here][:, None] + where, len(words) - 1)], np.uint64(0))
            likely = _may_align(wanted, text)
            wanted, text, start, here, size = (x[likely] for x in (wanted, text, start, here, size))
            if not len(wanted):
                continue
            score, end = align(wanted, text)
            _, back = align(wanted[:, ::-1], text[:, ::-1])
            out = pd.DataFrame({
                "document": here, "item": now["item"].to_numpy()[likely], "score": score / size,
                "first_word": start + 3 * longest - back, "last_word": start + end - 1})
            yield out[out["score"] >= MIN_SCORE]

    def passages(words: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
        found = [out for at, row in block.hits(words) for out in aligned(words, counts, at, row)]
        found += block.exact_copies(words, counts)
        if not found:
            return pd.DataFrame({"document": [], "item": [], "score": [], "first_word": [], "last_word": []})
        return pd.concat(found).sort_values(["score", "first_word"], ascending=[False, True]).drop_duplicates(
            ["document", "item"])

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                rows = batch.iloc[part]
                out = passages(*word_hashes(rows["text"].tolist()))
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"].to_numpy()[out["document"].astype(int)],
                    "item_id": [block.ids[int(i)] for i in out["item"]],
                    **{c: out[c].to_numpy() for c in ("score", "first_word", "last_word")}})
    return find


def leaked_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Test items found in documents: ``doc_id, item_id, score, first_word, last_word``.

    One row for each document and item that align; ``score`` is the share of the item's
    words that match, less changed, missing and added ones, and the words that the
    alignment covers are numbered from 0. Null texts hold nothing; repeated documents
    and items each give their own rows; items of under ``MIN_ITEM_WORDS``
    words are found only where a document holds exactly their words in a row.
    """
    texts = docs.where(F.length(text_col) > 0).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = benchmark.where(F.length(item_text_col) > 0).select(
        F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    n_words = items.agg(F.sum(F.regexp_count("text", F.lit(r"\w+")))).first()[0] or 0
    n_blocks = -(-n_words // BLOCK_WORDS) or 1
    schema = (f"doc_id {docs.schema[id_col].dataType.simpleString()}, "
              f"item_id {benchmark.schema[item_col].dataType.simpleString()}, "
              "score double, first_word long, last_word long")
    found = []
    for i in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == i).collect()
        block = ItemBlock([r.item_id for r in rows], [r.text for r in rows])
        found.append(texts.mapInPandas(_find_items(block), schema))
    return reduce(DataFrame.union, found)


def drop_leaking(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a test item."""
    key = F.xxhash64(text_col)
    leaks = leaked_items(docs.select(key.alias("doc_id"), F.col(text_col).alias("text")), benchmark)
    # Saved, so that Spark knows its size before it plans the join.
    name = free_name(docs, "leak_key")
    keys = saved(leaks.select(F.col("doc_id").alias(name)).distinct(), "leaking_texts")
    return docs.join(keys, key == F.col(name), "left_anti")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its alignment score."""
    return leaked_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
