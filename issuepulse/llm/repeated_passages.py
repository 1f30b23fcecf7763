"""Remove passages that an earlier document already holds.

A passage repeats if thirteen consecutive words of it also stand in a document with a
smaller id. The documents are packed into units of bounded size. Each unit sends a
fingerprint of every distinct window of thirteen words; comparing these across units
confirms which of its windows recur elsewhere, and one bit a window goes back.

Each unit then compiles its own recurring phrases into Aho-Corasick automata, again of
bounded size, and streams its documents through them to locate every occurrence. So no
automaton grows with the corpus, and no document meets phrases that it can't hold. Windows
that follow each other and stand nowhere else in the unit make up one long phrase.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuepulse.llm.common import mix, text_slices
from issuepulse.sources.tables import read_table
from issuepulse.session import saved

WINDOW_WORDS = 13
UNIT_CHARS = 4_000_000
# Fingerprints that one task compares at a time, and words of the phrases in one automaton.
BUCKET_WINDOWS = 2_000_000
SHARD_WORDS = 400_000
# Documents without an id count as later than all others.
NO_ID = 2**63 - 1

UNIT = "unit long, n_words long, ids array<long>, sizes array<int>, texts binary"


def _pack(unit_chars: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Documents to units: their ids, sizes in bytes and compressed texts."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unit = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_slices(batch["text"], unit_chars):
                texts = [t.encode() for t in batch["text"].iloc[part]]
                yield pd.DataFrame({
                    "unit": [unit], "n_words": [sum(len(t.split()) for t in texts)],
                    "ids": [batch["id"].iloc[part].to_numpy()],
                    "sizes": [np.array([len(t) for t in texts], dtype=np.int32)],
                    "texts": [zstandard.ZstdCompressor(3).compress(b"".join(texts))]})
                unit += 1
    return pack


def _unpack(sizes: np.ndarray, texts: bytes) -> list[list[bytes]]:
    """The words of each document. White space is ASCII white space only."""
    ends = np.cumsum(sizes).tolist()
    joined = zstandard.ZstdDecompressor().decompress(texts)
    return [joined[end - size:end].split() for end, size in zip(ends, sizes.tolist())]


class Windows:
    """The distinct windows of a unit in order of their first places.

    ``mark`` is a window's fingerprint, ``first_id`` the smallest id of a document that holds
    it, ``in_several`` whether others do too, and ``once`` whether it occurs only once.
    """

    def __init__(self, ids: np.ndarray, words: list[list[bytes]]):
        counts = np.array([len(w) for w in words])
        flat = np.empty(int(counts.sum()), dtype=object)
        flat[:] = [w for text in words for w in text]
        self.numbers, self.vocabulary = pd.factorize(flat)
        hashes = pd.util.hash_array(self.vocabulary, categorize=False)[self.numbers] if len(flat) else np.zeros(0, np.uint64)
        ends = np.cumsum(counts)
        inside = np.zeros(len(flat), dtype=bool)
        for end, count in zip(ends, counts):
            inside[end - count:max(end - count, end - WINDOW_WORDS + 1)] = True
        place = np.flatnonzero(inside)
        mark = np.zeros(len(place), dtype=np.uint64)
        for j in range(WINDOW_WORDS):
            mark = mark * np.uint64(0x9E3779B97F4A7C15) + hashes[place + j]
        mark = mix(mark)
        owner = np.repeat(ids, counts)[place]
        order = np.lexsort((place, owner, mark))
        mark, owner, place = mark[order], owner[order], place[order]
        new = np.ones(len(mark), dtype=bool)
        new[1:] = mark[1:] != mark[:-1]
        starts = np.flatnonzero(new)
        last = (np.append(starts[1:], len(mark)) - 1)[:len(starts)]
        first = starts[np.argsort(place[starts])]
        last = last[np.argsort(place[starts])]
        self.mark, self.first_id, self.place = mark[first], owner[first], place[first]
        self.in_several, self.once = owner[last] != self.first_id, last == first


def _fingerprints(n_buckets: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A row of a unit for each bucket, with fingerprints in order of place: ids then repeat and pack well."""
    def fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for unit, ids, sizes, texts in zip(batch["unit"], batch["ids"], batch["sizes"], batch["texts"]):
                found = Windows(ids, _unpack(sizes, texts))
                bucket = bucket_of(found.mark, n_buckets)
                order = np.argsort(bucket, kind="stable")
                bucket, mark, first_id = bucket[order], found.mark[order].view(np.int64), found.first_id[order]
                edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
                rows = [(int(bucket[a]), unit, mark[a:b], first_id[a:b]) for a, b in zip(edges, edges[1:])]
                yield pd.DataFrame(rows, columns=["bucket", "unit", "marks", "ids"])
    return fingerprints


def bucket_of(mark: np.ndarray, n_buckets: int) -> np.ndarray:
    """Equal ranges of the fingerprints, numbered from 0."""
    return ((mark >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int64)


def _known_earlier(bucket: pd.DataFrame) -> pd.DataFrame:
    """For each unit, one bit for every fingerprint: whether a smaller id of another unit has it."""
    marks, ids = np.concatenate(bucket["marks"].to_list()), np.concatenate(bucket["ids"].to_list())
    order = np.lexsort((ids, marks))
    new = np.ones(len(marks), dtype=bool)
    new[1:] = marks[order][1:] != marks[order][:-1]
    first = ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    earlier = np.empty(len(marks), dtype=bool)
    earlier[order] = first < ids[order]
    ends = np.cumsum([len(m) for m in bucket["marks"]])[:-1]
    return pd.DataFrame({"unit": bucket["unit"], "bucket": bucket["bucket"], "size": bucket["marks"].map(len),
                         "bits": [np.packbits(part).tobytes() for part in np.split(earlier, ends)]})


def locate(windows: Windows, earlier: np.ndarray, ids: np.ndarray, ends: np.ndarray, shard_words: int) -> np.ndarray:
    """Which words of a unit lie in a phrase that an earlier document holds.

    ``earlier`` tells for each window whether a smaller id of another unit holds it.
    """
    recurs = np.flatnonzero(earlier | windows.in_several)
    place, once = windows.place[recurs], windows.once[recurs]
    # Documents after this one repeat the phrase.
    known_to = np.where(earlier, windows.first_id - 1, windows.first_id)[recurs]
    new = np.ones(len(recurs), dtype=bool)
    new[1:] = (np.diff(place) != 1) | ~once[1:] | ~once[:-1]
    first = np.flatnonzero(new)
    place, known_to = place[first], known_to[first]
    length = np.diff(first, append=len(recurs)) + WINDOW_WORDS - 1

    # A word is two letters from two small alphabets, which keeps the automata's nodes narrow.
    base = max(2, int(np.ceil(np.sqrt(len(windows.vocabulary)))))
    letters = np.empty(2 * len(windows.numbers), dtype=np.uint32)
    letters[::2] = 0x10000 + windows.numbers // base
    letters[1::2] = 0x10000 + base + windows.numbers % base
    text = letters.tobytes().decode("utf-32-le")
    change = np.zeros(len(windows.numbers) + 1, dtype=np.int64)
    shard = np.cumsum(length) // shard_words
    for number in np.unique(shard):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i in np.flatnonzero(shard == number).tolist():
            automaton.add_word(text[2 * place[i]:2 * (place[i] + length[i])], i)
        automaton.make_automaton()
        for doc, (start, end) in enumerate(zip([0, *ends.tolist()], ends.tolist())):
            if end - start >= WINDOW_WORDS:
                hits = np.array(list(automaton.iter(text[2 * start:2 * end])), dtype=np.int64).reshape(-1, 2)
                hits = hits[known_to[hits[:, 1]] < ids[doc]]
                after = start + hits[:, 0] // 2 + 1
                np.add.at(change, after - length[hits[:, 1]], 1)
                np.add.at(change, after, -1)
    return np.cumsum(change[:-1]) > 0


def _remove(n_buckets: int, shard_words: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, sizes, texts, known in zip(batch["ids"], batch["sizes"], batch["texts"], batch["known"]):
                words = _unpack(sizes, texts)
                found = Windows(ids, words)
                earlier = np.zeros(len(found.mark), dtype=bool)
                order = np.argsort(bucket_of(found.mark, n_buckets), kind="stable")
                parts = sorted((k["bucket"], k["size"], k["bits"]) for k in (() if known is None else known))
                if parts:
                    earlier[order] = np.concatenate([np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=size)
                                                     for _, size, bits in parts])
                ends = np.cumsum([len(w) for w in words])
                removed = locate(found, earlier, ids, ends, shard_words)
                rows = []
                for doc, end in enumerate(ends.tolist()):
                    gone = removed[end - len(words[doc]):end]
                    kept = [w for w, out in zip(words[doc], gone.tolist()) if not out] if gone.any() else words[doc]
                    rows.append((len(words[doc]), int(gone.sum()), b" ".join(kept).decode()))
                out = pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])
                out.insert(0, "doc_id", pd.Series(ids, dtype="Int64").mask(ids == NO_ID))
                yield out
    return remove


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   unit_chars: int = UNIT_CHARS, bucket_windows: int = BUCKET_WINDOWS,
                   shard_words: int = SHARD_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` of every document, without what earlier documents hold.

    A word is a run of characters other than ASCII white space. Every word inside a window of
    thirteen words that also stands in a document with a smaller id is removed; what is left is
    joined by single spaces. Windows are judged on the given texts, so a passage that occurs in
    many documents stays in the first. Null texts have no words. Repeated rows with equal ids
    don't count as earlier than each other; rows without an id come after all others.

    Windows of different units are compared by fingerprints of 64 bits: at ten million million
    windows, about one in a million is taken for another.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    units = saved(rows.mapInPandas(_pack(unit_chars), UNIT), "passage_units")
    n_windows = units.agg(F.sum("n_words")).first()[0] or 0
    n_buckets = max(1, -(-n_windows // bucket_windows))
    marks = units.mapInPandas(_fingerprints(n_buckets), "bucket long, unit long, marks array<long>, ids array<long>")
    known = marks.groupBy("bucket").applyInPandas(_known_earlier, "unit long, bucket long, size int, bits binary")
    known = known.groupBy("unit").agg(F.collect_list(F.struct("bucket", "size", "bits")).alias("known"))
    return units.join(known, "unit", "left").select("ids", "sizes", "texts", "known").mapInPandas(
        _remove(n_buckets, shard_words), "doc_id long, n_words long, n_removed long, text string")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document after removing passages that earlier ones hold."""
    left = remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))
