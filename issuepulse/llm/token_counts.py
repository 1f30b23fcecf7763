"""Count word pieces without building them.

Greedy longest-match splits a word into the longest vocabulary entries from left to right.
Here the vocabulary is a trie whose nodes carry a failure link: where to go on, and how many
pieces are complete by then, once the next character fits nowhere. One pass over a
word's bytes then gives the number of pieces, whatever their lengths.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuepulse.sources.tables import read_table

WORD_END = 256
# Words, single digits and runs of other signs; white space only separates.
PIECES_OF_TEXT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
CACHED_WORDS = 300_000


def byte_of_sign() -> dict[str, int]:
    """The bytes that the signs of a byte-level vocabulary stand for.

    Printable Latin-1 signs stand for themselves; the other bytes, in order, are written
    with the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_vocabulary(path: str, word_end: str = "</w>") -> list[tuple[int, ...]]:
    """The entries of a byte-level tokenizer file, as bytes; ``word_end`` becomes ``WORD_END``."""
    with open(path, encoding="utf-8") as f:
        tokens = json.load(f)["model"]["vocab"]
    sign, out = byte_of_sign(), []
    for token in tokens:
        ends = token.endswith(word_end) and token != word_end
        body = token[:-len(word_end)] if ends else token
        if all(c in sign for c in body):
            out.append(tuple(sign[c] for c in body) + (WORD_END,) * ends)
    return out


class PieceCounter:
    """Longest-match automaton over symbols 0 to 256."""

    def __init__(self, vocabulary: Iterable[tuple[int, ...]]):
        self.next: list[dict[int, int]] = [{}]
        whole = [False]
        for entry in vocabulary:
            node = 0
            for symbol in entry:
                if symbol not in self.next[node]:
                    self.next[node][symbol] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                node = self.next[node][symbol]
            whole[node] = node > 0
        # fail[v]: the node for what is left of v's symbols after its complete pieces, -1
        # if they can't all be split; popped[v]: the number of those pieces.
        self.fail, self.popped = [-1] * len(self.next), [0] * len(self.next)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for symbol, node in self.next[parent].items():
                queue.append(node)
                if whole[node]:
                    self.fail[node], self.popped[node] = 0, 1
                    continue
                at, n = self.fail[parent], self.popped[parent]
                while at >= 0 and symbol not in self.next[at]:
                    n += self.popped[at]
                    at = self.fail[at]
                if at >= 0:
                    self.fail[node], self.popped[node] = self.next[at][symbol], n

    def count(self, symbols: Iterable[int]) -> int:
        """Pieces of one word; a word that can't be split counts as one unknown piece."""
        at = n = 0
        for symbol in symbols:
            while symbol not in self.next[at]:
                n += self.popped[at]
                at = self.fail[at]
                if at < 0:
                    return 1
            at = self.next[at][symbol]
        while at > 0:
            n += self.popped[at]
            at = self.fail[at]
        return n if at == 0 else 1


def _counts(counter: PieceCounter) -> Callable[[Iterator[pd.Series]], Iterator[pd.Series]]:
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, int] = {}
        for texts in batches:
            out = []
            for text in texts:
                total = 0
                for word in PIECES_OF_TEXT.findall((text or "").lower()):
                    n = known.get(word)
                    if n is None:
                        if len(known) >= CACHED_WORDS:
                            known.clear()
                        n = known[word] = counter.count((*word.encode("utf-8", "replace"), WORD_END))
                    total += n
                out.append(total)
            yield pd.Series(out, dtype="int64")
    return count


def token_count(text: Column | str, vocabulary_path: str) -> Column:
    """Number of word pieces in a text, by the vocabulary of a byte-level tokenizer file.

    The file is read once, where the job is built, and its entries go to the tasks.
    A null or empty text has 0.
    """
    counter = PieceCounter(read_vocabulary(vocabulary_path))
    return F.pandas_udf(_counts(counter), "long")(text)


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Word pieces of every document: ``doc_id, n_tokens``.

    Without a path, the vocabulary is ``word_bpe_49k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_table(spark, tables_dir, "documents").select("doc_id", token_count("text", path).alias("n_tokens"))
