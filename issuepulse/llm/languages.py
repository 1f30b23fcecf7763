"""Label the languages of texts, also of texts that switch between languages.

The script of a word's letters narrows the languages it may belong to. Scores of its
character sequences then rate it in each of those, and a Viterbi pass with a price for
every switch labels the words, so a foreign name doesn't break a span but a quoted
paragraph gets its own.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuepulse.llm.common import held_out, mix, sample_of_each_label, text_slices
from issuepulse.sources.tables import read_table

LETTERS = re.compile(r"[^\W\d_]+")
# What texts are labelled when there is no language to learn.
UNKNOWN = "und"
BUCKETS = 1 << 16
NGRAMS = (1, 2, 3, 4)
SWITCH_PENALTY = 12.0
# Documents that a model learns from, at most, unless there are very many languages.
TRAINING_DOCUMENTS = 4000
# A language seen in a script in fewer of its words than this isn't expected there.
SCRIPT_SHARE = 0.005
NOT_IN_SCRIPT = -50.0
# First code points of script ranges; each range runs up to the next.
SCRIPTS = [("latin", 0x41), ("greek", 0x370), ("cyrillic", 0x400), ("armenian", 0x530), ("hebrew", 0x590),
           ("arabic", 0x600), ("indic", 0x900), ("thai", 0xE00), ("other", 0xE80), ("georgian", 0x10A0),
           ("hangul", 0x1100), ("other", 0x1200), ("latin", 0x1E00), ("greek", 0x1F00), ("other", 0x2000),
           ("kana", 0x3040), ("hangul", 0x3130), ("other", 0x3190), ("han", 0x3400), ("other", 0xA000),
           ("hangul", 0xAC00), ("other", 0xD7B0), ("han", 0x20000)]
SCRIPT_NAMES = sorted({name for name, _ in SCRIPTS})
SCRIPT_STARTS = np.array([start for _, start in SCRIPTS])
SCRIPT_NUMBERS = np.array([SCRIPT_NAMES.index(name) for name, _ in SCRIPTS])


def words_of(text: str) -> list[str]:
    """Lower-case runs of letters. Runs of number signs alone, such as fractions, aren't words."""
    return [w for w in LETTERS.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def word_ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character sequences of all words: word number and bucket."""
    points = code_points(" " + " ".join(words) + " ").astype(np.uint64)
    space = points == 32
    word_of = np.cumsum(space) - 1
    numbers, buckets = [], []
    for n in NGRAMS:
        size = max(0, len(points) - n + 1)
        gram, inner = np.full(size, n, dtype=np.uint64), np.zeros(size, dtype=bool)
        for j in range(n):
            gram = gram * np.uint64(0x100000001B3) + points[j:j + size]
            if n == 1 or 0 < j < n - 1:  # a sequence may begin or end with a word's edge only
                inner |= space[j:j + size]
        if n == 2:
            inner |= space[:size] & space[1:1 + size]
        # A sequence that starts at the edge before a word belongs to that word.
        numbers.append(word_of[:size][~inner])
        buckets.append((mix(gram[~inner]) % np.uint64(BUCKETS)).astype(np.int64))
    return np.concatenate(numbers), np.concatenate(buckets)


def word_scripts(words: list[str]) -> np.ndarray:
    first = np.array([ord(w[0]) for w in words], dtype=np.int64)
    return SCRIPT_NUMBERS[np.maximum(np.searchsorted(SCRIPT_STARTS, first, "right") - 1, 0)]


class LanguageModel:
    """Scores of words in each language, learned from texts of one language each."""

    def __init__(self, samples: list[tuple[str, str]]):
        self.languages = sorted({label for _, label in samples}) or [UNKNOWN]
        n = len(self.languages)
        grams, scripts = np.zeros((n, BUCKETS)), np.zeros((n, len(SCRIPT_NAMES)))
        for i, language in enumerate(self.languages):
            for part in text_slices(texts := [t for t, label in samples if label == language]):
                words = [w for t in texts[part] for w in words_of(t)]
                if words:
                    grams[i] += np.bincount(word_ngrams(words)[1], minlength=BUCKETS)
                    scripts[i] += np.bincount(word_scripts(words), minlength=len(SCRIPT_NAMES))
        share = (grams + 0.5) / (grams + 0.5).sum(axis=1, keepdims=True)
        self.grams = (np.log(share) - np.log(share).mean(axis=0)).astype(np.float32)
        seen = scripts / np.maximum(scripts.sum(axis=1, keepdims=True), 1)
        self.scripts = np.where((seen >= SCRIPT_SHARE) | (seen.max(axis=0) < SCRIPT_SHARE), 0.0, NOT_IN_SCRIPT)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """A row of scores, one for each language, for each word."""
        word, bucket = word_ngrams(words)
        scores = np.stack([np.bincount(word, g[bucket], len(words)) for g in self.grams], axis=1)
        # Sequences of a word overlap, so together they tell less than their sum.
        return scores / len(NGRAMS) + self.scripts.T[word_scripts(words)]


def best_labels(scores: np.ndarray, counts: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The labels of each text's words with the highest total score less switches.

    ``scores`` holds the words of all texts end to end, ``counts`` their numbers. All
    texts advance together, one word at a time.
    """
    order = np.argsort(-counts, kind="stable")
    starts, lengths = (np.cumsum(counts) - counts)[order], counts[order]
    came_from = np.zeros(scores.shape, dtype=np.int16)
    total = np.zeros((len(counts), scores.shape[1]))
    own = np.arange(scores.shape[1])
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), "left")  # texts longer than each step
    for t in range(longest):
        n = active[t]
        now, at = total[:n], starts[:n] + t
        best = now.argmax(axis=1)
        switched = now[np.arange(n), best] - penalty
        switch = now < switched[:, None]
        came_from[at] = np.where(switch, best[:, None], own)
        total[:n] = np.where(switch, switched[:, None], now) + scores[at]
    labels = np.zeros(len(scores), dtype=np.int64)
    state = total.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        at = starts[:n] + t
        labels[at] = state[:n]
        state[:n] = came_from[at, state[:n]]
    return labels


def _spans(model: LanguageModel) -> Callable[[Iterator[pd.Series]], Iterator[pd.Series]]:
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            texts, out = texts.fillna(""), []
            for part in text_slices(texts):
                found = [words_of(t) for t in texts.iloc[part]]
                counts = np.array([len(w) for w in found])
                words = np.empty(int(counts.sum()), dtype=object)
                words[:] = [w for of_text in found for w in of_text]
                if not len(words):
                    out += [[]] * len(found)
                    continue
                code, distinct = pd.factorize(words)
                labels = best_labels(model.word_scores(list(distinct))[code], counts)
                letters = np.array([len(w) for w in distinct])[code]
                text = np.repeat(np.arange(len(counts)), counts)
                new = np.ones(len(words), dtype=bool)
                new[1:] = (labels[1:] != labels[:-1]) | (text[1:] != text[:-1])
                first = np.flatnonzero(new)
                spans: list[list[dict]] = [[] for _ in found]
                begin = (np.cumsum(counts) - counts)[text[first]]
                for i, lang, at, n, size in zip(text[first], labels[first], first - begin,
                                                np.diff(np.append(first, len(words))),
                                                np.add.reduceat(letters, first)):
                    spans[i].append({"lang": model.languages[lang], "first_word": int(at),
                                     "n_words": int(n), "letters": int(size)})
                out += spans
            yield pd.Series(out, dtype=object)
    return label


def language_spans(text: Column | str, model: LanguageModel) -> Column:
    """Spans of one language: ``array<struct<lang, first_word, n_words, letters>>`` in text order.

    Words are runs of letters, numbered from 0. A text without letters has no span.
    """
    return F.pandas_udf(_spans(model), "array<struct<lang:string,first_word:int,n_words:int,letters:int>>")(text)


def fit_languages(docs: DataFrame, keep: Column, max_documents: int = TRAINING_DOCUMENTS, id_col: str = "doc_id",
                  text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from about ``max_documents`` labelled documents where ``keep`` holds, of every language.

    Without any, the model knows only the language ``und``.
    """
    return LanguageModel(sample_of_each_label(docs, text_col, F.col(lang_col), max_documents, keep, F.col(id_col)))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document: that of most letters, and their share as score.

    Of languages with as many letters, the last in code-point order is taken. Texts without
    letters are ``und`` with score 0, as are all texts' languages if no row has one to learn.
    A quarter of the documents, chosen by id, is held out of the learning.
    """
    docs = read_table(spark, tables_dir, "documents")
    out = held_out("doc_id", 4, 2)
    model = fit_languages(docs, ~out)
    spans = docs.select("doc_id", out.alias("held_out"), language_spans("text", model).alias("spans"))

    def letters_in(language: str) -> Column:
        return F.aggregate(F.filter("spans", lambda s: s["lang"] == language), F.lit(0), lambda n, s: n + s["letters"])

    letters = F.array(*[F.struct(letters_in(name).alias("letters"), F.lit(name).alias("lang"))
                        for name in model.languages])
    top = F.array_max(letters)
    total = F.aggregate("spans", F.lit(0), lambda n, s: n + s["letters"])
    return spans.select(
        "doc_id", "held_out", F.when(total > 0, top["lang"]).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(total > 0, top["letters"] / total).otherwise(0.0).alias("score"), F.size("spans").alias("n_spans"))
