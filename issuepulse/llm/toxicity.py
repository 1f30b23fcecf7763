"""Score documents for toxicity by their abusive terms and how these are used.

The terms are learned from labelled documents: beginnings of words that toxic documents hold
and others don't. They form a trie; walking a word through it with a Levenshtein automaton
also catches misspelled terms, in time that does not grow with the number of terms. Words
around a hit then tell quotation from abuse.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuepulse.llm.common import held_out, labelled_sample, text_slices
from issuepulse.llm.near_duplicates import prob_min_hash, weighted_shingles
from issuepulse.sources.tables import read_table

# Signs that stand for letters in disguised terms may be inside a word.
TERM = re.compile(r"\w(?:[\w@$*]*\w)?")
TOXIC_DOCUMENTS, CLEAN_DOCUMENTS = 2500, 5000
SHORTEST_TERM, SHORTEST_MISSPELLED = 4, 5
# A beginning is a term if documents tell this much for it: their number times the logarithm
# of how much more frequent it is in toxic ones.
LEAST_EVIDENCE = 20.0
WINDOW_CHARS = 60
CACHED_WORDS, CACHED_STATES = 50_000, 20_000
QUOTES = re.compile(r"[\"“”„«»‘’]")
# Words that report what someone else said, in the four languages of the corpus.
REPORTING = re.compile(
    r"\b(said|says|called|calls|quoted|wrote|word|term|sagte|nannte|schrieb|wort|"
    r"dit|appelé|écrit|mot|dijo|llamó|escribió|palabra)\b")
QUOTED_SHARE, REPORTED_SHARE, MISSPELLED_SHARE = 0.25, 0.6, 0.6


class TermAutomaton:
    """Finds the term that a word begins with, or that it misspells by one edit.

    A state is a set of trie nodes with the edits spent on the way there. Moves are worked
    out when first needed and kept, so common words cost one lookup a letter.
    """

    def __init__(self, terms: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.term = [""]
        for term in terms:
            node = 0
            for c in term:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.term.append("")
                node = self.children[node][c]
            self.term[node] = term
        self._forget()

    def _forget(self) -> None:
        """Start without states: rare words would add more and more of them."""
        self.states: list[dict[int, int]] = []
        self.numbers: dict[frozenset, int] = {}
        self.moves: list[dict[str, int]] = []
        self.exact: list[str] = []
        self.close: list[str] = []
        self.start = self._number({0: 0})

    def _number(self, nodes: dict[int, int]) -> int:
        for node in [n for n, edits in nodes.items() if edits == 0]:
            for child in self.children[node].values():  # a letter of the term is missing
                nodes.setdefault(child, 1)
        key = frozenset(nodes.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(nodes)
            self.moves.append({})
            self.exact.append(next((self.term[n] for n, e in nodes.items() if e == 0 and self.term[n]), ""))
            self.close.append(min((self.term[n] for n, e in nodes.items()
                                   if len(self.term[n]) >= SHORTEST_MISSPELLED), default=""))
        return self.numbers[key]

    def _move(self, state: int, c: str) -> int:
        nodes: dict[int, int] = {}
        for node, edits in self.states[state].items():
            for letter, child in self.children[node].items():
                spent = edits + (letter != c)  # the same letter, or another in its place
                if spent <= 1:
                    nodes[child] = min(spent, nodes.get(child, 2))
            if edits == 0:  # a letter too many
                nodes[node] = min(1, nodes.get(node, 2))
        self.moves[state][c] = number = self._number(nodes)
        return number

    def match(self, word: str) -> tuple[str, int] | None:
        """The term that the word begins with and its number of edits, 0 or 1.

        Misspelled terms keep their first letter.
        """
        if len(self.states) > CACHED_STATES:
            self._forget()
        state, close = self.start, ""
        for c in word:
            state = self.moves[state].get(c, -1) if c in self.moves[state] else self._move(state, c)
            if self.exact[state]:
                return self.exact[state], 0
            if not self.states[state]:
                break
            if not close and self.close[state][:1] == word[0]:
                close = self.close[state]
        return (close, 1) if close else None


def without_copies(texts: list[str], registers: int = 16) -> list[str]:
    """``texts`` without near copies of earlier ones, which would count the same evidence again."""
    sketches = np.zeros((0, registers), dtype=np.uint64)
    for part in text_slices(texts):
        text, shingle, _ = weighted_shingles(texts[part])
        sketch = prob_min_hash(text, shingle, np.ones(len(text)), len(texts[part]), registers)
        sketches = np.concatenate([sketches, sketch])
    first: dict[tuple[int, int], int] = {}
    kept = []
    for i, sketch in enumerate(sketches.tolist()):
        alike = Counter(first[key] for key in enumerate(sketch) if key in first)
        if not alike or max(alike.values()) < registers // 2:
            kept.append(texts[i])
            for key in enumerate(sketch):
                first.setdefault(key, i)
    return kept


def learn_terms(toxic: list[str], clean: list[str]) -> list[str]:
    """Beginnings of words that tell toxic documents from clean ones."""
    def beginnings(word: str) -> list[str]:
        return [word[:n] for n in range(SHORTEST_TERM, min(len(word), 16) + 1)]

    def of_text(text: str) -> set[str]:
        return {b for w in set(TERM.findall(text.lower())) for b in beginnings(w)}

    def evidence(n_toxic: int, n_clean: int) -> float:
        times = n_toxic / len(toxic) / ((n_clean + 0.5) / (len(clean) + 1))
        return n_toxic * math.log(times) if times > 10 else 0.0

    # Only beginnings with enough evidence are followed up, which keeps the sets of places few.
    documents = Counter(b for t in toxic for b in of_text(t))
    documents = {b: n for b, n in documents.items() if n >= 3 and evidence(n, 0) >= LEAST_EVIDENCE}
    in_clean = Counter(b for t in clean for b in of_text(t) if b in documents)
    after: dict[str, set[str]] = {b: set() for b, n in documents.items() if evidence(n, in_clean[b]) >= LEAST_EVIDENCE}
    for text in toxic:
        words = TERM.findall(text.lower())
        for previous, word in zip(["", *words], words):
            for b in beginnings(word):
                if b in after:
                    after[b].add(previous)
    # A passage that documents share repeats its words in the same places: count places.
    in_toxic = {b: min(documents[b], len(places)) for b, places in after.items()}
    good = {b for b, n in in_toxic.items() if evidence(n, in_clean[b]) >= LEAST_EVIDENCE}
    terms = set()
    for b in sorted(good, key=lambda b: (len(b), b)):
        if not any(b[:n] in good for n in range(SHORTEST_TERM, len(b))):
            # Go on while nearly all documents share the next letter.
            while more := [x for x in good if len(x) == len(b) + 1 and x[:-1] == b and in_toxic[x] >= 0.9 * in_toxic[b]]:
                b = more[0]
            terms.add(b)
    return sorted(terms)


def term_evidence(text: str, automaton: TermAutomaton, known: dict[str, tuple[str, int] | None],
                  ordinary: frozenset[str] = frozenset()) -> tuple[float, float]:
    """The strongest hit and the sum of all hits of a text.

    A hit counts 1, less if misspelled, quoted or reported. ``ordinary`` holds words that
    resemble a term but are in common use.
    """
    text = text.lower()
    hits = set()
    for word in set(TERM.findall(text)):
        if word not in known:
            if len(known) >= CACHED_WORDS:
                known.clear()
            known[word] = automaton.match(word)
        if known[word] and word not in ordinary:
            hits.add(word)
    strongest = total = 0.0
    for found in TERM.finditer(text) if hits else ():
        if found[0] in hits:
            before = text[max(0, found.start() - WINDOW_CHARS):found.start()]
            after = text[found.end():found.end() + WINDOW_CHARS]
            value = MISSPELLED_SHARE if (known.get(found[0]) or automaton.match(found[0]))[1] else 1.0
            if QUOTES.search(before) and QUOTES.search(after):
                value *= QUOTED_SHARE
            if REPORTING.search(before) or REPORTING.search(after):
                value *= REPORTED_SHARE
            strongest, total = max(strongest, value), total + value
    return strongest, total


class ToxicityModel:
    """Terms, and the weights that turn a document's hits into a probability."""

    def __init__(self, toxic: list[str], clean: list[str]):
        toxic, clean = without_copies(toxic), without_copies(clean)
        self.terms = learn_terms(toxic, clean) if toxic and clean else []
        automaton = TermAutomaton(self.terms)
        in_toxic, in_clean = (Counter(w for t in texts for w in set(TERM.findall(t.lower()))
                                      if (m := automaton.match(w)) and m[1]) for texts in (toxic, clean))
        # About as frequent in clean documents as in toxic ones, so not a misspelled term.
        self.ordinary = frozenset(w for w, n in in_clean.items() if 2 * n * len(toxic) >= in_toxic[w] * len(clean))
        known: dict = {}
        x = np.array([(1.0, *self._inputs(*term_evidence(t, automaton, known, self.ordinary)))
                      for t in toxic + clean]).reshape(-1, 3)
        y = np.array([1.0] * len(toxic) + [0.0] * len(clean))
        # What is expected before any document is seen: one plain hit is enough, a quoted one isn't.
        expected = np.array([-4.0, 4.0, 2.0])
        self.weights = expected.copy()
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ self.weights))
            slope = x.T @ (y - p) - (self.weights - expected)
            bend = (x * (p * (1 - p))[:, None]).T @ x + np.eye(3)
            self.weights += np.linalg.solve(bend, slope)

    @staticmethod
    def _inputs(strongest: float, total: float) -> tuple[float, float]:
        return strongest, math.log1p(total)

    def score(self, strongest: float, total: float) -> float:
        a, b = self._inputs(strongest, total)
        return 1 / (1 + math.exp(-(self.weights[0] + self.weights[1] * a + self.weights[2] * b)))


def _scores(model: ToxicityModel) -> Callable[[Iterator[pd.Series]], Iterator[pd.Series]]:
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton, known = TermAutomaton(model.terms), {}
        for texts in batches:
            yield pd.Series([model.score(*term_evidence(t or "", automaton, known, model.ordinary)) for t in texts],
                            dtype=float)
    return score


def fit_toxicity(docs: DataFrame, labels: DataFrame, keep: Column, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from at most ``TOXIC_DOCUMENTS`` and ``CLEAN_DOCUMENTS`` labelled documents where ``keep`` holds."""
    labels = labels.select(F.col(id_col).alias("labelled_id"), F.col(label_col).alias("toxic_label"))
    rows = docs.where(keep).join(labels, F.col(id_col) == F.col("labelled_id"))
    toxic, clean = (
        [t for t, _ in labelled_sample(rows, text_col, F.col("toxic_label"), most, F.col("toxic_label") == value,
                                       F.col(id_col))]
        for value, most in ((1, TOXIC_DOCUMENTS), (0, CLEAN_DOCUMENTS)))
    return ToxicityModel(toxic, clean)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; null and empty texts have no hit and score lowest."""
    return F.pandas_udf(_scores(model), "double")(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a third, chosen by id, is held out of the learning."""
    docs = read_table(spark, tables_dir, "documents")
    out = held_out("doc_id", 3, 1)
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"), ~out)
    scored = docs.select("doc_id", out.alias("held_out"), toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
