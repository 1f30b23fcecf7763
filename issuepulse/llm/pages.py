"""Extract the main text of web pages.

A page is read as a sequence of blocks of words. Words score positive and the tags between
blocks negative; one linear scan finds the contiguous stretch with the highest sum. Elements
that are never main text by their tag, or by the weights that labelled pages give to their
names (menus, adverts, comments and the like), are left out wherever they stand.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuepulse.llm.page_examples import LABELLED_PAGES
from issuepulse.sources.tables import read_table

# Comments, elements whose content isn't prose, tags, and text; an unclosed one runs to the end.
PARTS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|head|noscript|template|svg|iframe|select|textarea|button)\b"
    r"(?:[^>]*/>|.*?(?:</\1\s*>|\Z))|<(/?)([a-zA-Z][\w:-]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|([^<]+|<)",
    re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
IDS = re.compile(r"""\bid\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
# Tags that tell by themselves that an element is around the main text. Others, such as lists
# and sections, hold text of either kind, so only the names of such elements count.
AROUND_TAGS = frozenset("aside footer form header nav".split())
# Blocks of running text. Inside the main text their names say what they are about, not what they are for.
TEXT_TAGS = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
# An element that weighs less than this is not part of the main text; one that weighs more
# than its opposite holds main text.
AROUND = -1.0
# Any tag costs this much, so that a stretch of many tags and few words doesn't pay.
TAG_COST = -0.1
# The edge of an element that marks the main text, so that short text beside it isn't taken in.
LANDMARKS, LANDMARK_COST = ("article", "main"), -10.0


def _names(tag: str, attributes: str, in_article: bool) -> list[str]:
    """What an element is known by: its tag and the words of its class, id and role."""
    tag = tag.lower()
    words = [w for found in NAMES.findall(attributes) for w in re.findall(r"[a-z]+", "".join(found).lower())]
    return [f"{tag} in article" if in_article and tag == "header" else tag, *(f".{w}" for w in words)]


def _elements(page: str) -> Iterator[tuple[str, object, object]]:
    """The page's parts: ``("open", tag, attributes)``, ``("close", tag, "")`` and ``("text", text, "")``."""
    for part in PARTS.finditer(page):
        if part[5]:
            yield "text", part[5], ""
        elif part[3]:
            yield ("close" if part[2] else "open"), part[3].lower(), part[4] or ""


def learn_weights(pages: list[str]) -> dict[str, float]:
    """Weights of tags and names: the log odds that a word inside such an element is main text."""
    inside, outside = defaultdict(int), defaultdict(int)
    total = [0, 0]
    for page in pages:
        stack: list[tuple[str, list[str], bool]] = []
        for kind, value, attributes in _elements(page):
            if kind == "open" and value not in EMPTY:
                main = (bool(stack) and stack[-1][2]) or bool(re.search(r"\bmain\b(?!\s*=|-)", str(attributes)))
                stack.append((value, _names(value, attributes, any(t in ("article", "main") for t, _, _ in stack)), main))
            elif kind == "close" and any(t == value for t, _, _ in stack):
                while stack.pop()[0] != value:
                    pass
            elif kind == "text" and stack:
                n, main = len(value.split()), stack[-1][2]
                total[main] += n
                for name in {x for _, names, _ in stack for x in names}:
                    (inside if main else outside)[name] += n
    usual = math.log((total[1] + 1) / (total[0] + 1))
    return {name: math.log((inside[name] + 1) / (outside[name] + 1)) - usual for name in {*inside, *outside}}


def _wrapping_forms(parts: list[tuple[str, object, object]]) -> set[int]:
    """Forms that hold over half of the page's words: such a form is there for the whole page."""
    total, open_, found = 0, [], {}
    for at, (kind, value, _) in enumerate(parts):
        if kind == "text":
            total += len(value.split())
        elif value == "form" and kind == "open":
            open_.append((at, total))
        elif value == "form" and open_:
            start, before = open_.pop()
            found[start] = total - before
    found.update({start: total - before for start, before in open_})
    return {start for start, words in found.items() if 2 * words > total}


def _telling_names(tag: str, names: list[str], attributes: str, weights: dict[str, float], inside: int) -> list[str]:
    """The names that tell what an element is for. In the main text, an id has to consist of known names."""
    if not inside:
        return names
    if tag in TEXT_TAGS:
        return []
    ids = [w for found in IDS.findall(attributes) for w in re.findall(r"[a-z]+", "".join(found).lower())]
    return names if all(f".{w}" in weights for w in ids) else [n for n in names if n[1:] not in ids]


def main_text(page: str, weights: dict[str, float]) -> str:
    """The main text, one line for each block; empty if the page has none."""
    stack: list[tuple[str, bool, bool]] = []
    opened: dict[str, int] = defaultdict(int)  # open elements of each tag
    parts = list(_elements(page))
    wrapping = _wrapping_forms(parts)
    around = inside = links = 0  # open elements that are not main text, that hold it, and links
    texts: list[list[str]] = [[]]  # of each block
    costs = [0.0]  # of the tag before each block
    plain, linked = [0], [0]  # words of each block, and its pieces of link text if it has no other text
    for number, (kind, value, attributes) in enumerate(parts):
        if kind == "text":
            if not around:
                text = html.unescape(value)
                texts[-1].append(text)
                plain[-1] += len(text.split())
                if inside or not links and any(c.isalnum() for c in text):
                    linked[-1] = -1
                elif links and linked[-1] >= 0 and not text.isspace():
                    linked[-1] += 1
            continue
        if value == "br" and not around:
            texts[-1].append(" ")
        cost = 0.0 if around else LANDMARK_COST if value in LANDMARKS else TAG_COST
        if kind == "open" and value not in EMPTY:
            tag, *names = _names(value, attributes, any(opened[t] for t in LANDMARKS))
            names = _telling_names(value, names, attributes, weights, inside)
            weight = sum(weights.get(n, 0.0) for n in ([tag] if tag in AROUND_TAGS and number not in wrapping else []) + names)
            block = value not in INLINE and value not in ("html", "body")
            aside = block and value not in LANDMARKS and weight < AROUND
            main = block and (value in LANDMARKS or weight > -AROUND)
            if not around and not aside:  # what is left out can't cost more
                cost += min(weight, 0.0)
            stack.append((value, aside, main))
            opened[value] += 1
            around, inside, links = around + aside, inside + main, links + (value == "a")
        elif kind == "close" and opened[value]:
            while True:
                tag, aside, main = stack.pop()
                opened[tag] -= 1
                around, inside, links = around - aside, inside - main, links - (tag == "a")
                if tag == value:
                    break
        elif kind == "close":
            cost = 0.0
        if value not in INLINE:
            texts.append([])
            costs.append(cost)
            plain.append(0)
            linked.append(0)
    best, start, total = (0.0, 0, 0), 0, 0.0
    for at, (cost, words, pieces) in enumerate(zip(costs, plain, linked)):
        total += cost
        if total <= 0:
            total, start = 0.0, at
        total += words + max(pieces, 0) * weights.get("a", 0.0)  # a menu, unless it stands in the main text
        if total > best[0]:
            best = (total, start, at + 1)
    lines = (" ".join("".join(parts).split()) for parts in texts[best[1]:best[2]])
    return "\n".join(line for line in lines if line)


def _main_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    weights = learn_weights(LABELLED_PAGES)
    for pages in batches:
        yield pd.Series([main_text(p or "", weights) for p in pages], dtype=object)


def page_text(page: Column | str) -> Column:
    """Main text of a page's HTML; empty for a null or empty page."""
    return F.pandas_udf(_main_texts, "string")(page)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", page_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
