"""Headline text rules, all as built-in Spark expressions (JVM side, codegen).

Titles are analysed as stored: no Unicode normalisation and, unless a rule
says so, no case folding. A null title stays null through every rule and then
contributes no words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bracketed tag: '[' up to the next ']', holding no ']' and no line feed.
TAG_SPAN = r"\[[^\]\n]*\]"

# A word: a maximal run of Hangul syllables or Latin letters.
LETTER_RUN = "[가-힣a-zA-Z]+"

# Everything that is not a Hangul syllable or a Latin letter.
NON_LETTER_RUN = "[^가-힣a-zA-Z]+"

# URL-like text: optional scheme, then host-like text with a dot and a
# two-to-six letter suffix, then path characters. Bare domains, e-mail
# addresses and 'end.Next' match as well.
URL_LIKE = r"((http|https)://)?[a-zA-Z0-9./?:@\-_=#]+\.[a-zA-Z]{2,6}[a-zA-Z0-9.&/?:@\-_=#]*"

# Korean particles that may trail a noun, as removed by the noun rule.
PARTICLES = ["은", "는", "이", "가", "을", "를", "에", "의", "도", "로", "으로", "와", "과",
             "에서", "까지", "마저"]

# The lazy stem takes the shortest prefix, so the longest particle is removed,
# and the stem must keep at least one character.
_PARTICLE_SPLIT = "^(.+?)(" + "|".join(sorted(PARTICLES, key=len, reverse=True)) + ")$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_tags(title: Column | str) -> Column:
    """Delete '[...]' tags, leftmost first; neighbours fuse, nothing is trimmed."""
    return F.regexp_replace(col_of(title), TAG_SPAN, "")


def remove_urls(text: Column | str) -> Column:
    """Replace each URL-like match with one space."""
    return F.regexp_replace(col_of(text), URL_LIKE, " ")


def cleanse(text: Column | str) -> Column:
    """Keep Hangul syllables and Latin letters: URLs out, other runs to one space.

    Replacing every run of other characters with a single space equals
    replacing each character with a space and then collapsing the spaces.
    """
    return F.regexp_replace(remove_urls(text), NON_LETTER_RUN, " ")


def words(text: Column | str) -> Column:
    """The maximal runs of Hangul syllables or Latin letters, in order."""
    return F.regexp_extract_all(col_of(text), F.lit(LETTER_RUN), 0)


def title_words(title: Column | str) -> Column:
    """Words of a headline once its tags are stripped (the frequent-words rule)."""
    return words(strip_tags(title))


def topic_words(title: Column | str) -> Column:
    """Candidate topic tokens: tags and URLs removed, runs longer than one letter.

    Stopwords are removed afterwards by a join (see ``operators.tokens``), and
    lower-casing happens after that, so a stopword match is case-sensitive.
    """
    runs = words(remove_urls(strip_tags(title)))
    return F.filter(runs, lambda w: F.length(w) > 1)


def particle_stem(run: Column | str) -> Column:
    """The run without its longest trailing particle, or null if none applies.

    A run that is itself a particle has nothing left, though it may end in a shorter one.
    """
    run = col_of(run)
    stem = F.regexp_extract(run, _PARTICLE_SPLIT, 1)
    return F.when((stem != "") & ~run.isin(PARTICLES), stem)


def normalise_query(text: Column | str) -> Column:
    """Search-query form: edge white space trimmed, inner runs to one space, lower case."""
    return F.lower(F.trim(F.regexp_replace(col_of(text), r"\s+", " ")))
