"""Token lists for the topic model and nouns from a lexicon.

Both rules explode a headline into positioned runs, filter or map the runs
with joins against small lookup tables, and (where a list is wanted)
reassemble the list by position. The lookups are broadcast after a row-count
check; the reassembly groups by the same key the rows are already partitioned
on, so it adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuepulse.functions.text import cleanse, particle_stem, strip_tags, title_words, topic_words, words
from issuepulse.operators.analyser import analyser_tokenizer


def stopword_set(stopword_lines: DataFrame) -> DataFrame:
    """Distinct stopwords from raw lines: edges trimmed, blank lines dropped.

    Inner spaces and case are kept, so '그 외' stays one entry and 'The'
    differs from 'the'.
    """
    word = F.regexp_replace(F.col("word"), r"^\s+|\s+$", "")
    return (stopword_lines.select(word.alias("word"))
            .where(F.col("word").isNotNull() & (F.col("word") != ""))
            .distinct())


def explode_topic_tokens(docs: DataFrame, stopwords: DataFrame | None,
                         keys: Sequence[str], title_col: str = "title",
                         outer: bool = False) -> DataFrame:
    """One row per topic token: ``keys``, ``pos``, ``term`` (lower-cased).

    Tags and URL-like text are removed, one-letter runs dropped, then runs
    equal to a stopword (case-sensitive) are removed by a join, and only then is the token lower-cased. With ``outer`` a document without
    tokens keeps one row with null ``pos`` and ``term``.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    rows = docs.select(*keys, explode(topic_words(F.col(title_col))).alias("pos", "token"))
    if stopwords is not None:
        stop = stopwords.select(F.col("word").alias("token"))
        if outer:  # a document of stopwords only keeps its rows, without terms
            rows = rows.join(stop.withColumn("_stop", F.lit(True)), "token", "left")
            rows = rows.withColumn("token", F.when(F.col("_stop").isNull(), F.col("token")))
        else:
            rows = rows.join(stop, "token", "left_anti")
    return rows.select(*keys, "pos", F.lower("token").alias("term"))


def ordered_list(rows: DataFrame, keys: Sequence[str], value_col: str,
                 pos_col: str = "pos", name: str = "tokens") -> DataFrame:
    """Reassemble positioned values into one list per ``keys``; nulls skipped."""
    item = F.when(F.col(value_col).isNotNull(), F.struct(F.col(pos_col).alias("p"),
                                                           F.col(value_col).alias("v")))
    grouped = rows.groupBy(*keys).agg(F.array_sort(F.collect_list(item)).alias("_items"))
    return grouped.select(*keys, F.transform("_items", lambda e: e["v"]).alias(name))


def explode_runs(docs: DataFrame, keys: Sequence[str], title_col: str = "title",
                 outer: bool = False) -> DataFrame:
    """One row per word of a tag-stripped headline: ``keys``, ``pos``, ``run``."""
    explode = F.posexplode_outer if outer else F.posexplode
    return docs.select(*keys, explode(title_words(F.col(title_col))).alias("pos", "run"))


def lexicon_nouns(runs: DataFrame, row_keys: Sequence[str], lexicon: DataFrame,
                  run_col: str = "run") -> DataFrame:
    """Map each run to its noun; ``row_keys`` must identify a run's row.

    The noun is the run's longest prefix (possibly the run itself) found in the
    lexicon; else the run without its longest trailing particle, if something
    remains; else the run. Each run's prefixes are looked up in the broadcast
    lexicon and the longest hit is kept by an aggregation on ``row_keys``,
    which rows partitioned by a prefix of those keys satisfy without a shuffle.
    """
    lex = lexicon.select(F.col("noun").alias("_prefix"),
                                           F.lit(True).alias("_hit"))
    run = F.col(run_col)
    prefixes = runs.select(*row_keys, run_col,
                           F.explode(F.sequence(F.lit(1), F.length(run))).alias("_n"))
    prefixes = prefixes.withColumn("_prefix", F.substring(run, F.lit(1), F.col("_n")))
    hits = prefixes.join(lex, "_prefix", "left")
    longest = hits.groupBy(*row_keys, run_col).agg(
        F.max(F.when(F.col("_hit"), F.col("_n"))).alias("_longest"))
    noun = F.coalesce(F.substring(run, F.lit(1), F.col("_longest")), particle_stem(run), run)
    return longest.select(*row_keys, run_col, noun.alias("noun"))


def _noun_terms(nouns: DataFrame, stopwords: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Nouns of more than one letter that are no stopwords, in lower case."""
    rows = nouns.where(F.length("noun") > 1)
    if stopwords is not None:
        rows = rows.join(stopwords.select(F.col("word").alias("noun")), "noun", "left_anti")
    return rows.select(*keys, "pos", F.lower("noun").alias("term"))


def lexicon_terms(lexicon: DataFrame):
    """A term rule like ``explode_topic_tokens`` that gives nouns by ``lexicon_nouns``."""
    def explode(docs: DataFrame, stopwords: DataFrame | None, keys: Sequence[str]) -> DataFrame:
        runs = docs.select(*keys, F.posexplode(words(cleanse(strip_tags("title")))).alias("pos", "run"))
        return _noun_terms(lexicon_nouns(runs, (*keys, "pos"), lexicon), stopwords, keys)
    return explode


def analysed_terms(analyser: Callable[[str], list[str]]):
    """A term rule like ``explode_topic_tokens`` that gives the nouns a caller's analyser finds."""
    nouns = analyser_tokenizer(analyser)

    def explode(docs: DataFrame, stopwords: DataFrame | None, keys: Sequence[str]) -> DataFrame:
        found = docs.select(*keys, F.posexplode(nouns(cleanse(strip_tags("title")))).alias("pos", "noun"))
        return _noun_terms(found, stopwords, keys)
    return explode
