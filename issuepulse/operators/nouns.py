"""Nouns out of compounds, and a noun lexicon learned from headlines.

Korean headlines write compounds without spaces. A word then is a lattice: every lexicon
entry inside it is an edge, and the best path takes the entries that make it up. Entries are
found by a join, so the lexicon may be of any size, and the path is worked out by a Spark
expression over the word's few edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuepulse.functions.text import PARTICLES, particle_stem, title_words

# Best covers of a word's end from each place on, found from the last place to the first. A
# cover is worth its letters, then few entries, then an entry here, then a long one. ``best``
# keeps the covers that an entry can lead to, ``step`` the length of the entry taken at each
# place, 0 for none.
_STEPS = """
aggregate(sequence(length({run}) - 1, 0, -1),
  named_struct('best', array(named_struct('letters', 0, 'entries', 0)), 'step', cast(array() as array<int>)),
  (s, at) -> transform(
    array(array_min(concat(
      array(named_struct('a', -s.best[0].letters, 'b', s.best[0].entries, 'c', 0)),
      transform(coalesce(try_element_at({edges}, at), cast(array() as array<int>)),
                n -> named_struct('a', -(n + s.best[n - 1].letters), 'b', 1 + s.best[n - 1].entries, 'c', -n))))),
    p -> named_struct('best', slice(concat(array(named_struct('letters', -p.a, 'entries', p.b)), s.best), 1, {longest}),
                      'step', concat(array(-p.c), s.step)))[0]).step
"""

# The entries along the path: places inside an entry are passed over.
_PATH = """
aggregate({steps}, named_struct('at', 0, 'inside', 0, 'nouns', cast(array() as array<string>)),
  (s, n) -> named_struct('at', s.at + 1, 'inside', if(s.inside > 0, s.inside, n) - if(s.inside > 0 or n > 0, 1, 0),
    'nouns', if(s.inside = 0 and n > 0, concat(s.nouns, array(substring({run}, s.at + 1, n))), s.nouns))).nouns
"""


def compound_nouns(runs: DataFrame, row_keys: Sequence[str], lexicon: DataFrame, run_col: str = "run") -> DataFrame:
    """``row_keys``, ``run_col`` and ``nouns``, the list of each run's nouns in order.

    The nouns are the non-overlapping lexicon entries that cover most of the run; of equal
    covers that with fewest entries, then the one whose first different entry starts earlier,
    then is longer. What lies between them gives nothing. A run without any entry is one
    noun: itself, less one trailing particle. ``row_keys`` must identify a run's row.
    """
    known = lexicon.where(F.length("noun") > 0).select(F.col("noun").alias("_part")).distinct()
    longest = known.agg(F.max(F.length("_part"))).first()[0] or 1
    run = F.col(run_col)
    distinct = runs.select(run_col).distinct()
    starts = distinct.select(run_col, F.explode(F.sequence(F.lit(0), F.length(run) - 1)).alias("_at"))
    parts = starts.select(run_col, "_at", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), F.length(run) - F.col("_at")))).alias("_n"))
    parts = parts.withColumn("_part", F.substring(run, F.col("_at") + 1, F.col("_n")))
    edges = (parts.join(known, "_part").groupBy(run_col, "_at").agg(F.collect_list("_n").alias("_n"))
             .groupBy(run_col).agg(F.map_from_entries(F.collect_list(F.struct("_at", "_n"))).alias("_edges")))
    found = (edges.withColumn("_steps", F.expr(_STEPS.format(run=f"`{run_col}`", edges="_edges", longest=longest)))
             .select(run_col, F.expr(_PATH.format(run=f"`{run_col}`", steps="_steps")).alias("_nouns")))
    plain = F.array(F.coalesce(particle_stem(run), run))
    return runs.join(found, run_col, "left").select(*row_keys, run_col, F.coalesce("_nouns", plain).alias("nouns"))


def learned_nouns(news: DataFrame, min_particles: int = 3) -> DataFrame:
    """``noun, particles, occurrences``: what headlines use as a noun, without a lexicon.

    A string of two syllables or more is a noun if at least ``min_particles`` different
    particles follow it in some word. ``occurrences`` counts the words that are the noun, with
    or without a particle, in all distinct headlines.
    """
    titles = news.select("title").where(F.col("title").isNotNull()).distinct()
    words = (titles.select(F.explode(title_words("title")).alias("word")).where(~F.col("word").rlike("[a-zA-Z]"))
             .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    # A word tells for every noun it may hold: itself, and itself less each particle it ends with.
    word = F.col("word")
    readings = [F.struct(word.alias("noun"), F.lit(None).cast("string").alias("particle"))] + [
        F.when(word.endswith(p), F.struct(F.expr(f"left(word, length(word) - {len(p)})").alias("noun"), F.lit(p).alias("particle")))
        for p in PARTICLES]
    read = words.select("n", F.explode(F.array_compact(F.array(*readings))).alias("r")).select("n", "r.*")
    return (read.where(F.length("noun") >= 2).groupBy("noun")
            .agg(F.count("particle").alias("particles"), F.sum("n").alias("occurrences"))
            .where(F.col("particles") >= min_particles))
