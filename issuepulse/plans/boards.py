"""Frequent-words boards: what each category's headlines say most, right now.

The board counts the words of every headline of the trailing day, counting
the last three hours three times, and keeps each category's top 20. The
variants change the window, the boost, the word rule or the shape of the
result; all share one scan of the news table with the time bounds pushed to
Parquet and a single aggregation shuffle before the ranking.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuepulse.functions.text import strip_tags, title_words
from issuepulse.functions.timefns import DAY, DEFAULT_AS_OF, RECENT, to_instant, ts_lit
from issuepulse.operators.analyser import analyser_tokenizer, particle_nouns
from issuepulse.operators.common import top_k
from issuepulse.operators.keywords import nest_keywords, rank_counts, word_counts
from issuepulse.operators.nouns import compound_nouns, learned_nouns
from issuepulse.operators.sliding import sliding_word_counts
from issuepulse.operators.tokens import explode_topic_tokens, lexicon_nouns, stopword_set
from issuepulse.operators.windows import daily_weighted, recency_weight, recency_weighted, trailing_rows
from issuepulse.session import run_folder
from issuepulse.sources.sinks import write_json_records, write_table
from issuepulse.sources.tables import read_table

POLITICS = "정치"

# Named view of the trailing day; the bounds are bound parameters, which
# Catalyst folds into literals and pushes to the scan.
TRAILING_DAY_SQL = """
SELECT id, title, article_written_at, scraped_at, category
FROM {source}
WHERE article_written_at >= :as_of - make_dt_interval(0, :window_hours)
  AND article_written_at < :as_of
"""


def trailing_day_news(spark: SparkSession, tables_dir: str,
                      as_of: dt.datetime | str = DEFAULT_AS_OF, window_hours: int = 24,
                      view: str = "trailing_day_news") -> DataFrame:
    """News rows of the ``window_hours`` before ``as_of``, as the SQL view ``view``."""
    read_table(spark, tables_dir, "news").createOrReplaceTempView("issuepulse_news")
    day = spark.sql(TRAILING_DAY_SQL.format(source="issuepulse_news"),
                    args={"as_of": to_instant(as_of), "window_hours": window_hours})
    day.createOrReplaceTempView(view)
    return spark.table(view)


def recency_weighted_titles(spark: SparkSession, tables_dir: str,
                            as_of: dt.datetime | str = DEFAULT_AS_OF,
                            window: dt.timedelta = DAY, recent: dt.timedelta = RECENT) -> DataFrame:
    """``(category, title, weight)`` per row of the day; recent rows weigh 3."""
    return recency_weighted(read_table(spark, tables_dir, "news"), as_of, window, recent)


def trailing_word_counts(spark: SparkSession, tables_dir: str,
                         as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Weighted count of every headline word per category, without a cut."""
    weighted = recency_weighted(read_table(spark, tables_dir, "news"), as_of)
    return word_counts(weighted)


def board(news: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF, top: int = 20,
          window: dt.timedelta = DAY, recent: dt.timedelta = RECENT, boost: int = 3,
          category: str | None = None, tokenizer=None) -> DataFrame:
    """``(category, rank, keyword, counts)``: the top words of each category."""
    weighted = recency_weighted(news, as_of, window, recent, boost, category)
    counts = word_counts(weighted) if tokenizer is None else word_counts(weighted, tokenizer)
    return rank_counts(counts, top)


def frequent_words(spark: SparkSession, tables_dir: str,
                   as_of: dt.datetime | str = DEFAULT_AS_OF, top: int = 20,
                   category: str | None = None) -> DataFrame:
    """Each category's top words over the trailing day, last 3 hours three times.

    ``category`` asks for one category's board only.
    """
    return board(read_table(spark, tables_dir, "news"), as_of, top, category=category)


def keyword_articles(spark: SparkSession, tables_dir: str,
                     as_of: dt.datetime | str = DEFAULT_AS_OF, top: int = 20) -> DataFrame:
    """``(category, rank, keyword, url, title, article_written_at)``: the news behind each board word.

    Lists every article of the day whose headline holds the word, once per URL, in the
    version stored last (then the greatest title, then the latest publish time).
    """
    news = read_table(spark, tables_dir, "news")
    version = F.struct("scraped_at", "title", "article_written_at").alias("version")
    mentions = trailing_rows(news, as_of).select(
        "category", "url", version, F.explode(F.array_distinct(title_words("title"))).alias("keyword"))
    found = mentions.join(board(news, as_of, top), ["category", "keyword"])
    return (found.groupBy("category", "rank", "keyword", "url").agg(F.max("version").alias("version"))
            .select("category", "rank", "keyword", "url", "version.title", "version.article_written_at"))


def keyword_article_hours(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str = DEFAULT_AS_OF,
                          top: int = 20) -> DataFrame:
    """``(category, rank, keyword, hour, articles)``: how many articles each hour brought to a board word.

    Every board word has a row for each of the 24 hours before ``as_of``, also those without articles.
    """
    as_of = to_instant(as_of)
    hours_ago = F.floor((F.unix_micros(F.lit(as_of)) - 1 - F.unix_micros("article_written_at")) / 3_600_000_000)
    counts = keyword_articles(spark, tables_dir, as_of, top).groupBy("category", "rank", "keyword").agg(
        *[F.count_if(hours_ago == h).alias(f"h{h}") for h in range(24)])
    hours = F.array(*[F.struct(F.lit(as_of - dt.timedelta(hours=h + 1)).alias("hour"), F.col(f"h{h}").alias("articles"))
                      for h in range(24)])
    return counts.select("category", "rank", "keyword", F.explode(hours).alias("h")).select(
        "category", "rank", "keyword", "h.hour", "h.articles")


def rising_nouns_daily(spark: SparkSession, tables_dir: str, first: dt.date | str = "2026-03-09",
                       last: dt.date | str = "2026-03-31", top: int = 20) -> DataFrame:
    """``(as_of, category, rank, keyword, today, before, score)``: nouns in far more articles than usual.

    ``today`` counts the articles of the day before the midnight ``as_of``, ``before`` those of
    the seven days before that. ``score`` is the rise over the daily average, in units of the
    spread that chance alone would give.
    """
    first_day, last_day = (F.unix_date(F.lit(str(d)).cast("date")) for d in (first, last))
    day = F.unix_date(F.to_date("article_written_at"))
    words = (read_table(spark, tables_dir, "news").where((day >= first_day - 8) & (day < last_day))
             .select("category", "url", day.alias("day"), F.explode(F.array_distinct(title_words("title"))).alias("run")))
    nouns = lexicon_nouns(words.select("run").distinct(), (), read_table(spark, tables_dir, "noun_lexicon"))
    days = words.join(nouns, "run").groupBy("category", "noun", "url").agg(F.collect_set("day").alias("days"))
    # The midnights for which an article is of the day, or of the seven days before it.
    earlier = F.array_distinct(F.flatten(F.transform("days", lambda d: F.sequence(d + 2, d + 8))))
    counted = F.concat(F.transform("days", lambda d: F.struct((d + 1).alias("end"), F.lit(1).alias("new"))),
                       F.transform(earlier, lambda d: F.struct(d.alias("end"), F.lit(0).alias("new"))))
    counts = (days.select("category", F.col("noun").alias("keyword"), F.explode(counted).alias("c"))
              .where((F.col("c.end") >= first_day) & (F.col("c.end") <= last_day))
              .groupBy(F.col("c.end").alias("end"), "category", "keyword")
              .agg(F.sum("c.new").alias("today"), F.sum(1 - F.col("c.new")).alias("before")).where("today > 0"))
    usual = F.col("before") / 7
    scored = counts.withColumn("score", F.round((F.col("today") - usual) / F.sqrt(usual + 1), 6))
    ranked = top_k(scored, ["end", "category"], [F.desc("score"), F.asc("keyword")], top)
    return ranked.select(F.timestamp_seconds(F.col("end") * F.lit(86_400)).alias("as_of"), "category", "rank", "keyword",
                         "today", "before", "score")


def frequent_words_hour_boost(spark: SparkSession, tables_dir: str,
                              as_of: dt.datetime | str = DEFAULT_AS_OF, top: int = 20,
                              category: str = POLITICS) -> DataFrame:
    """One category only, and only the last hour counts three times."""
    return board(read_table(spark, tables_dir, "news"), as_of, top,
                 recent=dt.timedelta(hours=1), category=category)


def frequent_words_30_days(spark: SparkSession, tables_dir: str,
                           as_of: dt.datetime | str = DEFAULT_AS_OF, top: int = 20) -> DataFrame:
    """The board over the trailing 30 days, last 3 hours three times."""
    return board(read_table(spark, tables_dir, "news"), as_of, top, window=dt.timedelta(days=30))


def backfill_boards(news: DataFrame, first_end, last_end, slide: dt.timedelta,
                    top: int = 20, window: dt.timedelta = DAY,
                    recent: dt.timedelta = RECENT) -> DataFrame:
    """``(as_of, category, rank, keyword, counts)`` for every ``slide`` end."""
    counts = sliding_word_counts(news, first_end, last_end, slide, window, recent)
    counts = counts.withColumnRenamed("window_end", "as_of")
    return rank_counts(counts, top, keys=("as_of", "category"))


def frequent_words_daily(spark: SparkSession, tables_dir: str,
                         first: dt.datetime | str = "2026-03-02T00:00:00",
                         last: dt.datetime | str = "2026-03-31T00:00:00",
                         top: int = 20) -> DataFrame:
    """The board as it stood at each midnight from ``first`` to ``last``."""
    return backfill_boards(read_table(spark, tables_dir, "news"), first, last,
                           dt.timedelta(days=1), top)


def frequent_words_hourly(spark: SparkSession, tables_dir: str,
                          first: dt.datetime | str = "2026-03-01T01:00:00",
                          last: dt.datetime | str = "2026-03-31T00:00:00",
                          top: int = 20) -> DataFrame:
    """The board as it stood at the end of every hour from ``first`` to ``last``."""
    return backfill_boards(read_table(spark, tables_dir, "news"), first, last,
                           dt.timedelta(hours=1), top)


def period_word_boards(spark: SparkSession, tables_dir: str, first: dt.date | str = "2026-03-01",
                       last: dt.date | str = "2026-03-31", top: int = 20) -> DataFrame:
    """``(period_start, period_end, category, rank, keyword, counts)`` for all periods of whole days.

    Periods start and end at midnights from ``first`` to ``last``; every article counts once.
    Words are counted once a day. A word's running total then gives its count in every period,
    and each task passes on only the top of each board, so no board's words are shuffled.
    """
    first_day, last_day = (F.unix_date(F.lit(str(d)).cast("date")) for d in (first, last))
    day = F.unix_date(F.to_date("article_written_at"))
    t = F.col("article_written_at")
    news = read_table(spark, tables_dir, "news").where((t >= ts_lit(to_instant(str(first)))) & (t < ts_lit(to_instant(str(last)))))
    daily = (news.select("category", (day - first_day).alias("day"), F.explode(title_words("title")).alias("keyword"))
             .groupBy("category", "keyword", "day").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("category", "keyword").agg(F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("by_day")))
    # Element i is the word's count before day i.
    total = F.aggregate(
        F.sequence(F.lit(0), last_day - first_day - 1), F.array(F.lit(0).cast("long")),
        lambda sums, d: F.concat(sums, F.array(F.element_at(sums, -1) + F.coalesce(F.try_element_at("by_day", d), F.lit(0).cast("long")))))
    starts = daily.select("category", "keyword", total.alias("total")).select(
        "category", "keyword", "total", F.explode(F.sequence(F.lit(0), F.size("total") - 2)).alias("a"))
    counts = starts.select("category", "keyword", "total", "a", F.explode(F.sequence(F.col("a") + 1, F.size("total") - 1)).alias("b")).select(
        "category", "keyword", "a", "b", (F.get("total", "b") - F.get("total", "a")).alias("counts")).where("counts > 0")
    board = rank_counts(counts, top, keys=("a", "b", "category"))
    midnight = [F.timestamp_seconds((first_day + F.col(c)) * F.lit(86_400)) for c in ("a", "b")]
    return board.select(midnight[0].alias("period_start"), midnight[1].alias("period_end"), "category", "rank", "keyword", "counts")


def keyword_board_spans(spark: SparkSession, tables_dir: str,
                        first: dt.datetime | str = "2026-03-01T01:00:00",
                        last: dt.datetime | str = "2026-03-31T00:00:00",
                        top: int = 20) -> DataFrame:
    """Every unbroken stretch of hourly boards holding a word, with its best rank and peak.

    ``peak_as_of`` is the first board of the stretch with the highest count.
    """
    hour = F.unix_seconds("as_of") / 3600
    # Within a stretch the hour and the position grow together, so their difference is constant.
    position = F.row_number().over(Window.partitionBy("category", "keyword").orderBy("as_of"))
    boards = frequent_words_hourly(spark, tables_dir, first, last, top).withColumn("_stretch", hour - position)
    return (boards.groupBy("category", "keyword", "_stretch")
            .agg(F.min("as_of").alias("first_as_of"), F.max("as_of").alias("last_as_of"),
                 F.count(F.lit(1)).alias("hours"), F.min("rank").alias("best_rank"),
                 F.max("counts").alias("peak_counts"),
                 F.max_by("as_of", F.struct("counts", -F.unix_seconds("as_of"))).alias("peak_as_of"))
            .drop("_stretch"))


def frequent_words_cleaned(spark: SparkSession, tables_dir: str,
                           as_of: dt.datetime | str = DEFAULT_AS_OF, top: int = 20) -> DataFrame:
    """The board over topic tokens: cleansed, no one-letter words, no stopwords, lower case."""
    weighted = recency_weighted(read_table(spark, tables_dir, "news"), as_of)
    stop = stopword_set(read_table(spark, tables_dir, "stopwords"))
    tokens = explode_topic_tokens(weighted, stop, keys=("category", "weight"))
    counts = (tokens.groupBy("category", F.col("term").alias("keyword"))
              .agg(F.sum("weight").cast("long").alias("counts")))
    return rank_counts(counts, top)


def noun_counts(weighted: DataFrame, lexicon: DataFrame, keys: Sequence[str] = ("category",)) -> DataFrame:
    """Weighted noun counts per ``keys``, nouns by the lexicon rule.

    Words are counted first, so each distinct word is looked up once per ``keys``.
    """
    words = word_counts(weighted, keys=keys, term_col="run")
    return (lexicon_nouns(words, (*keys, "counts"), lexicon)
            .groupBy(*keys, F.col("noun").alias("keyword"))
            .agg(F.sum("counts").cast("long").alias("counts")))


def frequent_nouns(spark: SparkSession, tables_dir: str,
                   as_of: dt.datetime | str = DEFAULT_AS_OF, top: int = 20,
                   lexicon: DataFrame | None = None) -> DataFrame:
    """The board over nouns: longest lexicon prefix, else one particle stripped.

    ``lexicon`` takes the place of the stored one, for example that of ``noun_lexicon_learned``.
    """
    weighted = recency_weighted(read_table(spark, tables_dir, "news"), as_of)
    counts = noun_counts(weighted, lexicon or read_table(spark, tables_dir, "noun_lexicon"))
    return rank_counts(counts, top)


def compound_noun_board(news: DataFrame, lexicon: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF,
                        top: int = 20) -> DataFrame:
    """The board over every noun inside the headlines' words, also where words run together."""
    words = word_counts(recency_weighted(news, as_of), term_col="run")
    counts = (compound_nouns(words, ("category", "counts"), lexicon)
              .select("category", "counts", F.explode("nouns").alias("keyword"))
              .groupBy("category", "keyword").agg(F.sum("counts").cast("long").alias("counts")))
    return rank_counts(counts, top)


def noun_lexicon_learned(spark: SparkSession, tables_dir: str, min_particles: int = 3) -> DataFrame:
    """Nouns learned from all stored headlines, by the particles that follow them."""
    return learned_nouns(read_table(spark, tables_dir, "news"), min_particles)


def frequent_nouns_daily(spark: SparkSession, tables_dir: str,
                         first: dt.datetime | str = "2026-03-02T00:00:00",
                         last: dt.datetime | str = "2026-03-31T00:00:00",
                         top: int = 20) -> DataFrame:
    """The noun board as it stood at each midnight from ``first`` to ``last``."""
    keys = ("as_of", "category")
    weighted = daily_weighted(read_table(spark, tables_dir, "news"), first, last)
    return rank_counts(noun_counts(weighted, read_table(spark, tables_dir, "noun_lexicon"), keys), top, keys)


def frequent_words_custom_analyser(spark: SparkSession, tables_dir: str,
                                   as_of: dt.datetime | str = DEFAULT_AS_OF, top: int = 20,
                                   analyser: Callable[[str], list[str]] = particle_nouns
                                   ) -> DataFrame:
    """The board with a caller's analyser turning each tag-stripped headline into nouns.

    ``analyser`` is any Python callable from text to a list of nouns (for
    example a morphological analyser); it runs in Arrow batches on the
    executors. The default strips one trailing particle from each word.
    """
    return board(read_table(spark, tables_dir, "news"), as_of, top,
                 tokenizer=analyser_tokenizer(analyser))


def category_title_text(spark: SparkSession, tables_dir: str,
                        as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Each category's tag-stripped headlines of the boosted day as one text.

    A headline appears ``weight`` times in a row, ordered by publish time,
    URL and headline. The text is the input of a whole-text analyser; its size
    is bounded by one day of one category's headlines.
    """
    day = trailing_rows(read_table(spark, tables_dir, "news"), as_of)
    entries = day.where(F.col("title").isNotNull()).select("category", F.struct(
        F.col("article_written_at").alias("t"), F.col("url").alias("u"),
        strip_tags("title").alias("s"), recency_weight(as_of).alias("w")).alias("e"))
    grouped = entries.groupBy("category").agg(F.array_sort(F.collect_list("e")).alias("es"))
    text = F.array_join(F.transform("es", lambda e: F.array_join(F.array_repeat(e["s"], e["w"]), " ")), " ")
    return grouped.select("category", text.alias("text"))


def keyword_results_export(spark: SparkSession, tables_dir: str,
                           as_of: dt.datetime | str = DEFAULT_AS_OF, top: int = 20,
                           out_dir: str | None = None) -> DataFrame:
    """Publish the board as one nested record per category.

    Writes one JSON object per category to ``out_dir/json`` and the same rows
    to the keyword mart table ``out_dir/mart``; returns the mart as read back.
    ``out_dir`` defaults to a new folder below the shared checkpoint folder.
    """
    nested = nest_keywords(frequent_words(spark, tables_dir, as_of, top))
    out_dir = out_dir or run_folder(spark, "keyword_results_export")
    write_json_records(nested, os.path.join(out_dir, "json"))
    write_table(nested, os.path.join(out_dir, "mart"), mode="overwrite")
    return spark.read.parquet(os.path.join(out_dir, "mart"))
