"""Boards as SQL table functions, for users who write SQL alone.

After ``register_boards`` a session answers, for any instant and one or all categories::

    SELECT * FROM word_board(TIMESTAMP '2026-03-31 00:00:00')
    SELECT * FROM noun_board(TIMESTAMP '2026-03-31 00:00:00', '정치', 5)
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf

from issuepulse.functions.text import LETTER_RUN, TAG_SPAN
from issuepulse.functions.timefns import DEFAULT_AS_OF, to_instant
from issuepulse.operators.analyser import particle_nouns
from issuepulse.sources.tables import read_table

# The words of a headline without its bracketed tags.
TITLE_WORDS_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION title_words(title STRING) RETURNS ARRAY<STRING>
RETURN regexp_extract_all(regexp_replace(title, r'{TAG_SPAN}', ''), r'{LETTER_RUN}', 0)
"""

# The words of the day before ``as_of`` by category, those of its last three hours counted three times.
BOARD_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {board}(as_of TIMESTAMP, one_category STRING DEFAULT NULL, top INT DEFAULT 20)
RETURNS TABLE (category STRING, rank INT, keyword STRING, counts BIGINT)
RETURN
  WITH day AS (
    SELECT category, {words} AS words,
           IF(article_written_at >= as_of - INTERVAL 3 HOURS, 3, 1) AS weight
    FROM {news}
    WHERE article_written_at >= as_of - INTERVAL 24 HOURS AND article_written_at < as_of
      AND (one_category IS NULL OR category = one_category)
  ),
  said AS (SELECT category, weight, explode(words) AS keyword FROM day),
  counted AS (SELECT category, keyword, sum(weight) AS counts FROM said GROUP BY category, keyword),
  ranked AS (
    SELECT category, row_number() OVER (PARTITION BY category ORDER BY counts DESC, keyword) AS rank, keyword, counts
    FROM counted
  )
  SELECT category, rank, keyword, counts FROM ranked WHERE rank <= top
"""


def register_boards(spark: SparkSession, news_view: str, analyser: Callable[[str], list[str]] = particle_nouns) -> None:
    """Register ``word_board`` and ``noun_board`` over the table or view ``news_view``.

    ``noun_board`` ranks what ``analyser`` finds in a headline without its tags; SQL can also call
    it as ``title_nouns``. A null headline has no words.
    """
    @pandas_udf("array<string>")
    def found(titles):
        return titles.map(lambda title: None if title is None else list(analyser(title)))

    spark.udf.register("title_nouns", found)
    spark.sql(TITLE_WORDS_SQL)
    spark.sql(BOARD_SQL.format(board="word_board", words="title_words(title)", news=news_view))
    spark.sql(BOARD_SQL.format(board="noun_board", words=f"title_nouns(regexp_replace(title, r'{TAG_SPAN}', ''))", news=news_view))


def boards_in_sql(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """``(category, keyword, word_rank, noun_rank)``: where the boards of words and of nouns differ, by one SQL query."""
    read_table(spark, tables_dir, "news").createOrReplaceTempView("issuepulse_board_news")
    register_boards(spark, "issuepulse_board_news")
    return spark.sql("""
        SELECT category, keyword, w.rank AS word_rank, n.rank AS noun_rank
        FROM word_board(:as_of) w FULL JOIN noun_board(:as_of) n USING (category, keyword)
        WHERE w.rank IS DISTINCT FROM n.rank""", args={"as_of": to_instant(as_of)})
