"""Declared schemas of every table the jobs read or write."""

from pyspark.sql import types as T

NEWS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("article_written_at", T.TimestampType()),
    T.StructField("scraped_at", T.TimestampType()),
    T.StructField("category", T.StringType()),
    T.StructField("hits", T.IntegerType()),
    T.StructField("comments", T.IntegerType()),
    T.StructField("url", T.StringType()),
])

NEWS_COLUMNS = [f.name for f in NEWS.fields]

CATEGORIES = T.StructType([
    T.StructField("category_code", T.IntegerType()),
    T.StructField("category", T.StringType()),
])

FEED_PAGES = T.StructType([
    T.StructField("page_key", T.StringType()),
    T.StructField("category_code", T.IntegerType()),
    T.StructField("scrap_time", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

STOPWORDS = T.StructType([T.StructField("word", T.StringType())])

NOUN_LEXICON = T.StructType([T.StructField("noun", T.StringType())])

TOPIC_WEIGHTS = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("topic", T.IntegerType()),
    T.StructField("term", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

SEARCH_LOG = T.StructType([
    T.StructField("search_id", T.LongType()),
    T.StructField("searched_at", T.TimestampType()),
    T.StructField("query", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age_band", T.StringType()),
])

KEYWORDS = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("keyword", T.StringType()),
])

TREND_RESPONSES = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS = {
    "news": NEWS,
    "news_updates": NEWS,
    "categories": CATEGORIES,
    "feed_pages": FEED_PAGES,
    "feed_refetches": FEED_PAGES,
    "stopwords": STOPWORDS,
    "noun_lexicon": NOUN_LEXICON,
    "topic_weights": TOPIC_WEIGHTS,
    "search_log": SEARCH_LOG,
    "keywords": KEYWORDS,
    "trend_responses": TREND_RESPONSES,
}
