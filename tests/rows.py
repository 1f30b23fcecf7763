"""Order-free comparison of result rows from Spark and DuckDB."""

import datetime as dt
import math

from pyspark.sql import Row


def norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Row):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((norm(k), norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def normalised(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, duck_rows, columns=None):
    spark_rows = normalised(spark_df.collect())
    expected = normalised(duck_rows)
    if columns is not None:
        assert spark_df.columns == columns
    assert len(spark_rows) == len(expected), (len(spark_rows), len(expected))
    for got, want in zip(spark_rows, expected):
        assert got == want, (got, want)
