"""Readers for the stored tables.

Every table is read with its declared schema, so a file with a drifted schema
fails loudly instead of silently changing types. Filters and projections
written after ``read_table`` reach the Parquet scan (``PushedFilters`` and a
pruned ``ReadSchema``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from issuepulse.session import apply_session_settings
from issuepulse.sources.schemas import NEWS, SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str,
               fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema.

    Jobs derive dates from instants, so the session is set to UTC here.
    """
    apply_session_settings(spark)
    reader = spark.read.format(fmt).options(**(options or {}))
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.load(table_path(tables_dir, name))


def read_news(spark: SparkSession, path: str) -> DataFrame:
    """The news table partitioned by ``written_date`` that ``append_news`` writes to ``path``."""
    apply_session_settings(spark)
    return spark.read.schema(StructType([*NEWS.fields, StructField("written_date", DateType())])).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, in whatever file system Spark finds it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)
