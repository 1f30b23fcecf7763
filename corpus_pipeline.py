"""Turn a table of documents into a training mix.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)`` with the
documents that the step before it kept; all but the last return the columns of documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuepulse.llm.decontamination import drop_leaking
from issuepulse.llm.mixing import mix_sources
from issuepulse.llm.near_duplicates import drop_copies
from issuepulse.llm.secrets import redact_secrets
from issuepulse.llm.toxicity import fit_toxicity, toxicity_score
from issuepulse.sources.tables import read_table
from issuepulse.session import saved

REJECTED_TOXICITY = 0.7


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not toxic, by a model of the labelled ones."""
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"), F.lit(True))
    return docs.where(toxicity_score("text", model) < REJECTED_TOXICITY)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of exact and near copies."""
    return drop_copies(docs)


def reject_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaking(docs, read_table(spark, tables_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets replaced in their texts."""
    clean = docs.withColumn("text", redact_secrets("text"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Blocks of words from all sources, in the target proportions."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_copy),
    ("decontamination", reject_leaks),
    ("secrets", hide_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of the table ``documents``; each stage is saved before the next begins."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"corpus_{name}")
    return docs
