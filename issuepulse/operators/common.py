"""Small helpers used by many operators: top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def top_k(df: DataFrame, partition_by: Sequence[str | Column], order_by: Sequence[Column],
          k: int | None, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each partition, by ``row_number``.

    With a constant ``k`` Spark plans a partial per-partition limit before the
    shuffle (``WindowGroupLimit``), so a group never sends more than
    ``k`` rows per input partition to its final task.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= k)
    return ranked
