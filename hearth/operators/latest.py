"""Current state: keep the first row per key under an explicit order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order``.

    Planned as ``row_number() = 1``, which Spark turns into a partial ``WindowGroupLimit`` before
    the shuffle and a final one after it: every map task forwards at most one row per key, so a
    key holding a large share of the rows never sends them all to one task.
    """
    rank = "__rank"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) == 1).drop(rank)
