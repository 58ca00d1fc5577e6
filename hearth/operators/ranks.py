"""Ranks over a whole table without putting all rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.session import materialize


def rank_all(df: DataFrame, value: str) -> DataFrame:
    """``df`` with ``n_higher`` and ``n_lower``: how many rows have a higher or a lower ``value``.

    Equal values are counted first, so each is ranked once, however many rows share it. The values are sorted over
    range partitions; a running sum within each and the totals of those before it give exact counts. Rows
    without a value are left out.
    """
    rows = df.filter(F.col(value).isNotNull())
    counts = rows.groupBy(F.col(value).alias("ranked_value")).agg(F.count(F.lit(1)).alias("n"))
    ranges = materialize(counts.repartitionByRange(F.desc("ranked_value")).withColumn("part", F.spark_partition_id()), "value-ranges")
    above = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("part").agg(F.sum("n").alias("total"))
    offsets = totals.select("part", F.coalesce(F.sum("total").over(above.orderBy("part")), F.lit(0)).alias("offset"), F.sum("total").over(Window.partitionBy()).alias("n_all"))
    higher = F.col("offset") + F.coalesce(F.sum("n").over(above.partitionBy("part").orderBy(F.desc("ranked_value"))), F.lit(0))
    ranked = ranges.join(offsets, "part").select("ranked_value", "n", "n_all", higher.alias("n_higher"))
    ranked = ranked.select("ranked_value", "n_higher", (F.col("n_all") - F.col("n_higher") - F.col("n")).alias("n_lower"))
    return rows.join(ranked, F.col(value) == F.col("ranked_value")).drop("ranked_value")
