"""As-of join: each row gets the values that were in force at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.session import materialize


def as_of_join(rows: DataFrame, facts: DataFrame, key: str, at: str, values: Sequence[str], span: str = "day") -> DataFrame:
    """``rows`` with the ``values`` of the newest fact of the same ``key`` whose ``at`` is not later than the row's.

    Rows without such a fact or without a key get NULL. No key may have two facts with the same time. Both sides are put in one
    order of time, in which each fact is carried on to the rows after it: first within each ``span`` of time, then
    from span to span. So a key that holds a large part of all rows is still split over many groups.
    """
    fact, row = F.struct(*values).alias("fact"), F.struct(*rows.columns).alias("row")
    merged = rows.select(F.col(key).alias("key"), F.col(at).alias("at"), row, F.lit(None).alias("fact")).unionByName(
        facts.filter(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(at).alias("at"), F.lit(None).alias("row"), fact))
    merged = materialize(merged.withColumn("span", F.date_trunc(span, "at")), "merged-times")
    spans = merged.groupBy("key", "span").agg(F.max(F.when(F.col("fact").isNotNull(), F.struct("at", "fact"))).alias("newest"))
    before = Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("key", "span", F.max("newest").over(before)["fact"].alias("from_before"))
    within = Window.partitionBy("key", "span").orderBy("at", F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = merged.join(spans, ["key", "span"], "left").withColumn("now", F.coalesce(F.last("fact", ignorenulls=True).over(within), "from_before"))
    return carried.filter(F.col("row").isNotNull()).select("row.*", *[F.col("now")[name].alias(name) for name in values])
