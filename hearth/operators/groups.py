"""Group statistics attached back to rows, and child-to-parent comparisons.

Statistics are computed with a grouped aggregate (partial aggregation on the map side, so hot
groups are combined before the shuffle) instead of a whole-partition window, which would send
every row of a hot group to one task. The small per-group result is joined back; it is broadcast
only after its row count has been checked against a limit, and joined with a regular shuffle
join (with adaptive skew handling) otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest per-group result broadcast to every task (rows). Group tables here are per locality or
# per segment, which stay in the tens of thousands even for very large inputs.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(small: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(small)`` when it has at most ``max_rows`` rows, else ``small`` unchanged.

    The check runs ``small``, so use it on inputs that are cheap to count: configuration tables and
    aggregates over materialized tables. A lazily computed aggregate is better left to adaptive
    execution, which switches a join to broadcast from the measured size of its shuffle.
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left",
                 null_safe: bool = True) -> DataFrame:
    """Equi-join on same-named keys, keeping the left key columns.

    With ``null_safe`` a NULL key matches a NULL key (groups formed by NULL keep their values).
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    conds = [(left[k].eqNullSafe(renamed[f"__r_{k}"]) if null_safe else left[k] == renamed[f"__r_{k}"])
             for k in keys]
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__r_{k}" for k in keys])


def with_group_stats(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column],
                     max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Attach per-group aggregates (named by their aliases) to every row of the group."""
    stats = df.groupBy(*keys).agg(*aggs)
    return join_on_keys(df, broadcast_if_small(stats, max_broadcast_rows), keys, "left", null_safe=True)


def compare_to_parent(child: DataFrame, parent: DataFrame, keys: Sequence[str],
                      max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left join child groups to their parent group's values by plain equality.

    A NULL key never matches, so such a child keeps NULL parent values.
    """
    return join_on_keys(child, broadcast_if_small(parent, max_broadcast_rows), keys, "left", null_safe=False)
