"""Show how quality filters interact: what each one removes, depending on those that ran before it.

Every document is held against all filters once, and the documents of each part of the corpus are counted
by the set of filters that they fail. From that small table follows how many documents any coalition of
filters removes. The differences between coalitions say what each filter removes at any step of any order.
The fair share of a filter, its Shapley value, is the solution of a least-squares problem: the additive
removals that come closest to all coalitions', weighted by the Shapley kernel, with their sum fixed to what
all filters remove together. Its normal equations are solved in rational numbers, so shares are exact.

The filters: too short (A), few different words (B), many capitals (C), symbols (D), and copies of the text of
a document with a smaller id (E). A null text is an empty one. Rows that repeat an id are no copies of each
other, and a row without an id is no copy; each row counts. If labels repeat an id, one mark is enough. A part
without documents gives no rows, and neither does an empty table. Other columns may have any name.
"""

from __future__ import annotations

from fractions import Fraction
from functools import cache
from itertools import combinations, permutations
from math import comb, factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.session import materialize
from hearth.sources.tables import load

FILTERS = "ABCDE"
MIN_WORDS = 200
#: Different words, of a hundred.
MIN_DISTINCT_PERCENT = 50
#: Capital letters A-Z, of a hundred characters.
MAX_CAPITAL_PERCENT = 3


def failed_alone(text: Column, words: Column) -> Column:
    """A bit for each filter that a text fails by itself: 1 for A, 2 for B, 4 for C, 8 for D."""
    n = F.size(words)
    tests = (n < MIN_WORDS, 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * n,
             100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITAL_PERCENT * F.char_length(text), text.rlike("[#$%&*|]"))
    return sum((F.when(test, 1 << i).otherwise(0) for i, test in enumerate(tests)), F.lit(0))


def count_failures(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """(part, failed, n, good, toxic): documents by the set of filters they fail, and those marked good or toxic."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    read = docs.select(F.col("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), text.alias("text"))
    read = read.withColumn("words", F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)))
    rows = materialize(read.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), failed_alone(F.col("text"), F.col("words")).alias("failed")), "failed-filters")
    first = rows.filter("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.filter("quality = 1 or toxic = 1").groupBy("doc_id").agg(F.max(F.expr("int(quality <=> 1)")).alias("good"), F.max(F.expr("int(toxic <=> 1)")).alias("toxic"))
    copied = F.when(F.col("doc_id").isNotNull() & F.col("first").isNull(), 1 << FILTERS.index("E")).otherwise(0)
    return (rows.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
            .groupBy("part", (F.col("failed") + copied).alias("failed"))
            .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))


def solve(matrix: list[list[Fraction]], right: list[Fraction]) -> list[Fraction]:
    """The solution of a regular system of linear equations, by elimination."""
    rows = [[*row, value] for row, value in zip(matrix, right)]
    for i in range(len(rows)):
        pivot = next(j for j in range(i, len(rows)) if rows[j][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for j in range(len(rows)):
            if j != i and rows[j][i]:
                rows[j] = [x - rows[j][i] * y for x, y in zip(rows[j], rows[i])]
    return [row[-1] for row in rows]


@cache
def _kernel(n: int) -> list[tuple[int, Fraction]]:
    """Every coalition but the empty and the full one, as bits, with its weight."""
    return [(sum(1 << i for i in members), Fraction(n - 1, comb(n, size) * size * (n - size)))
            for size in range(1, n) for members in combinations(range(n), size)]


def shapley_values(removed: list[int]) -> list[Fraction]:
    """Fair shares of ``removed[-1]``, where ``removed[s]`` is what the coalition with bits ``s`` removes.

    Minimises the weighted squares of ``removed[s] - sum of the members' shares``, with the sum of all shares
    fixed to ``removed[-1]`` by a multiplier, which is the last unknown.
    """
    n = len(removed).bit_length() - 1
    matrix = [[sum((w for s, w in _kernel(n) if s >> i & s >> j & 1), Fraction(0)) for j in range(n)] + [Fraction(1)] for i in range(n)]
    right = [sum((w * removed[s] for s, w in _kernel(n) if s >> i & 1), Fraction(0)) for i in range(n)]
    return solve([*matrix, [Fraction(1)] * n + [Fraction(0)]], [*right, Fraction(removed[-1])])[:n]


def audit_part(cells: pd.DataFrame) -> pd.DataFrame:
    """Steps of every order of the filters over one part, given as its documents by failed filters."""
    everything = (1 << len(FILTERS)) - 1
    hit = (np.arange(everything + 1)[:, None] & cells["failed"].to_numpy()) != 0
    removed, good, toxic = ((hit * cells[name].to_numpy()).sum(1).tolist() for name in ("n", "good", "toxic"))
    total, orders = int(cells["n"].sum()), factorial(len(FILTERS))
    shares = [int(orders * share) for share in shapley_values(removed)]
    rows = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, own in enumerate(order, 1):
            after = before | 1 << own
            now = removed[after] - removed[before]
            rows.append((cells["part"].iat[0], "".join(FILTERS[i] for i in order), step, total - removed[after], now, removed[1 << own] - now,
                         removed[everything] - removed[everything ^ 1 << own], good[after] - good[before], toxic[after] - toxic[before], shares[own]))
            before = after
    return pd.DataFrame(rows, columns=["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"])


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """One row per part, order of the filters and step.

    ``kept`` documents are left after the step, ``removed`` ones go in it, and ``redundant`` ones fail its filter but
    went before. ``unique_fails`` fail only this filter. ``good_lost`` and ``toxic_lost`` count marked documents
    among the removed, and ``shapley`` is what the filter removes, summed over all orders.
    """
    return count_failures(docs, labels, part).groupBy("part").applyInPandas(
        audit_part, "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long")


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the filters over all documents, by language."""
    return audit_filters(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))
