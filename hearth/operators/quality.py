"""Declarative data-quality rules: evaluate, route to valid / quarantine, and count checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

FAILED = "failed_expectations"
FAILED_COUNT = "failed_expectation_count"
IS_VALID = "is_valid"


@dataclass(frozen=True)
class Rule:
    """A named predicate. A NULL predicate fails a required rule and passes an optional one."""

    name: str
    predicate: Column
    required: bool = True

    def passes(self) -> Column:
        return F.coalesce(self.predicate, F.lit(not self.required))


def required(name: str, predicate: Column) -> Rule:
    return Rule(name, predicate, True)


def optional(name: str, predicate: Column) -> Rule:
    return Rule(name, predicate, False)


def evaluate_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the failed rule names (in rule order), their count, and ``is_valid``.

    The names are joined from lists of one or none, as Spark compiles that. It interprets what a lambda function such as
    ``array_compact`` reads, and that takes in the cleaning of the tested columns. ``is_valid`` is the rules
    themselves, so a filter on it stops at the first that fails.
    """
    passes = [r.passes() for r in rules]
    names = F.flatten(F.array(*[F.when(ok, F.array().cast("array<string>")).otherwise(F.array(F.lit(r.name))) for r, ok in zip(rules, passes)]))
    return df.select("*", names.alias(FAILED), F.size(names).cast("int").alias(FAILED_COUNT), reduce(and_, passes, F.lit(True)).alias(IS_VALID))


def count_judged(evaluated: DataFrame, name: str = "judged") -> DataFrame:
    """Observe under ``name`` how many rows were judged and how many are valid; rows flow through unchanged.

    Rows are counted before any later filter. So a filter on the outcome stays above the columns that it tests, where Spark
    would otherwise work them out a second time below, in code too long to compile.
    """
    return evaluated.observe(name, F.count(F.lit(1)).alias("rows"), F.count_if(F.col(IS_VALID)).alias("valid_rows"))


def quarantined(evaluated: DataFrame, now: Column) -> DataFrame:
    """Rows failing any rule, with ``quarantine_timestamp``; ``is_valid`` is kept."""
    return evaluated.filter(~F.col(IS_VALID)).withColumn("quarantine_timestamp", now)


def validated(evaluated: DataFrame, now: Column) -> DataFrame:
    """Rows passing every rule, without ``is_valid`` and with ``validated_timestamp``."""
    return evaluated.filter(F.col(IS_VALID)).drop(IS_VALID).withColumn("validated_timestamp", now)


def expectation_counts(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """One row: the row count as ``files`` and, per check, the rows failing it (NULL fails).

    Checks only count; nothing is dropped.
    """
    return df.agg(*check_counts(checks))


def check_counts(checks: Mapping[str, Column]) -> list[Column]:
    """Aggregates: the row count as ``files`` and each check's failures."""
    aggs = [F.count(F.lit(1)).alias("files")]
    aggs += [F.count_if(~F.coalesce(cond, F.lit(False))).alias(f"{n}_failures") for n, cond in checks.items()]
    return aggs


def observe_expectations(df: DataFrame, checks: Mapping[str, Column],
                         name: str = "expectations") -> tuple[DataFrame, Observation]:
    """Attach the same failure counts as observed metrics; rows flow through unchanged.

    Returns the observed frame and its ``Observation``, whose ``get`` holds the counts once an
    action on the frame has run.
    """
    obs = Observation(name)
    return df.observe(obs, *check_counts(checks)), obs
