"""One identity for all spellings of a project's or developer's name in a city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions import text
from hearth.operators.components import link_components
from hearth.plans import gold
from hearth.session import materialize

c = F.col

# Shorter names must agree in every letter.
LEAST_FUZZY_CHARS = 8
PLACE = ("kind", "city_name")


def fold(name: Column | str) -> Column:
    """Lower-cased letters, combining marks and digits of a name."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{M}\p{Nd}]+", "")


def _digits(name: Column | str) -> Column:
    return F.regexp_replace(name, r"[^\p{Nd}]+", "")


def _edits(name: str, middle) -> Column:
    """The name once for each place i, with the characters from i on replaced by ``middle(i)``."""
    return F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(F.substring(name, F.lit(1), i - 1), middle(i)))


def one_edit_links(names: DataFrame) -> DataFrame:
    """Links (a, b) between names of one place that differ by one typing error, and not in their digits.

    ``names`` has each (kind, city_name, folded) once, with its ``node``. Names are never compared in pairs. A name
    looks up what it becomes without one character or with two neighbours swapped, and names that differ in one
    character are equal once it is masked. So a group has no more names than the alphabet has letters.
    """
    rest = lambda i, skip: F.substring("folded", i + skip, F.length("folded"))
    char = lambda i: F.substring("folded", i, F.lit(1))
    long = names.filter(F.length("folded") >= LEAST_FUZZY_CHARS).withColumn("digits", _digits("folded"))

    changed = F.array_distinct(F.concat(_edits("folded", lambda i: rest(i, 1)), _edits("folded", lambda i: F.concat(char(i + 1), char(i), rest(i, 2)))))
    lookups = long.select(*PLACE, c("node").alias("a"), "digits", F.explode(changed).alias("folded")).filter(_digits("folded") == c("digits"))
    found = lookups.join(long.select(*PLACE, "folded", c("node").alias("b")), [*PLACE, "folded"]).filter("a != b").select("a", "b")

    masked = long.select(*PLACE, "digits", "node", F.explode(_edits("folded", lambda i: F.concat(F.lit("*"), rest(i, 1)))).alias("mask"))
    groups = masked.groupBy(*PLACE, "digits", "mask").agg(F.collect_set("node").alias("nodes")).filter(F.size("nodes") > 1)
    return found.unionByName(groups.select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b")).filter("a != b"))


def name_identities(spellings: DataFrame) -> DataFrame:
    """Add ``identity_name`` to (kind, city_name, spelling, listing_count): the identity's most frequent spelling.

    Identities pass along chains of links. A name without letters and digits is an identity of its own.
    """
    own = F.when(c("folded") == "", F.concat(F.lit("\t"), "spelling")).otherwise(c("folded"))
    named = materialize(spellings.withColumn("folded", fold("spelling")).withColumn("node", F.concat_ws("\t", *PLACE, own)), "spellings")
    groups = link_components(one_edit_links(named.select(*PLACE, "folded", "node").distinct()), "a", "b")
    known = named.join(groups, "node", "left").withColumn("identity", F.coalesce("component", "node"))
    best = known.groupBy("identity").agg(F.min(F.struct(-c("listing_count"), "spelling"))["spelling"].alias("identity_name"))
    return known.join(best, "identity").select(*PLACE, "spelling", "listing_count", "identity_name")


def project_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identities of the projects and developers that current listings name."""
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), c(name).alias("spelling")) for kind, name in (("project", "project_name"), ("developer", "dev_name"))])
    names = gold.current_listings(spark, tables_dir).select("city_name", F.inline(kinds)).filter(text.has_text("spelling"))
    return name_identities(names.groupBy(*PLACE, F.trim("spelling").alias("spelling")).agg(F.count(F.lit(1)).alias("listing_count")))
