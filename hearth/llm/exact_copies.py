"""Find documents with the same text, looking closer only where a shorter look finds no difference.

Texts are grouped by length, those of a shared length by their first characters, and only texts that
still have a possible copy are read whole and grouped by digest. Upper and lower case of A-Z are one. Of each
group the row with the largest id stays.

No text is ever shuffled. The groups that are left after the second step are marked in a bitmap of fixed
size, so every task knows which of its texts to read whole; a mark shared by chance costs one needless
digest and changes nothing. Very large groups of copies, at most ``LARGE_GROUPS`` by the way they are chosen,
are sent to all tasks; the rows of other groups are joined to theirs.

A null text is an empty one, and empty texts are copies of each other. Rows that repeat an id and its text
stay or go together. A row without an id goes if any copy has one; else all rows of the group stay. An empty
table gives an empty result. Only ``doc_id`` and ``text`` are read, so other columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.session import materialize
from hearth.sources.tables import load

#: Characters that the second step compares.
START_CHARS = 256
#: Size of the bitmap of groups that may hold copies: 8 MB.
BITMAP_BITS = 1 << 26
LARGE_GROUPS = 10_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_digest() -> Column:
    """SHA-256 of ``text`` in lower case, as hexadecimal digits."""
    return F.sha2(F.translate(_text(), _UPPER, _LOWER), 256)


def _size() -> Column:
    return F.octet_length(_text())


def _start() -> Column:
    return F.xxhash64(F.translate(F.substring(_text(), 1, START_CHARS), _UPPER, _LOWER))


def _bit(size: Column, start: Column) -> Column:
    return F.pmod(F.xxhash64(size, start), F.lit(BITMAP_BITS)) + 1


def possible_copies(docs: DataFrame) -> DataFrame:
    """(bucket, bits): a bitmap of the lengths and beginnings that several rows share, in at most 2,048 rows."""
    looks = materialize(docs.select(_size().alias("size"), _start().alias("start")), "text-starts")
    lengths = looks.groupBy("size").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    starts = looks.join(lengths, "size", "left_semi").groupBy("size", "start").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    bit = _bit(F.col("size"), F.col("start"))
    return starts.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))


def find_copies(docs: DataFrame, *more: Column) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id`` (the id that stays of its group), ``group_size``,
    ``kept``, and the columns ``more``, which are computed from ``docs`` while the texts are read.
    """
    bit = _bit(_size(), _start())
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring(F.col("bits"), (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (place % 8).cast("int")) == 1
    bitmap = possible_copies(docs).withColumnRenamed("bucket", "bitmap_bucket")
    seen = docs.select("doc_id", "text", *more).join(F.broadcast(bitmap), F.bitmap_bucket_number(bit) == F.col("bitmap_bucket"), "left")
    names = [name for name in seen.columns if name not in ("text", "bitmap_bucket", "bits")]
    rows = materialize(seen.select(*names, F.when(marked, F.unhex(text_digest())).alias("digest")), "text-digests")
    groups = materialize(rows.filter("digest is not null").groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).filter("group_size > 1"), "copies")
    large = F.col("group_size") > rows.count() / LARGE_GROUPS
    found = rows.join(F.broadcast(groups.filter(large)), "digest", "left")
    rest = F.col("digest").isNotNull() & F.col("group_size").isNull()
    joined = found.filter(rest).drop("keep_id", "group_size").join(groups.filter(~large), "digest", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.filter(~rest).unionByName(joined).select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"), F.col("doc_id").eqNullSafe(keep_id).alias("kept"), *names[1:])


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the copies, with all its columns."""
    gone = find_copies(docs, text_digest().alias("text_sha256")).filter("not kept").select(F.col("doc_id").alias("gone_id"), "text_sha256").distinct()
    return docs.join(gone, F.col("doc_id").eqNullSafe(gone["gone_id"]) & (text_digest() == gone["text_sha256"]), "left_anti")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents by text, with the digest of each."""
    return find_copies(load(spark, tables_dir, "documents"), text_digest().alias("text_sha256"))
