"""Do listings that were seen on crawled result pages also arrive through the row feed?

Pages and records are followed as two streams, in order of time. Each run takes what is new since the last
one and stops; a run that was stopped is completed by the next, without losing or repeating a sighting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from hearth.functions import text
from hearth.operators.nested import parse_envelope
from hearth.session import prepare_session
from hearth.sources.layers import Layout
from hearth.streaming.ingest import run_append

c = F.col

PAGES = "file_path string, landed_at timestamp, content string"
RECORDS = "record_id long, listing_id string, ingestion_time timestamp"

RECONCILED, SIGHTINGS = "reconciled", "sightings"
# Days that a listing may take to arrive after it was seen.
DAYS_TO_ARRIVE = 7

_PAGE = StructType([StructField("resultList", ArrayType(StructType([StructField("id", StringType())])))])


def listing_number(value: Column) -> Column:
    """A listing id as the cleaned tables have it."""
    return text.to_long(text.clean_text(value))


def page_sightings(pages: DataFrame) -> DataFrame:
    """(file_path, listing_id, seen_at): every listing of a well-formed page once, without those that lack an id.

    The last test names ``seen_at`` so that it runs after the watermark, which must see pages without listings too.
    """
    ids = F.array_distinct(F.transform("page.resultList", lambda listing: listing_number(listing["id"])))
    seen = parse_envelope(pages, "content", _PAGE, into="page").select("file_path", F.explode_outer(ids).alias("listing_id"), c("landed_at").alias("seen_at"))
    return seen.filter(F.when(c("seen_at").isNotNull(), c("listing_id").isNotNull()))


def stream_reconciliation(spark: SparkSession, pages: DataFrame, records: DataFrame, layout: Layout, days: int = DAYS_TO_ARRIVE) -> None:
    """Append each sighting to the reconciled table once its ``days`` are over, with the first record that answers it.

    A sighting is looked up in the two spans of ``days`` that its time reaches into. So a listing with very many
    pages and records is dealt over as many tasks as it has spans, and the state holds only the last days.

    Time runs on with the slower of the two streams. A page without content, or a record without a listing id,
    only says that its time has been reached.
    """
    prepare_session(spark)
    span = lambda at: F.floor(F.unix_seconds(at) / (days * 86_400))
    seen = page_sightings(pages.withWatermark("landed_at", "0 seconds"))
    seen = seen.withColumn("span", F.explode(F.array(span("seen_at"), span("seen_at") + 1)))
    arrived = records.withWatermark("ingestion_time", "0 seconds").select(
        listing_number(c("listing_id")).alias("arrived_id"), span("ingestion_time").alias("arrived_span"), "ingestion_time", "record_id")
    in_time = (c("ingestion_time") >= c("seen_at")) & (c("ingestion_time") <= c("seen_at") + F.expr(f"interval {days} days"))
    met = seen.join(arrived, (c("listing_id") == c("arrived_id")) & (c("span") == c("arrived_span")) & in_time, "left")

    answer: Column = F.when(c("ingestion_time").isNotNull(), F.struct(F.unix_micros("ingestion_time").alias("at"), "record_id"))
    first = met.select("file_path", "listing_id", "seen_at", answer.alias("answer")).groupBy("file_path", "listing_id", "seen_at").agg(F.min("answer").alias("first"))
    rows = first.select("file_path", "listing_id", "seen_at", "first.record_id", F.timestamp_micros("first.at").alias("arrived_at"))
    run_append(rows, layout.table(RECONCILED, SIGHTINGS), layout.checkpoint(SIGHTINGS))
