"""Run a function over the whole texts of a table, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_texts(docs: DataFrame, judge: Callable[[pa.Array], dict[str, object]], columns: str) -> DataFrame:
    """``doc_id`` and what ``judge`` says of each text, one row per row of ``docs``.

    ``judge`` gets an array of texts (null where the text is null) and returns a value per text for
    each of ``columns`` ("name type, ..."). Other columns of ``docs`` are not read, so they may have
    any name.
    """
    names = [part.split()[0] for part in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = judge(batch.column(1))
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(found[n]) for n in names)], ["doc_id", *names])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {columns}")


def rewrite_rows(docs: DataFrame, change: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    """``docs`` with all its columns after ``change`` has filtered or altered each batch of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield change(batch)

    return docs.mapInArrow(run, docs.schema)


def held_out() -> Column:
    """Whether a document belongs to the quarter of ids that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
