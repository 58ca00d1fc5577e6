"""Write documents as token sequences in training order.

Documents are joined into one stream of token ids, cut into sequences of equal length, and every sequence
gets a slot in the training order from a keyed permutation (a Feistel network; results outside the range
are put through it again until they fall inside). Slots are dealt in ranges to shard files in which each
sequence takes the same number of bytes: its tokens and a newline. A reader can thus go to any slot by its
number, read on from there in order, and resume after a stop; another key gives another order. Spark writes and
reads the files, one in a folder for each shard, so they can lie wherever Spark reaches.

Rows without tokens (null) count as empty documents and take one token, the end mark. The last sequence of
each input partition is filled up with padding. Repeated rows are written each for itself. An empty table
gives no shards. Only ``doc_id`` and ``tokens`` are read, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.words import mix
from hearth.session import materialize, scratch_path
from hearth.sources.tables import load

SEQUENCE_TOKENS = 4096
SHARD_SEQUENCES = 4096
#: UTF-8 text has neither of these bytes.
END, PADDING = 255, 254
_ROUNDS = 4


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slot of each index below ``size``: a bijection of 0..size-1 that depends on ``key``."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, _ROUNDS + 1, dtype=np.uint64) + np.uint64(key) * np.uint64(_ROUNDS))
    out = np.asarray(index).astype(np.uint64)
    outside = np.arange(len(out))
    while len(outside):
        left, right = out[outside] >> half, out[outside] & mask
        for own in keys:
            left, right = right, left ^ (mix(right ^ own) & mask)
        out[outside] = (left << half) | right
        outside = outside[out[outside] >= size]
    return out.astype(np.int64)


def list_sequences(documents: DataFrame, stride: int, width: int) -> DataFrame:
    """(part, index, n_tokens, doc_ids) of every sequence, from the ids and ``size`` in bytes of the documents alone.

    ``part`` is the input partition and ``index`` counts its sequences from 0.
    """

    def rows(part: int, index: int, stops: np.ndarray, ids: pa.Array, n: int, n_last: int) -> pa.RecordBatch:
        low = np.searchsorted(stops, np.arange(n) * stride, "right")
        high = np.minimum(np.searchsorted(stops, np.arange(1, n + 1) * stride, "left"), len(stops) - 1)
        ends = np.concatenate([[0], np.cumsum(high - low + 1)])
        docs = ids.take(pa.array(np.arange(ends[-1]) + np.repeat(low - ends[:-1], np.diff(ends))))
        counts = np.full(n, stride // width)
        counts[-1] = n_last
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, part, np.int32)), pa.array(np.arange(index, index + n)), pa.array(counts), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), docs)],
            ["part", "index", "n_tokens", "doc_ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, index, rest = TaskContext.get().partitionId(), 0, 0
        stops, ids = np.zeros(0, np.int64), pa.array([], pa.int64())
        for batch in batches:
            stops = np.concatenate([stops, rest + np.cumsum(batch.column(1).to_numpy(), dtype=np.int64)])
            ids = pa.concat_arrays([ids, batch.column(0)])
            n, rest = divmod(int(stops[-1]) if len(stops) else 0, stride)
            if n:
                yield rows(part, index, stops, ids, n, stride // width)
                index += n
                left = int(np.searchsorted(stops, n * stride, "right"))
                stops, ids = stops[left:] - n * stride, ids[left:]
        if rest:
            yield rows(part, index, stops, ids, 1, rest // width)

    return documents.mapInArrow(run, "part int, index long, n_tokens long, doc_ids array<long>")


def with_slots(listed: DataFrame, first: dict[int, tuple[int, int]], size: int, key: int) -> DataFrame:
    """(slot, n_tokens, doc_ids) of listed sequences; ``first`` is as for ``cut_sequences``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begun = np.array([first[part][0] for part in batch.column(0).to_pylist()], np.int64)
            slots = permute(begun + batch.column(1).to_numpy(), size, key)
            yield pa.RecordBatch.from_arrays([pa.array(slots), batch.column(2), batch.column(3)], ["slot", "n_tokens", "doc_ids"])

    return listed.mapInArrow(run, "slot long, n_tokens long, doc_ids array<long>")


def cut_sequences(tokens: DataFrame, length: int, width: int, first: dict[int, tuple[int, int]], size: int, key: int) -> DataFrame:
    """(slot, tokens) of every sequence.

    ``first`` has for each partition the index of its first sequence and its number of sequences.
    """
    end, padding = (bytes([value]) * width for value in (END, PADDING))
    stride = length * width

    def rows(data: bytes, index: int) -> pa.RecordBatch:
        n = len(data) // stride
        return pa.RecordBatch.from_arrays(
            [pa.array(permute(np.arange(index, index + n), size, key)), pa.array([data[i * stride : (i + 1) * stride] for i in range(n)], pa.binary())],
            ["slot", "tokens"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, expected = first.get(TaskContext.get().partitionId(), (0, 0))
        begun, rest = index, b""
        for batch in batches:
            data = b"".join([rest, *batch.column(0).to_pylist()])
            full = len(data) // stride * stride
            if full:
                yield rows(data[:full], index)
                index += full // stride
            rest = data[full:]
        if rest:
            yield rows(rest + padding * (length - len(rest) // width), index)
            index += 1
        if index - begun != expected:
            raise RuntimeError("the input was partitioned differently on its second reading; write it as a table first")

    ended = F.concat(F.ifnull("tokens", F.lit(b"")), F.lit(end))
    return tokens.select(ended).mapInArrow(run, "slot long, tokens binary")


def write_token_shards(tokens: DataFrame, folder: str, key: int = 0, width: int = 1, length: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Write (doc_id, tokens) to ``folder``, a shared one, and return where every sequence lies.

    ``tokens`` holds ids of ``width`` bytes each. Ids whose bytes are all 255 and all 254 mark ends and
    padding. ``tokens`` must be read from a stored table, as it is read twice in the same partitions, for its lengths and for its ids;
    a run in which they differ stops with an error.
    """
    spark = tokens.sparkSession
    setting = "spark.sql.leafNodeDefaultParallelism"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, before or spark.sparkContext.defaultParallelism)  # losing an executor must not change the partitions
    try:
        tokens = tokens.select(F.col("doc_id").cast("long"), "tokens")
        lengths = tokens.select("doc_id", (F.ifnull(F.octet_length("tokens"), F.lit(0)) + width).cast("long").alias("size"))
        listed = materialize(list_sequences(lengths, length * width, width), "sequences")
        first, size = {}, 0
        for row in listed.groupBy("part").count().orderBy("part").collect():
            first[row["part"]] = (size, row["count"])
            size += row["count"]
        shard = (F.col("slot") / shard_sequences).cast("int").alias("shard")
        sequences = cut_sequences(tokens, length, width, first, size, key).select(shard, "slot", F.col("tokens").cast("string"))
        ordered = sequences.repartitionById(max(1, -(-size // shard_sequences)), "shard").sortWithinPartitions("shard", "slot")
        ordered.select("shard", "tokens").write.partitionBy("shard").option("maxRecordsPerFile", 0).text(folder, compression="none", lineSep="\n")
        offset = (F.col("slot") % shard_sequences * (length * width + 1)).alias("byte_offset")
        return with_slots(listed, first, size, key).select("slot", shard, offset, "n_tokens", "doc_ids")
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def read_sequences(spark: SparkSession, folder: str, slot: int, count: int, width: int = 1, length: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES) -> Iterator[np.ndarray]:
    """Up to ``count`` sequences in training order, from ``slot`` on; one shard's are fetched at a time."""
    stride = length * width + 1
    for shard in range(slot // shard_sequences, (slot + count - 1) // shard_sequences + 1):
        low = max(slot - shard * shard_sequences, 0)
        high = min(slot + count - shard * shard_sequences, shard_sequences)
        file = spark.read.format("binaryFile").load(f"{folder}/shard={shard}")
        data = file.select(F.substring("content", low * stride + 1, (high - low) * stride)).first()[0]
        yield from np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(-1, stride)[:, :-1]).view(f"<u{width}")


def document_token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document as UTF-8 bytes, one token each, under the shared checkpoint folder."""
    docs = load(spark, tables_dir, "documents")
    return write_token_shards(docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("tokens")), scratch_path(spark, "token-shards"))
