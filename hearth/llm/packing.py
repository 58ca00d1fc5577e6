"""Pack documents into training sequences of several permitted lengths.

``build_sequences`` returns the sequences with their tokens; ``pack_documents`` only says where each
document would lie, from ids and lengths alone. Documents are placed from the longest to the shortest, each into the open sequence that it fills
best. If none has room, a new one is opened, of the length that costs least for each token it can be
expected to hold. In the end every sequence is cut down to the shortest permitted length that holds its
contents. The cost of a length is a parameter; by default it grows faster than the length, as attention
does, and has a fixed part for each sequence.

Documents are dealt by a hash into groups of about ``GROUP_TOKENS`` (or ``GROUP_PIECES``, without tokens),
and each group is packed by itself: that leaves at most a few half-empty sequences a group and keeps every
task small. Tokens travel with their row, so rows with equal ids or none keep their own texts.

A document longer than the longest permitted length is cut into pieces. A text has as many tokens as
UTF-8 bytes and one that ends it, so null and empty texts take one token. Repeated rows are packed each
for itself. An empty table gives an empty result. Only ids and texts are read, so other columns may have any name.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.token_shards import END, PADDING
from hearth.sources.tables import load

#: Permitted sequence lengths in tokens.
LENGTHS = (2048, 4096, 8192, 16384, 32768)
GROUP_PIECES = 20_000
GROUP_TOKENS = 16_000_000


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence: a fixed part, its tokens, and attention among them."""
    return 512 + length + length * length / 65536


def pack_lengths(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS, cost: Callable[[int], float] = sequence_cost) -> tuple[list[tuple[int, int]], list[int]]:
    """For each size its sequence and place in it, and the final length of each sequence.

    No size may exceed the longest permitted length.
    """
    permitted = sorted(lengths)
    left = sum(sizes)
    room: list[tuple[int, int]] = []
    opened: list[int] = []
    used: list[int] = []
    places: list[tuple[int, int]] = [(0, 0)] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[i]
        at = bisect_left(room, (size, -1))
        if at < len(room):
            _, sequence = room.pop(at)
        else:
            sequence = len(opened)
            opened.append(min((n for n in permitted if n >= size), key=lambda n: cost(n) / min(n, left)))
            used.append(0)
        places[i] = (sequence, used[sequence])
        used[sequence] += size
        left -= size
        if used[sequence] < opened[sequence]:
            insort(room, (opened[sequence] - used[sequence], sequence))
    return places, [permitted[bisect_left(permitted, n)] for n in used]


def pack_documents(sizes: DataFrame, lengths: Sequence[int] = LENGTHS, cost: Callable[[int], float] = sequence_cost, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place documents, given as (doc_id, n_tokens), in sequences.

    Returns one row per piece: ``doc_id``, ``piece``, ``piece_start`` (its first token in the document),
    ``n_tokens``, ``sequence_id``, ``sequence_start`` (its place there) and ``sequence_length``.
    """
    longest = max(lengths)
    total = sizes.agg(F.sum(F.ceil(F.col("n_tokens") / longest))).first()[0] or 0
    groups = 1 + int(total) // group_pieces
    pieces = sizes.select("doc_id", F.col("n_tokens").cast("long").alias("size"), F.posexplode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("n_tokens").cast("long") - 1, F.lit(0)), F.lit(longest).cast("long"))).alias("piece", "piece_start"))
    pieces = pieces.select("doc_id", "piece", "piece_start", F.least(F.col("size") - F.col("piece_start"), F.lit(longest)).alias("n_tokens"),
                           F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("part"))

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("n_tokens", "ascending")])
        places, final = pack_lengths(group["n_tokens"].to_pylist(), lengths, cost)
        base = group["part"][0].as_py() << 32
        columns = [group[name] for name in ("doc_id", "piece", "piece_start", "n_tokens")]
        columns += [pa.array(values, pa.int64()) for values in ([base + s for s, _ in places], [start for _, start in places], [final[s] for s, _ in places])]
        return pa.table(columns, names=["doc_id", "piece", "piece_start", "n_tokens", "sequence_id", "sequence_start", "sequence_length"])

    kind = sizes.schema["doc_id"].dataType.simpleString()
    return pieces.groupBy("part").applyInArrow(pack, f"doc_id {kind}, piece int, piece_start long, n_tokens long, sequence_id long, sequence_start long, sequence_length long")


def byte_tokens(docs: DataFrame) -> DataFrame:
    """(doc_id, n_tokens): a token for each byte of a text and one for its end."""
    return docs.select("doc_id", (F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)) + 1).cast("long").alias("n_tokens"))


def _cut(longest: int, width: int):
    """Pieces of at most ``longest`` tokens; the last one of a document has its end mark."""
    end, stride = bytes([END]) * width, longest * width

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, pieces = [], [], []
            for row, value in enumerate(batch.column(1)):
                data = (value.as_py() or b"") + end
                for at in range(0, len(data), stride):
                    rows.append(row)
                    starts.append(at // width)
                    pieces.append(data[at : at + stride])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()), pa.array(pieces, pa.binary())], ["doc_id", "piece_start", "tokens"])

    return run


def _fill(lengths: Sequence[int], cost: Callable[[int], float], width: int, most: int):
    """Sequences from the pieces of one group; a group of more than ``most`` bytes is packed in several goes."""

    def sequences(held: list[pa.RecordBatch], first: int) -> pa.RecordBatch:
        group = pa.Table.from_batches(held).sort_by([(name, "ascending") for name in ("doc_id", "piece_start", "tokens")])
        ids, starts, tokens = (group[name].to_pylist() for name in ("doc_id", "piece_start", "tokens"))
        places, final = pack_lengths([len(piece) // width for piece in tokens], lengths, cost)
        inside: list[list[int]] = [[] for _ in final]
        for i in sorted(range(len(places)), key=places.__getitem__):
            inside[places[i][0]].append(i)
        whole = [b"".join([tokens[i] for i in own]) for own in inside]
        longs = pa.list_(pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array(range(first, first + len(final)), pa.int64()), pa.array(final, pa.int64()), pa.array([len(data) // width for data in whole], pa.int64()),
             pa.array([data.ljust(length * width, bytes([PADDING])) for data, length in zip(whole, final)], pa.binary()),
             pa.array([[ids[i] for i in own] for own in inside], pa.list_(group.schema.field("doc_id").type)),
             pa.array([[starts[i] for i in own] for own in inside], longs), pa.array([[places[i][1] for i in own] for own in inside], longs)],
            ["sequence_id", "sequence_length", "n_tokens", "tokens", "doc_ids", "piece_starts", "sequence_starts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, first = [], 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            first = batch.column("part")[0].as_py() << 32 if first is None else first
            held.append(batch)
            size += batch.column("tokens").nbytes
            if size > most:
                out = sequences(held, first)
                yield out
                held, size, first = [], 0, first + out.num_rows
        if held:
            yield sequences(held, first)

    return run


def build_sequences(tokens: DataFrame, lengths: Sequence[int] = LENGTHS, cost: Callable[[int], float] = sequence_cost, width: int = 1, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Pack documents, given as (doc_id, tokens) with ids of ``width`` bytes each, and return the sequences.

    One row per sequence: ``sequence_id``, ``sequence_length``, ``n_tokens`` (without padding), ``tokens``, and
    for each piece in it, in order, ``doc_ids``, ``piece_starts`` (its first token in the document) and
    ``sequence_starts`` (its place in the sequence). Documents end and sequences are filled up with the
    marks that token shards have.
    """
    tokens = tokens.select("doc_id", "tokens")
    total = tokens.agg(F.sum(F.coalesce(F.octet_length("tokens"), F.lit(0)).cast("long") / width + 1)).first()[0] or 0
    groups = 1 + int(total) // group_tokens
    kind = tokens.schema["doc_id"].dataType.simpleString()
    pieces = tokens.mapInArrow(_cut(max(lengths), width), f"doc_id {kind}, piece_start long, tokens binary")
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece_start", "tokens"), F.lit(groups)).cast("int"))
    return pieces.repartitionById(groups, "part").mapInArrow(
        _fill(lengths, cost, width, 2 * group_tokens * width),
        f"sequence_id long, sequence_length long, n_tokens long, tokens binary, doc_ids array<{kind}>, piece_starts array<long>, sequence_starts array<long>")


def text_tokens(docs: DataFrame) -> DataFrame:
    """(doc_id, tokens): every text as its UTF-8 bytes, one token each."""
    return docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("tokens"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document."""
    return build_sequences(text_tokens(load(spark, tables_dir, "documents")))
