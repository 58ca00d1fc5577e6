"""Remove passages that an earlier document already has.

Every window of thirteen consecutive words that also starts in a document with a smaller id is taken
out, so of each repeated passage only the first copy stays. Windows are judged on the texts as they
come, not on what is left of them.

Windows travel as 64-bit codes, packed by code range so that equal ones meet in one task. Each task first
settles the repeats among its own documents and sends every code once, with its first document; a passage
that a third of all documents share thus costs one entry a task. The codes to remove come back in packs
for groups of documents, where the words are cut.

The number of ranges and groups follows from the bytes of text (``GROUP_BYTES`` for each), so no task gets more
when the input grows. Windows are compared by code only: among a trillion different ones some 27,000 pairs
can be expected to share a code by chance.

Null, empty and blank texts have no words and keep none. Texts of fewer than thirteen words are never
cut. Rows with the same id are one document for this purpose and do not remove each other's words. A row
without an id removes nothing and stays whole. An empty table gives an empty result. Only ``doc_id`` and ``text`` are
read, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.words import word_blocks
from hearth.sources.tables import load

WINDOW = 13
#: Text that a task settles at once, in bytes.
STEP_BYTES = 12 << 20
#: Text of a group of documents, in bytes.
GROUP_BYTES = 16 << 20
_PACKED = "part int, cut boolean, codes binary, docs binary"
_HALF = np.uint64(32)


def _pack(values: np.ndarray) -> bytes:
    """Eight-byte numbers with their highest bytes first and together, which compresses well if they are sorted or small."""
    return values.view(np.uint8).reshape(-1, 8).T[::-1].tobytes()


def _unpack(packed: list[bytes], kind: type) -> np.ndarray:
    parts = [np.frombuffer(p, np.uint8).reshape(8, -1)[::-1].T.ravel() for p in packed]
    return np.concatenate([np.zeros(0, np.uint8), *parts]).view(kind)


def _group_of(doc_id: np.ndarray | Column, groups: int) -> np.ndarray | Column:
    """An even share of the documents for each group."""
    rest = F.pmod(doc_id, F.lit(2147483629)) if isinstance(doc_id, Column) else doc_id % 2147483629
    return rest * 48271 % 2147483647 % groups


def _first_owners(codes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each code once with its smallest document, in order of codes; then documents and codes of later copies."""
    order = np.lexsort((docs, codes))
    codes, docs = codes[order], docs[order]
    first = np.ones(len(codes), bool)
    first[1:] = codes[1:] != codes[:-1]
    owner = docs[np.maximum.accumulate(np.where(first, np.arange(len(codes)), 0))]
    later = docs != owner
    return codes[first], docs[first], docs[later], codes[later]


def _rows(part: np.ndarray, cut: bool, codes: np.ndarray, docs: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """A row for each part that has codes; ``part`` ascends."""
    at = np.searchsorted(part, np.arange(parts + 1))
    full = np.flatnonzero(at[1:] > at[:-1])
    pick = lambda values: pa.array([_pack(values[at[i] : at[i + 1]]) for i in full], pa.binary())
    if len(full):
        yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(np.full(len(full), cut)), pick(codes), pick(docs)], ["part", "cut", "codes", "docs"])


def _settled(docs: np.ndarray, codes: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """Codes to remove, by group of documents."""
    group = _group_of(docs, parts)
    order = np.lexsort((docs, group))
    yield from _rows(group[order], True, codes[order], docs[order], parts)


def _send(parts: int):
    """Windows of each task's documents: codes to compare by range, and codes to cut by group of documents."""

    def settle(codes: list[np.ndarray], docs: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if sum(map(len, codes)):
            own, owner, later, repeated = _first_owners(np.concatenate(codes), np.concatenate(docs))
            yield from _rows((((own >> _HALF) * np.uint64(parts)) >> _HALF).astype(np.int64), False, own, owner, parts)
            yield from _settled(later, repeated, parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, docs, size = [], [], 0
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for block in word_blocks(batch.column(1)):
                at, found = block.windows(WINDOW)
                codes.append(found)
                docs.append(ids[block.row + np.searchsorted(block.first, at, "right") - 1])
                size += len(block.data)
                if size >= STEP_BYTES:
                    yield from settle(codes, docs)
                    codes, docs, size = [], [], 0
        yield from settle(codes, docs)

    return run


def _compare(parts: int):
    """Settle one range of codes after the other and pass on what is settled; rows come sorted by range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, codes, docs = -1, [], []

        def settle() -> Iterator[pa.RecordBatch]:
            found = _first_owners(_unpack(codes, np.uint64), _unpack(docs, np.int64))
            codes.clear()
            docs.clear()
            yield from _settled(*found[2:], parts)

        for batch in batches:
            cut = batch.column("cut")
            if cut.true_count:
                yield batch.filter(cut)
            for part, done, own, owner in zip(*(column.to_pylist() for column in batch.columns)):
                if not done:
                    if part != now and codes:
                        yield from settle()
                    now = part
                    codes.append(own)
                    docs.append(owner)
        if codes:
            yield from settle()

    return run


def groups_needed(docs: DataFrame) -> int:
    """Groups of documents that hold ``GROUP_BYTES`` of text on average."""
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")).cast("long"))).first()[0] or 0
    return 1 + size // GROUP_BYTES


def repeated_windows(docs: DataFrame, parts: int) -> DataFrame:
    """(part, codes, docs): for each group of documents the codes of windows that an earlier document has."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id is not null and text is not null")
    sent = rows.mapInArrow(_send(parts), _PACKED)
    return sent.repartitionById(parts, "part").sortWithinPartitions("cut", "part").mapInArrow(_compare(parts), _PACKED).select("part", "codes", "docs")


def _kept(text: str, remove: np.ndarray) -> tuple[int, int, str]:
    """Number of words, number of removed words, and the rest joined by spaces."""
    raw = text.encode("utf-8", "replace")
    words = kept = raw.split()
    if len(remove):
        block = next(word_blocks(pa.array([text], pa.string()), block_bytes=len(raw) + 1))
        at, codes = block.windows(WINDOW)
        begin = at[np.isin(codes, remove)]
        edge = np.zeros(len(words) + 1, np.int64)
        edge[begin] += 1
        edge[begin + WINDOW] -= 1
        kept = [word for word, inside in zip(words, np.cumsum(edge[:-1]).tolist()) if not inside]
    return len(words), len(words) - len(kept), b" ".join(kept).decode()


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: ``n_words``, ``n_removed``, and ``kept_text``, the kept words joined by spaces."""
    parts = groups_needed(docs)

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        codes, owner = _unpack(found["codes"].to_pylist(), np.uint64), _unpack(found["docs"].to_pylist(), np.int64)
        order = np.argsort(owner, kind="stable")
        codes, owner = codes[order], owner[order]
        ids = texts["key"].to_pylist()
        low, high = (np.searchsorted(owner, [-1 if i is None else i for i in ids], side) for side in ("left", "right"))
        rows = [_kept(text.as_py() or "", codes[a:b] if i is not None else codes[:0]) for i, text, a, b in zip(ids, texts["text"], low, high)]
        n_words, n_removed, kept = map(list, zip(*rows)) if rows else ([], [], [])
        return pa.table([texts["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])

    key = F.col("doc_id").cast("long")
    texts = docs.select("doc_id", F.col("text").cast("string"), key.alias("key"), F.coalesce(_group_of(key, parts), F.lit(0)).cast("int").alias("part"))
    return (texts.repartition(parts, "part").groupBy("part").cogroup(repeated_windows(docs, parts).repartition(parts, "part").groupBy("part"))
            .applyInArrow(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept_text string"))


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take repeated passages out of every document; the kept text is given by its digest."""
    kept = remove_repeats(load(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
