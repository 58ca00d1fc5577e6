"""Find passages of benchmark items in documents.

An item's words are read through windows of ten consecutive words (an item with fewer words is one
window). A document holds a window only if it holds the window's rarest word at the right place, so the
join runs on that one word: words are ordered by how often the whole corpus has them, each window is
filed under its rarest, and only documents' occurrences of such words are looked at. The place of the
word in the window then bounds where the window can lie, and all its words are compared.

The items are read in blocks of bounded size (``BLOCK_WORDS``), each sent to all tasks and matched
against all documents before the next is read, so any number of items works.

Texts that are null or have no words hold nothing, and such items occur nowhere. Items that repeat count
once per id; an item without an id marks words but is not listed. Repeated documents give equal rows, and an empty
table an empty result. Columns besides ids and texts are not read, so they may have any name.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.batches import map_texts, rewrite_rows
from hearth.llm.words import PLAIN, Words, word_blocks
from hearth.session import materialize
from hearth.sources.tables import load

WINDOW = 10
#: Words of the items that are sent to all tasks at once: about 100 MB.
BLOCK_WORDS = 2_000_000
_CANDIDATES = 200_000
_BITS = np.uint64((1 << 20) - 1)


class Vocabulary:
    """A set of word codes that finds its members in long arrays."""

    def __init__(self, codes: np.ndarray):
        self.codes = np.unique(codes)
        self.near = np.zeros(1 << 20, bool)
        self.near[(self.codes & _BITS).astype(np.int64)] = True

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``codes`` of members, and which member each is."""
        maybe = np.flatnonzero(self.near[(codes & _BITS).astype(np.int64)])
        if not len(maybe) or not len(self.codes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.codes, codes[maybe]), len(self.codes) - 1)
        same = self.codes[at] == codes[maybe]
        return maybe[same], at[same]


@dataclass
class Index:
    """Windows of items, filed by their rarest word. Window ``i`` starts at word ``start[i]`` of ``codes``."""

    codes: np.ndarray
    start: np.ndarray
    length: np.ndarray
    item: np.ndarray
    names: list[str | None]
    offset: np.ndarray
    rare: Vocabulary
    first: np.ndarray

    def matches(self, block: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """First words in ``block`` and windows that occur there."""
        at, word = self.rare.find(block.code)
        many = self.first[word + 1] - self.first[word]
        text = block.text_of()
        cuts = np.searchsorted(np.cumsum(many), np.arange(_CANDIDATES, many.sum() + _CANDIDATES, _CANDIDATES), "left") + 1
        low = 0
        for high in cuts:
            n = many[low:high]
            place = np.repeat(at[low:high], n)
            window = np.repeat(self.first[word[low:high]], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            low = high
            begin = place - self.offset[window]
            end = begin + self.length[window]
            fits = (begin >= block.first[text[place]]) & (end <= block.first[text[place] + 1])
            begin, window = begin[fits], window[fits]
            for j in range(int(self.length.max())):
                live = self.length[window] > j
                same = ~live
                same[live] = block.code[begin[live] + j] == self.codes[self.start[window[live]] + j]
                begin, window = begin[same], window[same]
            yield begin, window


def build_index(items: list[tuple[str | None, np.ndarray]], frequency: dict[int, int], window: int = WINDOW) -> Index:
    """File every window of the items under its rarest word by ``frequency`` (ties: the smaller code)."""
    codes = np.concatenate([np.zeros(0, np.uint64), *(words for _, words in items)])
    start, length, item, base = [], [], [], 0
    for i, (_, words) in enumerate(items):
        size = min(window, len(words))
        begins = range(base, base + len(words) - size + 1) if size else ()
        start += begins
        length += [size] * len(begins)
        item += [i] * len(begins)
        base += len(words)
    start, length, item = (np.array(x, np.int64) for x in (start, length, item))
    order = {code: i for i, code in enumerate(sorted(set(codes.tolist()), key=lambda c: (frequency.get(c, 0), c)))}
    rank = np.array([order[c] for c in codes.tolist()], np.int64)
    offset = np.array([int(rank[s : s + n].argmin()) for s, n in zip(start, length)], np.int64)
    key = codes[start + offset]
    by_word = np.argsort(key, kind="stable")
    rare = Vocabulary(key)
    first = np.searchsorted(key[by_word], rare.codes)
    return Index(codes, start[by_word], length[by_word], item[by_word], [name for name, _ in items], offset[by_word], rare, np.append(first, len(key)))


def word_counts(docs: DataFrame, vocabulary: Vocabulary) -> dict[int, int]:
    """How often all documents have each word of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary.codes), np.int64)
        for batch in batches:
            for block in word_blocks(batch.column(0), PLAIN):
                total += np.bincount(vocabulary.find(block.code)[1], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["word", "n"])

    rows = docs.select(F.col("text").cast("string")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {int(vocabulary.codes[row["word"]]): row["n"] for row in rows}


def item_blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[list[tuple[str | None, np.ndarray]]]:
    """Ids and words of the different items, in blocks that each fit in a task's memory."""
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).filter(F.col("text").isNotNull()).distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // (6 * block_words)
    for i in range(blocks):
        part = rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).orderBy("item_id", "text").collect()
        texts = pa.array([row["text"] for row in part], pa.string())
        words = [block.code[a:b] for block in word_blocks(texts, PLAIN) for a, b in zip(block.first, block.first[1:])]
        items = [(row["item_id"], own) for row, own in zip(part, words) if len(own)]
        if items:
            yield items


def _found(texts: pa.Array, index: Index | None) -> dict[str, list]:
    """Per text: number of words, first and last word of every stretch found, and the items."""
    out: dict[str, list] = {"n_words": [], "stretches": [], "items": []}
    for block in word_blocks(texts, PLAIN):
        out["n_words"] += np.diff(block.first).tolist()
        stretches, items = [[] for _ in range(len(block))], [set() for _ in range(len(block))]
        for begin, window in index.matches(block) if index and len(block.code) else ():
            text = np.searchsorted(block.first, begin, "right") - 1
            for t, b, w in zip(text.tolist(), (begin - block.first[text]).tolist(), window.tolist()):
                stretches[t] += (b, b + int(index.length[w]))
                items[t].add(index.names[index.item[w]])
        out["stretches"] += stretches
        out["items"] += [sorted(x for x in found if x is not None) for found in items]
    return out


def _covered(stretches: list[int]) -> int:
    total = last = 0
    for begin, end in sorted(zip(stretches[::2], stretches[1::2])):
        total += max(0, end - max(begin, last))
        last = max(last, end)
    return total


def _verdicts(found: dict[str, list]) -> dict[str, list]:
    hit = [_covered(s) for s in found["stretches"]]
    return {
        "n_words": found["n_words"], "n_hit": hit, "n_items": [len(x) for x in found["items"]],
        "items_sha256": [hashlib.sha256(",".join(x).encode()).hexdigest() for x in found["items"]], "contaminated": [n > 0 for n in hit],
    }


VERDICT_COLUMNS = "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"


def build_indexes(docs: DataFrame, benchmark: DataFrame, least_words: int = 1) -> Iterator[Index]:
    """An index for each block of the items that have at least ``least_words``."""
    for block in item_blocks(benchmark):
        if items := [(name, words) for name, words in block if len(words) >= least_words]:
            yield build_index(items, word_counts(docs, Vocabulary(np.concatenate([words for _, words in items]))))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: its words, how many lie in passages of items, and how many items those are."""
    indexes = build_indexes(docs, benchmark)
    index, second = next(indexes, None), next(indexes, None)
    if second is None:
        return map_texts(docs, lambda texts: _verdicts(_found(texts, index)), VERDICT_COLUMNS)
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("doc_id"), "text")
    rows, found = map_texts(keyed, lambda texts: {"n_words": _found(texts, None)["n_words"]}, "n_words long"), None
    for index in chain([index, second], indexes):
        part = map_texts(keyed, lambda texts, index=index: _found(texts, index), "stretches array<long>, items array<string>")
        part = materialize(part.filter(F.size("stretches") > 0), "passages")
        found = part if found is None else found.unionByName(part)
    found = (found.groupBy("doc_id")
             .agg(F.flatten(F.collect_set("stretches")).alias("stretches"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            got = _verdicts({name: [x or [] for x in batch.column(name).to_pylist()] if name != "n_words" else batch.column(name).to_pylist() for name in ("n_words", "stretches", "items")})
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x) for x in got.values())], ["doc_id", *got])

    joined = rows.join(found, "doc_id", "left").select(F.col("doc_id.doc_id").alias("doc_id"), "n_words", "stretches", "items")
    return joined.mapInArrow(judge, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {VERDICT_COLUMNS}")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = 1) -> DataFrame:
    """The documents that hold no passage of an item, with all their columns.

    Items of fewer than ``least_words`` are left aside: a single common word says nothing about a document.
    """
    for index in build_indexes(docs, benchmark, least_words):
        docs = rewrite_rows(docs, lambda batch, index=index: batch.filter(pa.array([not s for s in _found(batch.column("text"), index)["stretches"]])))
    return docs


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold every document against the benchmark."""
    return find_contamination(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
