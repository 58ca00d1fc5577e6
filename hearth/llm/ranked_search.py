"""Rank all documents for each search item with the Best Position Algorithm.

A document's score for an item is the sum of its terms' impacts: rare terms weigh more, and a term counts more
the more often a document has it and the shorter the document is. Each task keeps the documents it reads as
an index of bounded size with a list for each term, ordered by impact. For an item, the lists are read from
the top. Every new document is looked up in all the item's lists at once, which also marks its places there. The
first place of each list that is not marked yet bounds what an unseen document can score, and that bound falls faster
than the reading goes on, since marks fill the lists from other lists' finds. Reading stops when the bound
lies strictly below the last score that is still listed, so ties are never cut off. The best of all tasks are
ranked together; a task starts each new index with the scores it has to beat.

Term counts and the number of documents with a term are taken over all documents first. Search items are
read in blocks of bounded size (``decontaminate.BLOCK_WORDS``), each answered before the next is read.

A null or empty text has no terms: such documents are never listed and such items give no rows. Equal items
count once; different texts of one item id are ranked each for itself. Repeated documents are listed each for
themselves, and documents without an id count in the statistics but are not listed. Without documents there
are no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.decontaminate import Vocabulary, item_blocks
from hearth.llm.words import PLAIN, word_blocks
from hearth.session import materialize
from hearth.sources.tables import load

TOP = 20
#: Documents' terms that a task indexes at once: about 150 MB.
INDEX_TERMS = 1_500_000
#: Places of each list that are read at first; every further step reads twice as many.
FIRST_PLACES = 32


def _spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers ``first[i]``, ``first[i] + 1``, ... of each range, ``count[i]`` of them."""
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)


def count_terms(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, n, terms, counts): number of all terms, and those of the vocabulary with their occurrences."""
    size = max(1, len(vocabulary.codes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, terms, counts = [], [], []
            for block in word_blocks(batch.column(1), PLAIN):
                at, term = vocabulary.find(block.code)
                found, times = np.unique(block.text_of()[at] * size + term, return_counts=True)
                cut = np.searchsorted(found, np.arange(len(block) + 1) * size)
                found, times = (found % size).astype(np.int32), times.astype(np.int32)
                n += np.diff(block.first).tolist()
                terms += [found[a:b].tobytes() for a, b in zip(cut, cut[1:])]
                counts += [times[a:b].tobytes() for a, b in zip(cut, cut[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(terms, pa.binary()), pa.array(counts, pa.binary())], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, n long, terms binary, counts binary")


def term_weights(counted: DataFrame, vocabulary: Vocabulary, n_docs: int) -> np.ndarray:
    """The weight of each term of the vocabulary, by the number of documents that have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary.codes), np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "n"])

    weights = np.zeros(len(vocabulary.codes), np.int64)
    for row in counted.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
        weights[row["term"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row["n"] + 1)))
    return weights


@dataclass
class ImpactIndex:
    """Documents with their terms, and each term's documents by falling impact.

    Document ``d`` has the entries ``first[d]`` up to ``first[d + 1]`` of ``term``, ``impact`` and ``place``. Term ``t`` has
    the places ``top[t]`` up to ``top[t + 1]`` of ``listed_doc`` and ``listed_impact``.
    """

    doc_id: np.ndarray
    first: np.ndarray
    term: np.ndarray
    impact: np.ndarray
    place: np.ndarray
    top: np.ndarray
    listed_doc: np.ndarray
    listed_impact: np.ndarray

    @classmethod
    def build(cls, batches: list[pa.RecordBatch], weights: np.ndarray, n_docs: int, n_terms: int) -> ImpactIndex:
        rows = pa.Table.from_batches(batches)
        term, times = (np.frombuffer(b"".join(rows[name].to_pylist()), np.int32).astype(np.int64) for name in ("terms", "counts"))
        size = np.array([len(x) // 4 for x in rows["terms"].to_pylist()], np.int64)
        length = 100 - 25 + 25 * rows["n"].to_numpy() * n_docs // n_terms
        impact = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * np.repeat(length, size)))
        order = np.lexsort((-impact, term))
        place = np.empty(len(term), np.int64)
        place[order] = np.arange(len(term))
        top = np.searchsorted(term[order], np.arange(len(weights) + 1))
        doc = np.repeat(np.arange(len(size)), size)
        return cls(rows["doc_id"].to_numpy(), np.append(0, np.cumsum(size)), term, impact, place, top, doc[order], impact[order])

    def search(self, terms: np.ndarray, times: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int = TOP) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best (scores, ids) of this index and of ``best`` together, for an item that has ``terms``, each ``times``."""
        scores, ids = best
        filled = self.top[terms + 1] > self.top[terms]
        terms, times = terms[filled], times[filled]
        wanted = np.zeros(len(self.top), np.int64)
        wanted[terms] = times
        unseen, end = self.top[terms].copy(), self.top[terms + 1]
        read, step = unseen.copy(), FIRST_PLACES
        marked = np.zeros(len(self.place) + 1, bool)
        known = np.zeros(len(self.doc_id), bool)
        while True:
            open_lists = unseen < end
            bound = (times[open_lists] * self.listed_impact[unseen[open_lists]]).sum()
            if bound == 0 or len(scores) == k and bound < scores[-1]:
                return scores, ids
            docs = self.listed_doc[_spread(read, np.minimum(step, end - read))]
            docs = np.unique(docs[~known[docs]])
            known[docs] = True
            count = self.first[docs + 1] - self.first[docs]
            entry = _spread(self.first[docs], count)
            times_wanted = wanted[self.term[entry]]
            held = np.flatnonzero(times_wanted)
            marked[self.place[entry[held]]] = True
            found = np.bincount(np.repeat(np.arange(len(docs)), count)[held], times_wanted[held] * self.impact[entry[held]], len(docs)).astype(np.int64)
            good = found > 0
            scores, ids = np.append(scores, found[good]), np.append(ids, self.doc_id[docs[good]])
            chosen = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[chosen], ids[chosen]
            read = np.minimum(read + step, end)
            step *= 2
            for i, (a, b) in enumerate(zip(np.maximum(unseen, read).tolist(), end.tolist())):
                gap = int(marked[a:b].argmin()) if a < b else 0
                unseen[i] = b if a == b or marked[a + gap] else a + gap


def _search(items: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    """The best documents that a task has for each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
        held: list[pa.RecordBatch] = []

        def search() -> None:
            index = ImpactIndex.build(held, weights, n_docs, n_terms)
            for i, (terms, times) in enumerate(items):
                best[i] = index.search(terms, times, best[i], k)

        for batch in batches:
            held.append(batch)
            if sum(b.column("terms").nbytes for b in held) > 4 * INDEX_TERMS:
                search()
                held.clear()
        if held:
            search()
        item = np.repeat(np.arange(len(items)), [len(ids) for _, ids in best])
        scores, ids = (np.concatenate([np.zeros(0, np.int64), *(b[at] for b in best)]) for at in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"])

    return run


def rank_documents(docs: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """One row per item and listed document: ``item_id``, ``rank`` from 1 on, ``doc_id`` and ``score``.

    The ``k`` documents with the highest scores above 0 are listed, equal ones by ascending id.
    """
    spark, kind = docs.sparkSession, items.schema["item_id"].dataType
    found = [spark.createDataFrame([], "item_id string, rank int, doc_id long, score long")]
    for block in item_blocks(items):
        vocabulary = Vocabulary(np.concatenate([words for _, words in block]))
        counted = materialize(count_terms(docs, vocabulary), "term-counts")
        n_docs, n_terms = counted.filter("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
        if not n_docs:
            break
        weights = term_weights(counted, vocabulary, n_docs)
        wanted = [np.unique(vocabulary.find(words)[1], return_counts=True) for _, words in block]
        best = counted.filter("doc_id is not null and length(terms) > 0").mapInArrow(_search(wanted, weights, n_docs, n_terms, k), "item long, doc_id long, score long")
        ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))).filter(F.col("rank") <= k)
        names = F.broadcast(spark.createDataFrame([(i, name) for i, (name, _) in enumerate(block)], "item long, item_id string"))
        found.append(materialize(ranked.join(names, "item").select("item_id", "rank", "doc_id", "score"), "ranked"))
    return reduce(DataFrame.unionByName, found).withColumn("item_id", F.col("item_id").cast(kind))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all documents for each benchmark item."""
    return rank_documents(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
