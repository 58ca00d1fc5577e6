"""Find near-duplicate documents by a chosen-path join.

Documents are sets of five-word runs, and two are linked if the sets' Jaccard similarity is at least 0.8.
Sets are split again and again by a token that they share: each set has a row of sampled tokens (the
smallest under one random order each), and sets with the same sampled token go to the same bucket. A
bucket that stays large is split by a further token, chosen by the path so far. In the leaves every pair is
compared. One such run finds a similar pair only with some probability, so runs are repeated until
``RECALL`` is reached for the least similar pairs that count.

Pairs are first compared by their sampled tokens and then, few as they are by then, by their whole sets.
Documents with equal sets are represented by the one with the smallest id from the start. A leaf that no
token splits, such as thousands of versions of one text, is compared block by block in many tasks. No
pair is ever written out: a leaf gives for each set its number of links and one set that it is connected to.

A text of one to four words has its whole word sequence as its only run. Texts without words (null, empty,
blank) are similar to nothing. Repeated rows are equal sets; rows without an id are left out. An empty table gives an
empty result. Only ``doc_id`` and ``text`` are read, so other columns may have any name.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import accumulate, count, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.batches import map_texts
from hearth.llm.words import PLAIN, Words, mix, word_blocks
from hearth.operators.components import link_components
from hearth.session import materialize
from hearth.sources.tables import load

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.999
#: Sampled tokens of a set.
SAMPLED = 32
DEPTH = 3
#: Sets of a leaf or of a block that are compared in one go.
LEAF_SETS = 1000
#: Size of the bitmap that finds the documents to compare: 8 MB.
BITMAP_BITS = 1 << 26
_ORDERS = mix(np.arange(1, SAMPLED + 1, dtype=np.uint64))


def _agreeing(similarity: float) -> list[float]:
    """Probability that 0, 1, ... sampled tokens agree in a pair of this similarity."""
    return [math.comb(SAMPLED, m) * similarity**m * (1 - similarity) ** (SAMPLED - m) for m in range(SAMPLED + 1)]


def least_agreeing(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Sampled tokens that must agree for an exact comparison: a tenth of the pairs that may be missed have fewer."""
    below = accumulate(_agreeing(similarity))
    return sum(1 for _ in takewhile(lambda p: p <= (1 - recall) / 10, below))


def runs_needed(similarity: float = SIMILARITY, recall: float = RECALL, depth: int = DEPTH) -> int:
    """Runs after which a pair of this similarity is found with probability ``recall``.

    All runs draw on the same sampled tokens, so they depend on how many of these agree. Each run starts
    with the next token and draws the others at random.
    """
    chances, least = _agreeing(similarity), max(1, least_agreeing(similarity, recall))
    if sum(chances[:least]) >= 1 - recall:
        raise ValueError(f"{SAMPLED} sampled tokens cannot find pairs of similarity {similarity} with probability {recall}")
    for runs in count(1):
        rounds, rest = divmod(runs, SAMPLED)
        found = 0.0
        for m in range(least, SAMPLED + 1):
            apart = 1 - (m / SAMPLED) ** (depth - 1)
            missed = sum(math.comb(m, k) * math.comb(SAMPLED - m, rest - k) * apart ** (k + m * rounds) for k in range(min(m, rest) + 1))
            found += chances[m] * (1 - missed / math.comb(SAMPLED, rest))
        if found >= recall:
            return runs


def shingles(block: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and code of every run of words; short texts have one run."""
    at, codes = block.windows(SHINGLE)
    text = np.searchsorted(block.first, at, "right") - 1
    count = np.diff(block.first)
    if (short := (count > 0) & (count < SHINGLE)).any():
        for size in range(1, SHINGLE):
            own = np.flatnonzero(short & (count == size))
            at, whole = block.windows(size)
            text, codes = np.concatenate([text, own]), np.concatenate([codes, whole[np.searchsorted(at, block.first[own])]])
        order = np.argsort(text, kind="stable")
        text, codes = text[order], codes[order]
    return text, codes


def _sampled(texts: pa.Array) -> dict[str, list]:
    """Per text: the set's key, and its sampled tokens (null for a text without words)."""
    keys: list = []
    tokens: list = []
    for block in word_blocks(texts, PLAIN):
        text, codes = shingles(block)
        keys += [None] * len(block)
        tokens += [None] * len(block)
        if len(text):
            starts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
            least = np.stack([np.minimum.reduceat(mix(codes ^ order), starts) for order in _ORDERS], axis=1)
            for i, a, b, own in zip(text[starts].tolist(), starts, np.r_[starts[1:], len(codes)], least):
                whole = np.unique(codes[a:b])
                keys[block.row + i] = np.array([len(whole), mix(whole).sum(), mix(whole ^ _ORDERS[0]).sum()], np.uint64).tobytes()
                tokens[block.row + i] = own.tobytes()
    return {"set_key": pa.array(keys, pa.binary()), "tokens": pa.array(tokens, pa.binary())}


def _paths(runs: int):
    """Every set's path in each run: its bucket after one, two, ... splits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            tokens = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64).reshape(n, SAMPLED)
            path = np.tile(np.arange(1, runs + 1, dtype=np.uint64), (n, 1))
            chosen = np.tile(np.arange(runs) % SAMPLED, (n, 1))
            levels = []
            for _ in range(DEPTH):
                path = mix(path * np.uint64(SAMPLED + 1) + np.take_along_axis(tokens, chosen, 1))
                chosen = (path % np.uint64(SAMPLED)).astype(np.int64)
                levels.append(pa.array(path.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.asarray(batch.column(0)), runs)), *levels], ["rep", *(f"path{i}" for i in range(DEPTH))])

    return run


def leaves_of(sets: DataFrame, runs: int) -> DataFrame:
    """(rep, leaf, size) for every leaf of two or more sets."""
    columns = [f"path{i}" for i in range(DEPTH)]
    going = sets.select("rep", "tokens").mapInArrow(_paths(runs), ", ".join(["rep long", *(f"{c} long" for c in columns)]))
    found = None
    for depth, column in enumerate(columns):
        sizes = going.groupBy(column).agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
        split = going.join(sizes, column)
        ends = F.col("size") <= LEAF_SETS if depth < DEPTH - 1 else F.lit(True)
        leaf = split.filter(ends).select("rep", F.col(column).alias("leaf"), "size")
        found = leaf if found is None else found.unionByName(leaf)
        going = split.filter(~ends).drop("size")
    return found


def _in_blocks(rows: DataFrame) -> DataFrame:
    """Deal each leaf to tasks: (leaf, low, high) has the sets of two blocks, or of one if they are equal."""
    blocks = F.ceil(F.col("size") / LEAF_SETS).cast("int")
    rows = rows.withColumn("own", F.pmod(F.xxhash64("rep"), blocks).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    rows = rows.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("other", "size")
    return rows.repartition("leaf", "low", "high").sortWithinPartitions("leaf", "low", "high", "rep")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each leaf and pair of blocks; they come sorted."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([np.asarray(batch.column(name)).astype(np.int64) for name in ("leaf", "low", "high")], axis=1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
        for a, b in zip(np.r_[0, cuts], np.r_[cuts, len(keys)]):
            if last is not None and (keys[a] != last).any():
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = keys[a]
    if held:
        yield pa.Table.from_batches(held)


def _pairs(group: pa.Table, alike: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """For each set the later ones in its group that are alike and that it meets in no leaf before this one."""
    leaf = group["leaf"][0].as_py()
    across = group["low"][0].as_py() != group["high"][0].as_py()
    own = group["own"].to_numpy()
    leaves = group["leaves"].to_pylist()
    for i in range(len(own) - 1):
        rest = np.arange(i + 1, len(own))
        if across:
            rest = rest[own[rest] != own[i]]
        near = alike(i, rest) if len(rest) else rest
        if len(near):
            mine = [x for x in leaves[i] if x < leaf]
            near = near[[not any(x in leaves[j] for x in mine) for j in near.tolist()]] if mine else near
            if len(near):
                yield i, near


def _likely(agree: int):
    """Sets with a likely partner: at least ``agree`` of their sampled tokens are equal."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            tokens = np.frombuffer(b"".join(group["tokens"].to_pylist()), np.uint64).reshape(-1, SAMPLED)
            keep = np.zeros(len(tokens), bool)
            for i, near in _pairs(group, lambda i, rest: rest[(tokens[rest] == tokens[i]).sum(1) >= agree]):
                keep[i] = keep[near] = True
            if keep.any():
                yield group.select(["rep", "leaf", "low", "high", "own", "leaves"]).filter(pa.array(keep)).combine_chunks().to_batches()[0]

    return run


def _packed(sets: list[np.ndarray]) -> np.ndarray:
    """A row of bits for each set (sorted, without repeats), one for every member that another set shares."""
    _, member, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    held = shared[member]
    column = (np.cumsum(shared) - 1)[member[held]]
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[held]
    packed = np.zeros((len(sets), int(shared.sum()) // 64 + 1), np.uint64)
    if len(column):
        word = row * packed.shape[1] + column // 64
        first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        packed.ravel()[word[first]] = np.bitwise_or.reduceat(np.uint64(1) << (column % 64).astype(np.uint64), first)
    return packed


def _linked(similarity: float):
    """Number of links of each set, and the first set of its leaf that it is connected to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            sets = [np.frombuffer(x, np.uint64) for x in group["codes"].to_pylist()]
            rep = group["rep"].to_numpy()
            size = np.array([len(s) for s in sets])
            packed = _packed(sets)

            def alike(i: int, rest: np.ndarray) -> np.ndarray:
                rest = rest[np.minimum(size[rest], size[i]) >= similarity * np.maximum(size[rest], size[i])]
                common = np.bitwise_count(packed[rest] & packed[i]).sum(1, dtype=np.int64)
                return rest[common >= similarity * (size[rest] + size[i] - common) - 1e-9]

            links, root = np.zeros(len(rep), np.int64), np.arange(len(rep))
            for i, near in _pairs(group, alike):
                links[i] += len(near)
                links[near] += 1
                joined = np.unique(np.append(root[near], root[i]))
                if len(joined) > 1:
                    root[np.isin(root, joined)] = joined[0]
            at = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(rep[at]), pa.array(rep[root[at]]), pa.array(links[at])], ["rep", "linked_to", "n_links"])

    return run


def _whole_sets(texts: pa.Array) -> dict[str, list]:
    out: list[bytes] = []
    for block in word_blocks(texts, PLAIN):
        text, codes = shingles(block)
        cut = np.searchsorted(text, np.arange(len(block) + 1))
        out += [np.unique(codes[a:b]).tobytes() for a, b in zip(cut, cut[1:])]
    return {"codes": out}


def _with_id_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``.

    A bitmap of hashed ids, of at most ``BITMAP_BITS`` whatever the number of ids, drops most other rows
    where they are read, before the join deals out whole texts.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(BITMAP_BITS))
    maps = ids.groupBy(F.bitmap_bucket_number(bit + 1).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit + 1)).alias("bits")).collect()
    bits = np.zeros((BITMAP_BITS // 32768, 4096), np.uint8)
    for row in maps:
        bits[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    held = docs.sparkSession.sparkContext.broadcast(bits.ravel())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.asarray(batch.column("bit"))
            if (there := (held.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1).any():
                yield batch.filter(pa.array(there.astype(bool))).select(["doc_id", "text"])

    return docs.select("doc_id", "text", bit.alias("bit")).mapInArrow(run, "doc_id long, text string").join(ids, "doc_id", "left_semi")


def similar_documents(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per document: ``class_id``, the smallest id that any chain of links reaches, ``n_links``, the
    number of different sets that its own is linked to, and ``n_copies``, the documents with an equal set.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).filter("doc_id is not null")
    rows = materialize(map_texts(docs, _sampled, "set_key binary, tokens binary"), "sampled-tokens")
    reps = rows.filter("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("n_copies"), F.first("tokens").alias("tokens"))
    sets = materialize(reps, "sets")
    leaves = materialize(leaves_of(sets, runs_needed(similarity, recall)), "leaves")
    met = leaves.groupBy("rep").agg(F.collect_set("leaf").alias("leaves"), F.collect_list(F.struct("leaf", "size")).alias("at"))
    likely = _in_blocks(met.join(sets.select("rep", "tokens"), "rep").select("rep", "leaves", "tokens", F.inline("at")))
    likely = materialize(likely.mapInArrow(_likely(least_agreeing(similarity, recall)), "rep long, leaf long, low int, high int, own int, leaves array<long>"), "likely")
    chosen = _with_id_in(docs, likely.select(F.col("rep").alias("doc_id")).distinct())
    whole = map_texts(chosen, _whole_sets, "codes binary").groupBy("doc_id").agg(F.first("codes").alias("codes"))
    compared = likely.join(whole, likely["rep"] == whole["doc_id"]).drop("doc_id").repartition("leaf", "low", "high").sortWithinPartitions("leaf", "low", "high", "rep")
    links = materialize(compared.mapInArrow(_linked(similarity), "rep long, linked_to long, n_links long"), "links")
    counts = links.groupBy("rep").agg(F.sum("n_links").alias("n_links"))
    classes = link_components(links, "rep", "linked_to")
    known = (sets.select("set_key", "rep", "n_copies").join(counts, "rep", "left").join(classes, F.col("rep") == F.col("node"), "left")
             .select("set_key", F.coalesce("component", "rep").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies"))
    return (rows.select("doc_id", "set_key").join(known, "set_key", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_copies", F.lit(1)).alias("n_copies")))


def keep_one_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the near-duplicates of a document with a smaller id.

    Rows without an id stay, and so do all rows of a repeated id that is kept.
    """
    extra = similar_documents(docs).filter("class_id != doc_id").select(F.col("doc_id").alias("extra_id")).distinct()
    return docs.join(extra, docs["doc_id"] == extra["extra_id"], "left_anti")


def document_similarity_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents."""
    return similar_documents(load(spark, tables_dir, "documents"))
