"""Quality rules: a linear-chain conditional random field tells content lines from boilerplate.

Each line with a word gets a label, content or boilerplate, from its own look and from the labels of
its neighbours; the best labelling of a whole text is found with the Viterbi algorithm. A text stays
if enough of its words stand in content lines and it passes two plain rules: at least ten words, and
at most a fifth of them in repeated five-word windows.

The field is trained on a bounded sample of labelled documents (``SAMPLE_DOCS``, of each the first ``SAMPLE_LINES``
lines): every line of a document marked good counts as content and every line of one marked bad as boilerplate.

Texts that are null, empty or blank have no words: all their counts are 0 and they are rejected.
Repeated rows are judged alike, one result each. An empty table gives an empty result. Judging reads only ``doc_id``
and ``text``, so other columns may have any name.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.batches import held_out, map_texts, rewrite_rows
from hearth.llm.style import LINE_FEATURES, lines_of, repeated_words
from hearth.llm.words import Words, word_blocks
from hearth.sources.tables import load

#: Labelled documents that the field learns from, at most (in expectation).
SAMPLE_DOCS = 4000
SAMPLE_LINES = 2048
#: Lines of one training sequence; longer texts give several.
SEQUENCE_LINES = 64
#: Share of a text's words that must stand in content lines.
CONTENT_SHARE = 0.5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


@dataclass
class LineField:
    """Weights of the field: ``look`` (features, 2) and ``follow`` (2, 2); label 1 is content."""

    look: np.ndarray
    follow: np.ndarray

    def label(self, features: np.ndarray) -> np.ndarray:
        """The likeliest labels of one text's lines (Viterbi)."""
        scores = features @ self.look
        (a00, a01), (a10, a11) = self.follow.tolist()
        back: list[tuple[int, int]] = []
        bad, good = scores[0].tolist()
        for own_bad, own_good in scores[1:].tolist():
            to_bad, to_good = int(good + a10 > bad + a00), int(good + a11 >= bad + a01)
            back.append((to_bad, to_good))
            bad, good = (good + a10 if to_bad else bad + a00) + own_bad, (good + a11 if to_good else bad + a01) + own_good
        labels = [int(good >= bad)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return np.array(labels[::-1], bool)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis)
    return top + np.log(np.exp(x - np.expand_dims(top, axis)).sum(axis))


def fit_field(sequences: list[np.ndarray], labels: list[np.ndarray], steps: int = 150, rate: float = 0.2, decay: float = 1e-3) -> LineField:
    """Maximise the conditional likelihood of the labels (forward-backward, Adam steps)."""
    width = LINE_FEATURES if not sequences else range(sequences[0].shape[1])
    if not sequences:
        return LineField(np.zeros((len(width), 2)), np.zeros((2, 2)))
    n, longest = len(sequences), max(map(len, sequences))
    x, y, real = np.zeros((n, longest, len(width))), np.zeros((n, longest), int), np.zeros((n, longest), bool)
    for i, (s, t) in enumerate(zip(sequences, labels)):
        x[i, : len(s)], y[i, : len(s)], real[i, : len(s)] = s, t, True
    want = np.eye(2)[y] * real[..., None]
    pairs = real[:, 1:]
    want_pairs = np.einsum("nta,ntb,nt->ab", np.eye(2)[y[:, :-1]], np.eye(2)[y[:, 1:]], pairs.astype(float))
    look, follow = np.zeros((len(width), 2)), np.zeros((2, 2))
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (look, follow)]
    total = real.sum()
    for step in range(1, steps + 1):
        own = x @ look
        ahead, behind = np.zeros((n, longest, 2)), np.zeros((n, longest, 2))
        ahead[:, 0] = own[:, 0]
        for t in range(1, longest):
            ahead[:, t] = np.where(real[:, t, None], _log_sum(ahead[:, t - 1, :, None] + follow, 1) + own[:, t], ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            behind[:, t] = np.where(real[:, t + 1, None], _log_sum(follow + (own[:, t + 1] + behind[:, t + 1])[:, None, :], 2), 0)
        norm = _log_sum(ahead[:, -1], 1)
        each = np.exp(ahead + behind - norm[:, None, None]) * real[..., None]
        joint = ahead[:, :-1, :, None] + follow + (own[:, 1:] + behind[:, 1:])[:, :, None, :] - norm[:, None, None, None]
        joint = np.where(pairs[..., None, None], np.exp(np.minimum(joint, 0)), 0).sum((0, 1))
        slopes = (np.einsum("ntf,nta->fa", x, want - each) / total - decay * look, (want_pairs - joint) / total - decay * follow)
        for weights, slope, moment in zip((look, follow), slopes, moments):
            moment[0] = 0.9 * moment[0] + 0.1 * slope
            moment[1] = 0.99 * moment[1] + 0.01 * slope**2
            weights += rate * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-9)
    return LineField(look, follow)


def _line_rows(texts: pa.Array) -> dict[str, list]:
    out: list[bytes] = []
    for block in word_blocks(texts):
        rows = [b""] * len(block)
        if len(block.code):
            lines = lines_of(block)
            cut = np.searchsorted(lines.text, np.arange(len(block) + 1))
            rows = [lines.features[a : min(b, a + SAMPLE_LINES)].astype(np.float32).tobytes() for a, b in zip(cut, cut[1:])]
        out += rows
    return {"lines": out}


def train_field(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LineField:
    """Learn from a sample of the documents that ``labels.quality`` marks, held-out ids left aside.

    The sample is chosen by a hash of the id and has ``sample_docs`` documents in expectation,
    however many are labelled.
    """
    marked = labels.filter(F.col("quality").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = sample_docs / max(1, marked.count())
    marked = marked.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    chosen = docs.select("doc_id", "text").join(marked.select("doc_id"), "doc_id", "left_semi")
    rows = map_texts(chosen, _line_rows, "lines binary").join(marked, "doc_id").orderBy("doc_id").collect()
    sequences, marks = [], []
    for row in rows:
        lines = np.frombuffer(row["lines"], np.float32).reshape(-1, len(LINE_FEATURES))
        for low in range(0, len(lines), SEQUENCE_LINES):
            sequences.append(lines[low : low + SEQUENCE_LINES])
            marks.append(np.full(len(sequences[-1]), row["quality"]))
    return fit_field(sequences, marks)


VERDICT_COLUMNS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, content_share double"


def _judge_block(block: Words, field: LineField) -> dict[str, np.ndarray]:
    n, words = len(block), np.diff(block.first)
    out = {name: np.zeros(n, np.int64) for name in ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
    share = np.zeros(n)
    if len(block.code):
        lines = lines_of(block)
        for name, values in (("word_chars", lines.chars), ("n_symbols", lines.symbols), ("n_dup_lines", lines.repeated)):
            out[name] = np.bincount(lines.text, values, n).astype(np.int64)
        out["n_repeat_words"] = repeated_words(block)
        cut = np.searchsorted(lines.text, np.arange(n + 1))
        for i in np.flatnonzero(words):
            part = slice(cut[i], cut[i + 1])
            share[i] = lines.words[part][field.label(lines.features[part])].sum() / words[i]
    failed = (words < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * words)
    return {"n_words": words, **out, "base_failed": failed, "kept": ~failed & (share >= CONTENT_SHARE), "content_share": share}


def judge_texts(texts: pa.Array, field: LineField) -> dict[str, np.ndarray]:
    """Counts and verdict of every text."""
    parts = [_judge_block(block, field) for block in word_blocks(texts)]
    return {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}


def judge_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """One row per document: counts, whether a plain rule fails it, content share, and whether it stays."""
    return map_texts(docs, lambda texts: judge_texts(texts, field), VERDICT_COLUMNS)


def keep_good(docs: DataFrame, field: LineField) -> DataFrame:
    """The documents that stay, with all their columns."""
    return rewrite_rows(docs, lambda batch: batch.filter(pa.array(judge_texts(batch.column("text"), field)["kept"])))


def document_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by its lines, with a field trained on the labelled ones."""
    docs = load(spark, tables_dir, "documents")
    return judge_quality(docs, train_field(docs, load(spark, tables_dir, "labels")))
