"""Quality score learned from trusted good texts and unlabelled web text.

There is no trusted set of bad text, so the score is learned from positives and unlabelled documents
alone: the share of good text among the unlabelled (the class prior) is estimated first, and a small
network then minimises the non-negative unbiased risk, which charges the unlabelled part only for what
the prior does not explain.

The network learns from bounded samples (``SAMPLE_ROWS`` of each kind, chosen by a hash of the id) and
scores every whole text. A null, empty or blank text is scored like a text without words; equal texts
get equal scores. Without any positive row every score is the prior, 0.5. An empty table gives an empty result. Only
``doc_id`` and ``text`` are read, so other columns may have any name.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.batches import held_out, map_texts
from hearth.llm.style import text_features
from hearth.llm.words import word_blocks
from hearth.sources.tables import load

#: Rows to learn from, of either kind (in expectation).
SAMPLE_ROWS = 12_000
GOOD_SCORE = 0.7
HIDDEN = 16


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Scorer:
    """A network with one hidden layer over standardised text measures."""

    centre: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]

    def _layers(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = np.clip((x - self.centre) / self.spread, -5, 5)
        hidden = np.tanh(x @ self.weights[0] + self.weights[1])
        return x, hidden, hidden @ self.weights[2] + self.weights[3]

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self._layers(x)[2])

    def slopes(self, x: np.ndarray, pull: np.ndarray) -> list[np.ndarray]:
        """Gradient of the weights, given the loss's slope at each row's output."""
        x, hidden, _ = self._layers(x)
        down = np.outer(pull, self.weights[2]) * (1 - hidden**2)
        return [x.T @ down, down.sum(0), hidden.T @ pull, pull.sum()]


def _train(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.01, decay: float = 1e-4) -> Scorer:
    """Adam steps on the non-negative risk: prior * good as good + max(0, unlabelled as bad - prior * good as bad)."""
    both = np.vstack([good, unlabelled])
    start = np.random.default_rng(3)
    model = Scorer(both.mean(0), both.std(0) + 1e-3, [start.normal(0, 0.3, (both.shape[1], HIDDEN)), np.zeros(HIDDEN), start.normal(0, 0.3, HIDDEN), np.zeros(())])
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in model.weights]
    for step in range(1, steps + 1):
        is_good, is_any = model.score(good), model.score(unlabelled)
        left = -np.log(1 - is_any + 1e-9).mean() + prior * np.log(1 - is_good + 1e-9).mean()
        as_good = prior * (is_good - 1) / len(good)
        as_bad = is_any / len(unlabelled), -prior * is_good / len(good)
        if left >= 0:
            slopes = [a + b for a, b in zip(model.slopes(good, as_good + as_bad[1]), model.slopes(unlabelled, as_bad[0]))]
        else:
            slopes = [-a - b for a, b in zip(model.slopes(good, as_bad[1]), model.slopes(unlabelled, as_bad[0]))]
        for i, (slope, moment) in enumerate(zip(slopes, moments)):
            slope = slope + decay * model.weights[i]
            moment[0] = 0.9 * moment[0] + 0.1 * slope
            moment[1] = 0.999 * moment[1] + 0.001 * slope**2
            model.weights[i] = model.weights[i] - rate * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.999**step)) + 1e-8)
    return model


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray, least_share: float = 0.1) -> float:
    """Share of good texts among the unlabelled.

    Where only good texts reach a high score, the unlabelled reach it as often as the good ones times
    the prior; so the smallest such ratio over all scores that at least ``least_share`` of the good
    texts reach is an upper estimate that gets close.
    """
    first = _train(good[::2], unlabelled[::2], 0.5)
    high, rest = np.sort(first.score(good[1::2])), np.sort(first.score(unlabelled[1::2]))
    if not len(high) or not len(rest):
        return 0.5
    cuts = high[: max(1, int(len(high) * (1 - least_share)))]
    reach = lambda scores: (len(scores) - np.searchsorted(scores, cuts)) / len(scores)
    return float(np.clip((reach(rest) / reach(high)).min(), 0.01, 0.99))


def fit_scorer(good: np.ndarray, unlabelled: np.ndarray) -> tuple[Scorer | None, float]:
    """The scorer and the estimated prior; no scorer without rows of both kinds."""
    if len(good) < 2 or len(unlabelled) < 2:
        return None, 0.5
    prior = estimate_prior(good, unlabelled)
    return _train(good, unlabelled, prior), prior


def measure(texts: pa.Array) -> np.ndarray:
    return np.vstack([text_features(block) for block in word_blocks(texts)])


def _sample(docs: DataFrame, rows: int) -> np.ndarray:
    """Measures of ``rows`` documents (in expectation) chosen by a hash of the id."""
    share = min(1.0, rows / max(1, docs.select("doc_id").count()))
    chosen = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    found = map_texts(chosen, lambda texts: {"x": [row.tobytes() for row in measure(texts).astype(np.float32)]}, "x binary")
    rows_found = sorted(bytes(row["x"]) for row in found.select("x").collect())
    mixed = np.random.default_rng(5).permutation(len(rows_found))
    return np.frombuffer(b"".join(rows_found[i] for i in mixed), np.float32).reshape(len(rows_found), -1).astype(float)


def train_scorer(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[Scorer | None, float]:
    """Learn from documents marked good and from unmarked ones; held-out ids are left aside.

    Only the marks for good text are read. Unlabelled text is any document without such a mark or with
    one: the mark is a property of the sample, not of the text.
    """
    seen = docs.select("doc_id", "text").filter(~held_out())
    good = seen.join(labels.filter(F.col("quality") == 1).select("doc_id"), "doc_id", "left_semi")
    return fit_scorer(_sample(good, sample_rows), _sample(seen, sample_rows))


def score_quality(docs: DataFrame, scorer: Scorer | None, good_score: float = GOOD_SCORE) -> DataFrame:
    """One row per document: ``score`` (higher: better text) and ``predicted`` (1 from ``good_score`` on)."""

    def judge(texts: pa.Array) -> dict[str, np.ndarray]:
        score = scorer.score(measure(texts)) if scorer else np.full(len(texts), 0.5)
        return {"score": score, "predicted": (score >= good_score).astype(np.int32)}

    return map_texts(docs, judge, "score double, predicted int").withColumn("held_out", held_out())


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document."""
    docs = load(spark, tables_dir, "documents")
    scorer, _ = train_scorer(docs, load(spark, tables_dir, "labels"))
    return score_quality(docs, scorer).select("doc_id", "held_out", "score", "predicted")
