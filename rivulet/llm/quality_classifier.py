"""Quality scores learned from trusted positives and unlabelled text.

Negatives are never labelled. The share of good texts among the unlabelled is estimated
first, and a logistic model then minimises the non-negative unbiased risk of positive and
unlabelled examples. The model sees a text's measurements only and scores it as a column
expression. Texts without words score like the shortest texts; nulls count as empty.

All documents count as unlabelled, however many there are: those with like measurements
are gathered in cells, whose number is bounded, and the model learns from each cell's mean
and size. Only the trusted positives are a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.quality_rules import measure
from rivulet.session import new_work_dir

FEATURES: dict[str, str] = {
    "symbols": "least(n_symbols / greatest(n_words, 1), 0.5D)",
    "exclamations": "least(n_exclaims / greatest(n_words, 1), 0.5D)",
    "upper_case": "least(n_upper / greatest(word_chars, 1), 0.5D)",
    "echoes": "least(n_echoes / greatest(n_words, 1), 0.5D)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "word_length": "least(abs(word_chars / greatest(n_words, 1) - 5.5D), 5D)",
}
#: The largest value of each feature.
LARGEST = {"symbols": 0.5, "exclamations": 0.5, "upper_case": 0.5, "echoes": 0.5, "repeated_words": 1.0, "repeated_lines": 1.0, "word_length": 5.0}
#: Steps into which each feature is cut for the cells: at most 5 ** 7 = 78,125 cells.
STEPS = 5


@dataclass(frozen=True)
class QualityModel:
    weights: tuple[float, ...]
    bias: float
    prior: float

    def score(self) -> Column:
        """The probability that a text is good, from its columns of ``features``."""
        margin = F.lit(self.bias)
        for weight, feature in zip(self.weights, FEATURES, strict=True):
            margin = margin + F.lit(weight) * F.col(feature)
        return 1 / (1 + F.exp(-margin))


def _descend(slope, width: int, steps: int = 3000, rate: float = 0.05) -> np.ndarray:
    """Adam from zero; ``slope`` gives the gradient at a weight vector."""
    w, m, v = np.zeros(width), np.zeros(width), np.zeros(width)
    for t in range(1, steps + 1):
        g = slope(w)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray, share: np.ndarray) -> float:
    """The share of good rows among the unlabelled, of which each row stands for ``share``.

    A model first tells the two samples apart. Whatever its threshold, the unlabelled rows
    above it hold at least ``prior`` times the share of good rows above it, so the smallest
    ratio of the two shares, over thresholds that leave enough rows, bounds the prior well.
    """
    w = _descend(lambda w: -((1 - _sigmoid(good @ w)) @ good) / len(good)
                 + (share * _sigmoid(unlabelled @ w)) @ unlabelled + 1e-3 * w, good.shape[1], 800)
    a, b = np.sort(good @ w), unlabelled @ w
    order = np.argsort(b)
    below = np.concatenate([[0.0], np.cumsum(share[order])])
    cuts = a[: max(1, len(a) // 2)]
    good_above = 1 - np.searchsorted(a, cuts, "left") / len(a)
    above = 1 - below[np.searchsorted(b[order], cuts, "left")]
    return float(np.clip(np.min(above / good_above), 0.05, 0.99))


def fit(good: np.ndarray, unlabelled: np.ndarray, counts: np.ndarray | None = None) -> QualityModel:
    """Fit on feature rows of trusted good texts and of unlabelled ones, each standing for ``counts`` texts (default 1).

    Without a row in either sample every text scores 0.5.
    """
    if not len(good) or not len(unlabelled):
        return QualityModel((0.0,) * len(FEATURES), 0.0, 0.5)
    share = np.ones(len(unlabelled)) if counts is None else np.asarray(counts, dtype=float)
    share = share / share.sum()
    mean = share @ unlabelled
    spread = np.sqrt(share @ (unlabelled - mean) ** 2) + 1e-6
    ready = lambda x: np.column_stack([(x - mean) / spread, np.ones(len(x))])
    p, u = ready(good), ready(unlabelled)
    prior = estimate_prior(p, u, share)

    def slope(w: np.ndarray) -> np.ndarray:
        # the loss of a margin is the sigmoid of its negative, which bounds what one text can weigh
        at_p, at_u = _sigmoid(p @ w), _sigmoid(u @ w)
        pull_p, pull_u = (at_p * (1 - at_p)) @ p / len(p), (share * at_u * (1 - at_u)) @ u
        risk_bad = share @ at_u - prior * at_p.mean()
        as_bad = pull_u - prior * pull_p
        return (as_bad - prior * pull_p if risk_bad >= 0 else -as_bad) + 1e-4 * w  # a negative risk is undone

    w = _descend(slope, p.shape[1])
    return QualityModel(tuple(map(float, w[:-1] / spread)), float(w[-1] - (w[:-1] / spread) @ mean), prior)


def features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the features of each text."""
    return measure(docs.select("doc_id", "text")).select("doc_id", *[F.expr(f).cast("double").alias(n) for n, f in FEATURES.items()])


def cells(rows: DataFrame) -> DataFrame:
    """The number of texts and the mean features of each cell. Steps are finer near zero, where most texts lie."""
    steps = [F.least(F.floor(F.sqrt(F.col(n) / LARGEST[n]) * STEPS), F.lit(STEPS - 1)).alias(f"_{n}") for n in FEATURES]
    return rows.groupBy(*steps).agg(F.count(F.lit(1)).alias("texts"), *[F.avg(n).alias(n) for n in FEATURES]).select("texts", *FEATURES)


def train(rows: DataFrame, good_ids: DataFrame, most_good: int = 5000) -> QualityModel:
    """Fit on all ``rows`` of ``features``, and on at most ``most_good`` trusted ones in the order of a hash of ``doc_id``."""
    some = good_ids.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_good)
    good = rows.join(F.broadcast(some), "doc_id", "leftsemi").select(*FEATURES).toPandas()
    found = cells(rows).orderBy(*FEATURES).toPandas()
    as_rows = lambda pdf: pdf[list(FEATURES)].to_numpy(dtype=float).reshape(-1, len(FEATURES))
    return fit(as_rows(good), as_rows(found), found["texts"].to_numpy())


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents. Their texts are measured once, and the measurements written for training and scoring.

    Labels of documents with ``crc32(doc_id) % 3 = 1`` are held out and never read for training.
    """
    path = new_work_dir(spark, "quality") + "/features"
    features(spark.read.parquet(f"{base_dir}/documents.parquet")).write.parquet(path)
    rows = spark.read.parquet(path)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    model = train(rows, labels.where(~held_out & (F.col("quality") == 1)))
    return rows.withColumn("score", model.score()).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
