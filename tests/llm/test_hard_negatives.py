"""Hard negatives against a plain version that scores all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import hard_negatives
from rivulet.llm.hard_negatives import mine, usable_rows


def plain(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> list[tuple]:
    whole, out = np.floor(vectors.astype(np.float64) * 256).astype(np.int64), []
    for i in np.flatnonzero(ids % 10 == 0):
        scores = whole @ whole[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i]
        for p in [j for j in order if labels[j] == labels[i]][:5]:
            near = [j for j in order if labels[j] != labels[i] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]]
            out += [(ids[i], ids[p], rank, ids[j], scores[p], scores[j]) for rank, j in enumerate(near[:10], 1)]
    return sorted(tuple(map(int, row)) for row in out)


@pytest.mark.parametrize("block", [4096, 60])
def test_equals_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "WINDOW", 16)
    monkeypatch.setattr(hard_negatives, "SHARE", 130)
    monkeypatch.setattr(hard_negatives, "GROUP", 25)
    monkeypatch.setattr(hard_negatives, "_HELD", 50)
    dice = np.random.default_rng(block)
    centres = dice.normal(size=(6, 8))
    vectors = (centres[dice.integers(0, 6, 400)] + dice.normal(size=(400, 8)) / 3).astype(np.float32)
    vectors[5:9], vectors[20] = vectors[4], 0  # ties, and an anchor without a direction
    ids, labels = np.arange(400), dice.integers(0, 4, 400)
    labels[399] = 9  # alone in its label
    rows = [(int(i), [float(x) for x in v], int(k), "x") for i, k, v in zip(ids, labels, vectors)]
    odd = [(500, None, 1, "x"), (510, [1.0, None], 1, "x"), (520, [float("nan")] * 8, 1, "x"), (530, [float("inf")] * 8, 1, "x"),
           (540, [1.0] * 8, None, "x"), (None, [1.0] * 8, 1, "x"), rows[0], rows[10]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, score string")
    assert sorted(map(tuple, mine(usable_rows(frame), F.col("id") % 10 == 0).collect())) == plain(ids, labels, vectors)


def test_a_share_returns_only_its_best(spark, tmp_path):
    """However many blocks the rows lie in, a task keeps one list of the best."""
    dice = np.random.default_rng(1)
    rows = [(i, i % 2, [float(x) for x in dice.integers(-9, 9, 4)]) for i in range(200)]
    frame = spark.createDataFrame(rows, "id long, label long, vector array<double>")
    references = np.eye(4)
    anchors = frame.where("id < 4").withColumn("ranges", F.array(F.lit(float("-inf")), F.lit(float("inf"))))
    own, blocks = (hard_negatives._blocks(d, references, 5, f"{tmp_path}/{n}").toArrow() for n, d in enumerate((anchors, frame)))
    assert len(blocks) >= 40
    assert len(hard_negatives._search(True, 5)(own, blocks)) == 4 * 5


def test_short_vectors_end_in_zeros_and_no_rows_give_none(spark):
    rows = [(0, [1.0, 1.0], 1), (1, [1.0], 1), (2, [0.5, 0.0, 3.0], 2), (3, [], 2)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = mine(usable_rows(frame), F.col("id") == 0).collect()
    assert list(map(tuple, found)) == [(0, 1, 1, 2, 65536, 32768)]
    assert mine(usable_rows(frame.limit(0)), F.col("id") == 0).collect() == []
