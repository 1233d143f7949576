"""The quality classifier learns from every unlabelled text. All measurements are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from rivulet.llm import quality_classifier
from tests.conftest import spark


def test_a_counted_row_weighs_like_its_repeats():
    draw = np.random.default_rng(2)
    good, unlabelled = draw.random((60, 7)) / 10, draw.random((50, 7))
    counts = draw.integers(1, 6, 50)
    counted, repeated = quality_classifier.fit(good, unlabelled, counts), quality_classifier.fit(good, np.repeat(unlabelled, counts, axis=0))
    assert counted.prior == pytest.approx(repeated.prior) and counted.weights == pytest.approx(repeated.weights, rel=1e-3, abs=1e-3)


def test_cells_hold_every_text_and_keep_the_means(spark):
    names = list(quality_classifier.FEATURES)
    values = np.random.default_rng(3).random((500, 7)) * [quality_classifier.LARGEST[n] for n in names]
    values[:5] = [quality_classifier.LARGEST[n] for n in names]
    rows = spark.createDataFrame(values.tolist(), ", ".join(f"{n} double" for n in names))
    found = quality_classifier.cells(rows).toPandas()
    assert found["texts"].sum() == 500 and len(found) <= quality_classifier.STEPS ** 7
    assert found["texts"].to_numpy() @ found[names].to_numpy() / 500 == pytest.approx(values.mean(0))
