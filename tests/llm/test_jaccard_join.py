"""Classes of similar texts against a plain version that compares all pairs."""

from __future__ import annotations

import random
import re

import pytest

from rivulet.llm import jaccard_join
from rivulet.llm.jaccard_join import similar_texts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text: str | None) -> frozenset:
    words = [w for w in re.split("[\x20\x09-\x0D]+", (text or "").translate(LOWER)) if w]
    return frozenset(tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()


def plain(rows: list[tuple]) -> list[tuple]:
    sets = [shingles(text) for _, text in rows]
    least = [-(2**63) if i is None else i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b) and least[j] < least[i]:
                    least[i], changed = least[j], True
    return sorted((-(2**63) if i is None else i, len(s), c) for (i, _), s, c in zip(rows, sets, least))


def near_copies(n: int, seed: int) -> list[tuple]:
    """Texts made up for the test: copies of two stories with a few words changed, and odd rows."""
    dice = random.Random(seed)
    stories = [[f"{name}{i}" for i in range(90)] for name in ("oak", "elm")]
    rows = []
    for i in range(n):
        words = list(stories[i % 5 == 0])
        for at in dice.sample(range(90), dice.randint(0, 4)):
            words[at] = f"new{dice.randint(0, 3)}"
        rows.append((i + 10, " ".join(words)))
    return rows + [(1, None), (2, ""), (3, " \n\t"), (4, "One two"), (5, "one TWO"), (6, "one two three"), (None, rows[3][1]),
                   (7, rows[3][1] + "\x0bend"), (7, "another text with the same id"), (8, "é ß 中文 " * 4000), (8, "é ß 中文 " * 4000)]


@pytest.mark.parametrize("crowd", [16, 3])
def test_classes_equal_those_of_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(jaccard_join, "CROWD", crowd)
    rows = near_copies(60, crowd)
    found = similar_texts(spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string"))
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_no_documents(spark):
    assert similar_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []
