"""Upper-casing jobs against plain Python, which also maps 'ß' to 'SS' and
ligatures to their letters (DuckDB's upper differs, so there is no SQL)."""

from __future__ import annotations

import pandas as pd
import pytest

from rivulet.functions.text import tokenize
from rivulet.plans import text
from tests.conftest import assert_same_rows, scale_dir


def _lines(base_dir):
    return pd.read_parquet(f"{base_dir}/text_lines.parquet")


def _up(v):
    return None if v is None else v.upper()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base_dir(request):
    return scale_dir(request.param)


def test_text_normalize(spark, base_dir):
    p = _lines(base_dir)
    keep = p[p["line"].map(lambda s: s is not None and len(s) > 5)]
    exp = pd.DataFrame({"seq": keep["seq"], "msg_key": keep["msg_key"], "line": keep["line"].map(_up)})
    assert_same_rows(text.text_normalize(spark, base_dir), exp, ["seq", "msg_key", "line"])


def test_map_values(spark, base_dir):
    p = _lines(base_dir)
    exp = pd.DataFrame({"seq": p["seq"], "msg_key": p["msg_key"], "line": p["line"].map(_up)})
    assert_same_rows(text.map_values(spark, base_dir), exp, ["seq", "msg_key", "line"])


def test_map_values_with_key(spark, base_dir):
    p = _lines(base_dir)
    vals = [f"{'null' if k is None else k}---{'null' if v is None else v}".upper()
            for k, v in zip(p["msg_key"], p["line"])]
    exp = pd.DataFrame({"seq": p["seq"], "msg_key": p["msg_key"], "value": vals})
    assert_same_rows(text.map_values_with_key(spark, base_dir), exp, ["seq", "msg_key", "value"])


def test_flat_map_values(spark, base_dir):
    p = _lines(base_dir)
    rows = [(s, i, k, w.upper()) for s, k, line in zip(p["seq"], p["msg_key"], p["line"])
            for i, w in enumerate(tokenize(line))]
    exp = pd.DataFrame(rows, columns=["seq", "pos", "msg_key", "token"])
    assert_same_rows(text.flat_map_values(spark, base_dir), exp, ["seq", "pos", "msg_key", "token"])


def test_branch_transform(spark, base_dir):
    p = _lines(base_dir)

    def branch(s):
        for w in text.BRANCHES:
            if s is not None and w in s:
                return w
        return text.DEFAULT_BRANCH
    b = p["line"].map(branch)
    lines = [_up(s) if br == "ring" else s for s, br in zip(p["line"], b)]
    exp = pd.DataFrame({"seq": p["seq"], "branch": b, "line": lines})
    assert_same_rows(text.branch_transform(spark, base_dir), exp, ["seq", "branch", "line"])


def test_upper_is_idempotent(spark, base_dir):
    once = text.map_values(spark, base_dir)
    twice = once.selectExpr("seq", "msg_key", "upper(line) AS line")
    assert once.exceptAll(twice).count() == 0
