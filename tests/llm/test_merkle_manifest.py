"""Manifests against a plain version, and what a changed row does to its proof."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from rivulet.llm.merkle_manifest import fold, manifest, path_digest, row_digest


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple]]]:
    """The root, and for each leaf the siblings on its left and right at each level."""
    paths: list[list[tuple]] = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    paths[leaf].append(("".join(nodes[run.start : i]), "".join(nodes[i + 1 : run.stop])))
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [sha(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], paths


def digest(row: tuple) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def test_manifest_equals_the_plain_tree(spark):
    groups = {None: 3, "": 1, "a": 300, "B": 16, "é": 17}  # in the order of their bytes: null, "", B, a, é
    rows = [(None if i == 0 else i // 2, name, f"text {i}") for name, n in groups.items() for i in range(n)]
    frame = spark.createDataFrame([(*r, "kept") for r in rows], "key long, name string, text string, root string").withColumn(
        "own", row_digest(F.col("key"), F.col("name"), F.col("text")))
    found = manifest(frame, "name", "key", "own").select(
        "own", "root", "subroot", F.col("root_").alias("top"), path_digest().alias("proof"), fold("own").alias("folded"),
        fold(F.lit(sha("changed"))).alias("changed")).collect()

    names = [None, "", "B", "a", "é"]
    leaves = {n: sorted([(-1 if r[0] is None else r[0], digest(r)) for r in rows if r[1] == n]) for n in names}
    trees = {n: tree([d for _, d in leaves[n]]) for n in names}
    top, above = tree([trees[n][0] for n in names])
    expected = {}
    for name, rest in zip(names, above):
        for (_, leaf), path in zip(leaves[name], trees[name][1]):
            expected[leaf] = (trees[name][0], sha(*[side for run in path + rest for side in run]))
    assert len(found) == len(rows)
    for row in found:
        assert (row.root, row.top, row.folded) == ("kept", top, top)
        assert (row.subroot, row.proof) == expected[row.own]
        assert row.changed != top


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, None, "d" * 64)], "key long, name string, own string")
    row = manifest(one, "name", "key", "own").select("subroot", "root", path_digest().alias("proof")).first()
    assert tuple(row) == ("d" * 64, "d" * 64, sha(""))
    assert manifest(one.limit(0), "name", "key", "own").collect() == []
