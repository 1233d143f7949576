"""A Merkle manifest of a dataset: a digest that vouches for every row, and a short proof for each.

Rows are the leaves of one tree per group (a source, say); the roots of the groups, in order, are
the leaves of the tree above them. Up to 16 consecutive nodes become one parent, level by level.
At every level the first node of each run computes the places of its siblings, an equi-join
fetches their digests, and the first node then emits the parent. No group is gathered in a task,
however many rows it has, and every level is a sixteenth of the one below.

Rows with equal order columns (repeated rows, null keys) lie side by side in the order of their
digests. A null group is a group of its own and comes first. A table without rows has no root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.columns import free_name
from rivulet.session import new_work_dir

ARITY = 16
_PATH = "array<struct<left:string,right:string>>"
_ALL = "all"  # the tree above the groups


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row's values: each as its UTF-8 length, a colon and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return _sha256(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def _numbered(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """Add ``at``, a row's place in its ``tree`` from 0, and ``size``, the rows of the tree.

    Rows are sorted over all tasks and written once; only the counts of each task and tree are summed.
    """
    rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn(
        "_place", F.monotonically_increasing_id()).write.parquet(path)
    placed = rows.sparkSession.read.parquet(path).withColumn("_task", F.shiftright("_place", 33))
    tasks = placed.groupBy("tree", "_task").agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    starts = tasks.select("tree", "_task", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("size"))
    return placed.join(starts, ["tree", "_task"]).withColumn("at", F.col("_place") + F.col("_shift")).drop("_place", "_task", "_shift")


def _grow(leaves: DataFrame, path: str) -> list[DataFrame]:
    """All levels of nodes: ``tree, at, size, digest`` and, above the leaves, the digests of the ``children``."""
    nodes = leaves.select("tree", "at", "size", "digest")
    levels = [nodes]
    while nodes.where("size > 1").limit(1).count():
        growing = nodes.where("size > 1")
        places = F.sequence("at", F.least(F.col("at") + ARITY - 1, F.col("size") - 1))
        siblings = growing.where(F.col("at") % ARITY == 0).select("tree", "size", F.col("at").alias("first"), F.explode(places).alias("at"))
        runs = siblings.join(growing.select("tree", "at", "digest"), ["tree", "at"]).groupBy("tree", "size", "first").agg(
            F.sort_array(F.collect_list(F.struct("at", "digest")))["digest"].alias("children"))
        parents = runs.select("tree", (F.col("first") / ARITY).cast("long").alias("at"), F.ceil(F.col("size") / ARITY).alias("size"),
                              _sha256(F.concat_ws("", "children")).alias("digest"), "children")
        parents.write.parquet(f"{path}/{len(levels)}")
        nodes = leaves.sparkSession.read.parquet(f"{path}/{len(levels)}")
        levels.append(nodes)
    return levels


def _with_paths(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Add ``path``, a node's siblings from its own run up to the root, and the columns of ``tops``.

    ``tops`` has for each tree the path that goes on above it.
    """
    known = [c for c in tops.columns if c not in ("tree", "path")]
    above = None
    for nodes in [*levels[:0:-1], leaves]:
        own = [F.col(f"n.{c}") for c in nodes.columns]
        placed = nodes.where("size = 1").alias("n").join(tops.alias("t"), "tree").select(*own, "t.path", *[f"t.{c}" for c in known])
        if above is not None:
            slot, children = (F.col("n.at") % ARITY).cast("int"), F.col("p.children")
            run = F.struct(F.concat_ws("", F.slice(children, F.lit(1), slot)).alias("left"),
                           F.concat_ws("", F.slice(children, slot + 2, F.lit(ARITY))).alias("right"))
            parent = (F.col("n.tree") == F.col("p.tree")) & (F.floor(F.col("n.at") / ARITY) == F.col("p.at"))
            placed = placed.unionByName(nodes.where("size > 1").alias("n").join(above.alias("p"), parent).select(
                *own, F.concat(F.array(run), "p.path").alias("path"), *[f"p.{c}" for c in known]))
        above = placed
    return above


def manifest(rows: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """Prove every row: the columns of ``rows``, ``subroot`` of its group, ``root`` and ``path``.

    ``digest`` names the column of the rows' digests, ``group`` that of their groups and ``order`` the one
    that sorts a group. A new column whose name is taken gets underscores behind it.
    """
    path = new_work_dir(rows.sparkSession, "manifest")
    # "-" sorts before "=", so a null group comes before all texts
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    named = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), tree.alias("tree"),
                        F.col(order).alias("order"), F.col(digest).alias("digest"))
    leaves = _numbered(named, ["order", "digest"], f"{path}/leaves")
    levels = _grow(leaves, f"{path}/levels")
    roots = levels[0].where("size = 1")
    for nodes in levels[1:]:
        roots = roots.unionByName(nodes.where("size = 1").drop("children"))
    groups = _numbered(roots.select(F.lit(_ALL).alias("tree"), F.col("tree").alias("name"), "digest"), ["name"], f"{path}/groups")
    upper = _grow(groups, f"{path}/upper")
    root = upper[-1].where("size = 1").select("tree", F.array().cast(_PATH).alias("path"), F.col("digest").alias("root"))
    tops = _with_paths(groups, upper, root).select(F.col("name").alias("tree"), "path", F.col("digest").alias("subroot"), "root")
    return _with_paths(leaves, levels, tops).select(
        *[F.col(f"row.`{c}`") for c in rows.columns], *[F.col(c).alias(free_name(rows, c)) for c in ("subroot", "root", "path")])


def fold(digest: str | Column, path: str | Column = "path") -> Column:
    """The root that follows from a row's digest and its siblings. Another digest than the manifest's gives another root."""
    digest = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, digest, lambda below, run: _sha256(F.concat(run["left"], below, run["right"])))


def path_digest(path: str = "path") -> Column:
    """One digest of all siblings of a path, from left to right and from the leaf to the root."""
    return _sha256(F.concat_ws("", F.transform(path, lambda run: F.concat(run["left"], run["right"]))))
