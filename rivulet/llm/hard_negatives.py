"""Hard negatives: for an anchor and one of its positives, the rows of other labels that score nearly as high.

The score of two rows is the inner product of their vectors in whole numbers. Most scores are never
computed. A few reference directions are chosen, and each row stores its angle to every one of them.
By the triangle inequality the angle between two rows lies between the difference and the sum of their
angles to a reference, which bounds their cosine and, with the norms, their score. Rows lie in the order
of their nearest reference and angle, so that 256 rows in a row, a window, have angles alike. Only
windows whose bounds overlap the scores that an anchor still looks for are scored.

Anchors are dealt into groups and rows into shares, both of bounded size. One task lets a group meet a
share, and returns no more than the best rows of the share for each anchor.

Rows without an id or a label take no part, nor do those whose vector is null or has a null or non-finite
component. Of rows with one id the least counts. Shorter vectors end in zeros. Scores are exact up to 2^53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import new_work_dir

SCALE = 256
REFERENCES = 16
WINDOW = 256
BLOCK = 4096  # rows that are kept and moved together
ANCHORS = 512  # anchors that meet a block at once
SHARE = 1 << 15  # rows that one task looks through
GROUP = 1 << 15  # anchors that one task looks for
_HELD = 1 << 17  # rows found that are kept before the best are picked
_SLACK = 1e-6  # radians: more than the angles' rounding errors
_BLOCK_SCHEMA = "block long, ids binary, labels binary, vectors binary, angles binary, ranges binary"


def usable_rows(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """The rows that take part: ``id, label, vector``, with whole numbers as components."""
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    fine = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id).isNotNull() & F.col(label).isNotNull() & F.coalesce(fine, F.lit(False)))
    least = rows.select(F.col(id).cast("long").alias("id"), F.struct(F.col(label).cast("long").alias("label"), whole.alias("vector")).alias("row"))
    return least.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.label", "row.vector")


def _matrix(vectors: pa.Array, rest: float = 0.0) -> np.ndarray:
    """Lists as rows; ``rest`` fills the shorter ones."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.full((len(vectors), max(int(lengths.max(initial=0)), 1)), rest)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _angles(rows: np.ndarray, references: np.ndarray) -> np.ndarray:
    width = max(rows.shape[1], references.shape[1])
    rows, references = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (rows, references))
    norms = np.linalg.norm(rows, axis=1)[:, None] * np.linalg.norm(references, axis=1)
    return np.arccos(np.clip(rows @ references.T / np.where(norms > 0, norms, 1), -1, 1))


def _packer(references: np.ndarray, size: int):
    """Put the sorted rows of a task into blocks. ``ranges`` holds the score ranges that an anchor looks for."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        rest = None

        def block(rows: pa.Table) -> pa.RecordBatch:
            nonlocal number
            vectors = _matrix(rows["vector"].combine_chunks())
            columns = [rows["id"].to_numpy(), rows["label"].to_numpy(), vectors, _angles(vectors, references),
                       _matrix(rows["ranges"].combine_chunks(), np.nan)]
            place, number = (task << 32) + number, number + 1
            return pa.RecordBatch.from_arrays([pa.array([place]), *[pa.array([c.tobytes()], pa.binary()) for c in columns]],
                                              names=["block", "ids", "labels", "vectors", "angles", "ranges"])

        for batch in batches:
            rest = pa.concat_tables([*([rest] if rest is not None else []), pa.Table.from_batches([batch])])
            while len(rest) >= size:
                yield block(rest[:size])
                rest = rest[size:]
        if rest is not None and len(rest):
            yield block(rest)
    return pack


def _placer(references: np.ndarray):
    """Add the nearest reference and the angle to it."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = _angles(_matrix(batch["vector"]), references)
            near = angles.argmin(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near), pa.array(angles[np.arange(len(near)), near])],
                                             names=[*batch.schema.names, "near", "angle"])
    return place


def _blocks(rows: DataFrame, references: np.ndarray, size: int, path: str) -> DataFrame:
    """Write rows in blocks, in the order of the nearest reference and the angle to it. ``ranges`` may be missing."""
    if "ranges" not in rows.columns:
        rows = rows.withColumn("ranges", F.array().cast("array<double>"))
    placed = rows.select("id", "label", "vector", "ranges").mapInArrow(
        _placer(references), "id long, label long, vector array<double>, ranges array<double>, near long, angle double")
    ordered = placed.repartitionByRange("near", "angle", "id").sortWithinPartitions("near", "angle", "id")
    ordered.select("id", "label", "vector", "ranges").mapInArrow(_packer(references, size), _BLOCK_SCHEMA).write.parquet(path)
    return rows.sparkSession.read.schema(_BLOCK_SCHEMA).parquet(path)


class _Best:
    """The best ``most`` rows found so far for every range of every anchor; smaller ids win ties."""

    def __init__(self, ranges: int, most: int):
        self.most, self.least = most, np.full(ranges, -np.inf)
        self.found, self.held = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))], 0

    def add(self, range_: np.ndarray, score: np.ndarray, id_: np.ndarray) -> None:
        self.found.append((range_, score, id_))
        self.held += len(id_)
        if self.held > _HELD:
            self.pick()

    def pick(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Forget all but the best: their ranges, scores and ids."""
        range_, score, id_ = (np.concatenate(x) for x in zip(*self.found))
        order = np.lexsort((id_, -score, range_))
        range_ = range_[order]
        rank = np.arange(len(order)) - np.searchsorted(range_, range_)
        kept, last = order[rank < self.most], rank == self.most - 1
        self.least[range_[last]] = score[order[last]]
        self.found, self.held = [(range_[rank < self.most], score[kept], id_[kept])], 0
        return self.found[0]


def _read(table: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
    """The blocks of a table: ``ids, labels, vectors, angles, ranges``."""
    for i in range(len(table)):
        ids, labels, *rest = (table[c][i].as_buffer() for c in ("ids", "labels", "vectors", "angles", "ranges"))
        ids = np.frombuffer(ids, np.int64)
        yield ids, np.frombuffer(labels, np.int64), *[np.frombuffer(x, np.float64).reshape(len(ids), -1) for x in rest]


def _search(same_label: bool, most: int):
    """For a group of anchors and a share of the rows: ``anchor, slot, id, score`` of the best rows in each range."""
    def look(anchors: tuple[np.ndarray, ...], rows: pa.Table) -> pa.Table:
        ids, labels, vectors, angles, ranges = anchors
        low, high = ranges[:, ::2], ranges[:, 1::2]  # not a number where an anchor has fewer ranges
        slots, norms = low.shape[1], np.linalg.norm(vectors, axis=1)
        best = _Best(low.size, most)
        for their_ids, their_labels, theirs, their_angles, _ in _read(rows):
            width = max(vectors.shape[1], theirs.shape[1])
            vectors, theirs = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (vectors, theirs))
            for at in range(0, len(theirs), WINDOW):
                own, near = theirs[at : at + WINDOW], their_angles[at : at + WINDOW]
                sizes = np.linalg.norm(own, axis=1)
                down, up = near.min(0) - _SLACK, near.max(0) + _SLACK
                closest = np.maximum(np.maximum(down - angles, angles - up), 0).max(1)
                farthest = np.minimum(np.minimum(angles + up, 2 * np.pi - angles - down), np.pi).min(1)
                top, bottom = np.cos(closest), np.cos(farthest)
                top = norms * np.where(top > 0, sizes.max(), sizes.min()) * top + 1
                bottom = norms * np.where(bottom > 0, sizes.min(), sizes.max()) * bottom - 1
                wanted = np.maximum(low, best.least.reshape(low.shape))
                some = np.flatnonzero(((top[:, None] >= wanted) & (bottom[:, None] <= high)).any(1))
                if not len(some):
                    continue
                scores = vectors[some] @ own.T
                lowest, highest = np.fmin.reduce(wanted[some], 1), np.fmax.reduce(high[some], 1)
                a, b = np.nonzero((scores >= lowest[:, None]) & (scores <= highest[:, None]))
                fits = ((labels[some[a]] == their_labels[at + b]) == same_label) & (ids[some[a]] != their_ids[at + b])
                a, b = a[fits], b[fits]
                score, a = scores[a, b], some[a]
                i, slot = np.nonzero((score[:, None] >= wanted[a]) & (score[:, None] <= high[a]))
                best.add(a[i] * slots + slot, score[i], their_ids[at + b[i]])
        range_, score, id_ = best.pick()
        return pa.table({"anchor": ids[range_ // slots], "slot": range_ % slots, "id": id_,
                         "score": np.clip(score, -2.0**63, 2.0**63 - 1024).astype(np.int64)})

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        none = pa.table({c: pa.array([], pa.int64()) for c in ("anchor", "slot", "id", "score")})
        return pa.concat_tables([none, *(look(block, rows) for block in _read(anchors))])
    return search


def _best(anchors: DataFrame, blocks: DataFrame, same_label: bool, most: int) -> DataFrame:
    """Let every group of anchors meet every share of the rows, and rank what they find."""
    def parts(d: DataFrame, size: int) -> int:
        return -(-(d.agg(F.sum(F.octet_length("ids"))).first()[0] or 8) // (8 * size))

    groups, shares = parts(anchors, GROUP), parts(blocks, SHARE)
    dealt = lambda n: F.pmod(F.xxhash64("block"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = anchors.withColumn("group", dealt(groups)).withColumn("share", every(shares)).groupBy("group", "share")
    theirs = blocks.withColumn("share", dealt(shares)).withColumn("group", every(groups)).groupBy("group", "share")
    found = own.cogroup(theirs).applyInArrow(_search(same_label, most), "anchor long, slot long, id long, score long")
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """Hard negatives of every anchor and positive, best first.

    ``rows`` come from ``usable_rows``. An anchor's positives are the best other rows of its label. A row
    of another label is a hard negative if its score is between ``least`` and ``most`` percent of the positive's.
    The result has ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    spark, path = rows.sparkSession, new_work_dir(rows.sparkSession, "hard-negatives")
    some = rows.orderBy(F.xxhash64("id"), "id").limit(REFERENCES).select("vector").toArrow()["vector"].combine_chunks()
    references = _matrix(some) if len(some) else np.zeros((1, 1))
    blocks = _blocks(rows, references, BLOCK, f"{path}/rows")

    anchors = rows.where(is_anchor)
    open_range = F.array(F.lit(float("-inf")), F.lit(float("inf")))
    first = _blocks(anchors.withColumn("ranges", open_range), references, ANCHORS, f"{path}/anchors")
    _best(first, blocks, True, positives).write.parquet(f"{path}/positives")
    good = spark.read.parquet(f"{path}/positives").select(
        F.col("anchor").alias("anchor_id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("slot"))

    score = F.col("positive_score")
    ends = F.array(F.ceil(score * least / 100).cast("double"), F.floor(score * most / 100).cast("double"))
    ranges = good.groupBy("anchor_id").agg(F.flatten(F.transform(
        F.sort_array(F.collect_list(F.struct("slot", ends.alias("ends")))), lambda x: x["ends"])).alias("ranges"))
    looking = anchors.join(ranges, anchors["id"] == ranges["anchor_id"]).select("id", "label", "vector", "ranges")
    second = _blocks(looking, references, ANCHORS, f"{path}/looking")
    found = _best(second, blocks, False, negatives)
    return good.join(found.withColumnRenamed("anchor", "anchor_id"), ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
