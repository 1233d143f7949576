"""Per-key sequential state on streams with ``transformWithStateInPandas``.

Each processor keeps one value per key in the state store (RocksDB), sorts a
key's rows of the micro-batch by ``seq`` and steps through them, so results
equal the batch jobs as long as each key's rows arrive in ``seq`` order.
Decomposable group totals downstream are merged per batch in ``foreachBatch``
from partial aggregates (see ``epoch_state``), so a busy group never has to
sit in a single stateful task.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from rivulet.operators.changelog import change_rows, regroup_deltas
from rivulet.streaming import epoch_state

#: Stands for the ``seq`` of what earlier batches left: smaller than any other.
KEPT = -(2**63)
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb(spark: SparkSession) -> None:
    """State for ``transformWithState`` lives in RocksDB, spilling to disk beyond memory."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def _rows(rows: Iterator[pd.DataFrame]) -> pd.DataFrame:
    return pd.concat(list(rows), ignore_index=True).sort_values("seq", kind="stable")


def _none(v):
    return None if v is None or (isinstance(v, float) and v != v) else v


class RunningSum(StatefulProcessor):
    """Adds ``value`` to a per-key running total; emits every row with the total so far.

    Null values add nothing. Whole-number totals are exact; one beyond 64 bits is emitted as null.
    """

    def __init__(self, value: str, out: str, carry: list[str], integral: bool = False):
        self.value, self.out, self.carry, self.integral = value, out, carry, integral

    def init(self, handle: StatefulProcessorHandle) -> None:
        kind = T.DecimalType(38, 0) if self.integral else T.DoubleType()
        self.total = handle.getValueState("total", T.StructType([T.StructField("t", kind)]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _rows(rows)
        cast = int if self.integral else float
        t = cast(self.total.get()[0]) if self.total.exists() else cast(0)
        totals = []
        for v in pdf[self.value].tolist():
            t += cast(0 if _none(v) is None else v)
            totals.append(t if not self.integral or -2**63 <= t < 2**63 else None)
        self.total.update((Decimal(t) if self.integral else t,))
        out = pdf[self.carry].copy()
        out[self.out] = pd.array(totals, dtype="Int64") if self.integral else totals
        yield out

    def close(self) -> None:
        pass


class ShotMachine(StatefulProcessor):
    """The shooting game's per-player state; emits progress rows with best >= ``min_best``.

    With ``min_best`` None it emits a row for every change, deletes included.
    """

    STATE = T.StructType([T.StructField("count", T.LongType()), T.StructField("best", T.IntegerType()),
                          T.StructField("last", T.IntegerType()), T.StructField("status", T.StringType()),
                          T.StructField("name", T.StringType())])

    def __init__(self, max_shots: int = 10, min_best: int | None = 8):
        self.max_shots, self.min_best = max_shots, min_best

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("shots", self.STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _rows(rows)
        st = tuple(self.state.get()) if self.state.exists() else None
        out = []
        for seq, deleted, name, score in zip(pdf["seq"], pdf["deleted"], pdf["playerName"], pdf["score"]):
            if deleted:
                if self.min_best is None:
                    out.append((int(seq), key[0], key[0], -1, -1, -1, "FINISHED"))
                continue
            score = int(_none(score) or 0)
            if st is None:
                st = (1, score, score, "PROGRESS", _none(name))
            elif st[3] == "PROGRESS":
                if st[0] == self.max_shots:
                    st = (st[0], st[1], st[2], "FINISHED", st[4])
                else:
                    st = (st[0] + 1, max(st[1], score), score, "PROGRESS", st[4])
            if self.min_best is None or (st[3] == "PROGRESS" and st[1] >= self.min_best):
                out.append((int(seq), key[0], st[4], st[0], st[1], st[2], st[3]))
        if st is not None:
            self.state.update(st)
        yield pd.DataFrame(out, columns=["seq", "player", "playerName", "count", "bestScore", "lastScore",
                                         "status"])

    def close(self) -> None:
        pass


def running_sums(rows: DataFrame, key: str, value: str, out: str, carry: list[str]) -> DataFrame:
    """Streaming per-key running total of ``value`` (``carry`` columns passed through)."""
    integral = isinstance(rows.schema[value].dataType, (T.LongType, T.IntegerType))
    fields = {f.name: f for f in rows.schema.fields}
    ordered = T.StructType([fields[c] for c in carry] +
                           [T.StructField(out, T.LongType() if integral else T.DoubleType())])
    return rows.groupBy(key).transformWithStateInPandas(RunningSum(value, out, carry, integral), ordered,
                                                        "Append", "None")


def shot_progress(shots: DataFrame, min_best: int | None = 8) -> DataFrame:
    """Streaming game progress rows from a shot changelog stream; a row for every change if ``min_best`` is None."""
    s = shots.where(F.col("player").isNotNull()).select(
        "seq", "player", F.col("value").isNull().alias("deleted"), F.col("value.playerName").alias("playerName"),
        F.col("value.score").alias("score"))
    schema = ("seq long, player string, playerName string, count long, bestScore int, lastScore int, "
              "status string")
    return s.groupBy("player").transformWithStateInPandas(ShotMachine(min_best=min_best), schema, "Append", "None")


def merge_staff(batch: DataFrame, epoch: int, state_root: str, sink_root: str) -> None:
    """Add one batch of employee changes to the department totals and write the departments it touched.

    The live employees are kept as a table. Those that the batch changes enter it as changes before all
    others, so that their old values are taken back; all employees of a batch are worked on at once.
    The batch is read once and kept meanwhile.
    """
    changes = change_rows(batch, "emp_no", ["department", "salary"]).persist()
    try:
        _merge_changes(changes, epoch, state_root, sink_root)
    finally:
        changes.unpersist()


def _merge_changes(changes: DataFrame, epoch: int, state_root: str, sink_root: str) -> None:
    fields = ["department", "salary"]
    last = epoch_state.previous(changes.sparkSession, f"{state_root}/staff", epoch)
    known = changes.limit(0) if last is None else last.select(F.lit(KEPT).alias("seq"), "emp_no", F.lit(False).alias("deleted"), *fields)
    newest = known.unionByName(changes).groupBy("emp_no").agg(F.max_by(F.struct("deleted", *fields), "seq").alias("row"))
    epoch_state.write(newest.where(~F.col("row.deleted") & F.col("row.department").isNotNull()).select(
        "emp_no", *[f"row.{f}" for f in fields]), f"{state_root}/staff", epoch)
    before = known.join(changes.select("emp_no").distinct(), "emp_no", "left_semi")
    deltas = regroup_deltas(before.unionByName(changes), "emp_no", "department", fields).where(F.col("seq") > KEPT)
    merge_group_totals(deltas, epoch, f"{state_root}/totals", sink_root)


def merge_group_totals(batch: DataFrame, epoch: int, state_root: str, sink_root: str) -> None:
    """Add one batch of signed deltas to the per-department totals and write the changed departments.

    The batch is read once, and partially aggregated per department before any shuffle.
    """
    spark = batch.sparkSession
    merged = batch.groupBy("department").agg(
        F.sum(F.col("sign") * F.coalesce(F.col("salary"), F.lit(0.0))).alias("totalSalary"),
        F.sum(F.col("sign").cast("long")).alias("headcount")).withColumn("changed", F.lit(True))
    prev = epoch_state.previous(spark, state_root, epoch)
    if prev is not None:
        merged = merged.unionByName(prev.withColumn("changed", F.lit(False)))
    totals = merged.groupBy("department").agg(F.sum("totalSalary").alias("totalSalary"),
                                              F.sum("headcount").alias("headcount"), F.max("changed").alias("changed"))
    epoch_state.write(totals, state_root, epoch)
    epoch_state.write(epoch_state.at(spark, state_root, epoch).where("changed").drop("changed"), sink_root, epoch)


def merge_champions(batch: DataFrame, epoch: int, state_root: str, sink_root: str) -> None:
    """Keep per department the highest running total seen (smaller seq wins ties)."""
    spark = batch.sparkSession
    best = F.max_by(F.struct("userName", "seq", "totalSalesAmount"),
                    F.struct(F.col("totalSalesAmount"), -F.col("seq"))).alias("c")
    part = batch.where(F.col("department").isNotNull()).groupBy("department").agg(best).select(
        "department", "c.userName", "c.seq", "c.totalSalesAmount")
    prev = epoch_state.previous(spark, state_root, epoch)
    merged = part if prev is None else prev.unionByName(part)
    champs = merged.groupBy("department").agg(best).select("department", "c.userName", "c.seq",
                                                            "c.totalSalesAmount")
    epoch_state.write(champs, state_root, epoch)
    written = spark.read.parquet(f"{state_root}/{epoch_state.EPOCH}={epoch}")
    written.join(part.select("department"), "department", "left_semi").write.mode("overwrite").parquet(
        f"{sink_root}/{epoch_state.EPOCH}={epoch}")


def latest_per_key(spark: SparkSession, sink_root: str, key: list[str]) -> DataFrame:
    """The newest written row per key over all batches of a sink."""
    raw = spark.read.parquet(sink_root)
    cols = [c for c in raw.columns if c != epoch_state.EPOCH]
    g = raw.groupBy(*key).agg(F.max_by(F.struct(*[c for c in cols if c not in key]),
                                       F.col(epoch_state.EPOCH)).alias("_r"))
    return g.select(*key, *[F.col(f"_r.{c}").alias(c) for c in cols if c not in key]).select(*cols)
