"""Continuous joins of two logs whose tables change on both sides.

Each micro-batch holds new rows of both logs and goes through ``foreachBatch``. What earlier batches
have left is kept per batch id (``epoch_state``), so a repeated batch writes the same rows again and a
restart goes on behind the last one. The batch's own work is done by the joins that replay whole logs,
on the new rows and on what is kept for them, so a busy key is split there as it is in a replay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from rivulet.operators.joins import asof_lookup
from rivulet.operators.records import with_stream_time
from rivulet.streaming import epoch_state

_MARKS = "side int, clock timestamp, done long"


def both_logs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Two logs as one stream: each row's ``side`` (0 or 1) and its columns as ``row0`` or ``row1``."""
    rows = [F.struct(*[F.col(c) for c in log.columns]) for log in (left, right)]
    kinds = [log.select(row).schema[0].dataType for log, row in zip((left, right), rows)]
    return left.select(F.lit(0).alias("side"), rows[0].alias("row0"), F.lit(None).cast(kinds[1]).alias("row1")).unionByName(
        right.select(F.lit(1).alias("side"), F.lit(None).cast(kinds[0]).alias("row0"), rows[1].alias("row1")))


def _side(batch: DataFrame, side: int) -> DataFrame:
    return batch.where(F.col("side") == side).select(f"row{side}.*")


class TableJoin:
    """Writes each change of a join of two changelog tables once.

    ``changes`` maps the rows of both logs to the join's changes, with the ``source`` (a name of
    ``names``) and ``seq`` of the row that caused each. A row's time is the largest in its log so far.
    Between batches only the latest row of every key is kept. It counts as older than all new rows, so
    a log that runs ahead of the other is joined with what is known.
    """

    def __init__(self, changes: Callable[[DataFrame, DataFrame], DataFrame], names: tuple[str, str], keys: tuple[str, str],
                 state_root: str, sink_root: str):
        self.changes, self.names, self.keys, self.state_root, self.sink_root = changes, names, keys, state_root, sink_root

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        marks = epoch_state.previous(spark, f"{self.state_root}/marks", epoch)
        before = {r["side"]: r for r in marks.collect()} if marks is not None else {}
        batch = batch.persist()
        try:
            new, after = [], []
            for side in (0, 1):
                clock, done = (before[side]["clock"], before[side]["done"]) if side in before else (None, None)
                timed = with_stream_time(_side(batch, side))
                new.append(timed.withColumn("ts", F.greatest("ts", "stream_time", F.lit(clock).cast("timestamp"))).drop("stream_time"))
                last = new[side].agg(F.max("ts"), F.max("seq"), F.min("ts")).first()
                after.append((side, last[0] or clock, done if last[1] is None else last[1], last[2]))
            firsts = [first for *_, first in after if first is not None]
            rows = []
            for side, key in enumerate(self.keys):
                held = epoch_state.previous(spark, f"{self.state_root}/latest{side}", epoch)
                if held is not None and firsts:
                    just_before = F.lit(min(firsts)).cast("timestamp") - F.expr("INTERVAL 1 MILLISECOND")
                    held = held.withColumn("ts", just_before)
                rows.append(new[side] if held is None else held.unionByName(new[side]))
                latest = rows[side].where(F.col(key).isNotNull()).groupBy(key).agg(
                    F.max_by(F.struct(*rows[side].columns), "seq").alias("row")).select("row.*")
                epoch_state.write(latest, f"{self.state_root}/latest{side}", epoch)
            is_new = F.lit(False)
            for side, name in enumerate(self.names):
                done = before[side]["done"] if side in before else None
                is_new = is_new | ((F.col("source") == name) & (F.lit(True) if done is None else F.col("seq") > done))
            epoch_state.write(self.changes(*rows).where(is_new), self.sink_root, epoch)
            epoch_state.write(spark.createDataFrame([mark[:3] for mark in after], _MARKS), f"{self.state_root}/marks", epoch)
        finally:
            batch.unpersist()


class AsofJoin:
    """Gives each fact the table row current at its own time, and corrects it when a row that bears on it is read later.

    Both logs have ``seq``, ``ts``, ``msg_key`` and ``line``; ``finish`` maps facts with the current
    row's ``found`` line (null for none) to output rows. All facts and table rows are kept. A batch
    reads those of its own keys.
    """

    def __init__(self, finish: Callable[[DataFrame], DataFrame], state_root: str, sink_root: str):
        self.finish, self.state_root, self.sink_root = finish, state_root, sink_root

    def _known(self, batch: DataFrame, side: int, epoch: int) -> DataFrame:
        """New rows, and those of earlier batches whose keys the batch's other log has too."""
        new = _side(batch, side).where("msg_key IS NOT NULL").withColumn("fresh", F.lit(True))
        try:
            old = epoch_state.read_all(batch.sparkSession, f"{self.state_root}/log{side}").where(F.col(epoch_state.EPOCH) < epoch)
        except AnalysisException:
            return new
        touched = _side(batch, 1 - side).select("msg_key").distinct()
        return new.unionByName(old.drop(epoch_state.EPOCH).join(touched, "msg_key", "leftsemi").withColumn("fresh", F.lit(False)))

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            facts, table = (self._known(batch, side, epoch) for side in (0, 1))
            found = asof_lookup(facts.where("line IS NOT NULL"), F.col("msg_key"), F.col("ts"), table, F.col("msg_key"), F.col("ts"), F.col("seq"),
                                {"found": F.col("line"), "corrects": F.col("fresh")}, F.lit(True))
            self.finish(found.where(F.col("fresh") | F.col("corrects"))).write.mode("overwrite").parquet(f"{self.sink_root}/{epoch_state.EPOCH}={epoch}")
            for side in (0, 1):
                epoch_state.write(_side(batch, side).where("msg_key IS NOT NULL"), f"{self.state_root}/log{side}", epoch)
        finally:
            batch.unpersist()


def start_join(left: DataFrame, right: DataFrame, join: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True) -> StreamingQuery:
    w = both_logs(left, right).writeStream.foreachBatch(join).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()
