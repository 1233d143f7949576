"""Record-aligned sliding windows on streams, each appended once after it closes.

A record at ``t`` lies in every window that ends in ``[t, t + size]``. It is kept as two end points,
+1 where these ends begin and -1 behind the last of them, and the running sum over a key's end points is the
count of a window that ends there. Between batches, state holds the end points past the clock less the
grace, and one point for each key with the sum of all points before. No later record reaches
back behind that line, since it would be late, so state stays as small as the last minute of records.

Clock, state and output are kept per batch id, so retries and restarts neither lose nor repeat a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.records import with_stream_time
from rivulet.operators.scan import TIME_BUCKET_MS, Agg, prefix_aggregate
from rivulet.streaming import epoch_state
from rivulet.streaming.windows import read_clock, write_clock


def end_points(records: DataFrame, key: str, size_ms: int, grace_ms: int) -> DataFrame:
    """``key, end_ms, weight, defines``: where each record's windows begin and stop, and which ends it defines.

    A record defines the window that ends with it and the one that starts just after it. It neither defines
    nor counts in windows whose end plus grace is at or before its ``stream_time``.
    """
    t = F.unix_millis("ts")
    first_open = F.coalesce(F.unix_millis("stream_time") - grace_ms + 1, t)
    begin, stop = F.greatest(t, first_open), t + size_ms + 1
    point = lambda end, weight, defines: F.struct(end.alias("end_ms"), F.lit(weight).cast("long").alias("weight"), defines.alias("defines"))
    points = F.array(F.when(begin < stop, point(begin, 1, t >= first_open)), F.when(begin < stop, point(stop, -1, F.lit(True))),
                     F.when((begin >= stop) & (stop >= first_open), point(stop, 0, F.lit(True))))
    return records.where(F.col(key).isNotNull()).select(key, F.explode(points).alias("p")).where("p IS NOT NULL").select(key, "p.*")


class SlidingCounter:
    """Counts of records per ``key`` and sliding window, for ``foreachBatch`` on a log read in ``seq`` order."""

    def __init__(self, key: str, size_ms: int, grace_ms: int, out: str, state_root: str, sink_root: str):
        self.key, self.size_ms, self.grace_ms, self.out = key, size_ms, grace_ms, out
        self.clock_root, self.points_root, self.sink_root = state_root + "/clock", state_root + "/points", sink_root

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        before, done, last = read_clock(spark, self.clock_root, epoch)
        batch = batch.where(F.col("seq") > done) if done is not None else batch  # copies of rows of earlier batches
        timed = with_stream_time(batch)
        if before is not None:
            timed = timed.withColumn("stream_time", F.greatest(F.col("stream_time"), F.lit(before)))
        points = end_points(timed, self.key, self.size_ms, self.grace_ms)
        if last is not None:
            points = points.unionByName(epoch_state.at(spark, self.points_root, last))
        batch_max, batch_done = batch.agg(F.max("ts"), F.max("seq")).first()
        clock = max([t for t in (before, batch_max) if t is not None], default=None)

        merged = points.groupBy(self.key, "end_ms").agg(F.sum("weight").alias("weight"), F.max("defines").alias("defines"))
        epoch_state.write(merged, self.points_root + "_all", epoch)
        merged = epoch_state.at(spark, self.points_root + "_all", epoch)
        is_closed = F.col("end_ms") <= F.unix_millis(F.lit(clock)) - self.grace_ms if clock is not None else F.lit(False)
        ended = merged.where(is_closed)
        counts = prefix_aggregate(ended, [self.key], [F.col("end_ms")], [Agg(self.out, "sum", F.col("weight"))],
                                  F.floor(F.col("end_ms") / TIME_BUCKET_MS).cast("long"))
        windows = counts.where(F.col("defines") & (F.col(self.out) > 0)).select(
            self.key, F.timestamp_millis(F.col("end_ms") - self.size_ms).alias("window_start"),
            F.timestamp_millis("end_ms").alias("window_end"), F.col(self.out).cast("long").alias(self.out))
        epoch_state.write(windows, self.sink_root, epoch)
        carried = ended.groupBy(self.key).agg(F.max("end_ms").alias("end_ms"), F.sum("weight").alias("weight")).where("weight != 0")
        epoch_state.write(merged.where(~is_closed).unionByName(carried.withColumn("defines", F.lit(False))), self.points_root, epoch)
        write_clock(spark, self.clock_root, epoch, clock, done if batch_done is None else batch_done)
