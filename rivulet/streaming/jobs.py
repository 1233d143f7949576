"""Continuous jobs: each ``start_*`` takes streaming inputs and output folders and
returns the started query. Inputs must deliver each key's rows in ``seq``
order (a log read in order does); checkpoints make every job resumable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions.retail import reward_points
from rivulet.plans.retail import masked_stream
from rivulet.plans.text import word_counts
from rivulet.streaming import epoch_state
from rivulet.streaming.stateful import (merge_champions, merge_staff, running_sums,
                                        shot_progress, use_rocksdb)


def _to_files(df: DataFrame, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    return (w.trigger(availableNow=True) if available_now else w).start()


def _each_batch(df: DataFrame, fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def start_game_progress(spark: SparkSession, shots: DataFrame, sink: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Progress rows of the shooting game, appended to ``sink``."""
    use_rocksdb(spark)
    return _to_files(shot_progress(shots), sink, checkpoint, available_now)


def start_state_machine(spark: SparkSession, shots: DataFrame, sink: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """The shooting game's state after every change of a player, appended to ``sink``."""
    use_rocksdb(spark)
    return _to_files(shot_progress(shots, min_best=None), sink, checkpoint, available_now)


def start_loyalty_points(spark: SparkSession, purchase_log: DataFrame, sink: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Rewards with per-customer running point totals, decoded and masked on the way in."""
    use_rocksdb(spark)
    p = masked_stream(purchase_log).where(F.col("customerId").isNotNull()).select(
        "seq", "customerId", (F.col("price") * F.col("quantity")).alias("purchaseTotal"),
        reward_points(F.col("price"), F.col("quantity")).alias("rewardPoints"))
    r = running_sums(p, "customerId", "rewardPoints", "totalPoints",
                     ["seq", "customerId", "purchaseTotal", "rewardPoints"])
    return _to_files(r, sink, checkpoint, available_now)


def start_sales_champion(spark: SparkSession, sales: DataFrame, state: str, sink: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Seller running totals (keyed state), then department champions merged per batch."""
    use_rocksdb(spark)
    r = running_sums(sales.where(F.col("userName").isNotNull()).select("seq", "userName", "department",
                                                                      "salesAmount"),
                     "userName", "salesAmount", "totalSalesAmount", ["seq", "userName", "department"])
    return _each_batch(r, lambda b, e: merge_champions(b, e, state, sink), checkpoint, available_now)


def start_department_payroll(spark: SparkSession, changes: DataFrame, state: str, sink: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Department totals, corrected per batch by what its employees had before."""
    return _each_batch(changes, lambda b, e: merge_staff(b, e, state, sink), checkpoint, available_now)


def start_word_count(spark: SparkSession, lines: DataFrame, sink: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Case-sensitive running word counts over text lines.

    Spark's streaming aggregation keeps each word's count in the state store,
    combining a batch's tokens per word before the shuffle. Every micro-batch
    writes the words whose count changed to its own epoch folder under
    ``sink``, so a retried batch overwrites the same output; the newest row
    per word over all folders is the current count.
    """
    use_rocksdb(spark)
    w = word_counts(lines).writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda batch, epoch: epoch_state.write(batch, sink, epoch))
    return (w.trigger(availableNow=True) if available_now else w).start()


def start_log_copy(spark: SparkSession, log: DataFrame, sink: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Deliver a log's rows unchanged to a file sink; the sink's commit log makes
    it exactly-once, so a re-run after completion adds nothing."""
    return _to_files(log, sink, checkpoint, available_now)


def interval_join_stream(names: DataFrame, addresses: DataFrame, within_ms: int = 60_000,
                         grace: str = "24 hours") -> DataFrame:
    """Name-address pairs logged within ``within_ms`` of each other, as a stream.

    Both sides carry a watermark of ``grace``; Spark's symmetric hash join keeps
    each side's rows only until no row within the bound can still arrive, so
    state is bounded by time, and each pair is appended once.
    """
    from rivulet.functions.text import first_field

    def side(df: DataFrame, p: str) -> DataFrame:
        return (df.where(F.col("line").isNotNull())
                .select(F.col("seq").alias(f"{p}_seq"), F.col("ts").alias(f"{p}_ts"),
                        first_field(F.col("line")).alias(f"{p}_key"), F.col("line").alias(f"{p}_line"))
                .withWatermark(f"{p}_ts", grace))
    left, right = side(names, "left"), side(addresses, "right")
    bound = F.expr(f"INTERVAL {within_ms} MILLISECONDS")
    cond = ((F.col("left_key") == F.col("right_key"))
            & (F.col("right_ts") >= F.col("left_ts") - bound) & (F.col("right_ts") <= F.col("left_ts") + bound))
    return left.join(right, cond, "inner").select(
        "left_seq", "right_seq", F.col("left_key").alias("key"),
        F.concat(F.col("left_line"), F.lit("----"), F.col("right_line")).alias("value"))


def start_interval_join(spark: SparkSession, names: DataFrame, addresses: DataFrame, sink: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    return _to_files(interval_join_stream(names, addresses), sink, checkpoint, available_now)


def start_traffic_bursts(spark: SparkSession, traffic: DataFrame, state: str, sink: str, checkpoint: str,
                         threshold: int = 10, available_now: bool = True) -> StreamingQuery:
    """Burst alerts, written again each time a window's count rises at or above ``threshold``."""
    from rivulet.streaming.windows import WindowedCounter, start_windowed

    counter = WindowedCounter(["remoteAddress"], 60_000, 60_000, 0, "requests", state, sink, emit="updates",
                              finish=lambda d: d.where(F.col("requests") >= threshold),
                              key_filter=lambda d: d.where(F.col("remoteAddress").isNotNull()))
    return start_windowed(traffic, counter, checkpoint, available_now)


def start_page_views(spark: SparkSession, traffic: DataFrame, state: str, sink: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Views per page and hopping window, each appended once after it closes."""
    from rivulet.streaming.windows import WindowedCounter, start_windowed

    counter = WindowedCounter(["page"], 60_000, 10_000, 0, "views", state, sink, emit="closed",
                              key_filter=lambda d: d.where(F.col("page").isNotNull()))
    return start_windowed(traffic, counter, checkpoint, available_now)


def start_sliding_beats(spark: SparkSession, beats: DataFrame, state: str, sink: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Beats per patient and record-aligned one-minute window, each appended once after it closes."""
    from rivulet.streaming.sliding import SlidingCounter

    return _each_batch(beats, SlidingCounter("patient_id", 60_000, 10_000, "beats", state, sink), checkpoint, available_now)


def start_heartbeat_alerts(spark: SparkSession, beats: DataFrame, patients: Callable[[], DataFrame],
                           rooms: Callable[[], DataFrame], state: str, sink: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Doctor alerts from windows of beats, appended once each window closes.

    ``patients`` and ``rooms`` give the current changelog tables (read from
    their beginning at each batch), so a closing window sees the versions
    current at its close instant.
    """
    from rivulet.plans.ward import alert_rows
    from rivulet.streaming.windows import WindowedCounter, start_windowed

    counter = WindowedCounter(["patient_id"], 60_000, 60_000, 1_000, "beats", state, sink, emit="closed",
                              finish=lambda w: alert_rows(w, patients(), rooms()),
                              key_filter=lambda d: d.where(F.col("patient_id").isNotNull()))
    return start_windowed(beats.select("seq", "ts", "patient_id"), counter, checkpoint, available_now)


def visitor_sessions_counter(state: str, sink: str, gap_ms: int = 60_000, lateness_ms: int = 15 * 60_000):
    from rivulet.streaming.windows import SessionCounter

    return SessionCounter("remoteAddress", gap_ms, lateness_ms, state, sink)


def start_visitor_sessions(spark: SparkSession, traffic: DataFrame, counter, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Visits per address, each appended once it is final; ``counter.drain`` after the last input."""
    from rivulet.streaming.windows import start_windowed

    return start_windowed(traffic, counter, checkpoint, available_now)


def start_session_changes(spark: SparkSession, traffic: DataFrame, state: str, sink: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Visits per address, written as they close, withdrawn and replaced when late requests change them."""
    from rivulet.streaming.session_changes import SessionChanges

    return _each_batch(traffic, SessionChanges("remoteAddress", 60_000, state, sink), checkpoint, available_now)


def start_top_salaries(spark: SparkSession, changes: DataFrame, state: str, sink: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Each department's highest current salary and its earner, written again when they may have changed."""
    from rivulet.streaming.top_earners import merge_slot_tops, slot_tops

    use_rocksdb(spark)
    return _each_batch(slot_tops(changes), lambda b, e: merge_slot_tops(b, e, state, sink), checkpoint, available_now)


def start_names_with_address(spark: SparkSession, names: DataFrame, addresses: DataFrame, state: str, sink: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Each name record with the address current at its time, written again when an address read later corrects it."""
    from rivulet.plans.users import with_address
    from rivulet.streaming.table_joins import AsofJoin, start_join

    columns = ["seq", "ts", "msg_key", "line"]
    join = AsofJoin(lambda d: with_address(d, "found"), state, sink)
    return start_join(names.select(*columns), addresses.select(*columns), join, checkpoint, available_now)


def start_user_table_changes(spark: SparkSession, names: DataFrame, addresses: DataFrame, state: str, sink: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Every change of the join of the latest names and addresses, appended once."""
    from rivulet.plans.users import ADDRESS, NAME, joined_table_changes
    from rivulet.streaming.table_joins import TableJoin, start_join

    join = TableJoin(joined_table_changes, (NAME, ADDRESS), ("msg_key", "msg_key"), state, sink)
    return start_join(names, addresses, join, checkpoint, available_now)


def start_patient_room_changes(spark: SparkSession, patients: DataFrame, rooms: DataFrame, state: str, sink: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Every change of the join of patients and their rooms, appended once."""
    from rivulet.plans.ward import patient_room_changes
    from rivulet.streaming.table_joins import TableJoin, start_join

    join = TableJoin(patient_room_changes, ("patient_changes", "room_changes"), ("patient_id", "room_id"), state, sink)
    return start_join(patients, rooms, join, checkpoint, available_now)
