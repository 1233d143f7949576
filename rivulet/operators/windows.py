"""Time windows over logs: tumbling, hopping, sliding and session windows,
with the late-record rule and closed-window reporting.

Lateness follows stream time (see ``records.with_stream_time``): a record is
late for a window when ``window end + grace <= stream time``; late records
are not counted in that window. A window is closed once ``end + grace`` is at
or before the largest record time seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.scan import TIME_BUCKET_MS, Agg, prefix_aggregate, time_bucket


def ms(n: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(n / 1000.0))


def tumbling_start(ts: Column, size_ms: int) -> Column:
    """Epoch-aligned start of the ``size_ms`` window holding ``ts``."""
    return F.timestamp_millis(F.floor(F.unix_millis(ts) / F.lit(size_ms)) * F.lit(size_ms))


def counted(window_end: Column, stream_time: Column, grace_ms: int) -> Column:
    """True when a record with this stream time still counts in a window ending at ``window_end``."""
    return stream_time.isNull() | (F.unix_millis(window_end) + F.lit(grace_ms) > F.unix_millis(stream_time))


def closed(window_end: Column, max_time: Column, grace_ms: int) -> Column:
    return F.unix_millis(window_end) + F.lit(grace_ms) <= F.unix_millis(max_time)


def hopping_windows(df: DataFrame, ts: str, size_ms: int, slide_ms: int) -> DataFrame:
    """One row per record and window holding it, with ``window_start``/``window_end``.

    Windows are ``[start, start + size)`` for starts at multiples of ``slide``
    since the epoch; a tumbling window is the case ``slide == size``.
    """
    n = size_ms // slide_ms
    first = F.floor(F.unix_millis(F.col(ts)) / F.lit(slide_ms)) * F.lit(slide_ms)
    if n == 1:
        out = df.withColumn("_w_start", first)
    else:
        out = df.withColumn("_w_start", F.explode(F.sequence(first - F.lit((n - 1) * slide_ms), first,
                                                             F.lit(slide_ms).cast("long"))))
    return (out.withColumn("window_start", F.timestamp_millis(F.col("_w_start")))
            .withColumn("window_end", F.timestamp_millis(F.col("_w_start") + F.lit(size_ms)))
            .drop("_w_start"))


def windowed_counts(df: DataFrame, keys: list[str], ts: str, size_ms: int, slide_ms: int,
                    grace_ms: int | None = None, stream_time: str = "stream_time",
                    out: str = "count") -> DataFrame:
    """Count records per key and hopping (or tumbling) window.

    With ``grace_ms`` set, records late for a window (by ``stream_time``) are
    not counted in it and windows left with no counted record are omitted.
    Partial counts are combined before the shuffle on ``(key, window)``, so a
    hot key is spread over its windows. Where windows overlap, records are first
    counted by slide and number of windows that still take them, and only these
    counts are copied to their windows.
    """
    n = size_ms // slide_ms
    if n > 1:
        last = F.floor(F.unix_millis(F.col(ts)) / F.lit(slide_ms)) * F.lit(slide_ms)
        open_windows = F.lit(n)
        if grace_ms is not None:
            left = last + F.lit(size_ms + grace_ms) - F.unix_millis(F.col(stream_time))
            open_windows = F.coalesce(F.least(F.ceil(left / F.lit(slide_ms)), F.lit(n)), F.lit(n))
        slices = df.groupBy(*keys, last.alias("_last"), open_windows.cast("int").alias("_open")).agg(
            F.count(F.lit(1)).alias("_n")).where("_open > 0")
        start = F.explode(F.transform(F.sequence(F.lit(0), F.col("_open") - 1), lambda i: F.col("_last") - i * slide_ms))
        return slices.select(*keys, start.alias("_start"), "_n").groupBy(
            *keys, F.timestamp_millis("_start").alias("window_start"),
            F.timestamp_millis(F.col("_start") + size_ms).alias("window_end")).agg(F.sum("_n").alias(out))
    w = hopping_windows(df, ts, size_ms, slide_ms)
    if grace_ms is not None:
        w = w.where(counted(F.col("window_end"), F.col(stream_time), grace_ms))
    return w.groupBy(*keys, "window_start", "window_end").agg(F.count(F.lit(1)).alias(out))


def sliding_counts(df: DataFrame, keys: list[str], ts: str, size_ms: int,
                   grace_ms: int | None = None, stream_time: str = "stream_time",
                   out: str = "count", width_ms: int = TIME_BUCKET_MS) -> DataFrame:
    """Record-aligned sliding windows, both ends inclusive.

    Each record at ``t`` defines ``[t - size, t]`` and ``[t + 1 ms, t + size + 1 ms]``.
    A record at ``t`` lies in the windows whose end is in ``[t, t + size]``; when
    late rules apply, only in those with end past ``stream_time - grace``. Rather
    than join windows with records, every record adds +1 where its ends begin
    and -1 just after they stop; a running sum over the end points, per key,
    gives each window's count. Candidate ends carry weight 0.
    """
    t = F.unix_millis(F.col(ts))
    lo = t
    if grace_ms is not None:
        st = F.unix_millis(F.col(stream_time))
        lo = F.when(st.isNull(), t).otherwise(F.greatest(t, st - F.lit(grace_ms) + F.lit(1)))
    hi = t + F.lit(size_ms)
    rec = df.select(*keys, t.alias("_t"), lo.alias("_lo"), hi.alias("_hi"))
    counts, on_time = F.col("_lo") <= F.col("_hi"), F.col("_lo") == F.col("_t")
    points = rec.select(*keys, F.explode(F.array(
        F.struct(F.col("_t").alias("p"), on_time.cast("int").alias("w"), F.lit(True).alias("cand")),
        F.struct((F.col("_hi") + F.lit(1)).alias("p"), F.when(counts, -1).otherwise(0).alias("w"), F.lit(True).alias("cand")),
        F.when(counts & ~on_time, F.struct(F.col("_lo").alias("p"), F.lit(1).alias("w"), F.lit(False).alias("cand"))),
    )).alias("e")).where(F.col("e").isNotNull())
    per_point = points.groupBy(*keys, F.col("e.p").alias("end_ms")).agg(
        F.sum("e.w").alias("_w"), F.max("e.cand").alias("_cand"))
    running = prefix_aggregate(per_point, keys, [F.col("end_ms")], [Agg(out, "sum", F.col("_w"))],
                               F.floor(F.col("end_ms") / F.lit(width_ms)).cast("long"))
    return (running.where(F.col("_cand") & (F.col(out) >= 1))
            .select(*keys, F.timestamp_millis(F.col("end_ms") - F.lit(size_ms)).alias("window_start"),
                    F.timestamp_millis(F.col("end_ms")).alias("window_end"),
                    F.col(out).cast("long").alias(out)))


def session_counts(df: DataFrame, keys: list[str], ts: str, gap_ms: int, out: str = "count") -> DataFrame:
    """Sessions per key: maximal runs of records at most ``gap`` apart by time.

    Each hour of a key is cut into sessions on its own, so a busy key is spread over many tasks.
    What then meets in one task is at most a session for each ``gap`` of time, however many
    records there are; sessions that go on in the next hour are joined there. Bounds are the first
    and last record times of the session.
    """
    # session_window(ts, gap) merges records whose [t, t + gap) windows overlap or touch,
    # i.e. records at most gap apart; the reported bounds are the record times.
    hour = F.floor(F.unix_millis(F.col(ts)) / F.lit(3_600_000))
    parts = df.groupBy(*keys, hour.alias("_hour"), F.session_window(F.col(ts), f"{gap_ms} milliseconds").alias("_s")).agg(
        F.min(ts).alias("session_start"), F.max(ts).alias("session_end"), F.count(F.lit(1)).alias(out))
    in_time = Window.partitionBy(*keys).orderBy("session_start")
    silence = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(in_time))
    numbered = parts.withColumn("_new", F.when(silence <= gap_ms * 1000, 0).otherwise(1)).withColumn(
        "_session", F.sum("_new").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum(out).alias(out)).drop("_session")
