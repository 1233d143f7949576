"""Running (prefix) aggregates per key that stay balanced when one key is hot.

A plain ``Window.partitionBy(key).orderBy(seq)`` puts every row of a key into
one task, so a key holding a third of a log would hold a third of the work.
``prefix_aggregate`` splits each key's sequence into ordered buckets:

1. a local running aggregate inside each ``(key, bucket)`` partition,
2. the total of every ``(key, bucket)`` (partially aggregated before the
   shuffle, so it is small: one row per key and bucket),
3. the running aggregate of those totals over earlier buckets of the key,
4. a join of 3 back to 1 on ``(key, bucket)`` and a combine.

Only decomposable aggregates are offered: sum, count, max and min. "Latest
value before" is a max over a struct whose first fields are the order, which
covers as-of lookups and previous-version retractions.
"""

from __future__ import annotations

from dataclasses import dataclass
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Log positions per bucket for scans ordered by ``seq``.
SEQ_BUCKET_WIDTH = 1 << 16
#: Milliseconds per bucket for scans ordered by record time.
TIME_BUCKET_MS = 60_000
#: Buckets per group when a key-less scan's bucket totals are scanned again.
TOTALS_FANOUT = 1 << 12

_BUCKET = "_scan_bucket"
_PART = "_scan_part"
_OPART = "_scan_opart"


@dataclass(frozen=True)
class Agg:
    """One running aggregate: output ``name``, ``kind`` and the value expression."""

    name: str
    kind: str  # "sum" | "count" | "max" | "min"
    expr: Column


_FN = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
_TOTAL = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def seq_bucket(seq: str | Column = "seq", width: int = SEQ_BUCKET_WIDTH) -> Column:
    c = F.col(seq) if isinstance(seq, str) else seq
    return F.floor(c / F.lit(width)).cast("long")


def time_bucket(ts: str | Column = "ts", width_ms: int = TIME_BUCKET_MS) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_millis(c) / F.lit(width_ms)).cast("long")


def _combine(kind: str, local: Column, offset: Column) -> Column:
    if kind in ("sum", "count"):
        return F.when(local.isNull() & offset.isNull(), F.lit(None)).otherwise(
            F.coalesce(local, F.lit(0)) + F.coalesce(offset, F.lit(0)))
    better = (local >= offset) if kind == "max" else (local <= offset)
    return F.when(offset.isNull(), local).when(local.isNull(), offset).when(better, local).otherwise(offset)


def prefix_aggregate(df: DataFrame, keys: list[str], order: list[Column], aggs: list[Agg],
                     bucket: Column | str, inclusive: bool = True, coarse: bool = True) -> DataFrame:
    """Add one column per ``Agg``: its value over the key's rows up to this row.

    ``order`` must be a total order within a key and ``bucket`` must never
    decrease along it. ``inclusive=False`` leaves the current row out. When
    ``bucket`` is a column name it is taken as already present (for example
    when the caller shuffled by it to deduplicate in the same exchange).
    ``coarse=False`` orders a key-less scan's bucket totals in one window
    instead of scanning them in groups.
    """
    d = df if isinstance(bucket, str) else df.withColumn(_BUCKET, bucket)
    b = bucket if isinstance(bucket, str) else _BUCKET
    values = [f"_scan_v_{a.name}" for a in aggs]
    # Keys and bucket travel as one struct, which is never null and compares
    # null fields as equal. The join back is then a plain equi-join on the
    # column the local scan is partitioned by, so the large side is shuffled
    # once. A null-safe join on the separate columns would hash other
    # expressions and shuffle it again. With no keys the bucket alone is the
    # part: a null bucket sorts first and has no offset either way.
    part = F.struct(*[F.col(k) for k in keys], F.col(b)) if keys else F.col(b)
    d = d.select("*", part.alias(_PART), *[a.expr.alias(v) for a, v in zip(aggs, values)])
    # The totals read only the part and value columns and are combined before
    # their shuffle, so the input's second pass is narrow and its shuffle is
    # one row per part and task. (Sharing the local scan's shuffle instead
    # would not be reused: column pruning makes the two inputs differ.)

    frame = Window.partitionBy(_PART).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    local = d.select("*", *[_FN[a.kind](v).over(frame).alias(f"_scan_l_{a.name}")
                            for a, v in zip(aggs, values)])

    totals = d.groupBy(_PART).agg(*[_TOTAL[a.kind](v).alias(f"_scan_t_{a.name}")
                                   for a, v in zip(aggs, values)])
    if keys or not coarse:
        bucket_of = F.col(f"{_PART}.{b}") if keys else F.col(_PART)
        earlier = (Window.partitionBy(*[F.col(f"{_PART}.{k}") for k in keys]) if keys else Window) \
            .orderBy(bucket_of).rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select(F.col(_PART).alias(_OPART),
                                *[_TOTAL[a.kind](f"_scan_t_{a.name}").over(earlier).alias(f"_scan_o_{a.name}")
                                  for a in aggs])
    else:
        # With no key, the bucket totals are one ordered sequence that grows
        # with the input. They are scanned the same way, in groups of
        # TOTALS_FANOUT buckets, so the one task that orders everything sees
        # only the group totals: one row per TOTALS_FANOUT buckets.
        t = totals.select(F.col(_PART).alias("_scan_b"),
                          *[F.col(f"_scan_t_{a.name}") for a in aggs])
        coarse_aggs = [Agg(f"_scan_o_{a.name}", "sum" if a.kind == "count" else a.kind,
                           F.col(f"_scan_t_{a.name}")) for a in aggs]
        offsets = prefix_aggregate(t, [], [F.col("_scan_b")], coarse_aggs,
                                   F.floor(F.col("_scan_b") / F.lit(TOTALS_FANOUT)).cast("long"),
                                   inclusive=False, coarse=False) \
            .select(F.col("_scan_b").alias(_OPART), *[F.col(a.name) for a in coarse_aggs])

    joined = local.join(offsets, local[_PART] == offsets[_OPART], "left")
    return joined.select(
        *[local[c] for c in df.columns],
        *[_combine(a.kind, F.col(f"_scan_l_{a.name}"), F.col(f"_scan_o_{a.name}")).alias(a.name)
          for a in aggs])
