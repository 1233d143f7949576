"""Joins of logs and tables: interval, as-of, table-table, foreign key, lookup.

None of them pairs all rows of a key with each other. Interval joins add a
time bucket to the equi-join key; as-of joins merge both sides into one
ordered sequence per key and carry the latest table row forward with a
prefix scan; table joins join snapshots or carry both sides forward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.scan import TIME_BUCKET_MS, Agg, prefix_aggregate, time_bucket


def asof_lookup(facts: DataFrame, fact_key: Column, fact_time: Column,
                table: DataFrame, table_key: Column, table_time: Column, table_seq: Column,
                table_values: dict[str, Column], table_live: Column,
                width_ms: int = TIME_BUCKET_MS, table_first: bool = True) -> DataFrame:
    """Attach to each fact the table row current at the fact's time.

    The current row is the table row of the same key with the largest
    ``(time, seq)`` among rows with time at most the fact's time; on equal time
    the table row comes before the fact. A current row that is a delete
    (``table_live`` false) counts as none. The output has every fact column
    plus ``table_values`` (null when there is no live current row) and
    ``_asof_found``.
    """
    fcols = facts.columns
    f = facts.select(
        fact_key.alias("_aj_key"), fact_time.alias("_aj_time"), F.lit(1 if table_first else 0).alias("_aj_rank"),
        F.lit(None).cast("long").alias("_aj_seq"),
        F.struct(*[F.col(c) for c in fcols]).alias("_aj_fact"))
    payload_type = table.select(F.struct(table_time.alias("t"), table_seq.alias("s"),
                                         table_live.alias("live"),
                                         *[v.alias(k) for k, v in table_values.items()])).schema[0].dataType
    t = table.select(
        table_key.alias("_aj_key"), table_time.alias("_aj_time"), F.lit(0 if table_first else 1).alias("_aj_rank"),
        table_seq.cast("long").alias("_aj_seq"),
        F.lit(None).cast(facts.select(F.struct(*[F.col(c) for c in fcols])).schema[0].dataType).alias("_aj_fact"),
        F.struct(table_time.alias("t"), table_seq.alias("s"), table_live.alias("live"),
                 *[v.alias(k) for k, v in table_values.items()]).alias("_aj_row"))
    f = f.withColumn("_aj_row", F.lit(None).cast(payload_type))
    both = f.unionByName(t)
    scanned = prefix_aggregate(
        both, ["_aj_key"], [F.col("_aj_time"), F.col("_aj_rank"), F.col("_aj_seq")],
        [Agg("_aj_current", "max", F.col("_aj_row"))], time_bucket("_aj_time", width_ms))
    live = F.col("_aj_current.live")
    return scanned.where(F.col("_aj_fact").isNotNull()).select(
        *[F.col(f"_aj_fact.{c}").alias(c) for c in fcols],
        *[F.when(live, F.col(f"_aj_current.{k}")).alias(k) for k in table_values],
        F.coalesce(live, F.lit(False)).alias("_asof_found"))


def interval_join(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column,
                  left_time: Column, right_time: Column, within_ms: int,
                  left_cols: dict[str, Column], right_cols: dict[str, Column], how: str = "inner") -> DataFrame:
    """All pairs with equal keys whose times differ by at most ``within_ms`` (bounds included).

    Times are cut into buckets of ``within_ms``; a right row sits in one
    bucket and each left row is sent to the three buckets it can match. The
    equi-join on ``(key, bucket)`` spreads a busy key over its time range, and
    each pair is produced exactly once.

    ``how`` may be ``left`` or ``full``, which keep rows without a partner. The join pads such a
    left row once for each bucket, so it is a row without a partner if all three are padded. The
    columns passed on must then tell the rows of a side apart.
    """
    lb = F.floor(F.unix_millis(left_time) / F.lit(within_ms)).cast("long")
    rb = F.floor(F.unix_millis(right_time) / F.lit(within_ms)).cast("long")
    lt = left.select(left_key.alias("_ij_key"), F.unix_millis(left_time).alias("_ij_lt"),
                     F.explode(F.array(lb - 1, lb, lb + 1)).alias("_ij_b"),
                     *[v.alias(k) for k, v in left_cols.items()])
    rt = right.select(right_key.alias("_ij_rkey"), F.unix_millis(right_time).alias("_ij_rt"), rb.alias("_ij_rb"),
                      *[v.alias(k) for k, v in right_cols.items()])
    j = lt.join(rt, (lt["_ij_key"] == rt["_ij_rkey"]) & (lt["_ij_b"] == rt["_ij_rb"]) &
                (F.abs(lt["_ij_lt"] - rt["_ij_rt"]) <= within_ms), how)
    if how == "inner":
        return j.select(F.col("_ij_key").alias("key"), *left_cols, *right_cols)
    rows = j.select(F.coalesce("_ij_key", "_ij_rkey").alias("key"), *left_cols, *right_cols,
                    F.col("_ij_rb").isNull().alias("_ij_padded"))
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_ij_n")).where(
        ~F.col("_ij_padded") | (F.col("_ij_n") == 3)).drop("_ij_padded", "_ij_n")
