"""Changelog tables: a keyed log of upserts where a null value deletes the key.

A table is kept as its change rows (``key``, ``seq``, ``deleted`` and the
value fields); its snapshot is derived, never stored twice. Filters turn a
failing change into a delete so that an earlier passing version disappears;
regrouping emits signed retract/add rows, from which group aggregates follow
by summing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.scan import Agg, prefix_aggregate, seq_bucket


def change_rows(log: DataFrame, key: str, fields: list[str], value: str = "value",
                seq: str = "seq") -> DataFrame:
    """One row per change of a non-null key: ``seq``, key, ``deleted``, value fields."""
    return log.where(F.col(key).isNotNull()).select(
        seq, key, F.col(value).isNull().alias("deleted"), *[F.col(f"{value}.{f}").alias(f) for f in fields])


def snapshot(changes: DataFrame, key: str, fields: list[str], seq: str = "seq") -> DataFrame:
    """Latest change per key; keys whose latest change is a delete are absent.

    ``max_by`` is combined map-side, so a key with many changes never gathers
    in one task.
    """
    latest = changes.groupBy(key).agg(
        F.max_by(F.struct(F.col(seq).alias("_seq"), F.col("deleted").alias("_del"), *fields),
                 F.col(seq)).alias("_last"))
    return latest.where(~F.col("_last._del")).select(key, F.col("_last._seq").alias(seq),
                                                     *[F.col(f"_last.{f}").alias(f) for f in fields])


def filter_table(changes: DataFrame, keep: Column, fields: list[str]) -> DataFrame:
    """Filter a table: a change that fails ``keep`` (or is null) becomes a delete."""
    deleted = F.col("deleted") | ~F.coalesce(keep, F.lit(False))
    return changes.select(*[c for c in changes.columns if c not in fields + ["deleted"]],
                          deleted.alias("deleted"),
                          *[F.when(~deleted, F.col(f)).alias(f) for f in fields])


def map_table_values(changes: DataFrame, mapped: dict[str, Column]) -> DataFrame:
    """Map live values; deletes pass through with null fields."""
    out = changes
    for name, expr in mapped.items():
        out = out.withColumn(name, F.when(~F.col("deleted"), expr))
    return out


def previous_version(changes: DataFrame, key: str, fields: list[str], seq: str = "seq") -> DataFrame:
    """Add ``prev``: the key's latest earlier change (struct with ``deleted`` and fields), or null."""
    row = F.struct(F.col(seq).alias("_seq"), F.col("deleted").alias("deleted"), *[F.col(f) for f in fields])
    return prefix_aggregate(changes, [key], [F.col(seq)], [Agg("prev", "max", row)], seq_bucket(seq),
                            inclusive=False)


def regroup_deltas(changes: DataFrame, key: str, group: str, fields: list[str], seq: str = "seq") -> DataFrame:
    """Signed rows for regrouping a table by ``group``.

    For each change, a ``-1`` row with the key's previous live value (when its
    group is non-null), then a ``+1`` row with the new value (when live with a
    non-null group). Summing ``sign * x`` per group gives the live totals.
    """
    p = previous_version(changes, key, fields, seq)
    old = F.when(F.col("prev").isNotNull() & ~F.col("prev.deleted") & F.col(f"prev.{group}").isNotNull(),
                 F.struct(F.lit(-1).alias("sign"), *[F.col(f"prev.{f}").alias(f) for f in fields]))
    new = F.when(~F.col("deleted") & F.col(group).isNotNull(),
                 F.struct(F.lit(1).alias("sign"), *[F.col(f) for f in fields]))
    d = p.select(seq, key, F.explode(F.array(old, new)).alias("d")).where(F.col("d").isNotNull())
    return d.select(seq, F.col("d.sign").alias("sign"), key, *[F.col(f"d.{f}").alias(f) for f in fields])
