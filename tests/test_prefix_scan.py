"""The bucketed prefix scan equals a plain per-key running aggregate, whatever
the bucket width (down to one row per bucket) and partition count."""

from __future__ import annotations

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivulet.operators.records import with_stream_time
from rivulet.operators.scan import Agg, prefix_aggregate, seq_bucket

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-50, 50)), min_size=1, max_size=40)


@settings(max_examples=12, deadline=None)
@given(ROWS, st.sampled_from([1, 3, 1000]), st.booleans())
def test_prefix_matches_running_window(spark, rows, width, inclusive):
    pdf = pd.DataFrame([(i + 1, k, v) for i, (k, v) in enumerate(rows)], columns=["seq", "k", "v"])
    df = spark.createDataFrame(pdf, "seq long, k string, v long").repartition(3)
    got = prefix_aggregate(df, ["k"], [F.col("seq")],
                           [Agg("s", "sum", F.col("v")), Agg("m", "max", F.col("v")), Agg("c", "count", F.lit(1))],
                           seq_bucket("seq", width), inclusive=inclusive).toPandas().sort_values("seq")
    exp = {}
    for seq, k, v in pdf.itertuples(index=False):
        prev = [x for s2, k2, x in pdf.itertuples(index=False) if k2 == k and (s2 < seq or (inclusive and s2 == seq))]
        exp[seq] = (sum(prev) if prev else None, max(prev) if prev else None, len(prev))
    for seq, s, m, c in got[["seq", "s", "m", "c"]].itertuples(index=False):
        es, em, ec = exp[seq]
        assert (None if pd.isna(s) else s) == es and (None if pd.isna(m) else m) == em and c == ec


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(0, 100), min_size=1, max_size=30), st.sampled_from([1, 4, 1 << 16]))
def test_stream_time_is_max_of_earlier_records(spark, times, width):
    rows = [(i + 1, pd.Timestamp("2024-01-01") + pd.Timedelta(seconds=t)) for i, t in enumerate(times)]
    rows += rows[:3]  # copies of a record share its seq
    pdf = pd.DataFrame(rows, columns=["seq", "ts"])
    got = with_stream_time(spark.createDataFrame(pdf, "seq long, ts timestamp"), width=width).toPandas()
    assert len(got) == len(times)
    for seq, st_ in got[["seq", "stream_time"]].itertuples(index=False):
        earlier = [t for s, t in rows[:len(times)] if s < seq]
        assert (pd.isna(st_) and not earlier) or st_ == max(earlier)


def test_keyless_scan_over_many_bucket_groups(spark):
    # one row per bucket and 10,000 buckets: the bucket totals span several groups
    n = 10_000
    pdf = pd.DataFrame({"seq": range(1, n + 1), "v": [(i * 7919) % 101 - 50 for i in range(n)]})
    df = spark.createDataFrame(pdf, "seq long, v long").repartition(4)
    got = prefix_aggregate(df, [], [F.col("seq")],
                           [Agg("s", "sum", F.col("v")), Agg("m", "max", F.col("v")), Agg("c", "count", F.lit(1))],
                           seq_bucket("seq", 1), inclusive=False).toPandas().sort_values("seq")
    prev_sum = pdf["v"].cumsum().shift(1)
    prev_max = pdf["v"].cummax().shift(1)
    assert got["s"].isna().tolist() == prev_sum.isna().tolist()
    assert got["s"].fillna(0).astype("int64").tolist() == prev_sum.fillna(0).astype("int64").tolist()
    assert got["m"].fillna(0).astype("int64").tolist() == prev_max.fillna(0).astype("int64").tolist()
    assert got["c"].tolist() == list(range(n))
