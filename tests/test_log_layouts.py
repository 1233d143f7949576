"""Streaming jobs take a log that is one file and a log that is a folder of part files,
and jobs hold up against odd payloads and copies that arrive in a later micro-batch."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rivulet.functions.retail import reward_points
from rivulet.plans import retail, sales, text
from rivulet.sources.logs import SCHEMAS
from rivulet.operators.windows import session_counts
from rivulet.sources.purchases import decode_purchases
from rivulet.sources.versioned_table import merge_changes, read_table
from tests.conftest import scale_dir

NOON = datetime(2024, 5, 6, 12)


@pytest.mark.parametrize("job, log", [(text.fan_out, "text_lines"), (retail.retail_fan_out, "purchase_log"),
                                      (retail.sink_foreach, "purchase_log"), (sales.sink_roundtrip, "sales_log")])
def test_a_folder_of_files_gives_the_same_rows_as_one_file(spark, tmp_path, job, log):
    one = scale_dir("sf0.001")
    spark.read.parquet(f"{one}/{log}.parquet").repartition(3).write.parquet(f"{tmp_path}/{log}.parquet")
    rows = lambda base: sorted(map(str, job(spark, base).collect()))
    assert rows(str(tmp_path)) == rows(one)


def test_every_output_has_a_row(spark, tmp_path):
    payload = json.dumps({"customerId": "C1", "department": "TOYS", "price": 1.0, "quantity": 1})
    spark.createDataFrame([(1, NOON, None, payload)], SCHEMAS["purchase_log"]).write.parquet(f"{tmp_path}/purchase_log.parquet")
    rows = {r["output"]: r["rows"] for r in retail.retail_fan_out(spark, str(tmp_path)).collect()}
    assert len(rows) == len(retail.RETAIL_OUTPUTS) and rows["rejects"] == 0


# The payloads below are made up for the test.
@pytest.mark.parametrize("payload, reason", [
    ('{"zipCode":"1"}', None), ('{"zipCode":"1"}\n\t ', None), ('{"zipCode":"a}b"}', None),
    ('{"zipCode":"1"}{"zipCode":"2"}', "bad_json"), ('{"zipCode":"1"} }', "bad_json"),
    ('{"zipCode":"1"},{"zipCode":"2"}', "bad_json"), ('{"zipCode":"1"}] [{"zipCode":"2"}', "bad_json")])
def test_a_payload_is_one_complete_object(spark, payload, reason):
    log = spark.createDataFrame([(1, NOON, None, payload)], SCHEMAS["purchase_log"])
    assert decode_purchases(log).first()["reason"] == reason


def test_points_beyond_64_bits_are_null(spark):
    row = spark.range(1).select(reward_points(F.lit(1e30), F.lit(2)).alias("p"), reward_points(F.lit(-2.9), F.lit(1)).alias("q")).first()
    assert (row.p, row.q) == (None, -2)


def _requests(spark, *rows):
    return spark.createDataFrame([(s, datetime(2024, 5, 6, 12, m, 0), "/", "a") for s, m in rows], SCHEMAS["net_traffic"])


def test_sessions_go_on_across_hours(spark):
    times = [(12, 58, 30), (12, 59, 30), (13, 0, 30), (13, 1, 31), (15, 0, 0)]  # gaps of exactly 60 s, then 61 s
    rows = spark.createDataFrame([("a", datetime(2024, 5, 6, *t)) for t in times], "k string, ts timestamp")
    got = session_counts(rows, ["k"], "ts", 60_000).orderBy("session_start").collect()
    assert [(r["session_start"].hour, r["session_end"].hour, r["count"]) for r in got] == [(12, 13, 3), (13, 13, 1), (15, 15, 1)]


def test_a_repeated_batch_does_not_bring_back_a_deleted_key(spark, tmp_path):
    batch = lambda seq, deleted: spark.createDataFrame([("a", seq, deleted, 5)], "k string, seq long, deleted boolean, v int")
    for changes in (batch(1, False), batch(2, True), batch(1, False)):
        merge_changes(spark, f"{tmp_path}/table", changes, "k", ["v"])
    assert read_table(spark, f"{tmp_path}/table").count() == 0


def test_the_ingest_writes_both_tables(spark, tmp_path):
    rows = [(1, NOON, None, '{"zipCode":"1"}'), (2, NOON, None, "[]"), (3, NOON, None, None)]
    retail.ingest(spark.createDataFrame(rows, SCHEMAS["purchase_log"]), f"{tmp_path}/out")
    seqs = lambda table: sorted(r["seq"] for r in spark.read.parquet(f"{tmp_path}/out/{table}").collect())
    assert (seqs("purchases"), seqs("rejects")) == ([1], [2, 3])
