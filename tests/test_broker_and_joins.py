"""Broker records, exported records, and continuous joins when one log runs ahead. All rows are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rivulet.plans.retail import loyalty, to_keyed_json
from rivulet.plans.users import ADDRESS, NAME, joined_table_changes, joined_tables, names_with_address, with_address
from rivulet.sources.broker import RECORD, decode_records
from rivulet.sources.logs import SCHEMAS
from rivulet.sources.purchases import accepted, decode_purchases
from rivulet.streaming.stateful import latest_per_key
from rivulet.streaming.table_joins import AsofJoin, TableJoin, both_logs


def at(minute: int) -> datetime:
    return datetime(2024, 5, 6, 12, minute)


def purchases(spark, *payloads):
    return decode_purchases(spark.createDataFrame([(i, at(0), None, p) for i, p in enumerate(payloads)], SCHEMAS["purchase_log"]))


@pytest.mark.parametrize("payload, reason", [
    ('{"quantity":"5\\n"}', "bad_field"), ('{"price":"1.5\\n"}', "bad_field"), ('{"price":1e400}', "bad_field"), ('{"price":"1e400"}', "bad_field"),
    ('{"zipCode":"1"}\f', "bad_json"), ('{"zipCode":"1"}\x0b', "bad_json"), ('{"zipCode":"{1}"}\f', "bad_json"),
    ('{"zipCode":"1","zipCode":"2"}', "bad_json"), ('{"zipCode":"{1}"}]} x', "bad_json"), ('{"zipCode":"{1}"} \r\n', None)])
def test_odd_payloads(spark, payload, reason):
    assert purchases(spark, payload).first()["reason"] == reason


def test_totals_beyond_64_bits_are_null_and_stop_nothing(spark):
    big = '{"customerId":"c","price":5e18,"quantity":1}'
    rows = loyalty(accepted(purchases(spark, big, big, big.replace("5e18", "-5e18")))).orderBy("seq").collect()
    assert [r.totalPoints for r in rows] == [5 * 10**18, None, 5 * 10**18]


def test_exported_records_keep_nulls_and_times(spark):
    row = to_keyed_json(accepted(purchases(spark, '{"customerId":"c","purchaseDate":"2024-05-06T10:00:00.120+02:00"}'))).first()
    assert json.loads(row.key_json) == {"customerId": "c", "transactionDate": "2024-05-06T08:00:00.120+00:00"}
    value = json.loads(row.value_json)
    assert len(value) == 10 and value["firstName"] is None and value["quantity"] == 0 and value["purchaseDate"].startswith("2024-05-06T08:00:00.120")


def test_records_are_numbered_by_partition_and_offset(spark):
    good = '{"firstName":" Zoë "}'.encode()
    rows = [(b"k", good, 0, 5, at(0)), (None, good, 1, 5, at(0)), (None, good, 0, 6, at(0)), (None, b'{"firstName":"\xff"}', 0, 7, at(0)),
            (None, None, 0, 8, at(0))]
    found = decode_records(spark.createDataFrame([tuple(bytearray(v) if isinstance(v, bytes) else v for v in r) for r in rows], RECORD)).orderBy("seq").collect()
    assert [(r.partition, r.offset, r.reason, r.firstName) for r in found] == [
        (0, 5, None, " Zoë "), (1, 5, None, " Zoë "), (0, 6, None, " Zoë "), (0, 7, "bad_text", None), (0, 8, "null_payload", None)]
    assert len({r.seq for r in found}) == 5
    with pytest.raises(Exception, match="beyond"):
        decode_records(spark.createDataFrame([(None, None, 5000, 1, at(0))], RECORD)).collect()


NAMES = [(1, 1, "u", "Ann"), (2, 3, "u", "Bob"), (3, 6, "u", "Cid"), (4, 2, "v", "Dot"), (5, 4, None, "Eve"), (6, 5, "v", None)]
PLACES = [(1, 2, "u", "DE"), (2, 4, "u", None), (3, 1, "v", "FR"), (4, 5, "u", "IT"), (5, 3, "v", "ES")]  # the last two rows of v come late


def _log(spark, rows, low=0, high=99):
    return spark.createDataFrame([(s, at(m), k, line) for s, m, k, line in rows if low <= s < high], SCHEMAS["name_log"])


@pytest.mark.parametrize("cuts", [[(0, 99, 0, 0), (0, 0, 0, 99)], [(0, 0, 0, 99), (0, 99, 0, 0)], [(0, 3, 0, 2), (3, 99, 2, 4), (0, 0, 4, 99)]])
def test_asof_join_corrects_names_when_addresses_come_later(spark, tmp_path, cuts):
    join = AsofJoin(lambda d: with_address(d, "found"), f"{tmp_path}/state", f"{tmp_path}/sink")
    for epoch, (a, b, c, d) in enumerate(cuts):
        for _ in range(2):  # a repeated batch changes nothing
            join(both_logs(_log(spark, NAMES, a, b), _log(spark, PLACES, c, d)), epoch)
    expected = names_with_address(_log(spark, NAMES), _log(spark, PLACES), keep_unmatched=True)
    assert sorted(map(tuple, latest_per_key(spark, f"{tmp_path}/sink", ["seq"]).collect())) == sorted(map(tuple, expected.collect()))


def test_table_join_writes_each_change_once_and_ends_in_the_join(spark, tmp_path):
    join = TableJoin(joined_table_changes, (NAME, ADDRESS), ("msg_key", "msg_key"), f"{tmp_path}/state", f"{tmp_path}/sink")
    for epoch, (a, b, c, d) in enumerate([(0, 3, 0, 2), (3, 99, 0, 0), (0, 0, 2, 99)]):
        for _ in range(2):
            join(both_logs(_log(spark, NAMES, a, b), _log(spark, PLACES, c, d)), epoch)
    changes = spark.read.parquet(f"{tmp_path}/sink")
    assert changes.count() == changes.select("source", "seq").distinct().count()
    last = changes.groupBy("msg_key").agg(F.max_by(F.struct("deleted", "name_line", "address_line"), F.struct("epoch", "source", "seq")).alias("l"))
    expected = joined_tables(_log(spark, NAMES), _log(spark, PLACES)).select("msg_key", "name_line", "address_line")
    assert sorted(map(tuple, last.where("NOT l.deleted").select("msg_key", "l.name_line", "l.address_line").collect())) == sorted(map(tuple, expected.collect()))
