"""Worked examples: small inputs built here, with results worked out by hand.

All names, cards and payloads below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from rivulet.functions.retail import mask_card, mask_card_text
from rivulet.plans import game, payroll, retail, sales, text, users, ward
from rivulet.sources.logs import SCHEMAS

T0 = dt.datetime(2024, 1, 1)


def at(ms: int) -> dt.datetime:
    return T0 + dt.timedelta(milliseconds=ms)


def log(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


# ---- text -------------------------------------------------------------------------------

LINES = ["hello relay", "relay", " apache relay ", "clickhouse db", ""]


@pytest.fixture
def lines(spark):
    return log(spark, "text_lines", [(i + 1, at(i), None, s) for i, s in enumerate(LINES)])


def test_word_count(lines):
    got = dict(collect(text.word_counts(lines), "word", "count"))
    assert got == {"relay": 3, "": 2, "hello": 1, "apache": 1, "clickhouse": 1, "db": 1}


def test_normalize_drops_lines_of_five(lines):
    assert collect(text.normalize(lines), "seq") == [(1,), (3,), (4,)]


def test_first_matching_branch(lines):
    b = lines.select("seq", text.branch_of(F.col("line"), ["apache", "relay", "clickhouse"]).alias("b"))
    assert [r[1] for r in collect(b, "seq", "b")] == ["relay", "relay", "apache", "clickhouse", "default"]


def test_tokens_keep_a_leading_empty_token(spark):
    df = log(spark, "text_lines", [(1, at(0), None, "  a\tb \x0b"), (2, at(1), None, " \t "),
                                   (3, at(2), None, None)])
    assert collect(text.word_lengths(df), "seq", "pos", "word") == [(1, 0, ""), (1, 1, "a"), (1, 2, "b")]


# ---- retail -----------------------------------------------------------------------------

@pytest.mark.parametrize("card,masked", [
    ("0123-4567-8901-2345", "xxxx-xxxx-xxxx-2345"), ("0123456789012345", "xxx"), ("0123-4567-8901-", "xxx"),
    ("1-2-3-4-5", "xxxx-xxxx-xxxx-4"), ("1--2-3", "xxxx-xxxx-xxxx-3"), (None, "xxx"), ("", "xxx"),
    ("xxxx-xxxx-xxxx-2345", "xxxx-xxxx-xxxx-2345")])
def test_card_mask(spark, card, masked):
    got = spark.createDataFrame([(card,)], "c string").select(mask_card(F.col("c"))).first()[0]
    assert got == masked == mask_card_text(card)


def _payload(customer, card, dep, qty, price):
    return json.dumps({"firstName": "Ann", "lastName": "Lee", "customerId": customer, "creditCardNumber": card,
                       "itemPurchased": "mug", "department": dep, "quantity": qty, "price": price,
                       "purchaseDate": "2022-09-04T14:54:45.671+00:00", "zipCode": "10001"})


@pytest.fixture
def purchases(spark):
    rows = [(1, at(0), None, _payload("C1", "1234-1234-1234-8452", "coffee", 1, 9.9)),
            (2, at(1), None, _payload("C1", "1234123412348452", "COFFEE", 3, 5.0)),
            (3, at(2), None, _payload("C2", "1-2-3-4-5", "ELECT", 2, 100.75)),
            (4, at(3), None, _payload("C1", "1-2-3-", "ELECT", 1, -2.5)),
            (5, at(4), None, None), (6, at(5), None, '{"firstName": "Ann"'),
            (7, at(6), None, '{"quantity": "2", "price": "1.5"}'), (8, at(7), None, '{"quantity": 1.5}'),
            (9, at(8), None, '{"extra": 1}'), (10, at(9), None, '{"purchaseDate": "2024-05-06T10:00:00.123[UTC]"}'),
            (11, at(10), None, "[1,2]"), (12, at(11), None, '{"zipCode": "1"} trailing')]
    return log(spark, "purchase_log", rows)


def test_decode_and_reject_reasons(purchases):
    from rivulet.sources.purchases import decode_purchases, rejected
    d = decode_purchases(purchases)
    assert collect(rejected(d), "seq", "reason") == [
        (5, "null_payload"), (6, "bad_json"), (8, "bad_field"), (9, "bad_field"), (10, "bad_field"),
        (11, "bad_json"), (12, "bad_json")]
    quoted = d.where("seq = 7").first()
    assert (quoted["quantity"], quoted["price"], quoted["firstName"]) == (2, 1.5, None)


def test_masks_rewards_and_running_points(purchases):
    from rivulet.sources.purchases import decode_purchases
    m = retail.masked(decode_purchases(purchases)).where("seq <= 4")
    assert [r[1] for r in collect(m, "seq", "creditCardNumber")] == [
        "xxxx-xxxx-xxxx-8452", "xxx", "xxxx-xxxx-xxxx-4", "xxx"]
    assert collect(retail.rewards(m), "seq", "rewardPoints") == [(1, 9), (2, 15), (3, 201), (4, -2)]
    assert collect(retail.loyalty(m), "seq", "totalPoints") == [(1, 9), (2, 24), (3, 201), (4, 22)]
    assert collect(retail.large_purchases(m), "seq") == [(1,), (3,)]
    assert collect(retail.routed(m), "seq", "route") == [(2, "COFFEE"), (3, "ELECT"), (4, "ELECT")]


# ---- sales ------------------------------------------------------------------------------

@pytest.fixture
def sale_rows(spark):
    rows = [(1, "u1", "A", 100.0), (2, "u2", "A", 100.0), (3, "u2", "A", 50.0), (4, "u2", "A", -120.0),
            (5, "u1", "B", 10.0)]
    return log(spark, "sales_log", [(s, at(s), u, d, a, 0.0) for s, u, d, a in rows])


def test_champion_is_a_high_water_mark(sale_rows):
    assert collect(sales.champions(sale_rows), "department", "userName", "seq", "totalSalesAmount") == [
        ("A", "u2", 3, 150.0), ("B", "u1", 5, 110.0)]


def test_department_stats(sale_rows):
    assert collect(sales.department_stats(sale_rows), "department", "count", "totalAmount", "averageAmount") == [
        ("A", 4, 130.0, 32.5), ("B", 1, 10.0, 10.0)]


def test_ordered_fold_sees_rows_in_order(spark):
    rows = [(s, at(s), "u", d, 1.0, None) for s, d in [(5, "x"), (1, "a"), (3, None), (2, "a"), (4, "b")]]
    got = sales.department_changes(log(spark, "sales_log", rows)).first()
    assert (got["last_department"], got["changes"]) == ("x", 2)


# ---- payroll ----------------------------------------------------------------------------

@pytest.fixture
def employees(spark):
    def v(dep, age, sal):
        return ("e", "n", dep, age, sal, None, None)
    rows = [(1, "e1", v("Data&Cloud", 30, 4000.0)), (2, "e2", v("Data&Cloud", 65, 5000.0)),
            (3, "e3", v("Data&Cloud", 40, 10000.0)), (4, "e2", v("Data&Cloud", 66, 6000.0)),
            (5, "e1", v("HR", 30, 4000.0)), (6, "e3", None)]
    return log(spark, "employee_changes", [(s, at(s), k, val) for s, k, val in rows])


def test_payroll_history_retracts_moves_and_exits(employees):
    from rivulet.operators.changelog import change_rows
    c = change_rows(employees, "emp_no", payroll.FIELDS)
    hist = collect(payroll.department_history(c), "seq", "sign", "department", "totalSalary")
    assert hist == [(1, 1, "Data&Cloud", 4000.0), (2, 1, "Data&Cloud", 9000.0), (3, 1, "Data&Cloud", 19000.0),
                    (4, -1, "Data&Cloud", 14000.0), (4, 1, "Data&Cloud", 20000.0), (5, -1, "Data&Cloud", 16000.0),
                    (5, 1, "HR", 4000.0), (6, -1, "Data&Cloud", 6000.0)]
    assert collect(payroll.department_totals(c), "department", "totalSalary", "headcount") == [
        ("Data&Cloud", 6000.0, 1), ("HR", 4000.0, 1)]
    assert payroll.titled_data_and_cloud(c).count() == 0


# ---- game -------------------------------------------------------------------------------

def test_game_first_ten_shots(spark):
    scores = [5, 8, 7, 9, 3, 4, 6, 2, 1, 7, 10, 10]
    shots = log(spark, "shot_changes", [(i + 1, at(i), "p", ("P", s)) for i, s in enumerate(scores)])
    got = collect(game.progress_rows(shots), "seq", "count", "bestScore")
    assert [r[0] for r in got] == list(range(2, 11))
    assert [r[2] for r in got] == [8, 8] + [9] * 7


def test_game_delete_leaves_state(spark):
    shots = log(spark, "shot_changes", [(1, at(0), "p", ("P", 9)), (2, at(1), "p", None), (3, at(2), "p", ("P", 4))])
    assert collect(game.progress_rows(shots), "count", "bestScore", "lastScore") == [(1, 9, 9), (2, 9, 4)]
    raw = collect(game.shot_states(shots), "seq", "count", "status")
    assert raw[1] == (2, -1, "FINISHED")


# ---- joins ------------------------------------------------------------------------------

def test_interval_join_bounds(spark):
    names = log(spark, "name_log", [(1, at(0), "a", "a,x"), (2, at(0), "b", "b,y")])
    addrs = log(spark, "address_log", [(1, at(60_000), "a", "a,US"), (2, at(61_000), "b", "b,DE")])
    assert collect(users.interval_pairs(names, addrs), "left_seq", "right_seq") == [(1, 1)]
    assert collect(users.interval_pairs(names, addrs, how="left"), "value") == [("a,x----a,US",), ("b,y----null",)]
    assert len(collect(users.interval_pairs(names, addrs, how="full"), "value")) == 3


def test_asof_join_follows_table_versions(spark):
    names = log(spark, "name_log", [(s, at(s * 1000), "k", "Alex") for s in (1, 3, 5, 7)])
    addrs = log(spark, "address_log", [(2, at(2000), "k", "CN"), (4, at(4000), "k", "US"), (6, at(6000), "k", None)])
    got = collect(users.names_with_address(names, addrs, keep_unmatched=True), "seq", "value")
    assert got == [(1, "Alex from N/A"), (3, "Alex from CN"), (5, "Alex from US"), (7, "Alex from N/A")]


def test_foreign_key_changes(spark):
    patients = log(spark, "patient_changes", [(1, at(1000), "p1", ("p1", "A", 30, "r1")),
                                              (2, at(2000), "p2", ("p2", "B", 40, "r1")),
                                              (3, at(5000), "p2", ("p2", "B", 40, "r9"))])
    rooms = log(spark, "room_changes", [(1, at(3000), "r1", ("r1", "docA")), (2, at(4000), "r1", ("r1", "docB")),
                                        (3, at(6000), "r1", None)])
    got = collect(ward.patient_room_changes(patients, rooms), "source", "seq", "patient_id", "deleted", "doctorName")
    assert got == [("patient_changes", 3, "p2", True, None),
                   ("room_changes", 1, "p1", False, "docA"), ("room_changes", 1, "p2", False, "docA"),
                   ("room_changes", 2, "p1", False, "docB"), ("room_changes", 2, "p2", False, "docB"),
                   ("room_changes", 3, "p1", True, None)]


# ---- windows ----------------------------------------------------------------------------

@pytest.fixture
def beats(spark):
    return log(spark, "heartbeats", [(i + 1, at(ms), None, "p") for i, ms in enumerate([0, 30000, 60000, 120001])])


def _ms(t):
    return int((t - T0).total_seconds() * 1000)


def test_tumbling_and_hopping(beats):
    assert [(_ms(s), n) for s, n in collect(ward.beat_windows_tumbling(beats), "window_start", "beats")] == [
        (0, 2), (60000, 1), (120000, 1)]
    hop = collect(ward.beat_windows_hopping(beats), "beats")
    assert len(hop) == 18 and sum(n for (n,) in hop) == 24


def test_sliding_windows(beats):
    got = [(_ms(e), n) for e, n in collect(ward.beat_windows_sliding(beats), "window_end", "beats")]
    assert got == [(0, 1), (30000, 2), (60000, 3), (60001, 2), (90001, 1), (120001, 1)]


def test_sessions(beats):
    got = [(_ms(s), _ms(e), n) for s, e, n in collect(ward.beat_sessions(beats), "window_start", "window_end",
                                                           "beats")]
    assert got == [(0, 60000, 3), (120001, 120001, 1)]
