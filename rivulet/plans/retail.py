"""Retail: purchases decoded from JSON, masked, and fed to patterns, rewards,
loyalty points, department routes, exports and business-day reports.

The card number is masked right after decoding, before anything is written
or logged; rejected rows keep only their reason and payload length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.days import local_day, local_day_bounds
from rivulet.functions.retail import amount, mask_card, mask_card_udf, reward_points
from rivulet.operators.scan import Agg, prefix_aggregate, seq_bucket
from rivulet.session import new_work_dir
from rivulet.sources.keyed_store import read_store, write_batch
from rivulet.sources.logs import log_glob, read_log, read_log_stream
from rivulet.sources.purchases import PURCHASE_FIELDS, accepted, decode_purchases, rejected
from rivulet.streaming.fan_out import output_counts, start_fan_out

# the two routed departments, matched exactly: route name -> department value
ROUTES = {"COFFEE": "COFFEE", "ELECT": "ELECT"}
MIN_UNIT_PRICE = 5.0
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSxxx", "timeZone": "UTC"}
ZONE = "+02:00"


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_log(spark, base_dir, "purchase_log")


def masked(decoded: DataFrame) -> DataFrame:
    """Accepted purchases with the card masked."""
    return accepted(decoded).withColumn("creditCardNumber", mask_card(F.col("creditCardNumber")))


def patterns(purchases: DataFrame) -> DataFrame:
    return purchases.select("seq", "zipCode", F.col("itemPurchased").alias("item"),
                            F.col("purchaseDate").alias("date"),
                            amount(F.col("price"), F.col("quantity")).cast("double").alias("amount"))


def rewards(purchases: DataFrame) -> DataFrame:
    points = reward_points(F.col("price"), F.col("quantity"))
    return purchases.select("seq", "customerId", amount(F.col("price"), F.col("quantity")).alias("purchaseTotal"),
                            points.alias("rewardPoints"), points.alias("totalPoints"))


def large_purchases(purchases: DataFrame, min_price: float = MIN_UNIT_PRICE) -> DataFrame:
    """Purchases with unit price above ``min_price``, keyed by customer and purchase time."""
    return purchases.where(F.col("price") > min_price).select(
        "seq", "customerId", F.col("purchaseDate").alias("transactionDate"), "creditCardNumber",
        "itemPurchased", "department", "quantity", "price")


def routed(purchases: DataFrame, routes: dict[str, str] = ROUTES) -> DataFrame:
    """Purchases of the routed departments (exact match), labelled with their route."""
    route = None
    for name, dep in routes.items():
        cond = F.col("department") == dep
        route = F.when(cond, F.lit(name)) if route is None else route.when(cond, F.lit(name))
    return purchases.withColumn("route", route).where(F.col("route").isNotNull()).select(
        "seq", "route", "customerId", "creditCardNumber", "itemPurchased", "quantity", "price")


def loyalty(purchases: DataFrame) -> DataFrame:
    """Rewards with each customer's running point total up to this purchase.

    Points are truncated before summing. The running sum per customer is a
    bucketed prefix scan, so a guest account making many purchases is split
    over ``seq`` ranges. A total beyond 64 bits is null.
    """
    r = rewards(purchases.where(F.col("customerId").isNotNull())).drop("totalPoints")
    s = prefix_aggregate(r, ["customerId"], [F.col("seq")], [Agg("totalPoints", "sum", F.col("rewardPoints").cast("decimal(38,0)"))],
                         seq_bucket("seq"))
    return s.select("seq", "customerId", "purchaseTotal", "rewardPoints", F.col("totalPoints").try_cast("long"))


def to_keyed_json(purchases: DataFrame) -> DataFrame:
    """Keyed JSON records: key {customerId, transactionDate}, value the ten fields.

    Nulls are written as JSON null and times as UTC text with milliseconds.
    """
    key = F.struct(F.col("customerId"), F.col("purchaseDate").alias("transactionDate"))
    return purchases.select("seq", F.to_json(key, JSON_OPTIONS).alias("key_json"),
                            F.to_json(F.struct(*PURCHASE_FIELDS), JSON_OPTIONS).alias("value_json"))


def with_event_time(purchases: DataFrame) -> DataFrame:
    """Event time from the payload (truncated to ms), else the log time."""
    from_payload = F.col("purchaseDate").isNotNull()
    return purchases.select("seq", "ts",
                            F.when(from_payload, F.date_trunc("millisecond", F.col("purchaseDate")))
                            .otherwise(F.col("ts")).alias("event_time"),
                            F.when(from_payload, F.lit("payload")).otherwise(F.lit("log")).alias("time_source"))


def business_days(purchases: DataFrame, zone: str = ZONE) -> DataFrame:
    """Purchases and amount per local business day in ``zone``, with the day's bounds."""
    p = purchases.where(F.col("purchaseDate").isNotNull())
    g = p.groupBy(local_day(F.col("purchaseDate"), zone).alias("local_day")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(amount(F.col("price"), F.col("quantity"))).alias("amount"))
    start, end = local_day_bounds(F.col("local_day"), zone)
    return g.select("local_day", start.alias("day_start"), end.alias("day_end"), "purchases",
                    F.col("amount").cast("double"))


def restated_revenue(purchases: DataFrame, zone: str = ZONE) -> DataFrame:
    """Each local day's purchases and amount as known at the end of every day on which some for it were logged.

    ``added`` is the amount that became known on ``report_day``. The running totals are taken over
    days, of which one purchase day has few, not over purchases.
    """
    p = purchases.where(F.col("purchaseDate").isNotNull())
    daily = p.groupBy(local_day(F.col("purchaseDate"), zone).alias("purchase_day"), local_day(F.col("ts"), zone).alias("report_day")).agg(
        F.count(F.lit(1)).alias("new"), F.sum(amount(F.col("price"), F.col("quantity"))).alias("added"))
    known = Window.partitionBy("purchase_day").orderBy("report_day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("purchase_day", "report_day", F.col("added").cast("double"), F.sum("new").over(known).alias("purchases"),
                        F.sum("added").over(known).cast("double").alias("amount"))


def business_day_rows(purchases: DataFrame, as_of: str, offset_days: int, zone: str = ZONE) -> DataFrame:
    """Purchases of the local day ``offset_days`` from ``as_of``'s local day (half-open span)."""
    target = F.date_add(local_day(F.lit(as_of).cast("timestamp"), zone), offset_days)
    start, end = local_day_bounds(target, zone)
    return purchases.where((F.col("purchaseDate") >= start) & (F.col("purchaseDate") < end)).select(
        "seq", "purchaseDate", "customerId")


def apply_scalar_function(purchases: DataFrame, fn: Callable[[Column], Column], column: str,
                          out: str) -> DataFrame:
    """Apply a user function to one column; ``fn`` maps a Column to a Column, so a
    built-in expression and a vectorised UDF of ordinary code plug in alike."""
    return purchases.select("seq", fn(F.col(column)).alias(out))


RETAIL_OUTPUTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "rejects": rejected,
    "store": accepted,
    "patterns": lambda d: patterns(accepted(d)),
    "rewards": lambda d: rewards(accepted(d)),
    "purchases": lambda d: large_purchases(accepted(d)),
    "coffee": lambda d: routed(accepted(d)).where(F.col("route") == "COFFEE"),
    "electronics": lambda d: routed(accepted(d)).where(F.col("route") == "ELECT"),
}


def decode_and_mask(log: DataFrame) -> DataFrame:
    """Decode and mask in one step, for pipelines that must never hold a raw card."""
    d = decode_purchases(log)
    return d.withColumn("creditCardNumber", F.when(F.col("reason").isNull(), mask_card(F.col("creditCardNumber"))))


def start_retail_job(spark: SparkSession, source: DataFrame, out_root: str, checkpoint: str):
    """The whole retail job on a stream: decode, quarantine and mask each batch
    once, persist it, and write the seven outputs from it."""
    return start_fan_out(source.transform(decode_and_mask), RETAIL_OUTPUTS, out_root, checkpoint)


def start_keyed_writer(source: DataFrame, store: str, checkpoint: str):
    """Hand every masked purchase to a per-batch writer storing rows under their seq."""
    cols = ["seq", "customerId", "creditCardNumber", "itemPurchased", "department", "quantity", "price",
            "purchaseDate"]
    return (masked_stream(source).select(*cols).writeStream
            .foreachBatch(lambda df, epoch: write_batch(df, store, epoch))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def masked_stream(source: DataFrame) -> DataFrame:
    return accepted(decode_and_mask(source))


def _purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return masked(decode_purchases(_log(spark, base_dir)))


def _stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_log_stream(spark, log_glob(base_dir, "purchase_log"), "purchase_log")


def ingest(log: DataFrame, out: str) -> None:
    """Decode the log once and write the tables ``purchases`` and ``rejects`` to the folder ``out``."""
    decoded = decode_purchases(log).persist(StorageLevel.DISK_ONLY)
    accepted(decoded).write.parquet(f"{out}/purchases")
    rejected(decoded).write.parquet(f"{out}/rejects")
    decoded.unpersist()


# ---- (spark, base_dir) entries -------------------------------------------------------

def ingest_json(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_work_dir(spark, "ingest_json")
    ingest(_log(spark, base_dir), out)
    return spark.read.parquet(f"{out}/purchases")


def ingest_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_work_dir(spark, "ingest_rejects")
    ingest(_log(spark, base_dir), out)
    return spark.read.parquet(f"{out}/rejects")


def retail_masked(spark: SparkSession, base_dir: str) -> DataFrame:
    store = new_work_dir(spark, "retail_masked") + "/store"
    write_batch(_purchases(spark, base_dir), store, 0)
    return read_store(spark, store, "seq").select("seq", "ts", *PURCHASE_FIELDS)


def retail_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    return patterns(_purchases(spark, base_dir))


def retail_rewards(spark: SparkSession, base_dir: str) -> DataFrame:
    return rewards(_purchases(spark, base_dir))


def retail_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return large_purchases(_purchases(spark, base_dir))


def retail_departments(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_work_dir(spark, "retail_departments") + "/routes"
    routed(_purchases(spark, base_dir)).write.partitionBy("route").parquet(out)
    return spark.read.parquet(out).select("seq", "route", "customerId", "creditCardNumber", "itemPurchased",
                                          "quantity", "price")


def loyalty_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return loyalty(_purchases(spark, base_dir))


def export_json(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_work_dir(spark, "export_json") + "/records"
    to_keyed_json(_purchases(spark, base_dir)).write.parquet(out)
    return spark.read.parquet(out)


def retail_fan_out(spark: SparkSession, base_dir: str) -> DataFrame:
    work = new_work_dir(spark, "retail_fan_out")
    start_retail_job(spark, _stream(spark, base_dir), work + "/out", work + "/checkpoint").awaitTermination()
    return output_counts(spark, work + "/out", list(RETAIL_OUTPUTS))


def assign_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_event_time(accepted(decode_purchases(_log(spark, base_dir))))


def sink_foreach(spark: SparkSession, base_dir: str) -> DataFrame:
    work = new_work_dir(spark, "sink_foreach")
    start_keyed_writer(_stream(spark, base_dir), work + "/store", work + "/checkpoint").awaitTermination()
    return read_store(spark, work + "/store", "seq")


def udf_scalar(spark: SparkSession, base_dir: str) -> DataFrame:
    return apply_scalar_function(accepted(decode_purchases(_log(spark, base_dir))), mask_card_udf,
                                 "creditCardNumber", "creditCardNumber")


def business_day_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return business_days(accepted(decode_purchases(_log(spark, base_dir))))


def revenue_restated(spark: SparkSession, base_dir: str) -> DataFrame:
    return restated_revenue(accepted(decode_purchases(_log(spark, base_dir))))


def business_day_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    return business_day_rows(accepted(decode_purchases(_log(spark, base_dir))), "2024-05-10T12:00:00Z", -1)


# ---- reference SQL (DuckDB) ----------------------------------------------------------

_DECODE_SQL = r"""
WITH base AS (SELECT seq, ts, payload, payload::JSON AS j FROM purchase_log
              WHERE payload IS NOT NULL AND json_valid(payload)),
obj AS (SELECT * FROM base WHERE json_type(j) = 'OBJECT' AND ends_with(trim(payload), '}')),
ty AS (SELECT seq, ts, j, json_keys(j) AS k,
              json_type(j, '$.firstName') AS t1, json_type(j, '$.lastName') AS t2, json_type(j, '$.customerId') AS t3,
              json_type(j, '$.creditCardNumber') AS t4, json_type(j, '$.itemPurchased') AS t5,
              json_type(j, '$.department') AS t6, json_type(j, '$.zipCode') AS t7,
              json_type(j, '$.quantity') AS tq, json_extract_string(j, '$.quantity') AS q,
              json_type(j, '$.price') AS tp, json_extract_string(j, '$.price') AS p,
              json_type(j, '$.purchaseDate') AS td, json_extract_string(j, '$.purchaseDate') AS d
       FROM obj),
dd AS (SELECT *, try_strptime(substr(d, 1, 23), '%Y-%m-%dT%H:%M:%S.%g') AS dl,
              CASE WHEN length(d) = 29 THEN (CASE WHEN substr(d, 24, 1) = '-' THEN -1 ELSE 1 END)
                   * (substr(d, 25, 2)::INT * 60 + substr(d, 28, 2)::INT) ELSE 0 END AS off_min
       FROM ty),
ok AS (SELECT *,
         list_has_all(['firstName', 'lastName', 'customerId', 'creditCardNumber', 'itemPurchased', 'department',
                       'quantity', 'price', 'purchaseDate', 'zipCode'], k)
         AND coalesce(t1, 'NULL') IN ('NULL', 'VARCHAR') AND coalesce(t2, 'NULL') IN ('NULL', 'VARCHAR')
         AND coalesce(t3, 'NULL') IN ('NULL', 'VARCHAR') AND coalesce(t4, 'NULL') IN ('NULL', 'VARCHAR')
         AND coalesce(t5, 'NULL') IN ('NULL', 'VARCHAR') AND coalesce(t6, 'NULL') IN ('NULL', 'VARCHAR')
         AND coalesce(t7, 'NULL') IN ('NULL', 'VARCHAR')
         AND (coalesce(tq, 'NULL') = 'NULL'
              OR (tq IN ('UBIGINT', 'BIGINT') AND try_cast(q AS INTEGER) IS NOT NULL)
              OR (tq = 'VARCHAR' AND regexp_full_match(q, '-?[0-9]+') AND try_cast(q AS INTEGER) IS NOT NULL))
         AND (coalesce(tp, 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')
              OR (tp = 'VARCHAR' AND regexp_full_match(p, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')))
         AND (coalesce(td, 'NULL') = 'NULL'
              OR (td = 'VARCHAR'
                  AND regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}(Z|[+-][0-9]{2}:[0-9]{2})?')
                  AND dl IS NOT NULL)) AS good
       FROM dd),
acc AS (SELECT seq, timezone('UTC', ts) AS ts,
               json_extract_string(j, '$.firstName') AS firstName, json_extract_string(j, '$.lastName') AS lastName,
               json_extract_string(j, '$.customerId') AS customerId,
               json_extract_string(j, '$.creditCardNumber') AS creditCardNumber,
               json_extract_string(j, '$.itemPurchased') AS itemPurchased,
               json_extract_string(j, '$.department') AS department,
               coalesce(try_cast(q AS INTEGER), 0) AS quantity, coalesce(try_cast(p AS DOUBLE), 0.0) AS price,
               CASE WHEN d IS NULL THEN NULL ELSE dl - to_minutes(off_min) END AS purchaseDate,
               json_extract_string(j, '$.zipCode') AS zipCode
        FROM ok WHERE good),
msk AS (SELECT * REPLACE (
          CASE WHEN len(string_split(regexp_replace(coalesce(creditCardNumber, ''), '-+$', ''), '-')) >= 4
               THEN 'xxxx-xxxx-xxxx-' || string_split(regexp_replace(creditCardNumber, '-+$', ''), '-')[4]
               ELSE 'xxx' END AS creditCardNumber) FROM acc)
"""

INGEST_JSON_SQL = _DECODE_SQL + "SELECT * FROM acc"

INGEST_REJECTS_SQL = _DECODE_SQL + """
SELECT seq, timezone('UTC', ts) AS ts,
       CASE WHEN payload IS NULL THEN 'null_payload'
            WHEN seq NOT IN (SELECT seq FROM obj) THEN 'bad_json' ELSE 'bad_field' END AS reason,
       length(payload)::INT AS payload_length
FROM purchase_log WHERE seq NOT IN (SELECT seq FROM acc)
"""

RETAIL_MASKED_SQL = _DECODE_SQL + "SELECT * FROM msk"

RETAIL_PATTERNS_SQL = _DECODE_SQL + """
SELECT seq, zipCode, itemPurchased AS item, purchaseDate AS date, price * quantity AS amount FROM acc
"""

RETAIL_REWARDS_SQL = _DECODE_SQL + """
SELECT seq, customerId, price * quantity AS purchaseTotal, trunc(price * quantity)::BIGINT AS rewardPoints,
       trunc(price * quantity)::BIGINT AS totalPoints FROM acc
"""

RETAIL_PURCHASES_SQL = _DECODE_SQL + """
SELECT seq, customerId, purchaseDate AS transactionDate, creditCardNumber, itemPurchased, department, quantity, price
FROM msk WHERE price > 5
"""

RETAIL_DEPARTMENTS_SQL = _DECODE_SQL + """
SELECT seq, department AS route, customerId, creditCardNumber, itemPurchased, quantity, price
FROM msk WHERE department IN ('COFFEE', 'ELECT')
"""

LOYALTY_POINTS_SQL = _DECODE_SQL + """
SELECT seq, customerId, price * quantity AS purchaseTotal, trunc(price * quantity)::BIGINT AS rewardPoints,
       sum(trunc(price * quantity)::BIGINT) OVER (PARTITION BY customerId ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT
         AS totalPoints
FROM acc WHERE customerId IS NOT NULL
"""

ASSIGN_TIME_SQL = _DECODE_SQL + """
SELECT seq, ts, coalesce(date_trunc('millisecond', purchaseDate), ts) AS event_time,
       CASE WHEN purchaseDate IS NOT NULL THEN 'payload' ELSE 'log' END AS time_source
FROM acc
"""

SINK_FOREACH_SQL = _DECODE_SQL + """
SELECT seq, customerId, creditCardNumber, itemPurchased, department, quantity, price, purchaseDate FROM msk
"""

UDF_SCALAR_SQL = _DECODE_SQL + "SELECT seq, creditCardNumber FROM msk"

BUSINESS_DAY_ROLLUP_SQL = _DECODE_SQL + """
, l AS (SELECT *, (purchaseDate + INTERVAL 2 HOUR)::DATE AS local_day FROM acc WHERE purchaseDate IS NOT NULL)
SELECT local_day, local_day::TIMESTAMP - INTERVAL 2 HOUR AS day_start,
       local_day::TIMESTAMP + INTERVAL 22 HOUR AS day_end, count(*) AS purchases, sum(price * quantity) AS amount
FROM l GROUP BY local_day
"""

REVENUE_RESTATED_SQL = _DECODE_SQL + """
, l AS (SELECT (purchaseDate + INTERVAL 2 HOUR)::DATE AS purchase_day, (timezone('UTC', ts::TIMESTAMPTZ) + INTERVAL 2 HOUR)::DATE AS report_day,
               price * quantity AS paid FROM acc WHERE purchaseDate IS NOT NULL),
d AS (SELECT purchase_day, report_day, sum(paid) AS added FROM l GROUP BY ALL)
SELECT d.purchase_day, d.report_day, any_value(d.added) AS added, count(*) AS purchases, sum(l.paid) AS amount
FROM d JOIN l ON l.purchase_day = d.purchase_day AND l.report_day <= d.report_day GROUP BY d.purchase_day, d.report_day
"""

BUSINESS_DAY_SLICE_SQL = _DECODE_SQL + """
SELECT seq, purchaseDate, customerId FROM acc
WHERE purchaseDate >= TIMESTAMP '2024-05-08 22:00:00' AND purchaseDate < TIMESTAMP '2024-05-09 22:00:00'
"""

RETAIL_FAN_OUT_SQL = _DECODE_SQL + """
SELECT 'rejects' AS output, count(*) AS rows FROM purchase_log WHERE seq NOT IN (SELECT seq FROM acc)
UNION ALL SELECT 'store', count(*) FROM acc
UNION ALL SELECT 'patterns', count(*) FROM acc
UNION ALL SELECT 'rewards', count(*) FROM acc
UNION ALL SELECT 'purchases', count(*) FROM acc WHERE price > 5
UNION ALL SELECT 'coffee', count(*) FROM acc WHERE department = 'COFFEE'
UNION ALL SELECT 'electronics', count(*) FROM acc WHERE department = 'ELECT'
"""
