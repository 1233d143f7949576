"""Purchases from a broker's raw records: binary key and value, partition, offset and timestamp.

The jobs order records by one number, ``seq``. It is made from a record's partition and offset alone, so
it is the same however often and in whatever batches the record is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.sources.logs import record_number
from rivulet.sources.purchases import PURCHASE_FIELDS, decode_purchases
from rivulet.streaming.fan_out import start_fan_out

RECORD = "key binary, value binary, partition int, offset long, timestamp timestamp"


def decode_records(records: DataFrame) -> DataFrame:
    """Every record with ``seq``, the ten purchase fields and the ``reason`` why it is rejected, if it is.

    Besides the reasons of ``decode_purchases``, ``bad_text`` marks a value that is not UTF-8.
    """
    log = records.select("partition", "offset", record_number().alias("seq"), F.col("timestamp").alias("ts"),
                         F.try_validate_utf8(F.col("key").cast("string")).alias("msg_key"),
                         F.col("value").isNotNull().alias("_has_value"), F.try_validate_utf8(F.col("value").cast("string")).alias("payload"))
    bad_text = F.col("_has_value") & (F.col("reason") == "null_payload")
    return decode_purchases(log).withColumn("reason", F.when(bad_text, "bad_text").otherwise(F.col("reason"))).drop("_has_value")


OUTPUTS = {
    "purchases": lambda d: d.where("reason IS NULL").select("partition", "offset", "seq", "ts", "msg_key", *PURCHASE_FIELDS),
    "rejects": lambda d: d.where("reason IS NOT NULL").select("partition", "offset", "seq", "ts", "reason"),
}


def start_record_ingest(records: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write typed purchases and rejects of a stream of records to their own tables; a restart goes on behind the last batch."""
    return start_fan_out(decode_records(records), OUTPUTS, out_root, checkpoint, available_now)
