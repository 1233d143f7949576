"""Typed readers for the business logs.

Every log is read with its declared schema (never inferred). Each record has
``seq`` (its position in the log; later records have larger ``seq``) and
``ts`` (record time, UTC). Changelogs carry a key column and a nullable
``value`` struct; a null value is a delete of its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _L, _D, _I, _TS = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.TimestampType()


def _fields(*pairs):
    return [T.StructField(n, t, True) for n, t in pairs]


PATIENT = T.StructType(_fields(("patientID", _S), ("patientName", _S), ("patientAge", _I),
                               ("sickRoomID", _S)))
SICK_ROOM = T.StructType(_fields(("sickRoomID", _S), ("doctorName", _S)))
EMPLOYEE = T.StructType(_fields(("empNo", _S), ("name", _S), ("department", _S), ("age", _I),
                                ("salary", _D), ("title", _S), ("totalSalary", _D)))
SHOOT = T.StructType(_fields(("playerName", _S), ("score", _I)))

SCHEMAS: dict[str, T.StructType] = {
    "net_traffic": T.StructType(_fields(("seq", _L), ("ts", _TS), ("page", _S), ("remoteAddress", _S))),
    "heartbeats": T.StructType(_fields(("seq", _L), ("ts", _TS), ("msg_key", _S), ("patient_id", _S))),
    "patient_changes": T.StructType(_fields(("seq", _L), ("ts", _TS), ("patient_id", _S), ("value", PATIENT))),
    "room_changes": T.StructType(_fields(("seq", _L), ("ts", _TS), ("room_id", _S), ("value", SICK_ROOM))),
    "purchase_log": T.StructType(_fields(("seq", _L), ("ts", _TS), ("msg_key", _S), ("payload", _S))),
    "sales_log": T.StructType(_fields(("seq", _L), ("ts", _TS), ("userName", _S), ("department", _S),
                                      ("salesAmount", _D), ("totalSalesAmount", _D))),
    "employee_changes": T.StructType(_fields(("seq", _L), ("ts", _TS), ("emp_no", _S), ("value", EMPLOYEE))),
    "shot_changes": T.StructType(_fields(("seq", _L), ("ts", _TS), ("player", _S), ("value", SHOOT))),
    "text_lines": T.StructType(_fields(("seq", _L), ("ts", _TS), ("msg_key", _S), ("line", _S))),
    "name_log": T.StructType(_fields(("seq", _L), ("ts", _TS), ("msg_key", _S), ("line", _S))),
    "address_log": T.StructType(_fields(("seq", _L), ("ts", _TS), ("msg_key", _S), ("line", _S))),
}


def log_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one log as a batch DataFrame with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(log_path(base_dir, name))


def log_glob(base_dir: str, name: str) -> str:
    """A pattern that only the log's own file or folder matches.

    A streamed file source reads folders; the pattern makes it take a log that is a single
    file as well as one that is a folder of part files.
    """
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def read_log_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
                    max_bytes_per_trigger: str | None = None) -> DataFrame:
    """Read a folder of log files as a stream with the log's declared schema.

    File sources start from the earliest file; every file present or added
    later is read once, tracked by the query's checkpoint.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.load(folder)


#: Partitions that a topic may have. Changing it gives all records new numbers.
MOST_PARTITIONS = 1024


def record_number(partition: str = "partition", offset: str = "offset") -> Column:
    """Unique in a topic and rising with the offset. Records of equal offsets lie side by side."""
    number = F.col(offset) * MOST_PARTITIONS + F.col(partition)
    too_many = F.raise_error(F.format_string("partition %s is beyond the %s that record numbers allow", partition, F.lit(MOST_PARTITIONS)))
    return F.when(F.col(partition) < MOST_PARTITIONS, number).otherwise(too_many.cast("long"))


def read_kafka_log(spark: SparkSession, servers: str, topic: str, start: str = "earliest") -> DataFrame:
    """Read a Kafka topic as a stream of ``key``/``value`` strings with ``ts`` and a
    ``seq``, a number made of partition and offset.

    ``start`` is ``earliest`` (every retained record) or ``latest`` (only records
    written after the first start); a restart resumes from the checkpoint
    either way. Needs the Spark Kafka connector on the classpath.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", start).load())
    return raw.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                      F.col("timestamp").alias("ts"), record_number().alias("seq"))


def write_kafka_log(df: DataFrame, servers: str, topic: str, checkpoint: str):
    """Write ``key``/``value`` string columns to a Kafka topic (at-least-once)."""
    return (df.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value").writeStream
            .format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())


def open_log_stream(spark: SparkSession, folder: str, name: str, start: str = "earliest",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A log folder as a stream from a chosen start position.

    File sources read every file present at the first start (``earliest``);
    ``latest`` is offered by the Kafka reader, since a file source has no
    position before its first file.
    """
    if start != "earliest":
        raise ValueError("file log streams start at the earliest file; use read_kafka_log for 'latest'")
    return read_log_stream(spark, folder, name, max_files_per_trigger=max_files_per_trigger)
