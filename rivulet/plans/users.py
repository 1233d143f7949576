"""Users: name and address logs joined every way.

``name_log`` and ``address_log`` lines read ``user_id,name`` and
``user_id,country_code``; ``msg_key`` is the user id (sometimes null). In
``address_log`` a null line deletes the user's address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import first_field
from rivulet.operators.joins import asof_lookup, interval_join
from rivulet.operators.scan import Agg, TIME_BUCKET_MS, prefix_aggregate, time_bucket
from rivulet.sources.logs import read_log

WITHIN_MS = 60_000
NAME, ADDRESS = "name_log", "address_log"


def _logs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_log(spark, base_dir, NAME), read_log(spark, base_dir, ADDRESS)


def _with_key(log: DataFrame) -> DataFrame:
    return log.where(F.col("line").isNotNull()).withColumn("key", first_field(F.col("line")))


def interval_pairs(names: DataFrame, addresses: DataFrame, within_ms: int = WITHIN_MS, how: str = "inner") -> DataFrame:
    """Name and address rows of one user (key before the first ',') logged within ``within_ms``.

    ``how`` may be ``left`` or ``full``: rows that never match are then kept, padded with 'null'.
    """
    n, a = _with_key(names), _with_key(addresses)
    pairs = interval_join(n, a, F.col("key"), F.col("key"), F.col("ts"), F.col("ts"), within_ms,
                          {"left_seq": F.col("seq"), "_l_line": F.col("line")},
                          {"right_seq": F.col("seq"), "_r_line": F.col("line")}, how)
    text = [F.coalesce(F.col(c), F.lit("null")) for c in ("_l_line", "_r_line")]
    return pairs.select("left_seq", "right_seq", "key", F.concat(text[0], F.lit("----"), text[1]).alias("value"))


def names_with_address(names: DataFrame, addresses: DataFrame, keep_unmatched: bool) -> DataFrame:
    """Each name record with the user's address current when it arrived ('N/A' when none)."""
    facts = names.where(F.col("msg_key").isNotNull() & F.col("line").isNotNull()).select("seq", "ts", "msg_key",
                                                                                         "line")
    j = asof_lookup(facts, F.col("msg_key"), F.col("ts"),
                    addresses.where(F.col("msg_key").isNotNull()), F.col("msg_key"), F.col("ts"), F.col("seq"),
                    {"address": F.col("line")}, F.col("line").isNotNull())
    if not keep_unmatched:
        j = j.where(F.col("_asof_found"))
    return with_address(j, "address")


def with_address(names: DataFrame, address: str) -> DataFrame:
    """Name records with the text that tells where the user lives."""
    return names.select("seq", "msg_key", F.concat(F.col("line"), F.lit(" from "), F.coalesce(F.col(address), F.lit("N/A"))).alias("value"))


def latest_lines(log: DataFrame) -> DataFrame:
    """A log read as a table keyed by ``msg_key``: the latest row by seq, when its line is non-null."""
    g = log.where(F.col("msg_key").isNotNull()).groupBy("msg_key").agg(
        F.max_by(F.struct("seq", "line"), F.col("seq")).alias("_last"))
    return g.where(F.col("_last.line").isNotNull()).select("msg_key", F.col("_last.seq").alias("seq"),
                                                           F.col("_last.line").alias("line"))


def joined_tables(names: DataFrame, addresses: DataFrame) -> DataFrame:
    n = latest_lines(names).select("msg_key", F.col("line").alias("name_line"))
    a = latest_lines(addresses).select("msg_key", F.col("line").alias("address_line"))
    return n.join(a, "msg_key", "inner")


def joined_table_changes(names: DataFrame, addresses: DataFrame) -> DataFrame:
    """Every change of the name-address table join, deletes included.

    Both logs are merged into one sequence per user, ordered by time, then
    name before address, then seq. A prefix scan carries each side's latest
    row forward; a row emits the join when its key is then live on both sides,
    or a delete when it ends a join that was live just before.
    """
    def side(log: DataFrame, source: str, rank: int) -> DataFrame:
        row = F.struct(F.col("ts"), F.lit(rank).alias("rank"), F.col("seq"), F.col("line"))
        return log.where(F.col("msg_key").isNotNull()).select(
            F.lit(source).alias("source"), F.lit(rank).alias("rank"), "seq", "ts", "msg_key", "line",
            (row if rank == 0 else F.lit(None).cast(names.select(row).schema[0].dataType)).alias("_n"),
            (row if rank == 1 else F.lit(None).cast(names.select(row).schema[0].dataType)).alias("_a"))
    both = side(names, NAME, 0).unionByName(side(addresses, ADDRESS, 1))
    s = prefix_aggregate(both, ["msg_key"], [F.col("ts"), F.col("rank"), F.col("seq")],
                         [Agg("prev_n", "max", F.col("_n")), Agg("prev_a", "max", F.col("_a"))],
                         time_bucket("ts", TIME_BUCKET_MS), inclusive=False)
    is_name = F.col("rank") == 0
    own_now = F.col("line")
    own_prev = F.when(is_name, F.col("prev_n.line")).otherwise(F.col("prev_a.line"))
    other = F.when(is_name, F.col("prev_a.line")).otherwise(F.col("prev_n.line"))
    live_now = own_now.isNotNull() & other.isNotNull()
    live_before = own_prev.isNotNull() & other.isNotNull()
    name_line = F.when(is_name, own_now).otherwise(other)
    address_line = F.when(is_name, other).otherwise(own_now)
    return s.where(live_now | live_before).select(
        "source", "seq", "msg_key", (~live_now).alias("deleted"),
        F.when(live_now, name_line).alias("name_line"), F.when(live_now, address_line).alias("address_line"))


def lookup_addresses(names: DataFrame, addresses: DataFrame) -> DataFrame:
    """Each name row joined to the final address table by the id at the front of its line.

    The final table is one row per user; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    facts = _with_key(names).select("seq", "key", F.col("line").alias("name_line"))
    table = latest_lines(addresses).select(F.col("msg_key").alias("key"), F.col("line").alias("address_line"))
    return facts.join(table, "key", "inner").select("seq", "key", "name_line", "address_line")


def merged(names: DataFrame, addresses: DataFrame) -> DataFrame:
    cols = ["seq", "ts", "msg_key", "line"]
    return (names.select(F.lit(NAME).alias("source"), *cols)
            .unionByName(addresses.select(F.lit(ADDRESS).alias("source"), *cols)))


# ---- (spark, base_dir) entries -------------------------------------------------------

def join_interval_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    return interval_pairs(*_logs(spark, base_dir))


def join_interval_left(spark: SparkSession, base_dir: str) -> DataFrame:
    return interval_pairs(*_logs(spark, base_dir), how="left")


def join_interval_full(spark: SparkSession, base_dir: str) -> DataFrame:
    return interval_pairs(*_logs(spark, base_dir), how="full")


def join_asof_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    return names_with_address(*_logs(spark, base_dir), keep_unmatched=False)


def join_asof_left(spark: SparkSession, base_dir: str) -> DataFrame:
    return names_with_address(*_logs(spark, base_dir), keep_unmatched=True)


def join_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return joined_tables(*_logs(spark, base_dir))


def join_tables_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return joined_table_changes(*_logs(spark, base_dir))


def join_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup_addresses(*_logs(spark, base_dir))


def stream_to_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_lines(read_log(spark, base_dir, ADDRESS))


def merge_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    return merged(*_logs(spark, base_dir))


def select_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_log(spark, base_dir, NAME).select("seq", first_field(F.col("line")).alias("key"), "line")


# ---- reference SQL (DuckDB) ----------------------------------------------------------

_KEYED_SQL = """
WITH n AS (SELECT seq, epoch_ms(ts) AS t, line, split_part(line, ',', 1) AS key FROM name_log WHERE line IS NOT NULL),
a AS (SELECT seq, epoch_ms(ts) AS t, line, split_part(line, ',', 1) AS key FROM address_log WHERE line IS NOT NULL),
p AS (SELECT n.seq AS left_seq, a.seq AS right_seq, n.key, n.line || '----' || a.line AS value
      FROM n JOIN a ON n.key = a.key AND abs(n.t - a.t) <= 60000)
"""

JOIN_INTERVAL_INNER_SQL = _KEYED_SQL + "SELECT * FROM p"

JOIN_INTERVAL_LEFT_SQL = _KEYED_SQL + """
SELECT * FROM p
UNION ALL SELECT seq, NULL, key, line || '----null' FROM n WHERE seq NOT IN (SELECT left_seq FROM p)
"""

JOIN_INTERVAL_FULL_SQL = JOIN_INTERVAL_LEFT_SQL + """
UNION ALL SELECT NULL, seq, key, 'null----' || line FROM a WHERE seq NOT IN (SELECT right_seq FROM p)
"""

_ASOF_SQL = """
WITH f AS (SELECT seq, ts, msg_key, line FROM name_log WHERE msg_key IS NOT NULL AND line IS NOT NULL),
c AS (SELECT f.seq, f.msg_key, f.line, a.line AS aline,
             row_number() OVER (PARTITION BY f.seq ORDER BY a.ts DESC, a.seq DESC) AS rn
      FROM f LEFT JOIN address_log a ON a.msg_key = f.msg_key AND a.ts <= f.ts),
cur AS (SELECT * FROM c WHERE rn = 1)
"""

JOIN_ASOF_INNER_SQL = _ASOF_SQL + """
SELECT seq, msg_key, line || ' from ' || aline AS value FROM cur WHERE aline IS NOT NULL
"""

JOIN_ASOF_LEFT_SQL = _ASOF_SQL + """
SELECT seq, msg_key, line || ' from ' || coalesce(aline, 'N/A') AS value FROM cur
"""

_LATEST_SQL = """
WITH ln AS (SELECT msg_key, line, seq FROM (
              SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY seq DESC) AS rn FROM name_log
              WHERE msg_key IS NOT NULL) WHERE rn = 1),
la AS (SELECT msg_key, line, seq FROM (
         SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY seq DESC) AS rn FROM address_log
         WHERE msg_key IS NOT NULL) WHERE rn = 1)
"""

JOIN_TABLES_SQL = _LATEST_SQL + """
SELECT ln.msg_key, ln.line AS name_line, la.line AS address_line FROM ln JOIN la USING (msg_key)
WHERE ln.line IS NOT NULL AND la.line IS NOT NULL
"""

STREAM_TO_TABLE_SQL = _LATEST_SQL + "SELECT msg_key, seq, line FROM la WHERE line IS NOT NULL"

JOIN_LOOKUP_SQL = _LATEST_SQL + """
SELECT n.seq, split_part(n.line, ',', 1) AS key, n.line AS name_line, la.line AS address_line
FROM name_log n JOIN la ON la.msg_key = split_part(n.line, ',', 1)
WHERE n.line IS NOT NULL AND la.line IS NOT NULL
"""

JOIN_TABLES_CHANGES_SQL = """
WITH u AS (SELECT 'name_log' AS source, 0 AS rank, seq, ts, msg_key, line FROM name_log WHERE msg_key IS NOT NULL
           UNION ALL
           SELECT 'address_log', 1, seq, ts, msg_key, line FROM address_log WHERE msg_key IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY ts, rank, seq) AS pos FROM u),
s AS (SELECT o.*,
        (SELECT line FROM o o2 WHERE o2.msg_key = o.msg_key AND o2.rank = 0 AND o2.pos < o.pos
         ORDER BY o2.pos DESC LIMIT 1) AS prev_n,
        (SELECT line FROM o o2 WHERE o2.msg_key = o.msg_key AND o2.rank = 1 AND o2.pos < o.pos
         ORDER BY o2.pos DESC LIMIT 1) AS prev_a
      FROM o),
e AS (SELECT source, seq, msg_key, line IS NOT NULL AND (CASE WHEN rank = 0 THEN prev_a ELSE prev_n END) IS NOT NULL
               AS live_now,
             (CASE WHEN rank = 0 THEN prev_n ELSE prev_a END) IS NOT NULL
               AND (CASE WHEN rank = 0 THEN prev_a ELSE prev_n END) IS NOT NULL AS live_before,
             CASE WHEN rank = 0 THEN line ELSE prev_n END AS nl, CASE WHEN rank = 0 THEN prev_a ELSE line END AS al
      FROM s)
SELECT source, seq, msg_key, NOT live_now AS deleted, CASE WHEN live_now THEN nl END AS name_line,
       CASE WHEN live_now THEN al END AS address_line
FROM e WHERE live_now OR live_before
"""

MERGE_STREAMS_SQL = """
SELECT 'name_log' AS source, seq, timezone('UTC', ts) AS ts, msg_key, line FROM name_log
UNION ALL SELECT 'address_log', seq, timezone('UTC', ts), msg_key, line FROM address_log
"""

SELECT_KEY_SQL = "SELECT seq, split_part(line, ',', 1) AS key, line FROM name_log"

JOIN_INTERVAL_STREAM_SQL = JOIN_INTERVAL_INNER_SQL
