"""Text lines: filters, maps, tokens, branches, occurrences and fan-out.

``text_lines`` rows carry ``msg_key`` (often null) and ``line`` (free text,
sometimes null, empty or blank). Upper-casing uses Spark's ``upper``, the
full Unicode mapping without a locale ('ß' gives 'SS').
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.text import java_concat, tokenize, tokens
from rivulet.operators.scan import Agg, prefix_aggregate, seq_bucket
from rivulet.session import new_work_dir
from rivulet.sources.logs import log_glob, read_log, read_log_stream
from rivulet.streaming.fan_out import output_counts, start_fan_out

WORD = "relay"
# branch words in order; the first contained word wins, else the default branch
BRANCHES = ["small", "ring", "red"]
DEFAULT_BRANCH = "default"
MIN_LENGTH = 5


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_log(spark, base_dir, "text_lines")


def normalize(lines: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Lines longer than ``min_length`` code points, upper-cased."""
    return lines.where(F.col("line").isNotNull() & (F.length("line") > min_length)).select(
        "seq", "msg_key", F.upper("line").alias("line"))


def contains_word(lines: DataFrame, word: str = WORD) -> DataFrame:
    return lines.where(F.col("line").contains(word)).select("seq", "ts", "msg_key", "line")


def lacks_word(lines: DataFrame, word: str = WORD) -> DataFrame:
    """The complement of ``contains_word``: null lines included."""
    return lines.where(~F.coalesce(F.col("line").contains(word), F.lit(False))).select(
        "seq", "ts", "msg_key", "line")


def token_rows(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per token: ``seq``, 0-based ``pos``, ``word`` and the ``keep`` columns."""
    return lines.select("seq", *(keep or []), F.posexplode(tokens(F.col("line"))).alias("pos", "word"))


def word_counts(lines: DataFrame) -> DataFrame:
    return token_rows(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_lengths(lines: DataFrame) -> DataFrame:
    return token_rows(lines).select("seq", F.col("pos").cast("int"), "word",
                                    F.length("word").cast("int").alias("length"))


def upper_tokens(lines: DataFrame) -> DataFrame:
    return token_rows(lines, ["msg_key"]).select("seq", F.col("pos").cast("int"), "msg_key",
                                                 F.upper("word").alias("token"))


def branch_of(line: Column, words: list[str] = BRANCHES, default: str = DEFAULT_BRANCH) -> Column:
    """The first branch whose word the line contains, else ``default``."""
    expr = None
    for w in words:
        cond = line.contains(w)
        expr = F.when(cond, F.lit(w)) if expr is None else expr.when(cond, F.lit(w))
    return expr.otherwise(F.lit(default))


def branched(lines: DataFrame) -> DataFrame:
    return lines.withColumn("branch", branch_of(F.col("line")))


def transform_branch(lines: DataFrame, branch: str, fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``fn`` to the rows of one branch only; other branches pass unchanged."""
    b = branched(lines)
    return fn(b.where(F.col("branch") == branch)).unionByName(b.where(F.col("branch") != branch))


def occurrences(lines: DataFrame) -> DataFrame:
    """Every token numbered by how often an equal token came before it, in (seq, pos) order.

    A running count per word; frequent words are split into ``seq`` ranges.
    """
    t = token_rows(lines)
    r = prefix_aggregate(t, ["word"], [F.col("seq"), F.col("pos")], [Agg("occurrence", "count", F.lit(1))],
                         seq_bucket("seq"))
    return r.select("seq", F.col("pos").cast("int"), "word", F.col("occurrence").cast("long"))


def apply_table_function(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], columns: list[str],
                         keep: list[str], out_schema: T.StructType) -> DataFrame:
    """Apply a user function from one row to zero or more rows, in Arrow batches.

    ``fn`` gets the row's ``columns`` as a dict and returns tuples matching the
    fields of ``out_schema`` that follow the ``keep`` columns.
    """
    names = out_schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rec in pdf[keep + [c for c in columns if c not in keep]].to_dict("records"):
                clean = {k: (None if (isinstance(v, float) and v != v) else v) for k, v in rec.items()}
                base = tuple(clean[k] for k in keep)
                for produced in fn({c: clean[c] for c in columns}):
                    out.append(base + tuple(produced))
            yield pd.DataFrame(out, columns=names)

    return df.select(*keep, *[c for c in columns if c not in keep]).mapInPandas(run, out_schema)


def python_word_lengths(row: dict) -> Iterable[tuple]:
    """Tokenizer as ordinary code: (pos, word, length) per token."""
    return [(i, w, len(w)) for i, w in enumerate(tokenize(row["line"]))]


WORD_LENGTHS_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("pos", T.IntegerType()),
                                    T.StructField("word", T.StringType()),
                                    T.StructField("length", T.IntegerType())])


def line_metrics(lines: DataFrame, sink: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Pass lines on unchanged to ``sink`` while recording row metrics.

    The metrics (rows, null lines, characters) are collected by Spark as the
    rows flow, with no second pass; the result is their one-row table.
    """
    obs = Observation("text_line_metrics")
    observed = lines.observe(obs, F.count(F.lit(1)).alias("rows"),
                             F.sum(F.col("line").isNull().cast("long")).alias("null_lines"),
                             F.sum(F.coalesce(F.length("line"), F.lit(0)).cast("long")).alias("chars"))
    if sink is None:
        observed.write.format("noop").mode("overwrite").save()
    else:
        sink(observed)
    m = obs.get
    schema = "rows bigint, null_lines bigint, chars bigint"
    return lines.sparkSession.createDataFrame([(m["rows"], m["null_lines"] or 0, m["chars"] or 0)], schema)


def route_branches(lines: DataFrame, out_path: str) -> None:
    """Write each branch's rows unchanged to a folder of its own (``branch=<name>``)."""
    branched(lines).write.mode("overwrite").partitionBy("branch").parquet(out_path)


TEXT_OUTPUTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "copy": lambda b: b,
    "normalized": normalize,
    "tokens": word_lengths,
}


# ---- (spark, base_dir) entries -------------------------------------------------------

def text_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_work_dir(spark, "text_normalize") + "/lines"
    normalize(_lines(spark, base_dir)).write.parquet(out)
    return spark.read.parquet(out)


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_counts(_lines(spark, base_dir))


def filter_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return contains_word(_lines(spark, base_dir))


def filter_not(spark: SparkSession, base_dir: str) -> DataFrame:
    return lacks_word(_lines(spark, base_dir))


def map_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lines(spark, base_dir).select("seq", F.col("line").alias("key"),
                                          F.length("line").cast("int").alias("value"))


def map_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lines(spark, base_dir).select("seq", "msg_key", F.upper("line").alias("line"))


def map_values_with_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lines(spark, base_dir).select(
        "seq", "msg_key", F.upper(java_concat(F.col("msg_key"), "---", F.col("line"))).alias("value"))


def flat_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_lengths(_lines(spark, base_dir))


def flat_map_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return upper_tokens(_lines(spark, base_dir))


def branch_first_match(spark: SparkSession, base_dir: str) -> DataFrame:
    return branched(_lines(spark, base_dir)).select("seq", "branch")


def branch_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    out = transform_branch(_lines(spark, base_dir), "ring", lambda d: d.withColumn("line", F.upper("line")))
    return out.select("seq", "branch", "line")


def state_occurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    return occurrences(_lines(spark, base_dir))


def udf_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return apply_table_function(_lines(spark, base_dir), python_word_lengths, ["line"], ["seq"],
                                WORD_LENGTHS_SCHEMA)


def observe_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return line_metrics(_lines(spark, base_dir))


def branch_route(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_work_dir(spark, "branch_route") + "/branches"
    route_branches(_lines(spark, base_dir), out)
    return spark.read.parquet(out).groupBy("branch").agg(F.count(F.lit(1)).alias("rows"))


def fan_out(spark: SparkSession, base_dir: str) -> DataFrame:
    work = new_work_dir(spark, "fan_out")
    source = read_log_stream(spark, log_glob(base_dir, "text_lines"), "text_lines")
    q = start_fan_out(source, TEXT_OUTPUTS, work + "/out", work + "/checkpoint")
    q.awaitTermination()
    return output_counts(spark, work + "/out", list(TEXT_OUTPUTS))


# ---- reference SQL (DuckDB) ----------------------------------------------------------

_TOKENS_SQL = r"""
WITH t AS (SELECT seq, msg_key, line, regexp_replace(line, '[ \t\n\r\f\v]+$', '') AS s FROM text_lines),
k AS (SELECT seq, msg_key, CASE WHEN line IS NULL THEN []::VARCHAR[] WHEN s = '' AND line <> '' THEN []::VARCHAR[]
                                ELSE regexp_split_to_array(s, '[ \t\n\r\f\v]+') END AS toks FROM t),
w AS (SELECT seq, msg_key, unnest(generate_series(0, len(toks) - 1)) AS pos, unnest(toks) AS word FROM k)
"""

WORD_COUNT_SQL = _TOKENS_SQL + "SELECT word, count(*) AS count FROM w GROUP BY word"

FLAT_MAP_SQL = _TOKENS_SQL + "SELECT seq, pos::INT AS pos, word, length(word)::INT AS length FROM w"

UDF_TABLE_SQL = FLAT_MAP_SQL

STATE_OCCURRENCE_SQL = _TOKENS_SQL + """
SELECT seq, pos::INT AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY seq, pos ROWS UNBOUNDED PRECEDING) AS occurrence
FROM w
"""

FILTER_ROWS_SQL = """
SELECT seq, timezone('UTC', ts) AS ts, msg_key, line FROM text_lines WHERE contains(line, 'relay')
"""

FILTER_NOT_SQL = """
SELECT seq, timezone('UTC', ts) AS ts, msg_key, line FROM text_lines WHERE NOT coalesce(contains(line, 'relay'), false)
"""

MAP_PAIRS_SQL = "SELECT seq, line AS key, length(line)::INT AS value FROM text_lines"

_BRANCH_SQL = """CASE WHEN contains(line, 'small') THEN 'small' WHEN contains(line, 'ring') THEN 'ring'
            WHEN contains(line, 'red') THEN 'red' ELSE 'default' END"""

BRANCH_FIRST_MATCH_SQL = f"SELECT seq, {_BRANCH_SQL} AS branch FROM text_lines"

BRANCH_ROUTE_SQL = f"SELECT {_BRANCH_SQL} AS branch, count(*) AS rows FROM text_lines GROUP BY 1"

OBSERVE_ROWS_SQL = """
SELECT count(*) AS rows, count(*) - count(line) AS null_lines, coalesce(sum(length(line)), 0) AS chars
FROM text_lines
"""

FAN_OUT_SQL = _TOKENS_SQL + """
SELECT 'copy' AS output, count(*) AS rows FROM text_lines
UNION ALL SELECT 'normalized', count(*) FROM text_lines WHERE length(line) > 5
UNION ALL SELECT 'tokens', count(*) FROM w
"""
