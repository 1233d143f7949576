"""Quality rules as a ledger of failure bits.

Every rule is evaluated once. The ledger keeps the measurements and one bit for each
failed rule; a policy is a versioned list of rule names, so another policy, or the
question what a rule alone removes, needs only the bits and no text. Everything here
is a DataFrame expression.

A null or blank text has no words: all its measurements are 0 and it fails ``few_words``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Rule name -> condition under which a text fails. The position is the rule's bit: add
#: new rules at the end and never reuse a place.
RULES: dict[str, Column | str] = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "exclamations": "10 * n_exclaims > n_words",
    "upper_case": "10 * n_upper > 3 * word_chars",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 2 * n_words",
    "echoes": "5 * n_echoes > n_words",
}

#: Policy version -> the rules that reject a text.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "web-1": tuple(RULES),
}


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by its measurements, as long columns.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_exclaims``, ``n_upper``,
    ``n_lines`` (with a word), ``n_dup_lines`` (equal to an earlier one), ``n_echoes`` (words equal
    to the word before) and ``n_repeat_words`` (words in 8-word windows that the text holds twice
    or more, the first one included).
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text]
    names = [c for c in docs.columns if c != text]
    body = F.coalesce(F.col(text), F.lit(""))
    length = lambda c: F.length(c).cast("long")

    # Each step uses the arrays of the step before more than once, so they are kept apart.
    split = docs.select(
        *rest,
        F.filter(F.split(body, BLANKS), lambda w: w != "").alias("_words"),
        F.filter(F.split(body, "\n"), lambda s: F.length(F.translate(s, " \t\x0b\x0c\r", "")) > 0).alias("_lines"),
        length(F.translate(body, " \t\n\x0b\x0c\r", "")).alias("word_chars"),
        (length(body) - length(F.translate(body, SYMBOLS, ""))).alias("n_symbols"),
        (length(body) - length(F.translate(body, "!", ""))).alias("n_exclaims"),
        length(F.regexp_replace(body, r"\P{Lu}+", "")).alias("n_upper"))
    done = [*names, "word_chars", "n_symbols", "n_exclaims", "n_upper"]
    hashed = split.select(
        *done, F.size("_words").cast("long").alias("n_words"), F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    done += ["n_words", "n_lines", "n_dup_lines"]
    echoes = F.size(F.filter("_hashes", lambda h, i: F.coalesce(F.get("_hashes", i - 1) == h, F.lit(False))))
    windowed = hashed.select(*done, echoes.cast("long").alias("n_echoes"), F.when(
        F.col("n_words") >= WINDOW,
        F.transform(F.sequence(F.lit(0), (F.col("n_words") - WINDOW).cast("int")),
                    lambda i: F.xxhash64(*[F.get("_hashes", i + j) for j in range(WINDOW)]))).alias("_windows"))
    done += ["n_echoes"]
    # only texts with a repeated window need its places
    ordered = windowed.select(*done, F.when(
        F.size("_windows") > F.size(F.array_distinct("_windows")),
        F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("_ordered"))
    twice = lambda x, k: F.coalesce(F.get("_ordered", k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(
        F.get("_ordered", k + 1)["h"] == x["h"], F.lit(False))
    placed = ordered.select(*done, F.array_sort(
        F.transform(F.filter("_ordered", twice), lambda x: x["i"])).alias("_places"))
    covered = F.transform("_places", lambda p, k: F.least(F.lit(WINDOW), F.coalesce(
        F.get("_places", k + 1) - p, F.lit(WINDOW))))
    return placed.select(*done, F.coalesce(
        F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0)).alias("n_repeat_words"))


def bit(rule: str) -> int:
    return 1 << list(RULES).index(rule)


def mask(policy: str) -> int:
    return sum(bit(rule) for rule in POLICIES[policy])


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """The measurements of each text and ``failures``, with a bit set for each failed rule."""
    failed = [F.when(F.expr(condition), F.lit(bit(rule))).otherwise(0) for rule, condition in RULES.items()]
    bits = failed[0]
    for other in failed[1:]:
        bits = bits.bitwiseOR(other)
    return measure(docs, text).withColumn("failures", bits.cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy))) == 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: texts that fail it, and texts that only it rejects.

    The ledger shrinks to a count for each pattern of bits before the rules are compared.
    """
    patterns = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask(policy))).alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(bit(r)).cast("long").alias("bit"))
                                for r in POLICIES[policy]])).alias("r")
    return (patterns.select("bits", "count", rules).groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_by_it")))


def document_rules(spark: SparkSession, base_dir: str, policy: str = "web-1") -> DataFrame:
    """The ledger of all documents with the verdicts of the base rules and of a policy."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), (passes("base") & passes(policy)).alias("kept"), "failures")
