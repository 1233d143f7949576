"""The language of web pages from several kinds of evidence.

Bayes' rule joins three sources: how likely the visible text is in each language, by its character
triples; the language that the markup declares; and a prior from the page's address. The prior of a
host leans on the pages of the host, smoothed towards its domain, which leans on its suffix, which
leans on all pages. These counts come from the text evidence of all other pages, by grouped
aggregation; a page never supports itself.

Pages without text, address or declaration are judged by what is left, at worst by the share of
each language. Repeated pages count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.session import checkpoint_root

HASH_BITS = 16
#: Triples that a text's evidence counts for at most: neighbouring triples repeat each other.
WEIGHT = 40
#: Pages that a wider group's prior is worth.
SMOOTHING = 5.0

_HIDDEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&[#\w]+;"
_DECLARED = r"""(?is)<html\b[^>]*?\blang\s*=\s*["']?([a-z]{2})"""


def _triples(text: str) -> np.ndarray:
    chars = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    if len(chars) < 3:
        return np.zeros(0, dtype=np.int64)
    h = ((chars[:-2] * np.uint64(0x9E3779B97F4A7C15) + chars[1:-1]) * np.uint64(0xBF58476D1CE4E5B9) + chars[2:]) * np.uint64(0x94D049BB133111EB)
    return (h >> np.uint64(64 - HASH_BITS)).astype(np.int64)


@dataclass
class TextModel:
    languages: list[str]
    table: np.ndarray  # log-probability of each hashed triple, a column for each language

    def evidence(self, text: str) -> np.ndarray:
        """Log-likelihood in each language, for at most ``WEIGHT`` triples' worth."""
        at = _triples(text)
        return self.table[at].mean(0) * min(len(at), WEIGHT) if len(at) else np.zeros(len(self.languages))


def fit(texts: list[str], languages: list[str]) -> TextModel:
    names = sorted(set(languages))
    counts = np.full((1 << HASH_BITS, len(names)), 0.5)
    for text, language in zip(texts, languages):
        np.add.at(counts[:, names.index(language)], _triples(text), 1)
    return TextModel(names, np.log(counts / counts.sum(0)))


def train(docs: DataFrame, most: int = 500, longest: int = 20000) -> TextModel:
    """Fit on texts whose ``lang`` is known: for each language about ``most``, of at most ``longest`` characters."""
    known = docs.select("text", F.lower("lang").alias("lang")).where(F.length("text").between(1, longest) & F.col("lang").isNotNull())
    sizes = known.groupBy("lang").count()
    share = F.least(F.lit(1.0), most / F.col("count"))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000
    rows = known.join(sizes, "lang").where(drawn).select("text", "lang").toPandas()
    return fit(rows["text"].tolist(), rows["lang"].tolist())


def visible_text(html: Column) -> Column:
    return F.regexp_replace(F.coalesce(html, F.lit("")), _HIDDEN, " ")


def _normal(values: list[Column]) -> list[Column]:
    total = sum(values[1:], values[0])
    return [v / total for v in values]


def identify(pages: DataFrame, model: TextModel, key: str = "page_id") -> DataFrame:
    """``key, host, declared, language, probability`` for pages with ``url`` and ``html``.

    Language and probability are null if the model has learned no language.
    """
    names = model.languages
    count = range(len(names))
    held = (names, model.table.astype(np.float32))

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def text_share(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = TextModel(*held)
        for texts in batches:
            logs = np.array([own.evidence(t) for t in texts], dtype=float).reshape(-1, len(names))
            odds = np.exp(logs - logs.max(1, keepdims=True, initial=-np.inf))
            yield pd.Series(list(odds / odds.sum(1, keepdims=True)))

    checkpoint_root(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1))
    seen = pages.select(
        F.col(key), host.alias("host"), F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), _DECLARED, 1)).alias("declared"),
        text_share(visible_text(F.col("html"))).alias("t"))
    seen = seen.select(key, "host", F.substring_index("host", ".", -2).alias("domain"), F.substring_index("host", ".", -1).alias("suffix"),
                       "declared", *[(F.col("t")[i] + 1e-6).alias(f"t{i}") for i in count]).checkpoint()

    if not names:
        return seen.select(key, "host", F.nullif("declared", F.lit("")).alias("declared"), F.lit(None).cast("string").alias("language"),
                           F.lit(None).cast("double").alias("probability"))

    def totals(group: str) -> DataFrame:
        return seen.groupBy(group).agg(F.count("*").alias(f"{group}_n"), *[F.sum(f"t{i}").alias(f"{group}_{i}") for i in count])

    everyone = seen.agg(F.count("*"), *[F.sum(f"t{i}") for i in count]).first()
    prior = [F.lit(((everyone[i + 1] or 0) + 1) / (everyone[0] + len(names))) for i in count]
    shares, joined = prior, seen
    for group in ("suffix", "domain", "host"):  # suffixes are few; Spark splits a host that holds many pages
        joined = joined.join(totals(group), group)
        prior = [(F.greatest(F.lit(0.0), F.col(f"{group}_{i}") - F.col(f"t{i}")) + SMOOTHING * prior[i])
                 / (F.col(f"{group}_n") - 1 + SMOOTHING) for i in count]
    joined = joined.join(totals("declared"), "declared")
    # how often pages of each language declare what this page declares
    said = [(F.greatest(F.lit(0.0), F.col(f"declared_{i}") - F.col(f"t{i}")) + shares[i]) / (shares[i] * (everyone[0] + 1)) for i in count]
    posterior = _normal([F.col(f"t{i}") * prior[i] * F.when(F.col("declared") == "", 1.0).otherwise(said[i]) for i in count])
    best = F.array_max(F.array(*[F.struct(p.alias("p"), F.lit(n).alias("language")) for p, n in zip(posterior, names)]))
    return joined.withColumn("best", best).select(
        key, "host", F.nullif("declared", F.lit("")).alias("declared"), "best.language", F.col("best.p").alias("probability"))


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every page. The text model learns from ``documents``."""
    model = train(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return identify(spark.read.parquet(f"{base_dir}/pages.parquet"), model)
