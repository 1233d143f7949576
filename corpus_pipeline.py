"""A pipeline that cleans a document corpus and encodes it for training.

Each stage takes ``(spark, docs, base_dir)`` and returns what it keeps of all ``docs``. All stages but
the last return the columns they got. ``run`` writes each result as Parquet before the next stage
reads it, so a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import bpe, decontamination, simhash, substring_dedup, toxicity
from rivulet.llm.columns import free_name, small_batches
from rivulet.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that score 0.3 or more. The model learns from the labelled ``documents``."""
    small_batches(spark)
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~toxicity.held_out())
    model = toxicity.train(spark.read.parquet(f"{base_dir}/documents.parquet"), labels)
    score = free_name(docs, "score")
    return docs.withColumn(score, toxicity.score_texts(model)("text")).where(F.col(score) < 0.3).drop(score)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    small_batches(spark)
    return simhash.one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds. ``n_chars`` follows the text that stays."""
    small_batches(spark)
    counts = free_name(docs, "counts")
    cut = substring_dedup.cut_repeats(docs, counts)
    if "n_chars" in docs.columns:
        changed = F.col(f"{counts}.n_removed") > 0
        cut = cut.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cut.drop(counts)


def drop_benchmark_quotes(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item."""
    small_batches(spark)
    return decontamination.without_quotes(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace the text by its token ids, in ``token_ids``."""
    small_batches(spark)
    return bpe.add_tokens(docs, bpe.tokenizer_file("word_bpe_49k.json"), free_name(docs, "token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_quotes),
    ("token encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the encoded corpus."""
    path = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
