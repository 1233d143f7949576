"""Near-duplicate documents by SimHash fingerprints and Golay-code hashing.

Two fingerprints of 64 bits are linked if they differ in at most 2 bits. They are cut into
three segments. Two bits can't change all three, so one segment stays equal; the next segment
is hashed with the binary Golay code of length 23: decoding the segment and each of its
one-bit neighbours to the nearest codeword gives up to six indices, and segments that differ in
at most two bits have a neighbour, and so an index, in common. Fingerprints that share an equal
segment and an index meet in a join, which then counts the bits that differ.

Texts without words have fingerprint 0 and are linked like any others. A null ``doc_id`` counts
as the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.columns import free_name, known_id, plain_id
from rivulet.llm.components import components
from rivulet.session import checkpoint_root

SHINGLE = 3
MOST_BITS = 2  # the indices above cover no more than two changed bits
SEED = 42
#: (lowest bit, bits) of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Fingerprints of a bucket that are compared pair by pair; larger buckets go by shared neighbours.
PAIRED = 64

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101


def fingerprint(text: str | None) -> int:
    """The SimHash of the text's word shingles, unsigned."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(SHINGLE, len(words))
    starts = [0, *(ends[: len(words) - size] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, ends[size - 1 :].tolist())], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[part : part + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


@F.pandas_udf(T.LongType())
def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The fingerprint of a text column as a signed long."""
    for batch in texts:
        yield pd.Series(np.array([fingerprint(t) for t in batch], dtype=np.uint64).astype(np.int64))


def _syndromes() -> tuple[np.ndarray, np.ndarray]:
    """The remainder of each 12-bit upper part, and the error of up to 3 bits behind each remainder."""
    def remainder(v: int) -> int:
        for shift in range(11, -1, -1):
            if v >> (shift + 11) & 1:
                v ^= _GENERATOR << shift
        return v

    upper = np.array([remainder(v << 11) for v in range(4096)], dtype=np.int64)
    single = [0, *[1 << i for i in range(23)]]
    errors = np.array(sorted({a ^ b ^ c for a in single for b in single for c in single}), dtype=np.int64)
    by_remainder = np.zeros(2048, dtype=np.int64)
    by_remainder[upper[errors >> 11] ^ (errors & 2047)] = errors
    return upper, by_remainder


def golay_indices(segments: np.ndarray, bits: int) -> np.ndarray:
    """For each segment, the codeword index of itself and of each one-bit neighbour, in rows."""
    upper, errors = _syndromes()
    near = segments[:, None] ^ np.array([0, *[1 << i for i in range(bits)]], dtype=np.int64)
    return (near ^ errors[upper[near >> 11] ^ (near & 2047)]) >> 11


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        node, print_ = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        unsigned = print_.astype(np.uint64)
        for i, (low, bits) in enumerate(SEGMENTS):
            cut = lambda lo, n: (unsigned >> np.uint64(lo) & np.uint64(2**n - 1)).astype(np.int64)
            indices = np.sort(golay_indices(cut(*SEGMENTS[(i + 1) % 3]), SEGMENTS[(i + 1) % 3][1]), axis=1)
            new = np.ones(indices.shape, dtype=bool)
            new[:, 1:] = indices[:, 1:] != indices[:, :-1]
            row, _ = np.nonzero(new)
            key = (i << 40) | (cut(low, bits)[row] << 12) | indices[new]
            yield pa.RecordBatch.from_arrays([pa.array(node[row]), pa.array(print_[row]), pa.array(key)],
                                             names=["node", "print", "key"])


def _differ(a: str, b: str) -> F.Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def link_fingerprints(nodes: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints at most 2 bits apart.

    ``nodes`` has ``node`` and its own ``print``. In buckets of up to 64 fingerprints every close
    pair gives a link. Fingerprints of larger buckets are grouped by the values within one bit of
    them: two are at most 2 bits apart exactly if they share such a value, and each is linked to
    the smallest node of each group. That takes 65 rows for a fingerprint, however large the bucket.
    """
    keyed = nodes.select("node", "print").mapInArrow(_with_keys, "node long, print long, key long")
    counts = keyed.groupBy("key").count().where("count > 1")
    few = keyed.join(counts.where(F.col("count") <= PAIRED).select("key"), "key")
    pairs = (few.alias("x").join(few.select("key", F.col("node").alias("b"), F.col("print").alias("other")), "key")
             .where((F.col("node") < F.col("b")) & (_differ("print", "other") <= MOST_BITS))
             .select(F.col("node").alias("a"), "b"))
    many = keyed.join(counts.where(F.col("count") > PAIRED).select("key"), "key").select("node", "print").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit((1 << i) - (1 << 64 if i == 63 else 0)).cast("long") for i in range(64)])
    near = many.select("node", F.explode(F.transform(flips, lambda f: F.col("print").bitwiseXOR(f))).alias("value"))
    least = near.groupBy("value").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1").select("value", "b")
    stars = near.join(least, "value").where("node <> b").select(F.col("node").alias("a"), "b")
    return pairs.unionByName(stars).distinct()


def _grouped(prints: DataFrame) -> DataFrame:
    """Each distinct fingerprint, the smallest id that has it and its group: ``print, id, group``.

    Fingerprints are the nodes of the graph. Ids may be null or shared by different texts.
    """
    nodes = prints.groupBy("print").agg(F.min("id").alias("id"))
    groups = components(link_fingerprints(nodes.select(F.col("print").alias("node"), "print")))
    return nodes.join(groups.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "id", F.coalesce("component", "print").alias("group"))


def near_duplicates(prints: DataFrame) -> DataFrame:
    """Group fingerprints: ``print, component``.

    ``prints`` has the long columns ``id`` and ``print``, a row for each document. ``component`` is
    the smallest id of all documents that links reach from the fingerprint.
    Equal fingerprints are merged before anything is compared.
    """
    grouped = _grouped(prints)
    return grouped.join(grouped.groupBy("group").agg(F.min("id").alias("component")), "group").select("print", "component")


def one_of_each(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Of rows that are alike in id and fingerprint one stays.
    """
    id_, print_ = free_name(docs, "id"), free_name(docs, "print")
    marked = docs.withColumn(id_, known_id(key)).withColumn(print_, simhash(text))
    checkpoint_root(docs.sparkSession)
    groups = _grouped(marked.select(F.col(id_).alias("id"), F.col(print_).alias("print")).checkpoint())
    kept = groups.groupBy("group").agg(F.min(F.struct("id", "print")).alias("first")).select(
        F.col("first.id").alias(id_), F.col("first.print").alias(print_))
    return marked.join(kept, [id_, print_], "leftsemi").dropDuplicates([id_, print_]).select(
        *[F.col(f"`{c}`") for c in docs.columns])


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest ``doc_id`` of its group."""
    checkpoint_root(spark)
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select(known_id("doc_id").alias("id"), "text")
    prints = docs.select("id", simhash("text").alias("print")).checkpoint()
    return prints.join(near_duplicates(prints), "print").select(
        plain_id("id").alias("doc_id"), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        plain_id("component").alias("component_id"))
