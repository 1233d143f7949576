"""Removal of passages that an earlier document already holds.

A phrase is 13 consecutive words. A word goes if it lies in a phrase that also starts in a
document with a smaller id. The work has three steps:

1. Each phrase is marked by the smallest hash among its 5-word parts. Neighbouring phrases mostly
   share their mark, so marks are few; those that occur once in the corpus rule out their phrases.
2. The phrases that remain are counted by hash. Those of two or more documents are confirmed, and
   each later document gets the list of its confirmed phrases.
3. Documents stream by in shards. The phrases confirmed for a shard are compiled into one
   Aho-Corasick automaton, which locates every occurrence.

Marks are kept in a bit table of fixed size. When a corpus outgrows it, more phrases are counted,
and the result stays the same. Null texts have no words; a null ``doc_id`` counts as the smallest
id; rows with the same id never take text from each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.columns import free_name, known_id
from rivulet.llm.quality_rules import BLANKS
from rivulet.llm.words import Words, split_texts, windows
from rivulet.session import new_work_dir

PHRASE = 13
PART = 5
#: Bits of a table of hashes: 16 MB, whatever the corpus.
TABLE_BITS = 27
#: Text whose phrases share an automaton. An automaton takes up to a few hundred times the memory of its text.
SHARD_BYTES = 1 << 18


def _phrases(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and mark of every phrase that lies in one text."""
    h = words.hashes()
    phrase = windows(h, PHRASE)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    whole = text[: len(phrase)] == text[PHRASE - 1 :]
    least = windows(h, PART)
    for step in (1, 2, 4, 1):  # the smallest of 9 parts
        least = np.minimum(least[:-step], least[step:])
    return np.where(whole, phrase, 0), np.where(whole, text[: len(phrase)], -1), least[: len(phrase)]


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, words in split_texts(batch.column("text")):
            _, text, mark = _phrases(words)
            mark, text = mark[text >= 0], text[text >= 0]
            new = np.ones(len(mark), dtype=bool)
            new[1:] = (mark[1:] != mark[:-1]) | (text[1:] != text[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(mark[new].view(np.int64))], names=["mark"])


def bit_table(hashes: DataFrame) -> np.ndarray:
    """A table of fixed size with a bit set for each hash of the only column, by its upper bits."""
    place = F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - TABLE_BITS)
    tables = hashes.select((place + 1).alias("place")).groupBy(
        F.expr("bitmap_bucket_number(place)").alias("bucket")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(place))").alias("bits"))
    out = np.zeros((1 << TABLE_BITS) // 8, dtype=np.uint8)
    for bucket, bits in tables.collect():
        out[(bucket - 1) * 4096 : bucket * 4096] = np.frombuffer(bits, dtype=np.uint8)
    return out


def _is_set(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - TABLE_BITS)
    return table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


def _candidates(marks, phrases=None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for first, _, words in split_texts(batch.column("text")):
                phrase, text, mark = _phrases(words)
                may = (text >= 0) & _is_set(marks.value, mark)
                if phrases is not None:
                    may &= _is_set(phrases.value, phrase)
                yield pa.RecordBatch.from_arrays([pa.array(phrase[may].view(np.int64)), pa.array(ids[first + text[may]])],
                                                 names=["phrase", "id"])
    return find


def later_phrases(docs: DataFrame) -> DataFrame:
    """``id, phrases``: for each document, the hashes of its phrases that a smaller id holds too.

    ``docs`` has ``id`` and ``text``. Most repeated phrases occur just twice, and their count
    already names the later document. Only phrases of three places or more are looked for again.
    """
    spark, schema = docs.sparkSession, "phrase long, id long"
    docs = docs.select("id", "text")
    repeated = docs.select("text").mapInArrow(_marks, "mark long").groupBy("mark").count().where("count > 1")
    marks = spark.sparkContext.broadcast(bit_table(repeated.select("mark")))
    counted = docs.mapInArrow(_candidates(marks), schema).groupBy("phrase").agg(
        F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("places")).where("first < last")
    path = new_work_dir(spark, "phrases") + "/counted"
    counted.write.parquet(path)
    counted = spark.read.parquet(path)
    twice = counted.where("places = 2").select("phrase", F.col("last").alias("id"))
    often = counted.where("places > 2").select("phrase", "first")
    phrases = spark.sparkContext.broadcast(bit_table(often.select("phrase")))
    again = docs.mapInArrow(_candidates(marks, phrases), schema).join(often, "phrase").where("id > first")
    return twice.unionByName(again.select("phrase", "id")).groupBy("id").agg(F.collect_set("phrase").alias("phrases"))


def covered_words(words: Words, wanted: list[np.ndarray]) -> np.ndarray:
    """Mark the words that lie in the wanted phrases of their own text."""
    covered = np.zeros(len(words.starts), dtype=bool)
    confirmed = np.unique(np.concatenate(wanted))
    h = words.hashes()
    phrase, _, _ = _phrases(words)
    at = np.flatnonzero(np.isin(phrase, confirmed) & (phrase != 0))
    if not len(at):
        return covered
    # each distinct word becomes one character, so the automaton reads words
    _, letter = np.unique(h, return_inverse=True)
    line = (letter + 1 + 0x800 * (letter + 1 >= 0xD800)).astype("<u4").tobytes().decode("utf-32-le")
    automaton = ahocorasick.Automaton()
    hashes, where = np.unique(phrase[at], return_index=True)
    for value, p in zip(hashes.tolist(), at[where].tolist()):
        automaton.add_word(line[p : p + PHRASE], value)
    automaton.make_automaton()
    for i, own in enumerate(wanted):
        if len(own):
            mine, begin = set(own.tolist()), int(words.first[i])
            ends = [end for end, value in automaton.iter(line[begin : int(words.first[i + 1])]) if value in mine]
            change = np.zeros(int(words.first[i + 1]) - begin + 1, dtype=np.int64)
            np.add.at(change, np.array(ends, dtype=np.int64) - PHRASE + 1, 1)
            np.add.at(change, np.array(ends, dtype=np.int64) + 1, -1)
            covered[begin : begin + len(change) - 1] = np.cumsum(change)[:-1] > 0
    return covered


def _cutter(text: str, phrases: str, counts: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lists = batch.column(text), batch.column(phrases)
            out, numbers = [], []
            for first, last, words in split_texts(texts, most_bytes=SHARD_BYTES):
                own = [np.array(x or [], dtype=np.int64).view(np.uint64) for x in lists.slice(first, last - first).to_pylist()]
                gone = covered_words(words, own)
                ends = np.append(words.starts[1:], 0)  # a word goes with the blanks behind it
                ends[words.first[1:][np.diff(words.first) > 0] - 1] = words.bounds[1:][np.diff(words.first) > 0]
                for i in range(last - first):
                    a, b = int(words.first[i]), int(words.first[i + 1])
                    lost = np.flatnonzero(gone[a:b]) + a
                    numbers.append({"n_words": b - a, "n_removed": len(lost)})
                    if not len(lost):
                        out.append(texts[first + i].as_py())
                        continue
                    keep = np.ones(int(words.bounds[i + 1] - words.bounds[i]), dtype=np.int64)
                    change = np.zeros(len(keep) + 1, dtype=np.int64)
                    np.add.at(change, words.starts[lost] - words.bounds[i], 1)
                    np.add.at(change, ends[lost] - words.bounds[i], -1)
                    keep = np.cumsum(change)[:-1] == 0
                    out.append(words.data[words.bounds[i] : words.bounds[i + 1]][keep].tobytes().decode("utf-8"))
            new = {text: pa.array(out, pa.string()),
                   counts: pa.array(numbers, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64())]))}
            names = [n for n in batch.schema.names if n != phrases]
            yield pa.RecordBatch.from_arrays([new.get(n, batch.column(n)) for n in names], names=names)
    return cut


def cut_repeats(docs: DataFrame, counts: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Cut repeated passages out of ``text`` and add the struct ``counts``: ``n_words``, ``n_removed``.

    Blanks between the words that stay are kept. No document is dropped.
    """
    id_, phrases = free_name(docs, "id"), free_name(docs, "phrases")
    later = later_phrases(docs.select(known_id(key).alias("id"), F.col(text).alias("text")))
    joined = (docs.withColumn(id_, known_id(key))
              .join(later.select(F.col("id").alias(id_), F.col("phrases").alias(phrases)), id_, "left").drop(id_)
              .withColumn(counts, F.lit(None).cast("struct<n_words: long, n_removed: long>")))
    return joined.mapInArrow(_cutter(text, phrases, counts), joined.drop(phrases).schema)


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words each document loses, and a digest of the words that it keeps."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), BLANKS, " "))
    return cut_repeats(docs, "counts").select(
        "doc_id", "counts.n_words", "counts.n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))
