"""Removal of documents that quote benchmark texts.

Documents are taken in shards of about a million words. Each shard gets a suffix array,
and every suffix of the benchmark is looked up in it by binary search, which gives all places
where a document repeats benchmark text word for word. Suffixes that begin with words no
benchmark window begins with can't match and are left out of the array.

A null or empty text has no words and is clean; an empty benchmark leaves everything clean.
Repeated documents are judged one by one, and repeated items count once.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.columns import free_name

WINDOW = 10
SHARD_WORDS = 1 << 20
#: Benchmark text that a task holds at once. A larger benchmark is searched in several passes.
BLOCK_BYTES = 16 << 20

#: Lower-cases A-Z, keeps digits, a-z and all bytes of non-ASCII characters; the rest parts words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                 for c in range(256))

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("matches", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType())]))),
    T.StructField("items", T.ArrayType(T.StringType()))])


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split()


@dataclass
class TestText:
    """The distinct suffixes of a block of benchmark texts, cut to a window, in order."""

    codes: dict[bytes, int]
    low: np.ndarray  # window keys, and the last key that starts with the window
    high: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]
    begins: np.ndarray  # the first words of windows, as far as the shortest window goes
    depth: int
    next_of: set[tuple[int, int]]  # windows that follow each other in an item


def _keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word codes as byte strings that sort alike."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * WINDOW}").ravel()


def _begin(codes: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    out = np.zeros(len(at), dtype=np.uint64)
    for j in range(depth):
        out = out * np.uint64(0x9E3779B97F4A7C15) + codes[at + j].astype(np.uint64)
    return out


def read_tests(rows: list[tuple[str | None, str | None]]) -> TestText:
    codes: dict[bytes, int] = {}
    items: dict[tuple[int, ...], set[str]] = defaultdict(set)
    orders = []
    for item, text in rows:
        words = [codes.setdefault(w, len(codes) + 1) for w in split_words(text)]
        size = min(WINDOW, len(words))
        order = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)] if words else []
        orders.append(order)
        for window in order:
            items[window] |= {item} if item is not None else set()
    windows = sorted(items)
    place = {w: i for i, w in enumerate(windows)}
    fill = lambda x: np.array([[*w, *[x] * (WINDOW - len(w))] for w in windows], dtype=np.uint32).reshape(-1, WINDOW)
    depth = min([3, *map(len, windows)])
    low = fill(0)
    begins = np.unique(_begin(low.ravel(), np.arange(len(windows)) * WINDOW, depth))
    return TestText(codes, _keys(low), _keys(fill(2**32 - 1)), np.array([len(w) for w in windows], dtype=np.int64),
                    [sorted(items[w]) for w in windows], begins, depth,
                    {(place[a], place[b]) for order in orders for a, b in zip(order, order[1:])})


def search_shard(texts: list[np.ndarray], tests: TestText) -> list[tuple[list[tuple[int, int]], set[str]]]:
    """For each text (as word codes): its matches as (start, length), and the items that they quote."""
    found: list[tuple[list[tuple[int, int]], set[str]]] = [([], set()) for _ in texts]
    gap = np.zeros(WINDOW, dtype=np.uint32)  # code 0 is in no window, so no match runs into the next text
    shard = np.concatenate([x for text in texts for x in (text, gap)] or [gap])
    first = np.cumsum([0, *[len(t) + WINDOW for t in texts]])
    at = np.flatnonzero(shard)
    at = at[np.isin(_begin(shard, at, tests.depth), tests.begins)]
    if not len(at):
        return found
    keys = _keys(np.stack([shard[at + j] for j in range(WINDOW)], axis=1))
    order = np.argsort(keys, kind="stable")
    suffixes, keys = at[order], keys[order]
    left, right = np.searchsorted(keys, tests.low, "left"), np.searchsorted(keys, tests.high, "right")
    counts = right - left
    which = np.repeat(np.arange(len(counts)), counts)
    places = suffixes[np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(left, counts)]
    open_at: dict[int, list[int]] = {}  # the last window of a match -> its entry, to read on along the item
    order = np.lexsort((which, places))
    last: dict[int, tuple[int, list[int]]] = {}
    position = -1
    for p, w in zip(places[order].tolist(), which[order].tolist()):
        if p != position:
            last = {w0: m for w0, m in open_at.items()} if p == position + 1 else {}
            open_at, position = {}, p
        text = int(np.searchsorted(first, p, "right")) - 1
        matches, items = found[text]
        items.update(tests.items[w])
        match = next((m for w0, m in last.items() if (w0, w) in tests.next_of), None)
        if match is None:
            match = [p - int(first[text]), int(tests.lengths[w])]
            matches.append(match)
        else:
            match[1] = max(match[1], p - int(first[text]) - match[0] + int(tests.lengths[w]))
        open_at[w] = match
    return found


def _searcher(tests, text: str, found: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pickle.loads(tests.value)
        kind = pa.struct([("n_words", pa.int64()), ("matches", pa.list_(pa.struct([
            ("start", pa.int64()), ("length", pa.int64())]))), ("items", pa.list_(pa.string()))])
        for batch in batches:
            before = batch.column(found).to_pylist()
            rows: list[dict] = []
            shard: list[np.ndarray] = []

            def flush() -> None:
                for words, (matches, items) in zip(shard, search_shard(shard, known), strict=True):
                    old = before[len(rows)] or {"matches": [], "items": []}
                    rows.append({"n_words": len(words), "items": sorted({*old["items"], *items}), "matches":
                                 old["matches"] + [{"start": s, "length": n} for s, n in matches]})
                shard.clear()

            held = 0
            for value in batch.column(text):
                shard.append(np.fromiter(map(known.codes.get, split_words(value.as_py()), repeat(0)), dtype=np.uint32))
                held += len(shard[-1])
                if held >= SHARD_WORDS:
                    flush()
                    held = 0
            flush()
            columns = [pa.array(rows, kind) if n == found else c for n, c in zip(batch.schema.names, batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)
    return search


def find_quotes(docs: DataFrame, benchmark: DataFrame, found: str, text: str = "text") -> DataFrame:
    """Add the struct ``found``: ``n_words``, ``matches`` (first word, number of words) and quoted ``items``.

    A match is 10 words or more that stand in one item in this order, or a whole shorter item; it
    goes on for as long as the document follows benchmark text. Documents are never shuffled.
    """
    spark = docs.sparkSession
    tests = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    out = docs.withColumn(found, F.lit(None).cast(FOUND))
    for block in range(blocks):
        rows = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        held = spark.sparkContext.broadcast(cloudpickle.dumps(read_tests([tuple(r) for r in rows])))
        out = out.mapInArrow(_searcher(held, text, found), out.schema)
    return out


def hit_words(matches: str) -> F.Column:
    """How many words lie in at least one match."""
    ordered = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("a"), (m["start"] + m["length"]).alias("b"))))
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(ordered, start, lambda s, m: F.struct(
        F.greatest(s["end"], m["b"]).alias("end"),
        (s["n"] + F.greatest(F.lit(0), m["b"] - F.greatest(s["end"], m["a"]))).alias("n")), lambda s: s["n"])


def without_quotes(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that quote no benchmark item."""
    found = free_name(docs, "found")
    return find_quotes(docs, benchmark, found, text).where(F.size(f"{found}.matches") == 0).drop(found)


def document_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and a digest of the items that it quotes."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    quotes = find_quotes(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"), "found")
    return quotes.select(
        "doc_id", "found.n_words", hit_words("found.matches").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("found.matches") > 0).alias("contaminated"))
