"""Token ids in shards of raw little-endian integers, with constant-time access by document key.

A shard is one row of a Parquet table: the raw ids of consecutive documents, where each document
starts, and a minimal perfect hash of the document keys. The hash sends n keys to n slots without
collision; a slot holds a fingerprint, which exposes foreign keys, and the number of the key's first
document. Shards follow each other in the order of the keys.

A null text counts as empty and holds the end id only. Documents with equal keys lie side by side
and are found together. A null key counts as the smallest.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.bpe import WordEncoder, tokenizer_file
from rivulet.llm.columns import known_id, plain_id, small_batches
from rivulet.session import new_work_dir

END = 0
SHARD_BYTES = 2 << 20
#: Words that are encoded together, about 6 MB of text. Most words of a text are in others too, and are encoded once for all.
TOGETHER = 1_000_000
SHARD = ("part int, number int, first_key long, last_key long, n_ids long, "
         "seeds binary, slots binary, keys binary, starts binary, ids binary")
_SLOT = np.dtype([("fingerprint", "<u4"), ("document", "<u4")])


def _hash(keys: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    h = keys.astype(np.int64).view(np.uint64) + np.asarray(seed).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def build_index(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds and slots for sorted keys.

    Keys fall into groups of about four. Each group, the largest first, tries seeds until its keys
    all land in free slots; the seed is stored.
    """
    distinct, documents = np.unique(keys, return_index=True)
    n = len(distinct)
    group = _hash(distinct, 0) % np.uint64(max(1, n // 4))
    seeds, slots, free = np.zeros(max(1, n // 4), dtype="<u4"), np.zeros(n, dtype=_SLOT), np.ones(n, dtype=bool)
    order = np.argsort(group, kind="stable")
    members = np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if n else []
    for own in sorted(members, key=len, reverse=True):
        seed = 0
        while True:
            tries = np.arange(seed + 1, seed + 257, dtype=np.uint64)
            places = (_hash(distinct[own][None, :], tries[:, None]) % np.uint64(n)).astype(np.int64)
            ordered = np.sort(places, axis=1)
            good = free[places].all(1) & (ordered[:, 1:] != ordered[:, :-1]).all(1)
            if good.any():
                break
            seed += 256
        hit = int(np.argmax(good))
        seeds[int(group[own[0]])] = seed + 1 + hit
        free[places[hit]] = False
        slots["fingerprint"][places[hit]] = _hash(distinct[own], 2**32).astype(np.uint32)
        slots["document"][places[hit]] = documents[own]
    return seeds, slots


def find_documents(keys: np.ndarray, seeds: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The number of each key's first document in the shard, or -1 for foreign keys."""
    if not len(slots):
        return np.full(len(keys), -1)
    seed = seeds[(_hash(keys, 0) % np.uint64(len(seeds))).astype(np.int64)]
    slot = slots[(_hash(keys, seed) % np.uint64(len(slots))).astype(np.int64)]
    return np.where(slot["fingerprint"] == _hash(keys, 2**32).astype(np.uint32), slot["document"].astype(np.int64), -1)


def _packer(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = WordEncoder(path, True), TaskContext.get().partitionId(), 0
        end = np.array([END], dtype="<u4").tobytes()
        keys: list[int] = []
        bodies: list[bytes] = []
        size = 0
        ahead: deque[int] = deque()  # keys of texts that are read but not yet encoded

        def texts() -> Iterator[str | None]:
            for batch in batches:
                for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ahead.append(key)
                    yield text.as_py()

        def shard() -> pa.RecordBatch:
            own = np.array(keys, dtype="<i8")
            starts = np.cumsum([0, *[len(b) // 4 for b in bodies]]).astype("<u8")
            seeds, slots = build_index(own)
            row = {"part": part, "number": number, "first_key": keys[0], "last_key": keys[-1], "n_ids": int(starts[-1]),
                   "seeds": seeds.tobytes(), "slots": slots.tobytes(), "keys": own.tobytes(), "starts": starts.tobytes(), "ids": b"".join(bodies)}
            kinds = [pa.int32()] * 2 + [pa.int64()] * 3 + [pa.binary()] * 5
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], names=list(row))

        for body in encoder.encode(texts(), TOGETHER):
            bodies.append(body + end)
            keys.append(ahead.popleft())
            size += len(bodies[-1])
            if size >= SHARD_BYTES:
                yield shard()
                keys, bodies, size, number = [], [], 0, number + 1
        if keys:
            yield shard()
    return pack


def write_tokens(docs: DataFrame, tokenizer: str, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Encode ``text`` and write the shards to a new folder.

    For tokenizers whose tokens hold the blank before a word. Each text is shuffled once, to its place.
    Documents with one key may fill several tasks.
    """
    pairs = docs.select(known_id(key).alias("key"), F.col(text).alias("text"))
    order = ["key", F.xxhash64("text")]
    ordered = pairs.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(_packer(tokenizer), SHARD).write.parquet(path)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray, np.ndarray, memoryview]]:
    """Numbers of each shard, then its keys, starts, seeds, slots and raw ids, none of them copied."""
    for batch in batches:
        for i in range(len(batch)):
            keys, starts, seeds, slots, ids = [batch.column(c)[i].as_buffer() for c in ("keys", "starts", "seeds", "slots", "ids")]
            place = {c: batch.column(c)[i].as_py() for c in ("part", "number")}
            yield (place, np.frombuffer(keys, "<i8"), np.frombuffer(starts, "<u8").astype(np.int64),
                   np.frombuffer(seeds, "<u4"), np.frombuffer(slots, _SLOT), memoryview(ids))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for place, keys, starts, seeds, slots, ids in _shards(batches):
        number = find_documents(keys, seeds, slots) + np.arange(len(keys)) - np.searchsorted(keys, keys)  # the nth of equal keys
        begin, end = starts[number], starts[number + 1]
        sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(begin.tolist(), end.tolist())]
        yield pa.RecordBatch.from_arrays(
            [*[pa.array(np.full(len(keys), v, dtype=np.int32)) for v in place.values()],
             pa.array(keys), pa.array(begin), pa.array(end - begin), pa.array(sums, pa.int64())],
            names=[*place, "key", "inside", "n_tokens", "ids_crc32"])


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """Look up every document by its key: ``key``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    Ids are summed up where they are read; only a short row for each document is joined.
    """
    shards = spark.read.schema(SHARD).parquet(path)
    earlier = lambda window: F.coalesce(F.sum("n_ids").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select(
        "part", earlier(Window.orderBy("part")).alias("before_part"))  # a row for each writing task
    starts = shards.select("part", "number", earlier(Window.partitionBy("part").orderBy("number")).alias("before")).join(parts, "part")
    found = shards.select("part", "number", "seeds", "slots", "keys", "starts", "ids").mapInArrow(
        _documents, "part int, number int, key long, inside long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["part", "number"]).select(
        "key", (F.col("before_part") + F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def fetch(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """The ids of some documents: ``key, ids``. Only shards whose range holds a key are read."""
    wanted = np.array(sorted(set(keys)), dtype=np.int64)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, own, starts, seeds, slots, raw in _shards(batches):
            first = find_documents(wanted, seeds, slots)
            for key, document in zip(wanted.tolist(), first.tolist()):
                while 0 <= document < len(own) and own[document] == key:
                    ids = np.frombuffer(raw, "<i4")[starts[document] : starts[document + 1]]
                    yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([ids], pa.list_(pa.int32()))], names=["key", "ids"])
                    document += 1

    inside = F.lit(False)
    for key in wanted.tolist():
        inside = inside | ((F.col("first_key") <= key) & (F.col("last_key") >= key))
    return spark.read.schema(SHARD).parquet(path).where(inside).mapInArrow(find, "key long, ids array<int>")


def document_token_files(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of all documents, then find each document in them."""
    small_batches(spark)
    path = new_work_dir(spark, "token-files") + "/shards"
    write_tokens(spark.read.parquet(f"{base_dir}/documents.parquet"), tokenizer or tokenizer_file("byte_bpe_50k.json"), path)
    return read_summary(spark, path).select(plain_id("key").alias("doc_id"), "start", "n_tokens", "ids_crc32")
