"""An exact join of texts whose sets of word shingles have a Jaccard similarity of at least 85 percent.

One minus the similarity is a distance that obeys the triangle inequality, so sets can be joined by
pivots. Most texts have nothing in common and lie at distance 1 from each other, where no pivot text
parts them. The first pivots are therefore single shingles. A set is equally near to all shingles it
holds and lies on the border of all their regions; it is replicated to as many of them, the rarest
first, as two linked sets need to meet in one. Crowded regions are joined again and again by pivot
texts: every set is measured against the pivot with which it shares most regions, sets linked to a
pivot are in one class and need no further test with each other, and the rest goes on with new pivots.
Sets that still share a region but no class after a few rounds are compared pair by pair, where the bound on the similarity that
follows from the sets' sizes and the shingle's place allows a link.

Rarity comes from a table of fixed size that counts all shingles. It decides only how fast the join is.
Shingles and sets are known by 64-bit hashes.

A text of fewer words than a shingle has one shingle, its whole word sequence. Null, empty and blank
texts have none and are linked with nothing. A null ``doc_id`` counts as the smallest id. Repeated rows
are in one class, as equal texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.columns import known_id, plain_id
from rivulet.llm.components import components
from rivulet.llm.words import split_texts, windows
from rivulet.session import checkpoint_root, new_work_dir

SHINGLE = 4
PERCENT = 85
CELL_BITS = 18  # of the table that counts shingles
CROWD = 16  # more sets in a region are first joined by pivots
ROUNDS = 3
BUCKETS = 128  # of a sketch
#: Rows of one or two longs that are broadcast; more are joined by a shuffle.
MOST_SENT = 2_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, _, words in split_texts(texts):
        words.data = _LOWER[words.data]
        hashes = words.hashes()
        runs = windows(hashes, SHINGLE)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            yield np.unique(runs[a : b - SHINGLE + 1]) if b - a >= SHINGLE else windows(hashes[a:b], b - a) if b > a else runs[:0]


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def count_shingles(docs: DataFrame, text: str) -> np.ndarray:
    """How many texts hold a shingle of each cell."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, dtype=np.int64)
        for batch in batches:
            for hashes in shingle_sets(batch.column(0)):
                np.add.at(total, _cells(hashes), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["cell", "n"])

    counts = docs.select(text).mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(1 << CELL_BITS, dtype=np.int64)
    table[counts["cell"].to_numpy()] = counts["n"].to_numpy()
    return table


def _prefixer(counts: np.ndarray):
    """Of each text: the size, hash and sketch of its set, and the regions that it joins, the rarest shingles first.

    A sketch counts the shingles in each of 128 buckets. Two sketches differ by no more than their sets do.
    """
    ranks = np.unique(counts, return_inverse=True)[1].astype(np.int32)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, keys, sketches = [], [], [], [np.zeros(0, np.int64)]
            for hashes in shingle_sets(batch.column(2)):
                n = len(hashes)
                sizes.append(n)
                nodes.append(np.uint64(xxhash.xxh64_intdigest(hashes.tobytes())).astype(np.int64) if n else None)
                order = np.argsort(ranks[_cells(hashes)], kind="stable")[: n - -(-PERCENT * n // 100) + 1 if n else 0]
                keys.append(hashes[order].view(np.int64))
                sketches.append(np.bincount((hashes & np.uint64(BUCKETS - 1)).astype(np.int64), minlength=BUCKETS))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, keys)]), pa.int32()), pa.array(np.concatenate(keys or [np.zeros(0, np.int64)])))
            counts = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * BUCKETS, pa.int32()), pa.array(np.concatenate(sketches).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), lists, counts],
                                             names=["id", "text_hash", "n", "node", "keys", "sketch"])
    return prefixes


def _to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.view(np.int64) for s in shingle_sets(batch.column(1))]
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, sets)]), pa.int32()), pa.array(np.concatenate(sets or [np.zeros(0, np.int64)])))
        yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["node", "hashes"])


def _may_link(a: str, b: str) -> Column:
    """The best similarity of two sets (``n`` hashes, of which ``at`` come before the first they share) is high enough."""
    rest = [F.col(f"{x}.n") - F.col(f"{x}.at") for x in (a, b)]
    return 100 * F.least(*rest) >= PERCENT * (F.col(f"{a}.at") + F.col(f"{b}.at") + F.greatest(*rest))


def _sent(small: DataFrame) -> DataFrame:
    """Broadcast a table of a few longs if it is small enough."""
    return F.broadcast(small) if small.count() <= MOST_SENT else small


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of sets that are similar enough, by their whole sets. Only these sets are moved."""
    first = sets.select(F.col("node").alias("a"), F.col("hashes").alias("x")).join(_sent(pairs), "a")
    second = sets.select(F.col("node").alias("b"), F.col("hashes").alias("y")).join(_sent(pairs.select("b").distinct()), "b", "leftsemi")
    common = F.size(F.array_intersect("x", "y"))
    return first.join(second, "b").where(100 * common >= PERCENT * (F.size("x") + F.size("y") - common)).select("a", "b")


def _near_sketches(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose sketches are as near as those of similar enough sets."""
    first = sketches.select(F.col("node").alias("a"), F.col("n").alias("of_a"), F.col("sketch").alias("x")).join(_sent(pairs), "a")
    both = first.join(sketches.select(F.col("node").alias("b"), F.col("n").alias("of_b"), F.col("sketch").alias("y")), "b")
    apart = F.aggregate(F.zip_with("x", "y", lambda x, y: F.abs(x - y)), F.lit(0), lambda total, x: total + x)
    return both.where((100 + PERCENT) * apart <= (100 - PERCENT) * (F.col("of_a") + F.col("of_b"))).select("a", "b")


def _labelled(members: DataFrame, classes: DataFrame, node: str = "node", label: str = "label") -> DataFrame:
    """Add ``label``, the class of each set as far as it has one."""
    known = classes.select(F.col("node").alias(node), F.col("component").alias(label))
    return members.join(known, node, "left").withColumn(label, F.coalesce(label, node))


def _no_pairs(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "a long, b long")


def _read_sets(docs: DataFrame, text: str, key: str, nodes: DataFrame, wanted: DataFrame) -> DataFrame:
    """The whole sets ``node, hashes`` of the ``wanted`` nodes, each from one of the texts that have it."""
    firsts = nodes.join(wanted.distinct(), "node", "leftsemi").select("node", "first.id", "first.text_hash").checkpoint()
    texts = docs.select(known_id(key).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    path = new_work_dir(docs.sparkSession, "jaccard") + "/sets"
    texts.join(_sent(firsts), ["id", "text_hash"]).select("node", "text").mapInArrow(_to_sets, "node long, hashes array<long>") \
        .dropDuplicates(["node"]).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def link_sets(docs: DataFrame, prefixes: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Links ``a, b`` that put all sets into their classes. ``prefixes`` has a row for each text."""
    spark = docs.sparkSession
    nodes = prefixes.where("n > 0").groupBy("node").agg(
        F.first("n").alias("n"), F.first("keys").alias("keys"), F.first("sketch").alias("sketch"), F.min(F.struct("id", "text_hash")).alias("first"))
    rows = nodes.select("node", "n", F.posexplode("keys").alias("at", "key"))
    entry = F.struct("node", "n", "at")
    regions = rows.groupBy("key").agg(F.count("*").alias("members"), F.min(entry).alias("x"), F.max(entry).alias("y")).where(
        "members > 1").checkpoint()
    couples = regions.where((F.col("members") == 2) & _may_link("x", "y")).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    shared = rows.join(_sent(regions.where("members > 2").select("key", "members")), "key").checkpoint()
    crowds = shared.where(F.col("members") > CROWD)

    links, open_ = _no_pairs(spark), crowds.select("key", "node", "n", "at")
    classes, sets = components(links), _read_sets(docs, text, key, nodes, crowds.select("node"))
    for number in range(ROUNDS):
        if not open_.limit(1).count():
            break
        labelled = _labelled(open_, classes)
        pivots = labelled.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("most"), F.min_by(
            F.struct("node", "label", "n", "at"), F.xxhash64("node", F.lit(number))).alias("pivot")).where("least < most")
        both = labelled.join(pivots.select("key", "pivot"), "key").checkpoint()
        open_ = both.select("key", "node", "n", "at")
        votes = both.alias("x").where(F.col("label") != F.col("pivot.label")).where(_may_link("x", "pivot")).groupBy(
            "node", F.col("pivot.node").alias("pivot")).count()
        home = votes.groupBy("node").agg(F.max_by("pivot", F.struct("count", "pivot")).alias("b")).select(F.col("node").alias("a"), "b")
        links = links.unionByName(_linked(home.checkpoint(), sets)).checkpoint()
        classes = components(links)

    rest = _labelled(shared, classes)
    met = rest.alias("x").join(rest.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.node") < F.col("y.node")) & (
        F.col("x.label") != F.col("y.label")) & _may_link("x", "y")).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    couples = _labelled(_labelled(couples, classes, "a", "of_a"), classes, "b", "of_b").where("of_a <> of_b").select("a", "b")
    near = _near_sketches(couples.unionByName(met).distinct().checkpoint(), nodes).checkpoint()
    return links.unionByName(_linked(near, _read_sets(docs, text, key, nodes, near.select(F.explode(F.array("a", "b")).alias("node")))))


def similar_texts(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """A row for each document: ``id``, the size ``n`` of its set and ``component``, the smallest id that links reach."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    path = new_work_dir(spark, "jaccard") + "/prefixes"
    docs.select(known_id(key).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text)).mapInArrow(
        _prefixer(count_shingles(docs, text)), "id long, text_hash long, n long, node long, keys array<long>, sketch array<int>").write.parquet(path)
    prefixes = spark.read.parquet(path)
    groups = components(link_sets(docs, prefixes, text, key)).select("node", F.col("component").alias("group"))
    nodes = prefixes.where("n > 0").groupBy("node").agg(F.min("id").alias("least")).join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    classes = nodes.join(nodes.groupBy("group").agg(F.min("least").alias("component")), "group").select("node", "component")
    return prefixes.select("id", "n", "node").join(classes, "node", "left").select("id", "n", F.coalesce("component", "id").alias("component"))


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The number of shingles of every document and the smallest ``doc_id`` of its class."""
    found = similar_texts(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.select(plain_id("id").alias("doc_id"), F.col("n").alias("n_shingles"), plain_id("component").alias("component_id"))
