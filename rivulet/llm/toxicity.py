"""Toxicity of texts by a subsequence string kernel.

Two words are alike if they share subsequences of three characters. Each counts less the more
characters lie between its own, so ``i.d.i.o.t`` and ``idioot`` stay near ``idiot``. A support vector
machine works on the kernel values between a word and a few landmark words (Nystroem's method).

Only texts are labelled. One insult makes a text toxic, so most words of toxic texts are harmless.
Training first finds the words that explain why texts are toxic; the machine then parts these from
all other words. A text scores by its most toxic word, and is read whole. Null,
empty and wordless texts score as one with no toxic word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DECAY = 0.6
SPAN = 6  # characters that a subsequence may stretch over
HASH_BITS = 18
LONGEST = 24  # longer words are read in pieces that overlap by half
RUNS = range(4, 9)  # lengths of the parts by which guilty words are found
SLOT_BITS = 24
PURE = 0.95  # toxic texts among those with a telling word or part
#: Words that scoring remembers, and words of texts that it scores together. Both bound the memory of a task.
MOST_KNOWN, MOST_HELD = 100_000, 40_000
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_SPELLED = re.compile(r"(?<!\S)(?:\S ){3,}\S(?!\S)")
_STEPS = [(a, b) for b in range(2, SPAN) for a in range(1, b)]


def words_of(text: str | None) -> set[str]:
    """The distinct words in lower case, with words that are spelled out (``l i k e  t h i s``) put together."""
    lower = (text or "").lower()
    return set(lower.split()) | {m.replace(" ", "") for m in _SPELLED.findall(lower)}


def _pieces(word: str) -> list[str]:
    word = word.strip(MARKS)
    if len(word) <= LONGEST:
        return [word] if word else []
    return [word[i : i + LONGEST] for i in range(0, len(word) - LONGEST // 2, LONGEST // 2)]


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed subsequences and their weights, for words of one length.

    Weights are scaled to a unit vector for each word, as if its subsequences were distinct.
    """
    framed = "".join(f"\x02{w}\x03" for w in words)
    chars = np.frombuffer(framed.encode("utf-32-le", "surrogatepass"), dtype="<u4").reshape(len(words), -1).astype(np.uint64)
    n, hashes, weights = chars.shape[1], [], []
    for a, b in _STEPS:
        if n > b:
            h = ((chars[:, : n - b] * np.uint64(0x9E3779B97F4A7C15) + chars[:, a : n - b + a]) * np.uint64(0xBF58476D1CE4E5B9)
                 + chars[:, b:]) * np.uint64(0x94D049BB133111EB)
            hashes.append((h >> np.uint64(64 - HASH_BITS)).astype(np.int64))
            weights.append(np.full(n - b, DECAY ** (b - 2)))
    weight = np.concatenate(weights)
    return np.concatenate(hashes, axis=1), weight / np.linalg.norm(weight)


def kernel_sums(words: list[str], table: np.ndarray) -> np.ndarray:
    """For each word, the weighted sum of its subsequences' rows in ``table``."""
    out = np.zeros((len(words), *table.shape[1:]))
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        for at in np.array_split(own := np.flatnonzero(lengths == length), 1 + len(own) // 2000):
            hashes, weight = subsequences([words[i] for i in at])
            out[at] = np.tensordot(table[hashes], weight, axes=([1], [0])) if table.ndim == 1 else np.einsum("nfm,f->nm", table[hashes], weight)
    return out


@dataclass
class ToxicityModel:
    table: np.ndarray  # what each subsequence adds to a word's margin
    bias: float
    slope: float  # turn the margin of a text's worst word into a probability
    offset: float

    def margins(self, words: list[str]) -> np.ndarray:
        return kernel_sums(words, self.table) + self.bias


def _train_machine(words: list[str], toxic: np.ndarray, landmarks: list[str], penalty: float = 1e-5) -> ToxicityModel:
    """A squared-hinge support vector machine in the space that the landmarks span."""
    bits = np.zeros((1 << HASH_BITS, 1))
    features = [subsequences([w]) for w in landmarks]
    used = np.unique(np.concatenate([h.ravel() for h, _ in features]))
    dense = np.zeros((len(used) + 1, len(landmarks)))
    for m, (h, weight) in enumerate(features):
        np.add.at(dense[:, m], np.searchsorted(used, h.ravel()), weight)
    place = np.full(1 << HASH_BITS, len(used))
    place[used] = np.arange(len(used))

    def kernel(some: list[str]) -> np.ndarray:
        out = np.zeros((len(some), len(landmarks)))
        lengths = np.array([len(w) for w in some])
        for length in np.unique(lengths):
            for at in np.array_split(own := np.flatnonzero(lengths == length), 1 + len(own) // 200):
                hashes, weight = subsequences([some[i] for i in at])
                out[at] = np.einsum("nfm,f->nm", dense[place[hashes]], weight)
        return out

    values, vectors = np.linalg.eigh(kernel(landmarks))
    good = values > 1e-8 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    x = np.column_stack([kernel(words) @ root, np.ones(len(words))])
    y, w = np.where(toxic, 1.0, -1.0), np.zeros(x.shape[1])
    cost = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
    ridge = penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-9
    for _ in range(30):
        inside = y * (x @ w) < 1
        own = x[inside] * cost[inside, None]
        new = np.linalg.solve(own.T @ x[inside] + ridge, own.T @ y[inside])
        if np.allclose(new, w, atol=1e-7):
            break
        w = new
    table = bits[:, 0]
    table[used] = dense[:-1] @ (root @ w[:-1])
    return ToxicityModel(table, float(w[-1]), 1.0, 0.0)


def _runs(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length in ``RUNS``, the runs of characters within framed words: the place of the run's word and its hash."""
    framed = [f"\x02{w}\x03" for w in words]
    chars = np.frombuffer("".join(framed).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    word, h = np.repeat(np.arange(len(framed)), [len(w) for w in framed]), chars
    for n in range(2, min(RUNS[-1], len(chars)) + 1):
        h = (h[:-1] ^ (h[:-1] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + chars[n - 1 :]
        if n in RUNS:
            inside = word[: len(h)] == word[n - 1 :]
            yield word[: len(h)][inside], (h[inside] * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _evidence(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """How much likelier counts of texts are if toxic ones have a share of their own, in logarithms; 0 if it is under ``PURE``."""
    own = toxic / np.maximum(1, toxic + clean)
    gain = toxic * np.log(np.maximum(own, share) / share) + clean * np.log(np.maximum(1 - own, 1e-9) / (1 - share))
    return np.where(own >= PURE, gain, 0.0)


def find_guilty(bags: list[list[str]], marks: np.ndarray) -> set[str]:
    """Words that are found in toxic texts much more often than in clean ones, or have a part that is.

    Parts are runs of 4 to 8 characters, with the word's ends as characters. They are counted in words
    that aren't guilty as a whole, so that ``ousting`` does not answer for ``disgusting``. A few clean
    texts may have guilty words too. Of toxic texts that share most of the words no
    clean text has, only the first counts.
    """
    clean = {w for bag, toxic in zip(bags, marks) if not toxic for w in bag}
    seen: set[str] = set()
    counted = []
    for bag, toxic in zip(bags, marks):
        own = [w for w in bag if w not in clean] if toxic else []
        if len(own) < 10 or 2 * sum(w in seen for w in own) <= len(own):  # a few words in common can be insults
            counted.append((bag, int(toxic)))
        seen.update(own)
    n_toxic = sum(toxic for _, toxic in counted)
    share = n_toxic / len(counted)

    whole = (Counter(), Counter())
    for bag, toxic in counted:
        whole[toxic].update(bag)
    words = list(whole[1])
    of_words = _evidence(np.array([whole[1][w] for w in words]), np.array([whole[0][w] for w in words]), share)
    least = min(np.log(30 * max(1, n_toxic)), of_words.max(initial=0.0))
    if least <= 0:
        return set()
    guilty = {w for w, gain in zip(words, of_words) if gain >= least}

    slots = np.zeros((2, 1 << SLOT_BITS), dtype=np.int32)
    for bag, toxic in counted:
        for _, h in _runs([w for w in bag if w not in guilty]):
            slots[toxic, h] += 1
    used = np.flatnonzero(slots[1])
    telling = np.zeros(1 << SLOT_BITS, dtype=bool)
    telling[used[_evidence(slots[1, used].astype(float), slots[0, used].astype(float), share) >= least]] = True
    others = [w for w in words if whole[1][w] > whole[0][w]]
    for at in range(0, len(others), 10_000):
        some = others[at : at + 10_000]
        for word, h in _runs(some):
            guilty.update(some[i] for i in np.unique(word[telling[h]]))
    return guilty


def fit(texts: Iterable[str | None], labels: Iterable[int], landmarks: int = 300, rounds: int = 3, seed: int = 7) -> ToxicityModel:
    """Fit on labelled texts. With one class only, every text scores 0.0 or 1.0, whichever it is."""
    bags = [sorted({p for w in words_of(t) for p in _pieces(w)}) for t in texts]
    marks = np.array(list(labels), dtype=bool)
    if marks.all() or not marks.any():
        return ToxicityModel(np.zeros(1 << HASH_BITS), 0.0, 0.0, 40.0 if len(marks) and marks.all() else -40.0)
    suspects = Counter(w for bag, toxic in zip(bags, marks) if toxic for w in bag)
    found = find_guilty(bags, marks) or set(suspects)
    guilty = Counter({w: n for w, n in suspects.items() if w in found})
    harmless = sorted({w for bag in bags for w in bag} - found)

    order = np.random.default_rng(seed).permutation(len(harmless))
    positives = [w for w, _ in guilty.most_common(4000)]
    negatives = [harmless[i] for i in order[:6000]]
    for _ in range(rounds):
        some = positives[:: max(1, 2 * len(positives) // landmarks)] + negatives[-landmarks // 2 :]
        some = list(dict.fromkeys(positives[: landmarks // 4] + some))
        model = _train_machine(positives + negatives, np.arange(len(positives) + len(negatives)) < len(positives), some)
        margins = model.margins(harmless)
        negatives = list(dict.fromkeys(negatives + [harmless[i] for i in np.argsort(-margins)[:2000]]))
    known = dict(zip(harmless, model.margins(harmless).tolist())) | dict(zip(guilty, model.margins(list(guilty)).tolist()))
    top = np.array([max((known[w] for w in bag), default=-2.0) for bag in bags])
    a, b = 4.0, 0.0  # a logistic curve through the margins of the texts
    for _ in range(500):
        p = 1 / (1 + np.exp(-np.clip(a * top + b, -40, 40)))
        a, b = float(np.clip(a - np.mean((p - marks) * top), 1, 12)), b - float(np.mean(p - marks))
    model.slope, model.offset = a, b
    return model


def train(docs: DataFrame, labels: DataFrame, most: int = 3000, longest: int = 20000) -> ToxicityModel:
    """Fit on at most ``most`` texts of each label, of at most ``longest`` characters.

    ``labels`` has ``doc_id`` and ``toxic``. Texts are taken in the order of a hash of ``doc_id``.
    Where documents share an id, the first of their texts in string order is taken.
    """
    order = [F.xxhash64("doc_id"), "doc_id"]
    marked = labels.select("doc_id", "toxic").dropna().distinct()
    short = docs.where(F.length("text") <= longest).select("doc_id").join(marked, "doc_id", "leftsemi").distinct()
    known = marked.join(short, "doc_id")
    some = known.where("toxic = 1").orderBy(*order).limit(most).unionByName(known.where("toxic = 0").orderBy(*order).limit(most))
    texts = docs.select("doc_id", "text").where(F.length("text") <= longest)
    chosen = texts.join(F.broadcast(some), "doc_id")  # at most twice ``most`` ids
    rows = chosen.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).orderBy("doc_id", "text").toPandas()
    return fit(rows["text"].tolist(), rows["toxic"].tolist())


def score_texts(model: ToxicityModel):
    """A column function that gives a text's probability of being toxic."""
    held = (model.table.astype(np.float32), model.bias, model.slope, model.offset)

    @F.pandas_udf(T.DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own, known = ToxicityModel(*held), {}
        for texts in batches:
            top = np.full(len(texts), -2.0)
            held_words: list[tuple[int, set[str]]] = []
            size = 0

            def flush() -> None:
                if len(known) > MOST_KNOWN:
                    known.clear()
                new = [w for w in set().union(*[words for _, words in held_words]) if w not in known]
                pieces = [(w, p) for w in new for p in _pieces(w)]
                known.update(dict.fromkeys(new, -2.0))
                for (w, _), m in zip(pieces, own.margins([p for _, p in pieces]).tolist() if pieces else []):
                    if m > known[w]:
                        known[w] = m
                for i, words in held_words:
                    top[i] = max(map(known.__getitem__, words), default=-2.0)

            for i, text in enumerate(texts):
                held_words.append((i, words_of(text)))
                size += len(held_words[-1][1])
                if size > MOST_HELD:
                    flush()
                    held_words, size = [], 0
            flush()
            yield pd.Series(1 / (1 + np.exp(-np.clip(own.slope * top + own.offset, -40, 40))))
    return score


def held_out() -> F.Column:
    """Documents whose labels are never read for training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, base_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score all documents."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), score_texts(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
