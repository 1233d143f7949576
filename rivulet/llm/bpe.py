"""Byte-pair encoding of whole texts, and decoding.

Words repeat, so a task encodes each distinct word once and puts texts together from the
results. That is exact because the tokenizers served here never merge across a blank.

Text without blanks is encoded as a tree: halves are encoded in parallel, and around each join
a growing window is encoded again until it agrees with both sides. In byte-pair encoding a
sequence of tokens is right if all neighbours are, so agreement on a few tokens settles the join.

A null text counts as empty and has no tokens.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rivulet.llm.columns import free_name, small_batches

#: Characters of unbroken text that are encoded at once.
PIECE = 4096
#: Words longer than this are not remembered. When so many words are, those of the time before are forgotten.
LONG_WORD, MOST_WORDS = 64, 150_000
#: Tokens in a row that must agree at a join.
AGREE = 3
#: Latin letters, perhaps behind one blank, and the marks after them, which every tokenizer served here encodes apart.
#: The same may follow on a new line. No apostrophes, which can begin a unit with letters, and no dotted capital I, whose
#: lower case ends in a mark.
_LETTERS, _MARKS = "[A-Za-zÀ-ÖØ-öø-įı-ɏ]+", r"[!-&(-/:-@\[-`{-~]*"
_LATIN = re.compile(f"( ?{_LETTERS})({_MARKS})(?:(\n)({_LETTERS})({_MARKS}))?").fullmatch
#: Parts words where they are cut. No UTF-8 text has this byte.
_CUT = b"\xff"

Token = tuple[int, int, int]  # id, first and last character


def _tokens(encoding, at: int) -> list[Token]:
    return [(i, a + at, b + at) for i, (a, b) in zip(encoding.ids, encoding.offsets)]


def _agreement(old: list[Token], new: list[Token], middle: float) -> tuple[int, int] | None:
    """Ends of equal runs of ``AGREE`` tokens, as near to ``middle`` as there are."""
    place = {t: i for i, t in enumerate(old)}
    ends = [(abs(new[j][1] - middle), place[new[j]], j) for j in range(AGREE - 1, len(new)) if new[j] in place
            and old[max(0, place[new[j]] - AGREE + 1) : place[new[j]] + 1] == new[j - AGREE + 1 : j + 1]]
    return min(ends)[1:] if ends else None


def _join(tokenizer: Tokenizer, text: str, left: list[Token], right: list[Token], start: int, cut: int, end: int) -> list[Token]:
    size = 64
    while True:
        a, b = max(start, cut - size), min(end, cut + size)
        window = _tokens(tokenizer.encode(text[a:b], add_special_tokens=False), a)
        before = (-1, -1) if a == start else _agreement([t for t in left if t[1] >= a], window, (a + cut) / 2)
        after = (0, len(window) - 1) if b == end else _agreement([t for t in right if t[2] <= b], window, (b + cut) / 2)
        if before and after and before[1] <= after[1]:
            skip = sum(t[1] < a for t in left)
            kept = left[: skip + before[0] + 1] if a > start else []
            return kept + window[before[1] + 1 : after[1] + 1] + (right[after[0] + 1 :] if b < end else [])
        size *= 2


def encode_unbroken(tokenizer: Tokenizer, text: str, piece: int = PIECE) -> list[int]:
    """The ids of a text of any length, exactly as the tokenizer gives them for the whole text."""
    if len(text) <= piece:
        return tokenizer.encode(text, add_special_tokens=False).ids
    cuts = [*range(0, len(text), piece), len(text)]
    encoded = tokenizer.encode_batch([text[a:b] for a, b in zip(cuts, cuts[1:])], add_special_tokens=False)
    parts = [(a, b, _tokens(e, a)) for a, b, e in zip(cuts, cuts[1:], encoded)]
    while len(parts) > 1:
        pairs = [(x[0], y[1], _join(tokenizer, text, x[2], y[2], x[0], y[0], y[1])) for x, y in zip(parts[::2], parts[1::2])]
        parts = pairs + parts[2 * len(pairs) :]
    return [t[0] for t in parts[0][2]]


def _byte_letters() -> np.ndarray:
    """How byte-level vocabularies spell bytes: printable ones as themselves, the others as letters from U+0100 on.

    The line feed is left as it is, as it parts words here.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    letters = np.arange(0x100, dtype="<u2")
    others = [b for b in range(0x100) if b not in printable]
    letters[others] = 0x100 + np.arange(len(others))
    letters[0x0A] = 0x0A
    return letters


@lru_cache(maxsize=1)
def _load(path: str) -> Tokenizer:
    """A tokenizer for all tasks of this process: reading the file takes time, and far more memory than what it yields."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core, and each thread keeps memory of its own
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordEncoder:
    """Encodes texts from remembered words, as little-endian 32-bit ids.

    ``keeps_blanks`` tells a tokenizer whose tokens hold the blank before a word from one that drops
    blanks and case. Words are remembered as long as the encoder lives, so give each task its own.
    """

    def __init__(self, path: str, keeps_blanks: bool):
        self.tokenizer = _load(path)
        self.model, self.spelling = self.tokenizer.model, _byte_letters()
        self.keeps_blanks = keeps_blanks
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def split(self, texts: pa.Array) -> pa.Array:
        """Cut texts into words that can be encoded on their own."""
        texts = texts.cast(pa.large_binary())
        if not self.keeps_blanks:
            return pc.split_pattern(pc.replace_substring(texts, b"\n", b" "), b" ")
        # a run of blanks gives its last one to the next word, so texts with one can't be cut here
        cut = pc.replace_substring(texts, b" ", _CUT + b" ")
        return pc.split_pattern(pc.if_else(pc.match_substring(texts, b"  "), texts, cut), _CUT)

    def learn(self, words: set[str]) -> None:
        """Make sure that all these words can be looked up, but for long ones."""
        known, older = self.words, self.older
        if len(known) > MOST_WORDS:
            self.older = older = known
            self.words = known = {}
        marked: list[tuple[str, tuple[str, ...]]] = []
        latin: set[str] = set()
        other: set[str] = set()
        for word in words.difference(known):
            if word in older:
                known[word] = older[word]
            elif len(word) <= LONG_WORD:
                if word.isascii() and word.removeprefix(" ").isalpha():
                    latin.add(word)
                elif found := _LATIN(word):
                    letters, marks, line, more, last = parts = found.groups("")
                    latin.add(letters)
                    if marks or line:
                        marked.append((word, parts))
                        latin.update([more] if more else [])
                        other.update((marks, line, last))
                else:
                    other.add(word)
        self._learn_latin(list(latin.difference(known)))
        whole = list(other.difference(known))
        for i in range(0, len(whole), 5000):  # the library's results take far more memory than the ids
            part = whole[i : i + 5000]
            encoded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            known.update(zip(part, [array("i", e.ids).tobytes() for e in encoded]))
        known[""] = b""
        known.update([(word, b"".join([known[part] for part in parts])) for word, parts in marked])

    def _learn_latin(self, words: list[str]) -> None:
        """Latin letters make one unit of the tokenizer, so its model takes them as they are, which is faster."""
        text = "\n".join(words)
        plain = np.frombuffer((text if self.keeps_blanks else text.lower()).encode(), dtype=np.uint8)
        spelled = self.spelling[plain].tobytes().decode("utf-16-le")
        tokenize = self.model.tokenize
        self.words.update(zip(words, [array("i", [t.id for t in tokenize(w)]).tobytes() for w in spelled.split("\n")]))

    def get(self, word: str) -> bytes:
        known = self.words.get(word)
        return known if known is not None else array("i", encode_unbroken(self.tokenizer, word)).tobytes()

    def encode(self, texts: Iterable[str | None], most_words: int = 40_000) -> Iterator[bytes]:
        """The ids of each text."""
        held: list[str] = []
        size = 0

        def flush() -> Iterator[bytes]:
            words = self.split(pa.array(held, pa.large_string()))
            found = words.flatten().dictionary_encode()
            distinct = found.dictionary.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
            self.learn(set(distinct))
            ids = pa.array(map(self.get, distinct), pa.large_binary()).take(found.indices)
            _, ends, body = ids.buffers()
            bounds = np.frombuffer(ends, dtype=np.int64)[words.offsets.to_numpy()].tolist()
            for a, b in zip(bounds, bounds[1:]):
                yield body[a:b].to_pybytes() if b > a else b""

        for text in texts:
            held.append(text or "")
            size += 1 + held[-1].count(" ")
            if size > most_words:
                yield from flush()
                held, size = [], 0
        if held:
            yield from flush()


def tokenizer_file(name: str) -> str:
    """A vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def add_tokens(docs: DataFrame, path: str, ids: str, text: str = "text") -> DataFrame:
    """Replace ``text`` by the array column ``ids`` of its token ids.

    For tokenizers that drop blanks. The file must be there on every worker.
    """
    kept = [c for c in docs.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(path, False)
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.slice(at, 500)
                lists = [np.frombuffer(body, dtype="<i4") for body in encoder.encode(t.as_py() for t in some.column(text))]
                column = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *map(len, lists)]), pa.int32()),
                    pa.array(np.concatenate([np.zeros(0, dtype="<i4"), *lists]), pa.int32()))
                yield pa.RecordBatch.from_arrays([*[some.column(c) for c in kept], column], names=[*kept, ids])

    schema = docs.select(*[F.col(f"`{c}`") for c in kept], F.array().cast("array<int>").alias(ids)).schema
    return docs.mapInArrow(run, schema)


def round_trip(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode: ``key``, ``ids`` as text with one blank between them, and the ``decoded`` text.

    For tokenizers that drop blanks and have no decoder, which put a blank between decoded tokens.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(path, False)
        tokens = [encoder.tokenizer.id_to_token(i) for i in range(encoder.tokenizer.get_vocab_size())]
        numbers = [str(i) for i in range(len(tokens))]
        for batch in batches:
            keys, at = batch.column(0), 0
            ids: list[str] = []
            decoded: list[str] = []
            size = 0

            def pack() -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays([keys.slice(at, len(ids)), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                                                  names=[key, "ids", "decoded"])

            for body in encoder.encode(t.as_py() for t in batch.column(1)):
                own = np.frombuffer(body, dtype="<i4").tolist()
                ids.append(" ".join(map(numbers.__getitem__, own)))
                decoded.append(" ".join(map(tokens.__getitem__, own)))
                size += len(ids[-1])
                if size > 16 << 20:
                    yield pack()
                    at += len(ids)
                    ids, decoded, size = [], [], 0
            yield pack()

    texts = docs.select(F.col(key), F.col(text))
    return texts.mapInArrow(run, texts.select(key, F.lit("").alias("ids"), F.lit("").alias("decoded")).schema)


def document_tokens(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Number and digest of each document's token ids, and a digest of the text decoded from them."""
    small_batches(spark)
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    done = round_trip(docs, path or tokenizer_file("word_bpe_49k.json"))
    blanks = F.length("ids") - F.length(F.translate("ids", " ", ""))
    return done.select(
        "doc_id", F.when(F.col("ids") == "", 0).otherwise(blanks + 1).cast("long").alias("n_tokens"),
        F.sha2(F.col("ids").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
