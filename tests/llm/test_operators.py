"""Each corpus job against a plain version of what it computes, on odd rows and on no rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rivulet.llm import (bpe, decontamination, language_id, quality_classifier, quality_rules, sharding, simhash,
                         substring_dedup, token_files, toxicity)
from tests.llm.conftest import QUOTE, odd_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
JOBS = [sharding.document_shards, decontamination.document_quotes, toxicity.document_toxicity,
        quality_classifier.document_quality, quality_rules.document_rules, bpe.document_tokens,
        simhash.document_groups, substring_dedup.document_repeats, token_files.document_token_files]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("job", JOBS)
def test_one_row_for_each_document(spark, corpus, empty_corpus, job):
    got = job(spark, corpus)
    assert Counter(r["doc_id"] for r in got.collect()) == Counter(i for i, _ in odd_rows())
    assert job(spark, empty_corpus).collect() == []


def test_shards_are_even_gapless_and_move_little(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "1 + id % 97 AS size").withColumn("s", sharding.slot_of("doc_id", n_slots=512))
    totals = sharding.slot_totals(docs, "s", "size")
    old = sharding.assign_slots(totals, 8).cache()
    loads = [r[0] for r in old.groupBy("shard").agg({"bytes": "sum"}).select("sum(bytes)").collect()]
    assert len(loads) == 8 and max(loads) - min(loads) < 0.01 * sum(loads)
    places = sharding.place_records(docs, old, "s", ["doc_id"]).select("shard", "position").collect()
    for shard in range(8):
        own = sorted(p.position for p in places if p.shard == shard)
        assert own == list(range(len(own)))
    new = {r.slot: r.shard for r in sharding.assign_slots(totals, 9, old).collect()}
    moved = sum(r.bytes for r in old.collect() if new[r.slot] != r.shard)
    assert moved < 1.5 * sum(loads) / 9


def test_rules_count_repeated_windows(spark, corpus):
    def plain(text):
        words = WORD.findall(text or "")
        seen = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        hit = {j for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        return len(words), sum(map(len, words)), len(hit)
    got = quality_rules.document_rules(spark, corpus).select("doc_id", "n_words", "word_chars", "n_repeat_words")
    assert rows(got) == sorted([(i, *plain(t)) for i, t in odd_rows()], key=str)


def test_ablation_counts_what_only_one_rule_rejects(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "failures long")
    got = {r.rule: (r.failed, r.only_by_it) for r in quality_rules.ablations(ledger, "base").collect()}
    assert got == {"few_words": (3, 2), "repeated_words": (1, 0)}


def test_quotes_and_short_items_are_found(spark, corpus):
    got = {r.doc_id: r for r in decontamination.document_quotes(spark, corpus).collect()}
    assert (got[7].n_hit, got[7].items_sha256, got[7].contaminated) == (len(QUOTE.split()), sha("1"), True)
    assert (got[8].n_hit, got[8].items_sha256) == (1, sha("2"))
    assert not got[1].contaminated and got[3].n_words == 0


def test_later_copies_lose_their_passages(spark, corpus):
    docs = [(-(2**63) if i is None else i, WORD.findall(t or "")) for i, t in odd_rows()]
    first: dict = {}
    for i, w in docs:
        for k in range(len(w) - 12):
            first[tuple(w[k : k + 13])] = min(i, first.get(tuple(w[k : k + 13]), i))
    want = []
    for (i, w), (key, _) in zip(docs, odd_rows()):
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        want.append((key, len(w), len(gone), sha(" ".join(x for j, x in enumerate(w) if j not in gone))))
    assert rows(substring_dedup.document_repeats(spark, corpus)) == sorted(want, key=str)


@pytest.mark.parametrize("paired", [64, 2])
def test_fingerprints_link_at_two_bits(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED", paired)
    draw = np.random.default_rng(3)
    prints = [int(x) for x in draw.integers(0, 2**64, 40, dtype=np.uint64)]
    for value in prints[:20]:
        for _ in range(5):
            for bit in draw.choice(64, draw.integers(1, 4), replace=False):
                value ^= 1 << int(bit)
            prints.append(value)
    values = np.array(prints, dtype=np.uint64)
    group = list(range(len(values)))
    for a in range(len(values)):
        for b in np.flatnonzero(np.bitwise_count(values[a] ^ values) <= 2):
            low, high = sorted((group[a], group[int(b)]))
            group = [low if g == high else g for g in group]
    nodes = [(i, int(v)) for i, v in enumerate(values.astype(np.int64))]
    got = {r["print"]: r["component"] for r in simhash.near_duplicates(spark.createDataFrame(nodes, "id long, print long")).collect()}
    assert got == {v: group[i] for i, v in nodes}


def test_near_copies_are_found_whatever_their_ids(spark):
    def pair(word):
        text = " ".join(f"{word}{i}" for i in range(3000))
        return text, next(t for i in range(300) if 0 < (simhash.fingerprint(t := f"{text} {i}") ^ simhash.fingerprint(text)).bit_count() <= 2)
    (a, near_a), (b, near_b), other = pair("amber"), pair("basil"), "a text of its own that shares an id"
    docs = spark.createDataFrame([(None, a), (None, near_a), (1, b), (2, near_b), (2, other)], "doc_id long, text string")
    kept = [r.text for r in simhash.one_of_each(docs).collect()]
    assert len(kept) == 3 and {b, other} < set(kept) and set(kept) & {a, near_a}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_unbroken_text_encodes_as_a_whole(name):
    tokenizer, draw = Tokenizer.from_file(bpe.tokenizer_file(name)), random.Random(1)
    for _ in range(100):
        letters = draw.choice(["abcdefgh", "theandingion", "ab1.'s", "éàßİñthe", "中文字the", "a", " ab \n"])
        text = "".join(draw.choice(letters) for _ in range(draw.randint(1, 900)))
        assert bpe.encode_unbroken(tokenizer, text, draw.choice([40, 100])) == tokenizer.encode(text, add_special_tokens=False).ids


def test_round_trip_equals_the_tokenizer(spark, corpus):
    tokenizer = Tokenizer.from_file(bpe.tokenizer_file("word_bpe_49k.json"))
    def plain(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return len(ids), sha(" ".join(map(str, ids))), sha(tokenizer.decode(ids, skip_special_tokens=False))
    assert rows(bpe.document_tokens(spark, corpus)) == sorted([(i, *plain(t)) for i, t in odd_rows()], key=str)


def test_token_files_find_documents_by_key(spark, corpus, tmp_path):
    path, tokenizer = bpe.tokenizer_file("byte_bpe_50k.json"), Tokenizer.from_file(bpe.tokenizer_file("byte_bpe_50k.json"))
    token_files.write_tokens(spark.read.parquet(f"{corpus}/documents.parquet"), path, f"{tmp_path}/shards")
    got = token_files.fetch(spark, f"{tmp_path}/shards", [2, 8, 99]).collect()
    texts = dict(odd_rows())
    want = {i: tokenizer.encode(texts[i], add_special_tokens=False).ids + [0] for i in (2, 8)}
    assert sorted(r.key for r in got) == [2, 2, 8] and all(list(r.ids) == want[r.key] for r in got)
    for r in token_files.read_summary(spark, f"{tmp_path}/shards").where("key in (2, 8)").collect():
        assert r.ids_crc32 == zlib.crc32(np.array(want[r.key], dtype="<u4").tobytes())


def test_token_files_place_all_documents_in_order(spark, corpus, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_BYTES", 600)  # several shards in a task
    tokenizer, at, want = Tokenizer.from_file(bpe.tokenizer_file("byte_bpe_50k.json")), 0, []
    for key, text in sorted(odd_rows(), key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        want.append((key, at, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        at += len(ids)
    assert rows(token_files.document_token_files(spark, corpus)) == sorted(want, key=str)


@pytest.mark.parametrize("name,keeps_blanks", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_remembered_words_encode_as_the_tokenizer_does(monkeypatch, name, keeps_blanks):
    monkeypatch.setattr(bpe, "MOST_WORDS", 500)
    draw, encoder = random.Random(4), bpe.WordEncoder(bpe.tokenizer_file(name), keeps_blanks)
    letters = "abcXYZ  \n\t.,-!'7éÉİıßſǅσΣñªŉ中🙂\u0301\x1c"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 14))) for _ in range(5000)]
    want = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(b, "<i4").tolist() for b in encoder.encode(texts, most_words=1000)] == [e.ids for e in want]


def test_the_encoder_holds_few_texts_at_a_time():
    read = []
    texts = (read.append(i) or "amber basil " * 50 for i in range(1000))
    next(bpe.WordEncoder(bpe.tokenizer_file("word_bpe_49k.json"), False).encode(texts))
    assert len(read) < 500


def test_tasks_of_a_process_share_the_tokenizer():
    path = bpe.tokenizer_file("byte_bpe_50k.json")
    first, second = bpe.WordEncoder(path, True), bpe.WordEncoder(path, True)
    list(first.encode(["amber basil"]))
    assert first.tokenizer is second.tokenizer and first.words and not second.words


def test_toxic_words_are_learned_and_tolerate_inserted_characters():
    draw = random.Random(2)
    clean = [" ".join("".join(draw.choice(["ta", "ri", "no", "se", "lu"]) for _ in range(3)) for _ in range(30)) for _ in range(200)]
    texts = [t + " grumpkin" * (i % 4 == 0) for i, t in enumerate(clean)]  # an insult made up for the test
    model = toxicity.fit(texts, [i % 4 == 0 for i in range(200)])
    bad, inserted, good = model.margins(["grumpkin", "grump.kin", "tarino"])
    assert bad > 0.5 and good < -0.5 and inserted > good


def test_scores_do_not_depend_on_the_words_that_are_remembered(monkeypatch):
    draw = random.Random(5)
    texts = pd.Series([" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(30)) for _ in range(60)])
    model = toxicity.ToxicityModel(np.random.default_rng(1).normal(size=1 << toxicity.HASH_BITS), 0.0, 1.0, 0.0)
    score = toxicity.score_texts(model).func
    want = next(score(iter([texts])))
    monkeypatch.setattr(toxicity, "MOST_KNOWN", 50)
    monkeypatch.setattr(toxicity, "MOST_HELD", 100)
    assert np.allclose(next(score(iter([texts]))), want)


def test_toxic_words_may_be_made_of_parts_of_clean_words():
    draw = random.Random(2)
    clean = [" ".join("".join(draw.choice(["ta", "ri", "no", "se", "lu"]) for _ in range(3)) for _ in range(30)) for _ in range(400)]
    insults = {0: " grumpkin", 4: " talutari"}  # made up for the test
    texts = [t + insults.get(i % 8, "") + f" {i}" for i, t in enumerate(clean)]
    assert all(any("talutari"[k : k + 4] in t for t in clean) for k in range(5))
    model = toxicity.fit(texts, [i % 4 == 0 for i in range(400)])
    plain, built, good = model.margins(["grumpkin", "talutari", "tarino"])
    assert plain > 0.5 and built > 0.5 and good < -0.5


def test_quality_needs_no_negative_labels():
    draw = np.random.default_rng(1)
    good, bad = draw.normal(0.02, 0.01, (800, 7)), draw.normal(0.4, 0.05, (200, 7))
    model = quality_classifier.fit(good[:300], np.vstack([good[300:], bad]))
    score = lambda x: x @ np.array(model.weights) + model.bias
    assert 0.6 < model.prior < 0.85 and (score(good) > 0).mean() > 0.97 and (score(bad) < 0).mean() > 0.97


def test_pages_are_judged_by_all_evidence(spark, corpus):
    model = language_id.fit(["the cat and the dog and the bird"] * 3, ["en"] * 3)
    both = language_id.fit(["the cat and the dog", "le chat et le chien est la"], ["en", "fr"])
    pages = [(i, f"http://h{i % 2}.example.org/", f"<html lang='{l}'><p>{t}</p>") for i, (l, t) in enumerate(
        [("en", "the dog and the cat"), ("fr", "le chien et la"), ("en", "the cat and"), ("fr", "le chat est la"), ("fr", "")])]
    df = spark.createDataFrame(pages + [(9, None, None)], "page_id long, url string, html string")
    got = {r.page_id: r.language for r in language_id.identify(df, both).collect()}
    assert [got[i] for i in range(5)] == ["en", "fr", "en", "fr", "fr"] and 9 in got
    assert {r.language for r in language_id.identify(df, model).collect()} == {"en"}


def test_pipeline_keeps_columns_and_acts(spark, corpus, empty_corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, corpus).columns == docs.columns
    kept = corpus_pipeline.run(spark, corpus).collect()
    assert {r.doc_id for r in kept} >= {6, 10} and not {7, 8} & {r.doc_id for r in kept}
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
