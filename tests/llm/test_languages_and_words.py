"""Languages without a limit on their number or any documents, and words that the tokenizer does not part from their marks."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

from rivulet.llm.bpe import round_trip, tokenizer_file
from rivulet.llm.language_id import page_languages, train


def test_every_language_is_learned(spark):
    rows = [(f"words of language {i}", f"L{i}") for i in range(201)]  # made up for the test
    assert len(train(spark.createDataFrame(rows, "text string, lang string")).languages) == 201


def test_pages_without_documents_have_no_language(spark, corpus, empty_corpus):
    pages = spark.read.parquet(f"{corpus}/pages.parquet")
    pages.write.mode("overwrite").parquet(f"{empty_corpus}/pages.parquet")
    found = page_languages(spark, empty_corpus).collect()
    assert len(found) == pages.count() and all(row.language is None and row.probability is None for row in found)


def test_words_with_a_dotted_capital(spark):
    dice = random.Random(3)
    texts = ["İ-", "aİ- b", *["".join(dice.choice("İiIa-. '") for _ in range(12)) for _ in range(300)]]
    path = tokenizer_file("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    plain.no_truncation()
    plain.no_padding()
    found = {r.doc_id: r for r in round_trip(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()}
    for i, text in enumerate(texts):
        ids = plain.encode(text, add_special_tokens=False).ids
        assert (found[i].ids, found[i].decoded) == (" ".join(map(str, ids)), plain.decode(ids, skip_special_tokens=False)), text
