"""The shared session, and a small corpus that is made up for the tests."""

from __future__ import annotations

import pytest

from tests.conftest import spark

WORDS = "amber basil cedar delta ember fjord grove hazel inlet jetty knoll larch maple north ocean pearl quartz river stone tulip".split()
STORY = " ".join(WORDS[i % 20] + str(i % 7) for i in range(60))
QUOTE = "what is the name of the long river that runs past the old stone mill"


def odd_rows() -> list[tuple]:
    """Null and empty texts, a null id, repeated rows, ties, copies, a quote and a long unbroken text."""
    return [(1, STORY), (2, STORY), (2, STORY), (3, None), (4, ""), (5, " \n\t "), (6, "Short one."), (None, STORY + " end"),
            (7, "Before. " + QUOTE.upper() + "! After."), (8, "x" * 9000 + " tail"), (9, STORY + " and one more word"), (10, "é ß 中文 " * 30)]


@pytest.fixture
def corpus(spark, tmp_path):
    """A folder with the tables; ``documents`` has a column whose name the operators would like to use."""
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or ""), "mine") for i, t in odd_rows()],
                                 "doc_id long, text string, lang string, source string, n_chars long, found string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, QUOTE), (2, "tail"), (3, None), (3, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0), (7, 0, 1), (6, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    pages = [(1, "http://a.example.fr/x", '<html lang="en"><p>amber0 basil1</p></html>'), (2, None, None), (3, "no address", "")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    return str(tmp_path)


@pytest.fixture
def empty_corpus(spark, corpus, tmp_path):
    for name in ("documents", "benchmark", "labels", "pages"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/none/{name}.parquet")
    return f"{tmp_path}/none"
