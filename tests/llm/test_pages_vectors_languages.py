"""Web archives, vector search and language identification against plain Python and held-out texts."""

import base64
import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktally.llm.language_id import UNKNOWN, identify_languages, in_known_languages, language_report, train, train_on
from clicktally.llm.vector_search import nearest_vectors, whole_vectors
from clicktally.llm.web_archive import archive_report, url_key


def test_archives_give_back_every_page(spark):
    pages = [(1, "http://b.example/x", "same"), (2, None, None), (3, "not a url", ""), (4, "http://b.example/x", "same"), (5, "https://A.b.example:81/é?q=1\n2", "é" * 70_000)]
    pages += [(i, "http://hot.example/", "same") for i in range(10, 3000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    frame = frame.withColumn("digest", F.lit(1)).withColumn("file", F.lit(None).cast("string"))
    newest = {html or "": page_id for page_id, _, html in pages}
    expected = []
    for page_id, _, html in pages:
        data, top = (html or "").encode(), newest[html or ""]
        kind = ("response", None) if top == page_id else ("revisit", top)
        expected.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), *kind))
    assert sorted(map(tuple, archive_report(frame).collect())) == expected
    assert archive_report(frame.limit(0)).collect() == []


def test_url_keys_put_a_site_and_its_subdomains_together():
    assert url_key("https://News.Example.org:8080/a?b") == "org,example,news:8080)/a?b"
    assert url_key(None) == ")/" and url_key("http://[::1") == "[:" + ":1)/"


@pytest.mark.parametrize("block_vectors, block_queries, grouped", [(8192, 2048, 64), (90, 2, 2)])
def test_nearest_vectors_are_those_of_all_pairs(spark, monkeypatch, block_vectors, block_queries, grouped):
    for name, size in (("BLOCK_VECTORS", block_vectors), ("BLOCK_QUERIES", block_queries), ("GROUPED_BLOCKS", grouped)):
        monkeypatch.setattr(f"clicktally.llm.vector_search.{name}", size)
    rng = np.random.default_rng(1)
    vectors = [(i, rng.integers(-3, 4, 8).astype(float).tolist()) for i in range(300)]
    vectors += [(300, None), (301, [None, 1.0]), (302, [float("nan")] * 8), (303, [float("inf")] * 8), (304, []), (350, [1.0, 2.0]), (351, [1.0, 1.0])]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").withColumn("width", F.lit(0)).withColumn("block", F.lit("x"))
    usable = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors if v and None not in v and np.isfinite(v).all()}
    expected = []
    for query, vector in usable.items():
        if query % 50 == 0:
            scores = sorted((-int(vector @ v), i) for i, v in usable.items() if i != query and len(v) == len(vector))
            expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, nearest_vectors(whole_vectors(frame), F.col("vec_id") % 50 == 0).collect())) == sorted(expected)
    assert nearest_vectors(whole_vectors(frame.limit(0)), F.col("vec_id") % 50 == 0).collect() == []


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    found = language_report(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null").collect()
    assert np.mean([row.lang_pred == row.lang for row in found]) > 0.95


def test_texts_without_letters_have_no_language(odd_documents, odd_texts, no_documents):
    model = train(["the cat and the dog " * 9, "le chat et le chien " * 9], ["en", "fr"], steps=5)
    found = {row.doc_id: row for row in identify_languages(odd_documents, model).collect()}
    assert found.keys() == odd_texts.keys()
    for doc_id, text in odd_texts.items():
        assert (found[doc_id].lang_pred == UNKNOWN) == (not any(c.isalpha() for c in text or ""))
        assert 0 <= found[doc_id].score <= 1
    assert identify_languages(no_documents, model).collect() == []
    assert {row.lang_pred for row in identify_languages(odd_documents, train([], [])).collect()} == {UNKNOWN}


def test_documents_stay_if_no_language_is_known(odd_documents, odd_texts):
    unlabelled = odd_documents.withColumn("lang", F.lit(None).cast("string"))
    kept = in_known_languages(unlabelled, train_on(unlabelled)).collect()
    assert {row.doc_id for row in kept} == {i for i, text in odd_texts.items() if any(c.isalpha() for c in text or "")}


def test_samples_of_large_languages_are_the_smallest_draws(spark, monkeypatch):
    from clicktally.llm import language_id

    docs = spark.range(20_000).selectExpr("id doc_id", "concat('text ', id) text", "if(id % 100 = 0, 'fr', 'en') lang")
    monkeypatch.setattr(language_id, "train", lambda texts, languages: sorted(zip(languages, texts, strict=True)))
    draws = docs.selectExpr("lang", "text", "xxhash64(doc_id) draw").collect()
    want = [(lang, row.text) for lang in ("en", "fr") for row in sorted((r for r in draws if r.lang == lang), key=lambda r: r.draw)[:50]]
    assert language_id.train_on(docs, texts=50) == sorted(want)
    assert language_id.train_on(docs.limit(0)) == []
