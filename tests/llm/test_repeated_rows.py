"""Operators on a table that holds every row twice and has extra columns under names that operators use themselves."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clicktally.llm.language_id import language_report
from clicktally.llm.line_dedup import line_dedup_report, without_shared_lines
from clicktally.llm.mixing import mixed_documents, words_taken
from clicktally.llm.near_duplicates import near_duplicate_report, without_near_duplicates
from clicktally.llm.order_minhash import fingerprint_report
from clicktally.llm.packing import packed_pieces
from clicktally.llm.repeated_text import repeated_text_report
from clicktally.llm.secret_scan import secret_report
from clicktally.llm.token_counts import token_counts

WORD = r"[^\x20\x09-\x0D]+"
CLASHING = ("size", "run", "runs", "copy", "key", "doc", "keep", "lossy_id", "keep_bitmap", "kept_id", "component_id", "group", "position", "id")


@pytest.fixture(scope="module")
def twice(odd_documents):
    docs = odd_documents.select("doc_id", "text", "lang", "source", "n_chars", *(F.lit("x").alias(name) for name in CLASHING))
    return docs.unionByName(docs)


REPORTS = [line_dedup_report, fingerprint_report, packed_pieces, repeated_text_report, secret_report, token_counts, language_report, lambda d: near_duplicate_report(d, 0.85)]


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_each_row_has_its_result(twice, odd_texts, report):
    found = Counter(row.doc_id for row in report(twice).select("doc_id").collect())
    assert set(found) == set(odd_texts)
    if report is not packed_pieces:  # which has a row for each piece
        assert set(found.values()) == {2}


def test_repeated_rows_take_part_in_the_mix_on_their_own(twice):
    rows = words_taken(twice, block_words=4).collect()
    taken, targets, words = Counter(), {}, defaultdict(int)
    for row in rows:
        assert row.taken <= 3 * row["size"]
        taken[row.source] += row.taken
        targets[row.source] = row.target
        words[row.doc_id] += row.taken
    assert len(rows) == twice.count()
    assert all(abs(taken[source] - target) <= 8 for source, target in targets.items())
    mixed = mixed_documents(twice, block_words=4)
    assert mixed.columns == twice.columns
    found = Counter()
    for row in mixed.collect():
        found[row.doc_id] += len(re.findall(WORD, row.text))
        assert row["size"] == row["run"] == row["doc"] == "x"
    assert found == Counter({doc_id: n for doc_id, n in words.items() if n})


def test_filters_keep_columns(twice):
    for kept in (without_shared_lines(twice), without_near_duplicates(twice)):
        assert kept.columns == twice.columns
        assert set(Counter(row.doc_id for row in kept.collect()).values()) == {2}


def test_pipeline_runs_on_odd_and_empty_tables(spark, twice, scratch):
    twice.write.parquet(f"{scratch}/odd/documents.parquet")
    twice.limit(0).write.parquet(f"{scratch}/empty/documents.parquet")
    assert {row.doc_id for row in corpus_pipeline.run(spark, f"{scratch}/odd").collect()} <= {row.doc_id for row in twice.collect()}
    assert corpus_pipeline.run(spark, f"{scratch}/empty").collect() == []
