"""Operators on documents against plain Python, on odd rows and on empty tables."""

import hashlib
import itertools
import os
import random
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktally.llm.line_dedup import line_dedup_report, without_shared_lines
from clicktally.llm.mixing import mixed_documents, words_taken
from clicktally.llm.near_duplicates import near_duplicates, without_near_duplicates
from clicktally.llm.order_minhash import fingerprint_report
from clicktally.llm.packing import pack_documents, packed_pieces
from clicktally.llm.repeated_text import repeated_text_report
from clicktally.llm.suffix_order import suffix_order
from clicktally.llm.token_counts import frequent_words, token_counts
from clicktally.llm.vocabulary import vocabulary_file

WORD = r"[^\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\x0c\r"


def fold(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def by_id(frame) -> dict:
    rows = frame.collect()
    found = {row.doc_id: row for row in rows}
    assert len(found) == len(rows)
    return found


REPORTS = [line_dedup_report, words_taken, near_duplicates, fingerprint_report, packed_pieces, repeated_text_report, token_counts]


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_empty_tables_give_empty_results(no_documents, report):
    assert report(no_documents).collect() == []


def test_shared_lines_stay_in_the_largest_document(odd_documents, odd_texts):
    holders = defaultdict(set)
    for doc_id, text in odd_texts.items():
        for line in (text or "").split("\n"):
            holders[fold(line.strip(BLANKS))].add(doc_id)
    found = by_id(line_dedup_report(odd_documents))
    assert sum(row.n_dropped for row in found.values()) > 0
    for doc_id, text in odd_texts.items():
        lines = (text or "").split("\n")
        keys = [fold(line.strip(BLANKS)) for line in lines]
        kept = [line for line, k in zip(lines, keys, strict=True) if len(k) < 20 or len(holders[k]) < 3 or max(holders[k]) == doc_id]
        assert tuple(found[doc_id]) == (doc_id, len(lines), len(lines) - len(kept), sha("\n".join(kept).encode()))


def test_lines_shared_across_ranges(spark):
    text = "the very same line in all documents"
    docs = spark.createDataFrame([(i, f"{text}\nown line number {i} of the text\n{text}") for i in range(400)], "doc_id long, text string")
    found = by_id(line_dedup_report(docs))
    assert {row.n_dropped for i, row in found.items() if i < 399} == {2} and found[399].n_dropped == 0


def test_mix_meets_its_targets(odd_documents, odd_texts):
    found = by_id(words_taken(odd_documents, block_words=4))
    taken, targets = Counter(), {}
    for doc_id, row in found.items():
        assert row.size == len(re.findall(WORD, odd_texts[doc_id] or ""))
        assert row.taken <= 3 * row.size
        taken[row.source] += row.taken
        targets[row.source] = row.target
    assert len(found) == len(odd_texts)
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in found.values()))
    assert all(abs(taken[source] - target) <= 8 for source, target in targets.items())
    assert found == by_id(words_taken(odd_documents.repartition(5), block_words=4))


def test_mixed_texts_have_the_words_taken(odd_documents):
    mixed = mixed_documents(odd_documents, block_words=16)
    assert mixed.columns == odd_documents.columns
    words = Counter()
    for row in mixed.collect():
        words[row.doc_id] += len(re.findall(WORD, row.text))
    assert words == Counter({i: row.taken for i, row in by_id(words_taken(odd_documents, block_words=16)).items() if row.taken})


@pytest.mark.parametrize("group_limit, ordinary_bytes", [(2048, 1 << 14), (2, 1 << 14), (8, 300)])
def test_near_duplicates_are_those_of_all_pairs(odd_documents, odd_texts, monkeypatch, group_limit, ordinary_bytes):
    monkeypatch.setattr("clicktally.llm.near_duplicates.ORDINARY_BYTES", ordinary_bytes)
    sets = {}
    for doc_id, text in odd_texts.items():
        words = re.findall(WORD, fold(text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = by_id(near_duplicates(odd_documents, group_limit=group_limit))
    assert {i: (row.n_shingles, row.component_id) for i, row in found.items()} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert len(set(group.values())) < len(group)


def test_lone_pairs_at_the_threshold_are_found(spark):
    # Made-up texts in pairs: 40 shingles in common and 5 more in each, a similarity of exactly 0.8.
    texts = [(2 * i + side, " ".join([*(f"w{i}x{j}" for j in range(44)), *(f"w{i}y{side}z{j}" for j in range(5))])) for i in range(4000) for side in (0, 1)]
    found = by_id(near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")))
    assert [i for i, row in found.items() if row.component_id != i - i % 2] == []


def test_fingerprints_follow_edits(odd_documents, odd_texts):
    found, order = by_id(fingerprint_report(odd_documents)), sorted(odd_texts)
    seen = {}
    for doc_id, after in zip(order, order[1:] + order[:1], strict=True):
        text, following, row = odd_texts[doc_id] or "", odd_texts[after] or "", found[doc_id]
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        assert (row.n_chars, row.edited_sha256) == (len(text), sha(edited.encode()))
        assert seen.setdefault(text, row.fingerprint) == row.fingerprint
        assert row.near_edited == 1 or text != edited
        if len(text) > 500 and text != following:
            assert row.near_edited > 0.2
    assert np.mean([row.near_edited for row in found.values()]) > np.mean([row.near_next for row in found.values()]) + 0.2


def test_suffixes_are_in_order():
    rng = random.Random(3)
    for size in [*range(30)] * 20:
        text = [*rng.choices(range(1, rng.randint(2, 6)), k=size), 0]
        assert suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("group_hulls", [20_000, 1])
def test_repeated_strings_are_removed_to_the_byte(odd_documents, odd_texts, group_hulls):
    length, times = 60, Counter()
    data = {i: (text or "").encode() for i, text in odd_texts.items()}
    for text in data.values():
        times.update(text[i : i + length] for i in range(len(text) - length + 1))
    found = by_id(repeated_text_report(odd_documents, length, group_hulls))
    for doc_id, text in data.items():
        gone = np.zeros(len(text) + 2, bool)
        for i in range(len(text) - length + 1):
            if times[text[i : i + length]] > 1:
                gone[i + 1 : i + 1 + length] = True
        kept = np.frombuffer(text, np.uint8)[~gone[1:-1]].tobytes()
        assert tuple(found[doc_id]) == (doc_id, len(text), len(text) - len(kept), int((gone[1:] & ~gone[:-1]).sum()), sha(kept))


def _tokenizer(name: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_token_counts_equal_the_tokenizer(odd_documents, odd_texts):
    tokenizer = _tokenizer("byte_bpe_50k.json")
    for doc_id, row in by_id(token_counts(odd_documents)).items():
        text = odd_texts[doc_id] or ""
        count = len(tokenizer.encode(text).ids)
        assert tuple(row) == (doc_id, len(text.encode()), count, count > 512)


def test_token_counts_of_odd_spacing_and_rare_letters(spark):
    """Indented and double-spaced text, letters of every version of Unicode, and long words, against the tokenizer."""
    rng = random.Random(3)
    code = "def f(x):\n    if x:\n\n\t\treturn  x   # 12  's  \n"
    texts = [code * 50, "two  spaces .  After   each  stop.  ", "\u00a0a\u2003 b\u3000\u3000c \x1c\x85d", "x" * 5000 + " 9" * 40, " <|endoftext|>  it's"]
    texts += ["".join(chr(c) for c in range(start, start + 997) if not 0xD800 <= c < 0xE000) for start in range(0, 0x32000, 997)]
    texts += ["".join(rng.choices(" \n\t'aB1é½.s\u088f\U00016d40", k=60)) for _ in range(500)]
    tokenizer = _tokenizer("byte_bpe_50k.json")
    found = by_id(token_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i].n_tokens for i in range(len(texts))] == [len(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts]


def test_frequent_words_come_from_all_documents(spark, monkeypatch):
    letters = string.ascii_lowercase
    names = ["".join(p) for p in itertools.product(letters, letters, letters)]
    texts = [f"- common z{names[i]} y{names[i // 2]}" for i in range(3000)] + [None, "", "alone", "- late late late"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    files = tuple(vocabulary_file("byte_bpe_50k" + end) for end in (".json", ".tiktoken"))
    assert frequent_words(docs, files, words=3) == ("-", " common", " late")
    monkeypatch.setattr("clicktally.llm.token_counts.COUNTED_WORDS", 100)
    assert frequent_words(docs, files, words=2) == ("-", " common")
    split = frequent_words(docs.union(docs).repartition(4), files, words=2)
    assert split == ("-", " common")


def test_packing_holds_every_token_once(odd_documents, odd_texts):
    tokenizer = _tokenizer("word_bpe_49k.json")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packed_pieces(odd_documents).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    assert pieces.keys() == odd_texts.keys()
    for doc_id, rows in pieces.items():
        ids, at = np.array([*tokenizer.encode(odd_texts[doc_id] or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for row in sorted(rows, key=lambda r: r.start):
            assert (row.start, row.doc_tokens) == (at, len(ids))
            at += row.length
            assert row.ids_crc32 == zlib.crc32(ids[row.start : at].tobytes())
        assert at == len(ids)
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places).bit_count() == 1 and sum(n for _, n in places) <= 4096


def test_related_documents_meet_wherever_they_are_stored(spark, monkeypatch):
    rng = random.Random(3)
    subjects = ["river", "engine", "violin", "planet", "butter", "castle", "doctor", "winter", "camera", "forest", "bridge", "silver", "market", "school", "island", "window"]
    # Made-up texts: common words, and one word for each subject. Documents of a subject are stored far apart.
    texts = [(i, " ".join(rng.choices(["the", "of", "and", "to", "in"], k=27) + [subjects[i % 16]] * 4)) for i in range(1024)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    settings = {"window": 256, "shard_tokens": 2048}
    found = pack_documents(docs.repartitionByRange(16, "doc_id"), **settings).collect()
    held = defaultdict(set)
    for row in found:
        held[row.sequence_id].add(row.doc_id % 16)
    assert sum(len(found_subjects) == 1 for found_subjects in held.values()) > 0.8 * len(held)
    monkeypatch.setattr("clicktally.llm.packing.MOST_PARTITIONS", 3)
    again = pack_documents(docs.orderBy(F.desc("doc_id")).repartition(3), **settings)
    assert again.rdd.getNumPartitions() <= 3 and sorted(found) == sorted(again.collect())


def test_filters_keep_columns_and_clean_documents(odd_documents, odd_texts):
    kept = without_shared_lines(odd_documents)
    assert kept.columns == odd_documents.columns and kept.count() == len(odd_texts)
    first = without_near_duplicates(odd_documents)
    assert first.columns == odd_documents.columns
    assert {r.doc_id for r in first.select("doc_id").collect()} == {i for i, r in by_id(near_duplicates(odd_documents)).items() if r.component_id == i}
