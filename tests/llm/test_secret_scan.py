"""Secret scanning against plain Python. All credentials here are made up for these tests."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest

from clicktally.llm.secret_scan import ALLOWED, CLASSES, WINDOW, find_secrets, random_stretches, secret_report, secret_spans

ALLOW = re.compile("|".join(f"(?:{p})" for p in ALLOWED))


def kinds(text: str) -> list[tuple[str, str]]:
    return [(kind, text[a:b]) for kind, a, b in secret_spans(text, ALLOW)]


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """Known forms, found one character at a time."""
    found, value = [], set(string.ascii_letters + string.digits + "+/_.=-")
    names = ("password", "passwd", "secret", "token", "api_key", "apikey")
    at = 0
    while at < len(text):
        end = None
        for name in names:
            if text[at : at + len(name)].translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)) == name:
                i = at + len(name)
                i += text[i : i + 1] in ("'", '"')
                while text[i : i + 1] == " ":
                    i += 1
                if text[i : i + 1] in (":", "="):
                    i += 1
                    while text[i : i + 1] == " ":
                        i += 1
                    i += text[i : i + 1] in ("'", '"')
                    end = i
                    while end < len(text) and text[end] in value:
                        end += 1
                    if end - i >= 6:
                        found.append((at, 0, f"assign:{at}:{end}"))
                    end = end if end > i else None
        at = end or at + 1
    for rank, (prefix, chars, least) in enumerate((("AKIA", string.ascii_uppercase + string.digits, 20), ("", "0123456789abcdef", 24)), 1):
        at = 0
        while at < len(text):
            end = at + len(prefix)
            while text.startswith(prefix, at) and end < len(text) and text[end] in chars:
                end += 1
            if text.startswith(prefix, at) and end > at + len(prefix):
                if end - at >= least:
                    found.append((at, rank, f"{('access', 'hex')[rank - 1]}:{at}:{end}"))
                at = end
            else:
                at += 1
    return sorted(found)


ODD = [
    None, "", "token=token:abcdefgh", "TOKEN : 'abc.def' ſecret=abcdefgh paKssword=1234567", "api_key=\"short\" apiKey = longer-value",
    "AKIA" + "Q" * 15 + " AKIA" + "Q" * 16 + "AKIAAKIA", "é𝔘 secret:" + "0123456789abcdef" * 3, "f" * 23 + "G" + "a" * 24, "passwd\n=abcdef",
]


def test_known_forms_equal_a_plain_scan(spark):
    rng = random.Random(3)
    pieces = ["token", "secret=", "API_KEY", "=", ":", " ", "'", '"', "AKIA", "ABCD1234", "deadbeef", "00112233445566778899aabb", "é", "x.y", "\n"]
    texts = [*ODD, *("".join(rng.choices(pieces, k=rng.randint(1, 30))) for _ in range(300))]
    rows = {r.doc_id: r for r in secret_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        known = [span for _, _, span in known_spans(text or "")]
        assert rows[i].base_sha256 == hashlib.sha256(",".join(known).encode()).hexdigest(), text
        assert (rows[i].n_assign, rows[i].n_access, rows[i].n_hex) == tuple(sum(s.startswith(k) for s in known) for k in ("assign", "access", "hex"))
        assert set(known) <= set(rows[i].spans.split(","))


def test_counts_that_follow_the_window_give_its_entropy():
    rng = random.Random(4)
    for _ in range(50):
        text = "".join(rng.choices("aaaaab", k=rng.randint(20, 60))) + "".join(rng.choices(string.ascii_letters, k=rng.randint(0, 60)))
        random_windows = set()
        for i in range(len(text) - WINDOW + 1):
            entropy = -sum(n / WINDOW * math.log2(n / WINDOW) for n in Counter(text[i : i + WINDOW]).values())
            if entropy >= 4:
                random_windows |= {*range(i, i + WINDOW)}
        stretches = list(random_stretches(text, 4))
        assert {i for a, b in stretches for i in range(a, b)} == random_windows
        assert all(b < a for (_, b), (a, _) in zip(stretches, stretches[1:], strict=False)) or len(stretches) < 2


def test_random_strings_are_found_and_ordinary_ones_left_alone():
    rng = random.Random(5)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=40)) for _ in range(200)]
    found = sum(("random_base64" in {k for k, _ in kinds(f"use {key} here")}) for key in keys)
    assert found >= 195
    assert [k for k, _ in kinds("DEADBEEF0123456789ABCDEF01234567")] == ["random_hex"]
    for text in (
        "Donaudampfschifffahrtsgesellschaftskapitaen", "/articles/2026/06/how-to-bake-bread-in-a-small-kitchen", "123456789012345678901234567890",
        "123e4567-e89b-12d3-a456-426614174000", "a" * 5000, "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    ):
        assert not [k for k, _ in kinds(text) if k in CLASSES], text


def test_an_allow_list_holds_back_only_what_entropy_finds(spark):
    secret = "Zk3v9QpX7LmT2cRb8NwYf5HdJ6sG4aUe"
    docs = spark.createDataFrame([(1, f"token={secret}"), (1, f"token={secret}"), (None, secret)], "doc_id long, text string")
    assert sorted(len(r.secrets) for r in find_secrets(docs).collect()) == [1, 2, 2]
    assert sorted(len(r.secrets) for r in find_secrets(docs, [secret]).collect()) == [0, 1, 1]


def test_odd_and_empty_tables(odd_documents, no_documents, odd_texts):
    assert secret_report(no_documents).collect() == []
    assert {r.doc_id for r in secret_report(odd_documents).collect()} == {*odd_texts}


@pytest.mark.parametrize("kind", CLASSES)
def test_each_class_reaches_its_limit(kind):
    """A window of all different characters of the class is random by any measure."""
    assert CLASSES[kind][1] < math.log2(16 if kind == "random_hex" else WINDOW)
