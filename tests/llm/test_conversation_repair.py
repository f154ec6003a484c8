"""Conversation repair against plain Python. All turns here are made up for these tests."""

import hashlib
import random
import re

import pytest

from clicktally.llm.conversation_repair import repair_report, repaired_conversations
from clicktally.llm.turn_edits import SYMBOLS, cheapest_edits

SCHEMA = "conv_id long, turn int, role string, text string, position string, piece int"
INITIALS = re.compile("(s?(ua)+)?")


def plain_edits(symbols: str) -> tuple[int, str, list[tuple[int | None, str]]]:
    """The least cost, the first of the cheapest edits, and the turns that stay, found by trying all edits of each cost."""

    def tries(i: int, cost: int, edits: str, turns: tuple) -> None:
        if cost > limit or re.search("us|as|ss|uu|aa|^a|o", "".join(r for _, r in turns)):
            return
        if i == len(symbols):
            if INITIALS.fullmatch("".join(r for _, r in turns)):
                found.append((edits, turns))
        else:
            symbol, stays = symbols[i], int(symbols[i].isupper())
            tries(i + 1, cost + 3, edits + "D", turns)
            if symbol != "x":
                tries(i + 1, cost + stays, edits + "K", (*turns, (i, symbol.lower())))
                for role in "ua":
                    tries(i + 1, cost + stays + 2, edits + "R", (*turns, (i, role)))
        for role in "ua":
            tries(i, cost + 2, edits + "I", (*turns, (None, role)))

    limit = -1
    found: list[tuple] = []
    while not found:
        limit += 1
        tries(0, 0, "", ())
    edits, turns = min(found, key=lambda f: f[0])
    return limit, edits, list(turns)


def test_edits_are_the_first_of_the_cheapest():
    rng = random.Random(7)
    for symbols in ["", *SYMBOLS, *("".join(rng.choices(SYMBOLS, k=rng.randint(2, 7))) for _ in range(400))]:
        assert cheapest_edits(symbols) == plain_edits(symbols)[:2], symbols


def expected(turns: list[tuple]) -> tuple:
    turns = sorted(((turn, role or "", text or "") for turn, role, text in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2].encode()))
    numbers = {turn for turn, _, _ in turns if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults, symbols, seen = [], "", set()
    for _, role, text in turns:
        words = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        symbols += "x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
    initials = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    cost, edits, stay = plain_edits(symbols)
    letters, roles = iter(edits), {"u": "user", "a": "assistant"}
    repaired = []
    for i, role in stay:
        edit = next(e for e in letters if e != "D")
        repaired.append((roles.get(role) if edit != "K" else turns[i][1], "" if i is None else turns[i][2]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
    return (gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, cost, edits, digest), repaired


@pytest.fixture(scope="module")
def conversations() -> dict[int | None, list[tuple]]:
    rng = random.Random(8)
    texts = ["Hello.", "Why?", "Well", "Yes!\n", "", " \t", None, "été…", "Fine . "]
    found = {i: [(rng.choice([None, *range(6)]), rng.choice(["user", "assistant", "system", "tool", None, "u"]), rng.choice(texts)) for _ in range(rng.randint(1, 6))] for i in range(120)}
    found[None] = [(1, "user", "Hi."), (2, "assistant", "Hi.")]
    return found


def test_reports_and_repaired_turns_equal_plain_ones(spark, conversations):
    rows = [(conv_id, *turn, "p", 1) for conv_id, turns in conversations.items() for turn in turns]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(7)
    ids = spark.createDataFrame([(i,) for i in [*conversations, 500, 500]], "conv_id long")
    report = {row.conv_id: tuple(row)[1:] for row in repair_report(turns, ids).collect()}
    assert report.pop(500) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert report == {conv_id: expected(turns)[0] for conv_id, turns in conversations.items()}
    repaired = sorted(map(tuple, repaired_conversations(turns).collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    wanted = [(conv_id, i, *turn) for conv_id in sorted(conversations, key=lambda c: -1 if c is None else c) for i, turn in enumerate(expected(conversations[conv_id])[1])]
    assert repaired == wanted


def test_long_conversations_are_read_in_pieces(spark):
    """A conversation over several ranges, in which pairs of turns alternate as they should."""
    turns = spark.range(20_001).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text").repartition(6)
    row = repair_report(turns, turns).first()
    texts = "\n".join(f"{'user' if i % 2 == 0 else 'assistant'}:Turn {i}." for i in range(20_001)) + "\nassistant:"
    assert (row.gaps, row.duplicate, row.illegal, row.cost, row.audit) == (0, 0, 0, 2, "K" * 20_001 + "I")
    assert row.repaired_sha256 == hashlib.sha256(texts.encode()).hexdigest()


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_report(none, none).collect() == [] == repaired_conversations(none).collect()
