"""Repair conversations for training: drop blank and repeated turns, and bring the others into a legal order."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.llm import turn_edits as E
from clicktally.llm.positions import numbered
from clicktally.llm.storage import stored

BLANKS = " \t\n\x0b\x0c\r"
ENDINGS = (".", "!", "?")
LEGAL_PAIRS = ("su", "ua", "au")
#: Turns whose symbols are joined first, so that no task gathers a long conversation turn by turn.
PIECE = 4096
#: Characters of a text that help to order turns with one number and role.
ORDER_CHARS = 256
NOTHING = hashlib.sha256(b"").hexdigest()
FAULTS = ("blank", "duplicate", "truncated")


def number_turns(turns: DataFrame) -> DataFrame:
    """All turns with their ``position`` in the conversation; a null role or text becomes an empty one."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    rows = rows.withColumn("content", F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    return numbered(rows, "conv_id", [F.col("turn").asc_nulls_first(), "role", F.substring("text", 1, ORDER_CHARS), "content"])


def with_faults(placed: DataFrame) -> DataFrame:
    """``conv_id``, ``position``, ``turn``, the ``initial`` of the role (``o`` if it isn't s, u or a) and the first ``fault`` of each turn, if any."""
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = F.when(end == "", F.lit("blank")).when(~end.isin(*ENDINGS), F.lit("truncated"))
    initial = F.left("role", F.lit(1))
    turns = placed.select("conv_id", "position", "turn", "content", F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"), fault.alias("fault"))
    # Turns are compared by a hash of role and text; only what occurs more than once is joined back.
    repeated = turns.groupBy(F.col("conv_id").alias("of"), F.col("content").alias("what")).agg(F.min("position").alias("first"), F.count("*").alias("times")).filter("times > 1")
    joined = turns.join(repeated, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("content") == F.col("what")), "left")
    later = (F.col("position") > F.col("first")) & ~F.col("fault").eqNullSafe(F.lit("blank"))
    return joined.select("conv_id", "position", "turn", "initial", F.when(later, F.lit("duplicate")).otherwise(F.col("fault")).alias("fault"))


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``illegal``, ``cost`` and ``audit`` to conversations written as ``initials`` and ``symbols``."""
    for batch in batches:
        initials = (text.as_py() for text in batch.column("initials"))
        illegal = [max(0, len(text) - 1) - sum(text.count(pair) for pair in LEGAL_PAIRS) for text in initials]
        edits = [E.cheapest_edits(text.as_py()) for text in batch.column("symbols")]
        new = {"illegal": pa.array(illegal, pa.int64()), "cost": pa.array([c for c, _ in edits], pa.int64()), "audit": pa.array([e for _, e in edits], pa.string())}
        old = {name: batch.column(name) for name in batch.schema.names if name not in ("initials", "symbols")}
        yield pa.RecordBatch.from_pydict(old | new)


def conversation_edits(placed: DataFrame) -> DataFrame:
    """Per conversation of ``number_turns``: its gaps and faults, and the cheapest edits (see ``turn_edits``)."""
    turns = stored(with_faults(placed), "turn-faults")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), F.lit(E.MUST_GO)).when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    row = F.struct("position", "initial", symbol.alias("symbol"))
    counts = [F.count_if(F.col("fault") == name).alias(name) for name in FAULTS]
    pieces = turns.groupBy("conv_id", F.floor(F.col("position") / PIECE).alias("piece")).agg(F.array_sort(F.collect_list(row)).alias("rows"), *counts)
    pieces = pieces.select("conv_id", *FAULTS, F.struct("piece", F.array_join("rows.initial", "").alias("initials"), F.array_join("rows.symbol", "").alias("symbols")).alias("piece"))
    whole = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list("piece")).alias("pieces"), *(F.sum(name).alias(name) for name in FAULTS))
    numbers = turns.groupBy(F.col("conv_id").alias("of")).agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    whole = whole.join(numbers, F.col("conv_id").eqNullSafe(F.col("of")))
    whole = whole.select("conv_id", F.coalesce("gaps", F.lit(0)).alias("gaps"), *FAULTS, F.array_join("pieces.initials", "").alias("initials"), F.array_join("pieces.symbols", "").alias("symbols"))
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in whole.schema if f.name not in ("initials", "symbols"))
    return whole.mapInArrow(_edit, f"{kept}, illegal long, cost long, audit string")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream conversations, each as a row with its edits and then its turns in order, and return the repaired turns."""
    names = {E.USER: "user", E.ASSISTANT: "assistant"}
    conversation, edits, at, state, turn = None, "", 0, E.START, 0
    out: list[tuple] = []

    def add(role: str, text: str) -> None:
        nonlocal turn
        out.append((conversation, turn, role, text))
        turn += 1

    def insert() -> None:
        """Put in the turns that are missing here."""
        nonlocal at, state
        while edits[at : at + 1] == E.INSERT:
            state, at = E.NEXT[state], at + 1
            add(names[state], "")

    schema = None
    for batch in batches:
        schema = pa.schema([batch.schema.field("conv_id"), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
        for conv_id, position, role, text in zip(*(batch.column(name) for name in ("conv_id", "position", "role", "text")), strict=True):
            if position.as_py() < 0:
                conversation, edits, at, state, turn = conv_id.as_py(), text.as_py(), 0, E.START, 0
                insert()
                continue
            edit, role = edits[at], role.as_py()
            at += 1
            if edit == E.KEEP:
                state = E.KEPT[state, role[0]]
                add(role, text.as_py())
            elif edit == E.REROLE:
                state = E.NEXT[state]
                add(names[state], text.as_py())
            insert()
        columns = zip(*out, strict=True) if out else ([], [], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
        out.clear()


def apply_edits(placed: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``turn`` (from 0), ``role``, ``text``. Each conversation is together and in order."""
    head = edits.select("conv_id", F.lit(-1).cast("long").alias("position"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = head.unionByName(placed.select("conv_id", "position", "role", "text")).repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return rows.mapInArrow(_apply, f"conv_id {placed.schema['conv_id'].dataType.simpleString()}, turn long, role string, text string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation, digest, schema = None, None, None
    for batch in batches:
        schema = pa.schema([batch.schema.field("conv_id"), ("repaired_sha256", pa.string())])
        done = []
        for conv_id, turn, role, text in zip(*batch.columns, strict=True):
            if turn.as_py() == 0:
                if digest:
                    done.append((conversation, digest.hexdigest()))
                conversation, digest = conv_id.as_py(), hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role.as_py()}:{text.as_py()}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], f.type) for i, f in enumerate(schema)], schema=schema)
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((conversation, digest.hexdigest()), schema, strict=True)], schema=schema)


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Repair all conversations of ``conv_id, turn, role, text`` rows with the least edits.

    A turn without text, or with the role and text of an earlier one, goes. The
    others stay, get the role user or assistant, or go, and empty turns are put
    in where one is missing, until the conversation has an optional system turn
    and then user and assistant turns in pairs (see ``turn_edits`` for costs).

    Turns follow their number, null first, then role and text. A null role or
    text counts as empty, a null ``conv_id`` is a conversation, repeated rows
    are repeated turns, an empty table gives an empty one, and other columns
    are ignored. A conversation of which nothing can stay has no rows.
    """
    placed = number_turns(turns)
    return apply_edits(placed, conversation_edits(placed))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What ``repaired_conversations`` finds and does in each conversation of the ``conv_id`` rows ``conversations``.

    Returns ``conv_id``; ``gaps``, the turn numbers missing between the first
    and the last; the number of ``blank``, ``duplicate`` and ``truncated``
    turns, each counted by its first fault; ``illegal``, the neighbours whose
    roles can't follow each other; ``cost`` and ``audit``, the edits; and
    ``repaired_sha256`` of the repaired ``role:text`` lines. Conversations
    without turns have zeros.
    """
    placed = number_turns(turns)
    edits = stored(conversation_edits(placed), "conversation-edits")
    # The digest takes the repaired turns as they come, so nothing may stand between the two.
    digests = apply_edits(placed, edits).mapInArrow(_digest, f"conv_id {placed.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")
    wanted = conversations.select(F.col("conv_id").alias("id")).distinct()
    found = wanted.join(edits, F.col("id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id")
    found = found.join(digests, F.col("id").eqNullSafe(F.col("conv_id")), "left")
    numbers = [F.coalesce(name, F.lit(0)).alias(name) for name in ("gaps", *FAULTS, "illegal", "cost")]
    return found.select(F.col("id").alias("conv_id"), *numbers, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(NOTHING)).alias("repaired_sha256"))
