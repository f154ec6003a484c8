"""The cheapest edits that bring the turns of a conversation into a legal order.

A legal conversation is empty, or has an optional system turn and then user
and assistant turns in pairs. Each turn is one symbol: the first letter of its
role, in upper case if its text is cut off, or ``x`` if it has to go.

For each state of a partly read conversation, a vector tells what the rest
costs. Only few vectors differ by more than a constant, so a table tells for
each of them and for each block of symbols which vector stands before the
block, and by how much it is higher. A conversation is read from its end, one
lookup for each block; blocks are then expanded in turn to find the edits.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import product

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
CUT_OFF_COST = 1
MUST_GO = "x"
SYMBOLS = "suaoSUAOx"
BLOCK = 3

# States: nothing read, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a user or assistant turn leads that is put where it fits.
NEXT = (USER, USER, ASSISTANT, USER)
#: Where a turn leads that stays as it is.
KEPT = {(START, "s"): SYSTEM, (USER, "a"): ASSISTANT, **{(state, "u"): USER for state in (START, SYSTEM, ASSISTANT)}}

Vector = tuple[int, int, int, int]
#: A conversation may end before its first turn or after an assistant turn; else turns are missing.
END: Vector = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)


def choices(symbol: str, state: int, after: Vector) -> list[tuple[str, int, int]]:
    """Ways to deal with a turn: the edit, the state that it leads to, and what it costs with all that follows."""
    found = [(DELETE, state, COSTS[DELETE] + after[state])]
    if symbol != MUST_GO:
        stays = CUT_OFF_COST * symbol.isupper()
        if (kept := KEPT.get((state, symbol.lower()))) is not None:
            found.append((KEEP, kept, stays + after[kept]))
        found.append((REROLE, NEXT[state], COSTS[REROLE] + stays + after[NEXT[state]]))
    return found


def before(symbol: str, after: Vector) -> Vector:
    """The vector before a turn, from the one after it."""
    costs = [min(cost for _, _, cost in choices(symbol, state, after)) for state in range(4)]
    for _ in range(3):  # missing turns can be put in first, at most three until a state repeats
        costs = [min(cost, COSTS[INSERT] + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def lowered(vector: Vector) -> tuple[Vector, int]:
    """The vector with 0 as its least cost, and what was taken off."""
    least = min(vector)
    return tuple(cost - least for cost in vector), least


@lru_cache(maxsize=1)
def block_table() -> dict[tuple[Vector, str], tuple[Vector, int]]:
    """For each vector that can occur and each block (or shorter run) of symbols: the vector before it and the cost on top."""
    table: dict[tuple[Vector, str], tuple[Vector, int]] = {}
    found = [END]
    for vector in found:  # grows while new vectors turn up
        for symbol in SYMBOLS:
            table[vector, symbol] = lowered(before(symbol, vector))
            if table[vector, symbol][0] not in found:
                found.append(table[vector, symbol][0])
    for length in range(2, BLOCK + 1):
        for vector in found:
            for block in map("".join, product(SYMBOLS, repeat=length)):
                later, cost = table[vector, block[1:]]
                first, more = table[later, block[0]]
                table[vector, block] = first, cost + more
    return table


@lru_cache(maxsize=1 << 17)
def expand(block: str, state: int, after: Vector) -> tuple[str, int]:
    """The edits for a block that starts in ``state``, and the state after it.

    Of equally cheap edits the alphabetically first are taken. A letter fixes
    the next state, so taking the first letter that stays cheapest is enough.
    """
    vectors = [after]
    for symbol in reversed(block):
        vectors.append(before(symbol, vectors[-1]))
    vectors.reverse()
    edits = ""
    for i, symbol in enumerate(block):
        edit = INSERT
        while edit == INSERT:
            here = vectors[i]
            ways = [*choices(symbol, state, vectors[i + 1]), (INSERT, NEXT[state], COSTS[INSERT] + here[NEXT[state]])]
            edit, state, _ = min(way for way in ways if way[2] == here[state])
            edits += edit
    return edits, state


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """The least cost of a legal conversation, and the edits in order, one letter for each turn and each inserted turn."""
    table = block_table()
    cuts = [*range(len(symbols) % BLOCK, len(symbols) + 1, BLOCK)]
    blocks = [symbols[: cuts[0]]] * (cuts[0] > 0) + [symbols[a : a + BLOCK] for a in cuts[:-1]]
    vector, cost, after = END, 0, []
    for block in reversed(blocks):
        after.append(vector)
        vector, more = table[vector, block]
        cost += more
    cost += vector[START]
    state, edits = START, []
    for block in blocks:
        letters, state = expand(block, state, after.pop())
        edits.append(letters)
    return cost, "".join(edits) + INSERT * (END[state] // COSTS[INSERT])
