"""Cheapest repairs of a conversation, looked up block by block (the method of the Four Russians).

A repaired conversation has the roles (system?) (user assistant)+, or no turns at all. Each turn is
kept (K), given the other role (R) or deleted (D), and empty turns may be inserted (I). What has been
put out so far is one of four states. For a place in the conversation, the cheapest cost of repairing
what follows, from each state, is a vector of four small numbers; less its least entry, only a few
different vectors occur at all. So for each block of BLOCK turns, known by their symbols, and each
vector after it, a table holds the vector before it and the state in which each state leaves the
block. A conversation is then read a block at a time: backward for the vectors,
forward for the states. Only then are blocks expanded, each from the vector after it, into the edits.
Edits that cost the same are told apart by their letters: the first in ASCII order is taken.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

BLOCK = 4
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

# States: nothing put out yet, after a system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
FINAL = (START, ASSISTANT)
AFTER_INSERT = np.array([USER, USER, ASSISTANT, USER])

# Symbols: the role by its initial, twice (whole, cut short), a turn that must go, and no turn at all.
ROLES = "sua"
OTHER = 3
MUST_GO, NOTHING = 8, 9
SYMBOLS = 10


def _kept(state: int, role: int) -> int | None:
    """The state after keeping a turn of a role, if the order of roles allows it."""
    if role == 0 and state == START:
        return SYSTEM
    if role == 1 and state != USER:
        return USER
    return ASSISTANT if role == 2 and state == USER else None


def _with_inserts(costs: tuple[int, ...]) -> tuple[int, ...]:
    for _ in range(3):
        costs = tuple(min(c, INSERT + costs[AFTER_INSERT[q]]) for q, c in enumerate(costs))
    return costs


def _choices(symbol: int, after: tuple[int, ...], state: int) -> list[tuple[int, str, int]]:
    """(cost of this edit and all that follows, letter, next state) of the ways to pass a turn."""
    found = [(DELETE + after[state], "D", state)]
    if symbol != MUST_GO:
        more = TRUNCATED * (symbol > OTHER)
        kept = _kept(state, symbol % 4)
        if kept is not None:
            found.append((more + after[kept], "K", kept))
        found.append((REROLE + more + after[AFTER_INSERT[state]], "R", AFTER_INSERT[state]))
    return found


@dataclass
class Tables:
    """For single turns and for blocks, by symbol or block, vector after it and entry state: the vector
    before it and the exit state; for turns also the letters of their edits. `vectors` starts with that
    after the last turn, and `ending` has the inserts that are still due there in each state."""

    vectors: list[tuple[int, ...]]
    before: np.ndarray
    leaves: np.ndarray
    edits: np.ndarray
    block_before: np.ndarray
    block_leaves: np.ndarray
    ending: np.ndarray


@cache
def tables() -> Tables:
    end = _with_inserts(tuple(0 if q in FINAL else 10**6 for q in range(4)))
    vectors, before, leaves, edits = [end], [], [], []
    k = 0
    while k < len(vectors):
        after = vectors[k]
        rows = [[], [], []]
        for symbol in range(SYMBOLS):
            if symbol == NOTHING:
                for row, value in zip(rows, (k, [0, 1, 2, 3], [""] * 4)):
                    row.append(value)
                continue
            costs = _with_inserts(tuple(min(_choices(symbol, after, q))[0] for q in range(4)))
            vector = tuple(c - min(costs) for c in costs)
            if vector not in vectors:
                vectors.append(vector)
            exits, letters = [], []
            for q in range(4):
                found, state = "", q
                while True:
                    ways = [*_choices(symbol, after, state), (INSERT + costs[AFTER_INSERT[state]], "I", AFTER_INSERT[state])]
                    letter, following = min((x, to) for c, x, to in ways if c == costs[state])
                    found, state = found + letter, int(following)
                    if letter != "I":
                        break
                exits.append(state)
                letters.append(found)
            for row, value in zip(rows, (vectors.index(vector), exits, letters)):
                row.append(value)
        for table, row in zip((before, leaves, edits), rows):
            table.append(row)
        k += 1
    single = [np.array(t).swapaxes(0, 1) for t in (before, leaves, edits)]
    block_before, block_leaves = single[:2]
    every = np.arange(len(vectors))
    for _ in range(BLOCK - 1):  # one more turn in front
        first, rest = (x.ravel() for x in np.meshgrid(np.arange(SYMBOLS), np.arange(len(block_before)), indexing="ij"))
        middle = block_before[rest]
        through = single[1][first[:, None], middle]
        block_before, block_leaves = single[0][first[:, None], middle], block_leaves[rest[:, None, None], every[None, :, None], through]
    ending = []
    for q in range(4):
        found = ""
        while q not in FINAL:
            found, q = found + "I", int(AFTER_INSERT[q])
        ending.append(found)
    return Tables(vectors, *single, block_before, block_leaves, np.array(ending))


def _blocks(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols in rows of BLOCK, filled up with NOTHING at the front, and each row's number."""
    filled = np.concatenate([np.full(-len(symbols) % BLOCK, NOTHING, np.int64), symbols]).reshape(-1, BLOCK)
    return filled, filled @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1)


def summary(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What a stretch of turns does to any vector after it: the vector before it, and the state in
    which each state leaves it."""
    t = tables()
    _, blocks = _blocks(symbols)
    vector = np.arange(len(t.vectors))
    after = np.empty((len(blocks), len(vector)), np.int64)
    for k in range(len(blocks) - 1, -1, -1):
        after[k] = vector
        vector = t.block_before[blocks[k], vector]
    state = np.tile(np.arange(4), (len(vector), 1))
    for block, known in zip(blocks, after):
        state = t.block_leaves[block, known[:, None], state]
    return vector, state


def repairs(symbols: np.ndarray, bounds: np.ndarray, entry: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters for each turn (with inserts before it), the state before each, and the last states.

    Turns of several stretches come in a row, parted by `bounds`; `entry` and `after` have each
    stretch's state before it and vector after it. All stretches advance together, a block at a time.
    """
    t = tables()
    sizes = np.diff(bounds)
    counts = -(-sizes // BLOCK)
    first = np.concatenate([[0], np.cumsum(counts)])
    filled = np.full((first[-1], BLOCK), NOTHING, np.int64)
    stretch = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(symbols)) - bounds[stretch] + (first[stretch + 1] * BLOCK - sizes[stretch])
    filled.ravel()[place] = symbols
    number = filled @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1)
    vector, known = after.copy(), np.zeros(len(number), np.int64)
    by_length = np.argsort(-counts, kind="stable")
    longest = int(counts.max(initial=0))
    alive = np.searchsorted(-counts[by_length], -np.arange(1, longest + 1), "right")
    for k in range(longest):  # from the last block of each stretch back
        now = by_length[: alive[k]]
        block = first[now + 1] - 1 - k
        known[block] = vector[now]
        vector[now] = t.block_before[number[block], vector[now]]
    state, entered = entry.copy(), np.zeros(len(number), np.int64)
    for k in range(longest):
        now = by_length[: alive[k]]
        block = first[now] + k
        entered[block] = state[now]
        state[now] = t.block_leaves[number[block], known[block], state[now]]
    behind = np.empty((len(number), BLOCK), np.int64)
    for k in range(BLOCK - 1, -1, -1):  # expand every block backward, then trace it
        behind[:, k] = known
        known = t.before[filled[:, k], known]
    letters, states = np.empty((len(number), BLOCK), t.edits.dtype), np.empty((len(number), BLOCK), np.int64)
    for k in range(BLOCK):
        states[:, k] = entered
        letters[:, k] = t.edits[filled[:, k], behind[:, k], entered]
        entered = t.leaves[filled[:, k], behind[:, k], entered]
    return letters.ravel()[place], states.ravel()[place], state
