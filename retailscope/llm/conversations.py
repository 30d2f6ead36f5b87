"""Repair of the turns of conversations at the least cost.

A conversation should be an optional system turn, then user and assistant
turns in alternation, ending with the assistant. Turns may be kept, given the
other role or deleted, and empty turns inserted; blank and repeated turns have
to go, and turns that break off are dear to keep.

The cheapest repair is an alignment with a small automaton: four costs, one per
state, are carried over the turns from the last to the first. Their differences
are bounded, so only a few dozen cost vectors exist once the smallest cost is
taken out. As in the method of the Four Russians, the transition of every such
vector over every possible block of turns is computed beforehand, and a
conversation is processed one block at a time by lookup. To read the edits off,
every block is expanded again backward from the vector at its end, which gives
the exact cost of each alternative, so that ties are broken as they should.

All turns of a conversation go to one task, which reads them twice: first one
byte per turn, then the texts, one after the other. Memory therefore holds a
few bytes per turn and never a conversation's texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from retailscope.llm.common import map_batches, slices

BLOCK = 4
RETYPE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
WHITE = " \t\n\x0b\f\r"

# States: nothing yet (0), after the system turn (1), a user (2) and an assistant turn (3).
NEXT = (2, 2, 3, 2)
FINISH = (0, 2 * INSERT, INSERT, 0)
KEEPS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ROLES = {2: "user", 3: "assistant"}
INITIALS = "sua?"
DROPPED = 8  # symbols 0 to 3 are initials, 4 to 7 those of turns that break off
SYMBOLS = 9


def moves(symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits of one turn: initial, cost and next state, in the order of the initials."""
    yield "D", DELETE, state
    if symbol != DROPPED:
        extra = BROKEN_OFF if symbol >= 4 else 0
        kept = KEEPS[state].get(INITIALS[symbol % 4])
        if kept is not None:
            yield "K", extra, kept
        yield "R", RETYPE + extra, NEXT[state]


def before(symbol: int, after: tuple) -> tuple:
    """The cost from each state on, with one more turn in front."""
    costs = [min(cost + after[to] for _, cost, to in moves(symbol, state)) for state in range(4)]
    for _ in range(2):  # inserted turns lead on from state to state
        costs = [min(c, INSERT + costs[to]) for c, to in zip(costs, NEXT)]
    return tuple(costs)


def edits_of(symbol: int, costs: tuple, after: tuple, state: int) -> tuple[str, int]:
    """The first of the cheapest edits in alphabetical order up to this turn's own, and the next state."""
    letters = ""
    while True:
        options = [(letter, to) for letter, cost, to in moves(symbol, state) if cost + after[to] == costs[state]]
        if INSERT + costs[NEXT[state]] == costs[state]:
            options.append(("I", NEXT[state]))
        letter, state = min(options)
        letters += letter
        if letter != "I":
            return letters, state


@lru_cache(maxsize=1)
def tables() -> tuple[list, list, list, np.ndarray, np.ndarray]:
    """Vectors by number, one turn's transitions and edits, and the block tables.

    Vector 0 is the end of a conversation. ``step[symbol][v]`` is the number
    of the vector in front of it and the cost taken out.
    """
    vectors, number = [FINISH], {FINISH: 0}
    step, edits = [[] for _ in range(SYMBOLS)], [[] for _ in range(SYMBOLS)]
    for after in vectors:  # grows until no new vector turns up
        for symbol in range(SYMBOLS):
            costs = before(symbol, after)
            least = min(costs)
            normal = tuple(c - least for c in costs)
            if normal not in number:
                number[normal] = len(vectors)
                vectors.append(normal)
            step[symbol].append((number[normal], least))
            edits[symbol].append([edits_of(symbol, costs, after, state) for state in range(4)])
    to, cost = (np.array([[s[part] for s in row] for row in step]) for part in (0, 1))
    block_to, block_cost = np.arange(len(vectors))[None, :], np.zeros((1, len(vectors)), int)
    for _ in range(BLOCK):  # one more turn in front of every block
        block_cost = np.concatenate([block_cost + cost[s][block_to] for s in range(SYMBOLS)])
        block_to = np.concatenate([to[s][block_to] for s in range(SYMBOLS)])
    return vectors, step, edits, block_to, block_cost


def repair(symbols: bytes) -> tuple[str, int]:
    """The initials of the cheapest edits of a conversation (ties: first in ASCII order), and their cost."""
    vectors, step, edits, block_to, block_cost = tables()
    rest = len(symbols) % BLOCK
    blocks = np.frombuffer(symbols, np.uint8)[rest:].reshape(-1, BLOCK) @ SYMBOLS ** np.arange(BLOCK)[::-1]
    at, total, ends = 0, 0, []
    for block in blocks[::-1].tolist():
        ends.append(at)
        total += int(block_cost[block, at])
        at = int(block_to[block, at])
    ends.append(at)
    for symbol in reversed(symbols[:rest]):
        at, cost = step[symbol][at]
        total += cost

    state, letters = 0, []
    for start in range(rest - BLOCK, len(symbols), BLOCK):
        part, behind = symbols[max(start, 0):start + BLOCK], [ends.pop()]
        for symbol in reversed(part):
            behind.append(step[symbol][behind[-1]][0])
        for symbol, after in zip(part, behind[-2::-1]):
            found, state = edits[symbol][after][state]
            letters.append(found)
    return "".join(letters) + "I" * (FINISH[state] // INSERT), total + vectors[at][0]


def repaired(turns: Iterator[tuple[str, str]], letters: str) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of every turn that is left or inserted."""
    state, rows = 0, iter(turns)
    for letter in letters:
        role, text = (None, "") if letter == "I" else next(rows)
        if letter == "D":
            continue
        state = KEEPS[state][role[:1]] if letter == "K" else NEXT[state]
        yield letter, role if letter == "K" else ROLES[state], text


def _in_order(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Every turn twice, sorted by conversation: first all faults, then all texts."""
    rows = turns.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"),
                        F.col(role).alias("role"), F.col(text).alias("text")).repartition("key")
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    end = F.substring(F.rtrim("text", F.lit(WHITE)), -1, 1)
    letter = F.substring("role", 1, 1)
    initial = F.when(letter == "s", 0).when(letter == "u", 1).when(letter == "a", 2).otherwise(3)
    fault = (F.when(F.coalesce(end, F.lit("")) == "", BLANK).when(F.col("copy") > 1, DUPLICATE)
             .when(~end.isin(".", "!", "?"), TRUNCATED).otherwise(0))
    marked = (rows.withColumn("place", F.row_number().over(Window.partitionBy("key").orderBy(*order)))
              .withColumn("copy", F.row_number().over(Window.partitionBy("key", "role", "text").orderBy("place")))
              .withColumn("initial", initial).withColumn("fault", fault))
    faults = F.struct(F.lit(0).alias("pass"), "turn", "initial", "fault",
                      F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"))
    texts = F.struct(F.lit(1).alias("pass"), "turn", "initial", "fault", "role", "text")
    return (marked.select("key", "place", F.explode(F.array(faults, texts)).alias("row")).select("key", "place", "row.*")
            .sortWithinPartitions("key", "pass", "place"))


class Conversation:
    """What the first pass over a conversation's turns finds, and the repair that follows from it."""

    def __init__(self, key):
        self.key, self.symbols, self.faults = key, bytearray(), [0] * 4
        self.low = self.high = None
        self.numbers = self.illegal = 0
        self.initial = ""

    def add(self, turn: int | None, initial: int, fault: int) -> None:
        self.faults[fault] += 1
        self.symbols.append(DROPPED if fault in (BLANK, DUPLICATE) else initial + 4 * (fault == TRUNCATED))
        letter = INITIALS[initial]
        self.illegal += bool(self.initial) and self.initial + letter not in ("su", "ua", "au")
        self.initial = letter
        if turn is not None:  # turns come in ascending order
            self.low = turn if self.low is None else self.low
            self.numbers += turn != self.high
            self.high = turn

    @property
    def gaps(self) -> int:
        return 0 if self.low is None else self.high - self.low + 1 - self.numbers


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Conversation, Iterator[tuple[str, str]]]]:
    """Each conversation after its first pass, with its roles and texts as they are read."""
    rows = (row for batch in batches for part in slices(batch) for row in zip(*(c.to_pylist() for c in part.columns)))
    row = next(rows, None)
    while row is not None:
        found = Conversation(row[0])
        while row[2] == 0:  # the second pass follows
            found.add(*row[3:6])
            row = next(rows)

        def texts() -> Iterator[tuple[str, str]]:
            nonlocal row
            for _ in found.symbols:
                yield row[6], row[7]
                row = next(rows, None)

        left = texts()
        yield found, left
        for _ in left:  # deleted turns at the end
            pass


def repair_turns(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """The turns of every conversation after its cheapest repair.

    Returns the conversation's ``key``, ``place`` (from 1), ``edit`` (``K``
    kept, ``R`` given the other role, ``I`` inserted), ``role`` and ``text``.
    A conversation of which nothing is left has no rows. See
    ``repair_report`` for the rules.
    """
    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for found, texts in _conversations(batches):
            letters, _ = repair(bytes(found.symbols))
            for place, (letter, name, body) in enumerate(repaired(texts, letters), 1):
                held.append((found.key, place, letter, name, body))
                size += len(body) + 50
                if size > 4 << 20:
                    yield _batch(held, fields)
                    held, size = [], 0
        if held:
            yield _batch(held, fields)

    fields = (turns.select(F.col(key), F.lit(1).cast("long").alias("place"), F.lit("K").alias("edit"),
                           F.lit("").alias("role"), F.lit("").alias("text")).schema)
    return map_batches(_in_order(turns, key, turn, role, text), edited, fields)


def repair_report(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """Faults and cheapest repair of every conversation of ``turns``.

    Turns are taken by ``turn`` (NULL first), equal ones by role and text. A
    turn is *blank* without a visible character, a *duplicate* if role and
    text came before, and *truncated* if its last visible character is none
    of ``.!?``; its first fault counts. Blank turns and duplicates are
    deleted (2). Others are kept, given the role ``user`` or ``assistant``
    (1) or deleted (2); truncated ones cost 5 more unless deleted, an
    inserted empty turn costs 5. The roles' initials then read
    ``(s?(ua)+)?``. A NULL or unknown role is never kept, a NULL text is
    blank. A NULL key is a conversation of its own; other columns play no
    part; no turns give no rows.

    Returns the ``key``, ``gaps`` (missing numbers between the lowest and
    highest turn), ``blank``, ``duplicate``, ``truncated``, ``illegal``
    (neighbours out of turn before the repair), ``cost``, ``audit`` (the
    initials of Keep, Rerole, Delete and Insert in order; of equally cheap
    repairs the first in ASCII order) and ``repaired_sha256`` (of the
    repaired turns as ``role:text``, joined by line feeds).
    """
    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for found, texts in _conversations(batches):
            letters, cost = repair(bytes(found.symbols))
            digest, joint = hashlib.sha256(), ""
            for _, name, body in repaired(texts, letters):
                digest.update(f"{joint}{name}:{body}".encode())
                joint = "\n"
            held.append((found.key, found.gaps, *found.faults[1:], found.illegal, cost, letters, digest.hexdigest()))
            if len(held) == 4096:
                yield _batch(held, fields)
                held = []
        if held:
            yield _batch(held, fields)

    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    fields = turns.select(F.col(key), *[F.lit(0).cast("long").alias(c) for c in counts],
                          F.lit("").alias("audit"), F.lit("").alias("repaired_sha256")).schema
    return map_batches(_in_order(turns, key, turn, role, text), reported, fields)


def _batch(rows: list[tuple], fields) -> pa.RecordBatch:
    schema = to_arrow_schema(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
