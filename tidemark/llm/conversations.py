"""Repair of damaged conversations with the cheapest edits, found turn by turn for runs of equal turns.

A repaired conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Keeping a turn is free, giving it another role or adding
an empty turn costs 3, deleting it 4; a kept turn that breaks off costs 3 more.
Blank and repeated turns must go.

To the search, a turn is a symbol: the first letter of its role and its fault. Equal
symbols in a row are one run. From the end of the conversation to its start, the
costs of finishing from each state are taken over a whole run by min-plus products
with cached powers of the symbol's transitions. The edits are then read off from the
start, halving each run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.words import frees_memory, small_batches

FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
WHITE_SPACE = " \t\n\x0b\x0c\r"
RELABEL, DELETE, INSERT, BROKEN_OFF = 3, 4, 3, 3

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
STATES = range(4)
AFTER = {"s": 1, "u": 2, "a": 3}
ADDED = [("user", 2), ("user", 2), ("assistant", 3), ("user", 2)]  # the turn that each state can go on with
COMPLETE = (0, 3)
NEVER = 1 << 60
LEGAL = {"su", "ua", "au"}

Costs = tuple[int, int, int, int]


def next_state(state: int, letter: str) -> int | None:
    """The state after a turn whose role starts with the letter; None if it can't come here."""
    if letter == "s":
        return 1 if state == 0 else None
    to = ADDED[state][1]
    return to if AFTER.get(letter) == to else None


def edits_of(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """The edits that take in a turn from a state: letter, cost, next state."""
    letter, fault = symbol[:-1], int(symbol[-1])
    found = [("D", DELETE, state)]
    if fault in (FINE, TRUNCATED):
        extra = BROKEN_OFF if fault == TRUNCATED else 0
        kept = next_state(state, letter)
        if kept is not None:
            found.append(("K", extra, kept))
        found.append(("R", RELABEL + extra, ADDED[state][1]))
    return found


@lru_cache(maxsize=1 << 12)
def transitions(symbol: str, power: int) -> tuple[Costs, ...]:
    """Least costs from each state to each other over 2**power turns of the symbol, with turns added before them."""
    if power:
        half = transitions(symbol, power - 1)
        return tuple(tuple(min(min(half[a][b] + half[b][c] for b in STATES), NEVER) for c in STATES) for a in STATES)
    rows = []
    for start in STATES:
        costs, state, added = [NEVER] * 4, start, 0
        for _ in range(3):  # after two added turns the states repeat
            for _, cost, to in edits_of(symbol, state):
                costs[to] = min(costs[to], added + cost)
            state, added = ADDED[state][1], added + INSERT
        rows.append(tuple(costs))
    return tuple(rows)


@lru_cache(maxsize=1 << 16)
def before(symbol: str, power: int, costs: Costs) -> tuple[int, Costs]:
    """The costs to the end before 2**power turns, from those after them: their least, and the rest above it."""
    found = [min(row[to] + costs[to] for to in STATES) for row in transitions(symbol, power)]
    return min(found), tuple(x - min(found) for x in found)


def before_run(symbol: str, length: int, costs: Costs) -> tuple[int, Costs]:
    total = 0
    for power in range(length.bit_length()):
        if length >> power & 1:
            least, costs = before(symbol, power, costs)
            total += least
    return total, costs


@lru_cache(maxsize=1 << 16)
def cheapest_edits(symbol: str, state: int, after: Costs) -> tuple[str, int]:
    """The edits of one turn, added turns first, and the state after it; among equally cheap ones the first by letter."""
    least, costs = before(symbol, 0, after)
    letters = ""
    while True:
        options = edits_of(symbol, state) + [("I", INSERT, ADDED[state][1])]
        left = {letter: cost + (least + costs[to] if letter == "I" else after[to]) for letter, cost, to in options}
        letter = min(x for x in left if left[x] == least + costs[state])
        letters += letter
        state = next(to for x, _, to in options if x == letter)
        if letter != "I":
            return letters, state


AT_END: Costs = tuple(0 if state in COMPLETE else (3 - state) * INSERT for state in STATES)


class Plan:
    """The cheapest edits of one conversation: symbols are added in order, edits are then read in order.

    Keeps a few bytes for each run, never texts.
    """

    def __init__(self) -> None:
        self.symbols: list[str] = []
        self.lengths: list[int] = []

    def add(self, symbol: str) -> None:
        if self.symbols and self.symbols[-1] == symbol:
            self.lengths[-1] += 1
        else:
            self.symbols.append(symbol)
            self.lengths.append(1)

    def solve(self) -> int:
        """The least cost; keeps what is left to pay after each run."""
        total, costs, self.after = 0, AT_END, []
        for symbol, length in zip(reversed(self.symbols), reversed(self.lengths)):
            self.after.append(costs)
            least, costs = before_run(symbol, length, costs)
            total += least
        self.after.reverse()
        return total + costs[0]

    def edits(self) -> Iterator[tuple[str, int]]:
        """For each turn its edits and the state before them; in the end the turns added after the last one."""
        state = 0
        for symbol, length, after in zip(self.symbols, self.lengths, self.after):
            parts = [(length, after)]
            while parts:
                size, costs = parts.pop()
                if size > 1:
                    rest = size // 2
                    parts += [(rest, costs), (size - rest, before_run(symbol, rest, costs)[1])]
                    continue
                letters, to = cheapest_edits(symbol, state, costs)
                yield letters, state
                state = to
        yield ("I" * (3 - state) if state not in COMPLETE else ""), state


def repaired_turns(letters: str, state: int, role: str, text: str) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of the turns that one turn's edits leave."""
    for letter in letters:
        added, to = ADDED[state]
        if letter == "I":
            yield letter, added, ""
            state = to
        elif letter != "D":
            yield letter, role if letter == "K" else added, text


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Every turn twice, sorted by conversation: first all turns without their texts, then all with them.

    So the edits are known before the texts come, and a conversation of any size can
    be repaired while it is read. One shuffle serves the order and the repeats.
    """
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = rows.repartition("conv_id").withColumn("at", F.row_number().over(in_order))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("at")) > 1
    written = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(written == "", BLANK).when(seen, DUPLICATE)
             .when(~F.right(written, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(FINE))
    rows = rows.select("conv_id", "at", "turn", "role", "text", fault.alias("fault"))
    passes = F.array(F.struct(F.lit(False).alias("texts"), F.lit(None).cast("string").alias("text")),
                     F.struct(F.lit(True).alias("texts"), "text"))
    return (rows.select("conv_id", "at", "turn", "role", "fault", F.inline(passes))
            .sortWithinPartitions("conv_id", "texts", "at"))


class Conversation:
    """What is known of one conversation while its turns are read."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.plan, self.edits = conv_id, Plan(), None
        self.counts = [0] * 4
        self.illegal = self.turns = 0
        self.letter = self.first = self.last = None

    def see(self, turn: int | None, role: str, fault: int) -> None:
        letter = role[:1] if role[:1] in AFTER else "?"
        self.illegal += self.letter is not None and self.letter + letter not in LEGAL
        self.letter = letter
        self.counts[fault] += 1
        self.plan.add(f"{letter}{fault}")
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1

    def gaps(self) -> int:
        return self.last - self.first + 1 - self.turns if self.turns else 0


def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Conversation, str, Iterator[tuple[str, str, str]], bool]]:
    """For each turn, and each end of a conversation: the conversation, its edits, the turns they leave, whether it ends."""
    now = None
    for batch in small_batches(batches):
        columns = [batch[name].to_pylist() for name in ("conv_id", "turn", "role", "fault", "texts", "text")]
        for conv_id, turn, role, fault, texts, text in zip(*columns):
            if now is None or conv_id != now.conv_id:
                if now is not None:
                    letters, state = next(now.edits)
                    yield now, letters, repaired_turns(letters, state, "", ""), True
                now = Conversation(conv_id)
            if not texts:
                now.see(turn, role, fault)
                continue
            if now.edits is None:
                now.cost, now.edits = now.plan.solve(), now.plan.edits()
            letters, state = next(now.edits)
            yield now, letters, repaired_turns(letters, state, role, text), False
    if now is not None:
        letters, state = next(now.edits)
        yield now, letters, repaired_turns(letters, state, "", ""), True


def batches_of(rows: Iterator[tuple], schema: pa.Schema, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about ``size`` bytes of text."""
    kept, weight = [], 0
    for row in rows:
        kept.append(row)
        weight += 64 + sum(len(x) for x in row if isinstance(x, str))
        if weight > size:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*kept), schema)], schema=schema)
            kept, weight = [], 0
    if kept:
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*kept), schema)], schema=schema)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, position (from 0), edit (K, R or I), role, text.

    ``conversations`` has the columns conv_id, turn, role and text. Turns are taken in
    ascending order, those without a number first; equal numbers by role and text. Of
    equally cheap repairs the one whose edits come first by letter is taken.

    Odd input: a null role or text counts as empty; a role that is neither system, user
    nor assistant by its first letter must change or go. A repeated row is a repeated
    turn. Rows without conv_id are one conversation. Other columns are ignored.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
                        ("text", pa.string())])

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            position = 0
            for conversation, _, turns, ends in repaired(batches):
                for edit, role, text in turns:
                    yield conversation.conv_id, position, edit, role, text
                    position += 1
                position = 0 if ends else position

        yield from batches_of(rows(), schema)

    return ordered_turns(conversations).mapInArrow(run, "conv_id long, position long, edit string, role string, text string")


def repair_reports(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, what the repair costs, the edits, and a digest of the repaired turns.

    gaps counts the missing turn numbers; blank, duplicate and truncated the turns by
    their first fault; illegal the neighbouring turns whose roles can't follow each
    other. audit holds the edits in order: K keep, R other role, D delete, I add.
    repaired_sha256 is taken over the repaired ``role:text``, joined by line feeds. Odd
    input is handled as in ``repair_conversations``.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in names), ("audit", pa.string()),
                        ("repaired_sha256", pa.string())])

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            digest, audit, gap = hashlib.sha256(), [], b""
            for conversation, letters, turns, ends in repaired(batches):
                audit.append(letters)
                for _, role, text in turns:
                    digest.update(gap + f"{role}:{text}".encode())
                    gap = b"\n"
                if ends:
                    yield (conversation.conv_id, conversation.gaps(), *conversation.counts[1:], conversation.illegal,
                           conversation.cost, "".join(audit), digest.hexdigest())
                    digest, audit, gap = hashlib.sha256(), [], b""

        yield from batches_of(rows(), schema)

    return ordered_turns(conversations).mapInArrow(
        run, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
             "repaired_sha256 string")
