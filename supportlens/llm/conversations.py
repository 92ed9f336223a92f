"""Repairs the order of roles in conversations by the cheapest edits.

A repaired conversation is empty, or has an optional system turn and then user
and assistant turns in alternation, an assistant's last. Turns can be kept, given the other role,
deleted, or inserted without text. Blank turns and copies of earlier turns have
to be deleted; keeping one that breaks off before its end costs extra.

Each turn is a symbol of role and fault. The costs to finish from each state of
the grammar are a vector, and a symbol turns the vector after it into the one
before it (a min-plus product). Equal symbols in a row are one run, which is
passed with cached powers of two of its matrix. Going forward again, the
choices that reach the least cost are unrolled.

Spark sorts the turns of a conversation, and tasks read them one batch after
another: once to plan the edits, once more to apply them. A task keeps a byte a
turn and a digest for each distinct turn, never the texts of a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type

SPACES = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
#: What is counted for each conversation.
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_BATCH_SIZE = 1 << 20
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

# States of the grammar: nothing yet, after system, after user, after assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The state that a user or assistant turn leads to, by the one before it.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_END = (0, 2 * INSERT, INSERT, 0)
# A symbol is 4 * role + fault, with roles by their initials and faults in this order.
_INITIALS = "sua"
_SOUND, _CUT, _BLANK, _COPY = range(4)
_FAR = 1 << 40
# How a turn is changed: deleted, kept, given the role user or assistant; or such a turn is inserted before it.
_GIVEN, _INSERTED = {_USER: "u", _ASSISTANT: "a"}, {_USER: "U", _ASSISTANT: "A"}
_ROLES = {"u": "user", "a": "assistant", "U": "user", "A": "assistant"}


def _choices(symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) for one turn, in the order of the edits' names: Delete, Keep, Rerole."""
    role, fault = divmod(symbol, 4)
    yield "D", DELETE, state
    if fault in (_SOUND, _CUT):
        extra = TRUNCATED if fault == _CUT else 0
        keeps = _SYSTEM if state == _START and role == 0 else _NEXT[state] if _NEXT[state] == role + 1 else None
        if keeps is not None:
            yield "K", extra, keeps
        yield _GIVEN[_NEXT[state]], REROLE + extra, _NEXT[state]


def _product(left: tuple, right: tuple) -> tuple:
    columns = tuple(zip(*right))
    return tuple(tuple(min(map(sum, zip(row, column))) for column in columns) for row in left)


@lru_cache(None)
def _power(symbol: int, k: int) -> tuple:
    """Least costs between states over 2**k turns of one symbol, with insertions before each."""
    if k:
        half = _power(symbol, k - 1)
        return _product(half, half)
    matrix = [[_FAR] * 4 for _ in range(4)]
    for state in range(4):
        reached, paid = state, 0
        for _ in range(4):
            for _, cost, then in _choices(symbol, reached):
                matrix[state][then] = min(matrix[state][then], paid + cost)
            reached, paid = _NEXT[reached], paid + INSERT
    return tuple(map(tuple, matrix))


@lru_cache(100_000)
def _before(symbol: int, n: int, after: tuple) -> tuple[tuple, int]:
    """Costs to finish before a run of ``n`` turns, less their least, and that least."""
    for k in range(n.bit_length()):
        if n >> k & 1:
            after = tuple(min(map(sum, zip(row, after))) for row in _power(symbol, k))
    least = min(after)
    return tuple(cost - least for cost in after), least


@lru_cache(10_000)
def _unroll(symbol: int, n: int, state: int, after: tuple) -> tuple[str, int]:
    """The edits of a run from ``state`` on, first in the alphabet among the cheapest, and the state they end in."""
    if n > 1:
        middle, _ = _before(symbol, n // 2, after)
        first, state = _unroll(symbol, n - n // 2, state, middle)
        second, state = _unroll(symbol, n // 2, state, after)
        return first + second, state
    costs, least = _before(symbol, 1, after)
    edits = ""
    while True:
        left = costs[state] + least
        delete, *others = _choices(symbol, state)
        if delete[1] + after[state] == left:
            return edits + "D", state
        if INSERT + costs[_NEXT[state]] + least == left:
            state = _NEXT[state]
            edits += _INSERTED[state]
            continue
        return next((edits + edit, then) for edit, cost, then in others if cost + after[then] == left)


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """Cost and edits that repair a conversation; ties go to the audit that sorts first."""
    runs = [(symbol, sum(1 for _ in same)) for symbol, same in groupby(symbols)]
    after, cost, vectors = _END, 0, []
    for symbol, n in reversed(runs):
        vectors.append(after)
        after, least = _before(symbol, n, after)
        cost += least
    state, edits, cost = _START, [], cost + after[_START]
    for (symbol, n), after in zip(runs, reversed(vectors)):
        done, state = _unroll(symbol, n, state, after)
        edits.append(done)
    while _END[state]:
        state = _NEXT[state]
        edits.append(_INSERTED[state])
    return cost, "".join(edits)


def _illegal(symbols: bytes) -> int:
    """Neighbours whose roles may not follow each other."""
    roles = symbols.translate(bytes((_INITIALS + "?")[s // 4 % 4].encode()[0] for s in range(256)))
    return max(0, len(roles) - 1) - sum(roles.count(pair) for pair in (b"su", b"ua", b"au"))


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, itemgetter(0))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(value) for value in row if isinstance(value, str))
        if size > _BATCH_SIZE:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _turns(conversations: DataFrame) -> DataFrame:
    text = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), *text)


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with it, and the cheapest edits.

    Reads conv_id, turn, role and text; NULL roles and texts count as one space.
    Turns go in ascending order, those without a number first, and equal numbers by
    role and text. A turn's first fault counts: blank, duplicate (role and text of an
    earlier turn), truncated (its last character ends no sentence). ``gaps`` counts
    missing turn numbers, ``illegal`` neighbours whose roles may not follow each
    other. ``edits`` has one letter an edit, see ``audit``. An empty table gives no row.
    """
    seen = F.rtrim("text", F.lit(SPACES))
    fault = F.when(seen == "", _BLANK).when(F.right(seen, F.lit(1)).isin(*SENTENCE_ENDS), _SOUND).otherwise(_CUT)
    # The place of the initial in "sua", else (or without a role) the number after the last.
    role = F.when(F.col("role") == "", 3).otherwise((F.position(F.left("role", F.lit(1)), F.lit(_INITIALS)) + 3) % 4)
    content = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    turns = _in_order(_turns(conversations)).select("conv_id", "turn", (4 * role + fault).alias("symbol"), content.alias("content"))

    def plan(rows: Iterator[tuple]) -> tuple:
        symbols, contents, numbers = bytearray(), set(), 0
        first = last = None
        for _, turn, symbol, content in rows:
            if turn is not None and turn != last:
                numbers, last = numbers + 1, turn
                first = turn if first is None else first
            if content in contents and symbol % 4 != _BLANK:
                symbol += _COPY - symbol % 4
            contents.add(content)
            symbols.append(symbol)
        symbols = bytes(symbols)
        counts = [sum(symbols.count(4 * role + fault) for role in range(4)) for fault in (_BLANK, _COPY, _CUT)]
        gaps = last - first + 1 - numbers if numbers else 0
        return gaps, *counts, _illegal(symbols), *cheapest_edits(symbols)

    def plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((conv, *plan(rows)) for conv, rows in _by_conversation(batches)), schema)

    id_type = turns.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(id_type)), *((c, pa.int64()) for c in COUNTS), ("edits", pa.string())])
    columns = ", ".join(f"{c} long" for c in COUNTS)
    return turns.mapInArrow(plans, f"conv_id {id_type.simpleString()}, {columns}, edits string")


def audit(edits: str = "edits") -> Column:
    """The edits by their initials: Keep, Delete, Rerole, Insert."""
    return F.translate(edits, "uaUA", "RRII")


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, place (from 0), role and text.

    ``plans`` come from ``plan_repairs`` over the same rows. A conversation's turns come one
    after another, in order, in one partition.
    """
    turns = _in_order(_turns(conversations).unionByName(plans.select("conv_id", "edits"), allowMissingColumns=True))
    turns = turns.select("conv_id", "edits", "role", "text")

    def apply(conv: object, rows: Iterator[tuple]) -> Iterator[tuple]:
        _, edits, _, _ = next(rows)
        place = 0
        for edit in edits:
            role, text = (None, "") if edit in "UA" else next(rows)[2:]
            if edit != "D":
                yield conv, place, _ROLES.get(edit, role), text
                place += 1

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((turn for conv, rows in _by_conversation(batches) for turn in apply(conv, rows)), schema)

    id_type = turns.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(id_type)), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return turns.mapInArrow(repaired, f"conv_id {id_type.simpleString()}, place long, role string, text string")


def _in_order(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in one partition, in order; its plan, if there, goes first."""
    plan_first = [F.col("edits").isNull()] if "edits" in turns.columns else []
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *plan_first, F.col("turn").asc_nulls_first(), "role", "text")


def transcript_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, its turns as ``role:text`` on lines of their own.

    Takes the result of ``repaired_turns`` as it comes, without shuffling it again. A
    conversation without turns gives no row.
    """

    def digest(rows: Iterator[tuple]) -> str:
        found = hashlib.sha256()
        for _, place, role, text in rows:
            found.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        return found.hexdigest()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((conv, digest(rows)) for conv, rows in _by_conversation(batches)), schema)

    id_type = turns.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(id_type)), ("sha256", pa.string())])
    return turns.mapInArrow(digests, f"conv_id {id_type.simpleString()}, sha256 string")
