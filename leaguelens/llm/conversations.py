"""Repair of conversations at the least cost.

A good conversation may begin with a system turn and then goes user, assistant,
user, assistant to its end. Every turn of a broken one is kept, given another
role or deleted, and turns without text may be inserted. Which edits are
cheapest is a lightest derivation: the item (row, state) says that the rows from
``row`` on can be completed from ``state``, a rule joins an edit to a completed
rest, and an agenda pops the lightest item until the whole conversation is one.

Spark sorts the turns of a conversation into one stream. What a task keeps of a
conversation is one byte a turn, like the list of edits that it returns; texts
pass by one after another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What edits cost. A truncated turn that is not deleted costs ``TRUNCATED`` more.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Turns whose items are on the agenda together; longer conversations take several.
STRETCH = 10_000
#: Rows that a task returns together.
ROWS_OUT = 2_000

# States: nothing yet, after a system, a user and an assistant turn. Each names
# the state that a turn with a given initial leads to.
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
COMPLETE = ("", "a")
FAULTS = ("blank", "duplicate", "truncated")

REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


class Edits:
    """A list of edits: the first and the rest. They compare like their text."""

    __slots__ = ("edit", "rest")

    def __init__(self, edit: str, rest: Edits | str):
        self.edit, self.rest = edit, rest

    def __lt__(self, other: Edits) -> bool:
        a, b = self, other
        while a is not b:
            if isinstance(a, str) or isinstance(b, str):
                return str(a) < str(b)
            if a.edit != b.edit:
                return a.edit < b.edit
            a, b = a.rest, b.rest
        return False

    def __str__(self) -> str:
        parts, at = [], self
        while isinstance(at, Edits):
            parts.append(at.edit)
            at = at.rest
        return "".join(parts) + at


def _before(state: str, initial: str, kind: str) -> Iterator[tuple[str, str, int]]:
    """The states from which an edit of a turn leads to ``state``, with the edit
    and its cost. The turn is given by its role's initial and its fault."""
    yield state, "D", DELETE
    if kind in "bd":
        return
    extra = TRUNCATED if kind == "t" else 0
    for source, leads in NEXT.items():
        if leads.get(initial) == state:
            yield source, "K", extra
        elif state in leads.values() and state != "s":
            yield source, "R", REROLE + extra


def _lightest(turns: list[str], done: dict[str, tuple[int, str]], wanted: tuple[str, ...]) -> dict[str, tuple[int, str]]:
    """For each wanted state the cost and edits that complete the turns from it;
    ``done`` says the same of all that follows them.

    An item weighs (cost, turns that it covers, edits). A rule puts one edit in
    front of its premise, which makes every item heavier than its premise and
    keeps the order of premises, so an item is final when it is first popped.
    """
    agenda = [(cost, 0, Edits("", edits), state) for state, (cost, edits) in done.items()]
    agenda.sort()
    final: dict[tuple[int, str], tuple[int, str]] = {}
    while agenda and any((len(turns), state) not in final for state in wanted):
        cost, covered, edits, state = heappop(agenda)
        if (covered, state) in final:
            continue
        final[covered, state] = cost, edits
        for source, leads in NEXT.items():
            if state != "s" and state in leads.values():
                heappush(agenda, (cost + INSERT, covered, Edits("I", edits), source))
        if covered < len(turns):
            for source, edit, price in _before(state, *turns[-1 - covered]):
                heappush(agenda, (cost + price, covered + 1, Edits(edit, edits), source))
    return {state: (final[len(turns), state][0], str(final[len(turns), state][1])) for state in wanted}


@lru_cache(10_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """The least cost that makes a conversation good, and the edits: ``K`` keeps
    a turn, ``R`` changes its role, ``D`` deletes it and ``I`` inserts one. Of
    equally cheap lists the first in ASCII order is taken.

    ``turns`` has two characters a turn: its role's initial, and its fault as
    ``b`` for blank, ``d`` for duplicate, ``t`` for truncated or ``-`` for none.
    """
    pairs = [turns[i:i + 2] for i in range(0, len(turns), 2)]
    done = {state: (0, "") for state in COMPLETE}
    for begin in range((max(len(pairs) - 1, 0)) // STRETCH * STRETCH, -1, -STRETCH):
        done = _lightest(pairs[begin:begin + STRETCH], done, tuple(NEXT) if begin else ("",))
    return done[""]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _sent(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as batches of bounded length."""
    part = []
    for row in rows:
        part.append(row)
        if len(part) == ROWS_OUT:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
            part = []
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _turns(conversations: DataFrame) -> DataFrame:
    """The columns that a repair reads."""
    return conversations.select(*[F.col(name).cast(kind).alias(name) for name, kind in
                                  (("conv_id", "long"), ("turn", "long"), ("role", "string"), ("text", "string"))])


def _streamed(rows: DataFrame, *order: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def repair_report(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation and which edits mend it.

    Columns: ``conv_id``; ``gaps``, the turn numbers missing between the first
    and the last; ``blank``, ``duplicate`` and ``truncated``, the turns with that
    fault, each counted under its first; ``illegal``, the neighbours whose roles
    may not follow each other; ``cost`` and ``audit``, as ``cheapest_edits`` gives
    them. Turns come in order of their number, null first, then of role and text.
    A null text is blank. A null or unknown role can't be kept. Rows without a
    ``conv_id`` are one conversation. Other columns are not read.
    """
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    rows = _turns(conversations).select(
        "*", F.xxhash64("role", "text").alias("body"), F.substring("role", 1, 1).alias("initial"),
        F.when(F.coalesce(last, F.lit("")) == "", "b").when(~last.isin(".", "!", "?"), "t").otherwise("-").alias("fault"))
    rows = rows.withColumn("seen", F.row_number().over(Window.partitionBy("conv_id", "body").orderBy("turn")) > 1)
    rows = rows.withColumn("fault", F.when((F.col("fault") != "b") & F.col("seen"), "d").otherwise(F.col("fault")))
    rows = _streamed(rows, "turn", "role", "text", "seen").select("conv_id", "turn", "initial", "fault")
    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (c.split() for c in REPORT.split(", "))])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, turns in groupby(_rows(batches), itemgetter(0)):
            first = previous = None
            distinct = illegal = 0
            signature = bytearray()
            for _, turn, initial, fault in turns:
                initial = initial if initial and initial in "sua" else "-"
                if signature and chr(signature[-2]) + initial not in ("su", "ua", "au"):
                    illegal += 1
                if turn is not None and turn != previous:
                    first = turn if first is None else first
                    distinct, previous = distinct + 1, turn
                signature += (initial + fault).encode()
            gaps = 0 if first is None else previous - first + 1 - distinct
            cost, audit = cheapest_edits(signature.decode())
            yield conv_id, gaps, *(signature[1::2].count(f[:1].encode()) for f in FAULTS), illegal, cost, audit

    return rows.mapInArrow(lambda batches: _sent(judge(batches), schema), REPORT)


def repaired_turns(conversations: DataFrame, report: DataFrame) -> DataFrame:
    """The turns of every conversation after the edits that ``report`` names:
    ``conv_id``, ``place`` from 0 on, ``role`` and ``text``. Inserted turns have
    an empty text. The turns of a conversation lie in one partition, in order."""
    edits = report.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"),
                          F.col("audit").alias("text"))
    rows = edits.unionByName(_turns(conversations).withColumn("part", F.lit(1)))
    rows = _streamed(rows, "part", "turn", "role", "text").select("conv_id", "role", "text")
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, turns in groupby(_rows(batches), itemgetter(0)):
            place, wanted = 0, "user"
            for edit in next(turns)[2]:
                role, text = (wanted, "") if edit == "I" else next(turns)[1:]
                if edit != "D":
                    role = wanted if edit == "R" else role
                    yield conv_id, place, role, text
                    place, wanted = place + 1, "assistant" if role[0] == "u" else "user"

    return rows.mapInArrow(lambda batches: _sent(edit(batches), schema), "conv_id long, place long, role string, text string")


def repaired_digests(turns: DataFrame) -> DataFrame:
    """A SHA-256 digest of each conversation's lines ``role:text``; ``turns`` is
    what ``repaired_turns`` returns."""
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
            whole = hashlib.sha256()
            for _, place, role, text in rows:
                whole.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield conv_id, whole.hexdigest()

    return turns.mapInArrow(lambda batches: _sent(digest(batches), schema), "conv_id long, repaired_sha256 string")


def repair_digests(conversations: DataFrame) -> DataFrame:
    """The report of each conversation with the digest of its repaired turns. One
    of which nothing is left has the digest of an empty text."""
    report = repair_report(conversations)
    digests = repaired_digests(repaired_turns(conversations, report)).withColumnRenamed("conv_id", "_conv_id")
    empty = F.sha2(F.lit(""), 256)
    return (report.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv_id")), "left").drop("_conv_id")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", empty)))
