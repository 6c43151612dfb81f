"""Repair of chats whose turns were lost, repeated, emptied, cut off or given to the wrong side.

A sound chat is empty, or an optional system turn and then pairs of user and
assistant.  Turns may be kept, given to the other side, deleted, and new empty ones
inserted; each edit has a price, and every chat gets its cheapest edits.

The search runs from the last turn to the first over the roles that may come
next.  One whole number stands for all edits from a turn on: its high digits are
the price, then comes one digit for each edit's letter in order, with zeros at the
end.  The smallest number is the cheapest repair and, among equals, the one
whose letters come first in the alphabet.
"""

from __future__ import annotations

import functools
import hashlib
import sys

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import slices

KEEP_PRICE, REROLE_PRICE, DELETE_PRICE, INSERT_PRICE, TRUNCATED_PRICE = 0, 1, 2, 5, 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

#: White space that doesn't count as text.
_SPACE = " \t\n\v\f\r"

#: What a chat may go on with: after nothing, a system turn, a user's and an assistant's.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {"s": {_NOTHING: _SYSTEM}, "u": {_NOTHING: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
_COMPLETE = (_NOTHING, _ASSISTANT)

_LETTERS = " DIKR"  # digits 1 to 4, in alphabetical order
_BITS = 3

#: Turns searched with one number; a longer chat is searched in several stretches.
_STRETCH = 256
#: Digits for a stretch's edits, some insertions, and the order of what follows.
_WIDTH = _STRETCH + 64
_COST = _BITS * _WIDTH
_FIRST = _BITS * (_WIDTH - 1)


def _before(letter: int, price: int, rest: int) -> int:
    """The number of an edit followed by those of ``rest``."""
    return (rest >> _COST) + price << _COST | letter << _FIRST | (rest & (1 << _COST) - 1) >> _BITS


def _with_insertions(best: dict[int, int]) -> dict[int, int]:
    """Let empty turns come in before what each state goes on with."""
    for _ in range(2):  # two insertions lead from any state to every other
        inserted = [(at, _before(2, INSERT_PRICE, best[to])) for moves in (_NEXT["u"], _NEXT["a"])
                    for at, to in moves.items() if to in best]
        for at, number in inserted:
            best[at] = min(number, best.get(at, number))
    return best


def _edits(initial: str, fault: str) -> list[tuple[int, int, int, int]]:
    """State before, letter, price and state after of every edit open to a turn."""
    edits = [(at, 1, DELETE_PRICE, at) for at in range(4)]
    if fault not in "bd":
        extra = TRUNCATED_PRICE if fault == "t" else 0
        edits += [(at, 3, KEEP_PRICE + extra, to) for at, to in _NEXT.get(initial, {}).items()]
        edits += [(at, 4, REROLE_PRICE + extra, to) for role in "ua" for at, to in _NEXT[role].items()]
    return edits


_EDITS = {i + f: _edits(i, f) for i in "sua-" for f in "bdt-"}


def cheapest_edits(turns: list[str]) -> str:
    """Letters of the cheapest edits of a chat: Delete, Insert, Keep, Rerole.

    A turn is the initial of its role (``-`` for other roles) and of its fault (``-``
    for none).  An insertion costs more than deleting the turn that it would go
    with, so none is ever left in a result.  Stretches of a long chat are
    therefore equally long in all repairs worth comparing, and of a later stretch
    only the price and the order of its letters matter to an earlier one.
    """
    best = _with_insertions({at: 0 for at in _COMPLETE})
    found, ends = [], {}
    for end in range(len(turns), 0, -_STRETCH):
        for turn in reversed(turns[max(0, end - _STRETCH):end]):
            step = {}
            for at, letter, price, to in _EDITS[turn]:
                number = _before(letter, price, best[to])
                if at not in step or number < step[at]:
                    step[at] = number
            best = _with_insertions(step)
        letters = {at: number & (1 << _COST) - 1 for at, number in best.items()}
        found.append((letters, ends))
        order = sorted(letters, key=letters.get)
        ends = {str(place): at for place, at in enumerate(order, 1)}
        best = {at: best[at] >> _COST << _COST | place << _FIRST for place, at in enumerate(order, 1)}
    at, audit = _NOTHING, ""
    for letters, ends in reversed(found):
        digits = f"{letters[at]:0{_WIDTH}o}".rstrip("0")
        if ends:
            at, digits = ends[digits[-1]], digits[:-1]
        audit += "".join(_LETTERS[int(d)] for d in digits)
    return audit


_short_chat = functools.lru_cache(maxsize=100_000)(lambda turns: cheapest_edits(list(turns)))


class _Chat:
    """One chat: first the marks of all its turns come, then the turns themselves."""

    def __init__(self):
        self.marks, self.seen, self.audit = [], set(), None
        self.at, self.done, self.initial = _NOTHING, 0, ""

    def mark(self, initial: str, fault: str, digest: bytes) -> None:
        if digest in self.seen and fault != "b":
            fault = "d"
        self.seen.add(digest)
        self.marks.append(sys.intern(initial + fault))

    def edit(self, role: str | None) -> tuple:
        """Fault, whether the turn may not follow the one before it, edit, price and new role of the next turn."""
        if self.audit is None:
            self.audit = _short_chat(tuple(self.marks)) if len(self.marks) <= 32 else cheapest_edits(self.marks)
            self.seen = None
        (initial, fault), letter = self.marks[self.done], self.audit[self.done]
        illegal = self.done > 0 and self.initial + initial not in ("su", "ua", "au")
        self.initial, self.done = initial, self.done + 1
        if letter == "D":
            return _FAULTS[fault], illegal, letter, DELETE_PRICE, None
        price = KEEP_PRICE
        if letter == "R":
            price, role = REROLE_PRICE, "assistant" if self.at == _USER else "user"
        self.at = _NEXT[role[0]][self.at]
        return _FAULTS[fault], illegal, letter, price + (TRUNCATED_PRICE if fault == "t" else 0), role


_FAULTS = {"b": BLANK, "d": DUPLICATE, "t": TRUNCATED, "-": None}

_REPAIRED = "conv_id long, turn long, fault string, illegal boolean, edit string, price int, role string, text string"


def repair(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with its fault and its edit.

    Returns ``conv_id``, ``turn``, ``fault`` (the first of blank, duplicate and truncated
    that fits, else null), ``illegal`` (its role may not follow that of the turn
    before), ``edit`` (D, K or R), ``price``, and the repaired ``role`` and ``text``, both null
    for a deleted turn.  The rows of a chat lie together, in order.

    Turns are ordered by number, nulls first; those with the same number by a digest of
    role and text, so repeated rows lie together.  A null text is
    blank, a null or empty role unknown, and the rows with a null ``conv_id`` are one
    chat.  Other columns are left out.  A chat passes through one task as a stream
    that remembers about 100 bytes a turn; its texts are never held together.
    """
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    trimmed = F.rtrim(text, F.lit(_SPACE))
    last = F.substring(trimmed, -1, 1)
    initial = F.substring(role, 1, 1)
    marked = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text",
        F.unhex(F.md5(F.concat(role, F.lit("\0"), text))).alias("digest"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
        F.when(trimmed == "", "b").when(last.isin(".", "!", "?"), "-").otherwise("t").alias("fault"))
    # Each turn goes out twice: a short mark, and after all marks of its chat the turn itself.
    twice = marked.withColumn("whole", F.explode(F.array(F.lit(False), F.lit(True))))
    rows = twice.withColumns({c: F.when(F.col("whole"), F.col(c)) for c in ("role", "text")})
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "whole", "turn", "digest")

    def edit(batches):
        chat, key, begun = _Chat(), None, False
        for batch in batches:
            for i, j in slices(batch.column("text")):
                part = batch.slice(i, j - i)
                columns = [part.column(c).to_pylist() for c in ("conv_id", "whole", "role", "initial", "fault", "digest")]
                kept, edits = [], []
                for k, (conv, whole, role, initial, fault, digest) in enumerate(zip(*columns)):
                    if not whole:
                        if begun or conv != key:
                            chat, key, begun = _Chat(), conv, False
                        chat.mark(initial, fault, digest)
                    else:
                        begun = True
                        kept.append(k)
                        edits.append(chat.edit(role))
                if kept:
                    part = part.take(pa.array(kept))
                    fault, illegal, letter, price, role = zip(*edits)
                    text = pc.if_else(pc.equal(pa.array(letter), "D"), pa.scalar(None, pa.string()), part.column("text"))
                    yield pa.record_batch(
                        [part.column("conv_id"), part.column("turn"), pa.array(fault, pa.string()), pa.array(illegal), pa.array(letter),
                         pa.array(price, pa.int32()), pa.array(role, pa.string()), text],
                        ["conv_id", "turn", "fault", "illegal", "edit", "price", "role", "text"])

    return rows.mapInArrow(edit, _REPAIRED)


class _Report:
    """Counts of one chat's faults and edits, and a digest of what is left."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.lowest, self.highest = conv_id, 0, None, None
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED, None), 0)
        self.illegal, self.cost, self.audit, self.left, self.digest = 0, 0, [], 0, hashlib.sha256()

    def add(self, turn, fault, illegal, edit, price, role, text) -> None:
        if turn is not None and turn != self.highest:
            self.turns += 1
            self.lowest, self.highest = turn if self.lowest is None else self.lowest, turn
        self.faults[fault] += 1
        self.illegal += illegal
        self.cost += price
        self.audit.append(edit)
        if edit != "D":
            self.digest.update(f"{chr(10) if self.left else ''}{role}:{text}".encode())
            self.left += 1

    def row(self) -> dict:
        gaps = self.highest - self.lowest + 1 - self.turns if self.turns else 0
        return {"conv_id": self.conv_id, "gaps": gaps, BLANK: self.faults[BLANK], DUPLICATE: self.faults[DUPLICATE],
                TRUNCATED: self.faults[TRUNCATED], "illegal": self.illegal, "cost": self.cost,
                "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def report(turns: DataFrame) -> DataFrame:
    """One row per chat of ``turns``: what ``repair`` found and did, and a digest of the repaired chat.

    Returns ``conv_id``, ``gaps`` (missing turn numbers), the number of turns by fault
    (``blank``, ``duplicate``, ``truncated``), ``illegal``, ``cost``, ``audit`` (the letters of all edits)
    and ``repaired_sha256`` (of ``role:text`` lines).  An empty table gives no rows.
    """
    names = ["conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "repaired_sha256"]
    schema = pa.schema([(n, pa.string() if n in ("audit", "repaired_sha256") else pa.int64()) for n in names])

    def summarise(batches):
        chat = None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if chat is None or conv_id != chat.conv_id:
                    if chat:
                        done.append(chat.row())
                    chat = _Report(conv_id)
                chat.add(*turn)
            yield pa.RecordBatch.from_pylist(done, schema)
        if chat:
            yield pa.RecordBatch.from_pylist([chat.row()], schema)

    # The rows of a chat come in order, since nothing is shuffled between the two steps.
    return repair(turns).mapInArrow(summarise, ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in schema))
