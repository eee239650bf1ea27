"""Repair the structure of conversations by their cheapest edits.

A sound conversation may begin with a system turn; then user and assistant turns
alternate, the assistant having the last word. Turns can be kept, given another
role, deleted, or inserted without text. The edits are found by iterative-deepening
A*: a depth-first search tries edits in ASCII order of their initials (D, I, K, R)
and gives up where the cost so far and the faults still ahead exceed a bound. Every
failure leaves the turn and state it happened in with a better estimate of the cost
from there, so that no state fails twice under one bound; the least estimate of the
start is the next bound. The first path that ends soundly is the answer.

Turns stream through a task in order. Conversations longer than ``BLOCK`` turns are
searched block by block, from each state the last block can have ended in to each the
next can begin in, unless that costs more than catching up from another. A task holds
one block of texts, however long a conversation is, and a digest of every turn. The
audit and the hash depend on all turns before, so one conversation is not split over
tasks.

Defined cases: turns go by number (null first), then role and text; a null role or
text counts as one space; a row with neither is no turn and only names its
conversation, which is reported even if it has no other rows; repeated turns are
duplicates; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 16
SPACES = " \t\n\x0b\f\r"

# What the turns so far amount to: nothing, or the role of the last one.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The state after an inserted turn or one with a new role: the only role that fits.
FILLED = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Insertions that end a conversation soundly, by its state.
ENDINGS = ("", "II", "I", "")

DELETE, INSERT, RENAME, TRUNCATED = 4, 3, 3, 3
NEVER = 1 << 30
#: From any state two insertions and a deletion, at most, allow all that follows another.
CATCH_UP = 2 * INSERT + DELETE
OK, CUT, BLANK, REPEATED = range(4)

SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


class Turn(NamedTuple):
    role: str
    text: str
    fault: int


def cheapest_edits(turns: list[Turn], start: int, endings: dict[int, int], most: int = NEVER) -> tuple[int, str] | None:
    """The least cost of edits that lead from state ``start`` over all turns to one
    of ``endings`` (state: cost from there), and the ASCII-least such edits up to the
    last turn. None if no edits do for ``most`` or less."""
    n = len(turns)
    ahead = [0] * (n + 1)  # each fault costs this at least, whatever the state
    for i in range(n - 1, -1, -1):
        ahead[i] = ahead[i + 1] + (0, TRUNCATED, DELETE, DELETE)[turns[i].fault]
    known = {(n, state): endings.get(state, NEVER) for state in range(4)}

    def search(i: int, state: int, left: int) -> str | None:
        if i == n:
            return "" if known[i, state] <= left else None
        turn, filled = turns[i], FILLED[state]
        edits = [("D", DELETE, i + 1, state), ("I", INSERT, i, filled)]
        if turn.fault in (OK, CUT):
            extra = TRUNCATED if turn.fault == CUT else 0
            if (kept := AFTER.get((state, turn.role[:1]))) is not None:
                edits.append(("K", extra, i + 1, kept))
            edits.append(("R", RENAME + extra, i + 1, filled))
        least = NEVER
        for letter, price, at, to in edits:
            need = known.get((at, to), ahead[at])
            if price + need <= left:
                if (rest := search(at, to, left - price)) is not None:
                    return letter + rest
                need = known[at, to]
            least = min(least, price + need)
        known[i, state] = least
        return None

    bound = ahead[0]
    while bound <= most:
        if (path := search(0, start, bound)) is not None:
            return bound, path
        bound = known[0, start]
    return None


class Draft:
    """The repaired turns up to the end of a block, for one state they can be in."""

    def __init__(self, cost: int = 0, audit: tuple = (), digest=None, lines: int = 0):
        self.cost, self.audit, self.digest, self.lines = cost, audit, digest or hashlib.sha256(), lines

    def extended(self, turns: list[Turn], edits: str, cost: int, state: int) -> Draft:
        after = Draft(self.cost + cost, (self.audit, edits), self.digest.copy(), self.lines)
        rest = iter(turns)
        for edit in edits:
            turn = Turn("", "", OK) if edit == "I" else next(rest)
            if edit == "D":
                continue
            state = AFTER[state, turn.role[:1]] if edit == "K" else FILLED[state]
            line = f"{turn.role if edit == 'K' else ROLES[state]}:{turn.text}"
            after.digest.update((line if after.lines == 0 else "\n" + line).encode("utf-8", "replace"))
            after.lines += 1
        return after

    def edits(self) -> str:
        parts, at = [], self.audit
        while at:
            at, part = at
            parts.append(part)
        return "".join(reversed(parts))


class Conversation:
    """Reads the turns of one conversation in order."""

    def __init__(self, name: int | None):
        self.name = name
        self.counts = [0, 0, 0, 0]
        self.illegal = self.distinct = 0
        self.first = self.last = None
        self.role = None
        self.seen: set[bytes] = set()
        self.block: list[Turn] = []
        # Drafts by state, those with the ASCII-least edits first.
        self.drafts: dict[int, Draft] = {START: Draft()}

    def add(self, number: int | None, role: str, text: str) -> None:
        if number is not None and number != self.last:
            self.first = number if self.first is None else self.first
            self.last, self.distinct = number, self.distinct + 1
        if self.role is not None:
            self.illegal += self.role + role[:1] not in ("su", "ua", "au")
        self.role = role[:1]
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "replace"), digest_size=12).digest()
        solid = text.rstrip(SPACES)
        fault = BLANK if not solid else REPEATED if digest in self.seen else OK if solid[-1] in ".!?" else CUT
        self.seen.add(digest)
        self.counts[fault] += 1
        if len(self.block) == BLOCK:
            self._close_block()
        self.block.append(Turn(role, text, fault))

    def _close_block(self) -> None:
        drafts = [(rank, state, draft) for rank, (state, draft) in enumerate(self.drafts.items())]
        anywhere = dict.fromkeys(range(4), 0)
        most = min(draft.cost + cheapest_edits(self.block, state, anywhere)[0] for _, state, draft in drafts) + CATCH_UP
        ways = []
        for rank, state, draft in drafts:
            for end in range(4):
                if found := cheapest_edits(self.block, state, {end: 0}, most - draft.cost):
                    ways.append((end, draft.cost + found[0], rank, found[1], found[0], state, draft))
        best = {}
        for way in sorted(ways, key=lambda w: w[1:4]):
            best.setdefault(way[0], way)
        ranked = sorted(best.values(), key=lambda w: w[2:4])
        self.drafts = {end: draft.extended(self.block, edits, cost, state) for end, _, _, edits, cost, state, draft in ranked}
        self.block = []

    def result(self) -> tuple:
        endings = {state: INSERT * len(letters) for state, letters in enumerate(ENDINGS)}
        ways = []
        for rank, (state, draft) in enumerate(self.drafts.items()):
            cost, edits = cheapest_edits(self.block, state, endings)
            ways.append((draft.cost + cost, rank, edits, cost, state, draft))
        _, _, edits, cost, state, draft = min(ways, key=lambda w: w[:3])
        end, rest = state, iter(self.block)
        for edit in edits:
            turn = None if edit == "I" else next(rest)
            if edit != "D":
                end = AFTER[end, turn.role[:1]] if edit == "K" else FILLED[end]
        whole = draft.extended(self.block, edits + ENDINGS[end], cost, state)
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        _, cut, blank, repeated = self.counts
        return self.name, gaps, blank, repeated, cut, self.illegal, whole.cost, whole.edits(), whole.digest.hexdigest()


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in SCHEMA.split(", ")]
    types = [pa.string() if part.endswith("string") else pa.int64() for part in SCHEMA.split(", ")]
    current, done = None, []
    for batch in batches:
        for name, number, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if current is None or current.name != name:
                if current is not None:
                    done.append(current.result())
                current = Conversation(name)
            if role is not None or text is not None:
                current.add(number, " " if role is None else role, " " if text is None else text)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names=names)
            done = []
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(current.result(), types, strict=True)], names=names)


def repair(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Per conversation its faults, the cheapest edits that repair it (``cost`` and
    ``audit``, the edits' initials in order) and the hash of the repaired turns."""
    rows = turns.select(
        F.col(f"`{conversation}`").cast("long").alias("conv_id"),
        F.col(f"`{turn}`").cast("long").alias("turn"),
        F.col(f"`{role}`").cast("string").alias("role"),
        F.col(f"`{text}`").cast("string").alias("text"),
    )
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_repair, SCHEMA)
