"""Repair of conversations whose turns are damaged or out of turn.

A sound conversation is an optional system turn, then user and assistant turns in
alternation. The cheapest edits that restore this order are found by dynamic
programming over four states: nothing said yet, and the last speaker. The rows of a
conversation stream through one task in order of their turns, across Arrow batches,
so only the four best ways to repair what has been read are held, with one byte per
state and row that says how each came about. Beyond a bound, these bytes and the
turns that wait for their edit move to a temporary file of the task."""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.functions import strip_blanks

#: Bytes that a conversation may hold in memory before it moves to a file.
SPILL_BYTES = 1 << 24
#: Turns that one output frame holds.
FRAME_ROWS = 10_000

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Cost of a truncated turn that stays.
TRUNCATED_COST = 5

#: States: nothing said yet, and the last speaker.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: Who has to speak next in each state, which is also the state afterwards.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: How many turns complete a conversation that ends in each state.
MISSING = {NOTHING: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}


def _ways(initial: str, fault: str) -> dict[int, list[tuple[str, int, int, int]]]:
    """From each state, every way past a turn: its edits, cost, next state, and a byte
    that packs the state, the number of insertions and the edit."""
    ways = {}
    for start in range(4):
        ways[start], state = [], start
        for inserted in range(3):
            after = {DELETE: state}
            if fault not in ("blank", "duplicate"):
                after[REROLE] = NEXT[state]
                speaker = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(initial)
                if speaker == NEXT[state] or (speaker == SYSTEM and state == NOTHING):
                    after[KEEP] = speaker
            for edit, end in after.items():
                cost = inserted * COSTS[INSERT] + COSTS[edit] + TRUNCATED_COST * (fault == "truncated" and edit != DELETE)
                ways[start].append((INSERT * inserted + edit, cost, end, start | inserted << 2 | "KRD".index(edit) << 4))
            state = NEXT[state]
    return ways


WAYS = {(i, f): _ways(i, f) for i in ("s", "u", "a", "") for f in ("", "blank", "duplicate", "truncated")}


class SpilledList:
    """A list that moves to a temporary file in blocks, read forwards or backwards."""

    def __init__(self):
        self.recent, self.size, self.file, self.starts = [], 0, None, []

    def append(self, item: object, size: int) -> None:
        self.recent.append(item)
        self.size += size
        if self.size > SPILL_BYTES:
            self.file = self.file or tempfile.TemporaryFile()
            self.starts.append(self.file.tell())
            pickle.dump(self.recent, self.file)
            self.recent, self.size = [], 0

    def _block(self, start: int) -> list:
        self.file.seek(start)
        return pickle.load(self.file)

    def __iter__(self):
        for start in self.starts:
            yield from self._block(start)
        yield from self.recent

    def __reversed__(self):
        yield from reversed(self.recent)
        for start in reversed(self.starts):
            yield from reversed(self._block(start))


class Repair:
    """The cheapest repairs of one conversation, fed turn by turn.

    Among equally cheap ones the first in alphabetical order wins. Two different
    repairs of the same turns, each ending in the edit of the last one, differ before
    either ends; so the order of the repairs so far, then of the new edits, decides."""

    def __init__(self):
        #: Per state that can be reached: cost, and place in alphabetical order.
        self.best = {NOTHING: (0, 0)}
        self.turns, self.origins = SpilledList(), SpilledList()
        self.previous = None

    def add(self, turn: int | None, role: str, text: str, fault: str, repeated: bool) -> None:
        if fault != "blank" and (repeated or (role, text) == self.previous):
            fault = "duplicate"
        self.previous = role, text
        self.turns.append((turn, role, text, fault), 100 + len(role) + len(text))
        initial = role[:1] if role[:1] in ("s", "u", "a") else ""
        found = {}
        for state, (cost, place) in self.best.items():
            for edits, more, end, origin in WAYS[initial, fault][state]:
                way = cost + more, place, edits, origin
                if end not in found or way < found[end]:
                    found[end] = way
        order = sorted(found, key=lambda end: found[end][1:3])
        self.best = {end: (found[end][0], place) for place, end in enumerate(order)}
        self.origins.append(bytes(found[end][3] if end in found else 0 for end in range(4)), 40)

    def edits(self) -> str:
        """The edits of the cheapest repair, one letter each."""
        state = min(self.best, key=lambda s: (self.best[s][0] + MISSING[s] * COSTS[INSERT], self.best[s][1]))
        backwards = bytearray(INSERT.encode() * MISSING[state])
        for origins in reversed(self.origins):
            state, inserted, edit = origins[state] & 3, origins[state] >> 2 & 3, origins[state] >> 4
            backwards += b"KRD"[edit : edit + 1] + INSERT.encode() * inserted
        backwards.reverse()
        return backwards.decode()

    def __iter__(self) -> Iterator[tuple]:
        """Edit, turn, role and text after it, role before it, and fault, in order."""
        state, turns = NOTHING, iter(self.turns)
        for edit in self.edits():
            turn, before, text, fault = (None, None, "", None) if edit == INSERT else next(turns)
            role = before
            if edit in (INSERT, REROLE):
                state = NEXT[state]
                role = ROLES[state]
            elif edit == KEEP:
                state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[before[0]]
            yield edit, turn, role, text, before, fault or None


def _repairs(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[str, Repair]]:
    """Every conversation of a sorted stream, when its last turn has been read."""
    current, repair = None, None
    for frame in frames:
        for key, turn, *said in frame.itertuples(index=False, name=None):
            if key != current:
                if repair:
                    yield current, repair
                current, repair = key, Repair()
            repair.add(int(turn) if turn else None, *said)
    if repair:
        yield current, repair


def _streamed(
    messages: DataFrame, columns: tuple[str, str, str, str], to_rows: Callable[[str, Repair], Iterator[tuple]], fields: str
) -> DataFrame:
    """The rows that ``to_rows`` makes of each conversation, with its id.

    A text that its role said before is a duplicate. Whether an earlier turn said it is
    settled by counts of hashes, so no task remembers a conversation's texts."""
    conversation, turn, role, text = columns
    rows = messages.select(
        F.coalesce(F.concat(F.lit("="), F.col(conversation).cast("string")), F.lit("")).alias("key"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    same = ["key", "h1", "h2"]
    hashed = rows.withColumns({"h1": F.xxhash64("role", "text"), "h2": F.hash("role", "text")})
    first = hashed.groupBy(*same).agg(
        F.count("*").alias("times"), F.min("turn").alias("first"), F.max(F.isnull("turn")).alias("untimed")
    )
    repeated = F.coalesce(F.col("turn").isNotNull() & (F.col("untimed") | (F.col("turn") > F.col("first"))), F.lit(False))
    bare = strip_blanks("text")
    fault = F.when(bare == "", "blank").when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    ordered = (
        hashed.join(first.filter("times > 1"), same, "left")
        .select("key", "turn", "role", "text", fault.alias("fault"), repeated.alias("repeated"))
        .repartition("key")
        .sortWithinPartitions("key", "turn", "role", "text")
        .withColumn("turn", F.coalesce(F.col("turn").cast("string"), F.lit("")))
    )
    names = ["key", *(field.split()[0] for field in fields.split(", "))]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made = []
        for key, repair in _repairs(frames):
            for row in to_rows(key, repair):
                made.append((key, *row))
                if len(made) == FRAME_ROWS:
                    yield pd.DataFrame(made, columns=names, dtype=object)
                    made = []
        yield pd.DataFrame(made, columns=names, dtype=object)

    key = F.when(F.col("key") != "", F.substr("key", F.lit(2))).cast(messages.schema[conversation].dataType)
    return ordered.mapInPandas(run, f"key string, {fields}").select(key.alias(conversation), *names[1:])


def repair_conversations(
    messages: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """The edits that turn every conversation into an optional system turn followed by
    user and assistant turns in alternation, at the least cost.

    One row per edit, numbered by ``place`` within its conversation: ``edit`` (K keeps a
    turn, R gives it the role that is due, D deletes it, I inserts one without text),
    ``turn``, ``role`` and ``text`` as they are after the edit, ``old_role``, and
    ``fault``: blank, duplicate, truncated (does not end in ``.``, ``!`` or ``?``) or
    null. Rows other than deletions are the repaired conversation. Blank turns and
    duplicates are always deleted. A role counts by its first letter.

    Turns are ordered by turn, then role and text, with a null turn first. A null role
    or text is empty, rows without an id form one conversation, further columns are
    ignored, and an empty table gives an empty result."""

    def rows(_: str, repair: Repair) -> Iterator[tuple]:
        return ((place, *edit) for place, edit in enumerate(repair, 1))

    fields = "place long, edit string, turn long, role string, text string, old_role string, fault string"
    return _streamed(messages, (conversation_col, turn_col, role_col, text_col), rows, fields)


def conversation_reports(
    messages: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """What :func:`repair_conversations` finds and does, one row per conversation:
    ``gaps`` (turn numbers missing between the first and the last), turns per fault,
    ``illegal`` (neighbours whose roles may not follow each other), ``cost`` and
    ``audit`` (the edits in order), and the hash of the repaired conversation, whose
    turns are written ``role:text`` and joined by newlines."""

    def report(_: str, repair: Repair) -> Iterator[tuple]:
        counts, illegal, cost, audit = {"blank": 0, "duplicate": 0, "truncated": 0}, 0, 0, bytearray()
        low = high = speaker = None
        n_turns, digest, between = 0, hashlib.sha256(), ""
        for edit, turn, role, text, before, fault in repair:
            audit += edit.encode()
            cost += COSTS[edit] + TRUNCATED_COST * (fault == "truncated" and edit != DELETE)
            if edit != DELETE:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
            if edit != INSERT:
                illegal += speaker is not None and speaker + before[:1] not in ("su", "ua", "au")
                speaker = before[:1]
                if fault:
                    counts[fault] += 1
                if turn is not None and turn != high:
                    low, high, n_turns = turn if low is None else low, turn, n_turns + 1
        gaps = high - low + 1 - n_turns if n_turns else 0
        yield gaps, *counts.values(), illegal, cost, audit.decode(), digest.hexdigest()

    fields = (
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "repaired_sha256 string"
    )
    return _streamed(messages, (conversation_col, turn_col, role_col, text_col), report, fields)
