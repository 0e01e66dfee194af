"""Repairs against an exhaustive search. All conversations here are made up."""

import hashlib
import heapq
import random
import re

import pytest

from orchard.llm import conversation_repair as repair

SOUND = re.compile("(s?(ua)+)?$")
ROLES = {"u": "user", "a": "assistant"}


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\r\x0b\f")
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows):
    """The cheapest edits, by trying them in order of cost and then of the alphabet."""
    marks = faults(rows)
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, roles, out = heapq.heappop(queue)
        if at == len(rows) and SOUND.match(roles):
            return cost, edits, out
        # Only the last speaker matters for what may follow, and the first way here is the best.
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        for initial, name in ROLES.items():
            if SOUND.match(roles + initial) or SOUND.match(roles + initial + "a"):
                heapq.heappush(queue, (cost + 5, edits + "I", at, roles + initial, (*out, f"{name}:")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, roles, out))
            if marks[at] in ("blank", "duplicate"):
                continue
            more = 5 * (marks[at] == "truncated")
            for edit, extra, name in (("K", 0, role), ("R", 1, "user"), ("R", 1, "assistant")):
                then = roles + (name[:1] or "?")
                if then == "s" or SOUND.match(then) or SOUND.match(then + "a"):
                    heapq.heappush(queue, (cost + extra + more, edits + edit, at + 1, then, (*out, f"{name}:{text}")))


def expected(rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r))
    turns = {t for t, *_ in rows if t is not None}
    initials = [r[:1] for _, r, _ in rows]
    marks = faults(rows)
    cost, edits, out = cheapest(rows)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(marks.count(m) for m in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost, edits, hashlib.sha256("\n".join(out).encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(3)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \t", None, "Fine. ", "é."]
    found = {}
    for key in [*range(150), None]:
        turns = [rng.choice([None, *range(12)]) for _ in range(rng.randrange(1, 8))]
        found[key] = [(t, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), rng.choice(texts)) for t in turns]
        found[key] += [found[key][-1]] * rng.randrange(2)
    return found


def frame(spark, conversations):
    rows = [(key, *row, 1) for key, rows in conversations.items() for row in rows]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault int").repartition(5)


@pytest.mark.parametrize("spill", [1 << 24, 50])
def test_repairs_match_exhaustive_search(spark, conversations, monkeypatch, spill):
    monkeypatch.setattr(repair, "SPILL_BYTES", spill)
    found = {r[0]: tuple(r)[1:] for r in repair.conversation_reports(frame(spark, conversations)).collect()}
    assert found == {key: expected(rows) for key, rows in conversations.items()}


def test_edits_give_the_reported_conversation(spark, conversations):
    messages = frame(spark, conversations)
    edits = {}
    for row in sorted(repair.repair_conversations(messages).collect(), key=lambda r: r.place):
        edits.setdefault(row.conv_id, []).append(row)
    for report in repair.conversation_reports(messages).collect():
        rows = edits[report.conv_id]
        assert "".join(r.edit for r in rows) == report.audit
        kept = [r for r in rows if r.edit != "D"]
        assert SOUND.match("".join(r.role[0] for r in kept))
        text = "\n".join(f"{r.role}:{r.text}" for r in kept)
        assert hashlib.sha256(text.encode()).hexdigest() == report.repaired_sha256


def test_long_conversations_span_batches_and_files(monkeypatch):
    monkeypatch.setattr(repair, "SPILL_BYTES", 10_000)
    one = repair.Repair()
    for k in range(20_000):
        one.add(k, "user" if k % 2 == 0 or k == 777 else "assistant", f"Turn {k}.", "", False)
    assert one.origins.starts and one.turns.starts
    assert one.edits() == "K" * 777 + "R" + "K" * 19_222


def test_no_conversations(spark):
    empty = frame(spark, {})
    assert repair.conversation_reports(empty).isEmpty() and repair.repair_conversations(empty).isEmpty()
