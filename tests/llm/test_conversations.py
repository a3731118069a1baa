"""Conversation repair against a search over all edits.  All turns are made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from procura.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit int"


def faults_of(rows):
    seen, out = set(), []
    for role, text in rows:
        visible = re.sub(r"[\x20\x09-\x0d]", "", text)
        out.append("blank" if not visible else "duplicate" if (role, text) in seen else "" if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows, faults):
    """The least (cost, audit, turns) whose roles are complete, by trying the cheapest beginnings first."""
    queue = [(0, "", 0, ())]
    while queue:
        cost, audit, at, kept = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in kept)):
            return cost, audit, kept
        options = [(5, "I", at, (role, "")) for role in ("user", "assistant")]
        if at < len(rows):
            (role, text), fault = rows[at], faults[at]
            options.append((2, "D", at + 1, None))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                options += [(extra, "K", at + 1, (role, text)), *((extra + 1, "R", at + 1, (r, text)) for r in ("user", "assistant"))]
        for price, edit, then, turn in options:
            turns = kept + ((turn,) if turn else ())
            if re.fullmatch("s?(ua)*u?", "".join(r[:1] or "-" for r, _ in turns)):
                heapq.heappush(queue, (cost + price, audit + edit, then, turns))


def expected(rows):
    by_id = {}
    for conv, turn, role, text, _ in rows:
        by_id.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    out = []
    for conv, turns in by_id.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0]))
        lines, numbers = [t[1:] for t in turns], {t[0] for t in turns} - {None}
        faults = faults_of(lines)
        cost, audit, kept = cheapest(lines, faults)
        illegal = sum((a[:1] or "-") + (b[:1] or "-") not in ("su", "ua", "au") for (a, _), (b, _) in zip(lines, lines[1:]))
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        out.append((conv, gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest))
    return sorted(map(repr, out))


@pytest.mark.parametrize("piece", [256, 2])
def test_cheapest_repair(spark, monkeypatch, piece):
    monkeypatch.setattr(conversations, "PIECE", piece)
    rng = random.Random(piece)
    rows = []
    for conv in range(150):
        for turn in sorted(rng.sample(range(-2, 12), rng.randint(1, 7))):
            row = (conv, turn if turn > -2 else None, rng.choice(["user", "assistant", "user", "assistant", "system", "", None, "tool"]),
                   rng.choice(["Yes.", "No!", "Well", "So?\n", " \t", "", None, "\xa0", f"{turn}."]), 0)
            rows += [row] * rng.choice([1, 1, 1, 2])
    rows.append((None, 1, "user", "No id.", 0))
    found = conversations.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(repr(tuple(r)) for r in found.collect()) == expected(rows)


def test_long_conversation_and_conversations_without_turns(spark):
    rows = [(1, t, "user" if t % 2 == 0 else "assistant", f"{t}." * 3, 0) for t in range(3000)]
    known = spark.createDataFrame([(1,), (2,), (2,)], "conv_id long")
    long, empty = sorted(conversations.repair_report(spark.createDataFrame(rows, SCHEMA), known).collect())
    assert (long.cost, long.audit, long.gaps, long.illegal) == (0, "K" * 3000, 0, 0)
    assert tuple(empty) == (2, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert conversations.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
