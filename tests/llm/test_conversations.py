"""The cheapest repair of conversations against a search over all repairs. All turns are made up."""

import hashlib
import heapq
import random
import re

from retailscope.llm import conversations

TURNS = "conv_id long, turn long, role string, text string, place string, fault int"


def cheapest(turns):
    """The cheapest edits by trying them in order of cost, then of their initials."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, edits, i, roles = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return edits, cost
        if (i, roles[-1:] if roles != "s" else "s only") in seen:
            continue
        seen.add((i, roles[-1:] if roles != "s" else "s only"))
        steps = [(5, "I", i, r) for r in "ua"]
        if i < len(turns):
            initial, broken_off = turns[i]
            steps.append((2, "D", i + 1, ""))
            if initial is not None:
                steps += [(5 * broken_off, "K", i + 1, initial)]
                steps += [(1 + 5 * broken_off, "R", i + 1, r) for r in "ua"]
        for more, edit, j, role in steps:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(heap, (cost + more, edits + edit, j, roles + role))


def test_blocks_find_the_cheapest_first_repair():
    r = random.Random(7)
    for _ in range(3000):
        symbols = bytes(r.choice([0, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8]) for _ in range(r.randint(0, 13)))
        turns = [(None, 0) if s == conversations.DROPPED else ("sua?"[s % 4], s // 4) for s in symbols]
        assert conversations.repair(symbols) == cheapest(turns)


def report_of(spark, rows):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], TURNS).repartition(3)
    return {r.conv_id: r for r in conversations.repair_report(table).collect()}


def test_report_of_worked_conversations(spark):
    long = "word " * 200_000 + "."
    found = report_of(spark, [
        (1, 0, "system", "Rules."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
        (2, 5, "user", "Why?"), (2, 3, "user", " \t"), (2, 9, "user", "Why?"), (2, None, "assistant", "no end"),
        (3, 0, None, "Hello."), (3, 1, "assistant", None), (3, 2, "bot", long),
        (None, 0, "user", "Alone.")])
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (0, 0, 0, 0, 0, 0, "KKK")
    assert one.repaired_sha256 == hashlib.sha256(b"system:Rules.\nuser:Why?\nassistant:So.").hexdigest()
    two = found[2]  # the order is: no end, blank, Why?, Why?
    assert (two.gaps, two.blank, two.duplicate, two.truncated, two.illegal) == (4, 1, 1, 1, 2)
    assert (two.cost, two.audit) == (8, "DDDD") and two.repaired_sha256 == hashlib.sha256(b"").hexdigest()
    three = found[3]
    assert (three.cost, three.audit) == (4, "RDR")
    assert three.repaired_sha256 == hashlib.sha256(f"user:Hello.\nassistant:{long}".encode()).hexdigest()
    assert found[None].audit == "D" and report_of(spark, []) == {}


def test_repaired_turns_have_the_reported_digest(spark):
    r = random.Random(3)
    rows = [(r.randint(0, 40), r.randint(0, 9), r.choice(["system", "user", "assistant", "user", "tool", None]),
             r.choice(["Yes.", "No!", "cut", "", None, "Why so? ", "a\nb."])) for _ in range(400)]
    table = spark.createDataFrame([(*x, "x", 1) for x in rows], TURNS)
    texts = {}
    for t in sorted(conversations.repair_turns(table).collect(), key=lambda t: (t.conv_id, t.place)):
        texts.setdefault(t.conv_id, []).append((t.edit, f"{t.role}:{t.text}"))
    reports = conversations.repair_report(table).collect()
    assert {x.conv_id for x in reports} == {x[0] for x in rows}
    for x in reports:
        turns = texts.get(x.conv_id, [])
        assert "".join(edit for edit, _ in turns) == x.audit.replace("D", "")
        assert hashlib.sha256("\n".join(t for _, t in turns).encode()).hexdigest() == x.repaired_sha256
