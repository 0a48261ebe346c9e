import hashlib
import heapq
import random

import pytest

from solwind.llm import conversation_repair
from solwind.llm.conversation_repair import best_parse, conversation_digests, final_turns, repair_conversations, span_cell

SPACE = " \t\n\x0b\x0c\r"
NEXT = {"0": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """By shortest path over (turns read, last role): faults, cost, audit and the lines that are left."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    seen, faults = set(), []
    for _, role, text in turns:
        left = text.rstrip(SPACE)
        faults.append("blank" if not left else "duplicate" if (role, text) in seen else "" if left[-1] in ".!?" else "truncated")
        seen.add((role, text))
    queue, done = [(0, "", 0, "0", ())], set()
    while True:
        cost, audit, i, place, lines = heapq.heappop(queue)
        if i == len(turns) and place in "0a":
            return *map(faults.count, ("blank", "duplicate", "truncated")), cost, audit, lines
        if (i, place) in done:
            continue
        done.add((i, place))
        for after in NEXT[place]:
            if after in NAMES:
                heapq.heappush(queue, (cost + 2, audit + "I", i, after, (*lines, NAMES[after] + ":")))
            if i < len(turns) and faults[i] in ("", "truncated"):
                _, role, text = turns[i]
                more = cost + (faults[i] == "truncated")
                if role[:1] == after:
                    heapq.heappush(queue, (more, audit + "K", i + 1, after, (*lines, f"{role}:{text}")))
                if after in NAMES:
                    heapq.heappush(queue, (more + 2, audit + "R", i + 1, after, (*lines, f"{NAMES[after]}:{text}")))
        if i < len(turns):
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, place, lines))


@pytest.fixture(scope="module")
def turns(spark):
    """Conversations made up for the tests, with repeated, empty, cut and unnumbered turns, and null keys."""
    draw = random.Random(3)
    texts = ["Yes.", "No!", "Why?", "", " \t", "cut off", "A line.\nAnd more", "Good. \n", None]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    rows = [(conv or None, draw.choice([None, 0, 1, 2, 3, 5, 9]), draw.choice(roles), draw.choice(texts), "x", 7)
            for conv in range(60) for _ in range(draw.randrange(1, 9))]
    rows += [(99, i // 2, "user" if i % 3 else "assistant", f"Turn {i}.", "x", 7) for i in range(300)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string, row int")


def test_repairs_equal_the_cheapest_path(spark, turns, monkeypatch):
    monkeypatch.setattr(conversation_repair, "SPAN_BITS", 4)  # the long conversation covers many spans
    by_conv = {}
    for r in turns.collect():
        by_conv.setdefault(r.conv_id, []).append((r.turn, r.role if r.role is not None else " ", r.text if r.text is not None else " "))
    summary, repaired = repair_conversations(turns)
    found = {r.conv_id: r for r in summary.collect()}
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    assert found.keys() == by_conv.keys()
    for conv, conv_turns in by_conv.items():
        *expected, lines = cheapest(conv_turns)
        r = found[conv]
        assert [r.blank, r.duplicate, r.truncated, r.cost, r.audit] == expected
        assert digests.get(conv) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)
        numbers = {t for t, _, _ in conv_turns if t is not None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
    summary, repaired = repair_conversations(turns.limit(0))
    assert summary.count() == repaired.count() == conversation_digests(repaired).count() == 0


def test_spans_join_to_the_parse_of_the_whole():
    draw = random.Random(4)
    for _ in range(50):
        letters = "".join(draw.choice("suaoSUA15") for _ in range(draw.randrange(1, 40)))
        cuts = sorted({0, len(letters), *(draw.randrange(len(letters)) for _ in range(3))})

        def parse(pieces):
            return best_parse([{"first": i, "letters": piece, "cell": [
                {"from": p, "to": q, "cost": c, "audit": a} for (p, q), (c, a) in span_cell(piece).items()]} for i, piece in pieces])

        whole, parts = parse([(0, letters)]), parse([(a, letters[a:b]) for a, b in zip(cuts, cuts[1:])])
        assert whole[:3] == parts[:3]
        turns = [[(t["row"], t["edit"], t["new_role"]) for p in found[3] for t in final_turns(p["start"], p["letters"], p["audit"], p["first"])]
                 for found in (whole, parts)]
        assert turns[0] == turns[1]
