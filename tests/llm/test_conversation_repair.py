import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from newslake.llm import conversation_repair
from newslake.llm.conversation_repair import conversations_repaired, repair_conversations

GOOD = re.compile("(s?(ua)+)?")


def brute(rows):
    """Report and repaired turns of one conversation, by a search over all edits in order of cost and letters."""
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    faults, seen = [], set()
    for _, role, text in rows:
        body = text.rstrip(" \t\n\r\x0b\x0c")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    turns = [t for t, _, _ in rows if t is not None]
    initials = [r[0][:1] for _, *r in rows]
    out = [max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
           sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))]
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, state, lines = heapq.heappop(heap)
        if at == len(rows) and GOOD.fullmatch(state):
            return (*out, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
        key = at, state[:1] * (len(state) == 1) + state[-1:]
        if key in done:
            continue
        done.add(key)

        def go(price, letter, step, role, text):
            new = state + role[:1] if role else state
            if re.fullmatch("s?(ua)*u?", new):
                heapq.heappush(heap, (cost + price, audit + letter, at + step, new, (*lines, f"{role}:{text}") if role else lines))
        for role in ("user", "assistant"):
            go(2, "I", 0, role, "")
        if at < len(rows):
            _, role, text = rows[at]
            go(3, "D", 1, "", "")
            if faults[at] not in ("blank", "duplicate"):
                cut = faults[at] == "truncated"
                if role[0] in "sua":
                    go(cut, "K", 1, role, text)
                for new in ("user", "assistant"):
                    go(2 + cut, "R", 1, new, text)


def made_up(n, longest, seed):
    """Made-up conversations with broken turns."""
    rng, rows = random.Random(seed), []
    for conv in range(n):
        for turn in range(rng.randint(1, longest)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool"]) if rng.random() < 0.4 else ("user", "assistant")[turn % 2]
            text = rng.choice([None, "", " \n", "Yes.", "Yes. ", "No", "Why? ", "Go!\n"]) if rng.random() < 0.5 else f"Turn {rng.random()}."
            rows.append((conv, rng.choice([turn, turn, turn, turn * 3, None]), role, text))
    return rows


@pytest.mark.parametrize("bits, n, longest", [(16, 250, 7), (1, 40, 30), (0, 12, 20)])
def test_matches_search_over_all_edits(spark, monkeypatch, bits, n, longest):
    monkeypatch.setattr(conversation_repair, "CHUNK_BITS", bits)
    rows, by_conv = made_up(n, longest, bits), defaultdict(list)
    for conv, *row in rows:
        by_conv[conv].append(row)
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, place int")
    got = conversations_repaired(turns, spark.createDataFrame([(i,) for i in [*range(n), 10**6, 0]], "conv_id long"))
    assert {r.conv_id: tuple(r)[1:] for r in got.collect()} == {
        10**6: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest()), **{conv: brute(r) for conv, r in by_conv.items()}}
    assert got.count() == n + 1


def test_repaired_turns(spark):
    turns = spark.createDataFrame([(None, 1, "user", "Hello."), (None, 2, "user", "Hello!"), (None, 4, "system", "Be brief.")],
                                  "conv_id string, turn int, role string, text string")
    report, repaired = repair_conversations(turns)
    assert report.select("conv_id", "gaps", "illegal", "cost", "audit").collect() == [(None, 1, 2, 4, "KIKR")]
    assert [(r.role, r.text) for r in repaired.orderBy("place", "at").collect()] == [
        ("user", "Hello."), ("assistant", ""), ("user", "Hello!"), ("assistant", "Be brief.")]


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations_repaired(empty, empty).count() == 0
