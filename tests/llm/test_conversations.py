"""Conversation repair on made-up chats, against a search over all edits."""

import heapq
import random
import re

from gradshard.llm.conversations import diagnose, repair

TABLE = "conv_id long, turn long, role string, text string, place string, cost string"
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """Least cost, its least audit, and the roles and texts it leads to, by trying edits in order of cost."""
    open_, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, i, state, out = heapq.heappop(open_)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(turns) and state in (0, 3):
            return cost, audit, list(out)
        push = lambda more, edit, step, after, turn: heapq.heappush(open_, (cost + more, audit + edit, i + step, after, out + turn))
        for initial, name in NAMES.items():
            if (state, initial) in NEXT:
                push(3, "I", 0, NEXT[state, initial], ((name, ""),))
        if i < len(turns):
            role, text, fault = turns[i]
            push(4, "D", 1, state, ())
            if fault in ("", "truncated"):
                more = 3 if fault else 0
                if (state, role[:1]) in NEXT:
                    push(more, "K", 1, NEXT[state, role[:1]], ((role, text),))
                for initial, name in NAMES.items():
                    if (state, initial) in NEXT:
                        push(3 + more, "R", 1, NEXT[state, initial], ((name, text),))


def plain(rows):
    """Turns with their first fault, in order."""
    clean = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda z: (z[0] is not None, z[0] or 0, z[1], z[2]))
    seen, turns = set(), []
    for _, role, text in clean:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else ""
        seen.add((role, text))
        turns.append((role, text, fault))
    return turns


def test_repairs_are_the_cheapest(spark):
    # made-up chats: random roles and texts, null and repeated turns, one of 900 turns
    r = random.Random(5)
    chats = {}
    for conv in range(150):
        size = 900 if conv == 0 else r.randint(1, 9)
        chats[conv] = [(r.choice([None, *range(2 * size)]), r.choice(["system", "user", "user", "assistant", "assistant", "tool", None, "User"]),
                        r.choice([f"Fine {r.random()}.", f"So {r.random()}!\n", f"cut off {r.random()}", "Yes.", " \t", "", None])) for _ in range(size)]
    rows = [(conv, *turn, "x", "y") for conv, turns in chats.items() for turn in turns] + [(None, 1, "user", "Lost.", "x", "y")]
    table = spark.createDataFrame(r.sample(rows, len(rows)), TABLE).repartition(5)
    found = diagnose(table).checkpoint()
    reports = {d["conv_id"]: d for d in found.collect()}
    repaired = {}
    for t in repair(table, found).orderBy("conv_id", "place").collect():
        repaired.setdefault(t["conv_id"], []).append((t["role"], t["text"]))
    assert reports.keys() == chats.keys()
    for conv, rows in chats.items():
        turns, report = plain(rows), reports[conv]
        cost, audit, result = cheapest(turns)
        assert (report["cost"], report["audit"], repaired.get(conv, [])) == (cost, audit, result)
        assert [report[f] for f in ("blank", "duplicate", "truncated")] == [sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")]
        assert report["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        numbers = [t for t, _, _ in rows if t is not None]
        assert report["gaps"] == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)


def test_empty_table(spark):
    table = spark.createDataFrame([], TABLE)
    found = diagnose(table)
    assert found.count() == 0 and repair(table, found).count() == 0
