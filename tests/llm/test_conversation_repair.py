"""Repairs against a plain dynamic program over whole edit strings; all turns are made up."""

import random
from collections import defaultdict

from carelake.llm import conversation_repair as C

SCHEMA = "conv_id long, turn long, role string, text string"
AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


def faults(rows):
    seen, out = set(), []
    for row in rows:
        end = row[1].rstrip(" \t\n\v\f\r")[-1:]
        out.append("blank" if not end else "duplicate" if row in seen else None if end in ".!?" else "truncated")
        seen.add(row)
    return out


def cheapest(rows):
    """(cost, letters, repaired turns) of (role, text) rows."""

    def with_insertions(best):
        for _ in range(3):
            for state, (cost, letters, out) in list(best.items()):
                for role in ("user", "assistant"):
                    after, new = AFTER.get((state, role[0])), (cost + 5, letters + "I", out + [(role, "")])
                    if after and (after not in best or new[:2] < best[after][:2]):
                        best[after] = new
        return best

    best = with_insertions({"": (0, "", [])})
    for (role, text), fault in zip(rows, faults(rows)):
        found = defaultdict(list)
        for state, (cost, letters, out) in best.items():
            found[state].append((cost + 2, letters + "D", out))
            if fault in (None, "truncated"):
                for letter, price, new in [("K", 0, role), ("R", 1, "user"), ("R", 1, "assistant")]:
                    found[AFTER.get((state, new[:1]))].append((cost + price + 5 * (fault is not None), letters + letter, out + [(new, text)]))
        found.pop(None, None)
        best = with_insertions({state: min(options, key=lambda o: o[:2]) for state, options in found.items()})
    return min((best[state] for state in ("", "a") if state in best), key=lambda o: o[:2])


def repaired(df):
    """conv_id -> (cost, letters, turns, faults), from the log."""
    out = {}
    for row in C.repair_conversations(df).collect():
        cost, letters, turns, found = out.get(row.conv_id, (0, "", [], []))
        assert row.step == (len(letters) + 1 if row.edit else 0)
        turns = turns + [(row.role, row.text)] if row.role is not None else turns
        found = found if row.edit in (None, "I") else found + [row.fault]
        out[row.conv_id] = (cost + (row.cost or 0), letters + (row.edit or ""), turns, found)
    return out


def check(spark, rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id]
        if role is not None or text is not None:
            conversations[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    got = repaired(spark.createDataFrame(rows, SCHEMA))
    assert got.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        turns = [t[1:] for t in sorted(turns)]
        assert got[conv_id] == (*cheapest(turns), faults(turns)), conv_id


def some_rows(seed, conversations, turns):
    draw = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why? ", "and then", " \t", "", None, "Ünïcode 🙂.", "a.b"]
    for conv_id in range(conversations):
        for turn in range(draw.randrange(1, turns)):
            yield (conv_id, draw.choice([turn, turn, turn, turn // 2, None]), draw.choice(roles), draw.choice(texts) if draw.random() < 0.5 else f"turn {draw.random()}.")


def test_repairs_are_the_cheapest(spark):
    check(spark, list(some_rows(1, 300, 9)) + [(None, 0, "user", "Whose?"), (None, 1, "assistant", "Nobody's.")])


def test_long_conversations_go_through_runs_and_files(spark):
    # 50 MB of text in one conversation, more than a task holds in memory
    long = [(1, i, "user", f"{i} " + "x" * 20_000 + ".") for i in range(2_500)]
    check(spark, long + list(some_rows(2, 3, 2_400)))


def test_no_conversations(spark):
    assert repaired(spark.createDataFrame([], SCHEMA)) == {}
    assert repaired(spark.createDataFrame([(5, 1, None, None)], SCHEMA)) == {5: (0, "", [], [])}
