"""The trie against sets of beginnings; all turns are made up."""

import random
from collections import defaultdict

import pytest

from carelake.llm.prefix_trie import KEY, Trie, prefix_trie, two_fattest

SCHEMA = "conv_id long, turn long, role string, text string"


def test_two_fattest_is_divisible_by_the_largest_power_of_two():
    for high in range(1, 70):
        for low in range(high):
            power = lambda n: n & -n
            assert power(two_fattest(low, high)) == max(power(n) for n in range(low + 1, high + 1))


@pytest.mark.parametrize("seed", range(20))
def test_local_trie_counts_every_beginning(seed):
    draw = random.Random(seed)
    paths = {i: "".join(draw.choice("ab") for _ in range(draw.randrange(0, 30 if seed % 2 else 6))) for i in range(200)}
    trie, members = Trie(), defaultdict(list)
    for i, word in draw.sample(sorted(paths.items()), len(paths)):
        trie.insert(i, [(word[: d + 1], d) for d in range(len(word))], [ord(c) for c in word])
        for d in range(len(word) + 1):
            members[word[:d]].append(i)
    found = {(row[0] if row[2] else ""): row[5:7] for row in trie.expanded()}
    assert found == {beginning: (min(ids), len(ids)) for beginning, ids in members.items()}


def test_nodes_and_ends_match_sets_of_beginnings(spark):
    draw = random.Random(3)
    rows = []
    for i in range(120):
        for turn in range(draw.randrange(1, 25 if i % 7 == 0 else 5)):
            rows.append((i, draw.choice([turn, turn, None]), draw.choice(["user", "user", None]), draw.choice(["a", "a", "é🙂", "", None])))
    rows += [(500, None, None, None), (None, 1, "user", "nobody's"), *rows[:5]]
    paths, members = defaultdict(list), defaultdict(list)
    for i, turn, role, text in rows:
        if i is not None:
            paths[i] += [(-1 if turn is None else turn, role or "", text or "")] * (role is not None or text is not None)
    for i, turns in paths.items():
        turns = [t[1:] for t in sorted(turns)]
        paths[i] = tuple(turns)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
    want = set()
    for top, ids in members.items():
        below = [b for b in members if b[: len(top)] == top]
        leaves = sum(all(m[: len(b)] != b or m == b for m in below) for b in below)
        saved = sum((len(members[b]) - 1) * len(b[-1][1].encode()) for b in below if b)
        children = sum(len(b) == len(top) + 1 for b in below)
        want.add((min(ids), len(top), min(members[top[:-1]]) if top else None, len(ids), children, leaves, saved, tuple(sorted(i for i in ids if paths[i] == top))))
    nodes, ends = prefix_trie(spark.createDataFrame(rows, SCHEMA))
    last = defaultdict(list)
    for row in ends.collect():
        last[row.high, row.low].append(row.conv_id)
    got = [tuple(r)[2:] + (tuple(sorted(last[r.high, r.low])),) for r in nodes.collect()]
    assert len(got) == len(want) and set(got) == want


def test_no_conversations(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == ends.count() == 0 and nodes.columns[:2] == KEY
