import random

from pyspark.sql import functions as F

from carelake.llm import jaccard_join


def brute_force(rows, length, percent):
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append({tuple(words[i : i + length]) for i in range(len(words) - length + 1)} or ({tuple(words)} if words else set()))
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return sorted((rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows)))


def made_up(seed, longest=200):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(3))
    rows = []
    for family in range(12):
        words = [word() for _ in range(rng.randint(3, longest))]
        for _ in range(8):
            own = list(words)
            for _ in range(rng.randint(0, 4 * longest // 200)):
                own[rng.randrange(len(own))] = word()
            rows.append(" ".join(own))
    rows += ["", None, "one", "ONE", "one two", "  ", "one"]
    return list(enumerate(rows, start=5))


def test_groups_match_brute_force(documents, monkeypatch):
    rows = made_up(1)
    docs = documents([(i, t, "en") for i, t in rows]).withColumn("size", F.lit("clash")).withColumn("set_id", F.lit("clash"))
    for length, percent in ((3, 90), (5, 80)):
        got = sorted(tuple(r) for r in jaccard_join.similar_groups(docs, length=length, percent=percent).collect())
        assert got == brute_force(rows, length, percent)


def test_large_families_are_cut_into_blocks(documents, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_MEMBERS", 300)
    rows = made_up(2)
    got = sorted(tuple(r) for r in jaccard_join.similar_groups(documents([(i, t, "en") for i, t in rows])).collect())
    assert got == brute_force(rows, 3, 90)


def test_large_sets_are_compared_by_parts(documents):
    rows = made_up(3, longest=2500)
    got = sorted(tuple(r) for r in jaccard_join.similar_groups(documents([(i, t, "en") for i, t in rows])).collect())
    assert got == brute_force(rows, 3, 90)


def test_empty_table_and_missing_keys(documents):
    assert jaccard_join.similar_groups(documents([])).count() == 0
    rows = jaccard_join.similar_groups(documents([(None, "a b c d", "en"), (7, "a b c d", "en"), (None, None, "en")])).collect()
    assert sorted((r.component_id or 0) for r in rows) == [0, 7, 7]


def test_a_chain_through_a_row_without_key_holds(documents):
    words = [f"w{i}" for i in range(101)]
    change = lambda n: " ".join(words[:50] + [f"x{i}" if i < n else w for i, w in enumerate(words[50:])])
    rows = jaccard_join.similar_groups(documents([(1, change(0), "en"), (None, change(10), "en"), (2, change(20), "en")]), length=1, percent=80).collect()
    assert {r.component_id for r in rows} == {1}
