"""Groups against a comparison of all pairs; all texts are made up."""

import random
import re

import pytest

from carelake.llm.chosen_paths import near_duplicates

SCHEMA = "doc_id long, text string, n_shingles int, component_id string"  # with names that the result uses as well


def word_sets(text, length):
    words = [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i : i + length]) for i in range(max(len(words) - length + 1, 1))} if words else set()


def groups(rows, length):
    sets = [word_sets(text, length) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    out = []
    for (key, _), own, g in zip(rows, sets, group):
        keys = [k for (k, _), other in zip(rows, group) if other == g and k is not None]
        name = min(keys, default=None)
        out.append((key, len(own), name, key == name))
    return out


def found(spark, rows, **how):
    df = spark.createDataFrame([(i, text, 0, "") for i, text in rows], SCHEMA)
    return [tuple(r) for r in near_duplicates(df, **how).collect()]


def texts(seed, families, copies, words=60):
    draw = random.Random(seed)
    for _ in range(families):
        base = [f"w{draw.randrange(5_000)}" for _ in range(draw.randrange(3, words))]
        for _ in range(draw.randrange(1, copies)):
            new = list(base)
            for _ in range(draw.randrange(0, 5)):
                new[draw.randrange(len(new))] = f"w{draw.randrange(5_000)}"
            yield " ".join(new)


def sorted_rows(rows):
    return sorted(rows, key=str)


@pytest.mark.parametrize("length", [2, 5])
def test_groups_match_all_pairs(spark, length):
    rows = list(enumerate(texts(length, 60, 6)))
    rows += [(900, None), (901, ""), (902, " \t"), (903, "One"), (904, "oNE"), (905, "Ünï cödé"), rows[0], (None, rows[1][1]), (None, rows[7][1] + " more"), (950, "long " * 50_000)]
    assert sorted_rows(found(spark, rows, length=length)) == sorted_rows(groups(rows, length))


def test_a_large_family_is_divided_without_loss(spark):
    base = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(base[:i] + ["other", str(i)] + base[i + 2 :])) for i in range(150)] + list(enumerate(texts(9, 10, 4), 200))
    assert sorted_rows(found(spark, rows, length=2, node_sets=20)) == sorted_rows(groups(rows, 2))


def test_a_chain_through_a_row_without_key_holds(spark):
    words = [f"w{i}" for i in range(101)]
    change = lambda n: " ".join(words[:50] + [f"x{i}" if i < n else w for i, w in enumerate(words[50:])])
    rows = [(1, change(0)), (None, change(10)), (2, change(20))]
    assert {r[2] for r in found(spark, rows, length=1)} == {r[2] for r in groups(rows, 1)} == {1}


def test_no_documents(spark):
    assert found(spark, []) == []
