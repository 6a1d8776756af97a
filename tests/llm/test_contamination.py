import random
import re

from carelake.llm.contamination import find_contained_items


def shingles(text, size):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def test_matches_brute_force(spark, documents):
    rng = random.Random(3)
    word = lambda: rng.choice("ka lo mi ne pu ra si to".split()) + rng.choice("ba de fi go".split())
    items = [(i, " ".join(word() for _ in range(rng.randint(6, 60)))) for i in range(30)] + [(90, "two words"), (91, ""), (92, None), (None, "five words without any key")]
    docs = []
    for i in range(60):
        words = (items[i % 30][1]).split()
        for _ in range(i % 6):
            words[rng.randrange(len(words))] = word()
        docs.append((i, " ".join([word() for _ in range(rng.randint(0, 900))] + words + [word()]), "en"))
    docs += [(100, "Two, WORDS", "en"), (101, None, "en"), (102, "", "en"), (None, "five words without any key", "en")] + docs[:3]
    expected = set()
    for item, text in items:
        size = min(5, len((text or "").split()))
        own = shingles(text, size) if size else set()
        expected |= {(doc, item) for doc, body, _ in docs if own and len(own & shingles(body, size)) >= 0.8 * len(own)}
    found = find_contained_items(documents(docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(expected) and {(r.doc_id, r.item_id) for r in found} == expected
    assert len(expected) > 20


def test_items_that_share_a_key_are_not_added_up(spark, documents):
    one, two = (" ".join(f"{word}{i}" for i in range(24)) for word in ("sun", "moon"))
    halves = " ".join(one.split()[:12] + two.split()[:12])
    items = spark.createDataFrame([(1, one), (1, two), (1, two)], "item_id long, text string")
    found = find_contained_items(documents([(1, halves, "en"), (2, two, "en"), (3, one + " " + two, "en")]), items).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in found) == [(2, 1, 1.0), (3, 1, 1.0)]


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_contained_items(documents([(1, "a b c d e f", "en")]), none).count() == 0
    assert find_contained_items(documents([]), spark.createDataFrame([(1, "a b c")], "item_id long, text string")).count() == 0
