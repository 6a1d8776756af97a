import numpy as np
import pyarrow as pa

from carelake.llm.batches import split_words
from carelake.llm.co_training import GRAM_BUCKETS, WHITE_SPACE, gram_odds, gram_shares, score_quality
from tests.llm.conftest import sentence


def test_shouting_and_symbols_are_low_quality(spark, documents):
    """Made-up rule: every third text is shouted with symbols and labelled 0."""
    def text(i):
        return sentence("en", i).upper().replace(" ", "!! ") if i % 3 == 0 else sentence("en", i)

    docs = documents([(i, text(i), "en") for i in range(240)])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(120)], "doc_id long, quality int")
    odd = [(900, None, None), (901, "", "en"), (None, sentence("en", 7, 20_000), "en"), (None, sentence("en", 7, 20_000), "en")]
    rows = score_quality(docs.unionByName(documents(odd)), docs, labels).collect()
    assert len(rows) == 244 and all(0 <= r.score <= 1 for r in rows)
    fresh = [r for r in rows if r.doc_id is not None and 120 <= r.doc_id < 240]
    assert sum(r.predicted == int(r.doc_id % 3 > 0) for r in fresh) >= 0.97 * len(fresh)
    assert score_quality(docs.limit(0), docs, labels).count() == 0
    assert {r.predicted for r in score_quality(docs, docs, labels.where("quality = 1")).collect()} == {1}


def test_words_alone_tell_quality(spark, documents):
    """Made-up rule: both kinds are written alike, but use other words; metadata says nothing."""
    def text(i):
        return " ".join(["clear proof of".split(), "click cheap to".split()][i % 2][(i + j * j) % 3] for j in range(20 + i % 7))

    docs = documents([(i, text(i), "en") for i in range(300)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)], "doc_id long, quality int")
    fresh = score_quality(docs, docs, labels).where("doc_id >= 150").collect()
    assert sum(r.predicted == r.doc_id % 2 for r in fresh) >= 0.97 * len(fresh)


def test_weighing_words_equals_weighing_shares():
    texts = pa.array(["", "One two one TWO", "x", "Straße " * 50 + "end", "a b " * 60_000])
    parts, weights = split_words(texts, WHITE_SPACE), np.random.default_rng(1).normal(size=2 * GRAM_BUCKETS)
    shares = gram_shares(parts)
    assert np.allclose(shares[:, :GRAM_BUCKETS].sum(axis=1), [0, 1, 1, 1, 1])
    assert np.allclose(shares @ weights, gram_odds(parts, weights))
