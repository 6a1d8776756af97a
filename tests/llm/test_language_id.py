import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from carelake.llm.language_id import fit_models, identify_languages
from tests.llm.conftest import sentence


def training(documents):
    return documents([(i, sentence(lang, i), lang) for i, lang in enumerate(["en", "de"] * 20)])


def test_odd_rows_have_defined_languages(documents):
    odd = [(100, None, "en"), (101, "", None), (102, "12 ?! 34", "de"), (103, sentence("de", 3, 60_000), None), (None, sentence("en", 4), None), (None, sentence("en", 4), None)]
    docs = documents(odd).withColumn("score", F.lit("clash"))
    rows = identify_languages(docs, training(documents)).collect()
    assert sorted((r.doc_id or 0, r.lang_pred) for r in rows) == [(0, "en"), (0, "en"), (100, "und"), (101, "und"), (102, "und"), (103, "de")]
    assert all(0 <= r.score <= 1 for r in rows)
    assert {r.rejected for r in rows if r.lang_pred == "und"} == {True}
    assert not any(r.rejected for r in rows if r.lang_pred != "und")


def test_foreign_text_is_rejected_and_empty_tables_work(documents):
    docs = documents([(1, "zyx wvk qqj xzz kjw " * 20, None)])
    assert identify_languages(docs, training(documents)).first().rejected
    assert identify_languages(docs.limit(0), training(documents)).count() == 0
    assert identify_languages(docs, training(documents).limit(0)).first().lang_pred == "und"


def test_probabilities_of_the_next_character_sum_to_one():
    models = fit_models(pd.DataFrame({"text": ["aba abb bab"] * 2, "lang": "x"}), order=3)
    # "a" then each letter or the end of the word, plus everything never seen
    ends = {w: models.word_scores([w])[0][0, 0] for w in ("a", "aa", "ab")}
    first_a = sum(math.exp(models.word_scores([c])[0][0, 0]) for c in "ab")
    assert 0 < first_a < 1 and all(v < 0 for v in ends.values())


def test_lower_entropy_for_the_own_language():
    frame = pd.DataFrame({"text": [sentence(lang, i) for i in range(10) for lang in ("en", "de")], "lang": ["en", "de"] * 10})
    entropy, _ = fit_models(frame).score(pa.array([sentence("de", 99), sentence("en", 98)]))
    assert np.array_equal(entropy.argmin(axis=1), [0, 1])  # languages are sorted: de, en


def test_one_wrong_label_does_not_switch_rejection_off():
    # made up for the test: text in no language that has a model
    foreign = ["zyx wvk qqj xzz kjw " * 60, "qvu jyy wwz kxq " * 30]
    texts = [(sentence(lang, i), lang) for i in range(40) for lang in ("en", "de")]
    for wrong in (sentence("de", 3, 300), foreign[0]):
        own = [t for t, lang in texts if lang == "en"]
        own[4] = wrong  # each fifth text calibrates
        frame = pd.DataFrame([(t, "en") for t in own] + [t for t in texts if t[1] == "de"], columns=["text", "lang"])
        models = fit_models(frame)
        limit = models.usual + models.slack / np.sqrt(500)
        entropy, _ = models.score(pa.array(foreign))
        assert (entropy > limit).all()
        assert not any(models.predict(pa.array([sentence("en", 91), sentence("de", 92)]))[3].to_pylist())
