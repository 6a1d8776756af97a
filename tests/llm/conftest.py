import pytest
from pyspark.sql import types as T

#: Made-up syllables: each language writes its words with its own ones.
SYLLABLES = {"en": ["the", "on", "tion", "er"], "de": ["sch", "ein", "ung", "pf"]}


def sentence(lang: str, seed: int, words: int = 30) -> str:
    parts = SYLLABLES[lang]
    return " ".join(parts[(seed * 7 + i * i) % 4] + parts[(seed + i * 3) % 4] * (i % 3 > 0) for i in range(words))


@pytest.fixture()
def documents(spark):
    """A function from (doc_id, text, lang) rows to a table like ``documents``."""
    schema = T.StructType(
        [T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType())]
    )

    def build(rows):
        return spark.createDataFrame([(i, t, lang, "src", None if t is None else len(t)) for i, t, lang in rows], schema)

    return build
