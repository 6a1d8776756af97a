import os

import tiktoken
from pyspark.sql import functions as F

from carelake.llm.byte_bpe import Ranks, round_trip

#: Made-up texts with the odd cases of the split pattern.
TEXTS = [
    "Hello world, it's   spaced\n\n out  \t end ", "don't 've 12345 abc123", "", None, "   x  y \x1f z", "naïve Über ñandú 漢字 かな 🙂🙂",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 5, "  lead", "trail  ", "a\x00b", "\r\n\r\nx", "!!'s $$$'t", "word " * 3000, " ",
]


def test_equals_the_library_and_decodes_to_the_text(documents):
    ranks = Ranks.read(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks={t: i for i, t in enumerate(ranks.tokens)}, special_tokens={})
    docs = documents([(i, t, "en") for i, t in enumerate(TEXTS + [t for t in TEXTS if t and "\x1f" not in t])]).withColumn("ids", F.lit("clash"))
    for one_by_one in (False, True):
        rows = round_trip(docs.repartition(40) if one_by_one else docs.coalesce(1), ranks).collect()
        assert len(rows) == docs.count()
        for row in rows:
            assert row["ids"] == library.encode_ordinary(row.text or ""), row.text
            assert bytes(row.decoded) == (row.text or "").encode()
    assert round_trip(docs.limit(0), ranks).count() == 0
