import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from carelake.llm.token_files import read_token_files, write_token_files

#: Made-up texts, some with accents written apart, contractions and names of special tokens.
TEXTS = ["Hello, World's end! 12ab", None, "", "H̱a été", "<|endoftext|> don't", " x　y\x1fz", "word, " * 4000, "Hello, World's end! 12ab"]


def test_files_hold_what_the_library_gives(spark, documents, scratch_dir):
    with open(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json", encoding="utf-8") as file:
        source = file.read()
    library = Tokenizer.from_str(source)
    library.encode_special_tokens = True
    keys = [5, 3, None, -4, 9, 7, 8, 5]
    rows = list(zip(keys, TEXTS, ["en"] * 8))
    manifest = write_token_files(documents(rows).repartition(3), f"{scratch_dir}/tokens", source)
    found = sorted(map(tuple, read_token_files(spark, f"{scratch_dir}/tokens").collect()), key=lambda r: r[1])
    start, expected = 0, []
    for key, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert found == expected
    assert manifest.groupBy().sum("n_tokens").first()[0] == start


def test_empty_table(spark, documents, scratch_dir):
    with open(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json", encoding="utf-8") as file:
        write_token_files(documents([]), f"{scratch_dir}/none", file.read())
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0
