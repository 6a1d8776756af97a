"""Column expressions for words and hashed word n-grams."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """A-Z to a-z and nothing else, whatever the language."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_off(text: Column, between: str) -> Column:
    """The non-empty parts of ``text`` between matches of a pattern; NULL text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), between), "")


def gram_hashes(words: Column, size: int) -> Column:
    """One 64-bit hash for each word position; the last ``size - 1`` hash fewer words and match no whole n-gram."""
    return F.transform(words, lambda word, i: F.xxhash64(F.lit(size), word, *[F.get(words, i + j) for j in range(1, size)]))


def whole_grams(words: Column, size: int) -> Column:
    """Only the hashes of ``size`` words; a shorter text has none."""
    return F.slice(gram_hashes(words, size), F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(0)))
