"""Arrow helpers shared by the text operators.

Natural text repeats its words, so the operators score or encode each distinct
word of a batch once and spread the result over the places where it stands.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf
from pyspark.sql.types import StructField, StructType

#: Texts are handled in runs of about so many bytes, whatever the size of a row.
RUN_BYTES = 4_000_000
#: Distinct words are spelled out in blocks, which bounds the arrays of their characters.
BLOCK_WORDS = 8_000
SPACE = 32


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def runs(texts: pa.Array, max_bytes: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """(start, length) of consecutive rows holding about ``max_bytes`` of text, one row at least."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield start, stop - start
        start = stop


def add_columns(
    df: DataFrame,
    text: str,
    fields: list[StructField],
    make: Callable[[], Callable],
    keep: list[str] | None = None,
    run_bytes: int = RUN_BYTES,
) -> DataFrame:
    """``df`` with columns computed from each whole text, in one narrow pass.

    ``make`` runs once in each task and returns a function from an Arrow array of
    strings (NULL arrives as the empty string) to one array for each of
    ``fields``.  ``keep`` names the input columns to return; by default all are,
    and then only the texts travel to Python, not the whole rows.  An input
    column with the name of a new one gives way to it.
    """
    new = {f.name for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c not in new]
    own = "__text"
    while own in df.columns:
        own += "_"
    texts = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    if keep is None:

        def beside(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compute = make()
            for part in parts:
                found = [pa.StructArray.from_arrays(compute(part.slice(*run)), names=[f.name for f in fields]) for run in runs(part, run_bytes)]
                yield pa.concat_arrays(found) if found else pa.StructArray.from_arrays(compute(part), names=[f.name for f in fields])

        # called non-deterministic, so that a filter on a new column doesn't compute it a second time
        found = arrow_udf(beside, StructType(fields)).asNondeterministic()(texts)
        return df.withColumn(own, found).select(*[F.col(f"`{c}`") for c in kept], *[F.col(f"{own}.{f.name}") for f in fields])
    source = df.select(*[F.col(f"`{c}`") for c in kept], texts.alias(own))
    schema = StructType([source.schema[c] for c in kept] + fields)

    def work(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for part in parts:
            if not part.num_rows:
                continue
            texts = part.column(part.num_columns - 1)
            for start, length in runs(texts, run_bytes):
                columns = compute(texts.slice(start, length))
                rows = [part.column(i).slice(start, length) for i in range(part.num_columns - 1)]
                yield pa.RecordBatch.from_arrays(rows + columns, names=kept + [f.name for f in fields])

    return source.mapInArrow(work, schema)


def split_words(texts: pa.Array, between: str | None = None) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """(bounds, codes, words): the words of row i are ``words[codes[bounds[i]:bounds[i + 1]]]``, empty ones left out.

    ``between`` is a pattern; without one, words end at ASCII white space.
    """
    lists = pc.split_pattern_regex(texts, between) if between else pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    filled = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    counts = np.concatenate([[0], np.cumsum(filled)])
    offsets = lists.offsets.to_numpy()
    bounds = counts[offsets - offsets[0]]
    coded = flat.filter(pa.array(filled)).dictionary_encode()
    return bounds, coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist()


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive bounds; 0 where a row is empty."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype=values.dtype)
    full = np.flatnonzero(bounds[1:] > bounds[:-1])
    if len(full):
        out[full] = np.add.reduceat(values, bounds[:-1][full], axis=0)
    return out


def blocks(words: list[str]) -> Iterator[list[str]]:
    for start in range(0, len(words), BLOCK_WORDS):
        yield words[start : start + BLOCK_WORDS]


class Spelling:
    """Code points of distinct words in one array, each word between two spaces, for vectorised character n-grams."""

    def __init__(self, words: list[str]):
        self.points = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        spaces = np.flatnonzero(self.points == SPACE)
        #: Each word's part: its letters and the space after them.
        self.starts = spaces[:-1] + 1
        self.lengths = np.diff(spaces)
        before = np.repeat(spaces[:-1], self.lengths)
        #: How many characters of the word, the space before it included, stand before each position.
        self.depth = np.concatenate([[0], np.arange(1, len(self.points)) - before])

    def hashes(self, longest: int) -> Iterator[tuple[int, np.ndarray]]:
        """(n, hash of the n-gram ending at each position) for n from 1; meaningful where ``depth >= n - 1``."""
        points = self.points.astype(np.uint64)
        current = points + np.uint64(1)
        yield 1, current
        for n in range(2, longest + 1):
            current = np.concatenate([[np.uint64(0)], current[:-1]]) * np.uint64(0x9E3779B97F4A7C15) + points + np.uint64(n)
            yield n, current


def stable_share(key: Column, wanted: int, total: int) -> Column:
    """True for about ``wanted`` of ``total`` rows, chosen by a hash of ``key`` and so the same in every run."""
    return F.pmod(F.xxhash64(key, F.lit(97)), F.lit(1_000_000)) < F.lit(min(1_000_000, -(-1_000_000 * wanted // max(total, 1))))
