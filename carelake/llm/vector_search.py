"""Nearest neighbours with randomly rotated one-bit codes.

Every distinct vector is turned by one random rotation into a space of more
dimensions and kept as the signs of its coordinates, its length, and how well the
signs represent it.  From the packed signs the search estimates each inner product
with a query, and a bound on the estimate's error.  Only vectors that the bound
leaves a chance are fetched and compared with the query exactly.

Queries and codes are dealt into blocks of bounded size, and every pair of blocks
is one task.  So the part of the work that grows with queries times vectors moves
and reads codes alone; the vectors themselves are shuffled a fixed number of times.

Defined cases: vectors that are NULL, empty, zero or hold NULL or non-finite
components take no part, nor do rows without an id.  Only vectors of a query's
own dimension are compared with it.  Repeated rows are candidates of their own,
except for the query's own id; of queries that share an id, the smallest vector is
searched.  Ties go to the smaller id.  Empty tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.batches import table
from carelake.session import ensure_checkpoint_dir

BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 5_000
#: Queries whose estimates are held in memory at a time.
RUN_QUERIES = 200
#: Standard deviations that an estimate may be off.
ERROR = 2.0


def code_bits(dimension: int) -> int:
    """Bits of a code: eight for each dimension up to 1,024 bits, then as many as there are dimensions."""
    return -(-max(dimension, min(8 * dimension, 1024)) // 8) * 8


@lru_cache(maxsize=4)
def rotation(dimension: int) -> np.ndarray:
    """Orthonormal columns, which keep lengths and angles."""
    return np.linalg.qr(np.random.default_rng(11).normal(size=(code_bits(dimension), dimension)))[0].astype(np.float32)


def turn(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(rotated unit vectors, lengths)."""
    length = np.linalg.norm(vectors, axis=1)
    return (vectors / length[:, None]).astype(np.float32) @ rotation(vectors.shape[1]).T, length


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(packed signs, lengths, inner product of each unit vector with its signs' unit vector)."""
    turned, length = turn(vectors)
    return np.packbits(turned > 0, axis=1), length, np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


def distance_bounds(queries: np.ndarray, signs: np.ndarray, length: np.ndarray, fit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest likely squared distance of each query (row) to each coded vector (column); ``signs`` are -1 or 1."""
    turned, own = turn(queries)
    bits = turned.shape[1]
    inner = turned @ signs.T / (np.sqrt(bits) * fit)
    error = ERROR * np.sqrt(np.maximum(1 - fit**2, 0) / fit**2 / (bits - 1)) + 1e-4
    scale = 2 * own[:, None] * length
    middle = length**2 + own[:, None] ** 2 - scale * inner
    return middle - scale * error, middle + scale * error


def _encode_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        for size in rows["size"].unique().to_pylist():
            same = rows.filter(pc.equal(rows["size"], size))
            signs, length, fit = encode(np.stack(same["vector"].to_numpy()).astype(np.float64))
            columns = [same["place"].combine_chunks(), same["size"].combine_chunks(), pa.array([s.tobytes() for s in signs], pa.binary()), pa.array(length), pa.array(fit, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["place", "size", "signs", "length", "fit"])


FOUND = pa.schema([("query_id", pa.int64()), ("place", pa.int64()), ("low", pa.float64()), ("high", pa.float64())])


def _search(wanted: int):
    """For a block of queries and one of codes: the vectors that may be among the ``wanted`` nearest of the block."""

    def search(queries: pa.Table, codes: pa.Table) -> pa.Table:
        if not len(queries) or not len(codes):
            return FOUND.empty_table()
        packed = np.frombuffer(b"".join(codes["signs"].to_pylist()), dtype=np.uint8).reshape(len(codes), -1)
        signs = np.unpackbits(packed, axis=1).astype(np.float32) * 2 - 1
        places, length, fit = (codes[c].to_numpy() for c in ("place", "length", "fit"))
        parts = []
        for start in range(0, len(queries), RUN_QUERIES):
            asked = queries.slice(start, RUN_QUERIES)
            low, high = distance_bounds(np.stack(asked["vector"].to_numpy()).astype(np.float64), signs, length, fit)
            limit = np.partition(high, wanted - 1, axis=1)[:, wanted - 1 : wanted] if len(codes) > wanted else np.inf
            query, row = np.nonzero(low <= limit)
            parts.append(pa.table([asked["id"].to_numpy()[query], places[row], low[query, row], high[query, row]], schema=FOUND))
        return pa.concat_tables(parts)

    return search


def usable(vector: Column) -> Column:
    """Whether all components are finite and one is not 0."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def distinct_vectors(known: DataFrame, holders: int) -> DataFrame:
    """Each distinct vector once, with the ``holders`` smallest ids that have it and the number of rows of each.

    More ids of one vector cannot be among the nearest, so a vector repeated in a
    large part of the table costs no more than any other.
    """
    rows = known.groupBy("vector", "id").agg(F.count(F.lit(1)).alias("copies"))
    order = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    few = rows.withColumn("order", order).where(F.col("order") <= holders)
    grouped = few.groupBy("vector").agg(F.collect_list(F.struct("id", "copies")).alias("holders"))
    return grouped.select(F.xxhash64("vector").alias("place"), F.size("vector").alias("size"), "vector", "holders")


def nearest_vectors(rows: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", nearest: int = 10) -> DataFrame:
    """query_id, rank (from 1), ``key`` and score (Euclidean distance) of the ``nearest`` rows of each query."""
    chosen = lambda df: df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where(F.col("id").isNotNull() & usable(F.col("vector")))
    ensure_checkpoint_dir(rows.sparkSession)
    wanted = nearest + 1  # one of them may be the query's own
    vectors = distinct_vectors(chosen(rows), wanted).checkpoint()
    asked = chosen(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    row_blocks = -(-vectors.count() // BLOCK_VECTORS) or 1
    query_blocks = -(-asked.count() // BLOCK_QUERIES) or 1
    block = lambda column, count: F.pmod(F.xxhash64(column), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = asked.select("id", "vector", F.size("vector").alias("size"), block("id", query_blocks).alias("query_block"), every(row_blocks).alias("row_block"))
    codes = vectors.select("place", "size", "vector").mapInArrow(_encode_all, "place long, size int, signs binary, length double, fit double")
    right = codes.select("*", block("place", row_blocks).alias("row_block"), every(query_blocks).alias("query_block"))
    blocks = ["size", "query_block", "row_block"]
    found = left.groupBy(*blocks).cogroup(right.groupBy(*blocks)).applyInArrow(_search(wanted), "query_id long, place long, low double, high double")

    # the bound over all blocks leaves fewer vectors than those of single blocks
    all_blocks = Window.partitionBy("query_id").orderBy("high").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    near = found.withColumn("limit", F.nth_value("high", wanted).over(all_blocks)).where("limit IS NULL OR low <= limit").select("query_id", "place").distinct()
    pairs = near.join(vectors, "place").join(asked.select(F.col("id").alias("query_id"), F.col("vector").alias("query")), "query_id")
    squares = F.zip_with("vector", "query", lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double")))
    scored = pairs.where(F.size("vector") == F.size("query")).select(
        "query_id", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)).alias("score"), F.inline("holders")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return (
        scored.where("id != query_id")
        .select("query_id", "id", "score", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(nearest)).cast("int"))))
        .withColumn("rank", rank)
        .where(F.col("rank") <= nearest)
        .select("query_id", "rank", F.col("id").alias(key), "score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every embedding whose id is divisible by 100."""
    rows = table(spark, data_dir, "embeddings")
    return nearest_vectors(rows, rows.where("vec_id % 100 = 0"))
