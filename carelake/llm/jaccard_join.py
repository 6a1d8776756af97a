"""Documents whose sets of word n-grams are nearly equal, and the groups they form.

Two sets of n-grams can only reach the wanted Jaccard similarity when they share
one of their first n-grams in a common order, and when their sizes are close.
The join uses both:

1. Each text becomes a set of n-gram hashes.  Equal sets are one set from here
   on.  A large set is dealt into parts by its members' hashes.  Of two similar sets at
   least one pair of parts is as similar as the whole, so each part is searched
   like a set.  It gets a bitmap in which each n-gram flips one bit.
2. Tiles collect the parts that share one of their first n-grams, in order of
   size.  Two bitmaps differ in at most as many bits as the sets differ in
   members, so their bit count bounds the overlap from above and rules most pairs
   out.  A tile returns only links that join groups not joined yet, never all pairs.
3. What is left forms families, cut into tiles by size band.  There the sorted
   hash arrays of the sets are intersected exactly.

Defined cases: texts without words have an empty set and are linked with
nothing; texts of fewer words than an n-gram have one member, the whole sequence.
Repeated rows are copies of each other.  Rows without key are compared like all
others, but never name a group that has a key.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from carelake.llm.batches import add_columns, split_words, table
from carelake.operators.components import connected_components
from carelake.session import new_work_dir

#: Texts are described in smaller runs than usual: a run's sets take several times its own size.
RUN_BYTES = 4_000_000
BITMAP_BYTES = 32
#: Bitmaps made at a time, which bounds the memory for their counts.
BITMAP_ROWS = 10_000
#: N-grams that one tile of the exact step holds; larger families are cut into blocks, and each pair of blocks is a tile.
TILE_MEMBERS = 1_000_000
#: Members of a part on average, at most; more would fill its bitmap and make all parts look alike.
PART_MEMBERS = 256
PART = StructType([StructField("size", LongType()), StructField("first", ArrayType(LongType())), StructField("bitmap", BinaryType())])
FIELDS = [StructField("size", LongType()), StructField("set_id", LongType()), StructField("parts", ArrayType(PART))]


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(bounds, hashes): the distinct n-gram hashes of each text in ascending order."""
    bounds, codes, words = split_words(pc.ascii_lower(texts))
    if not words:
        return np.zeros(len(texts) + 1, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    word = pd.util.hash_array(np.array(words, dtype=object), categorize=False)[codes]
    sizes = np.diff(bounds)
    row = np.repeat(np.arange(len(sizes)), sizes)
    left = bounds[1:][row] - np.arange(len(word))  # words from here to the end of the text
    hashes = np.zeros(len(word), dtype=np.uint64)
    for i in range(length):
        ahead = np.zeros(len(word), dtype=np.uint64)
        ahead[: len(word) - i] = word[i:]
        hashes = np.where(left > i, _mix(hashes + ahead + np.uint64(i + 1)), hashes)
    starts = (left >= length) | ((sizes[row] < length) & (left == sizes[row]))
    row, hashes = row[starts], hashes[starts]
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.concatenate([[True], (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])])
    row, hashes = row[new], hashes[new]
    return np.searchsorted(row, np.arange(len(texts) + 1)), hashes


def set_ids(bounds: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One 64-bit number for each set, equal for equal sets."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_mix(hashes + np.uint64(1)), dtype=np.uint64)])
    return _mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def bitmaps(bounds: np.ndarray, hashes: np.ndarray, size: int = BITMAP_BYTES) -> np.ndarray:
    """One row of 64-bit words for each set, every member flipping one bit; ``size`` bytes, a power of two from 8 on."""
    bits = 8 * size
    out = []
    for start in range(0, len(bounds) - 1, BITMAP_ROWS):
        own = bounds[start : start + BITMAP_ROWS + 1]
        row = np.repeat(np.arange(len(own) - 1), np.diff(own))
        bit = (_mix(hashes[own[0] : own[-1]]) >> np.uint64(20)) & np.uint64(bits - 1)
        flips = np.bincount(row * bits + bit.astype(np.int64), minlength=(len(own) - 1) * bits) & 1
        out.append(np.packbits(flips.astype(np.uint8)).view(np.uint64).reshape(-1, size // 8))
    return np.concatenate(out) if out else np.zeros((0, size // 8), dtype=np.uint64)


def part_counts(sizes: np.ndarray) -> np.ndarray:
    """Into how many parts sets of these sizes are dealt: a power of two."""
    return 1 << np.ceil(np.log2(np.maximum(sizes / PART_MEMBERS, 1))).astype(np.int64)


def set_parts(bounds: np.ndarray, hashes: np.ndarray, rows: np.ndarray, counts: np.ndarray, percent: int) -> pa.Table:
    """row, size, first and bitmap of each part that has members, when set ``rows[i]`` is dealt into ``counts[i]`` parts."""
    sizes = np.diff(bounds)[rows]
    owner = np.repeat(np.arange(len(rows)), sizes)
    members = hashes[np.arange(len(owner)) + np.repeat(bounds[rows] - (np.cumsum(sizes) - sizes), sizes)]
    before = np.cumsum(counts) - counts
    part = before[owner] + (members & (counts[owner] - 1).astype(np.uint64)).astype(np.int64)
    order = np.argsort(part, kind="stable")  # members stay in ascending order within a part
    part, members = part[order], members[order]
    filled, starts = np.unique(part, return_index=True)
    ends = np.append(starts, len(part))
    sizes = np.diff(ends)
    # a similar part shares at least percent/100 of the members, so one of these
    wanted = sizes - (percent * sizes + 99) // 100 + 1
    offsets = np.concatenate([[0], np.cumsum(wanted)])
    row = np.searchsorted(before, filled, side="right") - 1
    # only parts of equally many are compared, so their number takes part in the key
    keys = _mix(members[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], wanted)] + np.repeat(counts[row], wanted).astype(np.uint64))
    first = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys.view(np.int64)))
    maps = pa.Array.from_buffers(pa.binary(BITMAP_BYTES), len(filled), [None, pa.py_buffer(bitmaps(ends, members).tobytes())])
    return pa.table({"row": rows[row], "size": sizes, "first": first, "bitmap": maps.cast(pa.binary())})


def _describe(length: int, percent: int):
    """Size, identity and parts of each text's set; the parts only once for equal sets of a task."""

    def make():
        known: set[int] = set()

        def describe(texts: pa.Array) -> list[pa.Array]:
            bounds, hashes = shingle_sets(texts, length)
            sizes = np.diff(bounds)
            ids = set_ids(bounds, hashes)
            at = np.unique(ids, return_index=True)[1]
            fresh = np.array([i for i in at.tolist() if sizes[i] and int(ids[i]) not in known], dtype=np.int64)
            known.update(ids[fresh].tolist())
            # a larger similar set may be dealt into more parts, so a smaller one offers both numbers
            counts, more = part_counts(sizes[fresh]), part_counts(sizes[fresh] * 100 // percent)
            both = counts != more
            parts = set_parts(bounds, hashes, np.append(fresh, fresh[both]), np.append(counts, more[both]), percent).sort_by("row")
            offsets = np.searchsorted(parts["row"].to_numpy(), np.arange(len(texts) + 1))
            columns = [parts[f.name].combine_chunks() for f in PART]
            return [
                pa.array(sizes.astype(np.int64)),
                pa.array(ids, mask=sizes == 0),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, names=PART.names)),
            ]

        return describe

    return make


class Groups:
    """Union-find over positions."""

    def __init__(self, count: int):
        self.parent = np.arange(count)

    def roots(self) -> np.ndarray:
        while True:
            above = self.parent[self.parent]
            if np.array_equal(above, self.parent):
                return above
            self.parent = above

    def join(self, a: int, b: int) -> bool:
        parent = self.parent
        while parent[a] != a:
            a = parent[a]
        while parent[b] != b:
            b = parent[b]
        if a != b:
            parent[max(a, b)] = min(a, b)
        return a != b


def _may_link(size_a, size_b, map_a, map_b, percent: int) -> np.ndarray:
    """Whether the bit count leaves room for enough overlap: union - overlap <= (100 - p) / (100 + p) * (a + b)."""
    differ = np.bitwise_count(map_a ^ map_b).sum(axis=-1, dtype=np.int64)
    return differ * (100 + percent) <= (100 - percent) * (size_a + size_b)


def _candidate_links(percent: int):
    def tiles(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for part in parts:
            rows = pa.Table.from_batches([part])
            rows = pa.concat_tables([rest, rows]) if rest is not None else rows
            keys = rows["key"].to_numpy()
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last tile may go on in the next batch
            yield links(rows.slice(0, whole))
            rest = rows.slice(whole)
        if rest is not None:
            yield links(rest)

    def links(rows: pa.Table) -> pa.RecordBatch:
        key = rows["key"].to_numpy()
        same = key[1:] == key[:-1]
        shared = np.concatenate([same, [False]]) | np.concatenate([[False], same]) if len(key) else np.zeros(0, bool)
        key, size = key[shared], rows["size"].to_numpy()[shared]
        ids, at = np.unique(rows["set_id"].to_numpy()[shared], return_inverse=True)
        maps = np.frombuffer(b"".join(rows["bitmap"].filter(pa.array(shared)).to_pylist()), dtype=np.uint64).reshape(-1, BITMAP_BYTES // 8)
        groups, found = Groups(len(ids)), []
        left, step = np.arange(len(key)), 0
        while len(left):
            step += 1
            left = left[left + step < len(key)]
            left = left[(key[left] == key[left + step]) & (size[left + step] * percent <= 100 * size[left])]
            root = groups.roots()
            apart = left[root[at[left]] != root[at[left + step]]]
            near = apart[_may_link(size[apart], size[apart + step], maps[apart], maps[apart + step], percent)]
            found += [(a, b) for a, b in zip(at[near].tolist(), at[near + step].tolist()) if groups.join(a, b)]
        pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], names=["a", "b"])

    return tiles


def exact_links(length: int, percent: int):
    def tile(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("size")
        bounds, hashes = shingle_sets(rows["text"].combine_chunks(), length)
        # about four bits for each member, so that long texts are told apart as well as short ones
        wide = max(BITMAP_BYTES, 1 << int(len(hashes) / max(len(rows), 1) / 2).bit_length())
        size, maps, ids = np.diff(bounds), bitmaps(bounds, hashes, wide), set_ids(bounds, hashes)
        own_text = ids == rows["set_id"].to_numpy()  # a repeated key may bring another text
        if not own_text.all():
            return tile(rows.filter(pa.array(own_text)))
        groups, found = Groups(len(ids)), []
        below = int(pc.sum(rows["below"]).as_py())  # the band below has the smaller sets, so they come first
        for i in range(len(ids) - 1):
            stop = int(np.searchsorted(size, 100 * size[i] // percent, side="right"))
            others = np.arange(max(i + 1, below), stop)
            if not len(others):
                continue
            root = groups.roots()
            others = others[root[others] != root[i]]
            others = others[_may_link(size[i], size[others], maps[i], maps[others], percent)]
            if len(others):
                own = hashes[bounds[i] : bounds[i + 1]]
                for j in others.tolist():
                    both = len(np.intersect1d(own, hashes[bounds[j] : bounds[j + 1]], assume_unique=True))
                    if 100 * both >= percent * (size[i] + size[j] - both) and groups.join(i, j):
                        found.append((ids[i], ids[j]))
        pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return tile


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 3, percent: int = 90) -> DataFrame:
    """``key``, n_shingles and component_id (smallest key of the group) of each row of ``docs``.

    Rows are linked when their sets of ``length``-word n-grams have a Jaccard
    similarity of at least ``percent`` / 100, which must be 50 or more.
    """
    spark = docs.sparkSession
    # a row is found again by its key and its text's hash, so that rows without key and repeated keys count as well
    source = docs.select(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("digest"), F.col(text).alias("text"))
    folder = new_work_dir(spark, "jaccard_join")
    add_columns(source, "text", FIELDS, _describe(length, percent), keep=["key", "digest"], run_bytes=RUN_BYTES).write.parquet(folder)
    sets = spark.read.parquet(folder)
    # each part once for each of its first members, ordered by size within a member's tile
    members = sets.select("set_id", F.inline("parts")).select(F.explode("first").alias("key"), "size", "set_id", "bitmap")
    tiles = members.repartition("key").sortWithinPartitions("key", "size", "set_id")
    families = connected_components(tiles.mapInArrow(_candidate_links(percent), "a long, b long"))
    # one text stands for all copies of a set
    shown = F.struct(F.col("key").isNull().alias("unnamed"), "key", "digest")
    chosen = sets.where("size > 0").groupBy("set_id").agg(F.min(shown).alias("shown"), F.first("size").alias("size"))
    band = F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(100 / percent)) + 1e-9)
    placed = (
        chosen.join(families.withColumnRenamed("node", "set_id"), "set_id")
        .withColumn("own_band", band)
        .withColumn("band", F.explode(F.array(F.col("own_band"), F.col("own_band") + 1)))
        .checkpoint()
    )
    # a tile compares its own band with itself and with the band below, which has a tile for its own pairs
    own = F.max((F.col("own_band") == F.col("band")).cast("int")).alias("own")
    weights = (
        placed.groupBy("component", "band")
        .agg(F.ceil(F.sum("size") / TILE_MEMBERS).alias("blocks"), F.count(F.lit(1)).alias("members"), own)
        .where("members > 1 and own = 1")
    )
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(F.least(other, block).alias("low"), F.greatest(other, block).alias("high")))
    tiled = placed.join(weights, ["component", "band"]).select(F.col("shown.key").alias("k"), F.col("shown.digest").alias("d"), "set_id", "size", "component", "band", (F.col("own_band") < F.col("band")).alias("below"), F.inline(pairs))
    exact = (
        source.join(tiled, F.col("key").eqNullSafe(F.col("k")) & F.col("digest").eqNullSafe(F.col("d")))
        .groupBy("component", "band", "low", "high")
        .applyInArrow(exact_links(length, percent), "a long, b long")
    )
    groups = connected_components(exact).withColumnRenamed("node", "set_id")
    first = sets.where("size > 0").groupBy("set_id").agg(F.min("key").alias("first_key")).join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    names = first.join(first.groupBy("component").agg(F.min("first_key").alias("component_id")), "component").select("set_id", "component_id")
    return sets.join(names, "set_id", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 or more of their 3-word shingles."""
    return similar_groups(table(spark, data_dir, "documents"))
