"""Near-duplicate texts by chosen paths: a forest of random trees that similar sets descend together.

Each text becomes a set of word n-grams, and each distinct set gets a signature:
its smallest member under each of many random orders.  In every node of a tree
the node itself chooses one such order, now and then two, and a set branches to
the child that is named after its smallest member there.  Two sets take the same
branch with a probability equal to their Jaccard similarity, so a pair as similar
as wanted keeps about one common node at any depth, while unlike sets part soon.

1. Every set descends ``DEPTH`` levels in each of ``TREES`` independent trees.
2. The sets of a small node are compared exhaustively by their signatures, which
   gives clusters of possible links.  Larger nodes branch again.  What stays
   together through all ``DESCENTS`` is a mass of near copies; it is dealt into
   blocks, and each pair of blocks is a cluster.
3. The full sets of a cluster are intersected exactly, and only true links count.

A pair at exactly the wanted similarity meets in one tree with a probability of
0.64, so seven trees miss 1 in 1,300; more similar pairs are missed far less.

Defined cases: texts without words have an empty set and are linked with
nothing; texts of fewer words than an n-gram have one member, the whole
sequence.  Repeated rows are copies of each other.  Rows without key are compared
like all others, but never name a group that has a key.  An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from carelake.llm.batches import add_columns, table
from carelake.llm.jaccard_join import Groups, exact_links, set_ids, shingle_sets
from carelake.operators.components import connected_components
from carelake.session import new_work_dir

TREES = 7
DEPTH = 3
#: How often the sets of too large nodes go ``DEPTH`` levels further down.
DESCENTS = 3
#: Random orders in a signature.
ORDERS = 64
#: One node in so many chooses two orders: 1.25 branches on average, the inverse of the similarity 0.8.
SECOND_BRANCH = 4
#: Standard deviations by which a signature may understate a similarity.
MARGIN = 3.2
#: Sets, and n-grams in them, that one task compares exhaustively.
NODE_SETS = 4_000
NODE_MEMBERS = 2_000_000
#: N-grams of small clusters that one task of the exact step takes together.
BATCH_MEMBERS = 250_000

_ODD = np.random.default_rng(5).integers(1, 2**63, ORDERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FIELDS = [StructField("size", LongType()), StructField("set_id", LongType()), StructField("signature", BinaryType())]
PLACES = "node long, set_id long, size long, sketch binary"
CLUSTERS = pa.schema([("cluster", pa.int64()), ("set_id", pa.int64()), ("size", pa.int64()), ("open", pa.bool_())])


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def signatures(bounds: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The smallest member of each non-empty set under each random order, as 32 bits."""
    out = np.empty((len(bounds) - 1, ORDERS), dtype=np.uint32)
    mixed = _mix(hashes)
    for i, odd in enumerate(_ODD):
        out[:, i] = np.minimum.reduceat(mixed * odd, bounds[:-1]) >> np.uint64(32)
    return out


def _describe(length: int):
    """Size, identity and signature of each text's set; the signature only once for equal sets of a task."""

    def make():
        known: set[int] = set()

        def describe(texts: pa.Array) -> list[pa.Array]:
            bounds, hashes = shingle_sets(texts, length)
            sizes = np.diff(bounds)
            ids = set_ids(bounds, hashes)
            at = np.sort(np.unique(ids, return_index=True)[1])
            fresh = np.array([i for i in at.tolist() if sizes[i] and int(ids[i]) not in known], dtype=np.int64)
            known.update(ids[fresh].tolist())
            signed: list[bytes | None] = [None] * len(texts)
            if len(fresh):
                members = np.concatenate([hashes[bounds[i] : bounds[i + 1]] for i in fresh])
                for i, row in zip(fresh.tolist(), signatures(np.concatenate([[0], np.cumsum(sizes[fresh])]), members)):
                    signed[i] = row.tobytes()
            return [pa.array(sizes.astype(np.int64)), pa.array(ids, mask=sizes == 0), pa.array(signed, pa.binary())]

        return describe

    return make


def descend(nodes: np.ndarray, rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, rows) ``DEPTH`` levels below; ``rows`` are the places of the sets in ``values``."""
    for _ in range(DEPTH):
        choice = _mix(nodes + np.uint64(1))
        first = (choice % np.uint64(ORDERS)).astype(np.int64)
        second = np.flatnonzero((choice >> np.uint64(40)) % np.uint64(SECOND_BRANCH) == 0)
        order = np.concatenate([first, (first[second] + 1 + (choice[second] >> np.uint64(20)).astype(np.int64) % (ORDERS - 1)) % ORDERS])
        nodes, rows = np.concatenate([nodes, nodes[second]]), np.concatenate([rows, rows[second]])
        nodes = _mix(nodes * np.uint64(0x9E3779B97F4A7C15) + _mix(values[rows, order].astype(np.uint64) + (order.astype(np.uint64) << np.uint64(33))))
    return nodes, rows


def _branch(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that each set reaches, from its ``node`` or, where that is NULL, from the root of every tree."""
    for part in parts:
        if not part.num_rows:
            continue
        values = np.frombuffer(b"".join(part.column("signature").to_pylist()), dtype=np.uint32).reshape(-1, ORDERS)
        start = part.column("node")
        if start.null_count:
            rows = np.repeat(np.arange(part.num_rows), TREES)
            nodes = np.tile(_mix(np.arange(1, TREES + 1, dtype=np.uint64)), part.num_rows)
        else:
            rows, nodes = np.arange(part.num_rows), start.to_numpy().view(np.uint64)
        nodes, rows = descend(nodes, rows, values)
        short = pa.array([row.tobytes() for row in values.astype(np.uint8)], pa.binary())
        chosen = pa.array(rows)
        columns = [pa.array(nodes.view(np.int64)), part.column("set_id").take(chosen), part.column("size").take(chosen), short.take(chosen)]
        yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in PLACES.split(", ")])


def _clusters(percent: int, most: int):
    """Clusters of possibly linked sets within each node, from rows ordered by node and size; members of too large nodes stay open."""
    share = percent / 100
    wanted = int(np.floor(ORDERS * (share - MARGIN * np.sqrt(share * (1 - share) / ORDERS))))

    def within(rows: pa.Table) -> pa.RecordBatch:
        node, size, ids = (rows[c].to_numpy() for c in ("node", "size", "set_id"))
        new = np.concatenate([[True], node[1:] != node[:-1]]) if len(node) else np.zeros(0, bool)
        starts = np.flatnonzero(new)
        counts = np.diff(np.append(starts, len(node)))
        weights = np.add.reduceat(size, starts) if len(starts) else size
        large = np.repeat((counts > 1) & ((counts > most) | (weights > NODE_MEMBERS)), counts)
        left = np.flatnonzero(np.repeat(counts > 1, counts) & ~large)
        sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), dtype=np.uint8).reshape(-1, ORDERS)
        groups, step = Groups(len(node)), 0
        while len(left):
            step += 1
            left = left[left + step < len(node)]
            left = left[(node[left] == node[left + step]) & (size[left + step] * percent <= 100 * size[left])]
            root = groups.roots()
            apart = left[root[left] != root[left + step]]
            near = apart[(sketch[apart] == sketch[apart + step]).sum(axis=1) >= wanted]
            for i in near.tolist():
                groups.join(i, i + step)
        root = groups.roots()
        together = np.bincount(root, minlength=len(node))[root] > 1 if len(node) else large
        # a cluster is named after its smallest member, so that those of one family mostly meet again, whatever their tree
        least = ids.copy()
        np.minimum.at(least, root, ids)
        name = np.where(large, node, least[root])
        out = np.flatnonzero(together | large)
        return pa.RecordBatch.from_arrays([pa.array(x[out]) for x in (name, ids, size, large)], schema=CLUSTERS)

    def nodes(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        open_node = None  # a node that was too large already when a part of it was handed on
        for part in parts:
            rows = pa.Table.from_batches([part])
            rows = pa.concat_tables([rest, rows]) if rest is not None else rows
            node = rows["node"].to_numpy()
            if open_node is not None:
                more = int(np.searchsorted(node, open_node, side="right"))
                yield opened(rows.slice(0, more))
                rows, node = rows.slice(more), node[more:]
                open_node = open_node if not len(node) else None
            whole = int(np.searchsorted(node, node[-1])) if len(node) else 0  # the last node may go on in the next batch
            yield within(rows.slice(0, whole))
            rest = rows.slice(whole)
            if len(rest) > most:
                yield opened(rest)
                open_node, rest = node[-1], None
        if rest is not None:
            yield within(rest)

    def opened(rows: pa.Table) -> pa.RecordBatch:
        columns = [rows[c].combine_chunks() if len(rows) else pa.array([], pa.int64()) for c in ("node", "set_id", "size")]
        return pa.RecordBatch.from_arrays([*columns, pa.array(np.ones(len(rows), bool))], schema=CLUSTERS)

    return nodes


def _block_pairs(rows: DataFrame, most: int) -> DataFrame:
    """Clusters that together hold every pair of sets of each node."""
    blocks = rows.groupBy("cluster").agg(F.ceil(F.greatest(F.sum("size") / (NODE_MEMBERS / 2), F.count(F.lit(1)) / (most / 2))).alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    names = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.xxhash64("cluster", F.least(own, other), F.greatest(own, other)))
    return rows.join(blocks, "cluster").select(F.explode(names).alias("cluster"), "set_id", "size")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 5, percent: int = 80, node_sets: int = NODE_SETS
) -> DataFrame:
    """``key``, n_shingles, component_id (smallest key of the group) and kept (the row that names its group) of each row.

    Rows are linked when their sets of ``length``-word n-grams have a Jaccard
    similarity of at least ``percent`` / 100.  The trees are laid out for 80 and more.
    Nodes of more than ``node_sets`` sets are divided further before they are compared.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "chosen_paths")
    source = docs.select(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("digest"), F.col(text).alias("text"))
    add_columns(source, "text", FIELDS, _describe(length), keep=["key", "digest"]).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    first = F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key", "digest")).alias("shown")
    sets = rows.where("size > 0").groupBy("set_id").agg(first, F.first("size").alias("size"), F.max("signature").alias("signature"))
    sets.write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    clusters, descent = None, sets.select(F.lit(None).cast("long").alias("node"), "set_id", "size", "signature")
    for round_ in range(DESCENTS):
        places = descent.mapInArrow(_branch, PLACES).repartition("node").sortWithinPartitions("node", "size", "set_id")
        places.mapInArrow(_clusters(percent, node_sets), "cluster long, set_id long, size long, open boolean").write.parquet(f"{folder}/clusters_{round_}")
        found = spark.read.parquet(f"{folder}/clusters_{round_}")
        closed, still_open = found.where("NOT open").drop("open"), found.where("open").drop("open")
        clusters = closed if clusters is None else clusters.unionByName(closed)
        if still_open.isEmpty():
            break
        descent = still_open.select(F.col("cluster").alias("node"), "set_id", "size").join(sets.select("set_id", "signature"), "set_id").select("node", "set_id", "size", "signature")
    else:
        clusters = clusters.unionByName(_block_pairs(still_open, node_sets))

    batches = (clusters.agg(F.sum("size")).first()[0] or 0) // BATCH_MEMBERS + 1
    batch = F.pmod(F.xxhash64("cluster"), F.lit(batches)).alias("batch")
    members = clusters.select(batch, "set_id").distinct().join(sets.select("set_id", "size", "shown.key", "shown.digest"), "set_id")
    same = F.col("k").eqNullSafe(F.col("key")) & F.col("d").eqNullSafe(F.col("digest"))
    texts = source.withColumnsRenamed({"key": "k", "digest": "d"}).join(members, same).withColumn("below", F.lit(False))
    exact = texts.select("batch", "set_id", "size", "below", "text").groupBy("batch").applyInArrow(exact_links(length, percent), "a long, b long")
    groups = connected_components(exact).withColumnRenamed("node", "set_id")
    first_keys = sets.select("set_id", F.col("shown.key").alias("first_key")).join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    names = first_keys.groupBy("component").agg(F.min("first_key").alias("component_id")).join(first_keys, "component").select("set_id", "component_id")
    component_id = F.coalesce("component_id", "key")
    return rows.join(names, "set_id", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), component_id.alias("component_id"), F.col("key").eqNullSafe(component_id).alias("kept")
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.8 or more of their 2-word shingles, and which one of each to keep."""
    return near_duplicates(table(spark, data_dir, "documents"), length=2)
