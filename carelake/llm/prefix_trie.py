"""A trie of all conversations: which of them begin alike, and for how long.

Each conversation becomes a path of keys, one for each of its beginnings.  Every
task builds a z-fast trie of its share: nodes exist only where conversations
part or end, and each is filed under one key of its edge, the one whose depth is
divisible by the largest power of two.  A search for the node on whose edge a
conversation leaves the trie therefore needs only a few lookups, however long
the conversation is.  Conversations go in batch by batch; then the edges are
expanded to one row for each beginning, and Spark merges the rows of all tasks.

A beginning belongs to its conversation with the smallest id, so every node lies
on exactly one conversation's path.  Sums over subtrees add up along these paths
and need no recursion.

Defined cases: NULL roles and texts count as empty.  A row with neither role nor
text holds no turn and only names its conversation, which is then a member of
the root alone.  Rows without a conversation id take no part.  Turns without
number come first, and turns of one number are ordered by role and text.  An
empty table gives an empty result.  A conversation's path is held in memory
while it is inserted, about 100 bytes for each turn.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.session import new_work_dir

#: Beginnings that one task's trie may hold before it is handed on and a new one is begun.
TRIE_DEPTHS = 300_000
KEY = ["high", "low"]
NODES = "high long, low long, depth long, parent_high long, parent_low long, conv_id long, n_convs long, bytes long"
ROOT = (0, 0)


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that is divisible by the largest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """An edge from depth ``start`` on, with the key and text size of each of its depths, and the node at its end."""

    __slots__ = ("parent", "start", "keys", "sizes", "children", "count", "least")

    def __init__(self, parent: Node | None, start: int, keys: list, sizes: list):
        self.parent, self.start, self.keys, self.sizes = parent, start, keys, sizes
        self.children: dict = {}
        self.count, self.least = 0, None  # of the conversations that end here

    @property
    def end(self) -> int:
        return self.start + len(self.keys)

    def handle(self) -> tuple[int, int]:
        return self.keys[two_fattest(self.start, self.end) - self.start - 1]


class Trie:
    def __init__(self):
        self.root = Node(None, 0, [], [])
        self.handles: dict[tuple[int, int], Node] = {}
        self.depths = 1

    def exit_node(self, path: list) -> Node:
        """The node that ``path`` passes last, or on whose edge it leaves the trie."""
        node, low, high = self.root, 0, len(path)
        while low < high:
            middle = two_fattest(low, high)
            found = self.handles.get(path[middle - 1])
            if found is None:
                high = middle - 1
            elif found.end <= len(path) and found.keys[-1] == path[found.end - 1]:
                node, low = found, found.end
            else:
                return found
        return node.children.get(path[node.end], node) if node.end < len(path) else node

    def insert(self, conv_id: int, path: list, sizes: list) -> None:
        node = self.exit_node(path)
        low, high = 0, min(len(node.keys), len(path) - node.start)
        while low < high:  # how far the path follows the edge
            middle = (low + high + 1) // 2
            if node.keys[middle - 1] == path[node.start + middle - 1]:
                low = middle
            else:
                high = middle - 1
        if low < len(node.keys):
            node = self._split(node, low)
        if node.end < len(path):
            leaf = Node(node, node.end, path[node.end :], sizes[node.end :])
            node.children[leaf.keys[0]] = self.handles[leaf.handle()] = leaf
            self.depths += len(leaf.keys)
            node = leaf
        node.count += 1
        node.least = conv_id if node.least is None else min(node.least, conv_id)

    def _split(self, node: Node, length: int) -> Node:
        upper = Node(node.parent, node.start, node.keys[:length], node.sizes[:length])
        del self.handles[node.handle()]
        node.parent.children[upper.keys[0]] = upper
        node.parent, node.start, node.keys, node.sizes = upper, upper.end, node.keys[length:], node.sizes[length:]
        upper.children[node.keys[0]] = node
        self.handles[node.handle()], self.handles[upper.handle()] = node, upper
        return upper

    def expanded(self) -> Iterator[tuple]:
        """One row of ``NODES`` for each depth of each edge, the root first; counts include the whole subtree."""
        order = [self.root]
        for node in order:
            order.extend(node.children.values())
        for node in reversed(order[1:]):
            above = node.parent
            above.count += node.count
            above.least = node.least if above.least is None else min(above.least, node.least)
        if self.root.count:
            yield (*ROOT, 0, None, None, self.root.least, self.root.count, 0)
        for node in order[1:]:
            before = node.parent.keys[-1] if node.parent.keys else ROOT
            for depth, (key, size) in enumerate(zip(node.keys, node.sizes), node.start + 1):
                yield (*key, depth, *before, node.least, node.count, size)
                before = key


def _local_tries(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in NODES.split(", ")]

    def rows(trie: Trie) -> pa.RecordBatch:
        columns = list(zip(*trie.expanded())) or [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    trie = Trie()
    for part in parts:
        path = part.column("path")
        ends = path.offsets.to_pylist()
        turns = path.values
        keys = list(zip(turns.field("high").to_pylist(), turns.field("low").to_pylist()))
        sizes = turns.field("bytes").to_pylist()
        for conv_id, start, end in zip(part.column("conv_id").to_pylist(), ends, ends[1:]):
            trie.insert(conv_id, keys[start:end], sizes[start:end])
            if trie.depths > TRIE_DEPTHS:
                yield rows(trie)
                trie = Trie()
    yield rows(trie)


def conversation_paths(turns: DataFrame) -> DataFrame:
    """conv_id and path: for each turn its depth, the key of all turns up to it, and its text's size in bytes."""
    named = F.col("role").isNull() & F.col("text").isNull()
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", named.alias("named"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    order = Window.partitionBy("conv_id").orderBy("named", F.col("turn").asc_nulls_first(), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # a turn's hash includes its place, so together they tell the order as well; two hashes make 128 bits
    turn = rows.withColumn("depth", F.row_number().over(order).cast("long")).select(
        "conv_id", "named", "depth",
        F.bit_xor(F.xxhash64("depth", "role", "text")).over(so_far).alias("high"),
        F.bit_xor(F.xxhash64("text", "role", "depth")).over(so_far).alias("low"),
        F.octet_length("text").cast("long").alias("bytes"),
    )
    step = F.when(~F.col("named"), F.struct("depth", *KEY, "bytes"))
    return turn.groupBy("conv_id").agg(F.array_sort(F.collect_list(step)).alias("path"))


def prefix_trie(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, ends) of the trie of ``turns(conv_id, turn, role, text)``.

    ``nodes`` has one row for each beginning: its key (high, low), conv_id (the
    smallest of its members), depth, parent_conv_id, n_convs, n_children, n_leaves
    and saved_bytes, what its subtree saves by keeping each shared text once.
    ``ends`` has the key and conv_id of each conversation's last node.
    """
    spark = turns.sparkSession
    folder = new_work_dir(spark, "prefix_trie")
    conversation_paths(turns).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    merged = (
        paths.mapInArrow(_local_tries, NODES)
        .groupBy(*KEY)
        .agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), *[F.first(c).alias(c) for c in ("depth", "parent_high", "parent_low", "bytes")])
    )
    merged.write.parquet(f"{folder}/merged")
    merged = spark.read.parquet(f"{folder}/merged")
    above = [F.col("parent_high").alias("high"), F.col("parent_low").alias("low")]
    children = merged.where("depth > 0").groupBy(*above).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = merged.join(children, KEY, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))

    # each node's own worth is put on the path of its conv_id and added up from the path's end
    root = F.struct(F.lit(0).cast("long").alias("depth"), *[F.lit(0).cast("long").alias(k) for k in KEY], F.lit(0).cast("long").alias("bytes"))
    places = paths.select("conv_id", F.inline(F.concat(F.array(root), "path"))).select("conv_id", "depth", *KEY)
    worth = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    from_end = Window.partitionBy("conv_id").orderBy(F.col("depth").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = (
        places.unionByName(worth, allowMissingColumns=True)
        .select(*KEY, F.sum("leaf").over(from_end).alias("leaf"), F.sum("saved").over(from_end).alias("saved"))
        .where("high IS NOT NULL")
        .groupBy(*KEY)
        .agg(F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"), F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_bytes"))
    )
    parents = merged.select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("parent_conv_id"))
    out = nodes.join(sums, KEY).join(parents, ["parent_high", "parent_low"], "left")
    ends = paths.select(F.coalesce(F.try_element_at("path", F.lit(-1)), root).alias("last"), "conv_id").select("last.high", "last.low", "conv_id")
    return out.select(*KEY, "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"), ends
