"""Benchmark items inside documents: MinHash containment search.

A document contains an item when it holds enough of the item's word shingles.
The items are partitioned by size, and each is indexed by its smallest shingle
hashes: one more than an item of its partition may miss.  A document that
contains the item therefore has at least one of them, however long it is, and no
item is overlooked.  Candidates are then verified by their exact containment.

Defined cases: NULL, empty and wordless texts contain nothing and are contained
nowhere.  An item of fewer words than a shingle is one shingle of its own
length.  Repeated rows are reported once.  Different texts under one item key are
items of their own.  Empty tables give an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.batches import table
from carelake.llm.grams import split_off, whole_grams
from carelake.session import new_work_dir

BETWEEN_WORDS = r"[^\p{L}\p{N}]+"
#: Rows of the index, or of the candidates, up to which every task gets them all (about 50 MB); more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def _item_shingles(items: DataFrame, item_key: str, text: str, size: int) -> DataFrame:
    """item, words (of its shingles), hashes (distinct, ascending)."""
    item = F.struct(F.col(item_key).alias("key"), F.xxhash64(F.col(text)).alias("digest"))
    words = items.select(item.alias("item"), split_off(F.lower(F.col(text)), BETWEEN_WORDS).alias("w")).where(F.size("w") > 0)
    hashes = F.when(F.size("w") >= size, whole_grams(F.col("w"), size))
    for short in range(1, size):
        hashes = hashes.when(F.size("w") == short, whole_grams(F.col("w"), short))
    return words.select("item", F.least(F.size("w"), F.lit(size)).alias("words"), F.array_sort(F.array_distinct(hashes)).alias("hashes"))


def _document_shingles(docs: DataFrame, lengths: list[int]) -> DataFrame:
    words = docs.select("key", "digest", split_off(F.lower("text"), BETWEEN_WORDS).alias("w"))
    return words.select("key", "digest", F.explode(F.concat(*[whole_grams(F.col("w"), n) for n in lengths])).alias("hash"))


def find_contained_items(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    shingle: int = 5,
    containment: float = 0.8,
) -> DataFrame:
    """``key``, ``item_key``, shared, item_shingles and containment for every document and item that it contains."""
    out = [F.col("key").alias(key), F.col("item.key").alias(item_key), "shared", "item_shingles", "containment"]
    indexed = _item_shingles(items, item_key, item_text, shingle).withColumn("item_shingles", F.size("hashes"))
    upper = F.pow(F.lit(2), F.floor(F.log2("item_shingles")) + 1) - 1  # the largest size of the item's partition
    smallest = F.least(F.floor((1 - containment) * upper + 1e-9) + 1, F.col("item_shingles")).cast("int")
    sketch = indexed.select("item", F.explode(F.slice("hashes", F.lit(1), smallest)).alias("hash"))
    whole = indexed.select("item", "item_shingles", F.explode("hashes").alias("hash"))
    facts = indexed.agg(F.collect_set("words").alias("lengths"), F.sum("item_shingles").alias("rows")).first()
    if facts["rows"] is not None and facts["rows"] <= BROADCAST_ROWS:
        sketch, whole = F.broadcast(sketch), F.broadcast(whole)
    lengths = sorted(facts["lengths"]) or [shingle]
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("digest"), F.col(text).alias("text"))
    candidates = _document_shingles(texts, lengths).join(sketch, "hash").select("key", "digest", "item").distinct()
    # stored, so that its size is known and the texts are searched once
    folder = new_work_dir(docs.sparkSession, "contained_items")
    candidates.write.parquet(folder)
    candidates = docs.sparkSession.read.parquet(folder)
    suspects = candidates.select(F.col("key").alias("k"), F.col("digest").alias("d")).distinct()
    if candidates.count() <= BROADCAST_ROWS:
        suspects = F.broadcast(suspects)  # few texts hold any part of an item, and the others need not move
    suspicious = texts.join(suspects, F.col("key").eqNullSafe(F.col("k")) & (F.col("digest") == F.col("d")), "left_semi")
    shared = (
        _document_shingles(suspicious, lengths)
        .join(whole, "hash")
        .groupBy("key", "digest", "item", "item_shingles", "hash").agg(F.lit(1))
        .groupBy("key", "digest", "item", "item_shingles").agg(F.count(F.lit(1)).alias("shared"))
        .withColumn("containment", F.col("shared") / F.col("item_shingles"))
        .where(F.col("containment") >= containment - 1e-9)
    )
    pairs = candidates.select(F.col("key").alias("k"), F.col("digest").alias("d"), F.col("item").alias("i"))
    same = F.col("key").eqNullSafe(F.col("k")) & (F.col("digest") == F.col("d")) & F.col("item").eqNullSafe(F.col("i"))
    return shared.join(pairs, same, "left_semi").select(*out).distinct()


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return find_contained_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
