"""Frequent code sets across patients (Apriori, up to three items).

Each patient is a basket of distinct codes.  Codes below the support threshold
are pruned first, so candidate pairs and triples are only built from a
patient's *frequent* codes, and a triple is counted only when its three pairs
are frequent.  Baskets are built once per patient with higher-order array
functions (no self-joins, no cartesian products).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def baskets(rows: DataFrame, key: str, item: str) -> DataFrame:
    """Distinct (key, item) pairs with both set, as columns ``key`` and ``item``."""
    return (
        rows.where(F.col(key).isNotNull() & F.col(item).isNotNull())
        .select(F.col(key).alias("key"), F.col(item).alias("item"))
        .distinct()
    )


def _support_of(sets: DataFrame) -> DataFrame:
    return sets.groupBy("items").agg(F.count(F.lit(1)).alias("support"))


def _pairs(items: Column) -> Column:
    return F.flatten(
        F.transform(items, lambda a, i: F.transform(F.slice(items, i + 2, F.size(items)), lambda b: F.array(a, b)))
    )


def _triples(items: Column) -> Column:
    return F.flatten(
        F.transform(
            items,
            lambda a, i: F.flatten(
                F.transform(
                    F.slice(items, i + 2, F.size(items)),
                    lambda b, j: F.transform(F.slice(items, i + j + 3, F.size(items)), lambda c: F.array(a, b, c)),
                )
            ),
        )
    )


def frequent_itemsets(basket_rows: DataFrame, min_support: Column | int, max_size: int = 3) -> DataFrame:
    """All code sets of 1..``max_size`` codes held by at least ``min_support`` baskets.

    ``basket_rows`` are distinct (key, item) pairs.  Returns items (sorted
    array), size and support.
    """
    threshold = min_support if isinstance(min_support, Column) else F.lit(min_support)
    singles = _support_of(basket_rows.select(F.array("item").alias("items"))).where(F.col("support") >= threshold)
    result = singles
    if max_size < 2:
        return result.select("items", F.lit(1).alias("size"), "support")
    frequent_items = singles.select(F.col("items")[0].alias("item"))
    lists = (
        basket_rows.join(frequent_items, "item", "left_semi")
        .groupBy("key")
        .agg(F.array_sort(F.collect_list("item")).alias("items"))
        .where(F.size("items") >= 2)
    )
    pairs = _support_of(lists.select(F.explode(_pairs(F.col("items"))).alias("items"))).where(
        F.col("support") >= threshold
    )
    result = result.unionByName(pairs)
    if max_size >= 3:
        candidates = lists.where(F.size("items") >= 3).select(F.explode(_triples(F.col("items"))).alias("items"))
        frequent_pairs = pairs.select("items")
        for left, right in ((0, 1), (0, 2), (1, 2)):
            sub = F.array(F.col("items")[left], F.col("items")[right])
            candidates = candidates.join(
                frequent_pairs.withColumnRenamed("items", "pair"), sub == F.col("pair"), "left_semi"
            )
        triples = _support_of(candidates).where(F.col("support") >= threshold)
        result = result.unionByName(triples)
    return result.select("items", F.size("items").cast("int").alias("size"), "support")


def frequent_medication_sets(medications: DataFrame, floor: int = 5, fraction: float = 0.01) -> DataFrame:
    """Sets of 1-3 documented medication codes held by at least max(floor, fraction of medicated patients)."""
    patients = medications.where(F.col("patient_id").isNotNull()).select(F.count_distinct("patient_id")).scalar()
    threshold = F.greatest(F.lit(floor).cast("double"), F.lit(fraction) * patients)
    return frequent_itemsets(baskets(medications, "patient_id", "id"), threshold, 3)


def problem_cooccurrence(problems: DataFrame, min_patients: int = 5) -> DataFrame:
    """Pairs of problem codes (code_a < code_b) held together by at least ``min_patients`` patients."""
    sets = frequent_itemsets(baskets(problems, "patient_id", "code"), min_patients, 2)
    return sets.where(F.col("size") == 2).select(
        F.col("items")[0].alias("code_a"), F.col("items")[1].alias("code_b"), F.col("support").alias("patients")
    )
