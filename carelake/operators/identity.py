"""Patient identity components: keys that probably denote one person.

Two keys are linked when their normal forms (trimmed, lower-cased) are equal or
when both carry the same claim id in one claim table.  Links are expressed as
stars (every key of a group to the group's smallest key), never as all pairs of
a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.text import normal_key
from carelake.operators.components import connected_components


def identity_edges(raw_medical: DataFrame, raw_rx: DataFrame, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): distinct keys, and star edges (a, b) between them."""
    claim_keys = raw_medical.select(F.lit("medical").alias("source"), "ClaimID", F.col("MemberID").alias("key")).unionByName(
        raw_rx.select(F.lit("rx").alias("source"), "ClaimID", F.col("MemberID").alias("key"))
    ).where(F.col("key").isNotNull())
    nodes = (
        claim_keys.select("key")
        .unionByName(documents.select(F.col("patient_id").alias("key")))
        .where(F.col("key").isNotNull())
        .distinct()
    )
    by_claim = (
        claim_keys.where(F.col("ClaimID").isNotNull())
        .select("source", "ClaimID", "key")
        .distinct()
    )
    claim_hub = by_claim.groupBy("source", "ClaimID").agg(F.min("key").alias("hub"))
    claim_edges = by_claim.join(claim_hub, ["source", "ClaimID"]).select(F.col("key").alias("src"), F.col("hub").alias("dst"))
    normal = nodes.withColumn("nk", normal_key("key"))
    normal_hub = normal.groupBy("nk").agg(F.min("key").alias("hub"))
    normal_edges = normal.join(normal_hub, "nk").select(F.col("key").alias("src"), F.col("hub").alias("dst"))
    edges = claim_edges.unionByName(normal_edges).where(F.col("src") != F.col("dst")).distinct()
    return nodes, edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))


def patient_identity_components(raw_medical: DataFrame, raw_rx: DataFrame, documents: DataFrame) -> DataFrame:
    """patient_key, component_id (smallest key of its component) and component size."""
    nodes, edges = identity_edges(raw_medical, raw_rx, documents)
    found = connected_components(edges)
    labels = nodes.join(found, nodes["key"] == found["node"], "left").select("key", F.coalesce("component", "key").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("key").alias("patient_key"), F.col("label").alias("component_id"), "size"
    )


def id_typos(raw_medical: DataFrame, raw_rx: DataFrame, document_keys: DataFrame) -> DataFrame:
    """Pairs of member, provider or pharmacy ids that one replaced, inserted or deleted character makes equal.

    Each id is filed under what is left of it without its first, second, ...
    character.  Ids with a replaced character meet under the same rest and place,
    and an id that lacks a character is the rest of the other.  So only ids that
    form a pair ever meet.  Case and surrounding white space don't count.
    """
    keys = [("member", raw_medical, "MemberID"), ("member", raw_rx, "MemberID"), ("member", document_keys, "patient_id"), ("provider", raw_medical, "ProviderID"), ("pharmacy", raw_rx, "PharmacyID")]
    found = None
    for kind, rows, column in keys:
        part = rows.groupBy(F.col(column).alias("id")).agg(F.count(F.lit(1)).alias("n")).select(F.lit(kind).alias("kind"), normal_key("id").alias("id"), "n")
        found = part if found is None else found.unionByName(part)
    ids = found.where("id <> ''").groupBy("kind", "id").agg(F.sum("n").alias("n"))
    places = F.sequence(F.lit(1), F.length("id"))
    rest = lambda place: F.concat(F.substring(F.col("id"), F.lit(1), place - 1), F.substring(F.col("id"), place + 1, F.length("id")))
    cut = ids.select("kind", "id", "n", F.inline(F.transform(places, lambda p: F.struct(p.alias("place"), rest(p).alias("rest")))))
    other = lambda rows: rows.withColumnsRenamed({"id": "other", "n": "other_n"})
    replaced = cut.join(other(cut), ["kind", "place", "rest"]).where("id < other")
    shorter = ids.select("kind", F.col("id").alias("rest"), F.col("id").alias("other"), F.col("n").alias("other_n"))
    longer = cut.drop("place").distinct().join(shorter, ["kind", "rest"])
    first = F.col("id") < F.col("other")
    pairs = replaced.drop("place").unionByName(longer)
    return pairs.select(
        "kind", F.least("id", "other").alias("id_a"), F.greatest("id", "other").alias("id_b"),
        F.when(first, F.col("n")).otherwise(F.col("other_n")).alias("rows_a"), F.when(first, F.col("other_n")).otherwise(F.col("n")).alias("rows_b"),
    )
