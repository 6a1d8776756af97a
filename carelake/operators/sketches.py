"""Approximate and sampled views of the claims, for monitoring and audit.

All estimates use mergeable sketches (HyperLogLog++ and Greenwald-Khanna
quantile summaries) that Spark builds per partition and merges, so memory per
task is fixed and a very busy member costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.ndc import normalize_ndc

# Relative standard deviation of the HyperLogLog++ estimates (precision 14).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most N / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Codes a frequent-items summary keeps, and the largest error of its counts as a share of all rows.
FREQUENT_TRACKED = 10_000
FREQUENT_ERROR = 0.00025
PAID_PERCENTILES = [0.5, 0.75, 0.9, 0.95, 0.99]


def approx_distinct_patients(raw_medical: DataFrame, raw_rx: DataFrame, documents: DataFrame) -> DataFrame:
    """Estimated distinct patient keys per source and over all sources."""
    keys = (
        raw_medical.select(F.lit("medical").alias("source"), F.col("MemberID").alias("key"))
        .unionByName(raw_rx.select(F.lit("rx").alias("source"), F.col("MemberID").alias("key")))
        .unionByName(documents.select(F.lit("documents").alias("source"), F.col("patient_id").alias("key")))
        .where(F.col("key").isNotNull())
    )
    with_all = keys.select(F.explode(F.array(F.col("source"), F.lit("all"))).alias("source"), "key")
    return with_all.groupBy("source").agg(F.approx_count_distinct("key", DISTINCT_RSD).alias("estimate"))


def approx_paid_quantiles(profile_claims: DataFrame) -> DataFrame:
    """Approximate percentiles of medical plus pharmacy paid per patient.

    ``profile_claims`` has patient_id, total_medical_paid and total_rx_paid for
    patients with any claim row.
    """
    values = profile_claims.where(F.col("patient_id").isNotNull()).select(
        (F.col("total_medical_paid") + F.col("total_rx_paid")).cast("double").alias("v")
    )
    quantiles = values.agg(F.percentile_approx("v", PAID_PERCENTILES, QUANTILE_ACCURACY).alias("q"))
    return quantiles.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in PAID_PERCENTILES]).alias("p"), F.col("q").alias("value_at"))).alias("x")
    ).select(F.col("x.p").cast("double").alias("p"), F.col("x.value_at").cast("double").alias("value_at"))


def approx_top_ndc(raw_rx: DataFrame, max_codes: int = 50, floor_fraction: float = 0.001) -> DataFrame:
    """The most filled drug codes: at most ``max_codes``, none below ``floor_fraction`` of all fills.

    One pass builds a frequent-items summary of fixed size in each partition and
    merges them.  An estimate is never below the true count, and above it by at
    most ``FREQUENT_ERROR`` of all fills; the floor allows for that error.
    """
    codes = raw_rx.select(normalize_ndc("NDC").alias("ndc11")).where(F.col("ndc11").isNotNull())
    most = int(1 / floor_fraction)  # no more codes can reach the floor
    summary = codes.agg(F.expr(f"approx_top_k(ndc11, {most}, {FREQUENT_TRACKED})").alias("top"), F.count(F.lit(1)).alias("total"))
    return (
        summary.select("total", F.inline("top").alias("ndc11", "estimated_fills"))
        .where(F.col("estimated_fills") >= F.lit(floor_fraction + FREQUENT_ERROR) * F.col("total"))
        .orderBy(F.col("estimated_fills").desc(), F.col("ndc11").asc())
        .limit(max_codes)
        .select("ndc11", "estimated_fills")
    )


def sample_claims_audit(raw_medical: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """Whole claims chosen independently with probability ``fraction``, decided by claim id and seed only."""
    buckets = 1_000_000
    chosen = F.pmod(F.xxhash64(F.lit(seed), F.col("ClaimID")), F.lit(buckets)) < F.lit(int(round(fraction * buckets)))
    return raw_medical.where(F.col("ClaimID").isNotNull() & chosen)


def approx_claims_per_member(raw_medical: DataFrame) -> DataFrame:
    """Estimated distinct claim ids per member key (NULL keys form one row)."""
    return raw_medical.groupBy(F.col("MemberID").alias("patient_id")).agg(
        F.approx_count_distinct("ClaimID", DISTINCT_RSD).alias("estimate")
    )
