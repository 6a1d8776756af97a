"""Per-patient claim summaries over bronze claim rows.

Patient keys are the MemberID text exactly as given; NULL keys form their own
group.  Distinct claims are counted exactly while amounts are summed over every
row (repeats, re-sends, reversals and rows without a claim id included), which
keeps totals reconcilable with the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.schemas import MONEY_TOTAL

def zero_total() -> Column:
    return F.lit(0).cast(MONEY_TOTAL)


def money_sum(c: str | Column) -> Column:
    """Sum of decimal(18,2) amounts as decimal(28,2); 0.00 when every value is NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), zero_total()).cast(MONEY_TOTAL)


def medical_claims_summary(bronze_medical: DataFrame) -> DataFrame:
    """patient_id, claims_count (distinct claim ids), allowed, paid."""
    return bronze_medical.groupBy(F.col("MemberID").alias("patient_id")).agg(
        F.count_distinct("ClaimID").alias("claims_count"),
        money_sum("Allowed").alias("allowed"),
        money_sum("Paid").alias("paid"),
    )


def rx_history_item() -> Column:
    return F.struct(
        F.col("ClaimID").alias("rx_claim_id"),
        F.col("FromDate").alias("prescription_date"),
        F.col("NDC").alias("national_drug_code"),
        F.col("Paid").alias("rx_paid_amount"),
    )


def distinct_claim_ids_in(history: Column) -> Column:
    """Exact count of distinct non-NULL claim ids held in a prescription history list."""
    ids = F.filter(F.transform(history, lambda x: x.rx_claim_id), lambda x: x.isNotNull())
    return F.size(F.array_distinct(ids)).cast("bigint")


def rx_claims_summary(bronze_rx: DataFrame) -> DataFrame:
    """patient_id, rx_claims_count, rx_allowed, rx_paid and the sorted prescription history.

    The history already holds every claim id of the patient, so the distinct
    claim count is read off it: the rows are shuffled once, by patient, with
    lists partially built on the map side.
    """
    return (
        bronze_rx.groupBy(F.col("MemberID").alias("patient_id"))
        .agg(
            money_sum("Allowed").alias("rx_allowed"),
            money_sum("Paid").alias("rx_paid"),
            F.sort_array(F.collect_list(rx_history_item())).alias("rx_claims_history"),
        )
        .select(
            "patient_id",
            distinct_claim_ids_in(F.col("rx_claims_history")).alias("rx_claims_count"),
            "rx_allowed",
            "rx_paid",
            "rx_claims_history",
        )
    )


# Expected-result SQL (DuckDB) for the per-patient claim summaries.
def _bronze_ctes() -> str:
    from carelake.sources.claims import BRONZE_MEDICAL_CLAIMS_SQL, BRONZE_RX_CLAIMS_SQL

    return f"WITH bm AS ({BRONZE_MEDICAL_CLAIMS_SQL}), br AS ({BRONZE_RX_CLAIMS_SQL})"


MEDICAL_CLAIMS_SUMMARY_SQL = f"""{_bronze_ctes()}
SELECT MemberID AS patient_id, COUNT(DISTINCT ClaimID) AS claims_count,
       CAST(COALESCE(SUM(Allowed), 0) AS DECIMAL(28,2)) AS allowed,
       CAST(COALESCE(SUM(Paid), 0) AS DECIMAL(28,2)) AS paid
FROM bm GROUP BY MemberID
"""
