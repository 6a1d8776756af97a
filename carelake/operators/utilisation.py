"""Use of care over time: stays with readmissions, and a gapless table of patient months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.parsing import parse_iso_date
from carelake.operators.claims import money_sum
from carelake.operators.merge import MEDICAL_CURRENT_COLUMNS, MEDICAL_LINE_KEY, latest_versions
from carelake.operators.trends import _both_sql, service_rows
from carelake.schemas import MONEY_TOTAL


def stays_and_readmissions(bronze_medical: DataFrame, within_days: int = 30) -> DataFrame:
    """One row per stay: service spans of more than a day that share days, taken together.

    Only the newest version of each claim line counts.  ``readmitted`` tells
    whether the patient's next stay begins within ``within_days`` after this one.
    """
    lines = latest_versions(bronze_medical.select(*MEDICAL_CURRENT_COLUMNS, "ToDate"), MEDICAL_LINE_KEY, ["received_at", "source_file"])
    spans = lines.select(
        F.col("MemberID").alias("patient_id"), parse_iso_date("FromDate").alias("first_day"), parse_iso_date("ToDate").alias("last_day"), "ClaimID", "Paid"
    ).where("patient_id IS NOT NULL AND last_day > first_day AND (Paid IS NULL OR Paid >= 0)")
    by_patient = Window.partitionBy("patient_id").orderBy("first_day", "last_day")
    reach = F.max("last_day").over(by_patient.rowsBetween(Window.unboundedPreceding, -1))
    stays = (
        spans.withColumn("new", F.coalesce((F.col("first_day") > reach).cast("int"), F.lit(1)))
        .withColumn("stay", F.sum("new").over(by_patient.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("patient_id", "stay")
        .agg(F.min("first_day").alias("start_date"), F.max("last_day").alias("end_date"), F.count_distinct("ClaimID").alias("claims"), money_sum("Paid").alias("paid"))
    )
    next_start = F.lead("start_date").over(Window.partitionBy("patient_id").orderBy("start_date"))
    return stays.withColumn("days_to_next", F.datediff(next_start, "end_date")).select(
        "patient_id", "start_date", "end_date", "claims", "paid", "days_to_next", F.coalesce(F.col("days_to_next") <= within_days, F.lit(False)).alias("readmitted")
    )


def member_months(bronze_medical: DataFrame, bronze_rx: DataFrame) -> DataFrame:
    """One row per patient and month from the first service on, months without service included, with rolling yearly costs."""
    service = service_rows(bronze_medical, bronze_rx, ["MemberID", "Paid"]).where("MemberID IS NOT NULL")
    latest = service.agg(F.trunc(F.max("service_date"), "month").alias("latest")).scalar()
    zero = F.lit(0).cast(MONEY_TOTAL)
    paid = lambda source: F.coalesce(F.sum(F.when(F.col("source") == source, F.col("paid"))), zero).cast(MONEY_TOTAL).alias(f"{source}_paid")
    # first by day, which leaves a busy patient with no more rows than the calendar has days
    months = (
        service.groupBy(F.col("MemberID").alias("patient_id"), "source", "service_date").agg(F.sum("Paid").alias("paid"))
        .groupBy("patient_id", F.trunc("service_date", "month").alias("month"))
        .agg(paid("medical"), paid("rx"), F.count_distinct("service_date").alias("service_days"))
    )
    by_patient = Window.partitionBy("patient_id").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(by_patient), -1), F.col("latest"))
    filled = months.withColumn("latest", latest).withColumn("until", until).withColumn("own", F.col("month"))
    filled = filled.withColumn("month", F.explode(F.sequence("own", "until", F.expr("INTERVAL 1 MONTH"))))
    served = F.col("month") == F.col("own")
    year = by_patient.rowsBetween(-11, 0)
    return filled.select(
        "patient_id", "month", *[F.when(served, F.col(c)).otherwise(zero).cast(MONEY_TOTAL).alias(c) for c in ("medical_paid", "rx_paid")],
        F.when(served, F.col("service_days")).otherwise(0).cast("bigint").alias("service_days"),
    ).withColumn("paid_12_months", F.sum(F.col("medical_paid") + F.col("rx_paid")).over(year).cast(MONEY_TOTAL))


# Expected results (DuckDB).
MEMBER_MONTHS_SQL = f"""{_both_sql()},
s AS (SELECT *, date_trunc('month', service_date)::DATE AS m FROM svc WHERE MemberID IS NOT NULL AND service_date IS NOT NULL),
g AS (SELECT MemberID, unnest(generate_series(MIN(m), (SELECT MAX(m) FROM s), INTERVAL 1 MONTH))::DATE AS month FROM s GROUP BY MemberID),
t AS (SELECT g.MemberID AS patient_id, month,
        COALESCE(SUM(Paid) FILTER (WHERE source = 'medical'), 0) AS medical_paid, COALESCE(SUM(Paid) FILTER (WHERE source = 'rx'), 0) AS rx_paid,
        COUNT(DISTINCT service_date) AS service_days FROM g LEFT JOIN s ON s.MemberID = g.MemberID AND s.m = month GROUP BY g.MemberID, month)
SELECT patient_id, month, medical_paid, rx_paid, service_days,
  (SELECT SUM(u.medical_paid + u.rx_paid) FROM t u WHERE u.patient_id = t.patient_id AND u.month <= t.month AND u.month > t.month - INTERVAL 12 MONTH) AS paid_12_months
FROM t
"""
