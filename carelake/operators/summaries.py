"""Monthly summaries of the claims that answer questions about any span of months.

A summary is a sketch of fixed size for each source and month.  Sketches of
several months merge into the sketch of all their rows, so once they are stored,
no question has to read the claims again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.trends import service_rows

#: log2 of the patients that a theta sketch keeps: a standard error of 0.8% of the patients in a span.
THETA_SIZE = 14
#: Size of a quantile sketch: ranks are off by less than 0.5% of the rows.
KLL_SIZE = 800
PAID_SHARES = [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


def monthly_patient_sketches(bronze_medical: DataFrame, bronze_rx: DataFrame) -> DataFrame:
    """source, month and a theta sketch of the patients with service in it."""
    rows = service_rows(bronze_medical, bronze_rx, ["MemberID"]).where("MemberID IS NOT NULL")
    return rows.groupBy("source", F.trunc("service_date", "month").alias("month")).agg(F.theta_sketch_agg("MemberID", THETA_SIZE).alias("patients"))


def monthly_paid_sketches(bronze_medical: DataFrame, bronze_rx: DataFrame) -> DataFrame:
    """source, month, row_count and a quantile sketch of the payments in it."""
    rows = service_rows(bronze_medical, bronze_rx, ["Paid"]).where("Paid IS NOT NULL")
    return rows.groupBy("source", F.trunc("service_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"), F.kll_sketch_agg_double(F.col("Paid").cast("double"), KLL_SIZE).alias("paid")
    )


def _by_span(summaries: DataFrame, by: list[str]) -> DataFrame:
    """Each monthly summary once for every span of known months that holds its month; spans grow with the calendar, not with the claims."""
    months = summaries.select(*by, "month").distinct()
    first, last = (months.withColumnRenamed("month", name) for name in ("from_month", "to_month"))
    if by:
        spans = first.join(last, by)
    else:
        spans = first.withColumn("all", F.lit(1)).join(last.withColumn("all", F.lit(1)), "all").drop("all")
    spans = spans.where("from_month <= to_month").withColumn("month", F.explode(F.sequence("from_month", "to_month", F.expr("INTERVAL 1 MONTH"))))
    return spans.join(summaries, [*by, "month"])


def source_overlap(summaries: DataFrame) -> DataFrame:
    """Estimated patients with medical claims, pharmacy claims or both, for every span of months."""
    of = lambda source: F.theta_union_agg(F.when(F.col("source") == source, F.col("patients")), THETA_SIZE).alias(source)
    estimate = lambda sketch, name: F.theta_sketch_estimate(sketch).cast("bigint").alias(name)
    return (
        _by_span(summaries, [])
        .groupBy("from_month", "to_month")
        .agg(of("medical"), of("rx"))
        .select(
            "from_month",
            "to_month",
            estimate(F.theta_intersection("medical", "rx"), "in_both"),
            estimate(F.theta_difference("medical", "rx"), "medical_only"),
            estimate(F.theta_difference("rx", "medical"), "rx_only"),
        )
    )


def paid_bands(summaries: DataFrame, shares: list[float] = PAID_SHARES) -> DataFrame:
    """Payments below which given shares of a source's claim rows lie, for every span of months."""
    shares_ = F.array(*[F.lit(float(p)) for p in shares])
    return (
        _by_span(summaries, ["source"])
        .groupBy("source", "from_month", "to_month")
        .agg(F.sum("row_count").alias("row_count"), F.kll_merge_agg_double("paid", KLL_SIZE).alias("paid"))
        .select("source", "from_month", "to_month", "row_count", F.posexplode(F.kll_sketch_get_quantile_double("paid", shares_)).alias("i", "paid_at"))
        .select("source", "from_month", "to_month", F.get(shares_, F.col("i")).alias("p"), "row_count", "paid_at")
    )
