"""Payments still to come for past service months, estimated by the chain-ladder method.

Claims arrive for months after the service.  How much a service month's known
payments grew from one month of age to the next, over all months old enough to
tell, says how much the younger months will still grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.parsing import parse_iso_date
from carelake.operators.merge import MEDICAL_CURRENT_COLUMNS, MEDICAL_LINE_KEY, latest_versions


def _month(c: Column) -> Column:
    """Months since year 0."""
    return F.year(c) * 12 + F.month(c) - 1


def _utc_month(c: str) -> Column:
    return _month(F.to_date(F.to_utc_timestamp(c, F.current_timezone())))


def known_by_age(bronze_medical: DataFrame) -> DataFrame:
    """service, age, known: the payments of a service month known at the end of each month since, re-sent lines replaced.

    Each claim line adds what it says from the month it arrived in and takes
    back what its earlier version said; the changes are summed before anything is put in order.
    """
    lines = (
        bronze_medical.select(*MEDICAL_CURRENT_COLUMNS)
        .withColumns({"service": _month(parse_iso_date("FromDate")), "month": _utc_month("received_at")})
        .where("service IS NOT NULL AND ClaimID IS NOT NULL AND ClaimLine IS NOT NULL")
    )
    by_month = latest_versions(lines, [*MEDICAL_LINE_KEY, "month"], ["received_at", "source_file"])
    in_time = Window.partitionBy(*MEDICAL_LINE_KEY).orderBy("month")
    paid = F.coalesce("Paid", F.lit(0))
    told = by_month.select("service", "month", paid.alias("change"), F.lead("month").over(in_time).alias("until"))
    replaced = told.where("until IS NOT NULL").select("service", F.col("until").alias("month"), (-F.col("change")).alias("change"))
    changes = told.drop("until").unionByName(replaced).withColumn("month", F.greatest("month", "service"))

    months = lines.groupBy("service").agg(F.max("month").alias("last"))
    newest = Window.partitionBy(F.lit(0))  # one row for each service month
    every = (
        months.withColumn("last", F.max("last").over(newest))
        .where("service <= last")
        .select("service", F.explode(F.sequence("service", "last")).alias("month"))
    )
    summed = changes.groupBy("service", "month").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("service").orderBy("month")
    return every.join(summed, ["service", "month"], "left").select(
        "service",
        (F.col("month") - F.col("service")).alias("age"),
        F.sum(F.coalesce("change", F.lit(0))).over(so_far).cast("decimal(28,2)").alias("known"),
    )


def estimate_outstanding_claims(bronze_medical: DataFrame) -> DataFrame:
    """Per service month, the payments known, those expected in the end, and the difference."""
    ages = known_by_age(bronze_medical).withColumn("next", F.lead("known").over(Window.partitionBy("service").orderBy("age")))
    grown, base = F.sum("next").cast("double"), F.sum(F.when(F.col("next").isNotNull(), F.col("known"))).cast("double")
    growth = ages.groupBy("age").agg(F.when(base != 0, grown / base).otherwise(1.0).alias("factor"))
    older = Window.orderBy(F.desc("age"))  # one row for each month of age
    to_come = growth.select("age", F.product("factor").over(older).alias("factor"))
    current = ages.groupBy("service").agg(F.max("age").alias("age"), F.max_by("known", "age").alias("paid_to_date"))
    expected = F.col("paid_to_date").cast("double") * F.col("factor")
    return current.join(to_come, "age").select(
        F.make_date(F.floor(F.col("service") / 12).cast("int"), F.col("service") % 12 + 1, F.lit(1)).alias("service_month"),
        "paid_to_date",
        expected.alias("expected_total"),
        (expected - F.col("paid_to_date").cast("double")).alias("outstanding"),
    )
