"""Drug therapies as spans of covered days: overlaps, persistence, and the documents behind each fill."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.text import label_form
from carelake.operators.clinical import MEDICATIONS, medication_projection
from carelake.operators.pharmacy import with_ndc11

#: Days by which spans are cut, so that a patient with many drugs is spread over many tasks.
BUCKET_DAYS = 64


def supplied_fills(bronze_rx: DataFrame) -> DataFrame:
    """patient_id, ndc11, start and supply_end (the first day without supply) of each distinct fill day.

    Fills count with a patient, a day, a valid drug code, no negative Paid, and a
    supply of 1 to 999 whole days; the longest supply of a day stands for all.
    """
    days = F.when(F.col("DaysSupply").rlike(r"^[0-9]{1,3}\z"), F.col("DaysSupply").try_cast("int"))
    return (
        with_ndc11(bronze_rx)
        .where("MemberID IS NOT NULL AND FromDate IS NOT NULL AND ndc11 IS NOT NULL AND (Paid IS NULL OR Paid >= 0)")
        .select(F.col("MemberID").alias("patient_id"), "ndc11", F.col("FromDate").alias("start"), days.alias("days"))
        .where("days > 0")
        .groupBy("patient_id", "ndc11", "start")
        .agg(F.date_add("start", F.max("days")).alias("supply_end"))
    )


def _with_gap(fills: DataFrame, allowed: int) -> DataFrame:
    """``fills`` with ``gaps``: how often, up to this fill, one came more than ``allowed`` days after the latest supply end."""
    by_drug = Window.partitionBy("patient_id", "ndc11").orderBy("start")
    reach = F.max("supply_end").over(by_drug.rowsBetween(Window.unboundedPreceding, -1))
    gap = (F.col("start") > F.date_add(reach, allowed)).cast("int")
    return fills.withColumn("gap", F.coalesce(gap, F.lit(0))).withColumn("gaps", F.sum("gap").over(by_drug.rowsBetween(Window.unboundedPreceding, 0)))


def concurrent_drug_days(bronze_rx: DataFrame) -> DataFrame:
    """Per patient and pair of drugs, the days covered by fills of both, and the first and last of them.

    The fills of a drug are merged into spans without overlap, and the spans are
    cut at fixed days.  Only spans of the same patient and stretch of days are
    joined, so no day is listed one by one and none counts twice.
    """
    spans = _with_gap(supplied_fills(bronze_rx), 0).groupBy("patient_id", "ndc11", "gaps").agg(
        F.min("start").alias("start"), F.date_sub(F.max("supply_end"), 1).alias("end")
    )
    bucket = lambda day: F.floor(F.unix_date(day) / BUCKET_DAYS)
    first = lambda b: F.date_from_unix_date((b * BUCKET_DAYS).cast("int"))
    pieces = (
        spans.withColumn("bucket", F.explode(F.sequence(bucket("start"), bucket("end"))))
        .withColumn("from", F.greatest("start", first(F.col("bucket"))))
        .withColumn("to", F.least("end", F.date_sub(first(F.col("bucket") + 1), 1)))
    )
    side = lambda name: pieces.select("patient_id", "bucket", F.col("ndc11").alias(f"drug_{name}"), F.col("from").alias(f"from_{name}"), F.col("to").alias(f"to_{name}"))
    both = side("a").join(side("b"), ["patient_id", "bucket"]).where("drug_a < drug_b AND from_a <= to_b AND from_b <= to_a")
    start, end = F.greatest("from_a", "from_b"), F.least("to_a", "to_b")
    return both.groupBy("patient_id", "drug_a", "drug_b").agg(
        F.sum(F.datediff(end, start) + 1).alias("days"), F.min(start).alias("first_day"), F.max(end).alias("last_day")
    )


def drug_documented_before_fill(documents: DataFrame, bronze_rx: DataFrame) -> DataFrame:
    """For each patient, drug name and fill day, the latest document up to that day that lists the drug.

    Documents and fills of a drug lie in one timeline, and each fill takes the
    newest document seen so far, so no fill meets every document of its patient.
    Names match when they are equal but for case and extra white space.
    """
    listed = (
        documents.where("parsed AND document_date IS NOT NULL")
        .select("patient_id", "document_date", F.explode("sections").alias("s"))
        .where(F.col("s.title") == MEDICATIONS)
        .select("patient_id", F.col("document_date").alias("day"), F.inline(medication_projection(F.col("s.entry"))))
        .select("patient_id", F.col("medication_name").alias("name"), "day", F.col("day").alias("documented_on"), F.lit(False).alias("filled"))
    )
    fills = bronze_rx.where("FromDate IS NOT NULL AND (Paid IS NULL OR Paid >= 0)").select(
        F.col("MemberID").alias("patient_id"), F.col("DrugName").alias("name"), F.col("FromDate").alias("day"), F.lit(None).cast("date").alias("documented_on"), F.lit(True).alias("filled")
    )
    timeline = Window.partitionBy("patient_id", "drug").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        listed.unionByName(fills)
        .select("patient_id", F.lower(label_form("name")).alias("drug"), "day", "documented_on", "filled")
        .where("patient_id IS NOT NULL AND drug <> ''")
        .distinct()
        .withColumn("documented_on", F.max("documented_on").over(timeline))
        .where("filled")
        .select("patient_id", "drug", F.col("day").alias("fill_date"), "documented_on", F.datediff("day", "documented_on").alias("days_before"))
    )


def therapy_persistence_curves(bronze_rx: DataFrame, allowed_gap: int = 30) -> DataFrame:
    """The Kaplan-Meier estimate, per drug, of the share of patients still on it after each number of days.

    A patient's therapy lasts until no fill follows within ``allowed_gap`` days
    after the supply ends.  Therapies that may still go on at the last known fill
    count as at risk until then, but never as stopped.
    """
    fills = supplied_fills(bronze_rx)
    newest = fills.agg(F.max("start").alias("newest")).scalar()
    therapies = (
        _with_gap(fills, allowed_gap)
        .where("gaps = 0")
        .groupBy("patient_id", "ndc11")
        .agg(F.min("start").alias("start"), F.max("supply_end").alias("end"))
        .withColumn("newest", newest)
        .select("ndc11", F.datediff(F.least("end", "newest"), "start").alias("day"), (F.date_add("end", allowed_gap) <= F.col("newest")).cast("long").alias("stopped"))
    )
    by_day = therapies.groupBy("ndc11", "day").agg(F.count(F.lit(1)).alias("ending"), F.sum("stopped").alias("stopped"))
    days = Window.partitionBy("ndc11").orderBy("day")
    left = F.sum("ending").over(days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        by_day.withColumn("at_risk", left)
        .withColumn("share_on_drug", F.product(1 - F.col("stopped") / F.col("at_risk")).over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .where("stopped > 0")
        .select("ndc11", "day", "at_risk", "stopped", "share_on_drug")
    )


def _supplied_sql() -> str:
    from carelake.operators.pharmacy import _rx_sql

    return f"""{_rx_sql()},
f AS (SELECT DISTINCT MemberID AS patient_id, ndc11, FromDate AS d, CAST(DaysSupply AS INT) AS n FROM br
      WHERE MemberID IS NOT NULL AND FromDate IS NOT NULL AND ndc11 IS NOT NULL AND (Paid IS NULL OR Paid >= 0)
        AND regexp_full_match(DaysSupply, '[0-9]{{1,3}}') AND CAST(DaysSupply AS INT) > 0)"""


# Expected results (DuckDB), which list every covered day instead of comparing spans.
CONCURRENT_DRUG_DAYS_SQL = f"""{_supplied_sql()},
covered AS (SELECT DISTINCT patient_id, ndc11, d + CAST(unnest(generate_series(0, n - 1)) AS INT) AS day FROM f)
SELECT a.patient_id, a.ndc11 AS drug_a, b.ndc11 AS drug_b, COUNT(*) AS days, MIN(a.day) AS first_day, MAX(a.day) AS last_day
FROM covered a JOIN covered b ON a.patient_id = b.patient_id AND a.day = b.day AND a.ndc11 < b.ndc11
GROUP BY a.patient_id, a.ndc11, b.ndc11
"""
