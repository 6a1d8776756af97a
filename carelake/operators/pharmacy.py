"""Pharmacy claim analytics keyed by patient and 11-digit drug code.

Window functions here only ever run over *distinct fill days* (or distinct
values) of one patient and drug, never over raw rows: the service-date span is
bounded by the calendar, so even the busiest member's windows stay small.
Everything else is a plain aggregation with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.ndc import normalize_ndc
from carelake.functions.text import label_form, strip_ws
from carelake.operators.claims import money_sum
from carelake.schemas import MONEY


def with_ndc11(rx: DataFrame) -> DataFrame:
    return rx.withColumn("ndc11", normalize_ndc("NDC"))


def normalized_ndc(raw_rx: DataFrame) -> DataFrame:
    """Every pharmacy row with its NDC as given and the repaired 11-digit code."""
    ndc11 = normalize_ndc("NDC")
    return raw_rx.select("ClaimID", "NDC", ndc11.alias("ndc11"), ndc11.isNotNull().alias("valid"))


def ndc_spend_summary(bronze_rx: DataFrame) -> DataFrame:
    """Per 11-digit drug code: fills, distinct patients, allowed and paid."""
    return (
        with_ndc11(bronze_rx)
        .groupBy("ndc11")
        .agg(
            F.count(F.lit(1)).alias("fills"),
            F.count_distinct("MemberID").alias("patients"),
            money_sum("Allowed").alias("allowed"),
            money_sum("Paid").alias("paid"),
        )
    )


def _fills(bronze_rx: DataFrame, non_negative_paid: bool = False) -> DataFrame:
    rows = with_ndc11(bronze_rx).where(
        F.col("MemberID").isNotNull() & F.col("FromDate").isNotNull() & F.col("ndc11").isNotNull()
    )
    if non_negative_paid:
        rows = rows.where(F.col("Paid").isNull() | (F.col("Paid") >= 0))
    return rows


def rx_first_last_fill(bronze_rx: DataFrame) -> DataFrame:
    """Per patient and drug: first and last fill date, distinct claims, paid."""
    return (
        _fills(bronze_rx)
        .groupBy(F.col("MemberID").alias("patient_id"), "ndc11")
        .agg(
            F.min("FromDate").alias("first_fill"),
            F.max("FromDate").alias("last_fill"),
            F.count_distinct("ClaimID").alias("fills"),
            money_sum("Paid").alias("paid"),
        )
    )


def latest_rx_per_patient(bronze_rx: DataFrame) -> DataFrame:
    """Each patient's most recent fill (latest date, then arrival, claim id, paid).

    A ``max`` over an ordered struct is an ordinary aggregate, so it is
    partially computed on the map side: the busiest member never gathers all
    of its rows in one task.
    """
    latest = F.max(
        F.struct(
            F.col("FromDate"),
            F.col("received_at"),
            F.col("ClaimID"),
            F.col("Paid"),
            F.col("NDC"),
        )
    )
    return (
        bronze_rx.where(F.col("MemberID").isNotNull() & F.col("FromDate").isNotNull())
        .groupBy(F.col("MemberID").alias("patient_id"))
        .agg(latest.alias("r"))
        .select("patient_id", "r.ClaimID", "r.FromDate", "r.NDC", "r.Paid", "r.received_at")
    )


def fill_days(bronze_rx: DataFrame) -> DataFrame:
    """Distinct (patient_id, ndc11, fill_date) of fills with a non-negative (or missing) paid amount."""
    return (
        _fills(bronze_rx, non_negative_paid=True)
        .select(F.col("MemberID").alias("patient_id"), "ndc11", F.col("FromDate").alias("fill_date"))
        .distinct()
    )


def rx_fill_episodes(bronze_rx: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Chain each patient's fill days of one drug into episodes split by gaps over ``max_gap_days``."""
    by_drug = Window.partitionBy("patient_id", "ndc11").orderBy("fill_date")
    days = fill_days(bronze_rx)
    marked = days.withColumn(
        "new_episode",
        F.when(F.datediff("fill_date", F.lag("fill_date").over(by_drug)) <= max_gap_days, 0).otherwise(1),
    ).withColumn("episode_no", F.sum("new_episode").over(by_drug.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy("patient_id", "ndc11", "episode_no").agg(
        F.min("fill_date").alias("start_date"),
        F.max("fill_date").alias("end_date"),
        F.count(F.lit(1)).alias("fill_days"),
    ).select(
        "patient_id", "ndc11", F.col("episode_no").cast("int").alias("episode_no"), "start_date", "end_date", "fill_days"
    )


def polypharmacy_patients(bronze_rx: DataFrame, window_days: int = 90, min_drugs: int = 5) -> DataFrame:
    """Patients who filled at least ``min_drugs`` distinct drugs within some ``window_days``-day window.

    For a window ending on fill day d (days d-89..d), a drug counts when one of
    its fills lies in the window, i.e. d falls in [f, f+89] for one of its fill
    days f.  Per drug those coverage intervals are merged (bounded window over
    that drug's fill days), then +1/-1 events are summed per patient and day,
    and a running sum over the patient's days gives the number of drugs
    covering each day - evaluated only at the patient's fill days.
    """
    reach = window_days - 1
    days = fill_days(bronze_rx)
    by_drug = Window.partitionBy("patient_id", "ndc11").orderBy("fill_date")
    intervals = (
        days.withColumn(
            "starts",
            F.when(F.datediff("fill_date", F.lag("fill_date").over(by_drug)) <= reach, 0).otherwise(1),
        )
        .withColumn("interval_no", F.sum("starts").over(by_drug.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("patient_id", "ndc11", "interval_no")
        .agg(F.min("fill_date").alias("start"), F.max("fill_date").alias("last"))
    )
    events = (
        intervals.select("patient_id", F.col("start").alias("day"), F.lit(1).alias("delta"), F.lit(0).alias("is_fill"))
        .unionByName(
            intervals.select(
                "patient_id",
                F.date_add("last", reach + 1).alias("day"),
                F.lit(-1).alias("delta"),
                F.lit(0).alias("is_fill"),
            )
        )
        .unionByName(days.select("patient_id", F.col("fill_date").alias("day"), F.lit(0).alias("delta"), F.lit(1).alias("is_fill")))
        .groupBy("patient_id", "day")
        .agg(F.sum("delta").alias("delta"), F.max("is_fill").alias("is_fill"))
    )
    by_patient = Window.partitionBy("patient_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    active = events.withColumn("drugs", F.sum("delta").over(by_patient)).where(F.col("is_fill") == 1)
    return (
        active.groupBy("patient_id")
        .agg(F.max(F.struct(F.col("drugs"), F.negative(F.unix_date("day")).alias("neg_day"))).alias("best"))
        .select(
            "patient_id",
            F.col("best.drugs").cast("bigint").alias("max_drugs"),
            F.date_from_unix_date(F.negative(F.col("best.neg_day"))).alias("window_end"),
        )
        .where(F.col("max_drugs") >= min_drugs)
    )


def drug_name_per_ndc(raw_rx: DataFrame) -> DataFrame:
    """One display name per drug code: the most frequent case-insensitive label form."""
    labelled = with_ndc11(raw_rx).where(F.col("ndc11").isNotNull() & F.col("DrugName").isNotNull())
    groups = (
        labelled.select("ndc11", F.lower(label_form("DrugName")).alias("name_key"), strip_ws("DrugName").alias("name"))
        .groupBy("ndc11", "name_key")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("name").alias("shown"))
    )
    return groups.groupBy("ndc11").agg(
        F.min_by("shown", F.struct(F.negative("rows"), F.col("shown"))).alias("drug_name"),
        F.count(F.lit(1)).alias("variants"),
    )


def pharmacy_paid_summary(bronze_rx: DataFrame) -> DataFrame:
    """Per dispensing pharmacy: fills, members, distinct drugs and paid."""
    return (
        with_ndc11(bronze_rx)
        .groupBy("PharmacyID")
        .agg(
            F.count(F.lit(1)).alias("fills"),
            F.count_distinct("MemberID").alias("members"),
            F.count_distinct("ndc11").alias("drugs"),
            money_sum("Paid").alias("paid"),
        )
    )


def lower_median_by(values: DataFrame, key: str, value: str) -> DataFrame:
    """Exact lower median of ``value`` per ``key`` (middle value, lower one for even counts).

    Computed from a histogram of distinct values per key and a running count,
    so a key holding a large share of the rows is pre-aggregated on the map
    side instead of being sorted in one task.
    """
    hist = values.groupBy(key, value).agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(key).orderBy(value)
    ranked = (
        hist.withColumn("upto", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("total", F.sum("c").over(Window.partitionBy(key)))
        .withColumn("target", F.floor((F.col("total") + 1) / 2))
    )
    return (
        ranked.where(F.col("upto") >= F.col("target"))
        .groupBy(key)
        .agg(F.min(value).alias("median"), F.first("total").alias("n"))
    )


def unusual_paid_amounts(bronze_rx: DataFrame, min_rows: int = 20, threshold: float = 10.0) -> DataFrame:
    """Fills whose paid amount lies more than ``threshold`` median absolute deviations from the drug's median."""
    fills = with_ndc11(bronze_rx).where(F.col("ndc11").isNotNull() & F.col("Paid").isNotNull() & (F.col("Paid") >= 0))
    med = lower_median_by(fills.select("ndc11", "Paid"), "ndc11", "Paid").where(F.col("n") >= min_rows)
    dev = fills.join(med.select("ndc11", F.col("median").alias("m")), "ndc11").select(
        "ndc11", F.abs(F.col("Paid") - F.col("m")).alias("dev")
    )
    mad = lower_median_by(dev, "ndc11", "dev").select("ndc11", F.col("median").alias("d"))
    stats = med.select("ndc11", F.col("median").alias("m")).join(mad, "ndc11").where(F.col("d") > 0)
    return fills.join(stats, "ndc11").where(F.abs(F.col("Paid") - F.col("m")) > F.lit(threshold) * F.col("d")).select(
        "ClaimID",
        "MemberID",
        "ndc11",
        "Paid",
        F.col("m").cast(MONEY).alias("median_paid"),
        F.col("d").cast(MONEY).alias("mad"),
    )


# Expected-result SQL (DuckDB) for the pharmacy reports, over the raw tables.
def _rx_sql() -> str:
    from carelake.functions.ndc import ndc11_sql
    from carelake.sources.claims import BRONZE_RX_CLAIMS_SQL

    return f"WITH br0 AS ({BRONZE_RX_CLAIMS_SQL}), br AS (SELECT *, {ndc11_sql('NDC')} AS ndc11 FROM br0)"


def _normalize_sql() -> str:
    from carelake.functions.ndc import ndc11_sql

    return f"SELECT ClaimID, NDC, {ndc11_sql('NDC')} AS ndc11, ({ndc11_sql('NDC')}) IS NOT NULL AS valid FROM rx_claims"


NORMALIZE_NDC_SQL = _normalize_sql()

NDC_SPEND_SUMMARY_SQL = f"""{_rx_sql()}
SELECT ndc11, COUNT(*) AS fills, COUNT(DISTINCT MemberID) AS patients,
       CAST(COALESCE(SUM(Allowed), 0) AS DECIMAL(28,2)) AS allowed, CAST(COALESCE(SUM(Paid), 0) AS DECIMAL(28,2)) AS paid
FROM br GROUP BY ndc11
"""

RX_FIRST_LAST_FILL_SQL = f"""{_rx_sql()}
SELECT MemberID AS patient_id, ndc11, MIN(FromDate) AS first_fill, MAX(FromDate) AS last_fill,
       COUNT(DISTINCT ClaimID) AS fills, CAST(COALESCE(SUM(Paid), 0) AS DECIMAL(28,2)) AS paid
FROM br WHERE MemberID IS NOT NULL AND FromDate IS NOT NULL AND ndc11 IS NOT NULL
GROUP BY MemberID, ndc11
"""

LATEST_RX_PER_PATIENT_SQL = f"""{_rx_sql()}
SELECT patient_id, ClaimID, FromDate, NDC, Paid, received_at FROM (
  SELECT MemberID AS patient_id, ClaimID, FromDate, NDC, Paid, received_at,
         row_number() OVER (PARTITION BY MemberID ORDER BY FromDate DESC, received_at DESC,
                            ClaimID DESC NULLS LAST, Paid DESC NULLS LAST, NDC DESC NULLS LAST) AS rn
  FROM br WHERE MemberID IS NOT NULL AND FromDate IS NOT NULL) WHERE rn = 1
"""

PHARMACY_PAID_SUMMARY_SQL = f"""{_rx_sql()}
SELECT PharmacyID, COUNT(*) AS fills, COUNT(DISTINCT MemberID) AS members, COUNT(DISTINCT ndc11) AS drugs,
       CAST(COALESCE(SUM(Paid), 0) AS DECIMAL(28,2)) AS paid
FROM br GROUP BY PharmacyID
"""

RX_FILL_EPISODES_SQL = f"""{_rx_sql()},
days AS (SELECT DISTINCT MemberID AS patient_id, ndc11, FromDate AS d FROM br
         WHERE MemberID IS NOT NULL AND FromDate IS NOT NULL AND ndc11 IS NOT NULL AND (Paid IS NULL OR Paid >= 0)),
marked AS (SELECT *, CASE WHEN d - lag(d) OVER (PARTITION BY patient_id, ndc11 ORDER BY d) <= 30 THEN 0 ELSE 1 END AS s FROM days),
numbered AS (SELECT *, SUM(s) OVER (PARTITION BY patient_id, ndc11 ORDER BY d ROWS UNBOUNDED PRECEDING) AS episode_no FROM marked)
SELECT patient_id, ndc11, CAST(episode_no AS INTEGER) AS episode_no, MIN(d) AS start_date, MAX(d) AS end_date, COUNT(*) AS fill_days
FROM numbered GROUP BY patient_id, ndc11, episode_no
"""

POLYPHARMACY_PATIENTS_SQL = f"""{_rx_sql()},
fills AS (SELECT DISTINCT MemberID AS patient_id, ndc11, FromDate AS d FROM br
          WHERE MemberID IS NOT NULL AND FromDate IS NOT NULL AND ndc11 IS NOT NULL AND (Paid IS NULL OR Paid >= 0)),
ends AS (SELECT DISTINCT patient_id, d AS window_end FROM fills),
counts AS (SELECT e.patient_id, e.window_end, COUNT(DISTINCT f.ndc11) AS drugs
           FROM ends e JOIN fills f ON f.patient_id = e.patient_id AND f.d BETWEEN e.window_end - 89 AND e.window_end
           GROUP BY e.patient_id, e.window_end)
SELECT patient_id, MAX(drugs) AS max_drugs, MIN(window_end) FILTER (WHERE drugs = mx) AS window_end FROM (
  SELECT *, MAX(drugs) OVER (PARTITION BY patient_id) AS mx FROM counts) GROUP BY patient_id HAVING MAX(drugs) >= 5
"""


def rx_adherence_pdc(bronze_rx: DataFrame, adherent_at: float = 0.8) -> DataFrame:
    """Proportion of days covered (PDC) per patient and drug.

    Each fill covers ``FromDate .. FromDate + DaysSupply - 1`` (DaysSupply a
    whole number of days, at least 1; other fills are left out, as are fills with a negative Paid).  Overlapping coverage counts once.  The
    period runs from the first fill to the last covered day; ``pdc`` is covered
    days over period days and ``adherent`` is ``pdc >= adherent_at``.

    Coverage intervals are merged with windows over one patient's distinct
    fill days of one drug, so no window ever holds raw rows of a busy member.
    """
    supply = F.when(F.col("DaysSupply").rlike(r"^[0-9]+\z"), F.col("DaysSupply").try_cast("int"))
    fills = (
        _fills(bronze_rx, non_negative_paid=True)
        .select(
            F.col("MemberID").alias("patient_id"),
            "ndc11",
            F.col("FromDate").alias("start"),
            supply.alias("days"),
        )
        .where(F.col("days") >= 1)
        .groupBy("patient_id", "ndc11", "start")
        .agg(F.max(F.date_add("start", F.col("days") - 1)).alias("end"))
    )
    by_drug = Window.partitionBy("patient_id", "ndc11").orderBy("start")
    reach = F.max("end").over(by_drug.rowsBetween(Window.unboundedPreceding, -1))
    runs = fills.withColumn(
        "new_run", F.when(F.col("start") <= F.date_add(reach, 1), 0).otherwise(1)
    ).withColumn("run", F.sum("new_run").over(by_drug.rowsBetween(Window.unboundedPreceding, 0)))
    merged = runs.groupBy("patient_id", "ndc11", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return (
        merged.groupBy("patient_id", "ndc11")
        .agg(
            F.min("start").alias("first_fill"),
            F.max("end").alias("period_end"),
            F.sum(F.datediff("end", "start") + 1).cast("bigint").alias("covered_days"),
        )
        .withColumn("period_days", (F.datediff("period_end", "first_fill") + 1).cast("bigint"))
        .withColumn("pdc", F.col("covered_days") / F.col("period_days"))
        .withColumn("adherent", F.col("pdc") >= F.lit(adherent_at))
    )
