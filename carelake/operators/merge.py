"""Current-state claim tables: a re-sent line or claim replaces the earlier version.

The winner per key is the row with the greatest ordering struct (latest
``received_at``, then greatest ``source_file``, then the remaining values).
``max`` over structs is associative and idempotent, so merging files one by
one, all at once or twice gives the same table, and the aggregation is
partially computed on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.sources.claims import BRONZE_MEDICAL_CLAIMS_SQL

MEDICAL_LINE_KEY = ["ClaimID", "ClaimLine"]
RX_CLAIM_KEY = ["ClaimID"]
MEDICAL_CURRENT_COLUMNS = [
    "ClaimID", "ClaimLine", "MemberID", "FromDate", "ProviderID", "Allowed", "Paid", "source_file", "received_at",
]
RX_CURRENT_COLUMNS = ["ClaimID", "MemberID", "FromDate", "NDC", "Allowed", "Paid", "source_file", "received_at"]


def latest_versions(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key (rows with a NULL key part excluded): the greatest by ``order``, then all other columns."""
    rest = [c for c in rows.columns if c not in key and c not in order]
    keyed = rows
    for k in key:
        keyed = keyed.where(F.col(k).isNotNull())
    winner = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("w")
    return keyed.groupBy(*key).agg(winner).select(*key, *[F.col(f"w.{c}").alias(c) for c in order + rest])


def merge_medical_lines(current: DataFrame | None, arriving: DataFrame) -> DataFrame:
    """Upsert arriving bronze medical rows into the current claim-line state."""
    rows = arriving.select(*MEDICAL_CURRENT_COLUMNS)
    if current is not None:
        rows = current.select(*MEDICAL_CURRENT_COLUMNS).unionByName(rows)
    merged = latest_versions(rows, MEDICAL_LINE_KEY, ["received_at", "source_file"])
    return merged.select(*MEDICAL_CURRENT_COLUMNS)


def merge_rx_claims(current: DataFrame | None, arriving: DataFrame) -> DataFrame:
    """Upsert arriving bronze pharmacy rows into the current claim state (ties: source_file, then Paid)."""
    rows = arriving.select(*RX_CURRENT_COLUMNS)
    if current is not None:
        rows = current.select(*RX_CURRENT_COLUMNS).unionByName(rows)
    merged = latest_versions(rows, RX_CLAIM_KEY, ["received_at", "source_file", "Paid"])
    return merged.select(*RX_CURRENT_COLUMNS)


def merge_medical_moments(current: DataFrame | None, arriving: DataFrame) -> DataFrame:
    """Upsert arriving bronze medical rows into the line versions of every arrival time, also unchanged ones.

    Files that arrive late or in another order can only be placed when no version is left out here.
    """
    rows = arriving.select(*MEDICAL_CURRENT_COLUMNS)
    if current is not None:
        rows = current.select(*MEDICAL_CURRENT_COLUMNS).unionByName(rows)
    return latest_versions(rows, [*MEDICAL_LINE_KEY, "received_at"], ["source_file"]).select(*MEDICAL_CURRENT_COLUMNS)


def claim_line_history(moments: DataFrame) -> DataFrame:
    """Each version of a claim line that changed a value, with the time span in which it held."""
    in_time = Window.partitionBy(*MEDICAL_LINE_KEY).orderBy("received_at")
    values = F.struct("MemberID", "FromDate", "ProviderID", "Allowed", "Paid")
    return (
        moments.withColumn("before", F.lag(values).over(in_time))
        .where(F.col("before").isNull() | ~values.eqNullSafe(F.col("before")))
        .select(
            *MEDICAL_LINE_KEY,
            F.row_number().over(in_time).alias("version"),
            F.col("received_at").alias("valid_from"),
            F.lead("received_at").over(in_time).alias("valid_to"),
            "MemberID", "FromDate", "ProviderID", "Allowed", "Paid",
        )
    )


# Expected-result SQL (DuckDB) for the current-state tables, over the raw tables.
def _current_sql(kind: str) -> str:
    from carelake.sources.claims import BRONZE_MEDICAL_CLAIMS_SQL, BRONZE_RX_CLAIMS_SQL

    if kind == "medical":
        return f"""WITH bm AS ({BRONZE_MEDICAL_CLAIMS_SQL})
SELECT ClaimID, ClaimLine, MemberID, FromDate, ProviderID, Allowed, Paid, source_file, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ClaimID, ClaimLine ORDER BY received_at DESC, source_file DESC,
    MemberID DESC NULLS LAST, FromDate DESC NULLS LAST, ProviderID DESC NULLS LAST, Allowed DESC NULLS LAST,
    Paid DESC NULLS LAST) AS rn
  FROM bm WHERE ClaimID IS NOT NULL AND ClaimLine IS NOT NULL) WHERE rn = 1
"""
    return f"""WITH br AS ({BRONZE_RX_CLAIMS_SQL})
SELECT ClaimID, MemberID, FromDate, NDC, Allowed, Paid, source_file, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC, source_file DESC, Paid DESC NULLS LAST,
    MemberID DESC NULLS LAST, FromDate DESC NULLS LAST, NDC DESC NULLS LAST, Allowed DESC NULLS LAST) AS rn
  FROM br WHERE ClaimID IS NOT NULL) WHERE rn = 1
"""


MERGE_MEDICAL_CLAIMS_SQL = _current_sql("medical")
MERGE_RX_CLAIMS_SQL = _current_sql("rx")

CLAIM_LINE_HISTORY_SQL = """WITH moments AS (
  SELECT *, row_number() OVER (PARTITION BY ClaimID, ClaimLine, received_at ORDER BY source_file DESC,
    MemberID DESC NULLS LAST, FromDate DESC NULLS LAST, ProviderID DESC NULLS LAST, Allowed DESC NULLS LAST,
    Paid DESC NULLS LAST) AS rn
  FROM (BRONZE) WHERE ClaimID IS NOT NULL AND ClaimLine IS NOT NULL),
told AS (
  SELECT *, lag(v) OVER w AS before FROM (
    SELECT *, concat_ws('|', coalesce('=' || MemberID, ''), coalesce('=' || FromDate, ''), coalesce('=' || ProviderID, ''),
      coalesce('=' || Allowed, ''), coalesce('=' || Paid, '')) AS v FROM moments WHERE rn = 1)
  WINDOW w AS (PARTITION BY ClaimID, ClaimLine ORDER BY received_at))
SELECT ClaimID, ClaimLine, row_number() OVER w AS version, received_at AS valid_from, lead(received_at) OVER w AS valid_to,
       MemberID, FromDate, ProviderID, Allowed, Paid
FROM told WHERE before IS DISTINCT FROM v
WINDOW w AS (PARTITION BY ClaimID, ClaimLine ORDER BY received_at)
""".replace("BRONZE", BRONZE_MEDICAL_CLAIMS_SQL)
