"""Claims for research: no original ids, dates moved, each patient's records still linked."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.parsing import parse_iso_date


USES = ("person", "claim", "days")


def _keys(spark: SparkSession, secret: str) -> DataFrame:
    """One row with a key for each use; as data, not as constants, so that no plan, log or error message shows them."""
    keys = [hashlib.sha256(f"{use}\x00{secret}".encode()).hexdigest() for use in USES]
    return spark.createDataFrame([keys], ", ".join(f"{use}_key string" for use in USES))


def _keyed(use: str, text: Column) -> Column:
    """SHA-256 under a key, hashed twice so that no longer text can be built on a known digest; NULL for NULL."""
    key = F.col(f"{use}_key")
    return F.sha2(F.concat(key, F.sha2(F.concat(key, text), 256)), 256)


def deidentified_claims(bronze_medical: DataFrame, bronze_rx: DataFrame, secret: str) -> DataFrame:
    """One row per claim row with a member; ids replaced and dates moved back by 1 to 365 days, the same for all of a person's rows.

    Whoever holds ``secret`` can link an extract to the ids: keep it out of
    code and logs, and use another one for each receiver.
    """
    if not secret:
        raise ValueError("an extract needs a secret")
    medical = bronze_medical.select(
        F.lit("medical").alias("source"), "MemberID", "ClaimID", parse_iso_date("FromDate").alias("day"), F.col("DiagCode").alias("code"), "Allowed", "Paid"
    )
    rx = bronze_rx.select(
        F.lit("rx").alias("source"), "MemberID", "ClaimID", F.col("FromDate").alias("day"), F.col("NDC").alias("code"), "Allowed", "Paid"
    )
    shift = F.conv(F.substring(_keyed("days", F.col("MemberID")), 1, 12), 16, 10).cast("long") % 365 + 1
    return (
        medical.unionByName(rx)
        .where("MemberID IS NOT NULL")
        .crossJoin(F.broadcast(_keys(bronze_medical.sparkSession, secret)))  # a single row
        .select(
            "source",
            _keyed("person", F.col("MemberID")).alias("person"),
            _keyed("claim", F.concat("source", F.lit(":"), "ClaimID")).alias("claim"),
            F.date_sub("day", shift.cast("int")).alias("service_date"),
            "code",
            F.col("Allowed").alias("allowed"),
            F.col("Paid").alias("paid"),
        )
    )
