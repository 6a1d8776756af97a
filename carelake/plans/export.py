"""Export of the gold profile as one JSON document per patient.

Documents are written as JSON lines into ``bucket=<n>`` folders chosen by a
hash of the patient key, so downstream services can read one bucket without
scanning the rest, and a patient always lands in the same bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.profile import PROFILE_COLUMNS

JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}


def profile_documents(profile: DataFrame) -> DataFrame:
    """patient_id and a JSON document of the other nine profile fields (NULL lists as JSON null)."""
    fields = [c for c in PROFILE_COLUMNS if c != "patient_id"]
    return profile.where(F.col("patient_id").isNotNull()).select(
        "patient_id", F.to_json(F.struct(*fields), JSON_OPTIONS).alias("document")
    )


def write_profile_documents(profile: DataFrame, folder: str, buckets: int = 64) -> int:
    """Write one JSON line per patient (patient_id plus the nine fields) into hash buckets; returns lines written."""
    from pyspark.sql import Observation

    obs = Observation()
    lines = profile.where(F.col("patient_id").isNotNull()).select(
        F.pmod(F.xxhash64("patient_id"), F.lit(buckets)).alias("bucket"),
        F.to_json(F.struct(*PROFILE_COLUMNS), JSON_OPTIONS).alias("value"),
    )
    lines.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").partitionBy("bucket").text(folder)
    return int(obs.get["n"])
