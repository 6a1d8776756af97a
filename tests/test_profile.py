"""The patient profile on hand-built claims and clinical rows, and its properties on the given tables."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from carelake.operators.claims import rx_claims_summary
from carelake.plans import entrypoints as E
from carelake.plans import inputs
from carelake.sources.claims import MEDICAL, RX, bronze_claims

MED = "MemberID string, ClaimID string, ClaimLine string, FromDate string, ToDate string, DiagCode string, ProcCode string, ProviderID string, Allowed string, Paid string, source_file string, received_at timestamp"
RXS = "MemberID string, ClaimID string, FromDate string, NDC string, DrugName string, Quantity string, DaysSupply string, PharmacyID string, Allowed string, Paid string, source_file string, received_at timestamp"
T = dt.datetime(2024, 3, 1)


def _med(spark, rows):
    return bronze_claims(spark.createDataFrame([(m, c, "1", None, None, None, None, None, a, p, "f", T) for m, c, a, p in rows], MED), MEDICAL)


def _rx(spark, rows):
    return bronze_claims(
        spark.createDataFrame([(m, c, d, n, None, None, None, None, a, p, "r", T) for m, c, d, n, a, p in rows], RXS), RX
    )


def test_history_sorted_field_by_field_nulls_first(spark):
    rx = _rx(
        spark,
        [
            ("p", "R2", "2024-01-01", "1", "1.00", "1.00"),
            ("p", None, "2024-01-01", "1", "1.00", "1.00"),
            ("p", "R1", None, "1", "1.00", "1.00"),
            ("p", "R1", "2024-01-01", None, "1.00", None),
            ("p", "R1", "2024-01-01", "1", "1.00", "2.00"),
            ("p", "R1", "2024-01-01", "1", "1.00", None),
        ],
    )
    history = rx_claims_summary(rx).first().rx_claims_history
    key = [(h.rx_claim_id, h.prescription_date, h.national_drug_code, h.rx_paid_amount) for h in history]

    def sort_key(t):
        return tuple((v is not None, v) for v in t)

    assert key == sorted(key, key=sort_key)
    assert rx_claims_summary(rx).first().rx_claims_count == 2


def test_profile_properties_on_given_tables(spark, data_root):
    for d in (f"{data_root}/sf0.001", f"{data_root}/odd"):
        if not os.path.isdir(d):
            continue
        recon = {r.measure: r.matches for r in E.reconcile_profile_totals(spark, d).collect()}
        assert all(recon.values()), recon
        profile = E.patient_profile(spark, d)
        keys = profile.where(F.col("patient_id").isNotNull())
        assert keys.count() == keys.select("patient_id").distinct().count()
        sources = (
            inputs.bronze_medical(spark, d).select(F.col("MemberID").alias("k"))
            .union(inputs.bronze_rx(spark, d).select("MemberID"))
            .union(inputs.problems(spark, d).select("patient_id"))
            .union(inputs.medications(spark, d).select("patient_id"))
            .where(F.col("k").isNotNull()).distinct()
        )
        assert sorted(r[0] for r in sources.collect()) == sorted(r[0] for r in keys.select("patient_id").collect())
        coverage = E.source_coverage_matrix(spark, d).agg(F.sum("patients")).first()[0]
        assert coverage == keys.count()


def test_copying_a_document_changes_nothing(spark, data_root):
    d = f"{data_root}/sf0.001"
    files = inputs.document_files(spark, d)
    copied = files.unionByName(files.limit(3).withColumn("path", F.concat(F.col("path"), F.lit(".copy_x.xml"))))
    from carelake.operators.clinical import extract_medications, extract_problems
    from carelake.sources.documents import parse_documents

    def flat(docs):
        return sorted(map(tuple, extract_medications(docs).collect()), key=str), sorted(map(tuple, extract_problems(docs).collect()), key=str)

    assert flat(parse_documents(files)) == flat(parse_documents(copied))


def test_results_do_not_depend_on_ansi_mode(spark, data_root):
    d = f"{data_root}/odd" if os.path.isdir(f"{data_root}/odd") else f"{data_root}/sf0.001"
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = []
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results.append(
                (
                    sorted(map(str, E.patient_profile(spark, d).collect())),
                    sorted(map(str, E.section_inventory(spark, d).collect())),
                    sorted(map(str, E.patient_document_stats(spark, d).collect())),
                )
            )
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
