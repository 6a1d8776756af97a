"""Physical plan properties of the jobs: no Python UDFs, no cartesian products, single scans."""

import pytest

from carelake.plans import entrypoints as E
from carelake.plans import inputs
from carelake.sources.claims import MEDICAL, with_validation

REPORTS = [
    "patient_profile", "extract_medications", "extract_problems", "medical_claims_summary", "rx_claims_summary",
    "claims_validation_report", "section_inventory", "collapsed_sections", "source_coverage_matrix",
    "reconcile_profile_totals", "member_id_near_matches", "duplicate_document_files", "duplicate_claim_rows",
    "top_paid_patients", "polypharmacy_patients", "rx_fill_episodes", "unusual_paid_amounts", "drug_name_per_ndc",
    "problem_cooccurrence", "frequent_medication_sets", "latest_rx_per_patient", "rx_adherence_pdc",
    "approx_top_ndc", "approx_distinct_patients", "net_claim_amounts", "documented_vs_dispensed",
    "claims_without_documents", "documents_without_claims", "patient_document_stats", "medication_prevalence",
    "problem_prevalence", "normalize_ndc", "ndc_spend_summary", "rx_first_last_fill", "pharmacy_paid_summary",
    "monthly_paid_trend", "claim_lag_distribution", "patient_service_span", "provider_paid_summary",
    "diagnosis_code_frequency", "merge_medical_claims", "merge_rx_claims", "approx_paid_quantiles",
    "approx_claims_per_member", "sample_claims_audit", "entry_shape_report", "document_patient_keys",
    "claim_id_reuse_across_members", "patient_identity_components", "profile_history_export",
    "claim_line_history", "estimate_outstanding_claims", "member_profile_by_normal_key", "profile_change_feed",
    "extract_observations", "current_clinical_lists", "medication_reconciliation", "claims_without_documents_normalised",
    "concurrent_drug_days", "drug_documented_before_fill", "therapy_persistence_curves", "stays_and_readmissions", "member_months", "id_typos",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_udf_or_cartesian_product(spark, data_root, name):
    plan = _plan(getattr(E, name)(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_flagship_reads_documents_once(spark, data_root):
    plan = _plan(E.patient_profile(spark, f"{data_root}/sf0.001"))
    assert plan.count("ccd_files.parquet") == 1
    assert "SortMergeJoin" not in plan and "SortAggregate" not in plan


def test_bronze_and_quarantine_come_from_one_scan(spark, data_root):
    plan = _plan(with_validation(inputs.raw_medical(spark, f"{data_root}/sf0.001"), MEDICAL))
    assert plan.count("medical_claims.parquet") == 1
    assert "Exchange hashpartitioning" not in plan


def test_repeated_keys_are_counted_without_copies_of_the_rows(spark, data_root):
    plan = E.duplicate_claim_rows(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Expand" not in plan


def test_a_batch_of_the_profile_writes_few_files(spark, scratch_dir):
    from pathlib import Path

    from pyspark.sql import functions as F

    from carelake.plans.incremental import ProfileUpserter
    from carelake.schemas import MEDICAL_CSV_COLUMNS, RAW_DOCUMENT_FILES, RX_CSV_COLUMNS

    def claims(columns, n):
        texts = [F.col("id").cast("string").alias(c) for c in columns]
        return spark.range(n).select(*texts, F.lit("f").alias("source_file"), F.current_timestamp().alias("received_at"))

    upserter = ProfileUpserter(spark, scratch_dir, "gold_of_few_files")
    no_files = spark.createDataFrame([], RAW_DOCUMENT_FILES)
    for batch, patients in (("b0", 600), ("b1", 300)):
        assert upserter.apply(batch, claims(MEDICAL_CSV_COLUMNS, patients), claims(RX_CSV_COLUMNS, 0), no_files) == "applied"
    gold = spark.table("gold_of_few_files")
    assert gold.count() == 600 and {r.total_medical_paid for r in gold.where("patient_id = '5'").collect()} == {10}
    assert len(list(Path(scratch_dir).rglob("*.parquet"))) + len(gold.inputFiles()) < 100
