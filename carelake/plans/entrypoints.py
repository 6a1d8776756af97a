"""Named jobs and reports over a data folder: each takes ``(spark, data_dir)``.

These are the entry points a scheduler calls.  ``data_dir`` holds the raw
inputs as Parquet tables (see :mod:`carelake.plans.inputs`).  Table-writing
jobs write catalog tables under their default names and return what they wrote,
read back from the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import clinical as _clinical
from carelake.operators import cohorts, coverage, identity, itemsets, merge, models, pharmacy, providers, quality, reserves, sketches, summaries, therapy, trends, utilisation
from carelake.operators.claims import medical_claims_summary as _medical_claims_summary
from carelake.operators.claims import rx_claims_summary as _rx_claims_summary
from carelake.operators.profile import PROFILE_COLUMNS
from carelake.operators.profile import patient_profile as _patient_profile
from carelake.operators.profile import patient_profile_from_documents, patient_profile_from_summaries, profile_by_normal_key, profile_changes
from carelake.plans import inputs, jobs
from carelake.schemas import MEDICATION_COLUMNS
from carelake.session import ensure_checkpoint_dir
from carelake.sources.claims import MEDICAL, RX, bronze_claims, bronze_columns

NAMES = jobs.TableNames()


# ---- bronze ------------------------------------------------------------------------------------


def ingest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed XML file into the bronze document table."""
    jobs.ingest_documents(inputs.document_files(spark, data_dir), NAMES.bronze_documents)
    return spark.table(NAMES.bronze_documents).select("path", "patient_id", "parsed")


def ingest_medical_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and type medical claims into bronze, rejected rows into quarantine."""
    jobs.ingest_claims(
        inputs.raw_medical(spark, data_dir), MEDICAL, NAMES.bronze_medical_claims, NAMES.quarantine_medical_claims
    )
    return spark.table(NAMES.bronze_medical_claims).select(*bronze_columns(MEDICAL))


def ingest_rx_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and type pharmacy claims into bronze, rejected rows into quarantine."""
    jobs.ingest_claims(inputs.raw_rx(spark, data_dir), RX, NAMES.bronze_rx_claims, NAMES.quarantine_rx_claims)
    return spark.table(NAMES.bronze_rx_claims).select(*bronze_columns(RX))


def ingest_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three bronze loads, each attempted; one outcome row per load."""
    outcomes = jobs.ingest_all(
        inputs.document_files(spark, data_dir), inputs.raw_medical(spark, data_dir), inputs.raw_rx(spark, data_dir), NAMES
    )
    return jobs.report_frame(spark, outcomes)


def quarantine_bad_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that cannot become parsed documents, with the reason."""
    jobs.quarantine_documents(inputs.document_files(spark, data_dir), NAMES.quarantine_documents)
    return spark.table(NAMES.quarantine_documents)


# ---- silver and gold ---------------------------------------------------------------------------


def extract_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.medications(spark, data_dir)


def extract_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.problems(spark, data_dir)


def _ensure_bronze_documents(spark: SparkSession, data_dir: str) -> None:
    jobs.ingest_documents(inputs.document_files(spark, data_dir), NAMES.bronze_documents)


def publish_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze documents (rebuilt from the data folder) -> silver medications table."""
    _ensure_bronze_documents(spark, data_dir)
    jobs.publish_medications(spark, NAMES.bronze_documents, NAMES.silver_medications)
    return spark.table(NAMES.silver_medications)


def publish_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze documents (rebuilt from the data folder) -> silver problems table."""
    _ensure_bronze_documents(spark, data_dir)
    jobs.publish_problems(spark, NAMES.bronze_documents, NAMES.silver_problems)
    return spark.table(NAMES.silver_problems)


def medical_claims_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _medical_claims_summary(inputs.bronze_medical(spark, data_dir))


def rx_claims_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rx_claims_summary(inputs.bronze_rx(spark, data_dir))


def patient_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold profile computed straight from the raw inputs (no tables written)."""
    return patient_profile_from_documents(
        inputs.bronze_medical(spark, data_dir), inputs.bronze_rx(spark, data_dir), inputs.bronze_documents(spark, data_dir)
    ).select(*PROFILE_COLUMNS)


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all six tables from the raw inputs; one report row per table."""
    reports = jobs.refresh_all(
        spark,
        inputs.document_files(spark, data_dir),
        inputs.raw_medical(spark, data_dir),
        inputs.raw_rx(spark, data_dir),
        NAMES,
    )
    return jobs.report_frame(spark, reports)


def publish_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of bronze and silver, then the gold table read back."""
    reports = jobs.refresh_all(
        spark,
        inputs.document_files(spark, data_dir),
        inputs.raw_medical(spark, data_dir),
        inputs.raw_rx(spark, data_dir),
        NAMES,
        stop_on_error=True,
    )
    failed = [r for r in reports if r.status != "success"]
    if failed:
        raise RuntimeError(f"refresh failed: {failed}")
    return spark.table(NAMES.gold_patient_master)


def save_table_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the medication rows to a table that already holds them once, in append mode."""
    table = "silver_medications_appended"
    rows = inputs.medications(spark, data_dir).select(*MEDICATION_COLUMNS)
    jobs.save_result(rows, table, "overwrite")
    jobs.save_result(rows, table, "append")
    return spark.table(table)


# ---- quality and audit reports -----------------------------------------------------------------



def claims_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.claims_validation_report(inputs.raw_medical(spark, data_dir), inputs.raw_rx(spark, data_dir))


def document_patient_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.document_patient_keys(inputs.document_files(spark, data_dir))


def section_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clinical.section_inventory(inputs.bronze_documents(spark, data_dir))


def collapsed_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clinical.collapsed_sections(inputs.bronze_documents(spark, data_dir))


def entry_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clinical.entry_shape_report(inputs.bronze_documents(spark, data_dir))


def member_id_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.member_id_near_matches(
        inputs.raw_medical(spark, data_dir), inputs.raw_rx(spark, data_dir), inputs.document_keys(spark, data_dir)
    )


def duplicate_document_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_document_files(inputs.document_files(spark, data_dir))


def duplicate_claim_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_claim_rows(inputs.raw_medical(spark, data_dir), inputs.raw_rx(spark, data_dir))


def claim_id_reuse_across_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.claim_id_reuse_across_members(inputs.raw_medical(spark, data_dir), inputs.raw_rx(spark, data_dir))


# ---- coverage ----------------------------------------------------------------------------------


def _clinical_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    docs = _stored_documents(spark, data_dir)
    problems, medications = _clinical.extract_clinical(docs)
    return docs, problems, medications


def source_coverage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    _, probs, meds = _clinical_rows(spark, data_dir)
    return coverage.source_coverage_matrix(
        inputs.bronze_medical(spark, data_dir), inputs.bronze_rx(spark, data_dir), probs, meds
    )


def reconcile_profile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    _, probs, meds = _clinical_rows(spark, data_dir)
    medical, rx = inputs.bronze_medical(spark, data_dir), inputs.bronze_rx(spark, data_dir)
    profile = _patient_profile(medical, rx, probs, meds)
    return coverage.reconcile_profile_totals(medical, rx, probs, meds, profile)


def claims_without_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.claims_without_documents(
        inputs.bronze_medical(spark, data_dir), inputs.bronze_rx(spark, data_dir), inputs.bronze_documents(spark, data_dir)
    )


def documents_without_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.documents_without_claims(
        inputs.bronze_medical(spark, data_dir), inputs.bronze_rx(spark, data_dir), inputs.bronze_documents(spark, data_dir)
    )


def documented_vs_dispensed(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.documented_vs_dispensed(inputs.medications(spark, data_dir), inputs.bronze_rx(spark, data_dir))


def patient_document_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, probs, meds = _clinical_rows(spark, data_dir)
    return coverage.patient_document_stats(docs, meds, probs)


def top_paid_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.top_paid_patients(inputs.bronze_medical(spark, data_dir), inputs.bronze_rx(spark, data_dir))


def medication_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.medication_prevalence(inputs.medications(spark, data_dir))


def problem_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.problem_prevalence(inputs.problems(spark, data_dir))


def problem_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return itemsets.problem_cooccurrence(_stored(inputs.problems(spark, data_dir).select("patient_id", "code").distinct()))


def frequent_medication_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return itemsets.frequent_medication_sets(_stored(inputs.medications(spark, data_dir).select("patient_id", "id").distinct()))


# ---- pharmacy ----------------------------------------------------------------------------------


def normalize_ndc(spark: SparkSession, data_dir: str) -> DataFrame:
    return pharmacy.normalized_ndc(inputs.raw_rx(spark, data_dir))


def ndc_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pharmacy.ndc_spend_summary(inputs.bronze_rx(spark, data_dir))


def rx_first_last_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return pharmacy.rx_first_last_fill(inputs.bronze_rx(spark, data_dir))


def latest_rx_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    return pharmacy.latest_rx_per_patient(inputs.bronze_rx(spark, data_dir))


def rx_fill_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return pharmacy.rx_fill_episodes(inputs.bronze_rx(spark, data_dir))


def polypharmacy_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return pharmacy.polypharmacy_patients(inputs.bronze_rx(spark, data_dir))


def drug_name_per_ndc(spark: SparkSession, data_dir: str) -> DataFrame:
    return pharmacy.drug_name_per_ndc(inputs.raw_rx(spark, data_dir))


def pharmacy_paid_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pharmacy.pharmacy_paid_summary(inputs.bronze_rx(spark, data_dir))


def unusual_paid_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pharmacy.unusual_paid_amounts(inputs.bronze_rx(spark, data_dir))


# ---- claims over time, providers, codes ------------------------------------------------------


def monthly_paid_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_paid_trend(inputs.bronze_medical(spark, data_dir), inputs.bronze_rx(spark, data_dir))


def claim_lag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.claim_lag_distribution(inputs.bronze_medical(spark, data_dir), inputs.bronze_rx(spark, data_dir))


def patient_service_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.patient_service_span(inputs.bronze_medical(spark, data_dir), inputs.bronze_rx(spark, data_dir))


def provider_paid_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.provider_paid_summary(inputs.bronze_medical(spark, data_dir))


def diagnosis_code_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.diagnosis_code_frequency(inputs.bronze_medical(spark, data_dir))


def merge_medical_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table that holds the latest version of every medical claim line."""
    jobs.merge_claims(inputs.bronze_medical(spark, data_dir), MEDICAL, NAMES.current_medical_claims, rebuild=True)
    return spark.table(NAMES.current_medical_claims)


def merge_rx_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table that holds the latest version of every pharmacy claim."""
    jobs.merge_claims(inputs.bronze_rx(spark, data_dir), RX, NAMES.current_rx_claims, rebuild=True)
    return spark.table(NAMES.current_rx_claims)


def net_claim_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.net_claim_amounts(merge.merge_medical_lines(None, inputs.bronze_medical(spark, data_dir)))


# ---- estimates, samples, identity, models ----------------------------------------------------


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_patients(
        inputs.raw_medical(spark, data_dir), inputs.raw_rx(spark, data_dir), inputs.document_keys(spark, data_dir)
    )


def approx_paid_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    medical, rx = inputs.bronze_medical(spark, data_dir), inputs.bronze_rx(spark, data_dir)
    empty = spark.createDataFrame([], "patient_id string, problem_name string, medication_name string")
    claims_only = patient_profile_from_summaries(
        _medical_claims_summary(medical), _rx_claims_summary(rx), empty.select("patient_id", "problem_name"),
        empty.select("patient_id", "medication_name"),
    )
    return sketches.approx_paid_quantiles(claims_only)


def approx_top_ndc(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top_ndc(inputs.raw_rx(spark, data_dir))


def sample_claims_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.sample_claims_audit(inputs.raw_medical(spark, data_dir))


def approx_claims_per_member(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_claims_per_member(inputs.raw_medical(spark, data_dir))


def patient_identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.patient_identity_components(
        inputs.raw_medical(spark, data_dir), inputs.raw_rx(spark, data_dir), inputs.document_keys(spark, data_dir)
    )


def patient_cost_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.patient_cost_segments(patient_profile(spark, data_dir))


def high_cost_patient_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.high_cost_patient_classifier(
        inputs.bronze_medical(spark, data_dir), inputs.bronze_rx(spark, data_dir), _stored_documents(spark, data_dir)
    )


def profile_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profile as JSON lines per patient into a fresh folder under the job state root; return the documents."""
    from carelake.plans.export import profile_documents, write_profile_documents
    from carelake.session import new_work_dir

    profile = patient_profile(spark, data_dir)
    write_profile_documents(profile, new_work_dir(spark, "profile_export"))
    return profile_documents(profile)


def rx_adherence_pdc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proportion of days covered by fills, per patient and drug."""
    return pharmacy.rx_adherence_pdc(inputs.bronze_rx(spark, data_dir))


# ---- history, change and reserves ------------------------------------------------------------


def claim_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table of all medical claim-line versions with the time spans in which they held."""
    jobs.merge_claim_history(
        inputs.bronze_medical(spark, data_dir), NAMES.medical_line_moments, NAMES.medical_line_history, rebuild=True
    )
    return spark.table(NAMES.medical_line_history)


def estimate_outstanding_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return reserves.estimate_outstanding_claims(inputs.bronze_medical(spark, data_dir))


def _stored(rows: DataFrame) -> DataFrame:
    """Rows computed once and kept in the shared folder."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def _stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed documents kept in the shared folder, for reports that use them more than once."""
    return _stored(inputs.bronze_documents(spark, data_dir).select("patient_id", "path", "parsed", "modified_at", "sections"))


def member_profile_by_normal_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_by_normal_key(
        inputs.bronze_medical(spark, data_dir), inputs.bronze_rx(spark, data_dir), _stored_documents(spark, data_dir)
    )


def profile_change_feed(spark: SparkSession, data_dir: str, since: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Patients whose profile changed through the claims and files that arrived from ``since`` on."""
    medical, rx = inputs.raw_medical(spark, data_dir), inputs.raw_rx(spark, data_dir)
    docs, cut = _stored_documents(spark, data_dir), F.lit(since).cast("timestamp")

    def earlier(rows: DataFrame, kind: str) -> DataFrame:
        return bronze_claims(rows.where(F.col("received_at") < cut), kind)

    old = patient_profile_from_documents(earlier(medical, MEDICAL), earlier(rx, RX), docs.where(F.col("modified_at") < cut))
    return profile_changes(old, patient_profile_from_documents(bronze_claims(medical, MEDICAL), bronze_claims(rx, RX), docs))


# ---- more from the documents -----------------------------------------------------------------


def extract_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze documents (rebuilt from the data folder) -> silver observations table."""
    _ensure_bronze_documents(spark, data_dir)
    jobs.publish_observations(spark, NAMES.bronze_documents, NAMES.silver_observations, allow_empty=True)
    return spark.table(NAMES.silver_observations)


def current_clinical_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clinical.current_clinical_lists(inputs.bronze_documents(spark, data_dir))


def medication_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.medication_reconciliation(inputs.medications(spark, data_dir), inputs.bronze_rx(spark, data_dir))


def claims_without_documents_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.claims_without_documents_normalised(
        inputs.bronze_medical(spark, data_dir), inputs.bronze_rx(spark, data_dir), inputs.bronze_documents(spark, data_dir)
    )


# ---- therapies and use of care -----------------------------------------------------------------


def concurrent_drug_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return therapy.concurrent_drug_days(inputs.bronze_rx(spark, data_dir))


def drug_documented_before_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return therapy.drug_documented_before_fill(inputs.bronze_documents(spark, data_dir), inputs.bronze_rx(spark, data_dir))


def therapy_persistence_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return therapy.therapy_persistence_curves(inputs.bronze_rx(spark, data_dir))


def stays_and_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return utilisation.stays_and_readmissions(inputs.bronze_medical(spark, data_dir))


def member_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return utilisation.member_months(inputs.bronze_medical(spark, data_dir), inputs.bronze_rx(spark, data_dir))


def id_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.id_typos(inputs.raw_medical(spark, data_dir), inputs.raw_rx(spark, data_dir), inputs.document_keys(spark, data_dir))


def provider_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return providers.provider_flow_rank(inputs.bronze_medical(spark, data_dir))


def cost_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return providers.cost_level_shifts(inputs.bronze_medical(spark, data_dir))


def source_overlap_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of the patients of each source and month, and answer every span of months from those alone."""
    sketches_ = summaries.monthly_patient_sketches(inputs.bronze_medical(spark, data_dir), inputs.bronze_rx(spark, data_dir))
    jobs.save_result(sketches_, NAMES.monthly_patient_sketches)
    return summaries.source_overlap(spark.table(NAMES.monthly_patient_sketches))


def paid_bands_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of the payments of each source and month, and answer every span of months from those alone."""
    sketches_ = summaries.monthly_paid_sketches(inputs.bronze_medical(spark, data_dir), inputs.bronze_rx(spark, data_dir))
    jobs.save_result(sketches_, NAMES.monthly_paid_sketches)
    return summaries.paid_bands(spark.table(NAMES.monthly_paid_sketches))


def matched_cohort_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.matched_cohort_costs(inputs.bronze_medical(spark, data_dir), inputs.bronze_rx(spark, data_dir), inputs.bronze_documents(spark, data_dir))
