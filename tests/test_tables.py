"""Save modes, the empty-result gate, atomic replacement and refresh outcomes."""

import pytest
from pyspark.sql import functions as F

from carelake.functions.text import row_digest
from carelake.plans import inputs, jobs
from carelake.plans.incremental import ingest_new_documents
from carelake.sources.claims import MEDICAL, RX
from carelake.sources.tables import EmptyResultError, TableExistsError, replace_table, save_table


def _rows(spark, name):
    return sorted(tuple(r) for r in spark.table(name).collect())


def test_save_modes(spark):
    r = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    e = spark.createDataFrame([(9, "old")], "k int, v string")
    for mode, expected_if_exists in [
        ("overwrite", [(1, "a"), (2, None)]),
        ("append", [(1, "a"), (2, None), (9, "old")]),
        ("ignore", [(9, "old")]),
    ]:
        name = f"modes_{mode}"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        save_table(e, name, "overwrite")
        save_table(r, name, mode)
        assert _rows(spark, name) == sorted(expected_if_exists, key=str)
    spark.sql("DROP TABLE IF EXISTS modes_error")
    save_table(e, "modes_error", "errorifexists")
    with pytest.raises(TableExistsError):
        save_table(r, "modes_error", "errorifexists")
    assert _rows(spark, "modes_error") == [(9, "old")]
    spark.sql("DROP TABLE IF EXISTS modes_new")
    save_table(r, "modes_new", "ignore")
    assert _rows(spark, "modes_new") == [(1, "a"), (2, None)]


def test_append_twice_keeps_repeats(spark):
    r = spark.createDataFrame([(1, "a"), (1, "a")], "k int, v string")
    spark.sql("DROP TABLE IF EXISTS twice")
    save_table(r, "twice", "overwrite")
    save_table(r, "twice", "append")
    assert _rows(spark, "twice") == [(1, "a")] * 4


def test_empty_result_keeps_previous_table(spark):
    spark.sql("DROP TABLE IF EXISTS gated")
    replace_table(spark.createDataFrame([(1,)], "k int"), "gated")
    with pytest.raises(EmptyResultError):
        replace_table(spark.createDataFrame([], "k int"), "gated")
    assert _rows(spark, "gated") == [(1,)]
    replace_table(spark.createDataFrame([], "k int"), "gated", allow_empty=True)
    assert _rows(spark, "gated") == []


def test_failed_write_keeps_previous_table(spark):
    spark.sql("DROP TABLE IF EXISTS atomic")
    replace_table(spark.createDataFrame([(1,)], "k int"), "atomic")
    # a division by zero under ANSI mode makes the job fail midway
    bad = spark.range(0, 1000, 1, 4).select((F.lit(1) / (F.col("id") - 500)).cast("int").alias("k"))
    with pytest.raises(Exception):
        replace_table(bad, "atomic")
    assert _rows(spark, "atomic") == [(1,)]


def test_refresh_reports_failures_and_skips_dependants(spark, scratch_dir):
    # made-up raw inputs for the test: one good document, claims whose amounts all fail validation
    doc = (
        "<ClinicalDocument><component><structuredBody><component><section><title>MEDICATIONS</title>"
        "<entry><substanceAdministration><consumable><manufacturedProduct><manufacturedMaterial>"
        "<code code='01' displayName='X'/></manufacturedMaterial></manufacturedProduct></consumable>"
        "</substanceAdministration></entry></section></component></structuredBody></component></ClinicalDocument>"
    )
    docs = spark.createDataFrame([("a/p1_x_masked.xml", doc)], "path string, content string").withColumn(
        "modified_at", F.current_timestamp()
    )
    med_cols = "MemberID string, ClaimID string, ClaimLine string, FromDate string, ToDate string, DiagCode string, ProcCode string, ProviderID string, Allowed string, Paid string, source_file string"
    medical = spark.createDataFrame(
        [("p1", "C1", "1", "2024-01-01", "2024-01-01", "D", "P", "V", "$1", "1.00", "f.csv")], med_cols
    ).withColumn("received_at", F.current_timestamp())
    rx_cols = "MemberID string, ClaimID string, FromDate string, NDC string, DrugName string, Quantity string, DaysSupply string, PharmacyID string, Allowed string, Paid string, source_file string"
    rx = spark.createDataFrame(
        [("p1", "R1", "2024-01-05", "00000000101", "D", "1", "30", "PH", "2.00", "1.50", "r.csv")], rx_cols
    ).withColumn("received_at", F.current_timestamp())
    names = jobs.TableNames(**{f: f"t_{f}" for f in jobs.TableNames.__dataclass_fields__})
    report = {r.table_name: (r.status, r.row_count) for r in jobs.refresh_all(spark, docs, medical, rx, names)}
    assert report["bronze_medical_claims"] == ("failed", None)
    assert report["gold_patient_master"] == ("skipped", None)
    assert report["silver_medications"] == ("success", 1)
    assert report["bronze_rx_claims"] == ("success", 1)
    stopped = {r.table_name: r.status for r in jobs.refresh_all(spark, docs, medical, rx, names, stop_on_error=True)}
    assert stopped["bronze_rx_claims"] == "skipped" and stopped["silver_medications"] == "skipped"


def test_refresh_twice_gives_the_same_tables(spark, data_root):
    from carelake.plans import entrypoints as E

    d = f"{data_root}/sf0.001"
    tables = ["bronze_documents", "bronze_medical_claims", "bronze_rx_claims", "silver_medications", "silver_problems", "gold_patient_master"]

    def snapshot():
        return {t: sorted(map(str, spark.table(t).collect())) for t in tables}

    first = {r.table_name: r.row_count for r in E.refresh_all(spark, d).collect()}
    before = snapshot()
    second = {r.table_name: r.row_count for r in E.refresh_all(spark, d).collect()}
    assert first == second
    assert snapshot() == before
    assert {t: len(rows) for t, rows in before.items()} == first


def test_overwrite_with_other_types_or_format(spark):
    spark.sql("DROP TABLE IF EXISTS retyped")
    save_table(spark.createDataFrame([(1, "a")], "k int, v string"), "retyped")
    save_table(spark.createDataFrame([("x", "b")], "k string, v string"), "retyped")
    assert _rows(spark, "retyped") == [("x", "b")]
    save_table(spark.createDataFrame([("y", "c")], "k string, v string"), "retyped", fmt="orc")
    assert _rows(spark, "retyped") == [("y", "c")]


def test_merging_claims_in_any_grouping_gives_equal_tables(spark, data_root):
    for kind, read in ((MEDICAL, inputs.bronze_medical), (RX, inputs.bronze_rx)):
        rows = read(spark, f"{data_root}/sf0.001")
        part = F.pmod(F.xxhash64("source_file"), F.lit(2))
        spark.sql("DROP TABLE IF EXISTS merged_by_file")
        for own in (1, 0, 1):
            jobs.merge_claims(rows.where(part == own), kind, "merged_by_file")
        jobs.merge_claims(rows, kind, "merged_at_once", rebuild=True)
        one, other = spark.table("merged_by_file"), spark.table("merged_at_once")
        assert one.count() == other.count() > 0
        assert one.exceptAll(other).isEmpty()


def test_no_new_documents_leave_the_table_untouched(spark):
    spark.sql("DROP TABLE IF EXISTS idle_documents")
    # made up for the test
    files = spark.createDataFrame(
        [("in/p1_a.xml", "<ClinicalDocument/>", None), ("in/p2_b.xml", "<Other/>", None), ("in/p3_c.xml", None, None)],
        "path string, content string, modified_at timestamp",
    )
    assert ingest_new_documents(spark, files, "idle_documents") == 1
    before = spark.table("idle_documents").inputFiles()
    assert ingest_new_documents(spark, files, "idle_documents") == 0
    assert spark.table("idle_documents").inputFiles() == before


def test_rows_a_microsecond_apart_are_not_repeats(spark):
    rows = spark.sql("SELECT timestamp'2025-01-01 00:00:00.000001' AS t UNION ALL SELECT timestamp'2025-01-01 00:00:00.000002'")
    assert rows.select(row_digest(["t"])).distinct().count() == 2
