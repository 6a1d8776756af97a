"""Claim CSV files are bound by header name and validated strictly."""

import os
from decimal import Decimal

import pytest

from carelake.plans import jobs
from carelake.sources.claims import MEDICAL, RX, bronze_claims, read_claims_csv, rejected_claims


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_columns_bound_by_name_with_extra_and_reordered_columns(spark, scratch_dir):
    # made-up claim lines for the test; the columns are in an unusual order with an extra column
    _write(
        scratch_dir,
        "rx_a.csv",
        "Paid,Extra,NDC,MemberID,ClaimID,FromDate,Allowed,DrugName,Quantity,DaysSupply,PharmacyID\n"
        "15.00,x,00000000101,007,R1,2024-01-05,20.00,Drug,30,30,PH1\n"
        "$1.00,x,00000000202,008,R2,2024-02-30,1.00,Drug,30,30,PH1\n",
    )
    _write(
        scratch_dir, "rx_b.csv", "Paid,Extra,NDC,MemberID,ClaimID,FromDate,Allowed,DrugName,Quantity,DaysSupply,PharmacyID\n"
    )
    raw = read_claims_csv(spark, scratch_dir + "/rx_*.csv", RX)
    rows = bronze_claims(raw, RX).collect()
    assert [(r.MemberID, r.ClaimID, r.NDC, r.Allowed, r.Paid, r.source_file) for r in rows] == [
        ("007", "R1", "00000000101", Decimal("20.00"), Decimal("15.00"), "rx_a.csv")
    ]
    bad = rejected_claims(raw, RX).collect()
    assert [(r.ClaimID, r.Paid_text, r.FromDate_text, r.reason) for r in bad] == [
        ("R2", "$1.00", "2024-02-30", "bad_from_date,bad_paid")
    ]


def test_files_with_other_columns_load_together(spark, scratch_dir):
    # made-up claim lines for the test: two layouts, a quoted line break, and rows with too few or too many fields
    _write(scratch_dir, "a.csv", "MemberID,ClaimID,ClaimLine,FromDate,ProviderID,Allowed,Paid\n p ,C1,1,,\"x,\n\"\"y\",1.00,2.00\nq,C2,1\n")
    _write(scratch_dir, "b +.csv", "Network,Paid,Allowed,ProviderID,FromDate,ClaimLine,ClaimID,MemberID\nN1,3.00,1.00,P,,2,C3,p\nN1,3.00,1.00,P,,2,C4,p,more\n")
    raw = read_claims_csv(spark, scratch_dir, MEDICAL)
    rows = sorted((r.ClaimID, r.MemberID, r.ProviderID, str(r.Paid), r.ToDate, r.Network) for r in bronze_claims(raw, MEDICAL).collect())
    assert rows == [("C1", " p ", 'x,\n"y', "2.00", None, None), ("C3", "p", "P", "3.00", None, "N1")]
    bad = {(r.malformed_row, r.reason) for r in rejected_claims(raw, MEDICAL).collect()}
    assert bad == {("q,C2,1", "malformed_row"), ("N1,3.00,1.00,P,,2,C4,p,more", "malformed_row")}


def test_missing_column_and_missing_file(spark, scratch_dir):
    _write(scratch_dir, "m.csv", "MemberID,ClaimID,Allowed,Paid\np1,C1,1.00,1.00\n")
    with pytest.raises(ValueError):
        read_claims_csv(spark, scratch_dir + "/m.csv", MEDICAL)
    with pytest.raises(Exception):
        read_claims_csv(spark, scratch_dir + "/none/*.csv", MEDICAL)


def test_header_only_file_is_refused_as_empty_bronze(spark, scratch_dir):
    header = "MemberID,ClaimID,ClaimLine,FromDate,ToDate,DiagCode,ProcCode,ProviderID,Allowed,Paid\n"
    _write(scratch_dir, "med.csv", header)
    raw = read_claims_csv(spark, scratch_dir + "/med.csv", MEDICAL)
    outcome = jobs.ingest_all(
        spark.createDataFrame([], "path string, content string, modified_at timestamp"), raw, raw.limit(0), jobs.TableNames(
            **{f: f"csv_{f}" for f in jobs.TableNames.__dataclass_fields__}
        )
    )
    assert [o.status for o in outcome] == ["failed", "failed", "failed"]
    assert all(o.row_count is None for o in outcome)
