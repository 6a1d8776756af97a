"""Line history, reserves, changed profiles, observations, reconciliation and research extracts on small made-up rows."""

import datetime as dt
import hashlib
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from carelake.operators.clinical import current_clinical_lists, extract_observations
from carelake.operators.merge import claim_line_history, merge_medical_moments
from carelake.operators.reserves import estimate_outstanding_claims
from carelake.operators.sharing import deidentified_claims
from carelake.plans import inputs
from carelake.sources.documents import parse_documents


def test_line_history_does_not_depend_on_the_order_of_files(spark, data_root):
    rows = inputs.bronze_medical(spark, f"{data_root}/sf0.001").cache()
    whole = claim_line_history(merge_medical_moments(None, rows)).collect()
    late, early = rows.where("received_at >= '2025-01-01'"), rows.where("received_at < '2025-01-01'")
    by_file = merge_medical_moments(merge_medical_moments(merge_medical_moments(None, late), early), late)
    assert Counter(claim_line_history(by_file).collect()) == Counter(whole)
    assert any(r.version > 1 for r in whole)
    rows.unpersist()


def test_outstanding_payments_match_a_plain_computation(spark, data_root):
    bronze = inputs.bronze_medical(spark, f"{data_root}/sf0.001").where("ClaimID IS NOT NULL AND ClaimLine IS NOT NULL")
    rows = []
    for r in bronze.selectExpr("*", "date_format(received_at, 'yyyy-MM') AS month").collect():
        try:
            day = dt.date.fromisoformat(r.FromDate) if r.FromDate and len(r.FromDate) == 10 else None
        except ValueError:
            day = None
        if day:
            y, m = map(int, r.month.split("-"))
            order = [(x is not None, x or 0) for x in (r.received_at, r.source_file, r.MemberID, r.FromDate, r.ProviderID, r.Allowed, r.Paid)]
            rows.append(((r.ClaimID, r.ClaimLine), y * 12 + m - 1, day.year * 12 + day.month - 1, order, r.Paid or Decimal(0)))
    newest = max(r[1] for r in rows)
    known = defaultdict(Decimal)
    for end in range(min(r[2] for r in rows), newest + 1):
        best = {}
        for key, month, service, order, paid in rows:
            if month <= end and (key not in best or order > best[key][0]):
                best[key] = (order, service, paid)
        for _, service, paid in best.values():
            known[service, end - service] += paid
    services = sorted({r[2] for r in rows if r[2] <= newest})
    want = {}
    for s in services:
        total = float(known[s, newest - s])
        for d in range(newest - s, newest - services[0]):
            told = [t for t in services if t + d + 1 <= newest]
            base = float(sum(known[t, d] for t in told))
            total *= float(sum(known[t, d + 1] for t in told)) / base if base else 1.0
        want[dt.date(s // 12, s % 12 + 1, 1)] = (known[s, newest - s], pytest.approx(total))
    got = {r.service_month: (r.paid_to_date, r.expected_total) for r in estimate_outstanding_claims(bronze).collect()}
    assert got == want


def _document(day: str, sections: str) -> str:
    return f'<ClinicalDocument><effectiveTime value="{day}"/><component><structuredBody>{sections}</structuredBody></component></ClinicalDocument>'


def _section(title: str, entries: str) -> str:
    return f"<component><section><title>{title}</title>{entries}</section></component>"


def _medication(status: str, name: str) -> str:
    code = f'<consumable><manufacturedProduct><manufacturedMaterial><code displayName="{name}"/></manufacturedMaterial></manufacturedProduct></consumable>'
    return f'<entry><substanceAdministration><statusCode code="{status}"/>{code}</substanceAdministration></entry>'


def test_observations_and_current_lists(spark):
    # documents made up for the test
    seen = '<entry><observation><code code="01"/><value value="1" unit="kg"/><value value="2"/></observation></entry><entry><observation/></entry>'
    problem = '<entry><act><statusCode code="active"/><entryRelationship><observation><value><translation displayName="P"/></value></observation></entryRelationship></act></entry>'
    texts = [
        ("a_1.xml", _document("20240101", _section("MEDICATIONS", _medication("active", "Old")))),
        ("a_2.xml", _document("202402011200", _section("MEDICATIONS", _medication("active", "B") + _medication("completed", "C")) + _section(" Vitals", seen))),
        ("a_3.xml", _document("20240201", _section("MEDICATIONS", _medication("active", "A") * 2) + _section("PROBLEMS", problem))),
        ("b_1.xml", _document("20240230", _section(" Vitals", seen))),
        ("c_1.xml", _document("20240301", "")),
    ]
    docs = parse_documents(spark.createDataFrame(texts, "path string, content string").selectExpr("*", "timestamp'2024-01-01' as modified_at"))
    day = dt.date(2024, 2, 1)
    lists = {r.patient_id: (r.as_of, r.active_problems, r.active_medications) for r in current_clinical_lists(docs).collect()}
    assert lists == {"a": (day, ["P"], ["A", "B"]), "c": (dt.date(2024, 3, 1), [], [])}
    values = [("01", "1", "kg"), ("01", "2", None), (None, None, None)]
    assert Counter(tuple(r) for r in extract_observations(docs).collect()) == Counter(
        (p, d, " Vitals", *v) for p, d in (("a", day), ("b", None)) for v in values
    )


def test_research_extract_links_rows_without_ids(spark, data_root):
    folder = f"{data_root}/sf0.001"
    medical, rx = inputs.bronze_medical(spark, folder), inputs.bronze_rx(spark, folder)
    one, same, other = ({r.person for r in deidentified_claims(medical, rx, s).collect()} for s in ("made up", "made up", "another"))
    members = {r.MemberID for r in medical.select("MemberID").union(rx.select("MemberID")).collect()} - {None}
    assert one == same and not one & other and len(one) == len(members)
    pairs = spark.createDataFrame([("m", "2024-03-01"), ("m", "2024-03-31"), ("m", "2024-02-31")], "MemberID string, FromDate string")
    pairs = pairs.selectExpr("*", "'c' AS ClaimID", "'d' AS DiagCode", "1.0 AS Allowed", "1.0 AS Paid")
    days = sorted((r.service_date for r in deidentified_claims(pairs, rx.limit(0), "made up").collect()), key=str)
    assert days[2] is None and (days[1] - days[0]).days == 30 and 1 <= (dt.date(2024, 3, 1) - days[0]).days <= 365
    with pytest.raises(ValueError):
        deidentified_claims(medical, rx, "")


def test_no_plan_shows_a_key(spark, data_root):
    folder = f"{data_root}/sf0.001"
    extract = deidentified_claims(inputs.bronze_medical(spark, folder), inputs.bronze_rx(spark, folder), "made up")
    plans = extract._jdf.queryExecution().toString() + extract._jdf.queryExecution().explainString(extract.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    keys = [hashlib.sha256(f"{use}\x00made up".encode()).hexdigest() for use in ("person", "claim", "days")]
    assert not any(secret in plans for secret in ("made up", *keys))
