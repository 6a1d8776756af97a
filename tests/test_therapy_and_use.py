"""Therapies, stays and mistyped ids against plain computations in Python."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pytest

from carelake.operators.clinical import MEDICATIONS
from carelake.plans import entrypoints as E
from carelake.plans import inputs
from tests.test_clinical import ndc11_of


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    return path


def name_form(text):
    return re.sub(r"\s+", " ", text.strip()).lower()


def days(count):
    return dt.timedelta(days=count)


def test_latest_document_before_each_fill(spark, folder):
    listed = defaultdict(set)
    for doc in inputs.bronze_documents(spark, folder).where("parsed AND document_date IS NOT NULL").collect():
        for section in doc.sections or []:
            for entry in (section.entry or []) if section.title == MEDICATIONS else []:
                try:
                    name = entry.substanceAdministration.consumable.manufacturedProduct.manufacturedMaterial.code._displayName
                except AttributeError:
                    name = None
                if name:
                    listed[doc.patient_id, name_form(name)].add(doc.document_date)
    want = set()
    for fill in inputs.bronze_rx(spark, folder).collect():
        if fill.MemberID is None or fill.FromDate is None or not name_form(fill.DrugName or "") or (fill.Paid or 0) < 0:
            continue
        before = [d for d in listed[fill.MemberID, name_form(fill.DrugName)] if d <= fill.FromDate]
        newest = max(before, default=None)
        want.add((fill.MemberID, name_form(fill.DrugName), fill.FromDate, newest, newest and (fill.FromDate - newest).days))
    got = Counter(tuple(r) for r in E.drug_documented_before_fill(spark, folder).collect())
    assert got == Counter(want) and (any(row[3] for row in want) or folder.endswith("odd"))


def test_persistence_counts_unfinished_therapies(spark, folder):
    fills = defaultdict(dict)
    for r in inputs.bronze_rx(spark, folder).collect():
        ndc, supply = ndc11_of(r.NDC), re.fullmatch("[0-9]{1,3}", r.DaysSupply or "")
        if r.MemberID is not None and r.FromDate and ndc and supply and int(r.DaysSupply) and (r.Paid or 0) >= 0:
            own = fills[r.MemberID, ndc]
            own[r.FromDate] = max(own.get(r.FromDate, r.FromDate), r.FromDate + days(int(r.DaysSupply)))
    newest = max(max(own) for own in fills.values())
    lengths = defaultdict(list)
    for (_, ndc), own in fills.items():
        first = min(own)
        end = own[first]
        for start in sorted(own):
            if start > end + days(30):
                break
            end = max(end, own[start])
        lengths[ndc].append(((min(end, newest) - first).days, end + days(30) <= newest))
    want = {}
    for ndc, found in lengths.items():
        share = 1.0
        for day in sorted({d for d, stopped in found if stopped}):
            at_risk, stopped = sum(d >= day for d, _ in found), found.count((day, True))
            share *= 1 - stopped / at_risk
            want[ndc, day] = (at_risk, stopped, pytest.approx(share, abs=1e-9))
    got = {(r.ndc11, r.day): (r.at_risk, r.stopped, r.share_on_drug) for r in E.therapy_persistence_curves(spark, folder).collect()}
    assert got == want and want


def test_stays_join_spans_that_share_days(spark, folder):
    def real_day(text):
        try:
            return dt.date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "") else None
        except ValueError:
            return None

    lines = {}
    for r in inputs.bronze_medical(spark, folder).collect():
        if r.ClaimID is not None and r.ClaimLine is not None:
            order = tuple((v is not None, v) for v in (r.received_at, r.source_file, r.MemberID, r.FromDate, r.ProviderID, r.Allowed, r.Paid, r.ToDate))
            lines[r.ClaimID, r.ClaimLine] = max(lines.get((r.ClaimID, r.ClaimLine), (order, r)), (order, r), key=lambda x: x[0])
    spans = defaultdict(list)
    for _, r in lines.values():
        start, end = real_day(r.FromDate), real_day(r.ToDate)
        if r.MemberID is not None and start and end and end > start and (r.Paid or 0) >= 0:
            spans[r.MemberID].append((start, end, r.ClaimID, r.Paid or 0))
    want = set()
    for patient, own in spans.items():
        stays = []
        for start, end, claim, paid in sorted(own, key=lambda s: s[:2]):
            if stays and start <= stays[-1][1]:
                stays[-1][1] = max(stays[-1][1], end)
            else:
                stays.append([start, end, set(), 0])
            stays[-1][2].add(claim)
            stays[-1][3] += paid
        for stay, after in zip(stays, [*stays[1:], None]):
            gap = (after[0] - stay[1]).days if after else None
            want.add((patient, stay[0], stay[1], len(stay[2]), stay[3], gap, gap is not None and gap <= 30))
    got = [tuple(r) for r in E.stays_and_readmissions(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def test_typos_are_all_pairs_one_edit_apart(spark, folder):
    medical, rx = inputs.raw_medical(spark, folder).toPandas(), inputs.raw_rx(spark, folder).toPandas()
    docs = inputs.bronze_documents(spark, folder).select("patient_id").toPandas()
    ids = {"member": [*medical.MemberID, *rx.MemberID, *docs.patient_id], "provider": [*medical.ProviderID], "pharmacy": [*rx.PharmacyID]}
    want = set()
    for kind, values in ids.items():
        counts = Counter(v.strip().lower() for v in values if isinstance(v, str) and v.strip())
        known = sorted(counts)
        want |= {(kind, a, b, counts[a], counts[b]) for i, a in enumerate(known) for b in known[i + 1 :] if one_edit_apart(a, b)}
    got = [tuple(r) for r in E.id_typos(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want and want
