"""Reports without expected-result SQL, checked against brute-force computations with pandas."""

import itertools
import math
import os
import re
from collections import Counter, defaultdict

import pandas as pd

from carelake.plans import entrypoints as E
from carelake.plans import inputs
from tests.test_clinical import ndc11_of as ndc11


def _dirs(root):
    return [d for d in (f"{root}/sf0.001", f"{root}/odd") if os.path.isdir(d)]


def _pdf(df):
    return df.toPandas()


def test_identity_components(spark, data_root):
    for d in _dirs(data_root):
        med, rx = pd.read_parquet(f"{d}/medical_claims.parquet"), pd.read_parquet(f"{d}/rx_claims.parquet")
        docs = _pdf(inputs.bronze_documents(spark, d).select("patient_id"))
        nodes = set(med.MemberID.dropna()) | set(rx.MemberID.dropna()) | set(docs.patient_id.dropna())
        parent = {n: n for n in nodes}

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        def union(a, b):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)

        by_norm = defaultdict(list)
        for n in nodes:
            by_norm[re.sub(r"^\s+|\s+$", "", n).lower()].append(n)
        for group in by_norm.values():
            for n in group[1:]:
                union(group[0], n)
        for table in (med, rx):
            for _, group in table.dropna(subset=["MemberID", "ClaimID"]).groupby("ClaimID"):
                keys = list(set(group.MemberID))
                for n in keys[1:]:
                    union(keys[0], n)
        comps = defaultdict(list)
        for n in nodes:
            comps[find(n)].append(n)
        expected = {n: (min(c), len(c)) for c in comps.values() for n in c}
        got = {r.patient_key: (r.component_id, r.size) for r in E.patient_identity_components(spark, d).collect()}
        assert got == expected


def test_frequent_sets_and_cooccurrence(spark, data_root):
    for d in _dirs(data_root):
        meds = _pdf(inputs.medications(spark, d))
        baskets = meds.dropna(subset=["patient_id", "id"]).groupby("patient_id").id.apply(lambda s: sorted(set(s)))
        n_patients = meds.patient_id.dropna().nunique()
        threshold = max(5, 0.01 * n_patients)
        counts = Counter()
        for items in baskets:
            for k in (1, 2, 3):
                counts.update(itertools.combinations(items, k))
        expected = {c: n for c, n in counts.items() if n >= threshold}
        got = {tuple(r["items"]): r["support"] for r in E.frequent_medication_sets(spark, d).collect()}
        assert got == expected

        probs = _pdf(inputs.problems(spark, d)).dropna(subset=["patient_id", "code"])
        pairs = Counter()
        for items in probs.groupby("patient_id").code.apply(lambda s: sorted(set(s))):
            pairs.update(itertools.combinations(items, 2))
        expected_pairs = {p: n for p, n in pairs.items() if n >= 5}
        got_pairs = {(r.code_a, r.code_b): r.patients for r in E.problem_cooccurrence(spark, d).collect()}
        assert got_pairs == expected_pairs


def test_drug_names_and_unusual_amounts(spark, data_root):
    for d in _dirs(data_root):
        names = pd.read_parquet(f"{d}/rx_claims.parquet")
        names["ndc11"] = names.NDC.map(ndc11)
        names = names.dropna(subset=["ndc11", "DrugName"])
        names["form"] = names.DrugName.map(lambda s: re.sub(r"\s+", " ", re.sub(r"^\s+|\s+$", "", s)))
        expected = {}
        for code, g in names.groupby("ndc11"):
            groups = g.groupby(g.form.str.lower()).form.agg(["count", "min"])
            best = sorted(groups.itertuples(), key=lambda t: (-t[1], t[2]))[0]
            expected[code] = (best[2], len(groups))
        got = {r.ndc11: (r.drug_name, r.variants) for r in E.drug_name_per_ndc(spark, d).collect()}
        assert got == expected

        fills = _pdf(inputs.bronze_rx(spark, d).select("ClaimID", "MemberID", "NDC", "Paid"))
        fills["ndc11"] = fills.NDC.map(ndc11)
        fills = fills.drop(columns=["NDC"]).dropna(subset=["ndc11", "Paid"])[["ClaimID", "MemberID", "ndc11", "Paid"]]
        fills = fills[fills.Paid >= 0]
        flagged = Counter()
        for code, g in fills.groupby("ndc11"):
            if len(g) < 20:
                continue
            vals = sorted(g.Paid)
            m = vals[(len(vals) + 1) // 2 - 1]
            devs = sorted(abs(v - m) for v in vals)
            mad = devs[(len(devs) + 1) // 2 - 1]
            if mad <= 0:
                continue
            for r in g.itertuples():
                if abs(r.Paid - m) > 10 * mad:
                    flagged[(r.ClaimID, r.MemberID, code, r.Paid, m, mad)] += 1
        got = Counter(tuple(r) for r in E.unusual_paid_amounts(spark, d).collect())
        assert got == flagged


def test_estimates_are_within_bounds(spark, data_root):
    for d in _dirs(data_root):
        med = pd.read_parquet(f"{d}/medical_claims.parquet")
        exact = {}
        for key, claim in zip(med.MemberID, med.ClaimID):
            exact.setdefault(key if isinstance(key, str) else None, set())
            if isinstance(claim, str):
                exact[key if isinstance(key, str) else None].add(claim)
        for r in E.approx_claims_per_member(spark, d).collect():
            true = len(exact[r.patient_id])
            assert abs(r.estimate - true) <= (2 if true < 40 else 0.05 * true)
        rx = pd.read_parquet(f"{d}/rx_claims.parquet")
        docs = _pdf(inputs.bronze_documents(spark, d).select("patient_id"))
        truth = {
            "medical": set(med.MemberID.dropna()),
            "rx": set(rx.MemberID.dropna()),
            "documents": set(docs.patient_id.dropna()),
        }
        truth["all"] = truth["medical"] | truth["rx"] | truth["documents"]
        for r in E.approx_distinct_patients(spark, d).collect():
            assert abs(r.estimate - len(truth[r.source])) <= max(1, 0.05 * len(truth[r.source]))
        fills = _pdf(E.normalize_ndc(spark, d)).dropna(subset=["ndc11"])
        n = len(fills)
        counts = fills.ndc11.value_counts()
        got = {r.ndc11: r.estimated_fills for r in E.approx_top_ndc(spark, d).collect()}
        assert len(got) <= 50
        assert all(code in got for code, c in counts.items() if c > n / 50)
        assert all(counts[code] <= est <= counts[code] + n / 1000 and counts[code] >= n / 1000 for code, est in got.items())


def test_paid_quantiles_rank_error(spark, data_root):
    for d in _dirs(data_root):
        prof = _pdf(E.patient_profile(spark, d))
        prof = prof[prof.patient_id.notna() & ((prof.total_medical_claims_count > 0) | (prof.total_rx_claims_count > 0) | prof.rx_claims_history.notna() | (prof.total_medical_paid != 0))]
        values = sorted(float(a + b) for a, b in zip(prof.total_medical_paid, prof.total_rx_paid))
        n = len(values)
        for r in E.approx_paid_quantiles(spark, d).collect():
            target = math.ceil(r.p * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - r.value_at) < 1e-6]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_sample_is_whole_claims_and_reproducible(spark, data_root):
    d = f"{data_root}/sf0.01"
    sample = _pdf(E.sample_claims_audit(spark, d))
    raw = pd.read_parquet(f"{d}/medical_claims.parquet")
    chosen = set(sample.ClaimID)
    assert len(sample) == raw.ClaimID.isin(chosen).sum()
    distinct = raw.ClaimID.nunique()
    assert abs(len(chosen) - 0.01 * distinct) <= 0.2 * 0.01 * distinct
    assert set(_pdf(E.sample_claims_audit(spark, d)).ClaimID) == chosen


def test_adherence_pdc_matches_day_sets(spark, data_root):
    import datetime as dt

    for d in _dirs(data_root):
        rows = _pdf(inputs.bronze_rx(spark, d).select("MemberID", "FromDate", "NDC", "DaysSupply", "Paid"))
        covered = defaultdict(set)
        for r in rows.itertuples():
            code = ndc11(r.NDC)
            if r.MemberID is None or r.FromDate is None or code is None:
                continue
            if r.Paid is not None and r.Paid < 0:
                continue
            if not isinstance(r.DaysSupply, str) or not re.fullmatch(r"[0-9]{1,4}", r.DaysSupply):
                continue
            days = int(r.DaysSupply)
            if not 1 <= days <= 365:
                continue
            for k in range(days):
                covered[(r.MemberID, code)].add(r.FromDate + dt.timedelta(days=k))
        expected = {}
        for key, day_set in covered.items():
            first, last = min(day_set), max(day_set)
            period = (last - first).days + 1
            expected[key] = (first, last, len(day_set), period)
        got = {
            (r.patient_id, r.ndc11): (r.first_fill, r.period_end, r.covered_days, r.period_days)
            for r in E.rx_adherence_pdc(spark, d).collect()
        }
        assert got == expected
