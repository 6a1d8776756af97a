"""Document-derived reports checked against the standard-library XML reading of the same files."""

import os
import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import pandas as pd

from carelake.plans import entrypoints as E
from tests.test_clinical import (
    _child,
    _children,
    _key,
    _path,
    brute_medications,
    brute_problems,
    ndc11_of,
)


def _dirs(root):
    return [d for d in (f"{root}/sf0.001", f"{root}/odd") if os.path.isdir(d)]


def _all_sections(root):
    body = _path(root, "component", "structuredBody")
    for comp in _children(body, "component"):
        sec = _child(comp, "section")
        if sec is not None:
            yield sec


def test_section_inventory_and_shapes(spark, data_root):
    for d in _dirs(data_root):
        files = pd.read_parquet(f"{d}/ccd_files.parquet")
        inv = defaultdict(lambda: [0, set(), 0])
        shapes = Counter()
        docs = list(zip(files.path, _parsed_with_paths(files)))
        for path, root in docs:
            if root is None:
                continue
            for sec in _all_sections(root):
                t = _child(sec, "title")
                title = None if t is None else (t.text or "")
                inv[title][0] += 1
                inv[title][1].add(path)
                inv[title][2] += len(_children(sec, "entry"))
                if title == "PROBLEMS":
                    for e in _children(sec, "entry"):
                        rels = _children(_child(e, "act"), "entryRelationship")
                        shapes[("relationships_per_entry", len(rels))] += 1
                        for r in rels:
                            o = _child(r, "observation")
                            if o is not None:
                                shapes[("translations_per_observation", len(_children(_child(o, "value"), "translation")))] += 1
        expected = {k: (v[0], len(v[1]), v[2], k in ("MEDICATIONS", "PROBLEMS")) for k, v in inv.items()}
        got = {r.title: (r.sections, r.documents, r.entries, r.extracted) for r in E.section_inventory(spark, d).collect()}
        assert got == expected
        got_shapes = {(r.level, r.n): r.items for r in E.entry_shape_report(spark, d).collect()}
        assert got_shapes == dict(shapes)


def _parsed_with_paths(files):
    for row in files.itertuples():
        if not re.search(r"<([A-Za-z_][A-Za-z0-9_.-]*:)?ClinicalDocument[\s/>]", row.content):
            yield None
            continue
        try:
            yield ET.fromstring(row.content.encode("utf-8"))
        except ET.ParseError:
            yield None


def test_prevalence_and_patient_reports(spark, data_root):
    for d in _dirs(data_root):
        files = pd.read_parquet(f"{d}/ccd_files.parquet")
        meds = brute_medications(files)
        probs = brute_problems(files)
        med_prev = defaultdict(lambda: [set(), 0, []])
        for (pid, code, system, _, name), n in meds.items():
            med_prev[(code, system)][0].add(pid)
            med_prev[(code, system)][1] += n
            med_prev[(code, system)][2].append(name)
        expected = {k: (len(v[0]), v[1], min(v[2])) for k, v in med_prev.items()}
        got = {(r.id, r.code_system): (r.patients, r.mentions, r.medication_name) for r in E.medication_prevalence(spark, d).collect()}
        assert got == expected

        prob_prev = defaultdict(lambda: [set(), 0, []])
        for (pid, _, code, system, _, name), n in probs.items():
            if code is None:
                continue
            prob_prev[(code, system)][0].add(pid)
            prob_prev[(code, system)][1] += n
            if name is not None:
                prob_prev[(code, system)][2].append(name)
        expected = {k: (len(v[0]), v[1], min(v[2]) if v[2] else None) for k, v in prob_prev.items()}
        got = {(r.code, r.code_system): (r.patients, r.mentions, r.problem_name) for r in E.problem_prevalence(spark, d).collect()}
        assert got == expected

        stats = defaultdict(lambda: [0, 0, 0, 0, 0, None])
        for row, root in zip(files.itertuples(), _parsed_with_paths(files)):
            tagged = re.search(r"<([A-Za-z_][A-Za-z0-9_.-]*:)?ClinicalDocument[\s/>]", row.content)
            if not tagged:
                continue
            s = stats[_key(row.path)]
            s[0] += 1
            ts = row.modified_at.tz_convert("UTC").tz_localize(None).to_pydatetime()
            s[5] = ts if s[5] is None else max(s[5], ts)
            if root is not None:
                s[1] += 1
                s[2] += len(list(_all_sections(root)))
        for (pid, *_), n in meds.items():
            stats[pid][3] += n
        for (pid, *_), n in probs.items():
            stats[pid][4] += n
        got = {r.patient_id: [r.files, r.parsed_files, r.sections, r.medication_rows, r.problem_rows, r.last_modified]
               for r in E.patient_document_stats(spark, d).collect()}
        assert got == {k: v for k, v in stats.items()}


def test_key_matching_reports(spark, data_root):
    for d in _dirs(data_root):
        files = pd.read_parquet(f"{d}/ccd_files.parquet")
        bronze_med = E.medical_claims_summary(spark, d).toPandas()
        from carelake.plans import inputs

        bm = inputs.bronze_medical(spark, d).select("MemberID").toPandas()
        br = inputs.bronze_rx(spark, d).select("MemberID", "NDC").toPandas()
        parsed_keys = Counter()
        doc_keys = Counter()
        for row, root in zip(files.itertuples(), _parsed_with_paths(files)):
            if re.search(r"<([A-Za-z_][A-Za-z0-9_.-]*:)?ClinicalDocument[\s/>]", row.content):
                doc_keys[_key(row.path)] += 1
                if root is not None:
                    parsed_keys[_key(row.path)] += 1
        med_rows = Counter(k for k in bm.MemberID if isinstance(k, str))
        rx_rows = Counter(k for k in br.MemberID if isinstance(k, str))
        expected = {k: (med_rows[k], rx_rows[k]) for k in set(med_rows) | set(rx_rows) if parsed_keys[k] == 0}
        got = {r.patient_id: (r.medical_rows, r.rx_rows) for r in E.claims_without_documents(spark, d).collect()}
        assert got == expected
        expected = {k: n for k, n in parsed_keys.items() if k not in med_rows and k not in rx_rows}
        got = {r.patient_id: r.documents for r in E.documents_without_claims(spark, d).collect()}
        assert got == expected

        meds = brute_medications(files)
        documented = defaultdict(set)
        for (pid, code, *_), _n in meds.items():
            documented[pid]
            if code is not None:
                documented[pid].add(code)
        dispensed = defaultdict(set)
        for k, ndc in zip(br.MemberID, br.NDC):
            if isinstance(k, str):
                dispensed[k]
                code = ndc11_of(ndc)
                if code is not None:
                    dispensed[k].add(code)
        keys = set(documented) | set(dispensed)
        expected = {k: (len(documented.get(k, ())), len(dispensed.get(k, ()))) for k in keys}
        got = {r.patient_id: (r.documented, r.dispensed) for r in E.documented_vs_dispensed(spark, d).collect()}
        assert got == expected

        raw_med = pd.read_parquet(f"{d}/medical_claims.parquet")
        raw_rx = pd.read_parquet(f"{d}/rx_claims.parquet")
        variants = Counter(k for k in list(raw_med.MemberID) + list(raw_rx.MemberID) if isinstance(k, str))
        variants.update(doc_keys)
        by_norm = defaultdict(dict)
        for k, n in variants.items():
            by_norm[re.sub(r"^\s+|\s+$", "", k).lower()][k] = n
        expected = {(nk, v): n for nk, vs in by_norm.items() if len(vs) >= 2 for v, n in vs.items()}
        got = {(r.normal_key, r.variant): r.row_count for r in E.member_id_near_matches(spark, d).collect()}
        assert got == expected
        assert len(bronze_med) > 0
