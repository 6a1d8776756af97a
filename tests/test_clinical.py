"""Clinical extraction checked against a brute-force reading of the XML with the standard library."""

import os
import re
import xml.etree.ElementTree as ET
from collections import Counter

import pandas as pd
import pytest

from carelake.operators.clinical import collapsed_sections, entry_shape_report, extract_medications, extract_problems, section_inventory
from carelake.plans import inputs
from carelake.sources.documents import bad_documents, parse_documents
from tests.compare import assert_same, spark_rows


def ndc11_of(text):
    """The 11-digit drug code repair rules, written out in Python."""
    if text is None:
        return None
    t = text.strip()
    if re.fullmatch(r"[0-9]{11}", t):
        return t
    groups = t.split("-")
    if len(groups) == 3 and all(re.fullmatch(r"[0-9]+", g) for g in groups):
        if tuple(len(g) for g in groups) in {(5, 4, 2), (4, 4, 2), (5, 3, 2), (5, 4, 1)}:
            return groups[0].zfill(5) + groups[1].zfill(4) + groups[2].zfill(2)
    if re.fullmatch(r"[0-9]{1,10}", t):
        return t.zfill(11)
    return None


def _local(tag):
    return tag.rsplit("}", 1)[-1]


def _child(el, name):
    if el is None:
        return None
    for c in el:
        if _local(c.tag) == name:
            return c
    return None


def _children(el, name):
    return [] if el is None else [c for c in el if _local(c.tag) == name]


def _path(el, *names):
    for n in names:
        el = _child(el, n)
    return el


def _concept(el):
    if el is None:
        return (None, None, None, None)
    return tuple(el.get(a) for a in ("code", "codeSystem", "codeSystemName", "displayName"))


def _key(path):
    stem = re.sub(r"\.[^.]*$", "", path.rsplit("/", 1)[-1])
    return stem.split("_", 1)[0]


def _parsed_documents(files: pd.DataFrame):
    for row in files.itertuples():
        if not re.search(r"<([A-Za-z_][A-Za-z0-9_.-]*:)?ClinicalDocument[\s/>]", row.content):
            continue
        try:
            root = ET.fromstring(row.content.encode("utf-8"))
        except ET.ParseError:
            continue
        yield _key(row.path), root


def _sections(root, title):
    body = _path(root, "component", "structuredBody")
    for comp in _children(body, "component"):
        sec = _child(comp, "section")
        if sec is not None and _child(sec, "title") is not None and _child(sec, "title").text == title:
            yield sec


def brute_medications(files):
    projections = set()
    for pid, root in _parsed_documents(files):
        for sec in _sections(root, "MEDICATIONS"):
            proj = tuple(
                _concept(_path(e, "substanceAdministration", "consumable", "manufacturedProduct", "manufacturedMaterial", "code"))
                for e in _children(sec, "entry")
            )
            projections.add((pid, proj))
    rows = Counter()
    for pid, proj in projections:
        for c in proj:
            if c[3] is not None:
                rows[(pid, *c)] += 1
    return rows


def brute_problems(files):
    projections = set()
    for pid, root in _parsed_documents(files):
        for sec in _sections(root, "PROBLEMS"):
            entries = []
            for e in _children(sec, "entry"):
                obs = []
                for rel in _children(_child(e, "act"), "entryRelationship"):
                    o = _child(rel, "observation")
                    ref = _path(o, "text", "reference")
                    trans = tuple(_concept(t) for t in _children(_path(o, "value"), "translation"))
                    obs.append((None if ref is None else ref.get("value"), trans))
                entries.append(tuple(obs))
            projections.add((pid, tuple(entries)))
    rows = Counter()
    for pid, entries in projections:
        for obs in entries:
            if not obs:
                rows[(pid, None, None, None, None, None)] += 1
            for ref, trans in obs:
                if not trans:
                    rows[(pid, ref, None, None, None, None)] += 1
                for t in trans:
                    rows[(pid, ref, *t)] += 1
    return rows


def _dirs(root):
    return [d for d in (f"{root}/sf0.001", f"{root}/odd", f"{root}/sf0.01") if os.path.isdir(d)]


def test_medications_match_brute_force(spark, data_root):
    for d in _dirs(data_root):
        files = pd.read_parquet(f"{d}/ccd_files.parquet")
        assert_same(spark_rows(inputs.medications(spark, d)), brute_medications(files))


def test_problems_match_brute_force(spark, data_root):
    for d in _dirs(data_root):
        files = pd.read_parquet(f"{d}/ccd_files.parquet")
        assert_same(spark_rows(inputs.problems(spark, d)), brute_problems(files))


def test_parsed_flag_and_quarantine_match_brute_force(spark, data_root):
    for d in _dirs(data_root):
        files = pd.read_parquet(f"{d}/ccd_files.parquet")
        expected_docs, expected_bad = Counter(), Counter()
        for row in files.itertuples():
            tagged = re.search(r"<([A-Za-z_][A-Za-z0-9_.-]*:)?ClinicalDocument[\s/>]", row.content)
            try:
                ET.fromstring(row.content.encode("utf-8"))
                ok = True
            except ET.ParseError:
                ok = False
            if tagged:
                expected_docs[(row.path, _key(row.path), ok)] += 1
            reason = "empty" if row.content == "" else "wrong_root" if not tagged else None if ok else "malformed"
            if reason:
                expected_bad[(row.path, _key(row.path), reason)] += 1
        raw = inputs.document_files(spark, d)
        assert_same(spark_rows(parse_documents(raw).select("path", "patient_id", "parsed")), expected_docs)
        assert_same(spark_rows(bad_documents(raw)), expected_bad)


GOLDEN_DOC = """<ClinicalDocument xmlns="urn:hl7-org:v3"><component><structuredBody>
  <component><section><title>MEDICATIONS</title>
    <entry><substanceAdministration><consumable><manufacturedProduct><manufacturedMaterial>
      <code code="0001" codeSystem="9.9.1" codeSystemName="DRUGS" displayName="Drug A"/>
    </manufacturedMaterial></manufacturedProduct></consumable></substanceAdministration></entry>
    <entry><substanceAdministration><consumable><manufacturedProduct><manufacturedMaterial>
      <code code="0001" codeSystem="9.9.1" codeSystemName="DRUGS" displayName="Drug A"/>
    </manufacturedMaterial></manufacturedProduct></consumable></substanceAdministration></entry>
    <entry><substanceAdministration><consumable><manufacturedProduct><manufacturedMaterial>
      <code code="0002" codeSystem="9.9.1" codeSystemName="DRUGS"/>
    </manufacturedMaterial></manufacturedProduct></consumable></substanceAdministration></entry>
  </section></component>
  <component><section><title>PROBLEMS</title>
    <entry><act><statusCode code="completed"/><entryRelationship><observation>
      <text><reference value="#pr1"/></text>
      <value code="77" displayName="Ignored">
        <translation code="001.0" codeSystem="9.9.2" codeSystemName="CONDITIONS" displayName="Condition A"/>
      </value>
    </observation></entryRelationship></act></entry>
    <entry><act><entryRelationship><observation>
      <text><reference value="#pr2"/></text><value code="88" displayName="Ignored"/>
    </observation></entryRelationship></act></entry>
  </section></component>
  <component><section><title>Medications</title>
    <entry><substanceAdministration><consumable><manufacturedProduct><manufacturedMaterial>
      <code code="0009" displayName="Wrong-case title"/>
    </manufacturedMaterial></manufacturedProduct></consumable></substanceAdministration></entry>
  </section></component>
  <component><section><title>PROBLEMS</title></section></component>
</structuredBody></component></ClinicalDocument>"""

SINGLE_DOC = """<ClinicalDocument><component><structuredBody>
  <component><section><title>MEDICATIONS</title>
    <entry><substanceAdministration><consumable><manufacturedProduct><manufacturedMaterial>
      <code code="0003" codeSystem="9.9.1" codeSystemName="DRUGS" displayName="Drug B"/>
    </manufacturedMaterial></manufacturedProduct></consumable></substanceAdministration></entry>
  </section></component>
</structuredBody></component></ClinicalDocument>"""

# A problem entry with two observations, one of them with two translations (made up for the test).
BRANCHING_DOC = """<ClinicalDocument><component><structuredBody><component><section><title>PROBLEMS</title>
  <entry><act>
    <entryRelationship><observation><text><reference value="#a"/></text><value>
      <translation code="1" displayName="One"/><translation code="2" displayName="Two"/></value></observation></entryRelationship>
    <entryRelationship><observation><text><reference value="#b"/></text><value/></observation></entryRelationship>
  </act></entry>
  <entry><observation/></entry>
</section></component></structuredBody></component></ClinicalDocument>"""


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_golden_documents_from_real_files(spark, scratch_dir):
    from carelake.sources.documents import read_document_files

    _write(scratch_dir, "p1_a_masked.xml", GOLDEN_DOC)
    _write(scratch_dir, "p1_b_masked.xml", GOLDEN_DOC)
    _write(scratch_dir, "p4.xml", SINGLE_DOC)
    _write(scratch_dir, "p 5+x_c_masked.xml", BRANCHING_DOC)
    _write(scratch_dir, "p6_trunc_masked.xml", GOLDEN_DOC[:300])
    _write(scratch_dir, "p7_empty_masked.xml", "")
    files = read_document_files(spark, scratch_dir + "/*.xml")
    docs = parse_documents(files)
    assert sorted((r.patient_id, r.parsed) for r in docs.collect()) == [
        ("p 5+x", True), ("p1", True), ("p1", True), ("p4", True), ("p6", False)
    ]
    meds = Counter(tuple(r) for r in extract_medications(docs).collect())
    assert meds == Counter(
        {("p1", "0001", "9.9.1", "DRUGS", "Drug A"): 2, ("p4", "0003", "9.9.1", "DRUGS", "Drug B"): 1}
    )
    probs = Counter(tuple(r) for r in extract_problems(docs).collect())
    assert probs == Counter(
        {
            ("p1", "#pr1", "001.0", "9.9.2", "CONDITIONS", "Condition A"): 1,
            ("p1", "#pr2", None, None, None, None): 1,
            ("p 5+x", "#a", "1", None, None, "One"): 1,
            ("p 5+x", "#a", "2", None, None, "Two"): 1,
            ("p 5+x", "#b", None, None, None, None): 1,
            ("p 5+x", None, None, None, None, None): 1,
        }
    )
    reasons = {r.patient_id: r.reason for r in bad_documents(files).collect()}
    assert reasons == {"p6": "malformed", "p7": "empty"}
    inventory = {r.title: (r.sections, r.documents, r.entries, r.extracted) for r in section_inventory(docs).collect()}
    assert inventory["MEDICATIONS"] == (3, 3, 7, True)
    assert inventory["Medications"] == (2, 2, 2, False)
    collapsed = {(r.patient_id, r.kind): tuple(r)[2:] for r in collapsed_sections(docs).collect()}
    assert collapsed[("p1", "MEDICATIONS")] == (2, 1, 6, 3)
    assert collapsed[("p1", "PROBLEMS")] == (4, 2, 4, 2)


def test_empty_files_are_found_without_asking_for_each_file(spark, scratch_dir, monkeypatch):
    from carelake.sources.documents import read_document_files

    for i in range(1500):
        _write(scratch_dir, f"p {i}+é.xml", "" if i == 7 else "x")
    client, calls = type(spark.sparkContext._gateway._gateway_client), []
    send = client.send_command
    monkeypatch.setattr(client, "send_command", lambda self, *args, **kwargs: calls.append(1) or send(self, *args, **kwargs))
    files = read_document_files(spark, scratch_dir)
    assert len(calls) < 1500
    rows = files.select("path", "content").collect()
    assert len(rows) == 1500 and [r.path.rsplit("/", 1)[1] for r in rows if r.content == ""] == ["p 7+é.xml"]


def test_read_document_files_fails_without_match(spark, scratch_dir):
    from carelake.sources.documents import read_document_files

    with pytest.raises(FileNotFoundError):
        read_document_files(spark, scratch_dir + "/nothing/*.xml").collect()


# Documents made up for the test: repeated observations and values, prefixed elements, and text after the root.
REPEATED = """<cda:ClinicalDocument xmlns:cda="urn:hl7-org:v3"><cda:component><cda:structuredBody><cda:component><cda:section>
<cda:title>PROBLEMS</cda:title><cda:entry><cda:act><cda:entryRelationship>
<cda:observation><cda:value><cda:translation displayName="One"/></cda:value><cda:value><cda:translation displayName="Two"/></cda:value></cda:observation>
<cda:observation><cda:value><cda:translation displayName="Three"/></cda:value></cda:observation>
</cda:entryRelationship></cda:act></cda:entry></cda:section></cda:component></cda:structuredBody></cda:component></cda:ClinicalDocument>"""


def test_repeated_and_prefixed_elements_all_give_rows(spark):
    from carelake.operators.clinical import extract_problems
    from carelake.sources.documents import bad_documents, parse_documents

    texts = [("a_1.xml", REPEATED), ("b_1.xml", REPEATED + "<!-- end -->\n"), ("c_1.xml", REPEATED + " more"), ("d_1.xml", REPEATED + REPEATED)]
    files = spark.createDataFrame(texts, "path string, content string").selectExpr("*", "timestamp'2024-01-01' as modified_at")
    docs = parse_documents(files)
    assert sorted((r.patient_id, r.parsed) for r in docs.collect()) == [("a", True), ("b", True), ("c", False), ("d", False)]
    assert sorted((r.patient_id, r.problem_name) for r in extract_problems(docs).collect()) == [(p, n) for p in "ab" for n in ("One", "Three", "Two")]
    assert sorted((r.path, r.reason) for r in bad_documents(files).collect()) == [("c_1.xml", "malformed"), ("d_1.xml", "malformed")]


def test_parsed_flag_of_odd_endings(spark):
    whole = "<ClinicalDocument><component/></ClinicalDocument>"
    cases = {  # made-up documents
        whole: True,
        whole + "\n<!-- </ClinicalDocument> -->": True,
        "<ClinicalDocument><!-- </ClinicalDocument> --><component/></ClinicalDocument>": True,
        "<ClinicalDocument><![CDATA[</ClinicalDocument>]]></ClinicalDocument>\n<?end?>": True,
        "<ClinicalDocument/>": True,
        '<ClinicalDocument a="/>"></ClinicalDocument>': True,
        "<v3:ClinicalDocument xmlns:v3='urn:x'><v3:component/></v3:ClinicalDocument >": True,
        "<ClinicalDocument><ClinicalDocument/><ClinicalDocument></ClinicalDocument></ClinicalDocument>": True,
        "<ClinicalDocument/>junk": False,
        "<ClinicalDocument/><ClinicalDocument/>": False,
        "<ClinicalDocument/></ClinicalDocument>": False,
        whole + whole: False,
        whole + "junk": False,
        whole + "<a/>": False,
        whole[:-4]: False,
    }
    files = spark.createDataFrame([(f"p{i}_x.xml", text, None) for i, text in enumerate(cases)], "path string, content string, modified_at timestamp")
    found = {r.content: r.parsed for r in parse_documents(files).collect()}
    assert found == cases
    assert {r.path for r in bad_documents(files).collect()} == {f"p{i}_x.xml" for i, ok in enumerate(cases.values()) if not ok}


def test_documents_are_parsed_once(spark, data_root):
    files = inputs.document_files(spark, f"{data_root}/sf0.001")
    docs = parse_documents(files)
    for df in (docs.where("parsed"), extract_problems(docs), collapsed_sections(docs), entry_shape_report(docs), bad_documents(files)):
        assert df._jdf.queryExecution().executedPlan().toString().count("from_xml") == 1
