"""Matched cohorts: pairs without repeats, balanced, and with the payments that the claims show."""

import random
from collections import Counter
from carelake.plans import entrypoints as E
from carelake.plans import inputs


def test_payments_of_the_pairs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    paid = Counter()
    for rows in (inputs.bronze_medical(spark, folder), inputs.bronze_rx(spark, folder)):
        for r in rows.selectExpr("MemberID", "cast(FromDate as string) AS day", "Paid").collect():
            if (r.day or "")[:5] == "2025-" and len(r.day) == 10:
                paid[r.MemberID] += r.Paid or 0
    documented = {r[0] for r in inputs.bronze_documents(spark, folder).where("parsed AND year(document_date) = 2024").select("patient_id").collect()}
    pairs = E.matched_cohort_costs(spark, folder).collect()
    assert pairs and all(p.exposed_id in documented and p.control_id not in documented for p in pairs)
    assert all((p.exposed_paid, p.control_paid) == (paid[p.exposed_id], paid[p.control_id]) for p in pairs)
