"""Provider rankings, level shifts and stored sketches against plain computations in Python."""

import datetime as dt
import itertools
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from carelake.operators.providers import level_shifts, provider_flow_rank
from carelake.plans import entrypoints as E
from carelake.plans import inputs


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    return path


def service_day(value):
    try:
        return dt.date.fromisoformat(str(value)) if re.fullmatch(r"\d{4}-\d\d-\d\d", str(value)) else None
    except ValueError:
        return None


def test_ranks_solve_their_equation(spark, folder):
    seen = defaultdict(set)
    for r in inputs.bronze_medical(spark, folder).collect():
        if r.MemberID is not None and r.ProviderID is not None and service_day(r.FromDate):
            seen[r.MemberID].add((r.FromDate, r.ProviderID))
    providers, steps = {p for own in seen.values() for _, p in own}, Counter()
    for own in seen.values():
        steps.update((a, b) for (_, a), (_, b) in itertools.pairwise(sorted(own)) if a != b)
    out, into = Counter(), Counter()
    for (a, b), n in steps.items():
        out[a] += n
        into[b] += n
    rank = dict.fromkeys(providers, 1 / len(providers))
    for _ in range(200):
        idle = sum(rank[p] for p in providers if not out[p])
        new = dict.fromkeys(providers, (0.15 + 0.85 * idle) / len(providers))
        for (a, b), n in steps.items():
            new[b] += 0.85 * rank[a] * n / out[a]
        rank = new
    got = {r.provider_id: (r.steps_in, r.steps_out, r.rank) for r in E.provider_flow_rank(spark, folder).collect()}
    assert got == {p: (into[p], out[p], pytest.approx(rank[p], rel=1e-3)) for p in providers}
    assert sum(r[2] for r in got.values()) == pytest.approx(1)


def test_no_providers_to_rank(spark):
    assert provider_flow_rank(spark.createDataFrame([], "MemberID string, FromDate string, ProviderID string")).count() == 0


@pytest.mark.parametrize("seed", range(12))
def test_cuts_are_the_cheapest_of_all(seed):
    draw = random.Random(seed)
    values = [draw.choice([0, 100]) * (i // 4 % 2) + draw.randrange(20) for i in range(draw.randrange(6, 15))]
    n = len(values)
    price = 4 * math.log(n) * sum((a - b) ** 2 for a, b in itertools.pairwise(values)) / (2 * (n - 1))
    options = []
    for count in range(n // 3):
        for cuts in itertools.combinations(range(3, n - 2), count):
            parts = [values[a:b] for a, b in itertools.pairwise((0, *cuts, n))]
            if all(len(p) >= 3 for p in parts):
                cost = sum(sum((v - sum(p) / len(p)) ** 2 for v in p) for p in parts) + count * price
                options.append((round(cost, 6), count, list(cuts)))
    assert level_shifts(values) == min(options)[2]


def test_flat_and_short_series_have_no_shift():
    assert level_shifts([7.0] * 24) == level_shifts([0.0, 0.0, 0.0, 90.0, 90.0]) == level_shifts([]) == []
    assert level_shifts([10.0] * 12 + [90.0] * 12) == [12]


def test_shifts_of_each_provider(spark, folder):
    paid = defaultdict(Counter)
    for r in inputs.bronze_medical(spark, folder).collect():
        day = service_day(r.FromDate)
        if r.ProviderID is not None and day:
            paid[r.ProviderID][day.year * 12 + day.month - 1] += r.Paid or 0
    first, last = min(min(own) for own in paid.values()), max(max(own) for own in paid.values())
    want = set()
    for provider, own in paid.items():
        series = [float(own[m]) for m in range(first, last + 1)]
        want |= {(provider, dt.date((first + cut) // 12, (first + cut) % 12 + 1, 1)) for cut in level_shifts(series)}
    got = E.cost_level_shifts(spark, folder).collect()
    assert {(r.provider_id, r.shift_month) for r in got} == want and len(got) == len(want)


def monthly(spark, folder):
    for source, rows in (("medical", inputs.bronze_medical(spark, folder)), ("rx", inputs.bronze_rx(spark, folder))):
        for r in rows.collect():
            day = service_day(r.FromDate)
            if day:
                yield source, day.replace(day=1), r.MemberID, r.Paid


def test_overlap_of_every_span(spark, folder):
    patients = defaultdict(set)
    for source, month, patient, _ in monthly(spark, folder):
        if patient is not None:
            patients[source, month].add(patient)
    months = sorted({m for _, m in patients})
    got = {(r.from_month, r.to_month): (r.in_both, r.medical_only, r.rx_only) for r in E.source_overlap_by_month(spark, folder).collect()}
    assert got.keys() == {(a, b) for a in months for b in months if a <= b}
    for (first, last), found in got.items():
        medical, rx = (set().union(*[patients[s, m] for m in months if first <= m <= last]) for s in ("medical", "rx"))
        for estimate, exact in zip(found, (medical & rx, medical - rx, rx - medical)):
            assert abs(estimate - len(exact)) <= 0.05 * len(medical | rx)


def test_bands_of_every_span(spark, folder):
    paid = defaultdict(list)
    for source, month, _, amount in monthly(spark, folder):
        if amount is not None:
            paid[source, month].append(float(amount))
    got = defaultdict(list)
    for r in E.paid_bands_any_period(spark, folder).orderBy("p").collect():
        got[r.source, r.from_month, r.to_month].append((r.p, r.row_count, r.paid_at))
    assert got.keys() == {(s, a, b) for s, a in paid for t, b in paid if s == t and a <= b}
    for (source, first, last), bands in got.items():
        amounts = sorted(v for (s, m), own in paid.items() if s == source and first <= m <= last for v in own)
        assert [b[0] for b in bands] == [0.1, 0.25, 0.5, 0.75, 0.9, 0.99] and [b[2] for b in bands] == sorted(b[2] for b in bands)
        for p, count, value in bands:
            ranks = [i for i, v in enumerate(amounts, 1) if v == value]
            wanted, allowed = math.ceil(p * len(amounts)), max(0.01 * len(amounts), 1)
            assert count == len(amounts) and ranks and ranks[0] - allowed <= wanted <= ranks[-1] + allowed


def test_top_codes_hold_their_bounds_beyond_the_summary_size(spark):
    from carelake.operators.sketches import approx_top_ndc

    often = {f"{i:011d}": 3000 - 400 * i for i in range(1, 7)}
    rows = spark.range(40_000).selectExpr("lpad(cast(id + 1000 as string), 11, '0') as NDC")
    for code, count in often.items():
        rows = rows.unionByName(spark.range(count).selectExpr(f"'{code}' as NDC"))
    total = 40_000 + sum(often.values())
    got = {r.ndc11: r.estimated_fills for r in approx_top_ndc(rows).collect()}
    assert set(got) == set(often)
    assert all(count <= got[code] <= count + total / 1000 for code, count in often.items())
