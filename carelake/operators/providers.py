"""Billing providers: how patients move between them, and when their payments change level."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.parsing import parse_iso_date
from carelake.session import ensure_checkpoint_dir


def provider_steps(bronze_medical: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(providers, steps): every provider_id, and for each (source, target) how often patients went from one to the next.

    A patient's providers are ordered by day and id.  Only the first and last
    provider of each day enter the patient's timeline, so it is no longer than
    the calendar, however many claims the patient has.
    """
    seen = bronze_medical.select("MemberID", parse_iso_date("FromDate").alias("day"), "ProviderID").dropna()
    days = seen.groupBy("MemberID", "day").agg(F.array_sort(F.collect_set("ProviderID")).alias("p"))
    within = F.transform(F.slice("p", 2, F.size("p")), lambda target, i: F.struct(F.get("p", i).alias("source"), target.alias("target")))
    following = F.lead(F.get("p", F.lit(0))).over(Window.partitionBy("MemberID").orderBy("day"))
    between = F.struct(F.element_at("p", -1).alias("source"), F.col("following").alias("target"))
    steps = (
        days.withColumn("following", following)
        .select(F.inline(F.concat(within, F.array(between))))
        .where("source <> target")
        .groupBy("source", "target")
        .agg(F.count(F.lit(1)).alias("steps"))
    )
    return seen.select(F.col("ProviderID").alias("provider_id")).distinct(), steps


def provider_flow_rank(bronze_medical: DataFrame, damping: float = 0.85, accuracy: float = 1e-3) -> DataFrame:
    """Weighted PageRank of the steps between providers; ranks add up to 1.

    Providers without a next one pass their rank to all.  The rounds end when what
    is still to come can't change any rank by more than ``accuracy`` of itself.
    """
    ensure_checkpoint_dir(bronze_medical.sparkSession)
    providers, steps = provider_steps(bronze_medical)
    steps = steps.checkpoint()
    outgoing = steps.groupBy(F.col("source").alias("provider_id")).agg(F.sum("steps").alias("steps_out"))
    incoming = steps.groupBy(F.col("target").alias("provider_id")).agg(F.sum("steps").alias("steps_in"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    nodes = providers.join(incoming, "provider_id", "left").join(outgoing, "provider_id", "left").select("provider_id", zero("steps_in"), zero("steps_out")).checkpoint()
    count = nodes.count()
    if not count:
        return nodes.withColumn("rank", F.lit(0.0))
    shares = steps.join(outgoing, F.col("source") == F.col("provider_id")).select("source", "target", (F.col("steps") / F.col("steps_out")).alias("share")).checkpoint()
    ranks = nodes.withColumn("rank", F.lit(1.0 / count))
    while True:
        idle = ranks.agg(F.coalesce(F.sum(F.when(F.col("steps_out") == 0, F.col("rank"))), F.lit(0.0))).scalar()
        flow = shares.join(ranks.select(F.col("provider_id").alias("source"), "rank"), "source").groupBy(F.col("target").alias("provider_id")).agg(F.sum(F.col("rank") * F.col("share")).alias("flow"))
        rank = F.lit((1 - damping) / count) + damping * (F.coalesce("flow", F.lit(0.0)) + F.col("idle") / count)
        ranks = ranks.withColumn("idle", idle).join(flow, "provider_id", "left").select("provider_id", "steps_in", "steps_out", rank.alias("rank"), F.col("rank").alias("before"))
        ranks = ranks.checkpoint()
        change = ranks.agg(F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank")), F.sum(F.abs(F.col("rank") - F.col("before")))).first()
        if change[1] * damping / (1 - damping) <= accuracy * (1 - damping) / count or change[0] == 0:
            return ranks.drop("before")


def level_shifts(values: list[float], shortest: int = 3) -> list[int]:
    """Where to cut a series into periods of a constant level, so that squared distances plus a price for each cut are smallest."""
    n = len(values)
    price = 4 * math.log(n) * sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (2 * (n - 1)) if n > 1 else 0.0
    if n < 2 * shortest or not price:
        return []
    middle = sum(values) / n  # sums of large equal amounts would lose the small differences
    sums, squares = [0.0], [0.0]
    for value in values:
        sums.append(sums[-1] + value - middle)
        squares.append(squares[-1] + (value - middle) ** 2)
    spread = lambda a, b: squares[b] - squares[a] - (sums[b] - sums[a]) ** 2 / (b - a)
    best: list[tuple[float, list[int]] | None] = [None] * (n + 1)
    for end in range(shortest, n + 1):
        found = (spread(0, end), [])
        for cut in range(shortest, end - shortest + 1):
            cost, cuts = best[cut][0] + spread(cut, end) + price, [*best[cut][1], cut]
            near = abs(cost - found[0]) <= 1e-9 * price
            if (cost < found[0] and not near) or (near and (len(cuts), cuts) < (len(found[1]), found[1])):
                found = (cost, cuts)
        best[end] = found
    return best[n][1]


def _shifts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        out = []
        for provider, series in zip(part.column("provider_id").to_pylist(), part.column("series").to_pylist()):
            cuts = level_shifts(series)
            for before, cut, after in zip([0, *cuts], cuts, [*cuts[1:], len(series)]):
                mean = lambda a, b: math.fsum(series[a:b]) / (b - a)
                out.append({"provider_id": provider, "month": cut, "level_before": mean(before, cut), "level_after": mean(cut, after)})
        yield pa.RecordBatch.from_pylist(out, schema=pa.schema([("provider_id", pa.string()), ("month", pa.int32()), ("level_before", pa.float64()), ("level_after", pa.float64())]))


def cost_level_shifts(bronze_medical: DataFrame) -> DataFrame:
    """Months in which a provider's monthly payments move to a new level, with the levels before and after."""
    months = lambda day: F.year(day) * 12 + F.month(day) - 1
    paid = (
        bronze_medical.select(F.col("ProviderID").alias("provider_id"), parse_iso_date("FromDate").alias("day"), F.coalesce("Paid", F.lit(0)).alias("paid"))
        .dropna()
        .groupBy("provider_id", months("day").alias("month"))
        .agg(F.sum("paid").cast("double").alias("paid"))
    )
    span = bronze_medical.where("ProviderID IS NOT NULL").select(months(parse_iso_date("FromDate")).alias("month")).agg(F.min("month"), F.max("month")).first()
    first, last = span if span[0] is not None else (0, 0)
    known = F.map_from_entries(F.collect_list(F.struct("month", "paid")))
    series = F.transform(F.sequence(F.lit(first), F.lit(last)), lambda m: F.coalesce(F.try_element_at("known", m), F.lit(0.0)))
    found = paid.groupBy("provider_id").agg(known.alias("known")).select("provider_id", series.alias("series")).mapInArrow(_shifts, "provider_id string, month int, level_before double, level_after double")
    return found.select("provider_id", F.add_months(F.make_date(F.lit(first // 12), F.lit(first % 12 + 1), F.lit(1)), F.col("month")).alias("shift_month"), "level_before", "level_after")
