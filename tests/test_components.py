import random

from carelake.functions.parsing import parse_amount
from carelake.operators.components import connected_components


def test_long_chains_and_stars_resolve(spark):
    numbers = list(range(1000))
    random.Random(4).shuffle(numbers)
    chain = list(zip(numbers[:300], numbers[1:300]))
    star = [(numbers[400], other) for other in numbers[401:500]]
    odd = [(5000, 5000), (None, 3), (6000, None)]
    edges = spark.createDataFrame(chain + chain[:5] + star + odd, "a long, b long")
    found = dict(map(tuple, connected_components(edges).collect()))
    assert found == {n: min(numbers[:300]) for n in numbers[:300]} | {n: min(numbers[400:500]) for n in numbers[400:500]}
    assert connected_components(edges.limit(0)).count() == 0


def test_amount_before_a_line_break_is_invalid(spark):
    texts = spark.createDataFrame([("12.50",), ("12.50\r",), ("12.50\n",)], "t string")
    assert [r[0] is None for r in texts.select(parse_amount("t")).collect()] == [False, True, True]
