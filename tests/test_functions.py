"""Column functions on small rows built here, including odd ones."""

import datetime as dt
from decimal import Decimal


from carelake.functions import (
    amount_is_valid,
    file_name,
    file_stem,
    iso_date_is_valid,
    normal_key,
    parse_amount,
    parse_iso_date,
    patient_id_from_path,
    stem_has_underscore,
)


def test_file_name_key(spark):
    paths = [
        "landing/2024/p1_abc_masked.xml",
        "p4.xml",
        "dir/A B+c_x_masked.xml",
        "dir/noext",
        "dir/a.b.c_d.xml",
        "dir/_lead.xml",
        "dir/é_ü.xml",
    ]
    rows = spark.createDataFrame([(p,) for p in paths], "path string").select(
        file_name("path"), file_stem("path"), patient_id_from_path("path"), stem_has_underscore("path")
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("p1_abc_masked.xml", "p1_abc_masked", "p1", True),
        ("p4.xml", "p4", "p4", False),
        ("A B+c_x_masked.xml", "A B+c_x_masked", "A B+c", True),
        ("noext", "noext", "noext", False),
        ("a.b.c_d.xml", "a.b.c_d", "a.b.c", True),
        ("_lead.xml", "_lead", "", True),
        ("é_ü.xml", "é_ü", "é", True),
    ]


def test_amount_rule(spark):
    texts = ["12", "-3.5", "0.00", "1,204.50", "$88.10", " 41.00", "12.5.0", "-", "N/A", "1.", ".5", None, "007.10"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        amount_is_valid("t").alias("ok"), parse_amount("t").alias("v")
    ).collect()
    assert [r.ok for r in rows] == [True, True, True, False, False, False, False, False, False, False, False, True, True]
    assert [r.v for r in rows] == [
        Decimal("12.00"), Decimal("-3.50"), Decimal("0.00"), None, None, None, None, None, None, None, None, None,
        Decimal("7.10"),
    ]


def test_iso_date_rule(spark):
    texts = ["2024-02-29", "2023-02-29", "2024-13-01", "2024-1-05", "01/05/2024", "2024-01-05 ", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        iso_date_is_valid("t").alias("ok"), parse_iso_date("t").alias("d")
    ).collect()
    assert [r.ok for r in rows] == [True, False, False, False, False, False, True]
    assert rows[0].d == dt.date(2024, 2, 29)


def test_normal_key(spark):
    df = spark.createDataFrame([(" Ab\t",), ("ab",), (None,)], "k string").select(normal_key("k").alias("n"))
    assert [r.n for r in df.collect()] == ["ab", "ab", None]
