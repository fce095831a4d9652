"""Column cleaners on small made-up values, including awkward ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bidsight.functions import (
    clean_amount,
    clean_bool,
    clean_datetime,
    clean_int,
    clean_text,
    datetime_warning,
    digits_to_int,
    extract_bid_id,
    split_department,
    split_items,
)


def one_col(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_clean_text(spark):
    values = ["  a \t b\nUnder PMA", "ＡＢ", "NA", "n/a", None, "", "None", "x y", "z​", " \n ", "Null"]
    got = one_col(spark, values, clean_text)
    assert got == ["a b", "AB", None, "n/a", None, None, None, "x y", "z​", None, "Null"]


def test_clean_text_idempotent(spark):
    values = ["  ＡＢ\t c \n d", "ﬁrm  ½", " N/A "]
    once = one_col(spark, values, clean_text)
    twice = one_col(spark, once, clean_text)
    assert once == twice


def test_clean_datetime(spark):
    values = [
        "19-05-2026 4:14 PM",
        "13-05-2026",
        "31-02-2026",
        "NA",
        "N/A",
        "2026-05-19T16:14:00+05:30",
        "1-2-2026 12:05:09 am",
        "19-05-2026  4:14  pm",
        "2026-5-3 4:14:05",
        "2026-05-03",
        "13-05-2026 23:59",
        "13-05-2026 23:59:58",
        "0-05-2026",
        "13-05-2026 0:14 PM",
        None,
        "",
    ]
    parsed = one_col(spark, values, clean_datetime)
    warned = one_col(spark, values, datetime_warning)
    assert parsed == [
        dt.datetime(2026, 5, 19, 16, 14),
        dt.datetime(2026, 5, 13),
        None,
        None,
        None,
        dt.datetime(2026, 5, 19, 16, 14),
        dt.datetime(2026, 2, 1, 0, 5, 9),
        dt.datetime(2026, 5, 19, 16, 14),
        dt.datetime(2026, 5, 3, 4, 14, 5),
        dt.datetime(2026, 5, 3),
        dt.datetime(2026, 5, 13, 23, 59),
        dt.datetime(2026, 5, 13, 23, 59, 58),
        None,
        None,
        None,
        None,
    ]
    assert warned == [False, False, True, True, False, False, False, False, False, False, False,
                      False, True, True, False, False]


def test_clean_amount(spark):
    values = ["₹ 1,23,456.50", "Rs. 500", "INR 500", "Rs 500", "1d", "nan", "inf", "-12.5", "0",
              "", "N/A", None, "1e3", "500/-", "$1,000.005", "1e400"]
    got = one_col(spark, values, clean_amount)
    assert got[:14] == [123456.5, 500.0, 500.0, None, None, None, None, -12.5, 0.0, None, None, None,
                        1000.0, None]
    assert got[14] in (1000.0, 1000.01)
    assert got[15] is None


def test_clean_int(spark):
    values = ["1,200", "-12.9", "12.5", "1e3", "12 pcs", "", "N/A", None, "inf", " 7 ",
              "9223372036854775807", "9223372036854775808", "1e19"]
    assert one_col(spark, values, clean_int) == [
        1200, -12, 12, 1000, None, None, None, None, None, 7, 9223372036854775807, None, None
    ]


def test_digits_to_int(spark):
    values = ["1,200 pcs", "1.5", "-3", "1e3", None, "abc", "99999999999999999999"]
    assert one_col(spark, values, digits_to_int) == [1200, 15, 3, 13, 0, 0, None]


def test_clean_bool(spark):
    values = ["Qualified", "Disqualified", "N/A", "", "maybe", " YES ", "0", "1", "2", None, "qualified!"]
    assert one_col(spark, values, clean_bool) == [True, False, False, False, None, True, False, True,
                                                  None, None, None]


def test_split_department(spark):
    df = spark.createDataFrame(
        [(0, "A / B / C"), (1, "B"), (2, "Ministry X / NA"), (3, None), (4, "N/A"), (5, "A /  / ")],
        "i int, d string",
    )
    m, d, b = split_department("d")
    rows = [tuple(r) for r in df.orderBy("i").select(m, d, b).collect()]
    assert rows == [("A", "B / C", "C"), (None, "B", "B"), ("Ministry X", "NA", "NA"),
                    (None, None, None), (None, None, None), ("A", "/", "A")]


def test_split_items(spark):
    got = one_col(spark, ["a, ,b,", None, "N/A", "x,x"], split_items)
    assert got == [["a", "b"], None, ["N/A"], ["x", "x"]]


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("1. BID DETAILS - GEM/2026/B/3000123", "GEM/2026/B/3000123"),
        ("N/A", None),
        ("GEM-2026-B-1", None),
        ("  GEM/2025/R/77x GEM/2026/B/1", "GEM/2025/R/77"),
        ("gem/2026/b/1", None),
    ],
)
def test_extract_bid_id(spark, raw, expected):
    assert one_col(spark, [raw], extract_bid_id) == [expected]
