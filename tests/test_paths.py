"""Stored tables behind a file system that only Spark can open."""

import pytest

from bidsight.functions import clean_datetime, datetime_warning
from bidsight.functions.hierarchy import items_count


@pytest.fixture()
def mounted(spark, scratch):
    """A viewfs address of a local scratch folder."""
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.shared.link./data", f"file://{scratch}")
    return "viewfs://shared/data"


def test_impossible_times_are_warned_about(spark):
    texts = ["2026-05-19 12:30:60", "0000-05-19", "2026-05-19 12:30:59"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(clean_datetime("t").isNull(), datetime_warning("t"))
    assert [tuple(r) for r in rows.collect()] == [(True, True), (True, True), (False, False)]


def test_null_item_list_counts_zero(spark):
    lists = spark.createDataFrame([(None,), (["a", "b"],), ([],)], "items array<string>")
    assert [r[0] for r in lists.select(items_count("items")).collect()] == [0, 2, 0]
