"""Number rows in order over a whole table, without sorting a group or the table in one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsight.operators.incremental import stage
from bidsight.session import work_dir


def numbered(df: DataFrame, *order: str | Column) -> DataFrame:
    """``df`` with ``number``, counting from 0 in ``order``.

    Rows are dealt into sorted ranges and stored. Only the number of rows in each range
    comes to the driver. A group that is next to each other in ``order`` may span ranges, so
    a very large one costs no single task.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stage(ranges.withColumn("_place", F.monotonically_increasing_id()), work_dir(df.sparkSession, "numbered"))
    # The id counts up from 0 within a range, whose number stands above bit 33.
    sizes = sorted(tuple(r) for r in rows.groupBy(F.shiftright("_place", 33)).count().collect())
    before = zip([part for part, _ in sizes], accumulate((n for _, n in sizes), initial=0))
    offsets = df.sparkSession.createDataFrame(list(before), "_range long, _before long")
    return rows.join(F.broadcast(offsets), F.shiftright("_place", 33) == F.col("_range")).withColumn(
        "number", F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1)
    ).drop("_place", "_range", "_before")
