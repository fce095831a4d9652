"""Insert-if-absent appends, file streams and page ingest on made-up inputs."""

import os
import re
import time

from pyspark.sql import functions as F

from bidsight.operators.incremental import append_new_keys, new_rows, read_target
from bidsight.operators import normalize
from bidsight.schemas import LISTING_RECORDS
from bidsight.streaming import appends
from bidsight.streaming.appends import stream_anomaly_counts, stream_append_evaluations, stream_append_listings

EVAL = ("_seq long, source_file string, source_page long, row_no int, bid_id string, vendor_name string, "
        "vendor_rank string, quoted_price string, technically_qualified string, financially_qualified string, "
        "bid_status string, remarks string, evaluation_round string")


def evaluation_rows(spark):
    rows = []
    seq = 0
    for f in range(3):
        for page in range(f * 4, f * 4 + 4):
            for i in range(3):
                vendor = ["Acme", "Beta", "Gamma", "ACME"][(page + i) % 4]
                bid = None if page == 5 else f"GEM/2026/B/{page % 6}"
                rows.append((seq, f"raw/f{f}.json", page, i, bid, vendor, f"L{i + 1}", str(100 + 10 * i + page),
                             "True", "True", "Bid Award", "Qualified", "Both"))
                seq += 1
    return spark.createDataFrame(rows, EVAL)


def sorted_rows(df):
    return sorted(map(lambda r: tuple(r.asDict().items()), df.collect()), key=repr)


def land(df, column, folder):
    """One Parquet file per value of ``column``, older files first."""
    values = sorted(r[0] for r in df.select(column).distinct().collect())
    base = time.time() - 100
    for i, v in enumerate(values):
        out = os.path.join(folder, f"{i:03d}")
        df.where(F.col(column) == v).coalesce(1).write.parquet(out)
        for name in os.listdir(out):
            os.utime(os.path.join(out, name), (base + i, base + i))
    return os.path.join(folder, "*", "*.parquet")


def test_append_is_idempotent_and_never_updates(spark, scratch):
    target = os.path.join(scratch, "listings")
    stored = spark.createDataFrame([("B1", "old")], "bid_id string, bid_status string")
    stored.write.parquet(target)
    batch = spark.createDataFrame([("B1", "new"), ("B2", "x"), (None, "y")], "bid_id string, bid_status string")
    assert append_new_keys(spark, batch, target, ["bid_id"]) == 2
    assert append_new_keys(spark, batch, target, ["bid_id"]) == 0
    append_new_keys(spark, batch, target, ["bid_id"])
    rows = sorted(map(tuple, spark.read.parquet(target).collect()), key=repr)
    assert rows == sorted([("B1", "old"), ("B2", "x"), (None, "y")], key=repr)


def test_append_reads_only_the_folders_it_touches(spark, scratch):
    target = os.path.join(scratch, "tenders")
    rows = lambda numbers: spark.createDataFrame([(f"GEM/2026/B/{n}", n) for n in numbers], "bid_id string, n long")
    assert append_new_keys(spark, rows(range(3_000_000, 3_200_000, 1000)), target, ["bid_id"]) == 200
    fresh = new_rows(rows([3_000_000, 3_000_001, 3_009_999]), target, ["bid_id"])
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    (pruned,) = re.findall(r"PartitionFilters: \[[^]]*key_part#\d+ (?:=|IN) [^]]*\]", plan)
    assert len(re.findall(r"\d+(?=[,)\]])", pruned.split("key_part#")[-1])) == 1
    assert sorted(r.n for r in fresh.collect()) == [3_000_001, 3_009_999]
    assert append_new_keys(spark, rows([3_000_000, 3_000_001]), target, ["bid_id"]) == 1
    assert append_new_keys(spark, rows([]), target, ["bid_id"]) == 0
    assert read_target(spark, target, "bid_id string, n long").count() == 201


def test_append_of_null_and_composite_keys(spark, scratch):
    target = os.path.join(scratch, "quotes")
    batch = spark.createDataFrame([(None, "a"), (None, None), ("B1", None), ("B1", "a")], "bid_id string, vendor_name string")
    assert append_new_keys(spark, batch, target, ["bid_id", "vendor_name"]) == 4
    assert append_new_keys(spark, batch, target, ["bid_id", "vendor_name"]) == 0


def test_stream_equals_batch_and_survives_restart(spark, scratch):
    raw = evaluation_rows(spark)
    source = land(raw, "source_file", os.path.join(scratch, "landing"))
    target = os.path.join(scratch, "target")
    ckpt = os.path.join(scratch, "ckpt")
    streamed = stream_append_evaluations(spark, source, target, ckpt)
    expected = sorted_rows(normalize.normalize_evaluations(raw))
    assert sorted_rows(streamed) == expected
    # Restarting from the checkpoint finds nothing new and repeats nothing.
    assert sorted_rows(stream_append_evaluations(spark, source, target, ckpt)) == expected
    # Another split of the files into trigger batches gives the same table.
    other = stream_append_evaluations(spark, source, os.path.join(scratch, "t2"), os.path.join(scratch, "c2"), 3)
    assert sorted_rows(other) == expected


def test_stream_anomaly_counts_match_batch(spark, scratch):
    from bidsight.operators import reports

    raw = evaluation_rows(spark)
    source = land(raw, "source_file", os.path.join(scratch, "landing"))
    live = stream_anomaly_counts(spark, source, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    batch = reports.anomaly_report(reports.report_input(normalize.normalize_evaluations(raw)))
    assert live.collect() == batch.collect()


def batches(ckpt: str) -> int:
    return len([name for name in os.listdir(os.path.join(ckpt, "commits")) if name.isdigit()])


def test_waiting_listing_files_share_a_batch(spark, scratch, monkeypatch):
    raw = spark.createDataFrame(
        [(i, f"f{i // 2}", f"B{i % 5}", "n", "c", "d", "b", str(i), "0", "x", "y", "New", "l", ["c"]) for i in range(8)],
        LISTING_RECORDS,
    )
    source = land(raw, "source_file", os.path.join(scratch, "landing"))
    run = lambda name: stream_append_listings(spark, source, os.path.join(scratch, name), os.path.join(scratch, name + "_ckpt"))
    rows = sorted_rows(run("together"))
    assert [(r[0][1], r[7][1]) for r in rows] == [(f"B{i}", i) for i in range(5)]
    assert batches(os.path.join(scratch, "together_ckpt")) == 1
    monkeypatch.setattr(appends, "BATCH_BYTES", 1)
    assert sorted_rows(run("apart")) == rows
    assert batches(os.path.join(scratch, "apart_ckpt")) == 4


def test_waiting_evaluation_files_share_a_batch(spark, scratch):
    source = land(evaluation_rows(spark), "source_file", os.path.join(scratch, "landing"))
    ckpt = os.path.join(scratch, "ckpt")
    stream_append_evaluations(spark, source, os.path.join(scratch, "target"), ckpt)
    assert batches(ckpt) == 1


def test_waiting_files_are_counted_in_one_batch(spark, scratch, monkeypatch):
    source = land(evaluation_rows(spark), "source_file", os.path.join(scratch, "landing"))
    run = lambda name: stream_anomaly_counts(spark, source, os.path.join(scratch, name), os.path.join(scratch, name + "_ckpt"))
    together = run("together").collect()
    assert batches(os.path.join(scratch, "together_ckpt", "evaluations")) == 1
    monkeypatch.setattr(appends, "BATCH_BYTES", 1)
    assert run("apart").collect() == together
    assert batches(os.path.join(scratch, "apart_ckpt", "evaluations")) == 3
