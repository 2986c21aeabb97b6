"""A larger table gets more tasks, not larger ones."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from eventlift.operators import  quality, tasks
from eventlift.sources.schemas import POS_EXPORT
from eventlift.sources.storage import fresh_dir
from eventlift.streaming import export_stream as es

LINES = 1000


@pytest.fixture
def lines(spark, monkeypatch):
    """Export lines of one load, each twice, where a task takes 100 of them."""
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 100)
    made = {
        "store_id": F.col("id") % 3, "batch_id": F.col("id") % 7, "line_no": F.col("id"), "date_text": F.lit("05-04-2025"),
        "bill_no": F.col("id"), "customer_name": F.lit("A"), "sales_type": F.lit("CASH"), "gross_amt": F.lit(10), "gst_amt": F.lit(1),
        "tot_amt": F.lit(11), "ingested_at": F.lit("2025-04-06 01:00:00"),
    }
    once = spark.range(LINES // 2).select(*[made[f.name].cast(f.dataType).alias(f.name) for f in POS_EXPORT])
    return once.unionByName(once)


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_repeated_bills_are_counted_by_as_many_tasks_as_they_need(lines):
    repeated = quality.duplicate_bills(lines)
    assert repeated.rdd.getNumPartitions() == LINES // 100
    assert repeated.count() == LINES // 2


def test_quality_report_counts_bills_by_as_many_tasks_as_they_need(lines, capsys):
    report = quality.export_quality_report(lines)
    assert f", {LINES // 100}), REPARTITION_BY_NUM" in plan(report, capsys)
    assert sum(r.duplicate_bill_pairs for r in report.collect()) == LINES // 2


def test_file_counts_need_no_sort_of_all_lines(spark, lines, monkeypatch, capsys):
    written = {}
    keep = lambda df, root, epoch_id, *rest, write=es.write_epoch: (written.update({root: df}), write(df, root, epoch_id, *rest))
    monkeypatch.setattr(es, "write_epoch", keep)
    out = fresh_dir(spark, "task-sizes")
    es.monitor_handler(out)(lines, 0)
    scanned = plan(written[f"{out}/monitor"], capsys).split("keys=[batch_id")
    assert any("HashAggregate(" in part and "partial_min(line_no" in after for part, after in zip(scanned, scanned[1:]))
    assert sum(r.lines for r in es.read_monitor(spark, out).collect()) == LINES


@pytest.mark.parametrize("handler", [es.incremental_ingest_handler, es.monitor_handler])
def test_a_micro_batch_is_stored_by_as_many_tasks_as_it_needs(spark, lines, handler):
    out = fresh_dir(spark, "task-sizes")
    handler(out)(lines, 0)
    assert len(glob.glob(f"{out.removeprefix('file:')}/lines/epoch=0/*/part-*")) == LINES // 100
    assert es.stored(spark, f"{out}/lines", "batch_id bigint, line_no int").count() == LINES // 2
