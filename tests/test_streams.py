"""Streaming jobs: final tables equal the batch answer whatever the micro-batch sizes and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventlift.plans import streams, streams_sql
from eventlift.sources import tables
from eventlift.sources.storage import fresh_dir
from eventlift.streaming import export_stream as es
from tests.conftest import check_against_sql, data_dir

JOBS = {
    "incremental_export_ingest": (streams.incremental_ingest, streams_sql.INCREMENTAL_EXPORT_INGEST_SQL),
    "daily_sales_upsert": (streams.daily_upsert, streams_sql.DAILY_SALES_UPSERT_SQL),
    "streaming_uplift_retention": (streams.retention_stream, streams_sql.STREAMING_UPLIFT_RETENTION_SQL),
    "batch_quality_monitor": (streams.quality_monitor, streams_sql.BATCH_QUALITY_MONITOR_SQL),
}


def landing_folder(spark, folder: str, parts: int) -> tuple[str, list[str]]:
    """Split the export into ``parts`` files by load time, as a landing folder would receive them."""
    src = tables.pos_export(spark, folder)
    bounds = src.select(F.percentile_approx(F.unix_seconds("ingested_at"), [i / parts for i in range(1, parts)])).first()[0]
    root = fresh_dir(spark, "landing")
    files = []
    lo = None
    for i, hi in enumerate(list(bounds) + [None]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.unix_seconds("ingested_at") > lo)
        if hi is not None:
            cond = cond & (F.unix_seconds("ingested_at") <= hi)
        path = f"{root}/stage/part{i:03d}"
        src.where(cond).coalesce(1).write.parquet(path)
        files.append(path)
        lo = hi
    return root, files


def deliver(spark, files: list[str], landing: str) -> None:
    """Move prepared files into the landing folder, in load order."""
    for f in files:
        df = spark.read.parquet(f)
        df.coalesce(1).write.mode("append").parquet(landing)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_stream_with_restarts_matches_batch_answer(spark, name, odd_dir):
    run, sql = JOBS[name]
    root, files = landing_folder(spark, odd_dir, 6)
    landing = f"{root}/landing"
    out = fresh_dir(spark, f"stream-{name}")
    deliver(spark, files[:2], landing)
    run(spark, landing, out, max_files_per_trigger=1)
    deliver(spark, files[2:4], landing)
    run(spark, landing, out, max_files_per_trigger=2)
    # Jobs that keep each file line once also get a file of lines already delivered (identical copies);
    # the monitor counts every row it reads, so it reads each row of the export exactly once.
    again = [] if name == "batch_quality_monitor" else files[3:4]
    deliver(spark, files[4:] + again, landing)
    result = run(spark, landing, out, max_files_per_trigger=1)
    check_against_sql(result, odd_dir, sql, rel=1e-7, abs_tol=1e-5)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_single_file_source_matches_batch_answer(spark, name, small_dir):
    run, sql = JOBS[name]
    out = fresh_dir(spark, f"stream1-{name}")
    result = run(spark, tables.table_path(small_dir, "pos_export"), out)
    check_against_sql(result, small_dir, sql, rel=1e-7, abs_tol=1e-5)


def test_replayed_micro_batch_changes_nothing(spark, small_dir):
    out = fresh_dir(spark, "replay")
    batch = tables.pos_export(spark, small_dir)
    handler = es.retention_handler(out, __import__("eventlift").DEFAULT_STUDY)
    handler(batch, 0)
    first_daily = sorted(es.read_daily_sales(spark, out).collect())
    first_ret = sorted(es.read_retention(spark, out).collect())
    handler(batch, 0)
    assert sorted(es.read_daily_sales(spark, out).collect()) == first_daily
    assert sorted(es.read_retention(spark, out).collect()) == first_ret
    monitor = es.monitor_handler(out)
    monitor(batch, 0)
    once = sorted(es.read_monitor(spark, out).collect())
    monitor(batch, 0)
    assert sorted(es.read_monitor(spark, out).collect()) == once


@pytest.mark.parametrize("name", sorted(JOBS))
def test_an_empty_export_gives_no_rows(spark, small_dir, name):
    job, path = JOBS[name][0], fresh_dir(spark, "empty-export")
    tables.pos_export(spark, small_dir).where("false").write.parquet(path)
    found = job(spark, path, fresh_dir(spark, "empty-result"))
    assert found.collect() == []
    assert found.columns == job(spark, tables.table_path(small_dir, "pos_export"), fresh_dir(spark, "full-result")).columns


def test_merged_micro_batches_give_the_same_tables(spark, odd_dir, monkeypatch):
    """Every second micro-batch merges; one merge fails half-way, and its micro-batch is replayed."""
    monkeypatch.setattr(es, "MERGE_EPOCHS", 2)
    lines, out = tables.pos_export(spark, odd_dir), fresh_dir(spark, "merged")
    batches = [lines.where(f"line_no % 5 = {k}") for k in range(5)]
    handlers = [es.retention_handler(f"{out}/sales"), es.monitor_handler(f"{out}/files")]
    write = es.replace_parquet

    def fail_half_way(df, path, *options):
        write(df.limit(1), path, *options)
        os.remove(f"{path}/_SUCCESS".removeprefix("file:"))
        raise OSError("the executor is lost")

    for epoch, batch in enumerate(batches):
        for handle in handlers:
            if epoch == 3:
                monkeypatch.setattr(es, "replace_parquet", fail_half_way)
                with pytest.raises(OSError):
                    handle(batch, epoch)
                monkeypatch.setattr(es, "replace_parquet", write)
            handle(batch, epoch)
    assert len(es.versions(spark, f"{out}/sales/daily_merged")) == 2
    check_against_sql(es.read_daily_sales(spark, f"{out}/sales"), odd_dir, streams_sql.DAILY_SALES_UPSERT_SQL)
    check_against_sql(es.read_retention(spark, f"{out}/sales"), odd_dir, streams_sql.STREAMING_UPLIFT_RETENTION_SQL)
    check_against_sql(es.read_monitor(spark, f"{out}/files"), odd_dir, streams_sql.BATCH_QUALITY_MONITOR_SQL)
