"""Structured Streaming over the till export: exact-once lines, idempotent writes, merged tables.

The export arrives as files of lines, read with the file stream source in the
order the files land (that is, in load order).  Every job processes each
micro-batch in ``foreachBatch`` and follows the same rules:

* **Each file line once.**  A micro-batch keeps one copy per
  (batch_id, line_no) and drops lines an earlier micro-batch already stored
  in the job's line log.  Copies of a line are identical, including their
  load time, so only the log's load-month partitions of the micro-batch are
  read for that check, and the Parquet statistics of the load day (rows are
  sorted by it) skip the rest.
* **Idempotent writes.**  Micro-batch ``N`` writes its lines to
  ``epoch=N`` folders in overwrite mode; a micro-batch replayed after a
  restart rewrites the same folders instead of appending twice, and the
  duplicate check reads only epochs before ``N``.
* **Nothing is replaced.**  A micro-batch stores what it adds to a shop's day
  or a file's counts, a row for each, and readers sum these up.  Retention
  figures are stored for the shops that a micro-batch touched, and the newest
  row of a shop counts.  A write that fails half-way can harm only the folder
  of its own micro-batch, which the replay writes again.
* **Old micro-batches are merged.**  Every ``MERGE_EPOCHS`` micro-batches, what
  they stored becomes one table, a row for each day, file or shop.  Readers take
  the newest merged table that is complete and the micro-batches after it.

Nothing is dropped for arriving late: no watermark discards rows, however
old the sale date of a late line.  The checkpoint location records which
source files were processed, so a restarted query continues where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlift.functions import canonical_amount, is_day_first_date, month_start, parse_day_first
from eventlift.operators.analysis import retention_by_shop
from eventlift.operators.bills import with_period
from eventlift.operators.exports import LINE_KEY, utc_date
from eventlift.operators.tasks import dealt
from eventlift.sources.schemas import POS_EXPORT
from eventlift.sources.storage import replace_parquet, versions
from eventlift.study import DEFAULT_STUDY, Study

EPOCH = "epoch"
# Stored type of money sums, fixed so that every epoch writes the same Parquet type.
SUM_TYPE = "decimal(30,2)"
DAILY_SCHEMA = f"store_id bigint, date date, revenue {SUM_TYPE}, bills bigint, amount_rows bigint, {EPOCH} bigint"
INGESTED_SCHEMA = (
    "store_id bigint, batch_id bigint, line_no int, date date, bill_no int, sales_type string, "
    "gross_amt decimal(10,2), gst_amt decimal(10,2), total_amt decimal(10,2), ingested_at timestamp"
)
MONITOR_SCHEMA = (
    "batch_id bigint, lines bigint, distinct_lines bigint, bad_dates bigint, null_totals bigint, other_types bigint, "
    f"first struct<ingested_at: timestamp, line_no: int, store_id: bigint>, last_ingested_at timestamp, {EPOCH} bigint"
)
RETENTION_SCHEMA = (
    "store_id bigint, pre_closure_avg_daily_sales double, post_closure_avg_daily_sales double, post_opening_avg_daily_sales double, "
    "uplift_captured_post_closure_avg double, uplift_lost_post_opening_avg double, retention_percent_post_opening_avg double, "
    f"{EPOCH} bigint"
)
# Micro-batches after which the stored rows are merged.
MERGE_EPOCHS = 50
# Files of a micro-batch, so that a backlog doesn't become a single one.
FILES_PER_TRIGGER = 1000


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def stream_source_path(spark: SparkSession, path: str) -> str:
    """The file stream source reads folders or globs; a single file becomes a glob matching only itself."""
    p, fs = _hadoop_path(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return path
    parent, name = path.rstrip("/").rsplit("/", 1)
    return f"{parent}/{{{name}}}"


def read_export_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Export lines as a stream, under the declared schema, oldest files first."""
    reader = spark.readStream.schema(POS_EXPORT).option("latestFirst", "false")
    reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger or FILES_PER_TRIGGER))
    return reader.parquet(stream_source_path(spark, source))


def run_stream(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
):
    """Start ``handler`` on every micro-batch; with ``available_now`` process what is there and stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def write_epoch(df: DataFrame, root: str, epoch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows to ``root/epoch=<id>``, replacing a previous attempt of the same epoch."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/{EPOCH}={epoch_id}")


def stored(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """What micro-batches have stored under ``root``; no rows when none has stored anything yet."""
    return spark.read.schema(schema).parquet(root) if path_exists(spark, root) else spark.createDataFrame([], schema)


def current(spark: SparkSession, root: str, schema: str, epoch_id: int | None = None) -> DataFrame:
    """The newest merged table of ``root`` and what later micro-batches added; with ``epoch_id``, as that one finds it."""
    merged = [n for n in versions(spark, f"{root}_merged") if epoch_id is None or n < epoch_id]
    rows = stored(spark, root, schema)
    if epoch_id is not None:
        rows = rows.where(F.col(EPOCH) <= epoch_id)
    if not merged:
        return rows
    old = spark.read.schema(schema).parquet(f"{root}_merged/version={merged[-1]}")
    return rows.where(F.col(EPOCH) > merged[-1]).unionByName(old)


def merge_now_and_then(spark: SparkSession, root: str, schema: str, epoch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Every ``MERGE_EPOCHS`` micro-batches, store ``merge`` of all rows as one table; a replay writes it again."""
    if (epoch_id + 1) % MERGE_EPOCHS == 0:
        merged = merge(current(spark, root, schema, epoch_id)).withColumn(EPOCH, F.lit(epoch_id).cast("bigint"))
        replace_parquet(merged, f"{root}_merged/version={epoch_id}")


def new_lines(batch: DataFrame, epoch_id: int, log_root: str, columns: list[Column | str]) -> DataFrame:
    """Lines of this micro-batch that no earlier micro-batch stored; stores them in the log and returns them.

    ``columns`` are the columns kept in the log besides the line key and the
    load day.  The result is read back from the log, so later steps of the
    micro-batch see exactly what was stored.
    """
    spark = batch.sparkSession
    day = utc_date("ingested_at")
    lines = batch.select(*LINE_KEY, *columns, day.alias("ingest_day"), month_start(day).alias("ingest_month"))
    days = [r[0] for r in lines.select("ingest_day").distinct().collect()]
    lines = dealt(lines, *LINE_KEY).distinct()
    if path_exists(spark, log_root) and days:
        months = sorted({d.replace(day=1) for d in days})
        logged = lines.schema.add(EPOCH, "long")
        prior = (
            spark.read.schema(logged)
            .parquet(log_root)
            .where((F.col(EPOCH) < epoch_id) & F.col("ingest_month").isin(months) & F.col("ingest_day").isin(days))
            .select(*LINE_KEY)
        )
        lines = lines.join(prior, list(LINE_KEY), "left_anti")
    write_epoch(lines.sortWithinPartitions("ingest_month", "ingest_day"), log_root, epoch_id, ["ingest_month"])
    return spark.read.schema(lines.schema).parquet(f"{log_root}/{EPOCH}={epoch_id}")


def clean_line_columns(study: Study = DEFAULT_STUDY) -> list[Column]:
    """Cleaned columns of an export line (the incremental table)."""
    return [
        F.col("store_id"),
        parse_day_first("date_text").alias("date"),
        F.col("bill_no"),
        F.col("sales_type"),
        canonical_amount("gross_amt", study.amount_limit).alias("gross_amt"),
        canonical_amount("gst_amt", study.amount_limit).alias("gst_amt"),
        canonical_amount("tot_amt", study.amount_limit).alias("total_amt"),
        F.col("ingested_at"),
    ]


def incremental_ingest_handler(output_dir: str, study: Study = DEFAULT_STUDY) -> Callable[[DataFrame, int], None]:
    """Micro-batch step: store new clean lines; copy lines with unparsable dates to the quarantine table."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        cols = clean_line_columns(study) + [F.col("date_text")]
        fresh = new_lines(batch, epoch_id, f"{output_dir}/lines", cols)
        bad = fresh.where(F.col("date_text").isNotNull() & F.col("date").isNull())
        write_epoch(bad.drop("ingest_day", "ingest_month"), f"{output_dir}/quarantine", epoch_id)

    return handle


def read_ingested(spark: SparkSession, output_dir: str) -> DataFrame:
    """The incremental clean table: one row per file line."""
    return stored(spark, f"{output_dir}/lines", INGESTED_SCHEMA).drop(EPOCH, "ingest_month")


def daily_handler(output_dir: str, study: Study = DEFAULT_STUDY, after: Callable[[DataFrame, int], None] | None = None):
    """Micro-batch step of the daily table: new lines, then what their bills add to each shop's days."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        cols = [
            F.col("store_id"),
            parse_day_first("date_text").alias("date"),
            canonical_amount("tot_amt", study.amount_limit).alias("amount"),
        ]
        fresh = new_lines(batch, epoch_id, f"{output_dir}/lines", cols)
        added = fresh.where(F.col("date").isNotNull()).groupBy("store_id", "date").agg(
            F.sum("amount").cast(SUM_TYPE).alias("revenue"),
            F.count(F.lit(1)).alias("bills"),
            F.count("amount").alias("amount_rows"),
        )
        root = f"{output_dir}/daily"
        write_epoch(added, root, epoch_id)
        if after is not None:
            after(current(batch.sparkSession, root, DAILY_SCHEMA, epoch_id), epoch_id)
        merge_now_and_then(batch.sparkSession, root, DAILY_SCHEMA, epoch_id, daily_totals)

    return handle


def daily_totals(added: DataFrame) -> DataFrame:
    """Each shop's days, summed over the micro-batches that added to them."""
    return added.groupBy("store_id", "date").agg(
        F.sum("revenue").cast(SUM_TYPE).alias("revenue"), F.sum("bills").alias("bills"), F.sum("amount_rows").alias("amount_rows")
    )


def read_daily_sales(spark: SparkSession, output_dir: str) -> DataFrame:
    """The per-shop daily sales table kept current by the stream."""
    daily = daily_totals(current(spark, f"{output_dir}/daily", DAILY_SCHEMA))
    return daily.select(
        "store_id",
        "date",
        F.col("revenue").cast("double").alias("daily_total_sales"),
        F.col("bills").alias("daily_transaction_count"),
        F.try_divide(F.col("revenue").cast("double"), F.col("amount_rows").cast("double")).alias("avg_bill_value"),
    )


def monitor_handler(output_dir: str, study: Study = DEFAULT_STUDY) -> Callable[[DataFrame, int], None]:
    """Micro-batch step of the per-file monitor: count this epoch's rows and new lines of each file."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        fresh = new_lines(batch, epoch_id, f"{output_dir}/lines", [])
        other_type = F.col("sales_type").isNotNull() & ~F.col("sales_type").isin(*study.payment_types)
        # A file has few load times, so this leaves few rows to sort for the file's first line.
        per_load = batch.groupBy("batch_id", "store_id", "ingested_at").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.coalesce(~is_day_first_date("date_text"), F.lit(True))).alias("bad_dates"),
            F.count_if(F.col("tot_amt").isNull()).alias("null_totals"),
            F.count_if(other_type).alias("other_types"),
            F.when(~F.bool_or(F.col("line_no").isNull()), F.min("line_no")).alias("line_no"),
        )
        counts = per_load.groupBy("batch_id").agg(
            *[F.sum(c).alias(c) for c in ("lines", "bad_dates", "null_totals", "other_types")],
            F.min(F.struct("ingested_at", "line_no", "store_id")).alias("first"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        new_per_file = fresh.groupBy("batch_id").agg(F.count(F.lit(1)).alias("distinct_lines"))
        root = f"{output_dir}/monitor"
        write_epoch(counts.join(new_per_file, "batch_id", "left"), root, epoch_id)
        merge_now_and_then(batch.sparkSession, root, MONITOR_SCHEMA, epoch_id, file_totals)

    return handle


def file_totals(counted: DataFrame) -> DataFrame:
    """Each file's counts, summed over the micro-batches that had lines of it."""
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("lines", "distinct_lines", "bad_dates", "null_totals", "other_types")]
    return counted.groupBy("batch_id").agg(*sums, F.min("first").alias("first"), F.max("last_ingested_at").alias("last_ingested_at"))


def read_monitor(spark: SparkSession, output_dir: str) -> DataFrame:
    """Counts of each export file over all micro-batches."""
    return file_totals(current(spark, f"{output_dir}/monitor", MONITOR_SCHEMA)).select(
        "batch_id",
        F.col("first.store_id").alias("store_id"),
        "lines",
        "distinct_lines",
        "bad_dates",
        "null_totals",
        "other_types",
        F.col("first.ingested_at").alias("first_ingested_at"),
        "last_ingested_at",
    )


def retention_handler(output_dir: str, study: Study = DEFAULT_STUDY) -> Callable[[DataFrame, int], None]:
    """Micro-batch step of the streaming retention: daily sales, then new figures for the shops they changed."""

    def update(added: DataFrame, epoch_id: int) -> None:
        changed = added.where(F.col(EPOCH) == epoch_id).select("store_id").distinct()
        days, root = added.join(changed, "store_id", "left_semi"), f"{output_dir}/retention"
        write_epoch(retention_by_shop(with_period(daily_totals(days), study)), root, epoch_id)
        merge_now_and_then(added.sparkSession, root, RETENTION_SCHEMA, epoch_id, newest_of_each_shop)

    return daily_handler(output_dir, study, after=update)


def newest_of_each_shop(rows: DataFrame) -> DataFrame:
    figures = [c for c in rows.columns if c != EPOCH]
    return rows.groupBy("store_id").agg(F.max_by(F.struct(*figures), EPOCH).alias("newest")).select("newest.*")


def read_retention(spark: SparkSession, output_dir: str) -> DataFrame:
    """Each shop's newest retention figures."""
    return newest_of_each_shop(current(spark, f"{output_dir}/retention", RETENTION_SCHEMA))
