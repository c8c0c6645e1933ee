"""Structured Streaming ingestion of the ledgers and running totals.

* ``ingest_bank_stream`` appends accepted bank rows to the clean payments table
  and rejected rows to a quarantine. Each micro-batch is de-duplicated and then
  anti-joined on txn_id against what is already written, so a batch
  replayed after a restart adds nothing twice; the checkpoint records progress.
  Rows are never dropped for lateness: there is no watermark on value date.
* ``paid_to_date_stream`` keeps per-loan paid-to-date totals in the state store.
  Row ids are de-duplicated in state (copies can arrive in different batches),
  which lies on disk as it grows with the ledger, and the aggregate emits
  complete totals, which replace the published ones.
* ``application_count_stream`` keeps per-day, per-industry application counts.

Streams run with ``availableNow`` to process everything present and stop, or
with a processing-time trigger to run continuously.
"""

from __future__ import annotations

import datetime as dt
import os
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ledger import PAID, adjustments_kept, dedupe, net, to_date
from ..plans.loads import BANK_COLUMNS, classify_bank
from ..session import new_work_dir
from ..sources.sinks import publish
from ..sources.tables import SCHEMAS, Tables, table_path


# State that grows with the ledger lies on the executors' disks, with a bounded share of it in memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",  # counting them reads each key once more
}


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Streams that start inside keep their state on disk; the session's own settings come back afterwards."""
    before = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    for key, value in STATE_ON_DISK.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _run(writer, available_now: bool = True, timeout_s: float | None = None):
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout_s)
        if query.exception() is not None:
            raise query.exception()
    return query


def _stream(spark: SparkSession, base_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table's files; new files under the table path arrive as new batches.

    A batch takes all files that wait, or ``files_per_trigger`` of them."""
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if os.path.isfile(path):
        # A single-file table: watch its folder and pick the file by name.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _ensure_empty(spark: SparkSession, schema: str, path: str, partition_col: str | None = None) -> None:
    empty = spark.createDataFrame([], schema)
    writer = empty.write.mode("ignore")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)


def ingest_bank_stream(spark: SparkSession, source_dir: str, loans: DataFrame, out_dir: str,
                       checkpoint_dir: str, available_now: bool = True, files_per_trigger: int | None = None):
    """Stream bank rows into ``out_dir/bank_transactions`` (partitioned by month
    of value date) and ``out_dir/bank_transactions_quarantine``.

    A batch holds all files that wait, or ``files_per_trigger`` of them, and reads back only the months it has rows for."""
    target, quarantine = f"{out_dir}/bank_transactions", f"{out_dir}/bank_transactions_quarantine"
    target_schema = SCHEMAS["bank_transactions"] + ", trans_month date"
    quarantine_schema = SCHEMAS["bank_transactions"] + ", reject_reason string, trans_month date"
    _ensure_empty(spark, target_schema, target, "trans_month")
    _ensure_empty(spark, quarantine_schema, quarantine, "trans_month")
    month = F.trunc("trans_date", "month").cast("date").alias("trans_month")

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        months = [r["trans_month"] for r in batch.select(month).distinct().collect()]
        rows = classify_bank(batch, loans).select("*", month)

        def append(new: DataFrame, path: str, schema: str) -> None:
            done = spark.read.schema(schema).parquet(path).where(F.col("trans_month").isin(months)).select("txn_id")
            # Rows of a month come together, so that a batch adds few files to it.
            (dedupe(new, "txn_id").join(done, "txn_id", "left_anti").hint("rebalance", "trans_month")
             .write.mode("append").partitionBy("trans_month").parquet(path))

        append(rows.where(F.col("reject_reason").isNull()).drop("reject_reason"), target, target_schema)
        append(rows.where(F.col("reject_reason").isNotNull()), quarantine, quarantine_schema)

    writer = (_stream(spark, source_dir, "bank_transactions", files_per_trigger).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    return _run(writer, available_now)


def _ledger_rows(bank: DataFrame, adj: DataFrame, as_of: dt.date) -> DataFrame:
    """Both ledgers in one shape: source, row id, loan and the row's net amount."""
    b = bank.where(F.col("loan_id").isNotNull() & (F.col("trans_date") <= F.lit(as_of))).select(
        F.lit("bank").alias("src"), F.col("txn_id").alias("row_id"), "loan_id",
        net(F.col("amt_paid"), F.col("amt_charged")).cast(PAID).alias("amount"))
    a = adj.where(F.col("loan_id").isNotNull() & (F.col("trans_date") <= F.lit(as_of)) & adjustments_kept(adj)).select(
        F.lit("adj").alias("src"), F.col("adj_id").alias("row_id"), "loan_id",
        net(F.col("amt_paid"), F.col("amt_charged")).cast(PAID).alias("amount"))
    return b.unionByName(a)


def running_paid_totals(rows: DataFrame) -> DataFrame:
    deduped = rows.dropDuplicates(["src", "row_id"])
    g = deduped.groupBy("loan_id").agg(
        F.sum(F.when(F.col("src") == "bank", F.col("amount")).otherwise(F.lit(0))).cast(PAID).alias("bank_net"),
        F.sum(F.when(F.col("src") == "adj", F.col("amount")).otherwise(F.lit(0))).cast(PAID).alias("adj_net"))
    return g.withColumn("paid_amt_to_date", (F.col("bank_net") + F.col("adj_net")).cast(PAID))


def paid_totals_stream(spark: SparkSession, source_dir: str, as_of, name: str, location: str, checkpoint_dir: str,
                       available_now: bool = True):
    """Publish what each loan has paid so far as ``name``, anew after every batch."""
    rows = _ledger_rows(_stream(spark, source_dir, "bank_transactions"),
                        _stream(spark, source_dir, "adjustments"), to_date(as_of))

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        publish(batch, name, location)

    writer = (running_paid_totals(rows).writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    with _state_on_disk(spark):
        return _run(writer, available_now)


def application_counts(apps: DataFrame, accounts: DataFrame, industries: DataFrame) -> DataFrame:
    # Accounts grow with the business: they are shuffled and never pass through the driver, as a broadcast would.
    x = (apps.join(accounts.select("acct_id", "industry_id").hint("merge"), "acct_id")
         .join(industries.select("industry4", "industry2"), F.col("industry_id") == F.col("industry4")))
    return x.groupBy(F.to_date("application_date").alias("app_day"), "industry2").agg(
        F.count(F.lit(1)).alias("applications"))


def application_count_stream(spark: SparkSession, source_dir: str, name: str, location: str, checkpoint_dir: str,
                             available_now: bool = True):
    """Publish applications per day and industry as ``name``, anew after every batch."""
    t = Tables(spark, source_dir)
    counts = application_counts(_stream(spark, source_dir, "applications"), t.accounts, t.industries)

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        publish(batch, name, location)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    return _run(writer, available_now)


# ---------------------------------------------------------------- query forms: run to completion


def bank_ledger_stream_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the whole bank ledger into a fresh clean table and return it."""
    work = new_work_dir(spark, "bank-stream")
    ingest_bank_stream(spark, base_dir, Tables(spark, base_dir).loans, work, f"{work}/_checkpoint")
    return spark.read.schema(SCHEMAS["bank_transactions"] + ", trans_month date").parquet(
        f"{work}/bank_transactions").select(*BANK_COLUMNS)


def _published(spark: SparkSession, label: str, schema: str, run) -> DataFrame:
    """Run a stream that publishes its result in a new folder, and return the result; it is empty without input."""
    work = new_work_dir(spark, label)
    name = work.rsplit("/", 1)[-1].replace("-", "_")
    publish(spark.createDataFrame([], schema), name, f"{work}/result")
    run(name, f"{work}/result", f"{work}/_checkpoint")
    return spark.table(name)


def paid_to_date_stream(spark: SparkSession, base_dir: str, as_of=dt.date(2020, 8, 14)) -> DataFrame:
    schema = "loan_id bigint, bank_net decimal(38,4), adj_net decimal(38,4), paid_amt_to_date decimal(38,4)"
    return _published(spark, "paid-stream", schema, lambda *out: paid_totals_stream(spark, base_dir, as_of, *out))


def daily_application_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return _published(spark, "app-stream", "app_day date, industry2 int, applications bigint",
                      lambda *out: application_count_stream(spark, base_dir, *out))
