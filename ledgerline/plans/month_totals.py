"""Bank totals per loan and month, kept between runs so that daily reports leave old ledger months alone."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ledger import dedupe, to_date
from ..session import new_work_dir
from ..sources.sinks import ensure_partitioned_table, replace_slices, slices_present
from ..sources.tables import Tables

_DAY = dt.timedelta(days=1)


def month_totals(bank: DataFrame) -> DataFrame:
    """Rows, first value date, amounts paid and charged per loan and calendar month; copies of a row count once."""
    rows = dedupe(bank.where("loan_id is not null").select("txn_id", "loan_id", "trans_date", "amt_paid", "amt_charged"), "txn_id")
    return rows.groupBy("loan_id", F.trunc("trans_date", "month").cast("date").alias("month")).agg(
        F.count("*").alias("txns"), F.min("trans_date").alias("first_date"),
        F.coalesce(F.sum("amt_paid"), F.lit(0)).cast("decimal(38,2)").alias("paid"),
        F.coalesce(F.sum("amt_charged"), F.lit(0)).cast("decimal(38,2)").alias("charged"))


def _posted(after: dt.date | None, through: dt.date) -> Column:
    """Rows posted after the end of one day and by the end of another."""
    by = F.col("posted_at") < F.lit(dt.datetime.combine(through + _DAY, dt.time())).cast("timestamp_ntz")
    return by if after is None else by & (F.col("posted_at") >= F.lit(dt.datetime.combine(after + _DAY, dt.time())).cast("timestamp_ntz"))


def _in_months(months: Iterable[dt.date]) -> Column:
    """Value dates in any of ``months``, as ranges that file statistics can rule out."""
    ranges: list[list[dt.date]] = []
    for month in sorted(months):
        after = (month + 31 * _DAY).replace(day=1)
        if ranges and ranges[-1][1] == month:
            ranges[-1][1] = after
        else:
            ranges.append([month, after])
    found = F.lit(False)
    for start, end in ranges:
        found = found | ((F.col("trans_date") >= F.lit(start)) & (F.col("trans_date") < F.lit(end)))
    return found


def update_month_totals(spark: SparkSession, bank: DataFrame, run_date, table: str, location: str) -> DataFrame:
    """Bring ``table`` to the state of the ledger at the end of ``run_date``, and return it.

    Only months with rows posted since the last run are computed again and replaced; a run
    for an earlier date takes later rows out in the same way. ``<table>_runs`` notes each run
    before and after its work, so that the next one repairs what a stopped run left half done.
    """
    run_date = to_date(run_date)
    runs = f"{table}_runs"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {runs} (run long, run_date date, done boolean) USING parquet LOCATION '{location}_runs'")
    ensure_partitioned_table(spark, table, month_totals(bank), location, "month")
    log = spark.table(runs)
    finished = log.where("done").agg(F.coalesce(F.max("run"), F.lit(0))).first()[0]
    since = log.where(F.col("run") >= finished).collect()
    days = [r["run_date"] for r in since] + [run_date]
    # Months that differ between any of the states that the table may be in and the wanted one.
    changed = _posted(min(days), max(days)) if finished else _posted(None, run_date)
    months = {r[0] for r in bank.where("loan_id is not null and trans_date is not null").where(changed)
              .select(F.trunc("trans_date", "month").cast("date")).distinct().collect()}
    if not finished:
        months |= slices_present(spark, table, "month")
    if len(set(days)) > 1 or not finished:
        run = max((r["run"] for r in since), default=0) + 1
        _note(spark, runs, run, run_date, False)
        if months:
            totals = month_totals(bank.where(_in_months(months) & _posted(None, run_date)))
            replace_slices(spark, table, totals.hint("rebalance", "month"), location, sorted(months), "month")
        _note(spark, runs, run, run_date, True)
    return spark.table(table).select("loan_id", "month", "txns", "first_date", "paid", "charged")


def _note(spark: SparkSession, runs: str, run: int, run_date: dt.date, done: bool) -> None:
    spark.sql(f"INSERT INTO {runs} VALUES ({run}, DATE'{run_date.isoformat()}', {done})")


def ledger_from_totals(totals: DataFrame, bank: DataFrame, report_date, posted_through) -> DataFrame:
    """Bank rows for reports from ``report_date`` on, with one row per loan for each month before that date's.

    The ledger itself is read from the report date's month on, as posted by the end of
    ``posted_through``, which must be the last run of ``totals``.
    """
    start = to_date(report_date).replace(day=1)
    recent = bank.where((F.col("trans_date") >= F.lit(start)) & _posted(None, to_date(posted_through)))
    recent = dedupe(recent.select("txn_id", "loan_id", "trans_date", "amt_paid", "amt_charged"), "txn_id").drop("txn_id")
    return totals.where(F.col("month") < F.lit(start)).select(
        "loan_id", F.col("first_date").alias("trans_date"), F.col("paid").alias("amt_paid"),
        F.col("charged").alias("amt_charged")).unionByName(recent)


def loan_month_totals(spark: SparkSession, base_dir: str, run_date=None, table: str | None = None,
                      location: str | None = None) -> DataFrame:
    """Monthly bank totals per loan from rows posted by the end of ``run_date``, by default the last day with any.

    Pass the same ``table`` and ``location`` in every run to have only changed months computed again.
    Without them the totals are built anew in the shared work folder.
    """
    bank = Tables(spark, base_dir).bank_transactions
    if run_date is None:
        run_date = bank.agg(F.to_date(F.max("posted_at"))).first()[0] or dt.date(1970, 1, 1)
    location = location or f"{new_work_dir(spark, 'month_totals')}/totals"
    return update_month_totals(spark, bank, run_date, table or location.split("/")[-2].replace("-", "_"), location)
