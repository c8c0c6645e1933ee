"""Ledger and loan loads: clean, de-duplicated tables with a quarantine.

Each load reads with the declared schema, splits rows into accepted and
rejected (with a reason), and writes both with ``overwrite``: a rerun, or a
restart after a stopped run, replaces the previous output instead of adding to
it. Accepted ledger rows are partitioned by month of value date so as-of reads
prune whole months.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.text import is_bad_date_text, lenient_date
from ..operators.ledger import dedupe
from ..session import new_work_dir
from ..sources.tables import SCHEMAS, Tables

LOG = logging.getLogger(__name__)

BANK_COLUMNS = ["txn_id", "loan_id", "trans_date", "posted_at", "amt_paid", "amt_charged", "channel", "memo"]
ADJ_COLUMNS = ["adj_id", "business_id", "loan_id", "trans_date", "trans_type", "amt_paid", "amt_charged"]


def classify_bank(bank: DataFrame, loans: DataFrame) -> DataFrame:
    """Bank rows with ``reject_reason``, null when accepted.

    The loan lookup is a left join on the loan key set; adaptive execution
    broadcasts it when small and splits a hot loan's partition when not.
    """
    known = loans.select(F.col("loan_id").alias("known_loan")).distinct()
    x = bank.join(known, F.col("loan_id") == F.col("known_loan"), "left")
    reason = (F.when(F.col("loan_id").isNull(), "null loan_id")
              .when(F.col("known_loan").isNull(), "unknown loan_id"))
    return x.select(*BANK_COLUMNS, reason.alias("reject_reason"))


def classify_adjustments(adj: DataFrame) -> DataFrame:
    reason = (F.when(F.col("trans_type").isNull(), "null trans_type")
              .when(F.col("loan_id").isNull() & F.col("business_id").isNull(), "no owner"))
    return adj.select(*ADJ_COLUMNS, reason.alias("reject_reason"))


def parse_loans(loans: DataFrame) -> DataFrame:
    first, last = F.col("first_transaction"), F.col("last_transaction")
    return loans.select(
        "loan_id", lenient_date(first).alias("first_trans"), lenient_date(last).alias("last_trans"),
        (is_bad_date_text(first).cast("int") + is_bad_date_text(last).cast("int")).alias("bad_dates"))


def write_split(classified: DataFrame, columns: list[str], out_dir: str, name: str) -> None:
    """Write accepted rows by month and rejected rows with their reason, each row id once.

    The whole table is replaced, so a row that moved to another month or is now
    rejected leaves its old month. Both writes read the source: that costs less than to keep a copy of it.
    """
    key = columns[0]
    accepted = dedupe(classified.where(F.col("reject_reason").isNull()).select(*columns), key)
    # Rows of a month come together, in as many files as their size asks for.
    (accepted.withColumn("trans_month", F.trunc("trans_date", "month").cast("date")).hint("rebalance", "trans_month")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("trans_month").parquet(f"{out_dir}/{name}"))
    (dedupe(classified.where(F.col("reject_reason").isNotNull()), key).withColumn("rejected_at", F.current_timestamp())
     .write.mode("overwrite").parquet(f"{out_dir}/{name}_quarantine"))


def _load_ledger(classified: DataFrame, columns: list[str], out_dir: str | None, name: str) -> DataFrame:
    spark = classified.sparkSession
    out_dir = out_dir or new_work_dir(spark, "loads")
    write_split(classified, columns, out_dir, name)
    return spark.read.schema(SCHEMAS[name] + ", trans_month date").parquet(f"{out_dir}/{name}").select(*columns)


def bank_transactions_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write bank rows of known loans to ``out_dir``, the others to its quarantine, and return the former.

    Without ``out_dir`` they go to a new folder in the shared work folder; so do the other loads.
    """
    t = Tables(spark, base_dir)
    return _load_ledger(classify_bank(t.bank_transactions, t.loans), BANK_COLUMNS, out_dir, "bank_transactions")


def adjustments_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write adjustments with a type and an owner, and the others to the quarantine; return the former."""
    return _load_ledger(classify_adjustments(Tables(spark, base_dir).adjustments), ADJ_COLUMNS, out_dir, "adjustments")


def loans_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the loans' parsed dates and return them; the log tells how many loans have a date that is none."""
    path = f"{out_dir or new_work_dir(spark, 'loads')}/loans_parsed"
    seen = Observation()
    parse_loans(Tables(spark, base_dir).loans).observe(seen, F.count_if(F.col("bad_dates") > 0).alias("bad")).write.mode("overwrite").parquet(path)
    LOG.info("%d loans have dates that cannot be read", seen.get["bad"])
    return spark.read.parquet(path)
