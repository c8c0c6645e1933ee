"""Publishing reports, collections per channel, and loads that run again on changed rows."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators import ledger
from ledgerline.plans import loads
from ledgerline.session import new_work_dir
from ledgerline.sources.tables import SCHEMAS


def _bank(spark, rows):
    day = dt.datetime(2020, 1, 1)
    return spark.createDataFrame([(i, loan, date, day, paid, charged, channel, None) for i, loan, date, paid, charged, channel in rows],
                                 SCHEMAS["bank_transactions"])


def test_reload_moves_rows_between_months_and_to_quarantine(spark):
    # Made-up ledger rows: the second delivery corrects a date and withdraws a loan.
    jan, feb = dt.date(2020, 1, 5), dt.date(2020, 2, 5)
    loans = spark.createDataFrame([(1,)], "loan_id long")
    out = new_work_dir(spark, "test-reload")
    one = Decimal("1.00")
    for rows in ([(1, 1, jan, one, None, "ACH"), (2, 1, jan, one, None, "ACH")], [(1, 1, feb, one, None, "ACH"), (2, 9, jan, one, None, "ACH")]):
        loads.write_split(loads.classify_bank(_bank(spark, rows), loans), loads.BANK_COLUMNS, out, "bank")
    assert [(r.txn_id, r.trans_date) for r in spark.read.parquet(f"{out}/bank").collect()] == [(1, feb)]
    assert [r.txn_id for r in spark.read.parquet(f"{out}/bank_quarantine").collect()] == [2]


def test_collections_by_channel_worked_by_hand(spark):
    d = dt.date
    rows = [(1, 5, d(2020, 3, 1), Decimal("10.00"), None, "ACH"), (1, 5, d(2020, 3, 1), Decimal("10.00"), None, "ACH"),
            (2, 6, d(2020, 3, 31), None, Decimal("2.50"), "ACH"), (3, 5, d(2020, 3, 9), Decimal("4.00"), Decimal("0.00"), "ach"),
            (4, None, d(2020, 3, 9), Decimal("4.00"), None, "ACH"), (5, 5, d(2020, 4, 2), Decimal("4.00"), None, "ACH")]
    got = {tuple(r) for r in ledger.collections_by_channel(_bank(spark, rows), dt.date(2020, 4, 1)).collect()}
    assert got == {(d(2020, 3, 1), "ACH", 2, 2, Decimal("10.00"), Decimal("2.50"), 1, Decimal("7.50")),
                   (d(2020, 3, 1), "ach", 1, 1, Decimal("4.00"), Decimal("0.00"), 0, Decimal("4.00"))}


def test_readers_find_a_whole_report_while_it_is_replaced(spark):
    from ledgerline.sources.sinks import publish

    folder, name = new_work_dir(spark, "test-publish"), "report_replaced_test"
    publish(spark.range(3), name, folder)
    reader = spark.table(name)

    def fail(batches):
        yield from batches
        raise RuntimeError("stopped")

    try:
        publish(spark.range(9).mapInArrow(fail, "id long"), name, folder)
    except Exception as stopped:
        assert "stopped" in str(stopped)
    assert spark.table(name).count() == 3
    publish(spark.range(5).withColumn("more", F.lit(1)), name, folder)
    assert spark.table(name).count() == 5 and spark.table(name).columns == ["id", "more"] and reader.count() == 3
