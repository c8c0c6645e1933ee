"""Monthly ledger totals kept between runs. The ledger rows are made up for the tests."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import ledger as L
from ledgerline.plans import delinquency as D
from ledgerline.plans import month_totals as M
from ledgerline.session import new_work_dir
from ledgerline.sources import sinks
from ledgerline.sources.tables import Tables

SCHEMA = "txn_id long, loan_id long, trans_date date, posted_at timestamp_ntz, amt_paid decimal(18,2), amt_charged decimal(18,2)"


def row(txn, loan, value, posted, paid, charged=None):
    return txn, loan, dt.date.fromisoformat(value), dt.datetime.fromisoformat(posted), paid, charged


ROWS = [row(1, 7, "2020-01-31", "2020-01-31T23:59:59", 10), row(1, 7, "2020-01-31", "2020-01-31T23:59:59", 10),
        row(2, 7, "2020-02-01", "2020-02-01T00:00:00", 5, 1), row(3, 7, "2020-02-20", "2020-02-21T08:00:00", None, None),
        row(4, 8, "2020-01-02", "2020-02-25T08:00:00", 3), row(5, None, "2020-01-02", "2020-01-02T08:00:00", 99),
        row(6, 9, "2019-12-30", "2020-01-02T08:00:00", 2)]


def table(spark):
    folder = new_work_dir(spark, "test-totals")
    return f"totals_{uuid.uuid4().hex[:8]}", f"{folder}/totals"


def state(df):
    return sorted((r.loan_id, r.month.isoformat()[:7], r.txns, r.first_date.isoformat(), float(r.paid), float(r.charged)) for r in df.collect())


def test_late_row_changes_only_its_month(spark, monkeypatch):
    from decimal import Decimal

    rows = [tuple(Decimal(v) if i > 3 and v is not None else v for i, v in enumerate(r)) for r in ROWS]
    bank = spark.createDataFrame(rows, SCHEMA)
    name, place = table(spark)
    january = [(7, "2020-01", 1, "2020-01-31", 10.0, 0.0), (9, "2019-12", 1, "2019-12-30", 2.0, 0.0)]
    assert state(M.update_month_totals(spark, bank, "2020-01-31", name, place)) == january
    written = []
    monkeypatch.setattr(M, "replace_slices", lambda s, n, df, l, months, c: (written.append(months), sinks.replace_slices(s, n, df, l, months, c)))
    february = [(7, "2020-02", 2, "2020-02-01", 5.0, 1.0)]
    assert state(M.update_month_totals(spark, bank, "2020-02-24", name, place)) == sorted(january + february)
    late = [(8, "2020-01", 1, "2020-01-02", 3.0, 0.0)]
    assert state(M.update_month_totals(spark, bank, "2020-02-25", name, place)) == sorted(january + february + late)
    assert written == [[dt.date(2020, 2, 1)], [dt.date(2020, 1, 1)]]
    # The same day again changes nothing; an earlier day takes later rows out, whole months included.
    M.update_month_totals(spark, bank, "2020-02-25", name, place)
    assert len(written) == 2
    assert state(M.update_month_totals(spark, bank, "2020-01-31", name, place)) == january
    assert state(M.update_month_totals(spark, bank.limit(0), "2020-01-31", *table(spark))) == []


def test_stopped_run_is_repaired(spark, monkeypatch):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    bank = Tables(spark, base).bank_transactions
    name, place = table(spark)
    M.update_month_totals(spark, bank, "2020-06-30", name, place)

    def stop(spark_, name_, df, location, months, column):
        sinks.replace_slices(spark_, name_, df.where(F.col(column) == months[-1]), location, months[-1:], column)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(M, "replace_slices", stop)
        with pytest.raises(RuntimeError):
            M.update_month_totals(spark, bank, "2020-08-20", name, place)
    got = M.update_month_totals(spark, bank, "2020-07-10", name, place)
    want = M.month_totals(bank.where("posted_at < '2020-07-11'"))
    assert state(got) == state(want) and state(want)


def test_daily_snapshot_reads_no_old_ledger_month(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    t = Tables(spark, base)
    name, place = table(spark)
    M.update_month_totals(spark, t.bank_transactions, "2020-08-12", name, place)
    # The months that no row was posted to since then are taken away; the result must stay.
    day = t.bank_transactions.where("posted_at >= '2020-08-13' and posted_at < '2020-08-15'")
    oldest = day.agg(F.trunc(F.min("trans_date"), "month")).first()[0]
    short = t.bank_transactions.where(F.col("trans_date") >= oldest)
    assert 0 < short.count() < t.bank_transactions.count()
    totals = M.update_month_totals(spark, short, "2020-08-14", name, place)
    bank = M.ledger_from_totals(totals, short, "2020-08-14", "2020-08-14")
    got = D.snapshot(spark, t.loans, bank, t.adjustments, "2020-08-14")
    want = D.snapshot(spark, t.loans, t.bank_transactions.where("posted_at < '2020-08-15'"), t.adjustments, "2020-08-14")
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) and got.count()
    net = L.paid_to_date(t.bank_transactions, t.adjustments, "2020-07-31").agg(F.sum("bank_net")).first()[0]
    whole = M.loan_month_totals(spark, base).where("month < '2020-08-01'").agg(F.sum(F.col("paid") - F.col("charged"))).first()[0]
    assert net == whole


def test_load_keeps_totals_beside_its_snapshots(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder, name = new_work_dir(spark, "test-load-totals"), f"snap_{uuid.uuid4().hex[:8]}"
    for run_date in ("2020-08-17", "2020-08-18"):
        got = D.load_snapshot(spark, base, "daily", run_date, name, f"{folder}/s", totals=f"{name}_totals")
    t = Tables(spark, base)
    want = D.snapshot(spark, t.loans, t.bank_transactions.where("posted_at < '2020-08-19'"), t.adjustments, got.first()["date"])
    assert sorted(map(str, got.select(want.columns).collect())) == sorted(map(str, want.collect()))
