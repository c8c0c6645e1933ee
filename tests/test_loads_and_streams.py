"""Snapshot slices, backfill restarts, ledger loads and streams: reruns and restarts
must neither lose nor repeat rows."""

import datetime as dt
import decimal
import os
import uuid

from pyspark.sql import functions as F

from ledgerline.plans import delinquency as D
from ledgerline.plans import loads
from ledgerline.session import new_work_dir
from ledgerline.streaming import ledger_streams as ST


def _base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _deliver(spark, folder, name, *files):
    """Add Parquet files with these rows to a table."""
    from ledgerline.sources.tables import SCHEMAS

    for rows in files:
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def _bank_row(txn_id, loan_id, paid, day=3):
    return (txn_id, loan_id, dt.date(2020, 8, day), dt.datetime(2020, 8, day), decimal.Decimal(paid), None, "ACH", None)


def _batches(query):
    return sum(p.numInputRows > 0 for p in query.recentProgress)


def test_upload_type_is_checked(spark):
    import pytest

    with pytest.raises(ValueError):
        D.load_snapshot(spark, _base(), "weekly", dt.date(2020, 8, 18), "t_x", "/nonexistent")


def test_daily_slice_replaced_on_rerun(spark):
    work = new_work_dir(spark, "test-snap")
    table = f"snap_{uuid.uuid4().hex[:8]}"
    first = D.load_snapshot(spark, _base(), "daily", dt.date(2020, 8, 18), table, f"{work}/snap").count()
    again = D.load_snapshot(spark, _base(), "daily", dt.date(2020, 8, 18), table, f"{work}/snap").count()
    assert first == again > 0
    assert spark.table(table).count() == first
    hist = D.load_snapshot(spark, _base(), "historical", dt.date(2020, 8, 18), f"{table}_h", f"{work}/hist")
    assert hist.select("date").distinct().collect()[0].date == dt.date(2020, 8, 1)


def test_snapshot_loads_return_what_they_computed(spark):
    work, name = new_work_dir(spark, "test-snapshots"), f"kept_{uuid.uuid4().hex[:8]}"
    dates = [dt.date(2020, 7, 31), dt.date(2020, 8, 14)]
    for load, compute, labels, args in [
            (D.daily_snapshot_load, D.delinquency_snapshot_daily, dates[1:], ()),
            (D.historical_snapshot_load, D.delinquency_snapshot_historical, [dt.date(2020, 8, 1)], ()),
            (D.snapshot_series_load, D.delinquency_snapshot_backfill, dates, (dates,))]:
        got, want = load(spark, _base(), *args, name, f"{work}/s") if args else load(spark, _base(), table=name, location=f"{work}/s"), compute(spark, _base(), *args)
        assert got.columns == want.columns and {r.date for r in got.select("date").distinct().collect()} == set(labels)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert {r.date for r in spark.table(name).select("date").distinct().collect()} == {*dates, dt.date(2020, 8, 1)}


def test_empty_result_replaces_slice(spark):
    from ledgerline.sources.sinks import replace_slice

    work = new_work_dir(spark, "test-empty")
    table = f"slices_{uuid.uuid4().hex[:8]}"
    rows = spark.createDataFrame([(1, dt.date(2020, 1, 2)), (2, dt.date(2020, 1, 2)), (3, dt.date(2020, 1, 3))],
                                 "v long, date date")
    replace_slice(spark, table, rows.where(F.col("date") == dt.date(2020, 1, 2)), f"{work}/t", dt.date(2020, 1, 2))
    replace_slice(spark, table, rows.where(F.col("date") == dt.date(2020, 1, 3)), f"{work}/t", dt.date(2020, 1, 3))
    assert spark.table(table).count() == 3
    replace_slice(spark, table, rows.where(F.lit(False)), f"{work}/t", dt.date(2020, 1, 2))
    left = spark.table(table).collect()
    assert [(r.v, r.date) for r in left] == [(3, dt.date(2020, 1, 3))]


def test_backfill_restart_does_only_missing_dates(spark):
    work = new_work_dir(spark, "test-backfill")
    table = f"series_{uuid.uuid4().hex[:8]}"
    dates = [dt.date(2020, 7, 15), dt.date(2020, 7, 31), dt.date(2020, 8, 14)]
    assert D.backfill_snapshots(spark, _base(), dates[:2], table, f"{work}/s") == dates[:2]
    # A rerun after a stop skips the finished slices and writes only the new date.
    assert D.backfill_snapshots(spark, _base(), dates, table, f"{work}/s") == dates[2:]
    got = spark.table(table).groupBy("date").count().collect()
    want = D.delinquency_snapshot_backfill(spark, _base(), dates).groupBy("date").count().collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
    # Replacing a date keeps one copy of each row.
    D.backfill_snapshots(spark, _base(), dates[:1], table, f"{work}/s", replace=True)
    assert spark.table(table).count() == sum(r[1] for r in want)


def test_bank_load_quarantines_and_is_idempotent(spark):
    out = new_work_dir(spark, "test-load")
    first = loads.bank_transactions_load(spark, _base(), out)
    n = first.count()
    again = loads.bank_transactions_load(spark, _base(), out)
    assert again.count() == n == again.select("txn_id").distinct().count()
    q = spark.read.parquet(f"{out}/bank_transactions_quarantine")
    assert q.where(F.col("reject_reason").isNull()).count() == 0
    assert sorted(r.reject_reason for r in q.select("reject_reason").distinct().collect()) == [
        "null loan_id", "unknown loan_id"]


def test_other_loads_write_what_they_return(spark, caplog):
    out = new_work_dir(spark, "test-loads")
    for _ in range(2):
        adjustments = loads.adjustments_load(spark, _base(), out)
        with caplog.at_level("INFO"):
            loans = loads.loans_load(spark, _base(), out)
    raw = spark.read.parquet(f"{_base()}/adjustments.parquet").dropDuplicates(["adj_id"])
    good = raw.where("trans_type is not null and (loan_id is not null or business_id is not null)")
    assert sorted(map(str, adjustments.collect())) == sorted(map(str, good.select(adjustments.columns).collect()))
    assert spark.read.parquet(f"{out}/adjustments_quarantine").count() == raw.count() - good.count() > 0
    bad = loans.where("bad_dates > 0").count()
    assert bad > 0 and f"{bad} loans" in caplog.text


def test_bank_stream_restart_neither_loses_nor_repeats(spark):
    base = _base()
    work = new_work_dir(spark, "test-stream")
    loans = spark.read.parquet(f"{base}/loans.parquet")
    ST.ingest_bank_stream(spark, base, loans, work, f"{work}/_cp")
    # Restarting on the same checkpoint finds no new input and writes nothing more.
    ST.ingest_bank_stream(spark, base, loans, work, f"{work}/_cp")
    # A fresh checkpoint replays everything; the anti-join keeps the table unchanged.
    ST.ingest_bank_stream(spark, base, loans, work, f"{work}/_cp2")
    got = spark.read.parquet(f"{work}/bank_transactions").drop("trans_month")
    want = loads.bank_transactions_load(spark, base)
    assert got.count() == want.count() == got.select("txn_id").distinct().count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_bank_stream_takes_waiting_files_in_one_batch(spark):
    work = new_work_dir(spark, "test-files")
    loans = spark.createDataFrame([(7,), (8,)], "loan_id long")
    _deliver(spark, work, "bank_transactions", [_bank_row(1, 7, 10), _bank_row(2, 99, 10)], [_bank_row(1, 7, 10), _bank_row(3, None, 10)],
             [_bank_row(4, 8, 10, day=31)])
    assert _batches(ST.ingest_bank_stream(spark, work, loans, f"{work}/out", f"{work}/_cp")) == 1
    # Later files repeat rows of earlier ones, accepted and rejected, and bring one that is late.
    _deliver(spark, work, "bank_transactions", [_bank_row(4, 8, 10, day=31), _bank_row(2, 99, 10)], [_bank_row(5, 7, 10, day=1)])
    assert _batches(ST.ingest_bank_stream(spark, work, loans, f"{work}/out", f"{work}/_cp")) == 1
    assert sorted(r.txn_id for r in spark.read.parquet(f"{work}/out/bank_transactions").collect()) == [1, 4, 5]
    rejected = spark.read.parquet(f"{work}/out/bank_transactions_quarantine").collect()
    assert sorted((r.txn_id, r.reject_reason) for r in rejected) == [(2, "unknown loan_id"), (3, "null loan_id")]


def test_paid_stream_equals_batch(spark):
    base = _base()
    got = sorted(map(tuple, ST.paid_to_date_stream(spark, base).collect()))
    want = sorted(map(tuple, D.loan_paid_to_date(spark, base).collect()))
    assert got == want


def test_paid_stream_takes_waiting_files_in_one_batch(spark):
    work, name = new_work_dir(spark, "test-files"), f"paid_{uuid.uuid4().hex[:8]}"
    before = {key: spark.conf.get(key, None) for key in ST.STATE_ON_DISK}
    _deliver(spark, work, "bank_transactions", [_bank_row(1, 7, 10)], [_bank_row(1, 7, 10), _bank_row(2, 8, 5)], [_bank_row(3, 7, 1)])
    _deliver(spark, work, "adjustments", [(1, 70, 7, dt.date(2020, 8, 3), 12, decimal.Decimal(2), None)])
    out = (name, f"{work}/out", f"{work}/_cp")
    assert _batches(ST.paid_totals_stream(spark, work, "2020-08-14", *out)) == 1
    assert sorted((r.loan_id, r.paid_amt_to_date) for r in spark.table(name).collect()) == [(7, 13), (8, 5)]
    # After a restart, copies of counted rows change nothing and late rows reach their loan.
    _deliver(spark, work, "bank_transactions", [_bank_row(2, 8, 5)], [_bank_row(4, 8, 3, day=1)])
    assert _batches(ST.paid_totals_stream(spark, work, "2020-08-14", *out)) == 1
    assert sorted((r.loan_id, r.paid_amt_to_date) for r in spark.table(name).collect()) == [(7, 13), (8, 8)]
    assert {key: spark.conf.get(key, None) for key in ST.STATE_ON_DISK} == before


def test_application_count_stream_equals_batch(spark):
    from ledgerline.sources.tables import Tables

    base = _base()
    t = Tables(spark, base)
    got = sorted(map(tuple, ST.daily_application_counts_stream(spark, base).collect()))
    want = sorted(map(tuple, ST.application_counts(t.applications, t.accounts, t.industries).collect()))
    assert got == want and got


def test_application_counts_take_waiting_files_in_one_batch(spark):
    work, name = new_work_dir(spark, "test-files"), f"counts_{uuid.uuid4().hex[:8]}"
    _deliver(spark, work, "accounts", [(1, None, 11, None, None, None), (2, None, 12, None, None, None)])
    _deliver(spark, work, "industries", [(11, 1, 5, "a", "b"), (12, 1, 6, "a", "c")])

    def application(app_id, acct_id, day):
        return (app_id, acct_id, None, None, None, dt.datetime(2020, 8, day, 9), *[None] * 8)

    _deliver(spark, work, "applications", [application(1, 1, 3)], [application(2, 1, 3), application(3, 9, 3)], [application(4, 2, 4)])
    out = (name, f"{work}/out", f"{work}/_cp")
    assert _batches(ST.application_count_stream(spark, work, *out)) == 1
    _deliver(spark, work, "applications", [application(5, 2, 3)], [application(6, 1, 3)])
    assert _batches(ST.application_count_stream(spark, work, *out)) == 1
    assert sorted(map(tuple, spark.table(name).collect())) == [
        (dt.date(2020, 8, 3), 5, 3), (dt.date(2020, 8, 3), 6, 1), (dt.date(2020, 8, 4), 6, 1)]


def test_application_counts_do_not_broadcast_accounts(spark, capsys):
    from ledgerline.sources.tables import Tables

    t = Tables(spark, _base())
    ST.application_counts(t.applications, t.accounts, t.industries).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [acct_id" in line]
    assert len(joins) == 1 and "SortMergeJoin" in joins[0]


def test_roll_rates_conserve_loans(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    frm, to = dt.date(2020, 7, 15), dt.date(2020, 8, 14)
    rolls = D.delinquency_roll_rates(spark, base, frm, to).collect()
    start = D.delinquency_snapshot_daily(spark, base, frm)
    assert sum(r.loans for r in rolls) == start.count()
    by_band = {r.from_band: 0 for r in rolls}
    for r in rolls:
        by_band[r.from_band] += r.loans
    counts = {r.bins_delinquency: r["count"] for r in start.groupBy("bins_delinquency").count().collect()}
    assert by_band == counts
    still = {r.loan_id for r in D.delinquency_snapshot_daily(spark, base, to).collect()}
    gone = start.where(~F.col("loan_id").isin(list(still))).count()
    assert sum(r.loans for r in rolls if r.to_band == "inactive") == gone
