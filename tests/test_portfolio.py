"""Portfolio reports: cases worked by hand, direct computations, and sums that must agree with other reports."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.calendar import report_as_of_py
from ledgerline.plans import delinquency, portfolio, sales
from ledgerline.sources.tables import SCHEMAS, Tables

D = dt.date
AS_OF = D(2020, 8, 14)


@pytest.fixture(params=["sf0.001", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_payments_due_worked_by_hand(spark):
    # Made-up loans: one pays daily over Labor Day, one weekly, one starts later, one has no start date.
    rows = [(Decimal("10.00"), "Daily", D(2020, 8, 1), Decimal("25.0000")), (Decimal("2.00"), "WEEKLY", D(2020, 8, 29), Decimal("15.0000")),
            (Decimal("7.00"), None, D(2020, 9, 9), Decimal("7.0000")), (Decimal("3.00"), "daily", None, Decimal("3.0000"))]
    active = spark.createDataFrame(rows, "daily_payment decimal(18,2), payment_schedule string, start_date date, loan_balance decimal(38,4)")
    got = {r.due_date: (r.loans, r.expected_amount) for r in portfolio.payments_due(active, D(2020, 9, 3), 10).collect()}
    assert got == {D(2020, 9, 4): (2, 13), D(2020, 9, 5): (1, 10), D(2020, 9, 8): (1, 10), D(2020, 9, 9): (2, 12), D(2020, 9, 12): (1, 5)}


def test_expected_collections_stay_within_balances(spark, base):
    due = portfolio.expected_collections(spark, base, days_ahead=91).agg(F.sum("expected_amount"), F.min("due_date")).first()
    balance = delinquency.active_loan_balances(spark, base).agg(F.sum("loan_balance")).first()[0]
    assert 0 < due[0] <= balance and due[1] > AS_OF


def test_late_postings_match_a_direct_count(spark, base):
    bank = Tables(spark, base).bank_transactions
    rows = {r.txn_id: r for r in bank.select("txn_id", "loan_id", "trans_date", F.to_date("posted_at").alias("posted"),
                                             "amt_paid", "amt_charged").collect()}.values()
    runs = {r.posted for r in rows if r.posted}
    want = {run: [0, set(), Decimal(0)] for run in runs}
    for r in rows:
        if r.loan_id is None or r.trans_date is None or r.posted is None:
            continue
        day = r.trans_date
        while day < r.posted:
            if day in runs and r.trans_date <= report_as_of_py(day):
                want[day][0] += 1
                want[day][1].add(r.loan_id)
                want[day][2] += (r.amt_paid or 0) - (r.amt_charged or 0)
            day += dt.timedelta(days=1)
    got = {r.run_date: (r.as_of, r.late_txns, r.loans, r.net_change) for r in portfolio.late_posting_restatement(spark, base).collect() if r.run_date}
    assert got == {run: (report_as_of_py(run), n, len(loans), net) for run, (n, loans, net) in want.items()}
    assert any(n for n, _, _ in want.values())


def test_refinance_chain_worked_by_hand(spark):
    # Made-up loans of one business; the last is dated after the report date.
    def loan(i, date, carried, forwarded):
        values = dict(loan_id=i, business_id=7, loan_date=date, amt_owed=Decimal(100), refinancing_fee=Decimal(1), refinanced_interest=Decimal(0),
                      carried_over_bal=carried, amt_owed_fwded=forwarded)
        return tuple(values.get(f.split()[0]) for f in SCHEMAS["loans"].split(", "))

    loans = spark.createDataFrame([loan(13, D(2020, 1, 1), Decimal(0), Decimal(30)), loan(12, D(2020, 3, 1), Decimal(25), Decimal(9)),
                                   loan(14, D(2020, 9, 1), Decimal(9), Decimal(0))], SCHEMAS["loans"])
    got = [(r.loan_id, r.place, r.prior_loan_id, r.prior_fwded, r.carry_gap, r.forwarded_amt, r.owed_adj)
           for r in portfolio.refinance_chain(loans, AS_OF).orderBy("place").collect()]
    assert got == [(13, 1, None, None, None, 30, 71), (12, 2, 13, 30, -5, 0, 126)]


def test_vintages_add_up_to_the_band_summary(spark, base):
    got = portfolio.arrears_aging_by_vintage(spark, base).collect()
    loans, shares = defaultdict(int), defaultdict(float)
    for r in got:
        assert (r.vintage.month % 3, r.vintage.day) == (1, 1)
        loans[r.bins_delinquency] += r.loans
        shares[r.vintage] += r.balance_share
    assert loans == {r.bins_delinquency: r.loans for r in delinquency.delinquency_band_summary(spark, base).collect()}
    assert all(s == pytest.approx(1) for s in shares.values())


def test_loss_curves_worked_by_hand(spark):
    # Made-up loans and write-offs: two loans share the latest date, one loss precedes it, one is reversed.
    loans = spark.createDataFrame([(1, 7, D(2020, 5, 1), Decimal(10)), (2, 7, D(2020, 5, 20), Decimal(60)), (3, 7, D(2020, 5, 20), Decimal(40)),
                                   (4, 8, D(2020, 9, 1), Decimal(40)), (5, 9, D(2020, 5, 2), Decimal(40))],
                                  "loan_id long, business_id long, loan_date date, loan_amt decimal(18,2)")
    rows = [(1, D(2020, 4, 1), "5.005"), (1, D(2020, 4, 1), "5.005"), (2, D(2020, 7, 3), "20"), (3, D(2020, 8, 1), "-20"), (4, D(2020, 8, 20), "9")]
    adj = spark.createDataFrame([(i, 7, day, 81, Decimal(x)) for i, day, x in rows],
                                "adj_id long, business_id long, trans_date date, trans_type int, amt_paid decimal(18,4)")
    contracts = spark.createDataFrame([(7,), (8,)], "business_id long")
    got = [tuple(r) for r in portfolio.loss_curves(loans, adj, contracts, AS_OF).orderBy("month_on_book").collect()]
    may, loss = D(2020, 5, 1), Decimal("5.01")
    assert got == [(may, 0, 1, 100, loss, loss, pytest.approx(0.0501)), (may, 1, 1, 100, 0, loss, pytest.approx(0.0501)),
                   (may, 2, 1, 100, 20, loss + 20, pytest.approx(0.2501)), (may, 3, 1, 100, -20, loss, pytest.approx(0.0501))]


def test_misspelt_type_keeps_other_rows(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    reps = Tables(spark, base).representatives.where("rep_type = 'Outsouced'").select("rep_id")
    want = Tables(spark, base).applications.join(reps, "rep_id").select("app_id").distinct()
    got = sales.sales_rep_metrics_literal(spark, base).select("app_id").distinct()
    assert want.count() > 0 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
