"""The loan book's monthly balances and loss provision against plain Python over the same tables."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerline.plans import delinquency as D
from ledgerline.plans import portfolio as P

AS_OF = dt.date(2020, 8, 14)


def _rows(spark, folder, name, key=None):
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    return (df.dropDuplicates([key]) if key else df).collect()


def test_roll_forward_closes_at_what_is_owed(spark, sf01):
    got = P.portfolio_roll_forward(spark, sf01).collect()
    owed = {r.loan_id: r for r in D.loan_owed_adjusted(spark, sf01).collect() if r.rnkactive}
    date = {r.loan_id: r.loan_date for r in _rows(spark, sf01, "loans")}
    by_rank = {(r.business_id, r.rnkactive): r.loan_id for r in owed.values()}
    own = {i for i, r in owed.items() if r.owed_adj is not None}
    want = defaultdict(lambda: [Decimal(0)] * 5)

    def add(day, place, amount):
        row = list(want[day.replace(day=1)])
        row[place] += amount
        want[day.replace(day=1)] = row

    for i in own:
        r = owed[i]
        add(date[i], 0, r.owed_adj + r.forwarded_amt)
        if (after := by_rank.get((r.business_id, r.rnkactive - 1))) is not None:
            add(date[after], 1, r.forwarded_amt)
    for r in _rows(spark, sf01, "bank_transactions", "txn_id"):
        if r.loan_id in own and r.trans_date <= AS_OF:
            add(r.trans_date, 2, (r.amt_paid or 0) - (r.amt_charged or 0))
    for r in _rows(spark, sf01, "adjustments", "adj_id"):
        if r.loan_id in own and r.trans_date <= AS_OF and r.trans_type not in (None, 4, 15):
            add(r.trans_date, 3 if r.trans_type == 81 else 4, (r.amt_paid or 0) - (r.amt_charged or 0))
    assert [r.month for r in got] == sorted(r.month for r in got) and got[0].month == min(want) and got[-1].month == AS_OF.replace(day=1)
    assert len(got) == (AS_OF.year - got[0].month.year) * 12 + AS_OF.month - got[0].month.month + 1
    balance = Decimal(0)
    for r in got:
        parts = want[r.month]
        assert [r.new_owed, r.forwarded, r.collected, r.written_off, r.adjusted] == parts and r.opening_balance == balance
        balance += parts[0] - sum(parts[1:])
        assert r.closing_balance == balance
    paid = {r.loan_id: r.paid_amt_to_date for r in D.loan_paid_to_date(spark, sf01).collect()}
    assert balance == sum(owed[i].owed_adj - paid.get(i, 0) for i in own)


def test_provision_follows_past_losses(spark, sf01):
    past = P.month_ends(AS_OF)
    assert (past[0], past[-1], len(past)) == (dt.date(2018, 8, 31), dt.date(2019, 7, 31), 12) and past[1] == dt.date(2018, 9, 28)
    lost = [r for r in _rows(spark, sf01, "adjustments", "adj_id") if r.trans_type == 81]
    want = defaultdict(lambda: [0.0, 0.0, 0, 0.0])
    for r in D.delinquency_snapshot_backfill(spark, sf01, [*past, AS_OF]).collect():
        band = want[r.bins_delinquency]
        if r.date == AS_OF:
            band[2] += 1
            band[3] += float(r.loan_balance)
        else:
            band[0] += float(r.loan_balance)
            band[1] += sum(float(a.amt_paid or 0) for a in lost if a.loan_id == r.loan_id and 0 < (a.trans_date - r.date).days <= 365)
    got = {r.bins_delinquency: r for r in P.loss_provision(spark, sf01).collect()}
    assert set(got) == set(want) and sum(w[1] for w in want.values()) > 0
    for name, (balance, loss, loans, now) in want.items():
        r = got[name]
        assert (r.past_balance, r.past_loss, r.loans, r.loan_balance) == pytest.approx((balance, loss, loans, now))
        assert r.provision == (pytest.approx(now * loss / balance) if balance else None)
