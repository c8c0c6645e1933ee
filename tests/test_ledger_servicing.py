"""Ledger totals and servicing rules on small built tables, including odd rows.

Ledger and loan rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators import ledger as L
from ledgerline.operators import servicing as S
from ledgerline.sources.tables import SCHEMAS

D = dt.date


def bank(spark, rows):
    full = [(i, lid, d, dt.datetime.combine(d, dt.time(9)), p, c, "ACH", None) for i, lid, d, p, c in rows]
    return spark.createDataFrame(full, SCHEMAS["bank_transactions"])


def adj(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["adjustments"])


def test_paid_to_date_nets_dedupes_and_zero_fills(spark):
    b = bank(spark, [(1, 1, D(2020, 1, 2), Decimal("100"), Decimal("10")),
                     (2, 2, D(2020, 1, 2), Decimal("200"), Decimal("30")),
                     (3, 2, D(2020, 1, 3), Decimal("400"), Decimal("20")),
                     (3, 2, D(2020, 1, 3), Decimal("400"), Decimal("20")),   # delivered twice
                     (4, 2, D(2020, 2, 1), Decimal("999"), None),            # after the cut-off
                     (5, None, D(2020, 1, 2), Decimal("5"), None),           # no loan
                     (6, 3, D(2020, 1, 2), None, None)])                     # null amounts
    a = adj(spark, [(10, 7, 3, D(2020, 1, 5), 22, Decimal("50"), None),
                    (11, 7, 3, D(2020, 1, 5), 4, Decimal("1000"), None),     # excluded type
                    (12, 7, 3, D(2020, 1, 5), None, Decimal("1000"), None),  # null type
                    (13, 7, 4, D(2020, 1, 5), 22, None, Decimal("7")),
                    (13, 7, 4, D(2020, 1, 5), 22, None, Decimal("7"))])
    got = {r.loan_id: (float(r.bank_net), float(r.adj_net), float(r.paid_amt_to_date))
           for r in L.paid_to_date(b, a, D(2020, 1, 31)).collect()}
    assert got == {1: (90.0, 0.0, 90.0), 2: (550.0, 0.0, 550.0), 3: (0.0, 50.0, 50.0), 4: (0.0, -7.0, -7.0)}


def test_series_equals_single_dates(spark):
    b = bank(spark, [(i, 1 + i % 3, D(2020, 1, 1) + dt.timedelta(days=5 * i), Decimal(i), Decimal("1"))
                     for i in range(1, 40)])
    a = adj(spark, [(100 + i, 9, 1 + i % 3, D(2020, 1, 3) + dt.timedelta(days=7 * i), 22 if i % 2 else 34,
                     Decimal(i), None) for i in range(20)])
    dates = [D(2020, 1, 31), D(2020, 2, 14), D(2020, 4, 30), D(2021, 1, 4)]
    series = {(r.as_of, r.loan_id): r for r in L.paid_series(b, a, dates).collect()}
    for d in dates:
        for r in L.paid_series(b, a, [d]).collect():
            s = series[(d, r.loan_id)]
            assert (s.bank_net, s.adj_net, s.adj_net_conv, s.first_bank_date) == (
                r.bank_net, r.adj_net, r.adj_net_conv, r.first_bank_date)


def test_first_bank_date(spark):
    b = bank(spark, [(1, 1, D(2020, 1, 1), Decimal("1"), None), (2, 1, D(2020, 2, 1), Decimal("1"), None),
                     (3, 2, D(2019, 12, 31), Decimal("0"), None), (4, 2, D(2020, 1, 15), None, None)])
    got = {r.loan_id: r.first_bank_date for r in L.first_bank_date(b, D(2020, 3, 1)).collect()}
    assert got == {1: D(2020, 1, 1), 2: D(2019, 12, 31)}


def test_owed_adjusted_and_rank(spark):
    loans = spark.createDataFrame(
        [(10, 1, D(2020, 1, 1), 300.0, 50.0, 200.0, 0.0, 100.0),
         (11, 1, D(2019, 1, 1), 400.0, 50.0, 300.0, 0.0, 200.0),
         (12, 1, D(2018, 1, 1), 500.0, 50.0, 400.0, 50.0, 300.0),
         (13, 1, D(2021, 1, 1), 1.0, 1.0, 1.0, 1.0, 1.0),
         (14, 2, D(2020, 1, 1), 10.0, None, 1.0, 1.0, 1.0)],
        "loan_id long, business_id long, loan_date date, o double, f double, c double, i double, w double")
    x = S.rank_active(loans.withColumn("as_of", F.lit(D(2020, 6, 1))))
    fwd, owed = S.owed_adjusted(F.col("rnkactive"), F.col("o"), F.col("f"), F.col("c"), F.col("i"), F.col("w"))
    got = {r.loan_id: (r.rnkactive, r.owed) for r in x.select("loan_id", "rnkactive", owed.alias("owed")).collect()}
    assert got[10] == (1, Decimal("550.00")) and got[11] == (2, Decimal("550.00"))
    assert got[12] == (3, Decimal("700.00")) and got[13][0] is None and got[14] == (1, None)


def test_arrears_rules(spark):
    rows = [(20.0, 10.0, 5.0), (30.0, 40.0, 10.0), (40.0, 50.0, 70.0), (50.0, 60.0, 10.0), (None, 60.0, 10.0)]
    df = spark.createDataFrame(rows, "e double, o double, p double")
    capped = S.cap(F.col("e"), F.col("o"))
    got = df.select(S.amount_delinquent(capped, F.col("o"), F.col("p")).alias("a"),
                    S.amount_delinquent(capped, F.col("o"), F.col("p"), floor=False).alias("b")).collect()
    assert [r.a for r in got] == [5.0, 20.0, 0.0, 40.0, 50.0]
    assert [r.b for r in got] == [5.0, 20.0, -30.0, 40.0, 50.0]


def test_expected_amount_and_overrides(spark):
    rows = [(1, 0.0, False, 2, 10), (2, 100.0, True, 3, None), (3, 200.0, False, None, 10),
            (56, 1.0, False, None, 20), (56, 1.0, False, None, 126), (56, 1.0, False, None, 150),
            (99, 1.0, False, None, 60), (27, 1.0, True, 4, None), (56, 1.0, False, None, None)]
    df = spark.createDataFrame(rows, "loan_id long, pay double, weekly boolean, weeks int, days int")
    e = S.expected_amount(F.col("pay"), F.col("days"), F.col("weeks"), F.col("weekly"))
    e = S.apply_overrides(e, F.col("loan_id"), F.col("days"), F.lit(D(2020, 8, 14)))
    got = [r.e for r in df.select(e.alias("e")).collect()]
    # Loan 27: weekly dues since 2020-07-15 up to 2020-08-14 are 5.
    assert got == [0.0, 1500.0, 2000.0, 4000.0, 32100.0, 44100.0, 15215.0, 50600.0 + 4500 * 5, None]


def test_calendar_days_behind_rules(spark):
    # As of 2020-05-14 (Thursday, weekday 3): payments behind 3 -> 3; 0.00001 -> 0; m = 1 -> null.
    rows = [(3.0,), (12.0,), (6.0,), (1.0 / 1440,), (0.00001,), (None,), (-2.0,)]
    df = spark.createDataFrame(rows, "p double")
    m, cd = S.calendar_days_behind(F.col("p"), F.lit(D(2020, 5, 14)))
    got = df.select(m.alias("m"), cd.alias("cd")).collect()
    assert [r.cd for r in got][:3] == [3.0, 12 + 2 * 2, 6 + 2]
    assert got[3].m == 1 and got[3].cd is None
    assert got[4].cd == 0.0 and got[5].cd is None and got[5].m is None and got[6].cd == 0.0
    # As of 2020-01-21 (Tuesday), 3 payments behind span one weekend: 5 calendar days.
    one = spark.createDataFrame([(3.0,)], "p double")
    assert one.select(S.calendar_days_behind(F.col("p"), F.lit(D(2020, 1, 21)))[1].alias("c")).first().c == 5.0


def test_remaining_term(spark):
    rows = [(2.0, D(2020, 1, 1), 100.0, 60.0, 20.0), (4.0, D(2019, 12, 1), 200.0, 20.0, 30.0),
            (1.0, D(2019, 11, 1), 300.0, 30.0, 40.0), (None, D(2019, 11, 1), 300.0, 30.0, 40.0)]
    df = spark.createDataFrame(rows, "t double, d date, o double, p double, pay double")
    got = [r.r for r in df.select(S.remaining_term(F.col("t"), F.col("d"), F.lit(D(2020, 1, 31)), F.col("o"),
                                                   F.col("p"), F.col("pay")).alias("r")).collect()]
    assert round(got[0], 4) == 1.0144 and round(got[1], 4) == 1.9959 and round(got[2], 4) == 0.2917
    assert got[3] is None


def test_ranks_of_a_group_that_spans_many_ranges(spark):
    from ledgerline.operators.ranking import dense_rank_of_pairs

    rows = [(None, i % 700) for i in range(1500)] + [(b, v) for b in range(40) for v in (None, b, b + 1, b + 1)] + [(None, None)]
    got = dense_rank_of_pairs(spark.createDataFrame(rows, "b long, v long"), "b", "v", "rank").collect()
    groups = {}
    for b, v in set(rows):
        groups.setdefault(b, []).append(v)
    want = {(b, v, i + 1) for b, vs in groups.items() for i, v in enumerate(sorted(vs, key=lambda v: (v is None, -(v or 0))))}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
