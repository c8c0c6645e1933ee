"""Calendar, banding and text helpers against brute-force loops and worked examples.

Dates, scores and tier texts here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import banding as B
from ledgerline.functions.calendar import (business_days_between, business_minutes_span, holiday_calendar,
                                           holiday_dates, report_as_of_py)
from ledgerline.functions.text import lenient_date, standardize_tier


def test_holiday_calendar_matches_rule_list(spark):
    got = sorted(r.holiday_date for r in holiday_calendar(spark, "2009-01-01", "2022-12-31").collect())
    assert got == holiday_dates(dt.date(2009, 1, 1), dt.date(2022, 12, 31))
    # 2011-01-01 was a Saturday, so New Year's Day 2011 is observed on Friday 2010-12-31.
    assert dt.date(2010, 12, 31) in got and dt.date(2011, 1, 1) not in got
    # The observed date decides membership: a range starting 2011-01-01 leaves it out.
    later = [r.holiday_date for r in holiday_calendar(spark, "2011-01-01", "2011-12-31").collect()]
    assert dt.date(2010, 12, 31) not in later and len(later) == 9  # ten rules before Juneteenth, less New Year
    assert dt.date(2020, 7, 3) in got and dt.date(2021, 6, 18) in got and dt.date(2020, 6, 19) not in got
    assert dt.date(2020, 11, 26) in got and dt.date(2020, 5, 25) in got


def _naive_business_days(a, b, hol):
    n, d = 0, a
    while d <= b:
        if d.weekday() < 5 and d not in hol:
            n += 1
        d += dt.timedelta(days=1)
    return n


def test_business_days_match_naive_loop(spark):
    hol = holiday_dates(dt.date(2009, 1, 1), dt.date(2021, 12, 31))
    pairs = [(dt.date(2019, 12, 19), dt.date(2019, 12, 31)), (dt.date(2019, 12, 20), dt.date(2019, 12, 31)),
             (dt.date(2020, 1, 4), dt.date(2020, 1, 5)), (dt.date(2011, 1, 1), dt.date(2020, 8, 14)),
             (dt.date(2020, 8, 14), dt.date(2020, 8, 14)), (dt.date(2020, 8, 15), dt.date(2020, 8, 14))]
    pairs += [(dt.date(2015, 1, 1) + dt.timedelta(days=37 * i), dt.date(2015, 3, 1) + dt.timedelta(days=53 * i))
              for i in range(40)]
    df = spark.createDataFrame(pairs, "a date, b date")
    got = df.select(business_days_between(F.col("a"), F.col("b"), hol).alias("n")).collect()
    want = [_naive_business_days(a, b, set(hol)) for a, b in pairs]
    assert [r.n for r in got] == want
    # Worked examples: 2019-12-19 .. 12-31 inclusive is 8 business days (Christmas out), from 12-20 it is 7.
    assert want[:2] == [8, 7]


def _naive_span(minutes, start_weekday):
    """Step back minute by minute over Monday-Friday from the midnight that starts the day."""
    if minutes <= 0:
        return 0
    t, left = 0, minutes
    wd_of = lambda k: (start_weekday - 1 - (k // 1440)) % 7  # weekday of the minute k back
    while left > 0:
        if wd_of(t) < 5:
            left -= 1
        t += 1
    return t


@pytest.mark.parametrize("wd", [0, 1, 2, 3, 4])
def test_business_minutes_span_matches_stepping(spark, wd):
    ms = [1, 100, 1439, 1440, 1441, 2880, 4320, 5760, 7199, 7200, 7201, 10000, 20000, 0, -5]
    df = spark.createDataFrame([(m,) for m in ms], "m long")
    got = [r.s for r in df.select(business_minutes_span(F.col("m"), F.lit(wd)).alias("s")).collect()]
    assert got == [_naive_span(m, wd) for m in ms]


def test_report_as_of_rule():
    # Monday -> Thursday, Tuesday -> Friday, Wednesday -> Monday, Saturday/Sunday -> Thursday.
    assert report_as_of_py(dt.date(2020, 8, 17)) == dt.date(2020, 8, 13)
    assert report_as_of_py(dt.date(2020, 8, 18)) == dt.date(2020, 8, 14)
    assert report_as_of_py(dt.date(2020, 8, 19)) == dt.date(2020, 8, 17)
    assert report_as_of_py(dt.date(2020, 8, 22)) == dt.date(2020, 8, 20)
    assert report_as_of_py(dt.date(2020, 8, 23)) == dt.date(2020, 8, 20)


def test_band_edges(spark):
    vals = [None, -2.0, -1.0, 3.99, 4.0, 14.0, 15.0, 29.9, 30.0, 179.9, 180.0, 1e9]
    df = spark.createDataFrame([(v,) for v in vals], "d double")
    got = [r.b for r in df.select(B.band(F.col("d"), B.DELINQUENCY).alias("b")).collect()]
    assert got == [None, None, "0-3", "0-3", "4-14", "4-14", "15-29", "15-29", "30-59", "150-179", "180+", "180+"]
    yrs = [None, -1.0, 0.0, 0.5, 1.0, 2.0, 9.0, 9.5, 14.0, 23.0, 49.0, 49.5, 99.0, 2005.0]
    df = spark.createDataFrame([(v,) for v in yrs], "y double")
    got = [r.b for r in df.select(B.band(F.col("y"), B.YEARS_IN_BUSINESS).alias("b")).collect()]
    assert got == ["No Info", "0", "0", "1", "1", "2", "9", "10-14", "10-14", "20-24", "45-49", "50-99", "50-99", "100+"]
    rev = [None, 5000.0, 140000.0, 300000.0, 175000.0, 1e7]
    df = spark.createDataFrame([(v,) for v in rev], "r double")
    got = df.select(B.band(F.col("r"), B.REVENUE).alias("a"), B.band(F.col("r"), B.REVENUE_COARSE).alias("b")).collect()
    assert [r.a for r in got] == ["No Rev Info", "0-119K", "120-174K", "200-499K", "175-199K", ">=10M"]
    assert [r.b for r in got] == ["No Rev Info", "0-174K", "0-174K", "200K+", "175-199K", "200K+"]


def test_credit_bands_both_modes(spark):
    scores = [None, 399.0, 400.0, 425.0, 449.5, 450.0, 850.0, 851.0, 899.0, 900.0]
    df = spark.createDataFrame([(v,) for v in scores], "s double")
    got = df.select(B.band(F.col("s"), B.CREDIT).alias("a"), B.band_rank(F.col("s"), B.CREDIT).alias("ar"),
                    B.band(F.col("s"), B.CREDIT_SHIFTED).alias("b")).collect()
    assert [r.a for r in got] == [None, None, "400-449", "400-449", "400-449", "450-499", "850-899", "850-899",
                                  "850-899", None]
    assert [r.ar for r in got] == [None, None, 1, 1, 1, 2, 10, 10, 10, None]
    assert [r.b for r in got] == [None, "400-449", "400-449", "450-499", "450-499", "450-499", "850-899", None,
                                  None, None]


def test_loan_amount_and_term_bands(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 49999.99, 50000.0, 849999.0, 850000.0, -1.0]], "a double")
    got = df.select(B.band(F.col("a"), B.LOAN_AMOUNT).alias("b"), B.band_rank(F.col("a"), B.LOAN_AMOUNT).alias("r")).collect()
    assert [(r.b, r.r) for r in got] == [("$0-49K", 17), ("$0-49K", 17), ("$50-99K", 16), ("$800-849K", 1),
                                         (None, None), (None, None)]
    df = spark.createDataFrame([(v,) for v in [0, 3, 4, 18, 19, 20, -1]], "t long")
    got = df.select(B.band(F.col("t"), B.TERM).alias("a"), B.band(F.col("t"), B.TERM_LITERAL).alias("b")).collect()
    assert [r.a for r in got] == ["1-3", "1-3", "4-6", "16-18", ">18", ">18", None]
    assert [r.b for r in got] == ["1-3", "1-3", "4-6", "16-18", None, ">18", None]


def test_lenient_dates(spark):
    texts = ["2020-03-06", "2020-01-24 00:00:00", "N/A", "", "0000-00-00", "13/45/2019", "2019-02-30", None,
             "2020-1-5", " 2020-03-06"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(lenient_date(F.col("t")).alias("d")).collect()]
    assert got == [dt.date(2020, 3, 6), dt.date(2020, 1, 24), None, None, None, None, None, None, None, None]


def test_tier_examples(spark):
    tiers = ["Gold - Tier 1", "PLATINUM - TIER 3", "prime+ tier 2", "Tier 3 - Platinum", "", None,
             " Silver  - tier 2 ", "Élan - Tier 1", "gold tier1", "Silver-Tier 2", "Starter Tier", "123"]
    df = spark.createDataFrame([(t,) for t in tiers], "t string")
    got = [r.s for r in df.select(standardize_tier(F.col("t")).alias("s")).collect()]
    assert got == ["Gold", "Platinum", "Prime+", "", None, None, "Silver", "Élan", "Gold", "Silver", "Starter", None]
