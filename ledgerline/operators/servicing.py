"""Loan servicing: adjusted amount owed, elapsed dues, expected amount and arrears.

All rules are Column expressions over one row per (as_of, loan), so they run
inside whole-stage generated code with no Python in the task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import business_minutes_span, months_elapsed, weekday, weeks_due

MONEY = "decimal(18,2)"
# Business-day and weekly counts are zero for payments that started before this date.
COUNTING_START = "2011-01-01"


def rank_active(loans: DataFrame) -> DataFrame:
    """Add ``rnkactive`` per (as_of, business): 1 for the latest loan dated on or
    before ``as_of``, ties to the larger loan id; later-dated loans get null.

    A business has a handful of loans, so the window partitions are small.
    """
    eligible = F.col("loan_date") <= F.col("as_of")
    w = Window.partitionBy("as_of", "business_id").orderBy(
        eligible.desc(), F.col("loan_date").desc(), F.col("loan_id").desc())
    return loans.withColumn("rnkactive", F.when(eligible, F.row_number().over(w)).cast("int"))


def owed_adjusted(rnk: Column, owed: Column, fee: Column, carried: Column, interest: Column,
                  forwarded: Column) -> tuple[Column, Column]:
    """(forwarded_amt, owed_adj): the latest loan forwards nothing; owed_adj is
    owed + fee + carried-in balance + refinanced interest - forwarded, null if any part is."""
    fwd = F.when(rnk == 1, F.lit(0).cast(MONEY)).otherwise(forwarded).cast(MONEY)
    adj = (owed + fee + carried + interest - fwd).cast(MONEY)
    return fwd, adj


def elapsed_dues(start_date: Column, first_bank: Column, as_of: Column, weekly: Column,
                 business_days: Column) -> tuple[Column, Column]:
    """(days, weeks): business days for daily loans, weekly dues for weekly loans;
    both 0 when payments start after ``as_of``, before 2011 or never reached the bank."""
    zero = (start_date > as_of) | (start_date < F.lit(COUNTING_START).cast("date")) | first_bank.isNull()
    days = F.when(weekly, F.lit(None)).when(zero, F.lit(0)).otherwise(business_days)
    weeks = F.when(~weekly, F.lit(None)).when(zero, F.lit(0)).otherwise(weeks_due(start_date, as_of))
    return days.cast("int"), weeks.cast("int")


def expected_amount(payment: Column, days: Column, weeks: Column, weekly: Column) -> Column:
    """Weekly: payment * 5 * weeks; otherwise payment * days."""
    p = payment.cast("double")
    return F.when(weekly, p * F.lit(5.0) * weeks).otherwise(p * days)


# Per-loan schedules that replace the formula: pieces of (upper bound of the
# counter or None, intercept, slope, knot) giving intercept + slope * (counter - knot).
# Counter 'days' is the loan's business days; ('weeks_since', date) counts weekly
# dues since that date (0 before it).
EXPECTED_OVERRIDES: dict[int, tuple] = {
    27: (("weeks_since", "2020-07-15"), ((None, 50600.0, 4500.0, 0),)),
    99: ("days", ((None, 11715.0, 700.0, 55),)),
    56: ("days", ((103, 0.0, 200.0, 0), (None, 20600.0, 500.0, 103))),
}


def apply_overrides(expected: Column, loan_id: Column, days: Column, as_of: Column,
                    overrides: Mapping[int, tuple] = EXPECTED_OVERRIDES) -> Column:
    expr = None
    for lid, (counter, pieces) in overrides.items():
        if counter == "days":
            x = days.cast("double")
        else:
            since = F.lit(counter[1]).cast("date")
            x = F.when(as_of < since, F.lit(0.0)).otherwise(weeks_due(since, as_of).cast("double"))
        value = None
        for upper, intercept, slope, knot in pieces:
            piece = F.lit(intercept) + F.lit(slope) * (x - F.lit(float(knot)))
            if value is None:
                value = F.when(x.isNull(), F.lit(None).cast("double"))
            value = value.when(x <= F.lit(upper), piece) if upper is not None else value.otherwise(piece)
        cond = loan_id == F.lit(lid)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expected if expr is None else expr.otherwise(expected)


def cap(expected: Column, owed_adj: Column) -> Column:
    """An expected amount above the amount owed becomes the amount owed (null stays null)."""
    owed = owed_adj.cast("double")
    return F.when(expected > owed, owed).otherwise(expected)


def amount_delinquent(expected: Column, owed_adj: Column, paid: Column, floor: bool = True) -> Column:
    """Expected (or owed when expected is null) minus paid, floored at 0 unless ``floor=False``."""
    due = F.coalesce(expected, owed_adj.cast("double")) - paid.cast("double")
    return F.when(due < 0, F.lit(0.0)).otherwise(due) if floor else due


def calendar_days_behind(payments_behind: Column, as_of: Column) -> tuple[Column, Column]:
    """(minutes_behind, calendar_days) from payments behind counted in business minutes.

    Small arrears of at most the weekdays elapsed this week are kept as they are,
    arrears under 0.001 payments are 0, and a single minute is treated as invalid.
    """
    w = weekday(as_of)
    m = F.bround(payments_behind * F.lit(1440.0), 0).cast("long")
    span = business_minutes_span(m, w) / F.lit(1440.0)
    days = (F.when(payments_behind.isNull(), F.lit(None).cast("double"))
            .when(m == 1, F.lit(None).cast("double"))
            .when(payments_behind < 0.001, F.lit(0.0))
            .when(payments_behind <= w + 1, payments_behind)
            .otherwise(span))
    return m, days


def remaining_term(term: Column, loan_date: Column, as_of: Column, owed_adj: Column, paid: Column,
                   payment: Column) -> Column:
    """Stated term less elapsed months; once past it, the payments left converted
    to calendar months (five payments per seven days, 30-day months)."""
    left = term - months_elapsed(loan_date, as_of)
    p = (owed_adj.cast("double") - paid.cast("double")) / payment.cast("double")
    weeks = F.floor(p / 5)
    q = F.when(p < 5, p).otherwise(weeks * 7 + (p - weeks * 5))
    return F.when(term.isNull(), F.lit(None).cast("double")).when(left >= 0, left).otherwise(q / 30)
