"""Business calendar: observed US federal holidays, business-day counts, report dates.

The holiday calendar is generated by Spark from one rule table, one row per
observed holiday of the requested span. Business-day counts use a closed-form
weekday count less the holidays in range, taken from a literal array of the
span's holidays (eleven a year, bounded by the span and not by any data), so no
join or per-loan loop is needed however large the ledgers grow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# First calendar year of the holiday rules and the year Juneteenth became a holiday.
HOLIDAY_START = "2009-01-01"
JUNETEENTH_FROM_YEAR = 2021

# Observed US federal holidays, as (name, month, rule). Fixed-date holidays
# falling on Saturday are observed the Friday before, on Sunday the Monday after.
#   ("fixed", day)        - that day of the month
#   ("nth", weekday, n)   - n-th given weekday of the month (weekday 0 = Monday)
#   ("last", weekday)     - last given weekday of the month
HOLIDAY_RULES = [
    ("New Year's Day", 1, ("fixed", 1)),
    ("Martin Luther King Day", 1, ("nth", 0, 3)),
    ("Presidents Day", 2, ("nth", 0, 3)),
    ("Memorial Day", 5, ("last", 0)),
    ("Juneteenth", 6, ("fixed", 19)),
    ("Independence Day", 7, ("fixed", 4)),
    ("Labor Day", 9, ("nth", 0, 1)),
    ("Columbus Day", 10, ("nth", 0, 2)),
    ("Veterans Day", 11, ("fixed", 11)),
    ("Thanksgiving", 11, ("nth", 3, 4)),
    ("Christmas", 12, ("fixed", 25)),
]


def weekday(c: Column) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(c)


def _holiday_rows(day: Column) -> Column:
    """Array of structs (observed date, name) for the rules that fall on ``day``.

    Each rule is evaluated on the nominal date; fixed dates are then shifted to
    their observed weekday. A nominal day yields at most a few rules.
    """
    month = F.month(day)
    dom = F.dayofmonth(day)
    wd = weekday(day)
    year = F.year(day)
    entries = []
    for name, m, rule in HOLIDAY_RULES:
        if rule[0] == "fixed":
            hit = (month == m) & (dom == rule[1])
            if name == "Juneteenth":
                hit = hit & (year >= JUNETEENTH_FROM_YEAR)
            observed = (F.when(wd == 5, F.date_sub(day, 1))
                        .when(wd == 6, F.date_add(day, 1)).otherwise(day))
        elif rule[0] == "nth":
            _, wanted, n = rule
            hit = (month == m) & (wd == wanted) & (F.floor((dom - 1) / 7) + 1 == n)
            observed = day
        else:
            _, wanted = rule
            hit = (month == m) & (wd == wanted) & (F.month(F.date_add(day, 7)) != m)
            observed = day
        entries.append(F.when(hit, F.struct(observed.alias("holiday_date"), F.lit(name).alias("holiday"))))
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


def holiday_calendar(spark: SparkSession, start: str | dt.date, end: str | dt.date | Column) -> DataFrame:
    """Observed holidays with observed date in [start, end].

    Nominal dates are scanned one week beyond both ends so that a holiday
    observed inside the range but nominally outside it is still found.
    """
    end_col = end if isinstance(end, Column) else F.to_date(F.lit(str(end)))
    start_col = F.to_date(F.lit(str(start)))
    days = spark.range(1).select(
        F.explode(F.sequence(F.date_sub(start_col, 7), F.date_add(end_col, 7))).alias("day"),
        start_col.alias("range_start"), end_col.alias("range_end"))
    return (days.select(F.explode(_holiday_rows(F.col("day"))).alias("h"), "range_start", "range_end")
            .select("h.holiday_date", "h.holiday", "range_start", "range_end")
            .where(F.col("holiday_date").between(F.col("range_start"), F.col("range_end")))
            .select("holiday_date", "holiday"))


def holiday_dates(start: dt.date, end: dt.date) -> list[dt.date]:
    """Observed holiday dates in [start, end] from the same rule table, for use as
    a literal array in expressions. The list is bounded by the span in years
    (eleven a year), not by any data."""
    out = []
    for year in range(start.year - 1, end.year + 2):
        for name, month, rule in HOLIDAY_RULES:
            if rule[0] == "fixed":
                if name == "Juneteenth" and year < JUNETEENTH_FROM_YEAR:
                    continue
                day = dt.date(year, month, rule[1])
                if day.weekday() == 5:
                    day -= dt.timedelta(days=1)
                elif day.weekday() == 6:
                    day += dt.timedelta(days=1)
            elif rule[0] == "nth":
                _, wanted, n = rule
                first = dt.date(year, month, 1)
                day = first + dt.timedelta(days=(wanted - first.weekday()) % 7 + 7 * (n - 1))
            else:
                _, wanted = rule
                nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
                last = nxt - dt.timedelta(days=1)
                day = last - dt.timedelta(days=(last.weekday() - wanted) % 7)
            if start <= day <= end:
                out.append(day)
    return sorted(set(out))


# A Monday, used as the origin of weekday counts.
_MONDAY = dt.date(1970, 1, 5)


def _weekdays_before(d: Column) -> Column:
    """Number of Monday-Friday dates from the origin Monday up to (excluding) ``d``."""
    n = F.datediff(d, F.lit(_MONDAY))
    return F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)), F.lit(5))


def business_days_between(start: Column, end: Column, holidays: list[dt.date]) -> Column:
    """Monday-Friday dates in [start, end], both included, less the given
    (weekday) holidays: a closed form plus a scan of a bounded literal array."""
    weekdays = _weekdays_before(F.date_add(end, 1)) - _weekdays_before(start)
    hol = F.array(*[F.lit(h) for h in holidays]) if holidays else F.array().cast("array<date>")
    inside = F.size(F.filter(hol, lambda h: (h >= start) & (h <= end)))
    return (weekdays - inside).cast("int")


def report_as_of(run_date: Column) -> Column:
    """Report date of a run: the run date minus two weekdays, holidays ignored.

    Monday and Tuesday step back over the weekend to Thursday and Friday;
    Saturday and Sunday give the Thursday before.
    """
    wd = weekday(run_date)
    return (F.when(wd.isin(0, 1), F.date_sub(run_date, 4))
            .when(wd == 6, F.date_sub(run_date, 3))
            .otherwise(F.date_sub(run_date, 2)))


def report_as_of_py(run_date: dt.date) -> dt.date:
    """The same rule for a single driver-side date parameter."""
    wd = run_date.weekday()
    back = 4 if wd in (0, 1) else 3 if wd == 6 else 2
    return run_date - dt.timedelta(days=back)


def month_start(c: Column) -> Column:
    return F.trunc(c, "month").cast("date")


def business_minutes_span(minutes: Column, as_of_weekday: Column) -> Column:
    """Calendar minutes covered by stepping back ``minutes`` Monday-Friday minutes
    from the midnight that starts a weekday (``as_of_weekday``: Monday 0 .. Friday 4).

    Every full business week of 7,200 minutes crosses one weekend of 2,880
    minutes; the first weekend is crossed once the minutes exceed those left in
    the current week. Zero or negative minutes span nothing.
    """
    m = minutes.cast("double")
    weekends = F.ceil((m - F.lit(1440.0) * as_of_weekday) / F.lit(7200.0))
    return F.when(minutes > 0, minutes + F.lit(2880) * weekends).otherwise(F.lit(0)).cast("long")


def months_elapsed(start: Column, end: Column) -> Column:
    """Elapsed time in mean Gregorian months of 30.436875 days."""
    return F.datediff(end, start) / F.lit(30.436875)


def weeks_due(start: Column, as_of: Column) -> Column:
    """Weekly dues elapsed, the first included: floor(days / 7) + 1."""
    return (F.floor(F.datediff(as_of, start) / 7) + 1).cast("int")
