"""Application feed and industry rankings.

The top-10 sets are at most ten rows by construction, so they are broadcast to
flag the feed; the latest application date is a scalar subquery evaluated once.
Everything else is keyed joins on unique keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import blended_score, code_label, is_in_ci
from ..operators.ranking import top_k
from ..sources.tables import Tables

DEFAULT_AS_OF = dt.date(2020, 8, 14)
FEED_START = dt.date(2018, 1, 1)
# Application statuses counted as approvals in the feed.
APPROVED_STATUS_CODES = (5, 8, 11, 24)
# Application types that count as new business; the rest are subsequent.
NEW_APP_TYPES = ("New", "Resubmitted")
# Surname that marks an outside representative.
OUTSIDE_MARK = "Outside"
# Largest plausible years in business; larger values are calendar years typed in error.
MAX_YEARS_IN_BUSINESS = 400
TOP_N = 10


def _industry_apps(t: Tables, apps: DataFrame) -> DataFrame:
    accts = t.accounts.select("acct_id", "industry_id")
    ind = t.industries.select("industry4", "industry2")
    return apps.join(accts, "acct_id").join(ind, F.col("industry_id") == F.col("industry4"))


def industry_counts(t: Tables, since=FEED_START) -> DataFrame:
    apps = t.applications.where(F.col("application_date") >= F.lit(dt.datetime.combine(since, dt.time())))
    return _industry_apps(t, apps).groupBy("industry2").agg(F.count(F.lit(1)).alias("applications"))


def top_industries(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    return top_k(counts, n, [F.col("applications").desc(), F.col("industry2").asc()], "place")


def yesterday_counts(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    day = as_of - dt.timedelta(days=1)
    apps = t.applications.where(F.to_date("application_date") == F.lit(day))
    return _industry_apps(t, apps).groupBy("industry2").agg(F.count(F.lit(1)).alias("applications"))


FEED_COLUMNS = ["industry2", "top10_industry_overall", "top10_industry_last_day", "top5_industry", "app_id",
                "years_in_business", "annual_revenue", "app_type", "rep_type", "avg_credit_score",
                "aprv_count", "loan_id", "loan_amt", "application_date", "is_today", "bankrupt", "process_id"]


def feed(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    apps_all = t.applications
    # Latest application day of the whole table, planned as a scalar subquery.
    latest_day = apps_all.agg(F.max(F.to_date("application_date"))).scalar()
    apps = apps_all.where(F.col("application_date") >= F.lit(dt.datetime.combine(FEED_START, dt.time())))
    accts = t.accounts.where(F.upper(F.rtrim("business_name")) != "TEST").select(
        "acct_id", "prospective_id", "prospect_industry_id", F.col("rep_id").alias("acct_rep_id"))
    x = apps.join(accts, "acct_id")
    ind = t.industries.select("industry4", F.col("industry2").alias("ind2_code"), "industry2_major_group")
    x = x.join(ind, F.col("prospective_id").isNotNull() & (F.col("prospect_industry_id") == F.col("industry4")),
               "left")
    reps = t.representatives.select(F.col("rep_id").alias("r_id"), "last_name")
    x = x.join(reps, F.col("acct_rep_id") == F.col("r_id"), "left")
    credit = t.credit_reports.select(F.col("acct_id").alias("c_acct"), "credit_score_1", "credit_score_2")
    x = x.join(credit, F.col("acct_id") == F.col("c_acct"), "left")
    loans = t.loans.select(F.col("loan_id").alias("l_id"), "loan_amt")
    x = x.join(loans, F.col("loan_id") == F.col("l_id"), "left")
    overall = top_industries(industry_counts(t)).select(F.col("industry2").alias("o_code"),
                                                        F.lit(1).alias("o_flag"))
    last_day = top_industries(yesterday_counts(t, as_of)).select(F.col("industry2").alias("y_code"),
                                                                 F.lit(1).alias("y_flag"))
    x = (x.join(F.broadcast(overall), F.col("ind2_code") == F.col("o_code"), "left")
         .join(F.broadcast(last_day), F.col("ind2_code") == F.col("y_code"), "left"))
    yib = F.col("years_in_business")
    return x.select(
        code_label(F.col("ind2_code"), F.col("industry2_major_group")).alias("industry2"),
        F.coalesce("o_flag", F.lit(0)).alias("top10_industry_overall"),
        F.coalesce("y_flag", F.lit(0)).alias("top10_industry_last_day"),
        F.lit(0).alias("top5_industry"), "app_id",
        F.when(yib > MAX_YEARS_IN_BUSINESS, F.lit(None).cast("double")).otherwise(yib).alias("years_in_business"),
        "annual_revenue",
        F.when(is_in_ci(F.col("app_type"), NEW_APP_TYPES), "New").otherwise("Subsequent").alias("app_type"),
        F.when(is_in_ci(F.col("last_name"), [OUTSIDE_MARK]), "Outside").otherwise("InHouse").alias("rep_type"),
        blended_score(F.col("credit_score_1"), F.col("credit_score_2")).alias("avg_credit_score"),
        F.coalesce(F.col("app_status").isin(list(APPROVED_STATUS_CODES)).cast("int"), F.lit(0)).alias("aprv_count"),
        F.col("l_id").alias("loan_id"), "loan_amt", "application_date",
        F.coalesce((F.to_date("application_date") == latest_day).cast("int"), F.lit(0)).alias("is_today"),
        F.coalesce((F.col("bankrupt") == 1).cast("int"), F.lit(0)).alias("bankrupt"),
        "process_id")


def funnel_by_industry(fd: DataFrame) -> DataFrame:
    per_app = fd.groupBy("app_id").agg(
        F.first("industry2").alias("industry2"), F.max("aprv_count").alias("aprv_count"),
        F.max("loan_id").alias("loan_id"), F.max("loan_amt").alias("loan_amt"),
        F.max("bankrupt").alias("bankrupt"))
    return per_app.groupBy("industry2").agg(
        F.count(F.lit(1)).alias("applications"), F.sum("aprv_count").cast("long").alias("approvals"),
        F.count("loan_id").alias("funded"), F.sum("loan_amt").cast("decimal(38,2)").alias("funded_amount"),
        F.sum("bankrupt").cast("long").alias("bankrupt"))


# ---------------------------------------------------------------- jobs on a folder of tables


def industry_application_counts(spark: SparkSession, base_dir: str, since=FEED_START) -> DataFrame:
    return industry_counts(Tables(spark, base_dir), since)


def top_industries_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_industries(industry_counts(Tables(spark, base_dir)))


def top_industries_yesterday(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return top_industries(yesterday_counts(Tables(spark, base_dir), as_of))


def application_feed(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return feed(Tables(spark, base_dir), as_of)


def application_funnel_by_industry(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return funnel_by_industry(feed(Tables(spark, base_dir), as_of))
