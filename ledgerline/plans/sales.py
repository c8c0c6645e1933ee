"""Sales funnel of one representative type with 90-day leaderboards.

One grouped aggregate over the last 90 days feeds all four leaderboards; each
board is at most ten names, so flagging the funnel rows is a broadcast join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import banding as B
from ..functions.text import standardize_tier
from ..operators.ranking import leaderboards
from ..sources.tables import Tables

DEFAULT_AS_OF = dt.date(2020, 8, 14)
DEFAULT_REP_TYPE = "Outsourced"
# The misspelling that the published sales view filters by.
PUBLISHED_REP_TYPE = "Outsouced"
WINDOW_DAYS = 90
# Statuses counted as approvals and process stages counted as underwritten.
APPROVAL_STATUSES = ("Sold", "Accept", "Offered", "Did not sell", "Customer Reject", "Close Reject")
UNDERWRITTEN_STAGES = ("Underwritten", "Deal Made", "Loan", "Offered")
# Leaderboard name -> metric of the 90-day representative metrics.
BOARDS = {"top10fbya": "loan_amt_per_app", "top10famt": "avg_loan_amt", "top10aprvpct": "approval_pct",
          "top10app": "apps"}


def offer_summary(offers: DataFrame) -> DataFrame:
    """Largest offer, and the tier of the latest offer (ties to the larger id)."""
    out = offers.groupBy("app_id").agg(
        F.max("loan_amount").alias("offer_amt"),
        F.max_by("product_tier", F.struct("offer_date", "offer_id")).alias("product_tier"))
    return out.withColumn("standardized_product_tier", standardize_tier(F.col("product_tier")))


def funnel_rows(t: Tables, rep_type: str = DEFAULT_REP_TYPE) -> DataFrame:
    apps = t.applications.select("app_id", "rep_id", "application_date", "status", "process_stage",
                                 "outsourced_group")
    loans = t.loans.select(F.col("app_id").alias("l_app"), "loan_id", "loan_amt", "amt_owed")
    reps = t.representatives.where(F.col("rep_type") == rep_type).select(F.col("rep_id").alias("r_id"), "rep_name")
    offers = offer_summary(t.offers).select(F.col("app_id").alias("o_app"), "offer_amt",
                                            "standardized_product_tier")
    # The representative-type filter makes the representative join inner.
    x = (apps.join(reps, F.col("rep_id") == F.col("r_id"))
         .join(loans, F.col("app_id") == F.col("l_app"), "left")
         .join(offers, F.col("app_id") == F.col("o_app"), "left"))
    return x.select(
        "app_id",
        F.coalesce(F.col("status").isin(list(APPROVAL_STATUSES)).cast("int"), F.lit(0)).alias("approval_count"),
        "loan_id", "loan_amt", "amt_owed", "rep_name", "outsourced_group",
        F.to_date("application_date").alias("app_date"), "offer_amt",
        B.band(F.col("loan_amt"), B.DEAL_SIZE).alias("loanbins"),
        B.band_rank(F.col("loan_amt"), B.DEAL_SIZE).alias("loanrnk"),
        B.band(F.col("offer_amt"), B.DEAL_SIZE).alias("offerbins"),
        B.band_rank(F.col("offer_amt"), B.DEAL_SIZE).alias("offerrnk"),
        "standardized_product_tier",
        F.coalesce(F.col("process_stage").isin(list(UNDERWRITTEN_STAGES)).cast("int"), F.lit(0)).alias("underwritten"))


def rep_metrics(rows: DataFrame, as_of=DEFAULT_AS_OF, days: int = WINDOW_DAYS) -> DataFrame:
    recent = rows.where(F.col("app_date") >= F.lit(as_of - dt.timedelta(days=days)))
    g = recent.groupBy("rep_name").agg(
        F.count(F.lit(1)).alias("apps"), F.sum("loan_amt").alias("loan_sum"),
        F.avg(F.col("loan_amt").cast("double")).alias("avg_loan_amt"),
        F.sum("approval_count").alias("approvals"))
    pct = F.round(F.col("approvals").cast("decimal(20,0)") / F.col("apps").cast("decimal(20,0)"), 2)
    return g.select("rep_name", "apps",
                    (F.col("loan_sum").cast("double") / F.col("apps")).alias("loan_amt_per_app"),
                    "avg_loan_amt", pct.cast("decimal(10,2)").alias("approval_pct"))


def boards(metrics: DataFrame) -> DataFrame:
    return leaderboards(metrics, "rep_name", BOARDS)


def flagged(rows: DataFrame, lb: DataFrame) -> DataFrame:
    names = (lb.where(F.col("rep_name").isNotNull()).groupBy(F.col("rep_name").alias("lb_name"))
             .pivot("board", list(BOARDS)).agg(F.lit(1)))
    x = rows.join(F.broadcast(names), F.col("rep_name") == F.col("lb_name"), "left")
    return x.select(*rows.columns, *[F.col(b).cast("int").alias(b) for b in BOARDS])


def tier_funnel(rows: DataFrame) -> DataFrame:
    return rows.groupBy("standardized_product_tier").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("approval_count").cast("long").alias("approvals"),
        F.sum("underwritten").cast("long").alias("underwritten"),
        F.avg(F.col("offer_amt").cast("double")).alias("mean_offer_amt"))


# ---------------------------------------------------------------- jobs on a folder of tables


def offer_summary_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return offer_summary(Tables(spark, base_dir).offers)


def sales_rep_metrics(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                      rep_type: str = DEFAULT_REP_TYPE) -> DataFrame:
    rows = funnel_rows(Tables(spark, base_dir), rep_type)
    return flagged(rows, boards(rep_metrics(rows, as_of)))


def sales_rep_metrics_literal(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The funnel as the published view filters it, to show which rows its misspelt type keeps."""
    return sales_rep_metrics(spark, base_dir, as_of, PUBLISHED_REP_TYPE)


def rep_funnel_metrics(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                       rep_type: str = DEFAULT_REP_TYPE) -> DataFrame:
    return rep_metrics(funnel_rows(Tables(spark, base_dir), rep_type), as_of)


def rep_leaderboards(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                     rep_type: str = DEFAULT_REP_TYPE) -> DataFrame:
    return boards(rep_metrics(funnel_rows(Tables(spark, base_dir), rep_type), as_of))


def tier_funnel_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                       rep_type: str = DEFAULT_REP_TYPE) -> DataFrame:
    return tier_funnel(funnel_rows(Tables(spark, base_dir), rep_type))
