"""Declared schemas of the input tables and readers that enforce them.

Every reader passes an explicit schema, so no job depends on inference and a
changed upstream type fails at read time instead of silently changing sums.
Tables are Parquet datasets named ``<base_dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MONEY = "decimal(18,2)"

SCHEMAS: dict[str, str] = {
    "loans": (
        "loan_id bigint, business_id bigint, app_id bigint, loan_date date, "
        "first_transaction string, last_transaction string, "
        f"loan_amt {MONEY}, amt_owed {MONEY}, refinancing_fee {MONEY}, carried_over_bal {MONEY}, "
        f"refinanced_interest {MONEY}, amt_owed_fwded {MONEY}, daily_payment {MONEY}, "
        f"beginning_amt_owed {MONEY}, annual_revenue {MONEY}, calcloan_term double, "
        "years_in_business double, credit_score int, credit_score2 int, payment_schedule string, "
        "app_type string, rep_type string, industry1 string, industry2 string, industry3 string, "
        "industry4 string"
    ),
    "bank_transactions": (
        "txn_id bigint, loan_id bigint, trans_date date, posted_at timestamp_ntz, "
        f"amt_paid {MONEY}, amt_charged {MONEY}, channel string, memo string"
    ),
    "adjustments": (
        "adj_id bigint, business_id bigint, loan_id bigint, trans_date date, trans_type int, "
        "amt_paid decimal(18,4), amt_charged decimal(18,4)"
    ),
    "contracts": "business_id bigint, acct_id bigint, business_name string",
    "accounts": (
        "acct_id bigint, prospective_id bigint, industry_id int, prospect_industry_id int, "
        "rep_id bigint, business_name string"
    ),
    "industries": (
        "industry4 int, industry1 int, industry2 int, industry1_division string, "
        "industry2_major_group string"
    ),
    "credit_reports": (
        "report_id bigint, loan_id bigint, acct_id bigint, credit_score_1 int, credit_score_2 int, "
        "pulled_on date"
    ),
    "applications": (
        "app_id bigint, acct_id bigint, loan_id bigint, process_id bigint, rep_id bigint, "
        "application_date timestamp_ntz, app_type string, app_status int, status string, "
        "process_stage string, outsourced_group string, years_in_business double, "
        f"annual_revenue {MONEY}, bankrupt int"
    ),
    "offers": (
        f"offer_id bigint, app_id bigint, offer_date timestamp_ntz, loan_amount {MONEY}, "
        "product_tier string"
    ),
    "representatives": "rep_id bigint, rep_name string, last_name string, rep_type string",
    "survey_responses": (
        "respondent_id bigint, form string, status_group int, credits double, pi_sum double, "
        "phq9_sum double, "
        + ", ".join(f"p{i} int" for i in range(1, 8)) + ", "
        + ", ".join(f"s{i} int" for i in range(1, 15)) + ", "
        + ", ".join(f"n{i} int" for i in range(1, 11))
    ),
    "trial_scores": (
        "participant_id bigint, pints0_dim double, pints0_bright double, pints2_dim double, "
        "pints2_bright double, pints4_dim double, pints4_bright double, pints6_dim double, "
        "pints6_bright double"
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessors for the input tables under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)


def read_jdbc(spark: SparkSession, url: str, table: str, schema_name: str | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int = 64, properties: dict | None = None) -> DataFrame:
    """Read a database table in parallel slices of ``partition_column``.

    Without a partition column the read is a single task, so pass one for any
    large table. Filters applied afterwards are pushed into the remote query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions))
    if schema_name:
        reader = reader.option("customSchema", SCHEMAS[schema_name])
    return reader.load()
