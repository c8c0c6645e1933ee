"""The snapshot job against its plain-SQL statement, on the regular and the odd tables."""

import os

import pytest

from helpers import assert_same, rows_as_dicts, sql_rows
from ledgerline.plans import delinquency as D
from ledgerline.sql import reference_sql

COLS = D.SNAPSHOT_COLUMNS


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_snapshot_matches_sql(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = rows_as_dicts(D.delinquency_snapshot_daily(spark, base).collect(), COLS)
    want = sql_rows(base, reference_sql()["delinquency_snapshot_daily"], COLS)
    assert got, "no active loans"
    assert_same(got, want, ["loan_id"], COLS)
