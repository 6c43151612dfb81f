"""Every job that ships a DuckDB statement returns exactly that statement's rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duck
from tidewater.catalog import jobs
from tidewater.plans import reference_sql, reference_sql_names

NAMES = reference_sql_names()


def test_every_statement_belongs_to_a_job():
    assert set(NAMES) <= set(jobs())


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement(spark, small_dir, name):
    actual = jobs()[name](spark, small_dir)
    expected = duck(reference_sql(name), small_dir)
    assert list(actual.columns) == list(expected.columns)
    if "correlation" in actual.columns:  # its last digits depend on the order of summation
        actual = actual.withColumn("correlation", F.round("correlation", 9))
    assert_same_rows(actual, expected)
