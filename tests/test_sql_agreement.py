"""Tests that exact queries match their independent reference SQL."""

import pytest
from postlens.queries import catalog, sql
from tests.support import assert_matches_sql

QUERIES = catalog()


@pytest.mark.parametrize("name", ["detect_language", "load_post_files", "noise_census"])
def test_query_matches_reference_sql_on_sample_tables(spark, sample, name):
    assert_matches_sql(QUERIES[name](spark, sample), sample, name)
