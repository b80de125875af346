"""Compare each exact-result query with its DuckDB SQL on sample, edge-case and empty data."""

from functools import partial

import pytest

from renewlens.cleaning import sql as cleaning
from renewlens.models import sql as models
from renewlens.plans import sql as plans
from renewlens.quality import sql as quality
from renewlens.registry import QUERIES
from renewlens.reports import sql as reports
from renewlens.session import run_concurrently
from renewlens.streaming import sql as streaming
from tests.support import LOW_HOT_KEY_THRESHOLD, assert_matches_sql

STATEMENTS = {
    name: statement
    for module in (cleaning, quality, reports, models, plans, streaming)
    for name in QUERIES
    if isinstance(statement := getattr(module, name.upper(), None), str)
}


def test_only_approximate_and_ml_queries_lack_reference_sql():
    assert QUERIES.keys() - STATEMENTS.keys() == {
        "spelling_variants",
        "approx_customers_by_segment",
        "approx_clv_percentiles",
        "churn_model",
        "revenue_forecast",
        "band_model",
        "customer_segments",
    }


@pytest.fixture(scope="module")
def sessions(spark, sample_dir, awkward_dir, empty_dir):
    """Create one session per dataset. Edge-case data uses skew handling and many partitions."""
    sessions_by_dir = {
        data_dir: spark.newSession()
        for data_dir in (sample_dir, awkward_dir, empty_dir)
    }
    for key, value in LOW_HOT_KEY_THRESHOLD.items():
        sessions_by_dir[awkward_dir].conf.set(key, value)
    return sessions_by_dir


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_all_datasets(spark, sessions, name):
    def assert_query_matches(data_dir):
        assert_matches_sql(
            QUERIES[name](sessions[data_dir], data_dir), STATEMENTS[name], data_dir
        )

    run_concurrently(
        spark, [partial(assert_query_matches, data_dir) for data_dir in sessions]
    )
