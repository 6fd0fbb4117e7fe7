"""Test that each query returns the same rows as its reference SQL, where defined."""

import importlib

import pytest

from hitwatch.plans.registry import QUERIES
from tests.compare import assert_matches_sql


def get_reference_sql(name: str) -> str | None:
    sql_module = importlib.import_module(f"{QUERIES[name].__module__}_sql")
    return getattr(sql_module, f"{name.upper()}_SQL", None)


WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]

# These queries use a different plan when a table is too large to broadcast or has a hot key.
SIZE_DEPENDENT_QUERIES = [
    "bot_link_distance",
    "daily_file_audit",
    "feed_store_merge",
    "hidden_bot_job",
    "hour_drilldown_job",
    "ip_burst_rates",
    "ip_request_rhythm",
    "linked_address_groups",
    "minute_show_matches",
    "multi_device_marks",
    "navigation_surprise",
    "night_activity_job",
    "page_order_by_agent",
    "page_order_by_arrival",
    "page_order_job",
    "page_order_shares",
    "peaks_without_bots",
    "session_anomaly_scorecard",
    "shared_sessions",
    "show_audience",
    "stream_hidden_bot_alerts",
    "stream_page_order",
]


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_realistic_traffic(spark, sample_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_dir), get_reference_sql(name), sample_dir
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_cases(spark, odd_dir, name):
    assert (
        assert_matches_sql(
            QUERIES[name](spark, odd_dir), get_reference_sql(name), odd_dir
        )
        > 0
    )


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_matches_sql_with_large_data_plans(spark, odd_dir, as_if_huge, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), get_reference_sql(name), odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in WITH_SQL:
        assert_matches_sql(result_df, get_reference_sql(name), empty_dir)
    else:
        assert result_df.collect() == []
