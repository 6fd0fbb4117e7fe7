"""Test physical plan properties that query results on small datasets would not reveal."""

import re

import pytest

from hitwatch.plans.registry import QUERIES


@pytest.fixture
def plan(spark, odd_dir, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


@pytest.mark.parametrize(
    "name, columns",
    [
        ("minute_local_maxima", {"ts", "event"}),
        ("top_ips", {"ip"}),
        ("bot_threshold_sweep", {"ip", "ua_is_bot", "ua_header"}),
        ("missing_node_top_urls", {"node_id", "url"}),
        ("interval_features", {"ts", "ip", "ua_is_bot"}),
    ],
)
def test_unused_columns_are_pruned(plan, name, columns):
    assert get_scanned_columns(plan(name)) == columns


def test_page_view_filter_is_pushed_down(plan):
    assert "EqualTo(event,page_view)" in plan("second_local_maxima")


@pytest.mark.parametrize(
    "name",
    [
        "minute_show_matches",
        "show_audience",
        "programme_type_lift",
        "traffic_drops",
        "peaks_without_bots",
    ],
)
def test_no_cartesian_or_nested_loop_joins(plan, name):
    assert not re.search("CartesianProduct|NestedLoop", plan(name))


def test_window_group_limit_is_applied_before_shuffle(plan):
    assert re.search(r"row_number\(\), 10, Partial", plan("every_hour_top_ips"))


@pytest.mark.parametrize("name", ["hidden_bot_job", "multi_device_marks"])
def test_lookup_is_broadcast_when_small_and_salted_when_large(plan, request, name):
    assert "hashpartitioning" not in plan(name)
    request.getfixturevalue("as_if_huge")
    assert re.search(r"hashpartitioning\(.*_salt", plan(name))
