"""Test that detectors distinguish injected anomalies from benign traffic. All data is synthetic."""

import ipaddress
import random
from collections import defaultdict

import pytest

from hitwatch.functions.networks import network
from hitwatch.operators import bots, health, journeys, pacing
from hitwatch.plans.bots import heavy_networks
from tests.builders import at, make_hit, hits
from tests.compare import assert_same_rows, connect


def get_subnet(ip: str) -> str | None:
    try:
        address = ipaddress.ip_address(ip.strip(" "))
    except ValueError:
        return None
    address = getattr(address, "ipv4_mapped", None) or address
    return str(
        ipaddress.ip_network(
            (address, 24 if address.version == 4 else 64), strict=False
        )
    )


def normalize_network(cidr: str | None) -> str | None:
    return cidr and str(ipaddress.ip_network(cidr))


def test_network_matches_stdlib_ipaddress(spark):
    addresses = [
        "10.0.0.1",
        " 192.0.2.255 ",
        "0.0.0.0",
        "::FFFF:10.1.2.3",
        "::",
        "::1",
        "1::",
    ]
    addresses += [
        "2001:DB8:0C84::7",
        "2001:db8:0:0:1:2:3:4",
        "1::3:4:5:6:7:8",
        "1:2:3:4:5:6:7::",
    ]
    addresses += [
        "",
        "hot",
        "10.0.0",
        "10.0.0.256",
        "10.0.01.1",
        "10.0.0.1\n",
        "1::2::3",
        ":::",
    ]
    addresses += ["1:2:3:4:5:6:7", "1:2:3:4::5:6:7:8", "12345::1", "g::1", "１0.0.0.1"]
    rows = (
        hits(spark, [make_hit(ip=ip) for ip in addresses])
        .select("ip", network())
        .collect()
    )
    assert {ip: normalize_network(cidr) for ip, cidr in rows} == {
        a: get_subnet(a) for a in addresses
    }


def test_high_volume_networks_aggregate_ip_counts_by_subnet(spark, sample_dir):
    ip_stats_by_subnet = defaultdict(list)
    with connect(sample_dir) as conn:
        ip_sql = """SELECT ip, count(*), count(*) FILTER (ua_is_bot > 0)
                    FROM site_hits WHERE ip IS NOT NULL GROUP BY ip"""
        for ip, requests, bot_requests in conn.sql(ip_sql).fetchall():
            ip_stats_by_subnet[get_subnet(ip)].append(
                (1, requests, bot_requests, requests * (requests <= 100))
            )
    totals = [
        (subnet, *map(sum, zip(*stats)))
        for subnet, stats in ip_stats_by_subnet.items()
        if subnet
    ]
    expected = [total for total in totals if total[4] > 100]
    actual = heavy_networks(spark, sample_dir).collect()
    assert any(total[2] > 100 >= total[4] for total in totals)
    assert_same_rows(
        [(normalize_network(row.network), *row[1:]) for row in actual], expected
    )


def test_flags_ip_rotation_but_not_subnet_dominated_by_one_ip(spark):
    rows = [make_hit(ip=f"2001:db8::{n % 30}") for n in range(120)] + [
        make_hit(ip="10.0.0.1")
    ] * 120
    rows.append(make_hit(ip="10.0.0.2"))
    networks_df = bots.find_high_volume_networks(
        bots.build_ip_profiles(hits(spark, rows))
    )
    assert_same_rows(networks_df, [("2001:db8:0:0::/64", 30, 120, 0, 120)])


def test_periodicity_flags_slow_poller_but_not_human_reader(spark):
    rows = [
        make_hit(ip="poller", ts=at(seconds=90 * n + 0.3 * (n % 3))) for n in range(21)
    ] * 2
    rows += [make_hit(ip="reader", ts=at(seconds=n * n)) for n in range(41)]
    rows += [make_hit(ip="crowd", ts=at(seconds=n)) for n in range(31)]
    rows += [make_hit(ip="brief", ts=at(minutes=n)) for n in range(3)] + [
        make_hit(ip="once"),
        make_hit(ts=None),
    ]
    assert_same_rows(
        pacing.request_periodicity(hits(spark, rows)),
        [
            ("poller", 20, 90, 1.0, True),
            ("reader", 40, 1, 0.025, False),
            ("crowd", 30, 1, 1.0, False),
            ("brief", 2, 60, 1.0, False),
        ],
    )


def test_shared_session_revisits_ips_but_roaming_session_does_not(spark):
    ips_by_session = {"shared": "ababa", "phone": "aabbc", "desk": "aaaaa", "": "ababa"}
    rows = [
        make_hit(session=session, ip=ip, ts=at(minutes=minute))
        for session, ips in ips_by_session.items()
        for minute, ip in enumerate(ips)
    ]
    sessions_df = journeys.shared_sessions(hits(spark, rows))
    assert_same_rows(sessions_df, [("shared", 5, 2, 4, 3), ("phone", 5, 3, 2, 0)])


def test_crawler_has_highest_navigation_surprisal(spark):
    rng = random.Random(6)
    sections_by_session = {
        f"reader {n}": [None, n % 5, n % 5, n % 5, None] for n in range(100)
    }
    sections_by_session["crawler"] = rng.sample(range(5), 5) * 2
    rows = [
        make_hit(session=session, main_rubric_id=section, ts=at(minutes=minute))
        for session, sections in sections_by_session.items()
        for minute, section in enumerate(sections)
    ]
    scores = (
        journeys.navigation_surprise(hits(spark, rows))
        .orderBy("surprise_bits")
        .collect()
    )
    assert scores[-1].session_id == "crawler"
    assert scores[-1].surprise_bits > 3 * scores[-2].surprise_bits


def test_fill_rate_drift_flags_only_affected_file_and_column(spark):
    rows = [
        make_hit(file_name=name, node_id=None if name == "c" and n % 2 else n)
        for name in "abc"
        for n in range(10)
    ]
    drifted_df = health.fill_rate_drift(hits(spark, rows)).where("has_drifted")
    assert_same_rows(drifted_df, [("c", 10, "node_id", 0.5, 1.0, True)])


@pytest.mark.parametrize("span_seconds", [1, 60, 86_400])
def test_burst_rates_match_brute_force_sliding_window(spark, as_if_huge, span_seconds):
    rng = random.Random(span_seconds)
    offsets_by_ip = {
        ip: [rng.randrange(-20, 20) * span_seconds / 4 for _ in range(count)]
        for ip, count in {"flood": 300, "some": 15, "one": 1}.items()
    }
    expected = []
    for ip, offsets in offsets_by_ip.items():
        counts = {
            t: sum(t - span_seconds < other <= t for other in offsets)
            for t in sorted(offsets)
        }
        peak_offset = max(counts, key=counts.get)
        expected.append(
            (ip, len(offsets), counts[peak_offset], at(seconds=peak_offset))
        )
    rows = [
        make_hit(ip=ip, ts=at(seconds=t))
        for ip, offsets in offsets_by_ip.items()
        for t in offsets
    ]
    assert_same_rows(pacing.burst_rates(hits(spark, rows), span_seconds), expected)
