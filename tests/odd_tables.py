"""Edge-case input tables. All values, including the malformed ones, are synthetic test data."""

import random
from datetime import datetime, timedelta

from tests.builders import at, make_hit

USER_AGENTS = [
    None,
    "",
    "Browser/1",
    "Browser/2",
    "MegaBOT",
    "a Spider crawls",
    "bоt",
    "SPİDER",
    '"q"',
]
URLS = [None, "", "/", "/a", "/a/", "/A", "/a?x=1#y", "/б"]
TITLES = [None, "", " padded ", 'a "b", c', "line\nbreak\r\n", "back\\slash", "\\"]
TITLES += ["Матч 🏒", "null"]
TYPES = [None, "Прочее", "прочее", "Прочее ", "", "Я", "￿", "😀", *"abcdefghij"]
PAGE_NUMBERS = [None, 0, -1, 1, 1, 2, 2, 3, 3, 4, 7, 4294967295]

# In the test session's time zone, DST moves the clock from 02:00 to 03:00 on the fourth day.
DST_TRANSITION = at(days=3, hours=2)


def build_tables() -> dict[str, list[dict]]:
    """Build the rows of the five input tables, keyed by table name."""
    rng = random.Random(7)
    return {
        "site_hits": _build_site_hits(rng),
        "hit_feed": _build_hit_feed(rng),
        "legacy_hits": _build_legacy_hits(rng),
        "tv_schedule": _build_tv_schedule(rng),
        "schedule_lines": _build_schedule_lines(),
    }


def _make_event(rng: random.Random, ts: datetime | None) -> dict:
    choice = rng.choice
    flags = [None, False, False, True]
    row = make_hit(
        ts=ts,
        event=choice(
            ["page_view"] * 6 + ["Page_View", "page_view ", "scroll", "", None]
        ),
        ip=choice([None, "", " a", "A", "😀", "￿", *(f"ip{n}" for n in range(30))]),
        ua_is_bot=choice([0] * 8 + [None, 1, 2, -1]),
        ua_header=choice(USER_AGENTS),
        ua_is_pc=choice(flags),
        ua_is_mobile=choice(flags),
        ua_is_tablet=choice(flags),
        session=choice([None, "", *(f"s{n}" for n in range(rng.choice([5, 400])))]),
        visitor=choice([None, "", "v0", "v1", "v2"]),
        number=choice(PAGE_NUMBERS),
        node_id=choice([None, 0, 1, 2]),
        url=choice(URLS),
        title=choice(TITLES),
        main_rubric_id=choice([None, 0, 7]),
        content_is_longread=choice(flags),
        content_editor_id=choice([None, 7]),
        content_author_ids=choice(
            [None, [], [None], [7], [7, None], [None, 7], [7, 7]]
        ),
    )
    if rng.random() < 1 / 3:
        row |= {
            "ip": "hot",
            "randpas_session_id": "hot",
            "randpas_user_agent_id": "hot",
        }
    return row


def _make_near_duplicates(ts: datetime) -> list[dict]:
    """Build distinct events that naive deduplication would merge, then a page-number gap."""
    base = dict(ts=ts, ip="twin", session="twin", visitor="twin", number=1)
    author_lists = [None, [], [None], [7], [7, None], [None, 7]]
    return [
        *(make_hit(**base, content_author_ids=authors) for authors in author_lists),
        make_hit(**base, main_rubric_id=7),
        make_hit(**base, content_editor_id=7),
        make_hit(**base, url="ab", title=""),
        make_hit(**base, url="a", title="b"),
        make_hit(**base | {"number": 5}),
    ]


def _build_site_hits(rng: random.Random) -> list[dict]:
    def sample_timestamp() -> datetime | None:
        base_ts = rng.choice(
            [at(hours=19), at(hours=23.5), at(days=1, hours=7.5), DST_TRANSITION]
        )
        micros = rng.choice([0, 0, 0, 1, 999_999])
        seconds = rng.randrange(-60, 160) * 30
        return None if rng.random() < 0.02 else base_ts + timedelta(0, seconds, micros)

    rows = [
        _make_event(rng, sample_timestamp()) for _ in range(2400)
    ] + _make_near_duplicates(at(hours=19))
    for name, count, bot_flag in (
        ("hundred", 100, 0),
        ("over", 101, 0),
        ("tagged", 101, 1),
    ):
        for day in (0, 1, 2, 4) if name == "over" else (0,):
            rows += [
                make_hit(ip=name, ts=at(days=day, seconds=n), ua_is_bot=bot_flag)
                for n in range(count)
            ]
    rows += [
        make_hit(ip="evening", ts=at(hours=19, seconds=36 * n)) for n in range(-1, 101)
    ]
    rows += [
        make_hit(ip="evening", ts=at(hours=20, microseconds=-1), ua_is_bot=flag)
        for flag in (0, -1)
    ]
    for unit in ("minutes", "hours"):
        drop_ts = at(days=20 if unit == "hours" else 10)
        rows += [
            make_hit(ts=drop_ts + timedelta(**{unit: n})) for n in range(-10, 11) if n
        ] * 2
        rows.append(make_hit(ts=drop_ts))
    rows += [
        make_hit(ip=f"chain{n + offset}", visitor=f"link{n}")
        for n in range(12)
        for offset in (0, 1)
    ]
    rows += [make_hit(ip=ip, ua_is_bot=1) for ip in ("chain0", "chain12")]
    rows += [make_hit(url="/one", node_id=node) for node in (5, 5, None)] + [
        make_hit(url="/none")
    ]
    rows += [
        make_hit(ts=datetime(1969, 12, 31, 23, 59, 59, 500_000)),
        make_hit(ts=datetime(2200, 1, 1)),
    ]
    rows += rng.choices(rows[:2400], k=200) + [rows[0]] * 150
    file_names = [f"data_2024-10-0{day}.parquet" for day in (3, 4, 6)]
    file_names += ["data_2024-13-40.parquet", "x y"]
    return [row | {"file_name": rng.choice(file_names)} for row in rows]


def _build_hit_feed(rng: random.Random) -> list[dict]:
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    delays = [timedelta(seconds=s) for s in (0, 1, 20, 600, 3000)] * 4
    delays += [hour, -hour, hour + microsecond, -hour - microsecond, 50 * hour]
    timestamps = [
        DST_TRANSITION + timedelta(seconds=30 * rng.randrange(-700, 700))
        for _ in range(1500)
    ]
    events = [_make_event(rng, ts) for ts in timestamps] + _make_near_duplicates(
        DST_TRANSITION
    )
    events += rng.choices(events, k=200)
    offsets = [timedelta(0), hour / 2, hour + microsecond]
    events += [
        make_hit(ts=DST_TRANSITION + offset, visitor="pauses") for offset in offsets
    ]
    rows = [
        event | {"received_ts": event["ts"] + rng.choice(delays)} for event in events
    ]
    for ip, untagged_index in (
        ("tagged first", 120),
        ("untagged first", 0),
        ("only tagged", None),
    ):
        for n in range(130):
            ts = DST_TRANSITION + timedelta(
                seconds=n * (20 if untagged_index is None else 200) - 12_000
            )
            rows.append(
                make_hit(
                    ts=ts, received_ts=ts, ip=ip, ua_is_bot=int(n != untagged_index)
                )
            )
    rows += [make_hit(ts=None, received_ts=DST_TRANSITION)] * 2
    rows.sort(key=lambda row: row["received_ts"])
    rows = [row | {"delivery_id": n**3 - 1000} for n, row in enumerate(rows)]
    return rng.sample(rows, len(rows))


def _build_legacy_hits(rng: random.Random) -> list[dict]:
    valid_ts = [
        None,
        "",
        "2024-09-24 10:00:00",
        "2024-09-24T23:59:59.5",
        "2024-02-29 00:00:00.123456",
    ]
    valid_ts += [f"{DST_TRANSITION}"]
    invalid_ts = [
        " 2024-09-24 10:00:00",
        "2024-09-24 10:00:00\n",
        "2024-09-24",
        "2023-02-29 00:00:00",
    ]
    invalid_ts += [
        "2024-09-24 24:00:00",
        "2024-09-24 10:00:60",
        "2024-09-24 10:00:00.1234567",
        "now",
    ]
    invalid_ts += ["2024-09-24 10:00:00Z", "0000-01-01 00:00:00", "2024-9-24 10:00:00"]
    bot_flags = [
        None,
        "",
        "0",
        "1",
        "1.0",
        " 1 ",
        "0.5",
        "-1",
        "+2",
        "True",
        "n/a",
        "NaN",
        "1d",
        "inf",
    ]
    ids = [
        None,
        float("nan"),
        float("inf"),
        0.0,
        12.0,
        12.5,
        -3.0,
        1e19,
        2.0**63,
        2.0**62,
    ]
    return [
        {
            "file_name": name,
            "ts": rng.choice(timestamps),
            "event": "page_view",
            "ua_is_bot": rng.choice(bot_flags),
            "ua_is_pc": rng.choice([None, 0, 1, 2, -1]),
            "randpass_session_id": rng.choice([None, "s"]),
            "node_id": rng.choice(ids),
            "url": rng.choice([None, None, ""]),
            "title": rng.choice([None, None, "t"]),
            "main_rubric_id": rng.choice(ids),
        }
        for name, timestamps in (
            ("good", valid_ts),
            ("mixed", valid_ts + invalid_ts),
            ("timeless", [None, ""]),
        )
        for _ in range(150)
    ]


def _build_tv_schedule(rng: random.Random) -> list[dict]:
    starts = [None, at(hours=19, seconds=30), at(hours=19, microseconds=1)]
    for base_ts in (at(hours=19), at(hours=23.5), DST_TRANSITION):
        starts += [base_ts + timedelta(minutes=5 * n) for n in range(-6, 12)]
    shows = [
        {
            "start_ts": rng.choice(starts),
            "dur": rng.choice([None, 0, -300, 1, 30, 300, 300, 600]),
            "title": rng.choice(TITLES),
            "event_type": rng.choice(TYPES),
            "channel_id": rng.choice([None, 1, 2, 3]),
        }
        for _ in range(150)
    ]
    shows += [
        {"start_ts": at(days=2), "dur": dur}
        for dur in (10**7, 10**10, 2**63 - 1, -(2**63))
    ]
    shows += [
        {"start_ts": at(), "dur": 60, "title": title, "channel_id": 9}
        for title in TITLES
    ]
    for days in (10, 20):
        durations = (3599, 3600, 7139, 7140, 7200, 7201)
        shows += [
            {"start_ts": at(days=days, hours=-2), "dur": dur} for dur in durations
        ]
    shows += shows[:10]
    return [
        show | {"line_no": n}
        for show, n in zip(shows, rng.sample(range(999), len(shows)))
    ]


def _build_schedule_lines() -> list[dict]:
    lines = [
        "start_ts,dur,title,event_type,channel_id",
        "",
        " ",
        ",,,,",
        '"","","","",""',
        "2024-10-03 00:00:00,60,null,,9",
        "2024-10-03 19:00:00,300,first,a,1",
        '2024-10-03 19:00:00,,"second, ""final""",,1',
        f'"{DST_TRANSITION}","-600", padded ,back\\,"007"',
        '2024-12-01 00:00:00,999999999,"line\nbreak","""",-1',
        "2024-12-01 01:00:00,1000000000,t,e,1",
        "2024-12-01 02:00:00,+5,t,e,1",
        "2024-12-01 03:00:00,5,t,e,１",
        "2024-12-01 04:00:00,5,t,e,1\n",
        "2024-12-01T05:00:00,5,t,e,1",
        "2024-02-30 00:00:00,x,t,e,1",
        "2024-12-01 06:00:00,5,t,e",
        "2024-12-01 07:00:00,5,t,e,1,",
        '2024-12-01 08:00:00,5,t,e,"1',
        '2024-12-01 09:00:00,5,"' + 'long, ""text"" ' * 2000 + '",e,1',
        "start_ts,dur,title,event_type,channel_id",
    ]
    return [{"line_no": n, "raw_line": line} for n, line in enumerate(lines, 1)]
