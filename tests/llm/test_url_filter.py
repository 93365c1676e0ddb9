"""URL filter tests. All hosts and filter lists are synthetic."""

import datetime
import random

import pytest

from tests.builders import day, make_df, collect_rows
from tests.llm.corpora import assert_preserves_extra_columns
from tillbook.llm.url_filter import ACTIONS, filter_urls, validity_intervals

pytestmark = pytest.mark.usefixtures("spark")


def make_entries(*rows, time_type: str = "date"):
    return make_df(
        rows, f"list_name string, pattern string, action string, listed_on {time_type}"
    )


def make_captures(*rows, time_type: str = "date"):
    indexed_rows = [(n, *row) for n, row in enumerate(rows)]
    return make_df(indexed_rows, f"n int, url string, fetched_at {time_type}")


def collect_verdicts(captures_df, entries_df) -> list[str]:
    return [
        verdict
        for _, verdict in collect_rows(
            filter_urls(captures_df, entries_df), "n", "verdict"
        )
    ]


def test_validity_intervals_ignore_redundant_and_invalid_entries():
    history = [("remove", 1), ("block", 2), ("block", 2), ("block", 3), ("remove", 5)]
    history += [
        ("allow", 7),
        ("allow", 9),
        ("block", 9),
        ("remove", 9),
        ("ban", 11),
        (None, 11),
    ]
    incomplete_rows = [(None, "a.test", "remove", None), (None, None, "block", day(1))]
    history_rows = [
        (None, "HTTP://A.test/", action, day(day_number))
        for action, day_number in history
    ]
    entries_df = make_entries(*history_rows, *incomplete_rows)
    assert collect_rows(
        validity_intervals(entries_df), "rule", "valid_from", "valid_to", "action"
    ) == [
        ("a.test", day(2), day(5), "block"),
        ("a.test", day(7), day(9), "allow"),
        ("a.test", day(9), None, "block"),
    ]


def test_rules_match_by_host_and_path():
    patterns = ["bad.test", "ok.test/ads", "0.0.1", "10.0.0.2", "[::1]"]
    rules = [*((pattern, "block") for pattern in patterns), ("fine.bad.test", "allow")]
    expected = {
        "https://user:pw@WWW.Bad.Test.:8080/x?y#z": "blocked",
        " bad.test ": "blocked",
        "//bad.test?page=1": "blocked",
        "http://" + "a." * 50_000 + "bad.test" + "/b" * 50_000: "blocked",
        "http://www.fine.bad.test/": "allowed",
        "http://notbad.test/": "unlisted",
        "http://bad.test.example/bad.test": "unlisted",
        "http://bad.test@ok.test/": "unlisted",
        "http://ok.test//ads/1/2": "blocked",
        "http://ok.test/ads?x=/": "blocked",
        "http://ok.test/adsense": "unlisted",
        "http://ok.test/Ads": "unlisted",
        "http://www.ok.test/ads": "unlisted",
        "http://10.0.0.1/": "unlisted",
        "http://10.0.0.2:80": "blocked",
        "http://[::1]:80/": "blocked",
        **dict.fromkeys(
            [None, "", "http://", "no url", "/path", "mailto:a@bad.test"], "bad_url"
        ),
    }
    entries_df = make_entries(*(("list", *rule, day(1)) for rule in rules))
    actual = collect_verdicts(
        make_captures(*((url, day(1)) for url in expected)), entries_df
    )
    assert dict(zip(expected, actual, strict=True)) == expected


@pytest.mark.usefixtures("any_size")
def test_verdicts_match_brute_force_replay_of_list_history():
    choice = random.Random(0).choice
    urls = ["a.test", "x.a.test", "x.a.test/p", "x.a.test/p/q", "b.test", "b.test/p"]
    entries = [
        (choice("LM"), choice(urls), choice(ACTIONS), day(choice(range(20))))
        for _ in range(50)
    ]
    captures = [(choice(urls), day(choice(range(-2, 25)))) for _ in range(400)]

    def replay_entries(url: str, as_of: datetime.date) -> tuple:
        latest_actions = {}
        for name, rule, action, listed_on in sorted(
            entries, key=lambda e: (e[3], ACTIONS.index(e[2]))
        ):
            if listed_on <= as_of and (
                f"{url}/".startswith(f"{rule}/") or url.startswith(f"x.{rule}")
            ):
                latest_actions[name, rule] = action
        active_rules = [
            (len(r), act, name, r)
            for (name, r), act in latest_actions.items()
            if act != "remove"
        ]
        _, action, name, rule = max(active_rules, default=(0, "unlist", None, None))
        return (f"{action}ed", action != "block", name, rule)

    verdicts_df = filter_urls(make_captures(*captures), make_entries(*entries))
    actual = collect_rows(verdicts_df, "n", "verdict", "keep", "list_name", "rule")
    assert actual == [
        (n, *replay_entries(*capture)) for n, capture in enumerate(captures)
    ]


def test_dates_start_at_utc_midnight_regardless_of_session_time_zone(configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    midnight = datetime.datetime(2022, 1, 2, tzinfo=datetime.timezone.utc)
    timestamps = [midnight - datetime.timedelta(microseconds=1), midnight, None]
    captures_df = make_captures(
        *(("a.test", ts) for ts in timestamps), time_type="timestamp"
    )
    entries_df = make_entries(("list", "a.test", "block", day(2)))
    assert collect_verdicts(captures_df, entries_df) == [
        "unlisted",
        "blocked",
        "undated",
    ]


@pytest.mark.parametrize("time_type", ["timestamp", "timestamp_ntz", "string"])
def test_entries_take_effect_at_exact_timestamp(configure, time_type):
    # DST starts in this time zone on the first day of the test data (02:00 jumps to 03:00).
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})

    def make_timestamp(hour: int, microseconds: int = 0, data_type: str = time_type):
        utc_time = datetime.datetime(2022, 3, 27, tzinfo=datetime.timezone.utc)
        utc_time += datetime.timedelta(hours=hour, microseconds=microseconds)
        offset_time = utc_time.astimezone(
            datetime.timezone(datetime.timedelta(hours=9))
        )
        naive_time = utc_time.replace(tzinfo=None)
        iso_string = (offset_time if hour % 4 == 0 else naive_time).isoformat()
        return {
            "timestamp": utc_time,
            "timestamp_ntz": naive_time,
            "string": iso_string,
        }[data_type]

    history = {
        2: "block",
        3: "remove",
        8: "allow",
        9: "allow",
        18: "block",
        30: "block",
    }
    history |= {80: "remove", 120: "allow", 150: "block", 151: "remove"}
    offsets = [(hour, microseconds) for hour in range(180) for microseconds in (-1, 0)]
    verdicts = {
        None: "unlisted",
        "remove": "unlisted",
        "allow": "allowed",
        "block": "blocked",
    }
    latest_entry_hours = [
        max((h for h in history if (h, 0) <= offset), default=None)
        for offset in offsets
    ]

    entries = (
        ("list", "a.test", action, make_timestamp(hour))
        for hour, action in history.items()
    )
    entries_df = make_entries(*entries, time_type=time_type)
    captures_df = make_captures(
        *(("x.a.test/p", make_timestamp(*offset)) for offset in offsets),
        time_type=time_type,
    )
    assert collect_verdicts(captures_df, entries_df) == [
        verdicts[history.get(hour)] for hour in latest_entry_hours
    ]

    dtype = "timestamp_ntz" if time_type == "string" else time_type
    intervals = [(2, 3), (8, 18), (18, 80), (120, 150), (150, 151)]
    expected_df = make_df(
        [[make_timestamp(h, 0, dtype) for h in bounds] for bounds in intervals],
        f"a {dtype}, b {dtype}",
    )
    assert collect_rows(
        validity_intervals(entries_df), "valid_from", "valid_to"
    ) == collect_rows(expected_df)


def test_handles_empty_input_and_column_name_collisions():
    captures_df = make_captures(("a.test", day(1)))
    entries_df = make_entries(("list", "a.test", "block", day(1)))
    assert (
        collect_verdicts(captures_df.union(captures_df), make_entries())
        == ["unlisted"] * 2
    )
    assert collect_verdicts(make_captures(), entries_df) == []
    assert_preserves_extra_columns(lambda df: filter_urls(df, entries_df), captures_df)
