"""Small edge-case tables for tests. All data, including the malformed lines, is synthetic."""

import json
import random
from datetime import date, timedelta
from pathlib import Path

from tests.building import add_parquet_file, parse_utc, key, make_measurement

TEST_NAMES = [
    "vanilla_tor",
    "vanilla_tor",
    "tor",
    "psiphon",
    "http_requests",
    "meek_fronted_requests_test",
    "bridge_reachability",
    "torrent_check",
    "dns_check",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded\t",
    "a,b",
    '"',
    '""',
    'say "hi", twice',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "\r",
    "dos\r\nlines\n",
    "\\N",
    "null",
    "NA",
    "#comment",
    "Zürich",
    "\uffee",
    "😀",
]

EDGE_CASE_LINES = [
    "",
    " \t",
    "[]",
    "{}",
    "null",
    "7",
    '"tor"',
    "[1, 2]",
    '[{"test_name": "tor"}, null]',
    '[[{"test_name": "tor"}]]',
    '{"test_name": "tor"} trailing',
    '{"test_name": "tor"}{"test_name": "tor"}',
    "{'test_name': 'tor'}",
    '  {"test_name": "tor"}\r',
    '{"test_name": "vanilla_to\\u0072", "probe_cc": "\\u0044E"}',
    '{"Test_Name": "tor", "parent": {"test_name": "tor"}}',
    "upload\rinterrupted",
    "naïve text",
]

EDGE_CASE_DATES = ["2020-5-1", "2020-02-30", "2020-05-28 ", "0000-01-01", 18410, None]

EDGE_CASE_RUNTIMES = [300.0, 0.0, -0.0, -1.0, 1e300, None, float("nan"), float("inf")]

LOG_LINES = [
    "2020-03-08 01:59:58 [notice] progress 0% (wake)",
    "2020-03-08 03:00:01 [notice] progress 10% (greet)",
    "2020-03-08 02:30:00 [notice] progress 010% (greet)",
    "2020-02-30 02:30:00 [notice] progress 25% (fetch_map)",
    "2020-03-08 03:00:09 [notice] progress 50% (join)\r",
    "2020-03-08 03:00:09 [notice] progress 1000% (join)",
    "2020-03-08 03:00:10 [warn] peer 192.0.2.1:9 stayed silent",
    "",
]

EDGE_CASE_KEYS = [
    key(day="2020-02-30"),
    key(stamp="20200528T250000Z"),
    key(stamp="20200528T093060Z"),
    key(stamp="20200528T09Z"),
    key(stamp="19691231T235959Z"),
    key(report="with-dash"),
    key(report="only_blank"),
    key(report="50% of (1) [é]"),
    key(country=""),
    key(test="dns_check", report="history"),
    key(test="TOR"),
    key(test="a=b:c"),
    key(day="2020-05-28/retry", stamp="20200528T093000Z"),
    key().replace("autoclaved/jsonl", "staging/history"),
    key() + ".bak",
    "autoclaved/jsonl/2020-05-31/_done_tor",
    "autoclaved/jsonl/2020-05-3tor",
    "tor",
]

CONFIGS = [
    (1, "autoclaved/jsonl/", ["2020-05-2", "2020-05-28", "2020-05-2"], ["tor", "tor"]),
    (2, "autoclaved/jsonl/", ["2020-05-28/", "2020-0?", "2031"], None),
    (3, "", [""], ["(1) [", "dns.check"]),
    (4, "staging/", ["history/2020-05-28/"], [""]),
    (5, None, ["2020"], None),
    (6, "", None, None),
    (7, "", [], None),
    (8, "", [None], None),
    (9, "", [""], []),
    (-10, "", [""], ["tor", None]),
]


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write all six tables, each split across two Parquet files."""
    rng = random.Random(seed)
    days = [
        "2019-12-31",
        "2020-04-30",
        "2020-05-01",
        "2020-05-28",
        "2020-05-28",
        "2020-05-31",
    ]
    keys = EDGE_CASE_KEYS + [
        key(
            test_name,
            day,
            rng.choice([None, None, "20190430T193926Z"]),
            rng.choice(["DE", "IR"]),
            i,
        )
        for test_name in dict.fromkeys(TEST_NAMES)
        for i, day in enumerate(days)
    ]
    lines_by_key = {
        object_key: _generate_object_lines(rng, object_key) for object_key in keys
    }
    lines_by_key[key(report="only_blank")] = ["", " ", "[]"]
    listed_keys = [object_key for object_key in keys if rng.random() < 0.9]
    manifest_keys = [*keys, "", "gone_tor", " "]
    postfixes = ["2020-05-2", "2020-05-28/", ""]
    manifest_rows = [
        (rng.choice(manifest_keys), rng.choice(postfixes)) for _ in range(120)
    ]
    tables = {
        "archive_objects": [
            _generate_listing_row(rng, object_key, lines_by_key[object_key])
            for object_key in listed_keys
        ],
        "archive_lines": [
            (object_key, 5 * i - 3, line)
            for object_key in keys
            for i, line in enumerate(lines_by_key[object_key])
        ],
        "measurements": _generate_measurements(rng),
        "manifest_lines": [*manifest_rows, ("", "only empty")],
        "object_events": _generate_events(rng, keys),
        "scan_configs": CONFIGS,
    }
    for table_name, rows in tables.items():
        rows = rng.sample(rows, len(rows))
        add_parquet_file(folder, table_name, rows[::2])
        add_parquet_file(folder, table_name, rows[1::2])
    return str(folder)


def _generate_listing_row(
    rng: random.Random, object_key: str, lines: list[str]
) -> tuple:
    size = sum(len(line.encode()) + 1 for line in lines)
    last_modified = parse_utc(
        rng.choice(["2020-05-28T23:59:59.999999", "2020-05-29", "2020-06-02"])
    )
    return (
        object_key,
        rng.choice([size, size, size + 1, 40]),
        last_modified,
        rng.choice("abc"),
    )


def _generate_object_lines(rng: random.Random, object_key: str) -> list[str]:
    test_name = next(
        (test_name for test_name in TEST_NAMES if f"-{test_name}-" in object_key), "tor"
    )
    lines = []
    for _ in range(rng.choice([0, 1, 6, 14])):
        records = [
            _generate_record(rng, rng.choice([test_name] * 20 + TEST_NAMES))
            for _ in range(2)
        ]
        valid_json = json.dumps(records[0], ensure_ascii=rng.random() < 0.5)
        truncated_json = valid_json[: rng.randrange(len(valid_json))]
        variants = [
            valid_json,
            json.dumps(records),
            truncated_json,
            rng.choice(EDGE_CASE_LINES),
        ]
        lines += rng.choices(variants, [12, 2, 1, 4]) * rng.choice([1, 1, 1, 2])
    return lines


def _generate_record(rng: random.Random, test_name: str) -> dict:
    def sample_fields(**choices: list) -> dict:
        """Sample most of the fields in random order, favoring each field's first choice."""
        names = [
            name
            for name in rng.sample(list(choices), len(choices))
            if rng.random() < 0.93
        ]
        return {
            n: choices[n][0] if rng.random() < 0.5 else rng.choice(choices[n])
            for n in names
        }

    def generate_request():
        fields = sample_fields(
            via_tor=[False, True, True, "yes"],
            failure=[None, "", "reset"],
            response=[sample_fields(code=[200, 404, "200", None]), 3],
        )
        return rng.choice([fields] * 10 + [None, 5])

    def generate_target_check():
        fields = sample_fields(
            protocol=["masked", "", None],
            failure=[None, "", 3],
            connect_ms=[12, 1.5, "slow"],
        )
        return rng.choice([fields] * 10 + [None, "skipped"])

    test_keys = sample_fields(
        success=[True, False, None, "true", 1],
        timeout=[300, 300.5, "300", None],
        error=EDGE_CASE_TEXTS,
        requests=[[generate_request() for _ in range(4)], [], None],
        targets=[
            {
                name: generate_target_check()
                for name in ("10.0.0.1:443", "Alpha", "alpha")
            },
            {},
            "none",
        ],
        empty=[{}, {"inner": {}}],
        always_empty=[[]],
        grid=[[[1, 2.5], []], None],
    )
    return sample_fields(
        test_name=[
            test_name,
            test_name,
            test_name,
            test_name,
            f"{test_name} ",
            test_name.upper(),
            None,
        ],
        id=["a", 7, None, True],
        bucket_date=["2020-05-28", "2020-05-01", *EDGE_CASE_DATES],
        probe_cc=["DE", "IR", "de", "", None],
        annotations=[sample_fields(platform=["linux", "", None]), None, "none", [1]],
        input=[
            "http://Host.example:80/a",
            "https://b.example?x",
            "://",
            "front:origin",
            "",
            None,
        ],
        options=[["-a", None], [], "-a", None],
        measurement_start_time=[
            "2020-05-01 09:30:00",
            "2020-03-08T02:30:00Z",
            "not set",
            15883,
        ],
        test_runtime=[1.5, 2, -1.0, "slow", "1.5", None],
        test_keys=[test_keys, test_keys, None],
        sometimes=["", 5],
        hollow=[{}],
    )


def _generate_measurements(rng: random.Random) -> list[dict]:
    rows = []
    test_names = (
        ["vanilla_tor"] * 12 + ["bridge_reachability"] * 3 + TEST_NAMES + [None]
    )
    for i in range(900):
        day = date(2020, 3, 27) + timedelta(
            rng.choice([0, 1, 2, 5, 7, 8, 14, 15, 34, 35, 36, 42])
        )
        start_time = parse_utc(day.isoformat()) + timedelta(
            minutes=30 * rng.randrange(4), microseconds=rng.choice([0, 0, 1])
        )
        row = make_measurement(
            id=rng.choice([f"m{i // 2}", f"m{i}", f"m{i}", f"m{i}", "", None]),
            report_id=rng.choice(
                [f"r{(i + 1) // 2}"] * 30 + EDGE_CASE_TEXTS[-2:] + [None]
            ),
            test_name=rng.choice(test_names),
            bucket_date=rng.choice([day] * 9 + [None]),
            measurement_start_time=rng.choice(
                [start_time] * 20 + [None, parse_utc("1969-12-31T23:59:59.5")]
            ),
            test_start_time=rng.choice(
                [
                    start_time,
                    parse_utc("2020-11-01T08:30"),
                    parse_utc("2020-11-01T09:30"),
                ]
            ),
            probe_cc=rng.choice(["DE"] * 8 + ["RU", "RU", "de", "", None]),
            probe_asn=rng.choice(["AS1"] * 4 + ["AS2", "AS3", "", None]),
            probe_city=rng.choice(EDGE_CASE_TEXTS),
            platform=rng.choice(["linux"] * 20 + ["ios"] * 10 + EDGE_CASE_TEXTS),
            input=rng.choice(["b1", "b2", "B2", "", None]),
            software_name=rng.choice(["probe", "", None]),
            options=rng.choice([None, [], [None], ["a", None]]),
            test_runtime=rng.choice([rng.uniform(0, 400)] * 30 + EDGE_CASE_RUNTIMES),
            success=rng.choice([day.day % 3 > 0] * 6 + [False, None]),
            timeout=rng.choice([300, 300, 0, None]),
            error=rng.choice(EDGE_CASE_TEXTS),
            tor_progress=rng.choice([0, 10, 25, 100, -5, None]),
            tor_progress_summary=rng.choice(EDGE_CASE_TEXTS[-2:] + [None]),
            tor_version=rng.choice(["1", "2", "", None]),
            transport_name=rng.choice(["masked", "", None]),
            tor_log=rng.choice(
                ["\n".join(rng.choices(LOG_LINES, k=5))] * 5 + ["", None]
            ),
        )
        null_annotation_rows = [
            {**row, "annotations": {"platform": None}},
            {**row, "annotations": None},
        ]
        variants = [
            [row],
            [row, row],
            null_annotation_rows,
            [{**row, "test_keys": None}],
        ]
        rows += rng.choices(variants, [20, 1, 1, 1])[0]
    for country, bridge, day in [
        ("RU", "found", 1),
        ("RU", "retired", 9),
        ("IR", "offline", 1),
    ]:
        attempt = {"test_name": "bridge_reachability", "input": bridge}
        failure = {**attempt, "probe_cc": country, "bucket_date": date(2020, 5, day)}
        rows += [make_measurement(success=False, **failure)] * 3
        rows.append(make_measurement(success=bridge != "offline", **attempt))
    return [*rows, {}, {}]


def _generate_events(rng: random.Random, keys: list[str]) -> list[tuple]:
    event_keys = [
        *keys[::2],
        key(day="2020-06-09"),
        key(day="2020-06-10"),
        "autoclaved/jsonl/2020-tor",
    ]
    events = [
        (
            event_id,
            rng.choice(event_keys),
            rng.choice(["put", "put", "delete", "PUT"]),
            parse_utc("2020-06-09") + timedelta(hours=rng.randrange(3)),
            rng.choice([event_id, None]),
            rng.choice(["new", None]),
        )
        for event_id in range(-5, 100)
    ]
    return events + events[::7]
