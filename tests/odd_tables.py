"""Generators for small edge-case input tables, each skewed toward one hot key.

All data is synthetic, including the intentionally malformed strings.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gaugeboard.sources.tables import SCHEMAS

FILES_PER_TABLE = 3
# These recordings are constant or dominated by duplicates, so their labels cannot be predicted from the signal.
MALFORMED_RECORDING_IDS = (3, 25, 26, 27, 28)
LOCAL_MIDNIGHT_MS = 1_583_596_800_000
NEW_YORK_DST_GAP_TIME = datetime(2020, 3, 8, 2, 30)

EDGE_CASE_NUMBERS = [" 2 ", "+.5", "5.", "-1E0", "1e-3", "-0", "007"]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "-Infinity",
    "1e999",
    "1,5",
    "1.5f",
    "0x1p3",
    "１",
    "1\n",
    "\t1",
    ".",
    "9" * 400,
]
EDGE_CASE_LINES = [
    "",
    " ",
    "\t",
    "Time\tX",
    "1st axis\tg",
    " 144800.000\t1",
    "094800.000\t1",
    "144800.000",
    "144800.000\t",
    "144800.000\t\t",
    "144800.000\t\tx",
    "144\t1",
    "14😀8\t1",
    "144😀\t1",
    "1448\t2\textra",
    "1e+2\t3",
    "1448 \t 4 ",
    "144800.000\tNaN",
    "1" * 10_000,
    "1\u2028x\x0by\x85z\t1",
    "\ufeff144800.000\t1",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2020-02-30 00:00:00",
    "2020-03-02 24:00:00",
    "2020-3-2 10:00:00",
    " 2020-03-02 10:00:00",
    "2020-03-02 10:00:00\n",
    "2020-03-02T10:00:00",
    "2020-03-02 10:00:60",
    "２０２０-03-02 10:00:00",
    "2020-02-29 23:59:59",
    "1969-12-31 23:59:59",
    str(NEW_YORK_DST_GAP_TIME),
]
TEAMS = [
    "巡游队",
    "76人",
    "甲76人",
    "76人乙",
    *(f"{prefix}{suffix}" for prefix in "东南西北" for suffix in "狐鹤豹"),
]

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def write_table(output_dir: Path, name: str, rows: list[tuple]) -> None:
    """Write rows as a Parquet table split across multiple part files."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(", "))
    )
    table_dir = output_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True)
    for part in range(FILES_PER_TABLE):
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows[part::FILES_PER_TABLE]
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_dir / f"part-{part}.parquet"
        )


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Generate and write all nine edge-case tables."""
    rng = random.Random(seed)
    signal_builders = (
        sample_lines,
        topic_messages,
        note_messages,
        readings,
        recordings,
        controller_lines,
    )
    for builder in (*signal_builders, games, players, tool_changes):
        rows = builder(rng)
        rng.shuffle(rows)
        write_table(output_dir, builder.__name__, rows)


def format_time_of_day(ms: int) -> str:
    """Format milliseconds since midnight as ``HHmmss.SSS``."""
    return (datetime.min + timedelta(milliseconds=ms)).strftime("%H%M%S.%f")[:-3]


def sample_lines(chance: random.Random) -> list[tuple]:
    line_counts = {
        "a/2.txt": 300,
        "b/2.txt": 40,
        "10.txt": 40,
        "old disk/x/y/Run 7.TXT": 40,
        "3": 1,
    }
    line_counts |= {"机床/𝒳.txt": 9, "\uff5e": 9}
    edge_case_paths = [
        "_hidden/a.txt",
        ".dot",
        "_SUCCESS",
        "14:48.txt",
        "k=v/[1]*.txt",
        "100%20.gz",
        "3.roll-1",
        "x._COPYING_",
    ]
    rows = [
        ("starts empty", 1, ""),
        ("starts empty", 2, "144800.000\t1"),
        ("only empty", 1, ""),
    ]
    rows += [
        ("all odd", line_number, line)
        for line_number, line in enumerate(reversed(EDGE_CASE_LINES), start=1)
    ]
    for path, line_count in (line_counts | dict.fromkeys(edge_case_paths, 6)).items():
        rows += [
            (path, line_number, _random_line(chance))
            for line_number in range(1, line_count + 1)
        ]
    return rows


def topic_messages(chance: random.Random) -> list[tuple]:
    messages = [
        ("m2.x", LOCAL_MIDNIGHT_MS + 9_000_999, payload)
        for payload in [None, *EDGE_CASE_LINES]
    ]
    messages += [("m1.x", LOCAL_MIDNIGHT_MS + 5, "144800.000\t2")] * 200
    messages += [
        (topic, timestamp_ms, "120000.000\t1")
        for topic in ("m3.x", "m3.y", "m3")
        for timestamp_ms in (-1, -5000, -10_001)
    ]
    for delta_ms in (-60_001, -60_000, 0, 60_000, 60_001, 86_400_000):
        messages.append(("m4.y", LOCAL_MIDNIGHT_MS + delta_ms, "odd stamp\t4"))
    messages.append(("m4.x", LOCAL_MIDNIGHT_MS, "odd stamp\t3"))
    for midnight_ms in (LOCAL_MIDNIGHT_MS, LOCAL_MIDNIGHT_MS + 8 * 3_600_000):
        messages += [
            ("m5.x", midnight_ms + step * 10_000, "120000.000\t1")
            for step in range(-3, 4)
        ]
        timestamp_ms = midnight_ms - 100_000
        for _ in range(200):
            timestamp_ms += chance.choices(
                [0, 250, 9_999, 10_000, 10_001], [3, 40, 1, 1, 1]
            )[0]
            messages.append(
                (
                    chance.choice(["m1.x", "m1.x", "m1.y"]),
                    timestamp_ms,
                    _random_line(chance),
                )
            )
    return _assign_partitions_and_offsets(messages, chance)


def note_messages(chance: random.Random) -> list[tuple]:
    vocabulary = ["tool"] * 12 + [
        "Tool",
        "tool,",
        "\u00e9",
        "e\u0301",
        "刀具",
        "😀",
        "\uff5e",
        "a\tb",
    ]
    vocabulary += map(str, range(15))
    payloads = [
        None,
        "",
        " ",
        "\t\n",
        "\x00",
        "\u00a0",
        "\u3000",
        "a  b ",
        " ".join(["long"] * 4000),
    ]
    payloads += [" ".join(chance.choices(vocabulary, k=5)) for _ in range(150)]
    timestamps_ms = [
        LOCAL_MIDNIGHT_MS + delta_ms for delta_ms in (-2001, -2000, -1, 0, 1999, 2000)
    ] + [-1]
    return _assign_partitions_and_offsets(
        [
            (chance.choice(["shift", "repair"]), chance.choice(timestamps_ms), text)
            for text in payloads
        ],
        chance,
    )


def readings(chance: random.Random) -> list[tuple]:
    rows = []

    def add_reading(
        machine_id: int,
        recording_id: int | None,
        day: int,
        time_text: str | None,
        value: str | None,
        slot=...,
    ) -> None:
        loaded_at = datetime(2020, 3, day) + timedelta(
            days=chance.choice([0, 0, 0, 1, 4]), hours=chance.choice([0, 23])
        )
        slot = (time_text or "")[3:4] if slot is ... else slot
        rows.append(
            (
                machine_id,
                recording_id,
                date(2020, 3, day),
                slot,
                time_text,
                value,
                loaded_at,
            )
        )

    for recording_id in range(1, 25):
        ms = 9_000_000 - 20_000
        amplitude = 0.5 + recording_id % 6 * 0.4
        for step in range(
            900 if recording_id == 1 else chance.choice([29, 30, 63, 64, 70])
        ):
            ms += chance.choices(
                [0, 1, 125, 250, 1000, 1001, 5000, 61_000], [2, 1, 30, 30, 3, 1, 1, 0.3]
            )[0]
            value = f"{amplitude * math.sin(step) + chance.gauss(0, 0.1) + 30 * (chance.random() < 0.003):.2f}"
            add_reading(
                1 + recording_id % 3,
                recording_id,
                [8, 8, 9, 12, 15, 16, 22, 23][recording_id % 8],
                format_time_of_day(ms),
                value,
            )
    for recording_id, value in ((25, "0.1"), (26, "0.1"), (27, "0"), (28, "0.75")):
        for step in range(64):
            add_reading(
                recording_id // 27 + 7,
                recording_id,
                9,
                format_time_of_day(86_399_999 - step * 100),
                value,
            )
    for _ in range(300):
        add_reading(1, 3, 12, "023000.000", "1.25")
    for value in EDGE_CASE_NUMBERS + INVALID_NUMBERS:
        add_reading(2, 2, 9, "023001.000", value)
        add_reading(2, None, 9, value, "1", slot="8")
        add_reading(2, 99, 9, "144800.000", "-1", slot=value)
    for time_text in (
        "240000.000",
        "146000.000",
        "144860.000",
        "1448",
        "144800.000 ",
        " 144800.00",
        "1448xx",
        "000000.000",
    ):
        add_reading(
            -1, 98, 2, time_text, "2", slot=chance.choice(["08", "8.0", "8e0", "3"])
        )
    return rows


def recordings(chance: random.Random) -> list[tuple]:
    rows = [
        (25, 7, 20, "2020-03-09 10:00:00", 200.0),
        (26, 7, 20, "2020-03-10 10:00:00", None),
    ]
    rows += [
        (27, 8, 21, "2020-03-09 10:00:00", 5.0),
        (28, 8, 21, "2020-03-09 10:00:00", 9.0),
    ]
    for recording_id in range(1, 25):
        wear = (
            None
            if recording_id % 7 == 0
            else 20.0 + recording_id % 6 * 50 + chance.uniform(-5, 5)
        )
        started_at = (
            "soon"
            if recording_id == 5
            else f"2020-03-{recording_id % 6 + 2:02d} 10:00:00"
        )
        rows.append(
            (
                recording_id,
                1,
                None if recording_id == 2 else recording_id // 6 - 1,
                started_at,
                wear,
            )
        )
    return rows + [
        (100 + index, 1, 1, text, None)
        for index, text in enumerate(EDGE_CASE_TIMESTAMPS)
    ]


def tool_changes(chance: random.Random) -> list[tuple]:
    cutoff = datetime(2020, 3, 30)
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    install_times = [
        NEW_YORK_DST_GAP_TIME - hour,
        cutoff - hour,
        cutoff - microsecond,
        cutoff,
        None,
    ]
    lifetimes = [
        None,
        -microsecond,
        0 * hour,
        microsecond,
        hour,
        hour + microsecond,
        30 * hour,
    ]
    rows = []
    for _ in range(400):
        installed_at = chance.choice(install_times)
        lifetime = chance.choice(lifetimes)
        changed_at = None if lifetime is None else (installed_at or cutoff) + lifetime
        reason = chance.choice(
            ["worn", "worn", "broken", "job_change", "WORN", " worn", "", None]
        )
        rows.append(
            (
                chance.randrange(30),
                chance.choice([1, 1, 2, 3]),
                installed_at,
                changed_at,
                reason,
            )
        )
    return rows + rows[:50]


def controller_lines(chance: random.Random) -> list[tuple]:
    def make_line(
        time: object, state: str = "CUT", machine: str = "m1", speed: str = "6500"
    ) -> str:
        return ",".join(
            [str(time), state, "P1", speed, "300", "46.8", *["0"] * 20, machine]
        )

    base_time = NEW_YORK_DST_GAP_TIME
    lines = [
        None,
        "",
        ",",
        "," * 40,
        "2020-03-02 10:00:00,CUT",
        make_line("time stamp", machine="machine"),
        make_line("short"),
    ]
    lines += [make_line(time) for time in EDGE_CASE_TIMESTAMPS] + [
        make_line(base_time, speed=text or "")
        for text in EDGE_CASE_NUMBERS + INVALID_NUMBERS
    ]
    lines += [
        make_line(base_time, "ZZZ", machine)
        for machine in ("", ",x", ",,", "m", "M1", "m02", "m1 ", "m1,extra")
    ]
    lines += [
        make_line(base_time, "ZZZ", machine)
        for machine in ("m1" + "," * 3000, "m" + "9" * 18, "m" + "1" * 19)
    ]
    lines += [
        make_line("2020-03-01 23:59:00", "NIGHT", "m-1"),
        make_line(base_time, '"A,B"'),
    ]
    lines += [
        make_line(f"2020-03-{time}", time, "m77")
        for time in ("04 23:59:10", "04 23:59:50", "05 00:00:20")
    ]
    for _ in range(60):
        timestamp = base_time + timedelta(
            seconds=chance.choice([chance.randrange(-80, 30), chance.randrange(900)])
        )
        lines.append(
            make_line(
                timestamp,
                chance.choice(["CUT", "IDLE", "cut", "", "UNKNOWN"]),
                f"m{chance.randint(1, 3)}",
            )
        )
    return [(text,) for text in lines + lines[-5:]]


def games(chance: random.Random) -> list[tuple]:
    bounds = [
        datetime(2019, 10, 1),
        datetime(2020, 4, 1),
        datetime(2020, 7, 1),
        datetime(2020, 1, 1),
    ]
    times = [
        *bounds,
        *(bound - timedelta(microseconds=1) for bound in bounds),
        datetime(2019, 12, 31, 12),
    ]
    times += [
        NEW_YORK_DST_GAP_TIME,
        datetime(2020, 1, 30),
        datetime(2020, 1, 31),
        datetime(2021, 1, 1),
        None,
    ]
    rows = []
    for _ in range(330):
        team_a = chance.choice([TEAMS[0], chance.choice(TEAMS)])
        team_b = chance.choice(TEAMS)
        score_a = chance.randint(74, 78)
        score_b = chance.randint(74, 78)
        time = chance.choice(times)
        league = chance.choice([1, 1, 4, None])
        for scoreline in chance.choices(
            [
                f"{team_a}{score_a}-{score_b}{team_b}",
                f"{team_b}{score_b}-{team_a}{score_a}",
            ],
            k=2,
        ):
            team = chance.choice([team_a, team_a, team_b, team_b, None, f" {team_a}"])
            rows.append(
                (
                    team,
                    time,
                    chance.choice([*"胜负平W", None]),
                    chance.choice([*"主客主客H", None]),
                    scoreline,
                    league,
                )
            )
    scorelines = [
        None,
        "",
        "-",
        "东狐102",
        "东狐-南鹤",
        "LAL102-112LAC",
        "东狐1--2南鹤",
        "东狐１-２南鹤",
        "东狐1－2南鹤",
        "孤队1-2孤队",
    ]
    scorelines += [
        f"东狐{2**63}-1南鹤",
        f"远队{2**63 - 1}-0客队",
        f"远队{2**63 - 1}-1客队",
        " 东狐 007 - 9 南鹤(OT)-加时2",
    ]
    scorelines += [
        "东狐1-2南鹤-" + "补记 " * 12_000,
        "和队5-5局队",
        "东狐x北3y4-5南鹤\n",
    ]
    rows += [
        ("东狐", datetime(2020, 2, 1), "胜", "主", scoreline, 2)
        for scoreline in scorelines
    ]
    return [
        *rows,
        *[rows[0]] * 100,
        ("东狐", datetime(1969, 12, 31, 23, 59, 59, 500_000), "胜", "主", None, 1),
    ]


def players(chance: random.Random) -> list[tuple]:
    rows = []
    for _ in range(420):
        team = chance.choice(
            [
                TEAMS[0],
                chance.choice(TEAMS),
                chance.choice([*TEAMS, None, "七六人", "无赛队 "]),
            ]
        )
        name = chance.choice(
            [
                "同名",
                "😀",
                "\uff5e",
                " 同名",
                None,
                "长" * 300,
                *(f"球员{number}" for number in range(60)),
            ]
        )
        eligibility_stats = chance.choice([0, 4, None, *[5, 30] * 8]), chance.choice(
            [4, None, *[5] * 16]
        )
        minutes = chance.choice([10.0, None, *[10.1, 30.5] * 8])
        metrics = [
            None if chance.random() < 0.01 else chance.randrange(12) / 10
            for _ in range(7)
        ]
        rows.append(
            (
                team,
                name,
                *eligibility_stats,
                minutes,
                *metrics,
                chance.choice([1, 1, 4, None]),
            )
        )
    return [*rows, *rows[:40], ("小队", "独", 5, 5, 11.0, *[None] * 7, 9)]


def _random_line(chance: random.Random) -> str:
    if chance.random() < 0.1:
        return chance.choice(EDGE_CASE_LINES)
    return f"{format_time_of_day(50_000_000 + chance.randrange(40) * 20_000)}\t{chance.randint(-12, 12) / 4}"


def _assign_partitions_and_offsets(
    messages: list[tuple], chance: random.Random
) -> list[tuple]:
    """Assign random partitions and increasing, non-contiguous offsets, independent of timestamp order."""
    chance.shuffle(messages)
    offset, rows = 2**32 - 50, []
    for topic, timestamp_ms, payload in messages:
        offset += chance.choice([1, 1, 1, 2, 40_000])
        rows.append((topic, chance.randrange(2), offset, timestamp_ms, payload))
    return rows
