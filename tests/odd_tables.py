"""A small test archive covering edge cases and data quality issues.

All data, including the malformed timestamps, numbers and CSV lines, is synthetic.
"""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from dewline.functions.paths import config_file, hourly_file
from dewline.schemas import STAGES
from dewline.sources.archive import ARCHIVED_TABLES

HOUR = timedelta(hours=1)
# This hour does not exist in New York because of the daylight saving time transition.
DST_GAP_HOUR = datetime(2025, 3, 9, 2)
RAW_HOURS = [
    DST_GAP_HOUR + step * HOUR
    for step in (-200, -30, -3, -2, -1, 0, 1, 2, 8, 9, 22, 46, 47, 72)
]
SNAPSHOT_DATES = [
    date(2025, 3, 2),
    date(2025, 3, 5),
    date(2025, 3, 9),
    date(2025, 3, 11),
]

SKEWED_DEVICE_ID = "busy"
DEVICE_IDS = [
    *(
        "a",
        "A",
        "a ",
        " a",
        "",
        "b",
        "c",
        "7",
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
        "\N{THERMOMETER}",
    ),
    *("\N{FULLWIDTH TILDE}", 'q,"x"', "two\nlines", "x" * 700),
]
DEVICE_TYPES = [
    "soil",
    "soil",
    "Soil",
    "weather ",
    "météo",
    "a/b=c%",
    "",
    None,
    "__HIVE_DEFAULT_PARTITION__",
    "é" * 200,
]
EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -999.0,
    0.0,
    -0.0,
    45.0,
    -5.0,
    10.0,
    80.0,
    1e6,
]
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        None,
        "",
        "no clock",
        "1741485600",
        "2025-03-09",
        "2025-02-30 01:00:00",
        "0000-01-01 00:00:00",
    ),
    *(
        "2025-03-09 24:00:00",
        "2025-03-09 02:00:60",
        " 2025-03-09 02:00:00",
        "2025-03-09 02:00:00\n",
    ),
    *(
        "2025-03-09 02:00:00Z",
        "2025-03-09 02:00:00+05:30",
        "2025-03-09 02:00:00.",
        "2025-03-09 02:00:00.1234567",
    ),
    *(
        "2025-3-9 2:00:00",
        "2025-03-09t02:00:00",
        "２025-03-09 02:00:00",
        "2025-03-09 02:00:00.000",
    ),
    *(
        "0001-01-09 00:00:00",
        "1582-10-10 12:00:00",
        "1969-12-31 23:59:59.5",
        "9999-12-20T23:59:59.999999",
    ),
]
NUMERIC_STRINGS = [
    *(
        "21.5",
        " 21.5\t",
        "+3",
        "-.5",
        "5.",
        "1e3",
        "1E-2",
        "inf",
        "-Infinity",
        "+INF",
        "\x0b7\x0c",
        None,
        "",
        ".",
    ),
    *(
        "NaN",
        "ERR",
        "21,5",
        "21.5f",
        "21d",
        "0x1p3",
        "２１",
        "1e",
        "1 2",
        "\N{NO-BREAK SPACE}7",
        "infinit",
    ),
    "9" * 3000 + "x",
]
FOLDERS = [
    "data",
    "data/",
    "data/a",
    "data/a/b",
    "data/A",
    "data/a ",
    "data/%61",
    "data/é😀",
    "data/x\ny",
    "logs/a",
]
FOLDERS += [f"data/w{number}" for number in range(60)]
CSV_HEADERS = [
    "device_id,device_type,scale,offset,calibration_date",
    '\ufeff"device_id",scale,scale,notes',
    "calibration_date,offset,scale,device_type,device_id",
    " device_id,Scale,offset",
    'device_id,"scale',
    "",
    None,
]
CSV_LINES = [
    *(
        "a,soil,1.1,-0.5,2025-03-01",
        "2025-03-01,1e-1, +.5 ,soil,b",
        "",
        " ",
        ",,,,",
        ",,,,,",
        "c",
        '"",""',
        'a"b,soil',
    ),
    *(
        '"a,b","say ""hi""","1.5",inf,2025-02-30',
        '"open,soil',
        '"a" ,soil',
        '"a"b',
        "a,soil,1f,\t1,2025-3-1",
        '""""',
    ),
    '"' + 'x""' * 3000 + '",soil',
]


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write an archive with the given rows. Omitted tables are empty, and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in ARCHIVED_TABLES.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    stored_rows = _make_stored_rows(rng)
    return write_tables(
        folder,
        telemetry_raw=_make_raw_readings(rng),
        device_config=_make_config_rows(rng),
        stored_telemetry=stored_rows,
        staged_batches=_make_staged_rows(rng, stored_rows),
        logger_readings=_make_logger_readings(rng, stored_rows),
        config_csv_lines=_make_csv_lines(),
        bucket_listing=_make_file_listing(rng),
        processed_ledger=_make_ledger(),
        stage_times=_make_stage_times(rng),
        load_log=_make_load_log(rng),
        commit_folders=_make_commit_folders(rng),
        table_files=_make_table_files(rng),
    )


def _random_device_id(rng: random.Random) -> str | None:
    return SKEWED_DEVICE_ID if rng.random() < 0.35 else rng.choice([*DEVICE_IDS, None])


def _random_number(
    rng: random.Random, low: float, high: float, edge_case_rate: float = 0.1
) -> float | None:
    return (
        rng.choice(EDGE_CASE_NUMBERS)
        if rng.random() < edge_case_rate
        else round(rng.uniform(low, high), 2)
    )


def _assign_random_ids(
    rng: random.Random, rows: list[dict], id_column: str
) -> list[dict]:
    return [
        row | {id_column: row_id}
        for row, row_id in zip(
            rows, rng.sample(range(-50, 50_000), len(rows)), strict=True
        )
    ]


def _make_raw_readings(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(900):
        batch_hour = rng.choice(RAW_HOURS)
        event_ts = (
            batch_hour
            + rng.choice([0] * 8 + [1, -1, -6, -24, -25, -168, -169]) * HOUR
            + rng.randrange(6) * HOUR / 6
        )
        device_id = _random_device_id(rng)
        if device_id == SKEWED_DEVICE_ID:
            event_ts += timedelta(microseconds=rng.randrange(3) * 250_000)
        rows.append(
            {
                "batch_hour": batch_hour,
                "device_id": device_id,
                "event_ts": (
                    rng.choice(EDGE_CASE_TIMESTAMPS)
                    if rng.random() < 0.15
                    else event_ts.isoformat(rng.choice(" T"))
                ),
                "temperature": _random_number(rng, -10, 50),
                "humidity": (
                    40.0 if rng.random() < 0.8 else _random_number(rng, 0, 100, 0.4)
                ),
                "sensor_type": rng.choice(["temp", "multi", "", None]),
            }
        )
    rows += [
        row | {"batch_hour": rng.choice(RAW_HOURS)} for row in rng.sample(rows, 80)
    ]
    for source_id, mirror_id in (
        ("b", "m1"),
        ("b", "m2"),
        ("c", "m2"),
        (SKEWED_DEVICE_ID, "m3"),
    ):
        rows += [
            row | {"device_id": mirror_id}
            for row in rows
            if row["device_id"] == source_id and rng.random() < 0.3
        ]
    rows += [
        rows[0] | {"device_id": SKEWED_DEVICE_ID, "event_ts": "2025-03-09 02:30:00"}
    ] * 60
    rows.append(
        {
            "batch_hour": DST_GAP_HOUR + 100 * HOUR,
            "device_id": "a",
            "event_ts": "an hour without a valid row",
        }
    )
    return _assign_random_ids(rng, rows, "reading_id")


def _make_config_rows(rng: random.Random) -> list[dict]:
    def make_calibration() -> dict:
        return {
            "device_type": rng.choice(DEVICE_TYPES),
            "cal_scale": (
                rng.choice([None, math.nan, math.inf, 0.0])
                if rng.random() < 0.12
                else rng.uniform(0.8, 1.2)
            ),
            "cal_offset": (
                rng.choice([None, math.nan])
                if rng.random() < 0.06
                else round(rng.uniform(-2, 2), 2)
            ),
            "calibration_date": rng.choice([*SNAPSHOT_DATES, date(1, 1, 1), None]),
        }

    rows = []
    for device_id in [SKEWED_DEVICE_ID, "silent", None, *DEVICE_IDS[1:]]:
        calibration = make_calibration()
        for snapshot_date in SNAPSHOT_DATES:
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
                calibration = calibration if rng.random() < 0.5 else make_calibration()
                rows.append(
                    {
                        "snapshot_date": snapshot_date,
                        "device_id": device_id,
                        **calibration,
                    }
                )
    valid_calibration = {"device_type": "soil", "cal_scale": 1.05, "cal_offset": 0.25}
    return _assign_random_ids(
        rng,
        [
            *rows,
            {
                "snapshot_date": SNAPSHOT_DATES[-1],
                "device_id": SKEWED_DEVICE_ID,
                **valid_calibration,
            },
        ],
        "line_id",
    )


def _make_transformed_row(rng: random.Random, event_ts: datetime | None) -> dict:
    mismatched_date = rng.choice([None, date(2025, 2, 24), date(1, 1, 1)])
    return {
        "device_id": _random_device_id(rng),
        "event_ts": event_ts,
        "device_type": rng.choice(
            DEVICE_TYPES[:4] if rng.random() < 0.9 else DEVICE_TYPES
        ),
        "calibrated_temperature": _random_number(rng, -10, 50),
        "calibrated_humidity": _random_number(rng, 0, 100),
        "anomaly_flag": rng.random() < 0.4,
        "ingestion_ts": datetime(2025, 3, 1) + rng.randrange(3) * HOUR,
        "event_date": (
            mismatched_date
            if event_ts is None or rng.random() < 0.05
            else event_ts.date()
        ),
        "event_hour": event_ts and event_ts.hour,
        "day_avg_temp": _random_number(rng, 0, 30),
    }


def _make_stored_rows(rng: random.Random) -> list[dict]:
    days = [datetime(2025, 2, day) for day in (24, 25, 26, 27, 28)] + [
        datetime(2025, 3, day) for day in (1, 2, 9)
    ]
    timestamps = [day + step * HOUR / 2 for day in days for step in range(12)] * 3
    timestamps += [
        None,
        None,
        datetime(1, 1, 9),
        datetime(1969, 12, 31, 23, 30),
        datetime(2025, 3, 9, 2, 0, 0, 1),
    ]
    rows = [_make_transformed_row(rng, rng.choice(timestamps)) for _ in range(1200)]
    return (
        rows
        + rng.sample(rows, 40)
        + [rows[0] | {"device_id": SKEWED_DEVICE_ID, "event_ts": days[2]}] * 60
    )


def _make_staged_rows(rng: random.Random, stored_rows: list[dict]) -> list[dict]:
    rows = [
        _make_transformed_row(rng, rng.choice([*RAW_HOURS, None])) for _ in range(200)
    ]
    for row in rng.sample(stored_rows, 150):
        overrides = rng.choice(
            [
                {},
                {},
                {"device_type": rng.choice(DEVICE_TYPES)},
                {"calibrated_humidity": _random_number(rng, 0, 100)},
            ]
        )
        rows += [row | overrides] * rng.choice([1, 1, 1, 2])
    input_columns = ("temperature", "humidity", "cal_scale", "cal_offset")
    rows = [
        row
        | {"batch_hour": rng.choice(RAW_HOURS[3:7])}
        | {column: _random_number(rng, 0, 2) for column in input_columns}
        for row in rows
    ]
    valid_row = dict.fromkeys(ARCHIVED_TABLES["staged_batches"].names, 20.0) | {
        "anomaly_flag": False,
        "event_hour": 2,
    }
    valid_row |= dict.fromkeys(
        ["batch_hour", "event_ts", "ingestion_ts"], RAW_HOURS[-1]
    )
    valid_row |= dict.fromkeys(["device_id", "sensor_type", "device_type"], "clean")
    valid_row |= dict.fromkeys(["calibration_date", "event_date"], RAW_HOURS[-1].date())
    return _assign_random_ids(rng, [*rows, valid_row], "row_id")


def _make_logger_readings(rng: random.Random, stored_rows: list[dict]) -> list[dict]:
    timestamps = [row["event_ts"] for row in stored_rows if row["device_id"] == "7"][
        :8
    ] + [DST_GAP_HOUR, None]
    rows = [
        {
            "batch_hour": rng.choice(RAW_HOURS[1:7]),
            "device_id": rng.choice([7, 7, -1, 2**62, None]),
            "event_ts": rng.choice(timestamps),
            "temperature": text,
            "humidity": rng.choice(NUMERIC_STRINGS[:10]),
            "battery_pct": rng.choice([0, 100, None]),
            "signal_db": rng.choice([-93.5, 0.1, math.nan, None]),
            "on_mains": rng.choice([True, False, None]),
            "booted_at": rng.choice([DST_GAP_HOUR, None]),
            "installed_on": rng.choice([date(987, 6, 5), date(2024, 2, 29), None]),
            "supply_volts": rng.choice(
                [Decimal("0.00"), Decimal("-0.50"), Decimal("12.00"), None]
            ),
            "fault_codes": rng.choice([[], [1, None], list(range(200)), None]),
            "firmware": rng.choice(
                [
                    {"major": 1, "channel": 'é "x"'},
                    {"major": None, "channel": None},
                    None,
                ]
            ),
        }
        for text in NUMERIC_STRINGS * 3
    ]
    return _assign_random_ids(rng, rows, "row_id")


def _make_csv_lines() -> list[dict]:
    return [
        {"file_path": f"site {site}.csv", "line_no": line_no, "line_text": line}
        for site, header in enumerate(CSV_HEADERS)
        for line_no, line in enumerate([header, *CSV_LINES], start=1)
        if line is not None
    ]


def _make_file_listing(rng: random.Random) -> list[dict]:
    files = [hourly_file(hour) for hour in RAW_HOURS[1:]] + [
        config_file(day) for day in SNAPSHOT_DATES
    ]
    files += [
        f"raw/telemetry/{key}/telemetry.parquet"
        for key in ("2025-02-30/01", "2025-01-01/24", "2025-01-01/1")
    ]
    files += [hourly_file(RAW_HOURS[0]) + suffix for suffix in (".tmp", "\n")]
    files += [
        "raw/config/2025-04-01/devices.CSV",
        "raw/config_old/devices.csv",
        "x/" + hourly_file(RAW_HOURS[0]),
    ]
    rows = [
        {
            "file_path": path,
            "is_file": True,
            "modified_at": rng.choice([*RAW_HOURS, None]),
        }
        for path in files
    ]
    return rows + [
        {"file_path": path, "is_file": False}
        for path in ("raw/config/z.csv", hourly_file(RAW_HOURS[0]))
    ]


def _make_ledger() -> list[dict]:
    processed_paths = [hourly_file(RAW_HOURS[index]) for index in (1, 2, 2, 3, 7)]
    malformed_paths = [
        "",
        hourly_file(RAW_HOURS[4]).upper(),
        hourly_file(RAW_HOURS[5]) + " ",
    ]
    return [{"file_path": path} for path in processed_paths + malformed_paths]


def _make_stage_times(rng: random.Random) -> list[dict]:
    return [
        {
            "batch_hour": hour,
            "stage": stage,
            "attempt": attempt,
            "start_ts": hour - timedelta(seconds=attempt),
            "end_ts": (
                None
                if rng.random() < 0.2
                else hour + timedelta(seconds=rng.uniform(-20, 100))
            ),
        }
        for hour in RAW_HOURS
        for stage in (*STAGES, "Ingest_raw_data")
        for attempt in range(1, rng.randint(1, 4))
    ]


def _make_load_log(rng: random.Random) -> list[dict]:
    commit_times = [datetime(2024, 12, 30), datetime(2024, 12, 31)] * 20 + [
        datetime(2025, 1, 1)
    ]
    load_ids = [*DEVICE_IDS, *map(str, range(100, 160))]
    return [
        {
            "load_id": load_id,
            "operation": "append",
            "committed_at": rng.choice(commit_times),
        }
        for load_id in load_ids
    ]


def _make_commit_folders(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(200):
        entry = {
            "load_id": rng.choice([*DEVICE_IDS, *map(str, range(95, 160)), None]),
            "folder_path": rng.choice(FOLDERS),
        }
        actions = rng.choices(
            ["add", "remove", "remove", "ADD", None], k=rng.choice([1, 1, 3])
        )
        rows += [entry | {"action": action} for action in actions]
    return _assign_random_ids(rng, [*rows, rows[0] | {"folder_path": None}], "entry_id")


def _make_table_files(rng: random.Random) -> list[dict]:
    paths = [
        f"{folder}/{name}"
        for folder in FOLDERS
        for name in ("part-0", ".tmp", "")[: rng.randrange(4)]
    ]
    sizes = [0, 7, 2**33, None]
    modified_times = [DST_GAP_HOUR, RAW_HOURS[0], None]
    return [
        {
            "file_path": path,
            "size_bytes": rng.choice(sizes),
            "modified_at": rng.choice(modified_times),
        }
        for path in [*paths, "data", "database/x"]
    ]
