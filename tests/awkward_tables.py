"""A full set of synthetic input tables covering the jobs' boundary conditions.

Gaps and delays fall exactly on each threshold and one microsecond beyond it. The data includes ties, nulls, outliers,
a heavily duplicated row, a stuck clock, a skewed device with a third of the rows, and timestamps inside a
daylight-saving gap. Some payloads and files are deliberately malformed.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from paceline.schemas import BYTE_ORDER_MARK, TABLE_SCHEMAS, TELEMETRY_HEADERS
from tests.building import make_arrow_table

_MICROSECOND = timedelta(microseconds=1)
_GAP_THRESHOLDS = [timedelta(seconds=seconds) for seconds in (5, 30, 60, 120, 300)]
_USUAL_GAPS = [timedelta(seconds=seconds) for seconds in (0, 0, 1, 10, 10, *[3] * 90)]
_GAPS = (
    _USUAL_GAPS + _GAP_THRESHOLDS + [limit + _MICROSECOND for limit in _GAP_THRESHOLDS]
)
_ARRIVAL_TOLERANCE = timedelta(minutes=10)
_ARRIVAL_DELAYS = [timedelta(seconds=1)] * 20 + [
    timedelta(0),
    _ARRIVAL_TOLERANCE,
    -_ARRIVAL_TOLERANCE,
    _ARRIVAL_TOLERANCE + _MICROSECOND,
    -_ARRIVAL_TOLERANCE - _MICROSECOND,
    _ARRIVAL_TOLERANCE / 2,
]
_RETRY_DELAYS = [
    timedelta(0),
    timedelta(minutes=40),
    timedelta(hours=1),
    timedelta(hours=1) + _MICROSECOND,
]
_START_TIMES = [
    datetime(2025, 3, 9, 1, 58),
    datetime(2025, 3, 9, 23, 57),
    datetime(2025, 3, 13, 7, 59, 59, 999999),
]
_OUTLIER_VALUES = [None, None, None, 2**31 - 1, -(2**31), -1, 0, 151]

THRESHOLD_ROWS = [
    (1, "Ada Example", 25),
    (1, "Ada Example", 25),
    (1, None, 30),
    (2, 'Bo "B" Sample', 20),
    (2, 'Bo "B" Sample', None),
    (2, "Åke Test", 20),
    (3, None, None),
    (4, "", -1),
    (5, " ada example ", 28),
    (7, "ÅKE TEST", 2**31 - 1),
    (8, "Never Sends", 30),
    (None, "No Device", 10),
]


def _make_readings(rng: random.Random) -> list[tuple]:
    rows = []
    for device_id, count in {
        1: 220,
        2: 70,
        3: 30,
        4: 30,
        5: 60,
        6: 30,
        7: 30,
        None: 5,
    }.items():
        for ts in _START_TIMES:
            speed, power, elevation = 26, 200, 100
            for _ in range(count):
                ts += rng.choice(_GAPS)
                speed = (
                    rng.choice([2, 45])
                    if rng.random() < 0.06
                    else max(0, speed + rng.randint(-2, 2))
                )
                power, elevation = rng.choice(
                    [power, rng.randint(0, 400)]
                ), elevation + rng.choice([0, 0, 1, 3, 4, -1])
                values = [
                    rng.choice(_OUTLIER_VALUES) if rng.random() < 0.02 else value
                    for value in (speed, power, elevation)
                ]
                rows.append(
                    (
                        None if rng.random() < 0.01 else ts,
                        device_id,
                        *values,
                        ts + rng.choice(_ARRIVAL_DELAYS),
                    )
                )
    stuck_ts = _START_TIMES[1] + timedelta(minutes=4)
    rows += [
        (stuck_ts, 1, rng.randint(0, 50), 100, rng.randint(90, 99), stuck_ts)
        for _ in range(150)
    ]
    rows.append((_START_TIMES[0], 2, 30, 100, 100, _START_TIMES[2]))
    rng.shuffle(rows)
    rows = [(reading_id, *row) for reading_id, row in enumerate(rows, -20)]
    duplicated_row = next(row for row in rows if row[1] and row[2] == 1)
    return rows + rng.sample(rows, 80) + [duplicated_row] * 300


def _make_cell_value(rng: random.Random, value: int | None) -> str | None:
    edge_cases = [
        f" {value} ",
        f"{value}.9",
        "",
        "\N{NO-BREAK SPACE}",
        "n/a",
        "1e2",
        "-.5",
        "2147483648",
        None,
    ]
    return rng.choice(edge_cases) if rng.random() < 0.08 else str(value)


def _make_stream_records(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    records = []
    for _, ts, *values, arrived_at in readings[:900]:
        bom = rng.choice(["", BYTE_ORDER_MARK])
        headers = [
            bom + name if index == 0 else name
            for index, name in enumerate(TELEMETRY_HEADERS)
        ]
        raw_ts = ts and rng.choice(
            [ts.isoformat()] * 30
            + [f"{ts}Z", f"{ts + timedelta(hours=2)}+02:00", "junk", ""]
        )
        data = {
            name: _make_cell_value(rng, value) for name, value in zip(headers, values)
        }
        payload = json.dumps(
            {"timestamp": raw_ts, "data": data, "device_id": str(values[0])}
        )
        payload = rng.choice(
            [payload] * 40
            + [
                payload[:-3],
                payload + "}",
                payload.replace('"', "'"),
                "null",
                "",
                '{"data": [1]}',
            ]
        )
        records.append((arrived_at, f"{values[0]}:{raw_ts}", payload))
    for arrived_at, key, payload in rng.sample(records, 40):
        for _ in range(3):
            arrived_at += rng.choice(_RETRY_DELAYS)
            records.append((arrived_at, key, payload))
    records.sort(key=lambda record: record[0])
    return [
        (10 * n, f"shard-{rng.randrange(4)}", key, arrival_ts, payload)
        for n, (arrival_ts, key, payload) in enumerate(records)
    ]


def _uploads(texts: list[str]) -> list[tuple]:
    return [
        (
            50 - n,
            f"files/{n % 7}.csv",
            _START_TIMES[0] + timedelta(seconds=n // 2 * 63),
            text,
        )
        for n, text in enumerate(texts)
    ]


def _make_telemetry_csvs() -> list[str]:
    header = ",".join(TELEMETRY_HEADERS)
    body = '1,26,100,5\n\n ,\t,,\n2,30.9\n,44,1,2\n"1","3,5","a ""b""",7,extra\n,,,,beyond\n9,31,x,-2.7\n'
    return [
        f"{header}\n{body}",
        f"{BYTE_ORDER_MARK}{header}\n{body}".replace("\n", "\r\n"),
        f"{header}\n{body}{header}\n" + "1,27,100,5\n" * 200,
        "Speed (km/h),Device ID,Speed (km/h),,Note\n1,2,33,x,y\n40,5",
        f"\n{header}\n1,2,3,4",
        header.replace(",", ";") + "\n1;2;3;4",
        f"Speed (km/h),{BYTE_ORDER_MARK}Device ID\n30,1\n",
        header,
        BYTE_ORDER_MARK,
        "",
    ]


def _make_registry_csvs() -> list[str]:
    header = "Device ID,Cyclist,Threshold Speed"
    conflict_chain = [
        f"{header}\n{100 + n},Link {n},30\n{101 + n},Link {n},31\n" for n in range(8)
    ]
    return [
        f'{BYTE_ORDER_MARK}{header}\r\n6,"Sample, Cy", +24 \r\n\r\n,,\r\n9, Di ,\r\n',
        "Threshold Speed,Club,Cyclist,Device ID\n22,x,Twice,10\n23,x,Twice,010",
        f"{header}\n11,Fraction,30.5\n\n2147483648,Too Big, \n",
        "Device ID,Rider\nx,No Header\n",
        f"{header}\n1,Registered Before,30\n12,Innocent,30",
        f"{header}\n12,After A Refusal,30\n6,Taken,19",
        f"{header}\n11,After A Failure,30",
        *conflict_chain,
        conflict_chain[0],
        "Device ID",
        "",
    ]


def _make_changes(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    arrival_times = [row[-1] for row in rng.sample(readings, 25)]
    changes = [
        (
            change_id,
            rng.choice(arrival_times),
            rng.choice(["set", "set", "remove", "REMOVE"]),
            rng.choice([1, 1, 2, 3, 6, 20, 21, None]),
            rng.choice(["New Name", "no device", None, " "]),
            rng.choice([15, 26, 40, None]),
        )
        for change_id in range(40)
    ]
    return changes + changes[:5]


def _make_races() -> list[tuple]:
    first_start, second_start, _ = _START_TIMES
    return [
        (1, "Sprint", first_start, first_start + timedelta(hours=1), 1),
        (2, None, first_start, first_start + timedelta(days=7), 9),
        (
            3,
            "Over Midnight",
            second_start + timedelta(minutes=1),
            second_start + timedelta(hours=2),
            2,
        ),
        (4, "Sprint", first_start, first_start + timedelta(minutes=5), 500),
        (5, "No Entrants", first_start, second_start, 1),
        (6, "Closed Before It Starts", second_start, first_start, 1),
    ]


def _make_race_entries() -> list[tuple]:
    entries = [
        (race_id, device_id)
        for race_id in (1, 2, 3, 4, 6, 99)
        for device_id in (1, 1, 2, 3, 4, 5, 6, 8, None)
    ]
    return [(-index, *entry) for index, entry in enumerate(entries)]


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path) -> str:
    rng = random.Random(7)
    readings = _make_readings(rng)
    records = _make_stream_records(rng, readings)
    store_items = {}
    for _, ts, device_id, speed, power, elevation, _ in readings[300:1200]:
        if ts and device_id:
            stored_elevation = rng.choice([elevation or 0] * 9 + [1])
            store_items[device_id, ts] = (
                device_id,
                ts,
                speed or 0,
                power or 0,
                stored_elevation,
                "Old",
                rng.choice([25, None]),
            )
    tables = {
        "readings": readings,
        "stream_records": records,
        "static_threshold_data": THRESHOLD_ROWS,
        "threshold_changes": _make_changes(rng, readings),
        "shard_offsets": [
            ("shard-0", records[500][0]),
            ("shard-1", records[-1][0]),
            ("shard-2", -1),
            ("idle", 5),
        ],
        "store_items": list(store_items.values()),
        "telemetry_uploads": _uploads(_make_telemetry_csvs()),
        "registry_uploads": _uploads(_make_registry_csvs()),
        "races": _make_races(),
        "race_entries": _make_race_entries(),
    }
    return write_tables(output_dir, tables)
