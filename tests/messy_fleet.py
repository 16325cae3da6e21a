"""Generate a small random fleet with frequent ties, duplicates, nulls, NaN and malformed text.

All data, including the corrupted lines, is synthetic.
"""

import math
import random
from datetime import timedelta
from itertools import product

from gridshade.schemas import SOURCE_TABLES
from tests.fleet import HEADER, NOW, Fleet, day

CURTAILED_DAYS = [0, 1, 3, 6, 7, 8, 15, 28, 30, 31, 35, 40, 45, 50, 55, 58, 59, 60, 61]
EDGE_CASE_NAMES = [
    'Ridge, "B"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
    " 光伏 ",
    "",
    "#1",
    '"',
    "\t",
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.5, 2.5e6]
EDGE_CASE_TIMESTAMPS = [
    "2024-01-30T03:00:00.5Z",
    "2024-01-30T11:00:00+08:00",
    "2024-01-30T03:00:00Z\n",
    "2024-01-30 03:00:00Z",
    "2024-01-29T24:00:00Z",
    "2024-01-30T03:00:60Z",
    "2024-02-30T03:00:00Z",
    "1970-01-01T00:00:00Z",
    "1969-12-31T15:59:59Z",
    "2024-02-09T03:00:00Z",
    "",
]
EDGE_CASE_SERIES = [
    "S0{}M203PT10M",
    "SS{}M203PT10M",
    "{}M203PT10MM203PT10M",
    "S{}M1203PT10M",
    "S{}M203PT10M ",
    "s{}m203pt10m",
    "S{}\nM203PT10M",
    "S-{}M203PT10M",
    "S{}000000000000000000M203PT10M",
    "SM203PT10M",
]
EDGE_CASE_LINES = [
    "",
    " ",
    HEADER,
    "0,1,A",
    "0,1,A,2024-01-20,1,2,3",
    '0,1,"open,2024-01-20,1,2',
    '0,1,"a"b,2024-01-20,1,2',
    '0,"1","say ""A"", twice","2024-01-20","","2"',
    "0,1.5,A,2024-01-20,1,2",
    "0,99999999999999999999,A,2024-01-20,1,2",
    "0,1,A,2024-02-30,1,2",
    "0,1,A,2024-1-20,1,2",
    "0,1,A,2024-01-20,NaN,2",
    "0,1,A,2024-01-20,1,1e999",
    "0,1,A,2024-01-20, 1,2d",
    "0,1.0, A ,2024-01-20,.5,1e-05",
    ",,,,,",
]
NON_NULL_COLUMNS = {"loaded_at", "db_name", "measurement", "point_time"}


def generate_messy_fleet(seed: int) -> Fleet:
    rng, fleet = random.Random(seed), Fleet()
    for station, curtailed_days in enumerate(CURTAILED_DAYS * 2, start=1):
        _add_station(
            rng, fleet, station if station % 9 else station + 2**40, curtailed_days
        )
    for table in (
        "station_day",
        "device",
        "inverter_day",
        "inverter_today",
        "irradiance_points",
    ):
        fleet.rows[table] = _inject_dirty_rows(
            rng, fleet.rows[table], SOURCE_TABLES[table].names
        )
    # Injecting dirty rows changes row counts, so reset these stations to exactly 60 curtailed rows.
    for station in (2, 3, 4, 5, 6):
        other_rows = (
            row for row in fleet.rows["station_day"] if row[0] != station or not row[4]
        )
        fleet.rows["station_day"] = list(other_rows)
        fleet.curtail(station, range(60))
    _add_files(rng, fleet)
    for rows in fleet.rows.values():
        rng.shuffle(rows)
    _add_orders(rng, fleet)
    _add_masts(rng, fleet)
    return fleet


def _add_station(
    rng: random.Random, fleet: Fleet, station: int, curtailed_days: int
) -> None:
    curtailed = set(rng.sample(range(61), curtailed_days))
    levels = rng.choice(
        [[4.0], [3.8, 4.0, 4.2], *[[n / 10 for n in range(30, 51)]] * 4]
    )
    daily_irradiation = [rng.choice(levels) for _ in range(66)]
    flags = rng.choice(
        [[1], [0, 0], [1, 1, 0, 0, 2], *[[1, 0, 0, 0, None]] * 4, [1] + [0] * 8]
    )
    codes = [f"INV-{i}" for i in range(len(flags))]
    for days_ago, irradiation in enumerate(daily_irradiation):
        loss = rng.choice([1.0, -20.0, 75.5]) if days_ago in curtailed else 0.0
        fleet.log(
            station,
            days_ago,
            loss,
            irradiation,
            1,
            rng.choice(EDGE_CASE_NAMES),
            _random_arrival_time(rng, days_ago),
        )

    for code, flag in zip(codes, flags, strict=True):
        capacity = rng.choice([40.0, 55.5, 110.0])
        efficiency = rng.uniform(0.7, 0.9)
        registered_capacity = capacity + rng.choice([0, 0, 2])
        fleet.register(station, code, flag, registered_capacity, rng.choice([201, 206]))
        if rng.random() < 0.2:
            fleet.register(
                station, code, rng.choice([0, 1]), 60.0, rng.choice([201, 203])
            )
        for days_ago, irradiation in enumerate(daily_irradiation):
            throttle = (
                rng.uniform(0.4, 0.9) if days_ago in curtailed and flag != 1 else 1
            )
            energy = round(
                capacity
                * irradiation
                * efficiency
                * throttle
                * rng.uniform(0.99, 1.01),
                3,
            )
            if rng.random() < 0.99:
                fleet.history(
                    station,
                    code,
                    days_ago,
                    energy,
                    capacity,
                    _random_arrival_time(rng, days_ago),
                )
            if days_ago < 5 and rng.random() < 0.9:
                name = rng.choice(EDGE_CASE_NAMES)
                fleet.reading(
                    station,
                    code,
                    energy,
                    capacity,
                    days_ago,
                    name,
                    _random_arrival_time(rng, days_ago),
                )

    for sensor in rng.sample(["W1", "W2", "", " w "], rng.choice([0, 1, 1, 1, 2, 3])):
        for db in rng.choice(
            [["zone"], ["zone"], ["zone", "mirror"], ["_internal", "", "a/b=c"]]
        ):
            _add_points(rng, fleet, station, sensor, db, daily_irradiation)


def _add_points(
    rng,
    fleet: Fleet,
    station: int,
    sensor: str,
    db: str,
    daily_irradiation: list[float],
) -> None:
    gain = rng.choice([1000, 1000, 1000, 1000, 980, 0, -1])
    for days_ago in range(4):
        for minutes in rng.sample(
            [-10, 0, 10, 20, 30, 31, 50, 480, 490, 1200, 1210], 9
        ):
            event_time = NOW - timedelta(days=days_ago, minutes=minutes)
            delay = timedelta(minutes=rng.choice([0, 0, 1, 1, 1, -1, 1500, 2880, 2881]))
            value = daily_irradiation[days_ago] * gain * (1 if minutes < 60 else 0.5)
            fleet.point(station, value, event_time, sensor, db, event_time + delay)
    fleet.point(station, 9000.0, rng.choice(EDGE_CASE_TIMESTAMPS), sensor, db)
    fleet.point(rng.choice(EDGE_CASE_SERIES).format(station), 4100.0, NOW, sensor, db)


def _random_arrival_time(rng: random.Random, days_ago: int):
    return NOW - timedelta(
        days=days_ago if rng.random() < 0.95 else rng.randint(0, days_ago)
    )


def _inject_dirty_rows(
    rng: random.Random, rows: list[tuple], columns: list[str]
) -> list[tuple]:
    """Randomly duplicate rows, add dirty copies of them, or replace them with dirty copies."""
    result = []
    for row in rows:
        dirty_row = tuple(
            _random_edge_case_value(rng, column, value) if rng.random() < 0.3 else value
            for column, value in zip(columns, row, strict=True)
        )
        variants = [[row], [row, row], [row, dirty_row], [dirty_row]]
        # Half the stations keep a clean log and history, or none would pass the regression fit check.
        keep_clean = "report_date" in columns and row[0] % 2 == 0
        result += rng.choices(variants, [1, 0, 0, 0] if keep_clean else [85, 4, 6, 5])[
            0
        ]
    return result


def _random_edge_case_value(rng: random.Random, column: str, value):
    if column == "loaded_at":
        return value + timedelta(hours=rng.choice([-1, 1, 30]))
    if column in NON_NULL_COLUMNS:
        return value
    if isinstance(value, float):
        return rng.choice([*EDGE_CASE_NUMBERS, value * 1.1, value * 0.9])
    if isinstance(value, str):
        return rng.choice([None, "", value.lower(), value + " "])
    if column in ("check_status", "template_machine"):
        return rng.choice([None, 0, 1, 2])
    return None


def _add_orders(rng: random.Random, fleet: Fleet) -> None:
    for i in range(1500):
        station, code = rng.choice(fleet.rows["device"])[:2]
        opened_days_ago = rng.randrange(-2, 95)
        fleet.order(
            2**40 - i,
            station,
            code and rng.choice([code, code, code.lower(), f" {code} ", "UNKNOWN"]),
            rng.choice([opened_days_ago] * 20 + [None]),
            rng.choice([opened_days_ago - rng.randrange(-1, 12)] * 9 + [None]),
            rng.choice(["outage", "outage", "fading", None]),
            rng.choice(["confirmed"] * 4 + ["rejected", "Confirmed", None]),
        )
    fleet.rows["work_orders"] += rng.sample(fleet.rows["work_orders"], 100)


def _add_masts(rng: random.Random, fleet: Fleet) -> None:
    for station, code in product(range(1, 20), ["M1", "M2", "m2", "", None]):
        fleet.register(station, code, None, kind=rng.choice([203, 203, 204]))
        for days_ago in rng.choices(range(-1, 95), k=40):
            total = rng.choice(
                [*EDGE_CASE_NUMBERS, 12.0, *(rng.uniform(0, 13) for _ in range(9))]
            )
            fleet.total(
                station, code, days_ago, total, NOW - timedelta(days=rng.randrange(2))
            )


def _add_files(rng: random.Random, fleet: Fleet) -> None:
    column_names = HEADER.split(",")[1:]
    for days_ago in (62, 60, 33, 10, 9, 1, 0):
        readings = [
            row for row in fleet.rows["inverter_day"] if row[2] == day(days_ago)
        ]
        for folder in ("", "_old/光 伏+50%/"):
            column_indices = rng.sample(range(5), rng.choice([4, 5, 5]))
            lines = [
                ",".join(
                    [
                        "0",
                        *(
                            "" if row[i] is None else str(row[i])
                            for i in column_indices
                        ),
                    ]
                )
                for row in readings
                if rng.random() < 0.5
            ]
            header = ",".join(["", *(column_names[i] for i in column_indices)])
            fleet.file(f"{folder}inverter_d_{day(days_ago):%Y%m%d}.csv", header, *lines)
    valid_line = "0,1,A,2024-01-05,1,2"
    fleet.file("../odd/inverter_d_20240120.csv", HEADER, *EDGE_CASE_LINES)
    fleet.file("bare/inverter_d_20240104.csv", HEADER)
    fleet.file(
        "headless/inverter_d_20240105.csv", valid_line, valid_line, first_line_no=1
    )
    fleet.file("blank/inverter_d_20240106.csv", "", valid_line)
    fleet.file("other/inverter_d_20240107.csv.tmp", HEADER, valid_line)
    fleet.file("other/INVERTER_D_20240108.csv", HEADER, valid_line)
    fleet.file("other/inverter_d_20240231.csv", HEADER, valid_line)
