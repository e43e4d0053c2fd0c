"""Generators for small edge-case tables with many ties, nulls, duplicates and malformed values.

All data is synthetic, including the deliberately corrupted lines and archives.
"""

import random
import zipfile
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from flightlens.schema import REQUIRED_COLUMNS, TABLE_SCHEMAS
from flightlens.sources.tables import table_path
from tests.support import create_arrow_table, zipped

AIRPORTS = [
    "HUB",
    "HUB",
    "HUB",
    "hub",
    "HUB ",
    "",
    "A-B",
    "A",
    "ÉWT",
    "Ａ",
    "\U0001f6eb",
]
RARE_AIRPORTS = [f"R{i:02d}" for i in range(12)]
CARRIERS = [
    "AA",
    "AA",
    "AA",
    "aa",
    "",
    "É8",
    "B5-N",
    "B5 ",
    *(f"C{i}" for i in range(7)),
]
TIMES = [
    "800",
    "0800",
    "0975",
    "0",
    "1159",
    "1200",
    "1201",
    "1800",
    "2400",
    "12:30",
    "",
    "-800",
    "٨٠٠",
    "08000",
]
DELAYS = [None, -1440.0, -3.0, -1.0, 0.0, 0.0, 1.0, 3.0, 14.0, 15.0, 30.0, 31.0, 1440.0]
DELAY_TEXTS = [
    "",
    "5",
    "5.00",
    "+5",
    "05",
    "-0.00",
    "0",
    "-2.5",
    "0.25",
    "15.00",
    "-3.00",
]
INVALID_NUMBERS = ["NA", "1e3", " 5", "5 ", ".5", "5.", "--5", "NaN", "5d", "５", "5 "]
INVALID_DATES = [
    "",
    "2008-02-30",
    "0000-01-01",
    "2008-1-3",
    "01/03/2008",
    "2008",
    "2008-01-03 ",
    "2008-01-03T00",
]

_DATE_RANGES = [
    (date(2007, 12, 28), 9),
    (date(2008, 2, 17), 17),
    (date(2008, 12, 27), 8),
    (date(2005, 6, 29), 3),
]
DAYS = [
    start + timedelta(offset)
    for start, length in _DATE_RANGES
    for offset in range(length)
]
EPOCH = datetime(2009, 1, 15, tzinfo=timezone.utc)

COLUMN_NAMES = list(REQUIRED_COLUMNS)
COLUMN_LAYOUTS = [
    COLUMN_NAMES,
    COLUMN_NAMES[::-1],
    ["origin", "City, State", *COLUMN_NAMES, "Origin", "", "Remarks"],
    ["Remarks", *COLUMN_NAMES[3:], *COLUMN_NAMES[:3]],
    [name for name in COLUMN_NAMES if name != "ArrDelay"],
    [
        name.replace("Dest", "Dest ").replace("FlightDate", "flightdate")
        for name in COLUMN_NAMES
    ],
]
LONG_REMARK = '"' + 'long, ""' * 900 + '"'
REMARKS = [
    '"a, b"',
    '"say ""hi"", ok"',
    '5" pipe',
    "back\\",
    '"back\\"',
    '""',
    '""""',
    '"x"y"',
    "",
    LONG_REMARK,
]


def _generate_flight(rng: random.Random) -> tuple:
    def choose_airport() -> str:
        return rng.choice(RARE_AIRPORTS if rng.random() < 0.08 else AIRPORTS)

    return (
        rng.choice(["1", "01", "2", "", "9" * 40]),
        rng.choice(CARRIERS),
        choose_airport(),
        choose_airport(),
        None if rng.random() < 0.03 else rng.choice(DAYS),
        rng.choice(TIMES),
        rng.choice(DELAYS),
        rng.choice(DELAYS),
        int(rng.random() < 0.1),
    )


def _generate_text_fields(rng: random.Random, cancelled_flags: list[str]) -> list[str]:
    *codes, flight_date, dep_time, _, _, _ = _generate_flight(rng)
    delays = [
        rng.choice(INVALID_NUMBERS if rng.random() < 0.03 else DELAY_TEXTS)
        for _ in range(2)
    ]
    return [
        *codes,
        str(flight_date) if flight_date else rng.choice(INVALID_DATES),
        dep_time,
        *delays,
        rng.choice(cancelled_flags),
    ]


def _generate_flights(rng: random.Random) -> list[tuple]:
    rows = [_generate_flight(rng) for _ in range(2500)]
    rows += [
        ("7", "AA", "HUB", "A", day, "0900", 0.0, rng.choice([None, 31.0, 45.0]), 0)
        for day in DAYS
    ]
    rows += [(*row[:6], rng.choice(DELAYS), *row[7:]) for row in rng.sample(rows, 150)]
    return rows + rng.choices(rows, k=200)


def _generate_reloads(rng: random.Random, flights: list[tuple]) -> list[tuple]:
    existing_flights = [
        row for row in flights if row[4] is None or row[4].month in (2, 6)
    ]
    new_flights = [
        (*row[:4], date(2002, 5, rng.randint(1, 31)), *row[5:]) for row in flights[:30]
    ]
    rows = [
        (revision, *row)
        for revision in (1, 2)
        for row in rng.choices(existing_flights, k=300) + rng.sample(new_flights, 20)
    ]
    rows += [(*row[:8], rng.choice(DELAYS), row[9]) for row in rng.sample(rows, 80)]
    # The latest revision of July 2005 contains only a cancelled flight.
    return [*rows, (3, "1", "AA", "HUB", "A", date(2005, 7, 1), "0800", None, None, 1)]


def _generate_landed_lines(rng: random.Random) -> list[tuple]:
    cancelled_flags = ["0"] * 30 + ["00", "1", "1", "2", "1.00", "", "1234567890", "-0"]
    rows, lines = [], []
    for file_id, offset_seconds in [
        (5, 0),
        (3, 4.999999),
        (4, 5),
        (9, 9.5),
        (8, 9.5),
        (1, 21),
    ]:
        for line_no in range(350):
            fields = _generate_text_fields(rng, cancelled_flags)
            line = ",".join(
                rng.choice(
                    [fields] * 30 + [fields[:8], [], COLUMN_NAMES, [*fields, "x", '"y']]
                )
            )
            lines.append(rng.choice(lines) if lines and rng.random() < 0.1 else line)
            rows.append(
                (file_id, EPOCH + timedelta(seconds=offset_seconds), line_no, lines[-1])
            )
    rows.append((20, EPOCH - timedelta(seconds=10), 0, "only a malformed line"))
    rng.shuffle(rows)
    return rows


def _generate_raw_file(
    rng: random.Random, layout: list[str], include_malformed: bool
) -> list[str]:
    def maybe_quote(value: str) -> str:
        return f'"{value}"' if "," in value or rng.random() < 0.5 else value

    cancelled_flags = (
        ["0.00"] * 12
        + ["0", "1", "1.00", "+01.0", "2.00", "-1", "1.01"]
        + (["", "N/A"] if include_malformed else [])
    )
    header = ",".join(map(maybe_quote, layout)) + rng.choice(["", ","])
    lines = [header]
    for _ in range(60):
        values = dict(zip(COLUMN_NAMES, _generate_text_fields(rng, cancelled_flags)))
        line = ",".join(
            maybe_quote(values.pop(name)) if name in values else rng.choice(REMARKS)
            for name in layout
        )
        line += "," if line.endswith(",") else rng.choice(["", ","])
        if include_malformed and rng.random() < 0.2:
            line = rng.choice(
                ["", header, line[: rng.randrange(2, len(line))], f"{line},,1"]
            )
        lines.append(line)
    return lines


def _generate_archives(rng: random.Random) -> list[tuple]:
    def generate_csv(layout: list[str], include_malformed: bool = False) -> str:
        line_ending = rng.choice(["\n", "\r\n"])
        return line_ending.join(
            _generate_raw_file(rng, layout, include_malformed)
        ) + rng.choice(["", line_ending])

    valid_zip = zipped({"m.csv": generate_csv(COLUMN_NAMES)})
    uncompressed_zip = zipped({"m.csv": generate_csv(COLUMN_NAMES)}, zipfile.ZIP_STORED)
    archives = [
        *(
            zipped(
                {
                    "other.csv": generate_csv(COLUMN_NAMES),
                    "m.csv": generate_csv(layout, True),
                }
            )
            for layout in COLUMN_LAYOUTS * 2
        ),
        valid_zip,
        valid_zip,
        uncompressed_zip,
        uncompressed_zip.replace(b"HUB", b"HUX"),
        valid_zip[: len(valid_zip) // 2],
        None,
        b"",
        zipped(
            {
                "M.csv": generate_csv(COLUMN_NAMES),
                "folder/m.csv": generate_csv(COLUMN_NAMES),
            }
        ),
        zipped({"m.csv": ""}),
        zipped({"m.csv": ",".join(COLUMN_NAMES)}),
        zipped({"m.csv": ",".join(COLUMN_NAMES) + "\n\n"}),
    ]
    months = [(2008, 2), (2008, 3), (2007, 12)]
    rows = [
        (i, f"feed{i}/m.zip", *months[i % 3], EPOCH, data)
        for i, data in enumerate(archives)
    ]
    return [
        *rows,
        (98, "late/m.zip", 2008, 11, EPOCH, valid_zip),
        (99, "lost/m.zip", 2008, 4, EPOCH, None),
    ]


def _generate_requests(rng: random.Random) -> list[tuple]:
    days = [*DAYS, None, date(2001, 1, 1), date(2008, 1, 31), date(2008, 7, 1)]
    rows = [
        (i, EPOCH, *rng.choices([*AIRPORTS, None], k=3), rng.choice(days))
        for i in range(400)
    ]
    rows += [
        (1000 + i, EPOCH, "HUB", "HUB", "HUB", date(2008, 2, 28)) for i in range(200)
    ]
    return rows + rng.choices(rows, k=60)


def build(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    flights = _generate_flights(rng)
    raw_files = [
        _generate_raw_file(rng, layout, include_malformed)
        for layout in COLUMN_LAYOUTS
        for include_malformed in (False, True)
    ]
    return {
        "flights": flights,
        "flight_reloads": _generate_reloads(rng, flights),
        "landed_lines": _generate_landed_lines(rng),
        "raw_lines": [
            (file_id, 2007 + file_id % 2, 1 + file_id, header, line_no, line)
            for file_id, (header, *lines) in enumerate(raw_files)
            for line_no, line in enumerate(lines)
        ],
        "monthly_archives": _generate_archives(rng),
        "month_manifest": [
            (2007, 12),
            (2008, 2),
            (2008, 2),
            (2008, 3),
            (2008, 4),
            (2008, 5),
        ],
        "trip_requests": _generate_requests(rng),
    }


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)
