"""A small market dataset for tests. All tickers, prices and corrupt lines are synthetic.

It covers the edge cases in a few thousand rows: series at every minimum-length threshold, collinear and constant
series, unusual ticker names, and data skew by ticker, date and individual bar.
"""

import csv
import io
import math
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

BAR_FIELDS = [
    *((price, pa.float64()) for price in ("open", "high", "low", "close")),
    ("volume", pa.int64()),
]
NAME = ("name", pa.string())
DATE = ("date", pa.date32())
TIME = pa.timestamp("us")
SCHEMAS = {
    "daily_prices": [("row_id", pa.int64()), DATE, *BAR_FIELDS, NAME],
    "tick_bars": [("bar_id", pa.int64()), ("ts", TIME), *BAR_FIELDS, NAME],
    "bar_updates": [
        ("update_id", pa.int64()),
        ("sent_at", TIME),
        ("kind", pa.string()),
        DATE,
        *BAR_FIELDS,
        NAME,
    ],
    "price_files": [
        ("file_id", pa.int64()),
        ("file_name", pa.string()),
        ("arrived_at", TIME),
        ("body", pa.string()),
    ],
    "drill_requests": [
        ("request_id", pa.int64()),
        ("requested_at", TIME),
        NAME,
        ("model", pa.string()),
    ],
    "listings": [
        NAME,
        ("company", pa.string()),
        ("sector", pa.string()),
        ("listed_on", pa.date32()),
        ("delisted_on", pa.date32()),
    ],
    "trading_calendar": [DATE, ("is_open", pa.bool_())],
}
OHLCV_COLUMNS = [column for column, _ in BAR_FIELDS]
WEEKDAYS = [
    day for n in range(900) if (day := date(2022, 1, 3) + timedelta(n)).weekday() < 5
]
NOON = datetime(2024, 1, 2, 12)


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table])), path)


def write_market(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Any table missing from `tables` is written empty."""
    for table in SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def bars_of(closes) -> list[dict]:
    """Build one bar per close, with identical OHLC prices and a constant volume."""
    return [
        dict.fromkeys(OHLCV_COLUMNS[:4], close) | {"volume": 100} for close in closes
    ]


def generate_random_walk(
    rng: np.random.Generator, length: int, start_price: float = 50.0, step: float = 0.02
) -> list[dict]:
    bars = []
    for close in start_price * np.exp(rng.normal(0, step, length).cumsum()):
        open_price = close * (1 + rng.normal(0, step / 2))
        high = max(open_price, close) * (1 + rng.random() * step)
        low = min(open_price, close) * (1 - rng.random() * step)
        prices = [round(float(price), 2) for price in (open_price, high, low, close)]
        bars.append(dict(zip(OHLCV_COLUMNS, [*prices, int(rng.lognormal(20, 1))])))
    return bars


def make_panel(series: dict[str, list[dict]]) -> list[dict]:
    """Flatten per-ticker series into daily rows, dated on consecutive weekdays unless a bar has its own date."""
    rows = [
        {"name": name, "date": day} | bar
        for name, bars in series.items()
        for day, bar in zip(WEEKDAYS, bars)
    ]
    return [row | {"row_id": row_id} for row_id, row in enumerate(rows, 1)]


def daily_prices(rng: np.random.Generator) -> list[dict]:
    series = {
        f"N{length}": generate_random_walk(rng, length)
        for length in (1, 14, 15, 19, 20, 69, 70, 79, 80)
    }
    series |= {
        name: generate_random_walk(rng, 100)
        for name in ("NA", "", 'a, "b"', "Øx\n😀", "～", "zuvo", "ZUVO ", "#1\\")
    }
    series |= {
        "ZUVO": generate_random_walk(rng, 520, 300),
        "HALTED": generate_random_walk(rng, 130)
        + bars_of([40.0] * 190)
        + bars_of([None] * 170)
        + generate_random_walk(rng, 110),
        "THIN": bars_of(bar["close"] for bar in generate_random_walk(rng, 240)),
        "UP": bars_of(100.0 + n for n in range(1, 101)),
        "FLAT": bars_of([50.1] * 100),
        "PENNY": [
            bar | {"volume": 0} for bar in generate_random_walk(rng, 140, 0.05, 0.08)
        ],
        "SILENT": [bar | {"volume": None} for bar in generate_random_walk(rng, 90)],
        "BLANK": bars_of([None] * 3),
        "DAMAGED": generate_random_walk(rng, 145),
    }
    for name in ("ZUVO", "DAMAGED"):
        bars = series[name]
        bars[25]["close"] = math.nan
        bars[50]["open"] = None
        bars[52]["high"] = math.inf
        bars[54]["low"] = -math.inf
        bars[60]["close"] *= 10
        bars[70]["close"], bars[80]["volume"], bars[-9]["close"] = 0.0, -1, -1.0
        bars[90]["high"], bars[90]["low"] = bars[90]["low"], bars[90]["high"]
        bars[-1]["open"] = None
    series["NA"][-1]["close"] = None
    rows = [
        row
        for row in make_panel(series)
        if row["name"] != "zuvo" or row["row_id"] % 17 > 2
    ]
    rows += [
        bar | {"name": "ZUVO", "date": WEEKDAYS[200]}
        for bar in generate_random_walk(rng, 320, 300)
    ]
    rows += [
        dict(row) for row in rows if row["name"] == "NA" and row["row_id"] % 20 == 0
    ]
    edge_case_keys = [
        (None, WEEKDAYS[3]),
        ("NA", None),
        ("UNDATED", None),
        ("zuvo", date(2022, 1, 22)),
    ]
    edge_case_keys += [
        ("STRAY", day)
        for day in (
            date(2021, 6, 5),
            date(2022, 3, 5),
            date(2022, 3, 9),
            date(2031, 1, 1),
        )
    ]
    rows += [
        bar | {"name": name, "date": day}
        for bar, (name, day) in zip(
            generate_random_walk(rng, len(edge_case_keys)), edge_case_keys
        )
    ]
    return [
        rows[index] | {"row_id": 7 * position - 50}
        for position, index in enumerate(rng.permutation(len(rows)))
    ]


def tick_bars(rng: np.random.Generator) -> list[dict]:
    """Generate tick bars in arrival order. About 10% arrive up to four days late, and some are duplicated."""
    rows = []
    for name, length in {
        "ZUVO": 900,
        "DAMAGED": 260,
        "NA": 120,
        "": 90,
        "NEW": 75,
        "N1": 21,
        "zuvo": 3,
    }.items():
        timestamps = sorted(
            datetime(2022, 3, 11, 9, 30)
            + timedelta(int(day), int(slot) * 20, microseconds=7)
            for day, slot in zip(
                rng.integers(5, size=length), rng.integers(1170, size=length)
            )
        )
        rows += [
            bar | {"name": name, "ts": ts}
            for bar, ts in zip(
                generate_random_walk(rng, length, 200, 0.001), timestamps
            )
        ]
    for index, invalid_fields in {
        40: {"close": math.nan},
        41: {"open": math.inf},
        300: {"ts": None},
    }.items():
        rows[index] |= invalid_fields
    for index, invalid_fields in {
        301: {"name": None},
        950: {"volume": None},
        951: {"volume": -1},
    }.items():
        rows[index] |= invalid_fields
    rows[-1] |= dict.fromkeys(OHLCV_COLUMNS) | {"ts": datetime(2022, 3, 13, 2, 30)}
    delays = [
        timedelta(hours=float(hours))
        for hours in rng.random(len(rows)) * 96 * (rng.random(len(rows)) < 0.1)
    ]
    arrival_order = sorted(
        range(len(rows)), key=lambda index: (rows[index]["ts"] or NOON) + delays[index]
    )
    rows = [
        rows[index] | {"bar_id": 2**40 + position}
        for position, index in enumerate(arrival_order)
    ]
    for duplicate in [rows[index] for index in rng.integers(len(rows), size=30)] + [
        rows[500]
    ] * 400:
        rows.insert(int(rng.integers(len(rows))), duplicate)
    return rows


def bar_updates(rng: np.random.Generator) -> list[dict]:
    target_keys = [("ZUVO", WEEKDAYS[519])] * 330 + [
        ("ZUVO", day) for day in WEEKDAYS[510:530] * 2
    ]
    target_keys += [
        (name, day) for name in ("NA", "", "DAMAGED") for day in WEEKDAYS[95:155]
    ]
    target_keys += [(None, WEEKDAYS[0]), ("NA", None)]
    probabilities = {
        "upsert": 0.8,
        "delete": 0.11,
        "heartbeat": 0.03,
        "UPSERT": 0.03,
        None: 0.03,
    }
    kinds = rng.choice(
        np.array(list(probabilities)), len(target_keys), p=list(probabilities.values())
    )
    changes = [(name, day, kind) for (name, day), kind in zip(target_keys, kinds)]
    changes += [("NEW", day, "upsert") for day in WEEKDAYS[:75]] + [
        ("N69", WEEKDAYS[69], "upsert")
    ]
    changes += [
        ("N70", WEEKDAYS[5], "delete"),
        ("N1", WEEKDAYS[0], "delete"),
        ("UP", WEEKDAYS[400], "delete"),
    ]
    rows = [
        bar
        | {
            "name": name,
            "date": day,
            "kind": kind,
            "sent_at": NOON + timedelta(hours=int(rng.integers(40))),
        }
        for bar, (name, day, kind) in zip(
            generate_random_walk(rng, len(changes)), changes
        )
    ]
    rows[400]["close"], rows[460]["open"] = math.nan, None
    rows = [
        row | {"update_id": int(update_id)}
        for row, update_id in zip(rows, rng.permutation(len(rows)))
    ]
    rows += rows[::9]
    return [rows[index] for index in rng.permutation(len(rows))]


def make_csv_body(header: list[str], rows: list[dict], **dialect) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n"} | dialect)
    writer.writerow(header)
    writer.writerows(
        [row.get(column.strip().lower()) for column in header] for row in rows
    )
    return buffer.getvalue()


def price_files(prices: list[dict]) -> list[dict]:
    default_columns = ["date", *OHLCV_COLUMNS, "Name"]
    header = ",".join(default_columns)
    rows = [
        row
        for row in prices
        if row["name"] in ("ZUVO", "NA", 'a, "b"', "THIN", "DAMAGED", "N70", "ZUVO ")
    ]
    numeric_cases = [
        "",
        "NA",
        "N/A",
        "NaN",
        "null",
        "inf",
        "-inf",
        "-",
        "#ERR",
        " 1.5\t",
        "+2",
        "1e3",
        "1.",
        ".5",
        "1e999",
    ]
    numeric_cases += [
        "1200.0",
        "1200.5",
        '"1,200"',
        str(2**63 - 1),
        str(2**63),
        "1d",
        "0x10",
        "-0.0",
        "12e-1",
    ]
    date_cases = [
        "2023-02-30",
        " 2024-02-29 ",
        "2023-1-5",
        "20230105",
        "01/05/2023",
        "",
        "0000-01-01",
        "1500-03-01",
    ]
    bodies = [
        make_csv_body(default_columns, rows * 2),
        "\ufeff"
        + make_csv_body(
            [" name ", "close ", "date", *OHLCV_COLUMNS[:3], "volume"],
            rows[:90],
            lineterminator="\r\n",
        ),
        make_csv_body(
            ["", *default_columns, "note"],
            [row | {"note": 'so, "so"' * 900} for row in rows[:3]],
            quoting=csv.QUOTE_ALL,
        ),
        make_csv_body(
            default_columns, [row | {"close": 1.25} for row in rows[100:104]]
        ).rstrip(),
        "Name,date,open,high,low,close,volume,name,close\n"
        + '"Some, Ltd",2022-01-03,1,2,3,4,5,ONLY,9\n',
        "\n".join(
            [
                header,
                *(
                    f"2022-01-03,1,{text},1,1,1,A\n2022-01-04,1,1,1,1,{text},A"
                    for text in numeric_cases
                ),
            ]
        ),
        "\n".join([header, *(f"{text},1,1,1,1,1,B" for text in date_cases)]),
        f"{header}\n\n2022-01-03,1,1\n\r\n2022-01-03,1,1,1,1,1,C,extra\n{header}\n2022-01-03,1,1,1,1,1,\n \nend\n",
        f'{header}\n,1,1,1,inf,x,""\n',
        f"\n{header}\n2022-01-03,1,1,1,1,1,D\n",
        "date;open;high;low;close;volume;Name\n2022-01-03;1;1;1;1;1;E\n",
        "Date,open,high,low,close,volume,NAME\n2022-01-03,1,1,1,1,1,F\n",
        header,
        "export failed",
        "\ufeff",
        "",
        None,
    ]
    bodies.append(bodies[1])
    return [
        {
            "file_id": 3 * index,
            "file_name": "prices.csv",
            "arrived_at": NOON,
            "body": body,
        }
        for index, body in enumerate(bodies)
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = np.random.default_rng(7)
    prices = daily_prices(rng)
    requests = [("ZUVO", "LinearRegression")] * 40 + [
        ("ZUVO", "RandomForest"),
        ("", "RandomForest"),
        ("UP", None),
    ]
    requests += [
        (name, "LinearRegression")
        for name in ("NA", "N79", "N80", "FLAT", "UNDATED", "NOBODY", None)
    ]
    requests += [("THIN", "randomforest"), ("DAMAGED", "RandomForest")]
    days = [date(2022, 1, 1) + timedelta(n) for n in range(700)]
    return {
        "daily_prices": prices,
        "tick_bars": tick_bars(rng),
        "bar_updates": bar_updates(rng),
        "price_files": price_files(prices),
        "drill_requests": [
            {
                "request_id": request_id,
                "requested_at": NOON,
                "name": name,
                "model": model,
            }
            for request_id, (name, model) in enumerate(requests)
        ],
        "listings": [
            {
                "name": "ZUVO",
                "sector": "Tools",
                "listed_on": WEEKDAYS[10],
                "delisted_on": WEEKDAYS[500],
            },
            {"name": "NA", "sector": "Tools", "listed_on": WEEKDAYS[0]},
            {"name": "UP", "sector": None},
            {"name": "THIN", "sector": "unknown"},
            {"name": "UNDATED", "sector": "Food"},
            {"name": "UNPRICED", "sector": "Food", "listed_on": WEEKDAYS[0]},
        ],
        "trading_calendar": [
            {"date": day, "is_open": day.weekday() < 5 and day.day != 15}
            for day in days
            if day.day != 22
        ],
    }
