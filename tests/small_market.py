"""A small synthetic market dataset covering the edge cases and malformed rows the jobs must handle."""

from datetime import date, datetime, timedelta
from math import inf, nan
from itertools import cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlens.queries.jobs import EXAMPLE_PORTFOLIOS
from marketlens.sources.price_files import HEADER
from marketlens.sources.tables import TABLE_SCHEMAS

SECTORS = ["energy", "health", "technology"]
CALENDAR = [date(2011, 10, 1) + timedelta(days) for days in range(560)]
DAYS = [day for day in CALENDAR if day.weekday() < 5][:380]
STOCKS = [
    *sum(EXAMPLE_PORTFOLIOS.values(), []),
    "BOTH",
    "lower",
    "A.B",
    "C+D#",
    "É 1%",
    '"Q",R',
    ".DOT",
    "_U:V",
]
ETFS = ["BOTH", "HOT", "[X]*", "%2E", "Ｚ", "😀", *(f"E{i:02d}" for i in range(16))]
ENTRY_DATES = [
    date(2011, 5, 2),
    date(2013, 1, 1),
    date(2012, 12, 31),
    None,
    date(2014, 2, 3),
    date(2013, 12, 31),
]


def write_tables(tables_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), tables_dir / f"{name}.parquet"
        )
    return str(tables_dir)


def make_bar(
    ticker: str,
    day: date | None,
    close: float | None,
    volume: float | None = 100.0,
    source="STOCK",
) -> tuple:
    return (ticker, source, day, close, close, close, close, close, volume)


def update(
    update_id: int, hour_offset: int, bar: tuple, is_delete: bool = False
) -> tuple:
    return (
        update_id,
        datetime(2013, 3, 18) + timedelta(hours=hour_offset),
        is_delete,
        *bar,
    )


def odd_tables() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(7)
    instruments = [(ticker, "STOCK") for ticker in STOCKS] + [
        (ticker, "ETF") for ticker in ETFS
    ]
    bars = _sector_bars(instruments, rng) + _edge_case_bars(rng)
    listings = [
        (*instrument, None, None if i % 5 == 4 else SECTORS[i % len(SECTORS)])
        for i, instrument in enumerate(instruments[:-1])
    ]
    return {
        "price_bars": [bars[i] for i in rng.permutation(len(bars))],
        "price_files": _files(bars),
        "bar_updates": _updates(instruments, rng),
        "holdings": (holdings := _holdings(rng)),
        "holding_entries": [
            (*row, day)
            for row, day in zip(holdings + holdings[:40], cycle(ENTRY_DATES))
        ],
        "etf_requests": _requests(),
        "listings": [
            *listings,
            ("FLAT", "STOCK", "Alone", "utilities"),
            ("UNTRADED", "ETF", "No bars", "energy"),
        ],
        "market_calendar": [
            (day, day.weekday() < 5 and day.day != 13) for day in CALENDAR[10:]
        ],
    }


def _sector_bars(instruments: list[tuple], rng: np.random.Generator) -> list[tuple]:
    sector_returns = rng.normal(0, 0.02, (len(SECTORS), len(DAYS)))
    bars = []
    for i, (ticker, source) in enumerate(instruments):
        noise = rng.normal(0, 0.004 if source == "ETF" else 0.012, len(DAYS))
        closes = (
            50 * np.exp(np.cumsum(sector_returns[i % len(SECTORS)] + noise))
        ).round(2)
        for day, close in zip(DAYS, closes.tolist()):
            bar = list(
                make_bar(ticker, day, close, float(rng.integers(1, 10**6)), source)
            )
            if rng.random() < 0.02:
                bar[rng.integers(3, 9)] = [None, nan, 0.0, -1.0, inf][rng.integers(5)]
            if i % 7 != 3 or day.month not in (4, 5):
                bars.append(tuple(bar))
    return bars + [("TWIN", *bar[1:]) for bar in bars if bar[0] == "E00"]


def _edge_case_bars(rng: np.random.Generator) -> list[tuple]:
    ticks = rng.integers(0, 9, 700).tolist()
    hot_key_bars = [
        make_bar("HOT", DAYS[100], 50 + tick / 100, 10.0 + i, "ETF")
        for i, tick in enumerate(ticks)
    ]
    split_bars = [
        (*make_bar("SPLIT", day, 80.0 if day < DAYS[9] else 40.0)[:7], 40.0, 5.0)
        for day in DAYS[:20]
    ]
    return [
        *hot_key_bars,
        *split_bars,
        *[make_bar("HOT", DAYS[200], 49.0, 5.0, "ETF")] * 500,
        *(make_bar("FLAT", day, 10.0) for day in DAYS),
        *(make_bar("JUST", day, 10.0 + i % 3) for i, day in enumerate(DAYS[:252])),
        *(make_bar("SHORT", day, 20.0 + i % 5) for i, day in enumerate(DAYS[:251])),
        make_bar("ONE", DAYS[0], nan),
        make_bar("EARLY", date(2009, 12, 31), 1.0),
        make_bar("UNDATED", None, None, None),
        make_bar("A.B", None, 3.0),
        make_bar("A.B", date(2012, 1, 1), 900.0),
    ]


def _files(bars: list[tuple]) -> list[tuple]:
    """Build (path, content) rows for the price files, including deliberately malformed files and lines."""
    lines_by_path = {}
    for ticker, source, *values in bars:
        if values[0] is None or DAYS[5] <= values[0] <= DAYS[-9] and values[0].day != 7:
            fields = [
                "null" if value is None else str(value).replace("nan", "NaN")
                for value in values
            ]
            lines_by_path.setdefault(
                f"{'etfs' if source == 'ETF' else 'stocks'}/{ticker}.csv", []
            ).append(",".join(fields))
    lines_by_path["stocks/A.B.csv"][3:3] = [
        *[
            "",
            " ",
            HEADER,
            HEADER,
            ",,,,,,",
            "2012-02-30,1,1,1,1,1,1",
            "01/02/2012,1,1,1,1,1,1",
        ],
        *[
            "2012-2-3,1,1,1,1,1,1",
            "2012-02-04,1,1,1,7",
            "2012-02-06,1,1,1,8,1,1,1",
            "2012-02-07,N/A,-,1d, 1,0x1,nan",
        ],
        *[
            '2012-02-08,"1",+1.,-.5,1.5e+1,1E2,+7',
            "null,null,null,null,null,null,null",
            "2012-02-09,1,1,1\r,1,1,１",
        ],
    ]
    files = []
    for i, (path, lines) in enumerate(lines_by_path.items()):
        prefix, newline, suffix = [
            ("", "\n", "\n"),
            ("\ufeff", "\r\n", "\r\n"),
            ("\n\r\n", "\n", ""),
        ][i % 3]
        files.append((path, prefix + newline.join([HEADER, *lines]) + suffix))
    valid_csv = f"{HEADER}\n2012-01-03,1,1,1,1,1,1\n"
    ignored = [
        "stocks/UP.CSV",
        "stocks/B.csv.bak",
        "stocks/old/O.csv",
        "etfs/year=1/P.csv",
        "stocks/etfs/N.csv",
    ]
    return [
        *files,
        *(
            (path, valid_csv)
            for path in [
                *ignored,
                "stocks/.csv",
                "Stocks/S.csv",
                "notes.txt",
                "../outside.csv",
            ]
        ),
        ("stocks/EMPTY.csv", ""),
        ("stocks/BLANK.csv", "\ufeff\r\n\n"),
        ("stocks/HEADER.csv", HEADER),
        ("etfs/PAGE.csv", f"<html>\n{valid_csv}"),
        ("etfs/SWAPPED.csv", valid_csv.replace("Adj Close,Volume", "Volume,Adj Close")),
        ("etfs/MARKS.csv", f"\ufeff\ufeff{valid_csv}"),
    ]


def _updates(instruments: list[tuple], rng: np.random.Generator) -> list[tuple]:
    events = [
        (1, make_bar("SHORT", DAYS[300], 22.0), False),
        (2, make_bar("JUST", DAYS[17], None, None), True),
        (3, make_bar("HOT", DAYS[200], 51.0, 9.0, "ETF"), False),
        (4, make_bar("NEW", None, 5.0), False),
        (5, make_bar("NEW", date(2009, 5, 5), 5.0), False),
        (6, make_bar("NOWHERE", DAYS[3], None, None), True),
        *(
            (7, make_bar("FLAT", day, None, None), True)
            for day in DAYS
            if day.month in (6, 7)
        ),
        (8, make_bar("FLAT", date(2012, 5, 31), 20.0), False),
    ]
    for _ in range(240):
        ticker, source = [*instruments[::3], ("NEW", "STOCK")][
            rng.integers(len(instruments) // 3 + 1)
        ]
        day = (
            CALENDAR[rng.integers(535, 545)]
            if rng.random() < 0.85
            else DAYS[rng.integers(len(DAYS))]
        )
        close = (
            [nan, 0.0, None][rng.integers(3)]
            if rng.random() < 0.1
            else float(rng.integers(30, 70))
        )
        hour_offset = int(rng.integers(0, 12)) * 20
        is_delete = bool(rng.random() < 0.2)
        events.append(
            (hour_offset, make_bar(ticker, day, close, 7.0, source), is_delete)
        )
    updates = [update(update_id, *event) for update_id, event in enumerate(events)]
    updates += updates[::9]
    return [updates[i] for i in rng.permutation(len(updates))]


def _holdings(rng: np.random.Generator) -> list[tuple]:
    symbols = [*STOCKS, *ETFS]
    edge_case_symbols = [
        None,
        "",
        " A.B",
        "a.b",
        "A.B",
        "A.B",
        "lower",
        "SHORT",
        "FLAT",
        "é 1%",
    ]
    return [
        *(
            (int(rng.integers(40)), symbols[rng.integers(len(symbols))])
            for _ in range(130)
        ),
        *((2**40, symbol) for symbol in [*STOCKS, *ETFS[:6]]),
        *((-1, symbol) for symbol in edge_case_symbols),
        (41, "NOSUCH"),
        (42, None),
        (43, "both"),
    ]


def _requests() -> list[tuple]:
    symbol_lists = [
        ["tkazqv", "TKAZQV", None],
        ["BOTH", "E01"],
        STOCKS,
        ["NOSUCH"],
        [],
        None,
    ]
    settings = [
        (None, None),
        (1, 1.0),
        (2**31 - 1, 0.75),
        (3, 0.0),
        (0, 0.5),
        (5, nan),
        (5, -0.1),
        (5, 60.0),
    ]
    combinations = [
        (symbols, *setting) for symbols in symbol_lists for setting in settings
    ]
    requests = [
        (request_id, datetime(2013, 4, 1), *request)
        for request_id, request in enumerate(combinations)
    ]
    return requests + requests[::5]
