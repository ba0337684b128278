"""A small synthetic market dataset covering every data quality issue the input tables allow.

All malformed lines, unusual tickers and texts below are synthetic test data.
"""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import INF, NAN
from tickframe.sources.tables import SCHEMAS

SPECIAL_CHAR_TICKERS = (
    "BRK/B",
    "^IDX",
    ".DOT",
    "_LOW",
    "a b+c",
    "50%25",
    "É:1",
    'Q,"Q',
    "[X]*",
    "\u212a",
)
SERIES_LENGTHS = {
    "ABC": 620,
    "abc": 130,
    "K": 90,
    "FLAT": 80,
    "RISE": 70,
    "VOID": 60,
    "UNLISTED": 60,
}
SERIES_LENGTHS |= {f"LEN{n}": n for n in (1, 2, 6, 7, 30, 31, 33, 49, 50, 51, 52)}
SERIES_LENGTHS |= dict.fromkeys(SPECIAL_CHAR_TICKERS, 58)

LAST_DAY = date(2025, 7, 18)
WEEKDAYS = [
    d for i in range(900, -1, -1) if (d := LAST_DAY - timedelta(i)).weekday() < 5
]

EDGE_CASE_TEXTS = (
    "",
    " ",
    "NA",
    "null",
    "#1 rises",
    '"',
    '""',
    "ends in a backslash\\",
    '\\"quoted\\", twice',
    "  padded\t",
    "two\nlines",
    "carriage\rreturn",
    "both\r\nendings\r\n",
    "no\u00a0break café \U0001f4c8",
    "\ufeffmarked",
)
TITLES = (
    *EDGE_CASE_TEXTS,
    None,
    "$ABC rises, (abc) RISES and ABC's rival falls",
    "ABCX and ABC2 are not it; Ké is",
    "\u212a rises on the Stock-Market",
    "LEN1 LEN2 FLAT RISE fall as the economy falls",
    "refinance plan ends with stock",
    "stock2market earnings",
    "steady " * 128 + "ABC falls",
    "steady " * 127 + "falls",
    "ABC soars soars soars",
)
INVALID_NUMBERS = (
    "",
    "NaN",
    "inf",
    "$1",
    "7d",
    "1f",
    "0x1p3",
    "1e999",
    "1 2",
    "\t5",
    "-",
    ".",
    "٣",
)
EDGE_CASE_NUMBERS = ("+.5", "5.", "-0", "1E2", "-3.75", " 4 ", "1e-400", "007")
VOLUMES = (
    "120.0",
    "1.2e+05",
    "9223372036854775807",
    "9223372036854775808",
    "-1.9",
    "1e30",
)
INVALID_DATES = (
    "2025-02-30",
    "2025-1-02",
    "2025",
    "0000-01-01",
    "2025-01-02T00:00:00",
    "",
)


def _generate_bar_values(
    rng: random.Random, base_price: float, corruption_rate: float
) -> list:
    prices = [round(base_price * rng.uniform(0.97, 1.03), 2) for _ in range(4)]
    values = [
        *prices,
        prices[3] * 0.75,
        rng.choice([0, 5_000_000_000, rng.randrange(10**6)]),
    ]
    for i in range(5):
        if rng.random() < corruption_rate:
            values[i] = rng.choice([None, NAN, INF, -INF, 0.0, -1.5])
    if rng.random() < corruption_rate:
        values[5] = None
    return values


def _generate_daily_bars(rng: random.Random) -> list:
    rows = []
    for ticker, length in SERIES_LENGTHS.items():
        base_price = rng.uniform(5, 500)
        for i, day in enumerate(WEEKDAYS[-length:]):
            base_price *= rng.uniform(0.95, 1.05)
            values = _generate_bar_values(
                rng, base_price, {"ABC": 0.01, "abc": 0.05, "K": 0.2}.get(ticker, 0)
            )
            if ticker in ("FLAT", "RISE", "VOID"):
                values = [{"FLAT": 0.1, "RISE": 1.0 + i, "VOID": None}[ticker]] * 5 + [
                    100
                ]
            if ticker != "abc" or rng.random() > 0.1:
                rows.append((ticker, day, *values))
    return rows


def _generate_bar_updates(rng: random.Random) -> list:
    rows = []
    for ticker in ("ABC", "abc", "LEN49", "LEN2", "NEW", "BRK/B"):
        for _ in range(40):
            day = LAST_DAY + timedelta(rng.randrange(-8, 35))
            fetched_at = datetime(2025, 8, rng.randrange(1, 4))
            rows.append(
                (
                    ticker,
                    day,
                    *_generate_bar_values(rng, 50, 0.0 if ticker == "LEN49" else 0.15),
                    fetched_at,
                )
            )
    rows.append(("LEN52", WEEKDAYS[-40], *[None] * 6, datetime(2025, 8, 1)))
    rng.shuffle(rows)
    return [(i, *row) for i, row in enumerate(rows)]


def _generate_data_lines(
    rng: random.Random, num_values: int, time_suffix: str = ""
) -> list[str]:
    lines = ["", "   ", ",", "Date" + "," * num_values]
    for day in WEEKDAYS[-90:] + rng.sample(WEEKDAYS[-90:], 15):
        fields = [
            f"{day}{time_suffix}",
            *(f"{rng.uniform(1, 99):.2f}" for _ in range(num_values)),
        ]
        random_value = rng.random()
        if random_value < 0.2:
            fields[rng.randrange(1, len(fields))] = rng.choice(
                INVALID_NUMBERS + EDGE_CASE_NUMBERS
            )
        elif random_value < 0.25 and num_values == 5:
            fields[-1] = rng.choice(VOLUMES)
        elif random_value < 0.3:
            fields[0] = rng.choice(INVALID_DATES)
        elif random_value < 0.33:
            fields = rng.choice([fields[:-1], [*fields, ""]])
        lines.append(",".join(fields))
    rng.shuffle(lines)
    return lines


def _enumerate_lines(files: dict[str, list[str]]) -> list:
    return [
        (name, i, line)
        for name, lines in files.items()
        for i, line in enumerate(lines, 1)
    ]


def _generate_price_file_lines(rng: random.Random) -> list:
    header = ["Price,Close,High,Low,Open,Volume", "Ticker,X,X,X,X,X", "Date,,,,,"]
    names = [
        f"{ticker}_stock_prices.csv"
        for ticker in ("ABC", "abc", "GAPS", *SPECIAL_CHAR_TICKERS)
    ]
    names += [
        "ABC_stock_prices.csv.tmp",
        "ABC_STOCK_PRICES.CSV",
        "K_stock_prices.csv.from-line-9",
    ]
    files = {name: header + _generate_data_lines(rng, 5) for name in names}
    files["EMPTY_stock_prices.csv"] = header
    files["BARE_stock_prices.csv"] = [f"2025-01-0{i},1,1,1,1,1" for i in range(1, 6)]
    return [
        row
        for row in _enumerate_lines(files)
        if not (row[0][:4] == "GAPS" and row[1] % 7 < 3)
    ]


def _generate_flat_file_lines(rng: random.Random) -> list:
    headers = {
        "ABC_daily.csv": "Date,Open,High,Low,Close,Volume",
        "abc_daily.csv": "Datetime, Volume ,Close,Open",
        "BRK/B_daily.csv": ",Close",
        "TWICE_daily.csv": "Close,Adj Close,Close,Close",
        "NOCLOSE_daily.csv": "Close,close,Adj Close",
        "ABC_daily.txt": "Date,Close",
    }
    time_suffixes = {"abc_daily.csv": " 23:59:59"}
    return _enumerate_lines(
        {
            name: [
                header,
                *_generate_data_lines(
                    rng, header.count(","), time_suffixes.get(name, "")
                ),
            ]
            for name, header in headers.items()
        }
    )


def _random_timestamp(rng: random.Random, day: date) -> datetime:
    return datetime.combine(day, rng.choice([time.min, time(12), time.max]))


def _articles(rng: random.Random) -> list:
    days = [
        date(2025, 6, 14),
        date(2025, 6, 15),
        LAST_DAY,
        date(2025, 8, 29),
        date(2025, 8, 30),
    ]
    outlets = [None, {"slug": None, "outlet_name": "The Example"}]
    descriptions = [
        None,
        "",
        "market watchers like K",
        "filler " * 3000 + "abc finance",
        "BRK/B",
    ]
    return [
        (
            i,
            rng.choice(outlets),
            rng.choice(TITLES),
            rng.choice(descriptions),
            f"https://news.example/{i}",
            rng.choice(["en"] * 6 + ["EN", "de", None]),
            None if rng.random() < 0.1 else _random_timestamp(rng, rng.choice(days)),
            datetime(2025, 9, 1),
        )
        for i in range(400)
    ]


def _generate_headline_scores(rng: random.Random) -> list:
    rows = []
    for i in range(1500):
        scores = [
            rng.choice([rng.randrange(9) / 8] * 12 + [None, NAN, INF]) for _ in range(3)
        ]
        ticker = rng.choice(
            ["ABC"] * 4 + ["abc", "K", "FLAT", "NEW", "NOBARS", "BRK/B", "LEN6"]
        )
        published_at = _random_timestamp(
            rng, LAST_DAY + timedelta(rng.randrange(-150, 30))
        )
        rows.append((i, rng.choice(TITLES), *scores, ticker, published_at))
    return rows


def _generate_market_sentiment(rng: random.Random) -> list:
    days = [None, *(LAST_DAY - timedelta(i) for i in range(100))]
    return [
        (rng.choice(days), rng.choice([0.1, 0.4, 0.9, None, NAN, INF]))
        for _ in range(200)
    ]


def _get_arrow_schema(table_name: str) -> pa.Schema:
    columns = SCHEMAS[table_name].replace("timestamp_ntz", "timestamp")
    columns = columns.translate(str.maketrans("<>", "()", ":"))
    with duckdb.connect() as connection:
        return (
            connection.sql(f"CREATE TABLE t ({columns}); FROM t")
            .to_arrow_table()
            .schema
        )


def write_tables(output_dir: Path) -> None:
    rng = random.Random(7)
    listed_tickers = [ticker for ticker in SERIES_LENGTHS if ticker != "UNLISTED"]
    base_tables = {
        "watchlist": [
            (ticker, None) for ticker in (*listed_tickers, "NEW", "NOBARS", "ABC")
        ],
        "daily_bars": _generate_daily_bars(rng),
        "bar_updates": _generate_bar_updates(rng),
        "articles": _articles(rng),
        "headline_scores": _generate_headline_scores(rng),
        "market_sentiment": [(None, None), *_generate_market_sentiment(rng)],
    }
    tables = {
        name: rows + rng.choices(rows, k=len(rows) // 10)
        for name, rows in base_tables.items()
    }
    tables["price_file_lines"] = _generate_price_file_lines(rng)
    tables["flat_file_lines"] = _generate_flat_file_lines(rng)
    tables["token_weights"] = [
        ("rises", -0.5, 0.0, 1.0),
        ("falls", 1.25, 0.0, -0.5),
        ("steady", 0.0, 0.01, 0.0),
        ("soars", -400.0, 0.0, 400.0),
        ("k", 0.5, 0.0, 0.0),
    ]
    for name, rows in tables.items():
        rng.shuffle(rows)
        schema = _get_arrow_schema(name)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
