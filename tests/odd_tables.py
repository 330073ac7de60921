"""Small input tables that are full of awkward rows. All of their content is made up for the tests.

They hold nulls wherever nulls can occur, repeated rows and keys, one key with a third of the rows,
gaps of exactly 60 and 61 days, tied scores and deliberately damaged file lines.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast import schemas

SCHEMAS = {
    "transaction_lines": schemas.DELIVERED_LINES,
    "client_relations": schemas.RATINGS,
    "relation_updates": schemas.RATING_EDITS,
    "score_feed": schemas.SCORE_FEED,
    "client_accounts": schemas.ACCOUNTS,
    "product_catalog": schemas.PRODUCTS,
    "branch_directory": schemas.BRANCHES,
    "transaction_export": schemas.FILE_ARCHIVE,
    "relation_export": schemas.FILE_ARCHIVE,
    "orders": StructType()
    .add("o_orderkey", LongType())
    .add("o_custkey", IntegerType())
    .add("o_orderdate", TimestampNTZType()),
    "lineitem": StructType()
    .add("l_orderkey", LongType())
    .add("l_partkey", ShortType())
    .add("l_suppkey", LongType())
    .add("l_quantity", DoubleType())
    .add("l_extendedprice", DoubleType())
    .add("l_returnflag", StringType())
    .add("l_shipdate", TimestampNTZType()),
}

FIRST_DAY = date(2024, 2, 27)
LAST_DAY = date(2025, 10, 31)
SKEWED_CLIENT_ID = 7
CLIENTS = [*range(-2, 90), 2**63 - 1]
NAN = float("nan")

PURCHASE_AMOUNTS = ["0.0001", "250", "250", "9000.5", "480000.1234", "900000"]
TRADES = ["roofer", "(all)", "(unknown)", None]
CHANNELS = [
    "counter",
    "phone",
    "web",
    "rep",
    "edi",
    "Web",
    "web ",
    "",
    "télé;vente",
    None,
]
RATINGS = [
    *["Agreeable client", "Demanding client", "Difficult client"] * 4,
    *["agreeable client", "Difficult client ", "", "Ａ", "\U0001f600", None],
]
SALES_HEADER = ";".join(schemas.SALES_LINES.names)

# Malformed lines in the ``SALES_HEADER`` layout, mapped to their rejection reason and column.
MALFORMED_LINES = {
    "2025-02-30;;1;1;1;1;web;1": ("bad_value", "date_order"),
    "31/01/2025;x;1;1;1;1;web;1": ("bad_value", "date_order"),
    "2025-1-5;;1;1;1;1;web;1": ("bad_value", "date_order"),
    "0000-01-01;;1;1;1;1;web;1": ("bad_value", "date_order"),
    "2025-01-05T10:00:00;;1;1;1;1;web;1": ("bad_value", "date_order"),
    SALES_HEADER: ("bad_value", "date_order"),
    ";2025-01-05 24:00:00;1;1;1;1;web;1": ("bad_value", "date_invoice"),
    ";;9223372036854775808;1;1;1;web;1": ("bad_value", "product_id"),
    ";;1.0;1;1;1;web;1": ("bad_value", "product_id"),
    ";;1; 1;1;1;web;1": ("bad_value", "client_id"),
    ";;1;١;1;1;web;1": ("bad_value", "client_id"),
    ";;1;1;1,5;1;web;1": ("bad_value", "sales_net"),
    ";;1;1;1e3;1;web;1": ("bad_value", "sales_net"),
    ";;1;1;99999999999999.99995;1;web;1": ("bad_value", "sales_net"),
    ";;1;1;.;1;web;1": ("bad_value", "sales_net"),
    ";;1;1;1;Infinity;web;1": ("bad_value", "quantity"),
    ";;1;1;1;nan;web;1": ("bad_value", "quantity"),
    f";;1;1;1;{'9' * 400};web;1": ("bad_value", "quantity"),
    ";;1;1;1;1;web;B7": ("bad_value", "branch_id"),
    ";;1;1;1;1;web": ("bad_shape", None),
    ";;1;1;1;1;web;1;": ("bad_shape", None),
    ';;1;1;1;1;"web;1': ("bad_shape", None),
    ';;1;1;1;1;"web"x;1': ("bad_shape", None),
    ';;1;1;1;1;"we"b";1': ("bad_shape", None),
    'x;;1;1;1;1;";1': ("bad_shape", None),
    " ": ("bad_shape", None),
}

# Unusual but valid lines in the ``SALES_HEADER`` layout, mapped to their parsed values.
EDGE_CASE_LINES = {
    ";;;;;;;": (None,) * 8,
    'NA;"NULL";NaN;"";"NaN";NA;NULL;""': (None,) * 8,
    '"2024-02-29 23:59:59";;+5;-007;0.00005;.5;"a;""b""";-9223372036854775808': (
        *(date(2024, 2, 29), None, 5, -7),
        *(Decimal("0.0001"), 0.5, 'a;"b"', -(2**63)),
    ),
    ';;;;-1.23445;3.; 5" pipe ;': (
        *[None] * 4,
        Decimal("-1.2345"),
        3.0,
        ' 5" pipe ',
        None,
    ),
    ';;;;;;"' + 'x;""' * 20_000 + '";': (*[None] * 6, 'x;"' * 20_000, None),
}


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet; any missing from ``tables`` is written empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=500)
    return str(output_dir)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    lines = _make_sales_lines(rng)
    return {
        "transaction_lines": lines,
        "client_relations": _ratings(rng),
        "relation_updates": _make_rating_updates(rng),
        "score_feed": _make_scores(rng),
        "client_accounts": [
            (client, rng.choice(TRADES), rng.choice(["S", "", None]))
            for client in range(5, 99)
        ],
        "product_catalog": [
            (product, rng.choice(["wood", "Wood", "Ａ", "\U0001f600", None]))
            for product in range(2, 30)
        ],
        "branch_directory": [(1, "north"), (2, None), (3, "south"), (50, "east")],
        "transaction_export": _make_sales_files(rng, lines),
        "relation_export": _make_rating_files(),
        "orders": [(1, 7, datetime(2024, 1, 1, 23, 59)), (2, None, None)],
        "lineitem": _make_order_lines(),
    }


def _make_sales_lines(rng: random.Random) -> list[tuple]:
    def make_line(client, day, amount):
        delay = rng.choice([1] * 12 + [-40, 0, 30, 31, 150])
        return (
            day,
            rng.choice([day, None]),
            rng.choice([*range(20), *[3] * 10, None]),
            client,
            None if amount is None else Decimal(amount),
            rng.choice([1.0, 2.5, 40.0, 0.0, 0.0, 2.0**40, NAN, None]),
            rng.choice(CHANNELS),
            rng.choice([1, 1, 2, 3, 9, None]),
            (day or FIRST_DAY) + timedelta(delay),
        )

    amounts = [*PURCHASE_AMOUNTS, "-250", "-700000", "0", None]
    lines = []
    for client in [*CLIENTS, None]:
        day = FIRST_DAY + timedelta(rng.choice([0, 3, 200, 430, 500, 540, 552]))
        gaps = rng.choice(
            [[1, 2, 7, 20], [7, 30, 59, 60, 61], [60], [61, 64, 130], [900]]
        )
        while day <= LAST_DAY and rng.random() > 0.01:
            lines += [
                make_line(client, day, rng.choice(amounts))
                for _ in range(rng.randint(1, 3))
            ]
            day += timedelta(rng.choice(gaps))
    days = [
        FIRST_DAY + timedelta(n)
        for n in range((LAST_DAY - FIRST_DAY).days)
        if n % 9 > 2
    ]
    lines += [
        make_line(SKEWED_CLIENT_ID, rng.choice(days), rng.choice(PURCHASE_AMOUNTS))
        for _ in lines[::2]
    ]
    lines += [make_line(client, None, "12") for client in (1, 2, 500)]
    lines += [make_line(501, day, "-5") for day in days[::50]] + [
        make_line(502, days[-90], "0")
    ]
    lines += [make_line(1, LAST_DAY, "1"), make_line(2, LAST_DAY + timedelta(4), "-1")]
    lines += [make_line(None, LAST_DAY + timedelta(9), "3")]
    lines += rng.sample(lines, 60) + lines[:1] * 40
    lines += [(*row[:8], row[8] + timedelta(3)) for row in rng.sample(lines, 60)] * 2
    rng.shuffle(lines)
    return lines


def _ratings(rng: random.Random) -> list[tuple]:
    clients = [rng.choice([*CLIENTS, None, 900]) for _ in range(1_200)]
    rows = [
        (client, rng.choice(RATINGS))
        for client in clients
        if client not in range(20, 30)
    ]
    return [*rows, (20, None), *[(SKEWED_CLIENT_ID, "Demanding client")] * 500]


def _make_rating_updates(rng: random.Random) -> list[tuple]:
    month_starts = [datetime(2025, month, 1) for month in range(4, 11)]
    updates = [
        (
            update_id,
            rng.choice(
                [SKEWED_CLIENT_ID, rng.choice(CLIENTS), rng.choice([*CLIENTS, 901])]
            ),
            rng.choice(month_starts) + timedelta(microseconds=rng.choice([-1, 0, 1])),
            rng.random() < 0.3,
            rng.choice(RATINGS),
        )
        for update_id in range(150)
    ]
    return updates + rng.sample(updates, 30)


def _make_scores(rng: random.Random) -> list[tuple]:
    run_dates = [date(2025, 5, 1), date(2025, 5, 2), date(2025, 8, 1)]
    run_dates += [LAST_DAY - timedelta(60), LAST_DAY - timedelta(59), date(2025, 10, 1)]
    edge_case_scores = [
        0.2,
        0.2,
        0.2,
        0.07,
        0.29,
        0.57,
        0.0,
        -0.0,
        1.0,
        1.5,
        -0.1,
        NAN,
        None,
    ]
    rows = [
        (
            rng.choice([*CLIENTS, 902]),
            run_date,
            rng.choice([rng.random(), rng.choice(edge_case_scores)]),
        )
        for run_date in run_dates
        for _ in range(150)
    ]
    return [*rows, (1, date(2025, 11, 1), NAN), (1, date(2025, 6, 1), None)]


def _make_sales_files(rng: random.Random, lines: list[tuple]) -> list[tuple]:
    def format_field(value) -> str:
        if isinstance(value, str):
            return f'"{value}"'
        return "" if value is None else str(value).replace("nan", "NaN")

    column_names = schemas.SALES_LINES.names
    files = {
        "odd.csv": [SALES_HEADER, *MALFORMED_LINES, "", *EDGE_CASE_LINES],
        "twice.csv": [SALES_HEADER + ";client_id", ";;;;;;;;"],
        "misnamed.csv": [SALES_HEADER.upper(), ";;;;;;;", '"'],
        "broken header.csv": ['"' + SALES_HEADER, ";;;;;;;"],
        "blank header.csv": ["", SALES_HEADER],
        "branch.csv": [
            SALES_HEADER.replace("client_id", "account"),
            *["17/03/2024;01/02/2024 10:30:00;1;2;3,5;0,5;a,b;4"] * 2,
            *[
                f"{text};;;;;;;"
                for text in ("31/02/2024", "1/2/2024", "01/02/24", " 01/02/2024")
            ],
            ";;;;1.234,5;;;",
        ],
        "header only.csv": [SALES_HEADER, ""],
    }
    for file_index in range(3):
        column_order = rng.sample(range(8), 8)
        header = ";".join(
            ['"re;mark"', *[f'"{column_names[column]}"' for column in column_order]]
        )
        body = [
            ";".join(["x", *[format_field(row[n]) for n in column_order]])
            for row in lines[file_index::6]
        ]
        files[f"sales+{file_index} 100%.csv"] = [header, *body]
    return [*_to_archive_rows(files), ("headless.csv", 2, ";;;;;;;")]


def _make_order_lines() -> list[tuple]:
    amounts = [
        1.00005,
        -2.00015,
        0.00004,
        99999999999999.98,
        1e14,
        NAN,
        float("inf"),
        None,
    ]
    cases = product(
        [1, 2, 3], [1.5, NAN, float("-inf"), None], amounts, ["R", "r", None]
    )
    return [
        (order_key, 1, None, *values, datetime(1969, 12, 31, 0, 1))
        for order_key, *values in cases
    ]


def _make_rating_files() -> list[tuple]:
    return _to_archive_rows(
        {
            "a.csv": [
                "client_id,quali_relation",
                "1, Agreeable ",
                ",NA",
                "",
                "1x,a",
                "1,a,b",
                "1",
            ],
            "b.csv": [
                "note,quali_relation,client_id",
                *[',"New, ""not rated""","2"'] * 2,
                ',"a,3',
            ],
            "c.csv": ["client_id;quali_relation", "1;a"],
        }
    )


def _to_archive_rows(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (file_name, line_number, line)
        for file_name, lines in files.items()
        for line_number, line in enumerate(lines, start=1)
    ]
