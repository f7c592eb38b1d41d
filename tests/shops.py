"""Helpers for building test input directories from hand-written or random rows.

All people, addresses and corrupted values here are synthetic test data.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillwright.schemas import DATE, FLAG, SHEETS, TEXT, Field

_TIMESTAMP_TYPE = pa.timestamp("us")
_EDIT_FIELDS = [
    ("edit_id", pa.int64()),
    ("edited_at", _TIMESTAMP_TYPE),
    ("edit_type", pa.string()),
]


def _string_fields(*names: str) -> list:
    return [(name, pa.string()) for name in names]


SCHEMAS = {
    **{
        name: [("sheet_row", pa.int64()), *_string_fields(*s.columns)]
        for name, s in SHEETS.items()
    },
    "order_edits": [*_EDIT_FIELDS, *_string_fields(*SHEETS["orders"].columns)],
    "customer_edits": [*_EDIT_FIELDS, *_string_fields(*SHEETS["customers"].columns)],
    "export_files": [
        *(("file_id", pa.int64()), ("sheet_name", pa.string())),
        *(("exported_at", _TIMESTAMP_TYPE), ("content", pa.string())),
    ],
    "audit_history": [
        ("id", pa.int64()),
        *_string_fields("table_name", "reason", "row_data"),
        ("created_at", _TIMESTAMP_TYPE),
    ],
    "dashboard_slices": [
        ("slice_id", pa.int64()),
        *((name, pa.list_(pa.string())) for name in ("age_groups", "cities", "brands")),
        ("years", pa.list_(pa.int32())),
    ],
    "partner_dates": [
        ("cell_id", pa.int64()),
        ("feed_id", pa.int64()),
        *_string_fields("cell"),
    ],
}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an input table. The first column defaults to a 1-based row number, the rest to null."""
    schema = pa.schema(SCHEMAS[name])
    numbered_rows = [
        {schema.names[0]: row_number, **row} for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(numbered_rows, schema)


def write_input_tables(directory: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        file_stem = f"sheet_{name}" if name in SHEETS else name
        pq.write_table(
            make_arrow_table(name, tables.pop(name, [])),
            directory / f"{file_stem}.parquet",
        )
    assert not tables, f"Unknown tables {list(tables)}"
    return str(directory)


def make_customer(key: str | None, **cells) -> dict:
    return {
        "customer_id": key,
        "city": "Ashby",
        "signup_date": "2020-01-01",
        "age": "30",
        **cells,
    }


def product(key: str | None, **cells) -> dict:
    return {"product_id": key, "price": "10", "stock": "1", **cells}


def order(key: str | None, customer_id: str | None = "C1", **cells) -> dict:
    defaults = {"product_id": "P1", "order_date": "2021-01-01", "total_amount": "10"}
    return {"order_id": key, "customer_id": customer_id, **defaults, **cells}


def make_payment(key: str | None, order_id: str | None = "O1", **cells) -> dict:
    defaults = {"paymnt_date": "2021-01-02", "payment_status": "Success"}
    return {"payment_id": key, "order_id": order_id, **defaults, **cells}


def make_shipment(key: str | None, order_id: str | None = "O1", **cells) -> dict:
    defaults = {"deliver_date": "2021-01-05", "delivery_status": "Delivered"}
    return {"delivery_id": key, "order_id": order_id, **defaults, **cells}


def make_edit(day: int, row: dict, edit_type: str = "upsert", **columns) -> dict:
    return {
        "edited_at": datetime(2025, 9, day),
        "edit_type": edit_type,
        **row,
        **columns,
    }


def make_boundary_tables() -> dict[str, list[dict]]:
    """Build tables for one customer and one product, using boundary values for each data type."""
    max_amount = "9999999999999999.99"
    min_date = "1678-01-01"
    max_date = "2261-12-31"
    max_int, min_int = str(2**31 - 1), str(-(2**31))
    labels = {"brand": "Arvo", "category": "Hats"}
    return {
        "customers": [
            make_customer(
                "C1",
                signup_date=None,
                loyalty_points=max_int,
                customer_satisfaction_score=min_int,
            )
        ],
        "products": [
            product(
                "P1",
                price=max_amount,
                stock=max_int,
                discount_percent="999.99",
                **labels,
            )
        ],
        "orders": [
            order("O1", total_amount=max_amount, order_date=min_date),
            order("O2", total_amount=max_amount, order_date=max_date),
            order("O3", total_amount="0.01", order_date=None, sheet_row=2**63 - 1),
        ],
        "payments": [make_payment("Y1", sheet_row=-(2**63))],
        "delivery": [
            make_shipment("D1"),
            make_shipment("D2", "O2", deliver_date=max_date),
        ],
        "order_edits": [
            make_edit(1, order(key), "delete") for key in ("O1", "O2", "O3")
        ],
        "customer_edits": [make_edit(1, make_customer("C1"), "delete")],
        "audit_history": [
            {"id": -5, "table_name": "orders", "reason": "old", "row_data": "{}"}
        ],
        "dashboard_slices": [{}],
    }


_KEYS = {
    "customer_id": ("C", 70),
    "product_id": ("P", 40),
    "order_id": ("O", 400),
    "payment_id": ("Y", 900),
    "delivery_id": ("D", 900),
}
_CATEGORICAL_VALUES = {
    "first_name": ["Ana", "ANA", "Bo"],
    "last_name": ["Lund", "lund"],
    "email": [
        *(f"m{n}@x.example" for n in range(40)),
        "M1@X.example",
        "@x",
        "a@",
        "a@@b",
    ],
    "city": [
        "Ashby",
        "ashby",
        "Zoë",
        "Zoe\N{COMBINING DIAERESIS}",
        "Upper, Ash",
        "*",
        "=Ashby",
    ],
    "name": ['Long 32" Coat', "Cap", "Two\nLines", "back\\", "#1", "\N{GRINNING FACE}"],
    "category": ["Hats", "hats", "Coats"],
    "brand": ["Arvo", "ARVO", "Belk", "\N{FULLWIDTH TILDE}", "\N{GRINNING FACE}"],
    "payment_type": ["Card", "card", "Cash"],
    "order_status": ["Delivered", "Pending", "Cancelled", "cancelled"],
    "payment_status": ["Success", "Success", "Failed", "Pending", "success"],
    "delivery_partner": ["Kestrel", "Longhaul"],
    "delivery_status": ["Delivered", "Delivered", "Delayed", "Returned", "In Transit"],
    "customer_feedback": ["Good", 'said "no",\r\nthen\rleft\\', "long " * 3000],
}
_EDGE_CASE_STRINGS = [
    *("***", "x" * 10, "x" * 11, "y" * 151),
    *("\N{GRINNING FACE}" * 50, "\N{ZERO WIDTH SPACE}"),
]
_EDGE_CASE_DATES = [
    *(
        "2021-02-30",
        "13/13/2021",
        "2021-1-5",
        "1677-12-31",
        "2262-01-01",
        "soon",
        "5/6/21",
    ),
    *(
        "2021-03-04 24:00:00",
        "2021-03-04T9:05:00",
        "3/4/2021 23:59:59",
        "2021-03-04 10:00",
    ),
]
_EDGE_CASE_NUMBERS = [
    *(
        "0",
        "-1",
        "0.004",
        "0.005",
        "9.95",
        "4.25",
        "12.5",
        "12.0",
        "1e1",
        "1.5E1",
        ".5",
        "5.",
    ),
    *(
        "+3",
        "1,000",
        "2147483648",
        "1e20",
        "NaN",
        "1d",
        "$4",
        "1.2.3",
        "101",
        "100",
        "17",
        "65",
    ),
]
_PADDING = [" ", "\t", "\n", "\xa0", "\x1c", "\x85", "\N{IDEOGRAPHIC SPACE}"]


def make_fuzzed_tables(seed: int) -> dict[str, list[dict]]:
    """Generate a small, full set of inputs with edge cases, duplicate keys and malformed files."""
    rng = random.Random(seed)
    sizes = {
        "customers": 120,
        "products": 70,
        "orders": 700,
        "payments": 700,
        "delivery": 700,
    }
    tables = {
        name: [_row(rng, name) for _ in range(size)] for name, size in sizes.items()
    }
    for rows in tables.values():
        rows += [{}, {}, rows[0], rows[0]]
    tables["customers"].insert(0, make_customer("C1", signup_date="1678-01-01"))
    tables["orders"].insert(0, order("O1", order_date="2024-08-20"))
    for feed, name in (("order_edits", "orders"), ("customer_edits", "customers")):
        edit_types = ["upsert", "upsert", "upsert", "delete", "DELETE"]
        edits = [
            make_edit(
                rng.randint(1, 6),
                _row(rng, name),
                rng.choice(edit_types),
                edit_id=edit_id,
            )
            for edit_id in range(90)
        ]
        tables[feed] = edits + rng.sample(edits, 15)
    tables["export_files"] = [_random_export(rng) for _ in range(150)]
    tables["audit_history"] = [_random_audit_entry(rng) for _ in range(300)]
    tables["dashboard_slices"] = [
        {},
        {"age_groups": [], "cities": [], "years": [], "brands": []},
        {"age_groups": ["Unknown", "<18", "25-34", None], "years": [2024, 2024, None]},
        {
            "cities": ["Ashby", "Ashby", "Zoë", "*", None],
            "brands": ["Arvo", "Belk", "Arvo"],
        },
        {"cities": [None]},
        {"brands": ["Nobody"]},
    ]
    cells = [None, *_PADDING, *_EDGE_CASE_DATES, *_EDGE_CASE_NUMBERS]
    tables["partner_dates"] = [
        {"feed_id": n % 3, "cell": cell} for n, cell in enumerate(cells)
    ]
    return tables


def _row(rng: random.Random, sheet_name: str) -> dict:
    return {field.name: _random_cell(rng, field) for field in SHEETS[sheet_name].fields}


def _random_cell(rng: random.Random, field: Field) -> str | None:
    sample = rng.random()
    if sample < 0.05:
        return rng.choice([None, "", *_PADDING])
    if sample < (0.07 if field.sql_type == TEXT else 0.16):
        return rng.choice(
            {TEXT: _EDGE_CASE_STRINGS, DATE: _EDGE_CASE_DATES}.get(
                field.sql_type, _EDGE_CASE_NUMBERS
            )
        )
    value = _random_typical_value(rng, field)
    return (
        rng.choice(_PADDING) + value + rng.choice(_PADDING) if sample > 0.9 else value
    )


def _random_typical_value(rng: random.Random, field: Field) -> str:
    if field.name in _KEYS:
        prefix, cardinality = _KEYS[field.name]
        return f"{prefix}{1 if rng.random() < 0.1 else rng.randint(1, cardinality)}"
    if field.sql_type == TEXT:
        return rng.choice(_CATEGORICAL_VALUES[field.name])
    if field.sql_type == DATE:
        min_offset = {"signup_date": -900, "order_date": -500, "paymnt_date": -15}.get(
            field.name, -5
        )
        day = date(2024, 9, 1) + timedelta(
            rng.randint(rng.choice([min_offset, -12]), 6)
        )
        return rng.choice([day.isoformat(), f"{day.month}/{day.day}/{day.year}"])
    if field.sql_type == FLAG:
        return rng.choice(["0", "0", "0", "1", "1.0", "TRUE"])
    if field.name in ("price", "total_amount"):
        return rng.choice(["20", f"{rng.lognormvariate(4, 1):.2f}"])
    return str(rng.randint(24, 25) if field.name == "age" else rng.randint(1, 5))


def _random_export(rng: random.Random) -> dict:
    name = rng.choice([*SHEETS, "orders"])
    columns = rng.sample(SHEETS[name].columns, len(SHEETS[name].columns))
    columns = rng.choice(
        [*[columns] * 6, columns[1:], columns + columns[:1], [*columns, "extra"]]
    )
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n", "\n\r\n"]), quoting=quoting
    )
    writer.writerow(
        [rng.choice([column, f" {column.upper()}\t"]) for column in columns]
    )
    for _ in range(rng.randint(0, 8)):
        writer.writerow(map(_row(rng, name).get, columns))
    text = buffer.getvalue()
    offset = rng.randrange(len(text))
    corrupted = [
        "",
        "\n",
        text[:offset],
        text + "x\n",
        text + "\r",
        f'{text[:offset]}"{text[offset:]}',
    ]
    return {
        "sheet_name": name if rng.random() < 0.95 else name.upper(),
        "exported_at": datetime(2025, 6, rng.randint(1, 3), rng.choice([0, 23])),
        "content": rng.choice(
            [text, text.rstrip("\r\n")] if rng.random() < 0.75 else corrupted
        ),
    }


def _random_audit_entry(rng: random.Random) -> dict:
    name = rng.choice([*SHEETS, "orders", "orders"])
    defaults = {
        SHEETS[name].key: _random_typical_value(rng, SHEETS[name].fields[0]),
        "order_date": "2021-03-04",
        "total_amount": rng.choice([12, 0.125, -0.125, 1e30]),
        "payment_type": ' Zoë "x"\n',
        "repeat_customer": True,
    }
    edge_cases = [
        None,
        "",
        "7",
        7,
        True,
        "true",
        "2021-02-30",
        "2021-3-4",
        ["x"],
        {"order_id": "O1"},
    ]
    payload = {
        key: rng.choice(edge_cases) if rng.random() < 0.15 else defaults[key]
        for key in defaults
    }
    text = json.dumps(payload, ensure_ascii=rng.random() < 0.5)
    invalid_payloads = [
        "",
        "null",
        "7",
        f"[{text}]",
        text[:-1],
        f"{text} x",
        f"{text},{text}",
    ]
    return {
        "table_name": name if rng.random() < 0.95 else "Orders",
        "reason": rng.choice(["Invalid age", "Invalid order_id FK", "NULL order_id"]),
        "row_data": text if rng.random() < 0.8 else rng.choice(invalid_payloads),
        "created_at": rng.choice(
            [None, *(datetime(2025, 7, day) for day in range(1, 7))]
        ),
    }
