"""Builders for test rows and tables. All data, including the corrupt records, is synthetic."""

import itertools
import json
import math
import os
import random
from dataclasses import astuple
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.workbooks import HEADERS, SALE_ROW, make_sale_row, make_workbook
from tillwise.bundle import Bundle, Metrics, Model, Scaler
from tillwise.session import create_local_dataframe
from tillwise.sources import tables

BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=timezone.utc)

BUNDLE = Bundle(
    Scaler((8.0, 7.0), (8.0, 6.5)),
    (
        Model(
            "model_1",
            {0: (-0.5, 1.4), 1: (-0.25, -0.45), 2: (1.75, -0.7)},
            Metrics(67, 0.52, "2023-12-21T00:05:16.000001"),
        ),
        Model(
            "model_2",
            {0: (-0.7, 2.1), 1: (-0.55, -0.2), 2: (1.15, -0.8)},
            Metrics(134, 0.57, "2023-12-21T00:18:59.000002"),
        ),
        Model(
            "model_3",
            {0: (0.9, -0.6), 1: (-0.4, 2.5), 2: (-0.65, 0.15)},
            Metrics(203, None, "2023-12-21T00:23:32.000003"),
        ),
    ),
)

SAMPLE_RECORD = {
    "InvoiceNo": "1001",
    "StockCode": "A1",
    "Description": "Blue mug",
    "Quantity": 6,
    "InvoiceDate": "2024-01-05 08:30:00",
    "UnitPrice": 2.5,
    "CustomerID": "13085.0",
    "Country": "France",
}
SAMPLE_LINE = {
    "invoice_no": "1001",
    "stock_code": "A1",
    "description": "Blue mug",
    "quantity": 6,
    "invoice_date": "2024-01-05 08:30:00",
    "unit_price": 2.5,
    "customer_id": "13085.0",
    "country": "France",
}
NULL_LINE = dict.fromkeys(SAMPLE_LINE)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def make_timestamp(days=0, seconds=0):
    """Return a timestamp at the given offset from 2024-01-01 UTC."""
    return BASE_TIMESTAMP + timedelta(days, seconds)


def make_line(line_id, landed=BASE_TIMESTAMP, **changes):
    """Build a ``landed_lines`` row from ``SAMPLE_LINE`` with the given field overrides."""
    return (line_id, *(SAMPLE_LINE | changes).values(), landed)


def payload(**changes):
    """Serialize ``SAMPLE_RECORD`` to JSON with the given field overrides."""
    return json.dumps(SAMPLE_RECORD | changes)


def make_message(offset, value, partition=0, sent_at=BASE_TIMESTAMP):
    """Build a ``topic_messages`` row."""
    return (
        offset,
        partition,
        sent_at,
        value.encode() if isinstance(value, str) else value,
    )


def make_df(spark, table, rows):
    """Create a DataFrame with the schema of ``table``."""
    return create_local_dataframe(spark, rows, table.schema)


def write_table(path, table, rows):
    """Write rows as one Parquet file with the schema of ``table``."""
    fields = [field.split() for field in table.schema.split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    # Write to a temporary file and rename it so a running stream never reads a partial file.
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema),
        temp_path,
    )
    temp_path.rename(path)


def write_tables(folder, bundle=BUNDLE, **rows):
    """Write all tables to ``folder``. Tables not populated by ``rows`` or ``bundle`` are empty."""
    rows |= {
        "scaler_stats": list(
            zip(("quantity", "price"), bundle.scaler.mean, bundle.scaler.scale)
        ),
        "model_centers": [
            (m.name, *center) for m in bundle.models for center in m.centers.items()
        ],
        "model_scores": [
            (m.name, *astuple(m.metrics)) for m in bundle.models if m.metrics
        ],
    }
    for table in vars(tables).values():
        if isinstance(table, tables.TableSpec):
            write_table(
                folder / f"{table.name}.parquet", table, rows.get(table.name, [])
            )
    return str(folder)


def write_files(folder, contents, modified_at=None):
    """Write files by relative path, all with the same modification time if one is given."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
        if modified_at:
            os.utime(folder / name, (modified_at.timestamp(),) * 2)
    return str(folder)


def make_edge_case_rows():
    """Return edge-case rows for each non-model table, keyed by table name."""
    return {
        "landed_lines": _make_edge_case_lines(),
        "invoice_lines": _make_edge_case_exported_lines(),
        "topic_messages": _make_edge_case_messages(),
        "batch_files": _make_edge_case_files(),
        "score_requests": _make_edge_case_requests(),
        "workbooks": _make_edge_case_workbooks(),
    }


def _make_edge_case_lines():
    rng = random.Random(7)
    changes = []
    for index in range(420):
        quantity, price = rng.choice([(2, 20), (4, 5), (18, 2)])
        changes.append(
            {
                "invoice_no": rng.choice([str(index // 6)] * 8 + ["", None]),
                "stock_code": rng.choice(
                    [f"S{index % 15}", "S0", "s0", "\U0001f600", None]
                ),
                "description": rng.choice(["Mug", "mug", "Café", "Café", "", None]),
                "quantity": quantity + rng.randint(-1, 3),
                "invoice_date": f"{make_timestamp(rng.randrange(360)):%Y-%m-%d %H:%M:%S}",
                "unit_price": round(
                    price * rng.uniform(0.6, 1.4), rng.choice([1, 2, 3])
                ),
                "customer_id": rng.choice(
                    ["7.0", "7.0", f"{index % 40}.0", "7", "", None]
                ),
                "country": rng.choice(["Hotland"] * 4 + ["hotland", "Hotland ", None]),
            }
        )
    boundary_cases = [
        (5, 10),
        (2, 100),
        (20, 50),
        (21, 25),
        (5, 100.01),
        (1, 25),
        (5, 100),
    ]
    rounding_cases = [(1, 2.675), (1, 2.665), (1, 0.125), (-1, 0.375), (3, 1.005)]
    extreme_cases = [
        (2**31 - 1, 999.99),
        (-(2**31), 0.01),
        (0, 0.0),
        (-3, -4.0),
        (0, math.inf),
    ]
    missing_cases = [(None, 2.0), (2, None), (2, math.nan), (2, -math.inf)]
    for index, (quantity, price) in enumerate(
        boundary_cases + rounding_cases + extreme_cases + missing_cases
    ):
        key_fields = {"invoice_no": f"X{index}", "customer_id": f"X{index}"}
        changes.append({"quantity": quantity, "unit_price": price, **key_fields})
    dates = [
        "2024-02-30 10:00:00",
        "2024-3-1 10:00:00",
        "2024-03-10 02:30:00",
        "5/1/24",
        "",
        None,
    ]
    dates += ["2024-01-05 08:30:00\n", "2024-01-05T08:30:00", "2024-01-05 24:00:00"]
    changes += [{"invoice_date": date} for date in dates]
    changes += [NULL_LINE] * 3 + [{"country": "Tiny"}] * 2 + [{"country": "Flat"}] * 4
    changes += changes[::9] + [{"unit_price": math.nan, "description": None}] * 5
    # Include batches on both sides of a month boundary, and none in April.
    batch_times = [
        make_timestamp(day, -30 * is_early)
        for day in (1, 31, 60, 140, 182, 340)
        for is_early in (0, 1)
    ]
    line_ids = rng.sample(range(-1000, 10**12), len(changes))
    return [
        make_line(line_id, rng.choice(batch_times), **row)
        for line_id, row in zip(line_ids, changes)
    ]


def _make_edge_case_exported_lines():
    base_row = [
        "1001",
        "A1",
        "Blue mug",
        6.0,
        datetime(2024, 3, 10, 2, 30),
        2.5,
        13085.0,
        "France",
    ]
    overrides = [(column, None) for column in range(8)]
    overrides += itertools.product([3, 5, 6], [math.nan, math.inf, -2.9, 0.0])
    overrides += [
        (3, 2.0**31),
        (3, 2.0**31 - 0.5),
        (3, -(2.0**31) - 0.5),
        (6, 200031007.0),
    ]
    overrides += [
        (2, ""),
        (2, ' "Café"\n'),
        (4, datetime(2024, 1, 5, 8, 30, 0, 999999)),
    ]
    overrides += [(3, float(quantity)) for quantity in range(1, 15)] * 2
    rows = [
        (*base_row[:column], value, *base_row[column + 1 :])
        for column, value in overrides
    ]
    return [*rows, (None,) * 8]


def _make_edge_case_payloads():
    quantities = [
        "3",
        "x",
        1.5,
        6.0,
        True,
        None,
        [1],
        {"Quantity": 2},
        2**31,
        -(2**31),
        500,
    ]
    prices = ["2.5", 4, True, [4.85], None, math.nan, math.inf, "NaN", 2.675, 250.0]
    payloads = [payload(Quantity=quantity) for quantity in quantities]
    payloads += [payload(UnitPrice=price, CustomerID="13085") for price in prices]
    payloads += [
        payload(CustomerID=customer) for customer in (200036215, "", None, False)
    ]
    payloads += [
        payload(InvoiceDate=date)
        for date in ("2023-12-31 23:59:59", "2024-02-30 00:00:00")
    ]
    payloads += [
        payload(Till={"Quantity": 99}),
        payload(Description='Café 9"\n'),
        payload(),
    ] * 2
    payloads += [
        payload().lower(),
        payload()[:-9],
        payload() + " x",
        payload() * 2,
        f"[{payload()}]",
    ]
    payloads += [
        payload() + ",null]",
        payload() + ",{}] junk",
        payload() + ',{"_mark":"0"}]',
    ]
    return [*payloads, payload().replace('"', "'"), "{}", "[]", "null", "3", "ping"]


def _make_edge_case_messages():
    payloads = [
        *_make_edge_case_payloads(),
        json.dumps(SAMPLE_RECORD, indent=1),
        b'{"Country": "\xff"}',
        " ",
        "",
        None,
    ]
    offsets = itertools.accumulate(itertools.cycle([1, 1, 2, 1, 2**20, 2**40]))
    return [
        make_message(
            offset, value, index // 30, make_timestamp(seconds=index * 37 % 11)
        )
        for index, (offset, value) in enumerate(zip(offsets, payloads))
    ]


def _make_edge_case_files():
    timestamps = [
        "2024-01-31T23:59:59.999Z",
        "2024-02-01T01:00:00+02:00",
        "2024-02-01T00:00:00",
        "soon",
    ]
    timestamped_jsonl = "\n".join(
        payload(processed_time=timestamp) for timestamp in timestamps
    )
    quantities = [
        3,
        "4",
        " 5 ",
        "1e1",
        "-.5",
        "1d",
        "2,50",
        "NaN",
        "Infinity",
        "",
        None,
        True,
        [1],
    ]
    import_lines = [
        json.dumps({"quantity": n, "price": index})
        for index, n in enumerate(quantities)
    ]
    contents = {
        "landing/a.json": "\n".join(_make_edge_case_payloads()) + "\n",
        "landing/deep/er/b c+d%20.json": timestamped_jsonl,
        "landing/restored/b.json": timestamped_jsonl,
        "landing/empty.json": "",
        "landing/_restored/y.json": timestamped_jsonl,
        "landing/_day=1/_z.json": payload(Quantity=7),
        "landing/_day=1/seen.json": payload(Quantity=8),
        "landing/10:00:30.json": payload(Quantity=9),
        "_metadata.json": payload(Quantity=10),
        "_metadata_old/a.json": payload(Quantity=12),
        ".w.json": payload(Quantity=11) + "\r\n",
        "landing/blank.json": "\n \r\n\t",
        "landing/a.json.tmp": timestamped_jsonl,
        "landing/loud.JSON": timestamped_jsonl,
        "import/till 1.json": "\r\n\r\n".join(import_lines),
        "mixed/a.json": '{"Quantity": null, "quantity": 2, "price": 3}\n{"UnitPrice": 1',
        "top.json": '{"quantity": 2,\r"price": 3}',
    }
    return [
        (path, make_timestamp(index % 3), text)
        for index, (path, text) in enumerate(contents.items())
    ]


def _make_edge_case_requests():
    pairs = itertools.product(
        [-2, 0, 1, 4.5, 5, 10, 11, 20, 21], [2.675, 9, 10, 25, 50, 100, 101]
    )
    values = [
        "3",
        " +3. ",
        "1e2",
        True,
        False,
        "true",
        "3d",
        "4,50",
        "NaN",
        "1e999",
        "",
        None,
        [1],
    ]
    pairs = [
        *pairs,
        *((v, 2) for v in values),
        *((2, v) for v in values),
        (math.inf, math.nan),
    ]
    bodies = [
        json.dumps({"quantity": quantity, "price": price}) for quantity, price in pairs
    ]
    bodies += [
        '{"quantity": 1, "price": 2, "cart": {"price": "x"}}',
        '{"Quantity": 1, "price": 2}',
    ]
    bodies += [
        '{"quantity": 1, "pri',
        '{"quantity": 1, "price": 2}}',
        "[1, 2]",
        "{}",
        "",
        None,
    ]
    bodies += ['{"quantity":1,"price":2},null]']
    endpoints = ["/recommend/products", "/analyze/customer-segment", "/Predict/Best"]
    prediction_routes = [
        "customer-lifetime-value",
        "best",
        "model1",
        "model3",
        "model4",
    ]
    endpoints += [f"/predict/{name}" for name in prediction_routes]
    requests = itertools.product(endpoints, bodies)
    return [
        (index, make_timestamp(1, index - 400), *request)
        for index, request in enumerate(requests)
    ]


def _make_edge_case_workbooks():
    sales = [
        make_sale_row(Quantity=1 + index % 7 * 3, UnitPrice=1 + index % 5 * 2.5)
        for index in range(40)
    ]
    aliased_headers = [
        header.replace("Customer ID", "CustomerID") for header in HEADERS
    ]
    return [
        (
            "north/plain.xlsx",
            BASE_TIMESTAMP,
            make_workbook([HEADERS, *sales, make_sale_row(Country=None)]),
        ),
        (
            "north/old/aliased.xlsx",
            BASE_TIMESTAMP,
            make_workbook([aliased_headers, SALE_ROW], inline=True),
        ),
        ("_old/y.xlsx", make_timestamp(200), make_workbook([HEADERS, SALE_ROW])),
        (
            ".10:00.xlsx",
            make_timestamp(201),
            make_workbook([HEADERS, make_sale_row(Quantity=2)]),
        ),
        ("headers only.xlsx", BASE_TIMESTAMP, make_workbook([HEADERS])),
    ]
