"""Builders for small test datasets. All rows, including the deliberately malformed text, are synthetic."""

import os
import random
import time
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.functions.calendar import WeekRange
from shelfcast.operators.demand import DemandHistory
from shelfcast.sources.schemas import INPUTS, SALES_FIELDS

FIRST_MONDAY = datetime(2020, 11, 2)
FIRST_SUNDAY = date(2020, 11, 8)
HEADER = "date,receipt_id,store_id,sku_id,customer_id,quantity,unit_price,total_value,channel,discount_pct,promo_id"

CATEGORIES = ["Pantry"] * 4 + [
    "Garden",
    "Toys, Games",
    "Pantry ",
    "Unknown",
    "All",
    None,
]
BRANDS = ["Acme", "Bolt", "Garden", None]
NAMES = [
    '12" pan',
    "a,b",
    "two\nlines",
    "two\r\nlines",
    " padded ",
    "back\\slash\\",
    "Décor 🛒",
    "NA",
    "",
    "#1",
    None,
]
STORES = ["S1", "S2", "S3", "S4", "S5", "S6"]

# The last two SKUs sort in opposite orders by code point and by UTF-16 code unit.
SKUS = [f"P{number:03}" for number in range(118)] + ["Pａ", "P🛒"]

PROMO_TARGETS = {
    "All": [None, "All"],
    "Category": CATEGORIES,
    "Brand": BRANDS,
    "SKU": SKUS[:3] + ["X1"],
    "Aisle": ["All"],
}

EDGE_CASE_LINES = [
    "",
    HEADER,
    "2021-01-05",
    ",,,,,,,,,,",
    "NA,N/A,null,NULL,NaN,NA,NA,NA,NA,NA,NA",
    '2021-01-05T10:00:00, 7 ,"S,1"," P""1 ",, 2.0 ,+1.5, 1.005 ,"",-0,',
    "2021-01-05 10:00:00,7,S1,P001,,-2,1.5,-1.005,web,0,",
    "2021-01-05 10:00:00,7,S1,P001,,2.5,1.5,3,web,0,",
    "2021-01-05 10:00:00,7,S1,P001,,two,1.5,3,web,0,",
    "2021-01-05 10:00:00,9223372036854775808,S1,P001,,1,1.5,3,web,0,",
    "2021-01-05 10:00:00,9223372036854775807.00,S1,P001,,1,1.5,3,web,0,",
    "2021-01-05 10:00:00,7,S1,P001,,1,1e3,3,web,0,",
    f"2021-01-05 10:00:00,7,S1,P001,,1,{'9' * 400},3,web,0,",
    '2021-01-05 10:00:00,7,S1,P001,,1,1.5,"1,204.50",web,0,',
    "2021-01-05 10:00:00,7,S1,P001,,1,1.5,99999999999999999,web,0,",
    "2021-02-29,7,S1,P001,,one,1.5,3,web,0,",
    "2021-01-05 24:00:00,7,S1,P001,,1,1.5,3,web,0,",
    "2021-1-5,7,S1,P001,,1,1.5,3,web,0,",
    '2021-01-05,7,S1,P001,,1,1.5,3,"web,0,',
    '2021-01-05,7,S1,P001,,1,1.5,3,"web"x,0,',
    "2021-01-05,7,S1,P001,,1,1.5,3,web,0,,",
    '2021-01-05,7,S1,P001,,1,1.5,3,web,0,"' + 'long ""note"", ' * 3000 + '"',
]


def create_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Create an Arrow table from dictionaries, treating missing keys as nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(create_arrow_table(records, schema), schema)


def make_demand_history(
    spark: SparkSession, **units_by_sku: Sequence[int]
) -> DemandHistory:
    """Build a demand history starting in the first week, with a price of 10 and a cost of 6 for every SKU."""
    schema = "sku_id string, units array<long>, sku_name string, category string, unit_price double, cost_price double"
    rows = [
        (sku, list(units), sku, "Pantry", 10.0, 6.0)
        for sku, units in units_by_sku.items()
    ]
    return DemandHistory(
        create_df(spark, schema, rows), WeekRange(FIRST_SUNDAY, len(rows[0][1]))
    )


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write each input table as a directory with one Parquet file. Omitted tables are written empty."""
    for table_name in INPUTS:
        append_input_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def append_input_file(
    folder: Path | str, table_name: str, rows: Iterable[Mapping]
) -> None:
    """Append a file to an input table, with a later mtime than existing files even if the clock has not advanced."""
    path = Path(folder, f"{table_name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    part_number = len(list(path.iterdir()))
    pq.write_table(
        create_arrow_table(rows, INPUTS[table_name]),
        path / f"part-{part_number}.parquet",
    )
    os.utime(path / f"part-{part_number}.parquet", (time.time() + part_number,) * 2)


def make_sale(sku: str | None, week: int, quantity: int | None = 1, **changes) -> dict:
    """Build a sales line sold and posted on the Wednesday of the given zero-based week."""
    sold_at = FIRST_MONDAY + timedelta(weeks=week, days=2, hours=12)
    line = {
        "sold_at": sold_at,
        "posted_at": sold_at,
        "receipt_id": week,
        "store_id": "S1",
        "sku_id": sku,
    }
    return (
        line
        | {
            "quantity": quantity,
            "unit_price": 10.0,
            "total_value": Decimal(10 * (quantity or 0)),
        }
        | changes
    )


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``FIRST_MONDAY``."""
    return FIRST_MONDAY.date() + timedelta(days=offset)


def make_stock_reading(
    entry_id: int,
    sku: str | None,
    day_offset: int,
    stock: int | None,
    store: str = "S1",
) -> dict:
    """Build a ``stock_history`` row."""
    return {
        "entry_id": entry_id,
        "store_id": store,
        "sku_id": sku,
        "stock_date": day(day_offset),
        "stock_on_hand": stock,
    }


def product(sku: str, **changes) -> dict:
    """Build a ``sku_master`` row."""
    attributes = {
        "sku_id": sku,
        "sku_name": sku,
        "category": "Pantry",
        "subcategory": "Tins",
        "brand": "Acme",
    }
    return attributes | {"unit_price": 10.0, "cost_price": 6.0} | changes


def make_messy_tables(n_weeks: int = 30, n_lines: int = 3000) -> dict[str, list[dict]]:
    """Generate all input tables with nulls, duplicates and unknown IDs, skewed toward one SKU, store and sales line."""
    rng = random.Random(n_weeks)
    sales = _make_messy_sales(rng, n_weeks, n_lines)
    products = [
        product(
            sku,
            sku_name=rng.choice(NAMES),
            category=rng.choice(CATEGORIES),
            subcategory=rng.choice(["Tins", "Seeds", "All", None]),
            brand=rng.choice(BRANDS),
            unit_price=rng.choice([0.0, 1.99, 10.0, 24.49, None]),
            cost_price=rng.choice([0.0, 0.87, 6.0, 12.3, None]),
        )
        for sku in SKUS
    ]
    inventory = [
        {
            "store_id": rng.choice([*STORES, "S9", None]),
            "sku_id": rng.choice([*SKUS[:4], *SKUS[10:], "X1", "p001", None]),
            "stock_on_hand": rng.choice([-3, 0, 0, 0, 1, 1, 2, 4, 30, None]),
            "reorder_point": rng.choice([-1, 0, 1, 2, 3, None]),
            "safety_stock": rng.choice([0, 1, 2, None]),
        }
        for _ in range(420)
    ]
    opening_dates = [
        None,
        date(2010, 1, 1),
        FIRST_SUNDAY,
        date(2021, 2, 1),
        date(2030, 1, 1),
        date(2010, 1, 1),
    ]
    return {
        "sales_transactions": sales,
        "sales_file_lines": _make_messy_file_lines(
            rng, sales, _make_messy_sales(rng, n_weeks, 60)
        ),
        "sku_master": products,
        "inventory_snapshot": inventory + inventory[:20],
        "customer_master": [
            {
                "cust_id": f"C{n}",
                "segment": rng.choice(["Gold", "gold", "Anonymous", None]),
                "city": "Ayr",
            }
            for n in range(150)
        ],
        "store_master": [
            {
                "store_id": store,
                "city": "Bude",
                "store_type": rng.choice(["Corner", None]),
                "opening_date": opening_date,
            }
            for store, opening_date in zip(STORES, opening_dates)
        ],
        "promotions": [
            _make_messy_promotion(rng, number, n_weeks) for number in range(40)
        ],
        "stock_history": _make_messy_readings(rng, n_weeks, n_lines // 3),
        "sku_launches": [
            {
                "sku_id": sku,
                "launch_date": rng.choice(
                    [None, *[day(rng.randrange(-20, n_weeks * 7 + 20))] * 9]
                ),
            }
            for sku in [*SKUS[3:], "X1"]
        ],
    }


def _make_messy_readings(rng: random.Random, n_weeks: int, count: int) -> list[dict]:
    def make_random_reading(entry_id: int) -> dict:
        sku = rng.choice([SKUS[0], rng.choice([*SKUS[:30], "X1", "p001"])])
        store = rng.choice([*STORES[:3], "S9"])
        reading = make_stock_reading(
            entry_id,
            sku,
            rng.randrange(-12, n_weeks * 6),
            rng.choice([-2, 0, 0, 1, 1, 5, 60]),
            store,
        )
        return {
            name: None if rng.random() < 0.02 else value
            for name, value in reading.items()
        } | {"entry_id": entry_id}

    stale_reading = make_stock_reading(-1, SKUS[0], 28, 7, "S5")
    latest_reading = make_stock_reading(-2, SKUS[0], n_weeks * 6, 7, "S6")
    return [*map(make_random_reading, range(count)), stale_reading, latest_reading]


def _make_messy_sales(rng: random.Random, n_weeks: int, n_lines: int) -> list[dict]:
    sales = []
    for index in range(n_lines):
        sold_at = FIRST_MONDAY + timedelta(
            days=rng.randrange(2, n_weeks * 7 - 1),
            seconds=rng.choice([0, 1800, 86399.5]),
        )
        if sold_at.month == 2:
            continue
        quantity = rng.choice([-4, 0, 1, 1, 1, 2, 2, 3, 5, 40])
        discount = rng.choice([0.0, 0.0, 12.5])
        line = {
            "sold_at": sold_at,
            "receipt_id": rng.choice([1, index // 3]),
            "store_id": rng.choice([*["S1"] * 4, *STORES[:5], "S9", "Unknown"]),
            "sku_id": rng.choice(
                [
                    SKUS[0],
                    rng.choice(SKUS[:20] + ["X1", "p001", "P002 "]),
                    rng.choice(SKUS[:110]),
                ]
            ),
            "customer_id": rng.choice([None, "C1", f"C{rng.randrange(170)}"]),
            "quantity": quantity,
            "unit_price": 8.0,
            "total_value": Decimal(
                quantity * (7 if discount else 8) + rng.choice([0] * 9 + [1])
            ),
            "channel": rng.choice(["store", "web", "Web", "web ", " ", ""]),
            "discount_pct": discount,
            "promo_id": rng.choice([None, None, "NO_PROMO", f"M{rng.randrange(42)}"]),
        }
        line = {
            name: None if rng.random() < 0.03 else value for name, value in line.items()
        }
        line["posted_at"] = sold_at + timedelta(
            seconds=rng.choice([-90, 0, 60, 60, 7200.25, rng.randrange(900_000)])
        )
        sales += [line] * rng.choice([1] * 9 + [3])
        if line["promo_id"] is None and index % 20 == 0:
            sales.append(line | {"promo_id": "NO_PROMO"})
    sales += sales[:1] * (n_lines // 2)
    rng.shuffle(sales)
    return sales


def _make_messy_file_lines(
    rng: random.Random, existing_sales: list[dict], new_sales: list[dict]
) -> list[dict]:
    def to_csv_line(line: dict) -> str:
        return ",".join(
            "" if line[name] is None else str(line[name]) for name in SALES_FIELDS.names
        )

    parseable_sales = [
        line
        for line in existing_sales[:40] + new_sales
        if not (line["sold_at"] and line["sold_at"].microsecond)
    ]
    csv_lines = [to_csv_line(line) for line in parseable_sales]
    files = {
        "b.csv": csv_lines[:70],
        "b_resent.csv": csv_lines[:70],
        "A_overlapping.csv": csv_lines[50:] + [""],
        "edited.csv": rng.sample(csv_lines, 10) + EDGE_CASE_LINES,
        "header_only.csv": [],
    }
    return [
        {"file_name": name, "line_no": line_no, "raw_line": line}
        for name, lines in files.items()
        for line_no, line in enumerate([HEADER, *lines], start=1)
    ]


def _make_messy_promotion(rng: random.Random, number: int, n_weeks: int) -> dict:
    start = FIRST_SUNDAY + timedelta(days=rng.randrange(-30, n_weeks * 7 + 60))
    target_type = rng.choice(list(PROMO_TARGETS))
    return {
        "promo_id": f"M{number}",
        "start_date": rng.choice([start] * 12 + [None]),
        "end_date": rng.choice(
            [start + timedelta(days=days) for days in (-3, 0, 2, 6, 13, 30, 60)] * 2
            + [None]
        ),
        "discount_pct": rng.choice([5.0, 12.5, 30.0, -5.0, None]),
        "target_type": rng.choice([target_type] * 15 + [None]),
        "target_value": rng.choice(PROMO_TARGETS[target_type]),
    }
