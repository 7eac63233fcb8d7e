"""Explicit schemas for the source extracts and for outputs read by downstream jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()
LINE_MONEY = DecimalType(18, 2)
TOTAL_MONEY = DecimalType(28, 2)


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by a nullable field for each keyword argument."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


# Sales line fields, in source file column order.
SALES_FIELDS = build_schema(
    sold_at=TIME,
    receipt_id=LONG,
    store_id=TEXT,
    sku_id=TEXT,
    customer_id=TEXT,
    quantity=LONG,
    unit_price=DOUBLE,
    total_value=LINE_MONEY,
    channel=TEXT,
    discount_pct=DOUBLE,
    promo_id=TEXT,
)

SALES = build_schema(*SALES_FIELDS, posted_at=TIME)

EXTRACTS = {
    "sales_transactions": SALES,
    "sku_master": build_schema(
        sku_id=TEXT,
        sku_name=TEXT,
        category=TEXT,
        subcategory=TEXT,
        brand=TEXT,
        unit_price=DOUBLE,
        cost_price=DOUBLE,
    ),
    "inventory_snapshot": build_schema(
        store_id=TEXT,
        sku_id=TEXT,
        stock_on_hand=LONG,
        reorder_point=LONG,
        safety_stock=LONG,
    ),
    "customer_master": build_schema(
        cust_id=TEXT, segment=TEXT, city=TEXT, signup_date=DATE
    ),
    "store_master": build_schema(
        store_id=TEXT, store_name=TEXT, city=TEXT, store_type=TEXT, opening_date=DATE
    ),
    "promotions": build_schema(
        promo_id=TEXT,
        promo_name=TEXT,
        start_date=DATE,
        end_date=DATE,
        discount_pct=DOUBLE,
        promo_type=TEXT,
        target_type=TEXT,
        target_value=TEXT,
    ),
}

FILE_LINES = build_schema(file_name=TEXT, line_no=LONG, raw_line=TEXT)

STOCK_READINGS = build_schema(
    entry_id=LONG, store_id=TEXT, sku_id=TEXT, stock_date=DATE, stock_on_hand=LONG
)

LAUNCHES = build_schema(sku_id=TEXT, launch_date=DATE)

INPUTS = {
    **EXTRACTS,
    "sales_file_lines": FILE_LINES,
    "stock_history": STOCK_READINGS,
    "sku_launches": LAUNCHES,
}

QUARANTINE = build_schema(*FILE_LINES, fault=TEXT)

FORECAST = build_schema(
    sku_id=TEXT,
    forecast_week=DATE,
    forecast_units=DOUBLE,
    sku_name=TEXT,
    category=TEXT,
    unit_price=DOUBLE,
    cost_price=DOUBLE,
)

HYBRID_FORECAST = build_schema(*FORECAST, method=TEXT)

RISK = build_schema(
    sku_id=TEXT,
    stock_on_hand=LONG,
    reorder_point=LONG,
    safety_stock=LONG,
    avg_weekly_demand=DOUBLE,
    forecast_6w_units=DOUBLE,
    sku_name=TEXT,
    category=TEXT,
    unit_price=DOUBLE,
    cost_price=DOUBLE,
    weeks_cover=DOUBLE,
    stockout_risk=DOUBLE,
    overstock_ratio=DOUBLE,
    overstock_risk=DOUBLE,
    action=TEXT,
    sales_at_risk=DOUBLE,
    capital_locked=DOUBLE,
)

METRICS = build_schema(
    baseline_wape=DOUBLE,
    model_wape=DOUBLE,
    baseline_mae=DOUBLE,
    model_mae=DOUBLE,
    model_rmse=DOUBLE,
    improvement_pct=DOUBLE,
)

SALES_KPIS = build_schema(
    transactions=LONG,
    skus=LONG,
    stores=LONG,
    customers=LONG,
    revenue=TOTAL_MONEY,
    units=LONG,
)

SUMMARY = build_schema(
    *SALES_KPIS,
    stockout_risk_skus=LONG,
    markdown_skus=LONG,
    watch_skus=LONG,
    healthy_skus=LONG,
    sales_at_risk=DOUBLE,
    capital_locked=DOUBLE,
)
