"""Column groups and the declared schemas of the input tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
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
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
QUANTITY = DecimalType(20, 4)
TOTAL = DecimalType(38, 4)

SALES_MEASURES = ("sold_units", "sold_amount")
STOCK_MEASURES = ("store_units", "dc_units", "transit_units", "total_units")
FEED_MEASURES = SALES_MEASURES + STOCK_MEASURES

# Flow measures accumulate over a week; level measures are point-in-time. Restatement treats them differently.
FACT_KEY = ("product_id", "store_id", "time_id")
FACT_FLOWS = (*SALES_MEASURES, "sold_customer_amount")
FACT_LEVELS = (
    *STOCK_MEASURES,
    "staple_units",
    "store_amount",
    "dc_amount",
    "transit_amount",
    "total_amount",
    "staple_amount",
)
FACT_MEASURES = FACT_FLOWS + FACT_LEVELS

REPORT_KEY = ("report_year", "report_week", "channel", "group_name", "barcode")
REPORT_ATTRIBUTES = ("brand", "product_group", "product_name", "product_id")
REPORT_LEVELS = ("stock_units", "stock_amount")


def struct(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def types_of(
    schema: StructType, names: Iterable[str] | None = None
) -> dict[str, DataType]:
    """Map the given column names (all by default) to their data types, for reuse in another schema."""
    return {
        name: schema[name].dataType
        for name in (schema.names if names is None else names)
    }


_FEED_STORE_PRODUCT_FIELDS = dict.fromkeys(
    ("chain", "sub_chain", "store_name", "chain_code", "barcode"), TEXT
)

SELLOUT_FEED_SCHEMA = struct(
    country=TEXT,
    landed_at=TIMESTAMP,
    week_label=TEXT,
    **_FEED_STORE_PRODUCT_FIELDS,
    **dict.fromkeys(SALES_MEASURES, TEXT),
)
STOCK_FEED_SCHEMA = struct(
    country=TEXT,
    landed_at=TIMESTAMP,
    snapshot_date=TEXT,
    **_FEED_STORE_PRODUCT_FIELDS,
    **dict.fromkeys(STOCK_MEASURES, TEXT),
)
STORE_LISTING_SCHEMA = struct(
    country=TEXT, store_name=TEXT, store_id=TEXT, sub_chain=TEXT, store_code=TEXT
)
STORE_MASTER_SCHEMA = struct(
    store_id=LONG, country=TEXT, chain_id=LONG, store_code=TEXT
)
PRODUCT_DIM_SCHEMA = struct(
    product_id=LONG,
    country=TEXT,
    barcode=TEXT,
    product_name=TEXT,
    brand=TEXT,
    product_group=TEXT,
)
CHAIN_CATALOG_SCHEMA = struct(
    country=TEXT,
    sub_chain=TEXT,
    chain_id=LONG,
    chain_name=TEXT,
    sub_chain_name=TEXT,
    group_name=TEXT,
    channel=TEXT,
)
CALENDAR_DIM_SCHEMA = struct(time_id=LONG, cal_date=DATE)
FACT_VERSIONS_SCHEMA = struct(
    delivery_no=INT,
    delivered_at=TIMESTAMP,
    **dict.fromkeys(FACT_KEY, LONG),
    currency_id=LONG,
    **dict.fromkeys(FACT_MEASURES, QUANTITY),
)
CHANNEL_REPORT_SCHEMA = struct(
    edition=TEXT,
    report_year=INT,
    report_week=INT,
    channel=TEXT,
    group_name=TEXT,
    barcode=TEXT,
    brand=TEXT,
    product_group=TEXT,
    product_name=TEXT,
    product_id=LONG,
    **dict.fromkeys(SALES_MEASURES + REPORT_LEVELS, QUANTITY),
)
ONBOARDING_TEMPLATE_SCHEMA = struct(
    business_unit=TEXT,
    display_name=TEXT,
    description=TEXT,
    opened_on=DATE,
    floor_area=QUANTITY,
    phone=TEXT,
    phone_alt=TEXT,
    fax=TEXT,
    email=TEXT,
    tax_code=TEXT,
    url=TEXT,
    joined_on=DATE,
    store_code=TEXT,
    store_class=INT,
    chain_id=LONG,
    status_code=INT,
    city_code=INT,
    street=TEXT,
    exterior_no=TEXT,
    interior_no=TEXT,
    district=TEXT,
    cross_streets=TEXT,
    postal_code=TEXT,
)
ONBOARDING_SHEET_SCHEMA = struct(
    row_no=LONG, country=TEXT, batch_week=TEXT, **types_of(ONBOARDING_TEMPLATE_SCHEMA)
)
TARGET_RECORDS_SCHEMA = struct(
    target_no=INT,
    record_kind=TEXT,
    store_id=LONG,
    chain_id=LONG,
    store_code=TEXT,
    address_id=LONG,
    owner_id=LONG,
)
LANDED_FILES_SCHEMA = struct(
    file_id=LONG,
    file_name=TEXT,
    file_kind=TEXT,
    country=TEXT,
    requested=TEXT,
    landed_at=TIMESTAMP,
    payload=BinaryType(),
)

INPUT_SCHEMAS = {
    "sellout_feed": SELLOUT_FEED_SCHEMA,
    "stock_feed": STOCK_FEED_SCHEMA,
    "store_listing": STORE_LISTING_SCHEMA,
    "store_master": STORE_MASTER_SCHEMA,
    "product_dim": PRODUCT_DIM_SCHEMA,
    "chain_catalog": CHAIN_CATALOG_SCHEMA,
    "calendar_dim": CALENDAR_DIM_SCHEMA,
    "fact_versions": FACT_VERSIONS_SCHEMA,
    "channel_report": CHANNEL_REPORT_SCHEMA,
    "onboarding_sheet": ONBOARDING_SHEET_SCHEMA,
    "target_records": TARGET_RECORDS_SCHEMA,
    "landed_files": LANDED_FILES_SCHEMA,
}

FACT_SCHEMA = struct(
    **dict.fromkeys(FACT_KEY, LONG), **dict.fromkeys(FACT_MEASURES, TOTAL)
)
MALFORMED_ROWS_SCHEMA = struct(
    feed=TEXT,
    bad_column=TEXT,
    bad_value=TEXT,
    **(types_of(SELLOUT_FEED_SCHEMA) | types_of(STOCK_FEED_SCHEMA)),
)
