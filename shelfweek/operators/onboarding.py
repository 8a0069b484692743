"""Populate, validate and apply defaults to the onboarding sheet used to register new stores."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from shelfweek.functions.keys import all_not_null
from shelfweek.functions.text import (
    UNKNOWN_POSTAL_CODE,
    restore_postal_code,
    store_display_name,
)
from shelfweek.operators.dimensions import MASTER_KEY, build_master_id_lookup
from shelfweek.operators.joins import join_lookup
from shelfweek.schemas import ONBOARDING_TEMPLATE_SCHEMA

# Target systems identify a store by its chain and the chain's own store code, regardless of country.
STORE_KEY = ("chain_id", "store_code")

# Placeholder values used in the template until the real ones are entered.
PLACEHOLDERS = {
    "store_class": 3,
    "district": "X",
    "cross_streets": "X",
    "postal_code": UNKNOWN_POSTAL_CODE,
}

# Target systems expect empty strings instead of nulls in these columns.
NON_NULL_TEXT_COLUMNS = (
    "business_unit",
    "description",
    "phone",
    "phone_alt",
    "fax",
    "email",
    "tax_code",
    "url",
    "exterior_no",
    "interior_no",
)


@dataclass(frozen=True)
class SiteCodes:
    """Constant codes applied to every new record, overriding any values in the sheet."""

    status_code: int = 1
    city_code: int = 216
    alt_tax_code: str = ""
    is_dc: int = 0
    dock_type: int | None = None
    promoter: int = 1
    settlement_code: int | None = None
    owner_type: int = 3
    address_type: int = 1


def fill_template(new_stores: DataFrame, batch_week: str) -> DataFrame:
    """Map triaged stores to the onboarding template schema, using placeholders or nulls for unknown fields."""
    known_values = {
        "display_name": store_display_name(col("sub_chain_name"), col("store_code")),
        "street": col("store_name"),
        **{name: col(name) for name in STORE_KEY},
        **{name: lit(value) for name, value in PLACEHOLDERS.items()},
    }
    columns = [
        known_values.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
        for field in ONBOARDING_TEMPLATE_SCHEMA
    ]
    return new_stores.select("country", lit(batch_week).alias("batch_week"), *columns)


def with_defaults(sheet: DataFrame, codes: SiteCodes = SiteCodes()) -> DataFrame:
    """Apply registration defaults: empty strings for null text, the placeholder postal code and the site codes."""
    constants = {
        name: lit(value).cast("int") if value is None else lit(value)
        for name, value in asdict(codes).items()
    }
    filled = sheet.fillna("", subset=NON_NULL_TEXT_COLUMNS)
    return filled.withColumns(
        {"postal_code": restore_postal_code(col("postal_code")), **constants}
    )


def flag_invalid_keys(sheet: DataFrame) -> DataFrame:
    """Add ``key_problem``: ``missing_key``, ``repeated`` if an earlier row has the same store key, else null."""
    keyed = sheet.filter(all_not_null(STORE_KEY))
    first_rows = keyed.groupBy(*STORE_KEY).agg(F.min("row_no").alias("first_row"))
    problem = when(~all_not_null(STORE_KEY), "missing_key").when(
        col("row_no") > col("first_row"), "repeated"
    )
    return join_lookup(sheet, first_rows, STORE_KEY).select(
        *sheet.columns, problem.alias("key_problem")
    )


def validate_sheet(
    sheet: DataFrame, catalog: DataFrame, master: DataFrame
) -> DataFrame:
    """Return one row per sheet row and validation ``problem`` to resolve before registration."""
    chains = catalog.select(
        "country", "chain_id", lit(True).alias("is_catalogued")
    ).distinct()
    checked = join_lookup(flag_invalid_keys(sheet), chains, ["country", "chain_id"])
    checked = join_lookup(checked, build_master_id_lookup(master), MASTER_KEY)
    problems = array(
        "key_problem",
        when(~all_not_null(("display_name", "street")), "missing_name"),
        when(
            col("chain_id").isNotNull() & col("is_catalogued").isNull(), "unknown_chain"
        ),
        when(col("store_id").isNotNull(), "already_in_master"),
    )
    exploded = checked.select(
        "row_no", explode(problems).alias("problem"), "country", "batch_week"
    )
    return exploded.filter(col("problem").isNotNull())


def deduplicate_requests(batch: DataFrame) -> DataFrame:
    """Deduplicate the template rows of a store listed under several names, taking each column's minimum."""
    agg_exprs = [
        F.min(name).alias(name)
        for name in ONBOARDING_TEMPLATE_SCHEMA.names
        if name not in STORE_KEY
    ]
    return batch.filter(all_not_null(STORE_KEY)).groupBy(*STORE_KEY).agg(*agg_exprs)
