"""Inspect the target databases' existing records, and allocate IDs and build records for new stores."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    some,
    struct,
    when,
)

from shelfweek import layouts
from shelfweek.functions.keys import all_not_null, any_of
from shelfweek.functions.measures import null_to_zero
from shelfweek.layouts import TARGETS
from shelfweek.operators.joins import join_lookup
from shelfweek.operators.onboarding import STORE_KEY
from shelfweek.operators.ordering import add_row_numbers

# Each target has three ID sequences, and each continues from its own high-water mark.
ID_SEQUENCES = ("store_id", "address_id", "owner_id")


@dataclass(frozen=True)
class RecordKind:
    """A record type, with its column headers and the columns missing from each target."""

    name: str
    headers: Mapping[str, str]
    lacked: Mapping[int, Sequence[str]]


STORE = RecordKind("store", layouts.STORE_RECORD, layouts.MISSING_STORE_COLUMNS)
ADDRESS = RecordKind("address", layouts.ADDRESS_RECORD, layouts.MISSING_ADDRESS_COLUMNS)


def get_high_water_marks(records: DataFrame) -> DataFrame:
    """Return each target's record counts and maximum IDs, defaulting to 0 for an empty target."""
    is_store, is_address = (
        col("record_kind") == kind.name for kind in (STORE, ADDRESS)
    )
    owner_address = when(
        is_address & col("owner_id").isNotNull(), struct("owner_id", "address_id")
    )
    all_targets = replicate_per_target(
        records.sparkSession.range(1, numPartitions=1)
    ).drop("id")
    return (
        records.filter(col("target_no").isin(*TARGETS))
        .unionByName(all_targets, allowMissingColumns=True)
        .groupBy("target_no")
        .agg(
            count_if(is_store).alias("store_records"),
            count_if(is_address).alias("address_records"),
            null_to_zero(F.max(when(is_store, col("store_id")))).alias("max_store_id"),
            null_to_zero(F.max(when(is_address, col("address_id")))).alias(
                "max_address_id"
            ),
            null_to_zero(F.max(when(is_address, col("owner_id")))).alias(
                "max_owner_id"
            ),
            F.max(owner_address)["address_id"].alias("top_owner_address_id"),
        )
    )


def replicate_per_target(df: DataFrame) -> DataFrame:
    """Replicate each row once per ``target_no``."""
    return df.select(explode(lit(list(TARGETS))).alias("target_no"), "*")


def allocate_ids(
    requests: DataFrame, records: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Assign each request the next store, address and owner IDs for its ``target_no``, without gaps."""
    high_water_marks = get_high_water_marks(records).select(
        "target_no", *[f"max_{name}" for name in ID_SEQUENCES]
    )
    numbered = add_row_numbers(requests, "number", order_by, within=["target_no"])
    id_cols = [
        (col(f"max_{name}") + col("number")).alias(name) for name in ID_SEQUENCES
    ]
    # The high-water marks have one row per target, so they are safe to broadcast.
    return numbered.join(broadcast(high_water_marks), "target_no").select(
        *requests.columns, *id_cols
    )


def to_target_records(registrations: DataFrame) -> DataFrame:
    """Convert registrations to the target record schema, so they can be combined with existing records."""
    stores = registrations.select(
        "target_no", lit(STORE.name).alias("record_kind"), "store_id", *STORE_KEY
    )
    addresses = registrations.select(
        "target_no", lit(ADDRESS.name).alias("record_kind"), "address_id", "owner_id"
    )
    return stores.unionByName(addresses, allowMissingColumns=True)


def get_registered_stores(records: DataFrame) -> DataFrame:
    """Return the minimum ``store_id`` per store and target, flagging stores with multiple IDs in that target."""
    is_store = (col("record_kind") == STORE.name) & col("target_no").isin(*TARGETS)
    return (
        records.filter(is_store & all_not_null((*STORE_KEY, "store_id")))
        .groupBy("target_no", *STORE_KEY)
        .agg(
            F.min("store_id").alias("store_id"),
            (F.min("store_id") < F.max("store_id")).alias("is_doubled"),
        )
    )


def format_combined_records(
    registrations: DataFrame, kind: RecordKind, keep: Sequence[str] = ()
) -> DataFrame:
    """Format one record type for all targets in a shared schema, with nulls for the columns a target lacks."""
    return registrations.select(
        "target_no", *keep, *[column_or_null(name, kind) for name in kind.headers]
    )


def column_or_null(name: str, kind: RecordKind) -> Column:
    """Return the named column of a record type, or null for targets that lack it."""
    targets_with_column = [
        target for target in TARGETS if name not in kind.lacked[target]
    ]
    return when(col("target_no").isin(targets_with_column), col(name)).alias(name)


def format_records_for_target(
    registrations: DataFrame, kind: RecordKind, target: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Format one target's records using its own columns, column order and headers."""
    columns = [
        col(name).alias(header)
        for name, header in kind.headers.items()
        if name not in kind.lacked[target]
    ]
    return registrations.filter(col("target_no") == target).select(*columns, *keep)


def detect_drift(records: DataFrame) -> DataFrame:
    """Return the stores that are missing, duplicated, have a mismatched ID or lack an address in any target."""
    addresses = records.filter(col("record_kind") == ADDRESS.name)
    owners = addresses.select(
        "target_no", col("owner_id").alias("store_id"), lit(True).alias("has_address")
    )
    registered = join_lookup(
        get_registered_stores(records), owners.distinct(), ["target_no", "store_id"]
    )
    target_id_cols = [
        F.min(when(col("target_no") == target, col("store_id"))).alias(
            f"store_id_{target}"
        )
        for target in TARGETS
    ]
    flags = {
        "is_missing": count("*") < len(TARGETS),
        "ids_differ": F.min("store_id") < F.max("store_id"),
        "is_doubled": some("is_doubled"),
        "lacks_address": count("has_address") < count("*"),
    }
    stores = registered.groupBy(*STORE_KEY).agg(
        *target_id_cols, *[flag.alias(name) for name, flag in flags.items()]
    )
    return stores.filter(any_of(map(col, flags)))
