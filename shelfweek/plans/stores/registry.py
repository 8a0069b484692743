"""Registry of the IDs allocated to each store, used to populate the target tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfweek.concurrency import run_concurrently
from shelfweek.functions.keys import is_in_literals
from shelfweek.layouts import TARGETS
from shelfweek.operators import targets
from shelfweek.operators.joins import join_lookup
from shelfweek.operators.onboarding import STORE_KEY
from shelfweek.operators.targets import RecordKind
from shelfweek.schemas import (
    INT,
    LONG,
    ONBOARDING_TEMPLATE_SCHEMA,
    TEXT,
    struct,
    types_of,
)
from shelfweek.sources.storage import MarkerStore
from shelfweek.sources.tables import Table

REGISTRATIONS_SCHEMA = struct(
    run_no=INT,
    target_no=INT,
    row_no=LONG,
    **dict.fromkeys(targets.ID_SEQUENCES, LONG),
    **types_of(ONBOARDING_TEMPLATE_SCHEMA),
    alt_tax_code=TEXT,
    **dict.fromkeys(
        (
            "is_dc",
            "dock_type",
            "promoter",
            "settlement_code",
            "owner_type",
            "address_type",
        ),
        INT,
    ),
)


class StoreRegistry:
    """Manages the registrations and each target's store and address tables in one directory.

    A run commits its IDs for all targets at once, before writing to any target table. A run that fails
    before the commit has no effect. If it fails afterwards, the next run reuses its IDs and writes the
    pending records. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._table = Table(
            spark, f"{folder}/registrations", REGISTRATIONS_SCHEMA, ["run_no"]
        )
        self._recorded = MarkerStore(spark, f"{folder}/runs/recorded")

    def registrations(self) -> DataFrame:
        """Return one row per registered store and target."""
        return self._table.read().filter(col("run_no") <= len(self._recorded.items()))

    def known_records(self, target_records_df: DataFrame) -> DataFrame:
        """Union the registrations with the target records, which may or may not include them already."""
        return target_records_df.unionByName(
            targets.to_target_records(self.registrations())
        )

    def unfinished(self) -> DataFrame:
        """Return the registrations whose store or address records have not been written to all targets yet."""
        pending_runs = self._due_runs(targets.STORE) | self._due_runs(targets.ADDRESS)
        return self.registrations().filter(
            is_in_literals(col("run_no"), map(int, pending_runs))
        )

    def register(
        self,
        requests_df: DataFrame,
        target_records_df: DataFrame,
        order_by: Sequence[str],
    ) -> DataFrame:
        """Allocate IDs to unregistered requests. Expects one request per store and ``target_no``.

        Returns the new or existing registration for every request, with the request's current ``row_no``.
        """
        run_no = len(self._recorded.items()) + 1
        is_current_run = col("run_no") == run_no
        join_keys = ["target_no", *STORE_KEY]
        unregistered_df = join_lookup(
            requests_df, self.registrations().select(*join_keys), join_keys, "left_anti"
        )
        allocated_df = targets.allocate_ids(
            unregistered_df, self.known_records(target_records_df), order_by
        )
        self._table.replace_partitions(
            allocated_df.withColumn("run_no", lit(run_no)), covering=is_current_run
        )
        self._recorded.add(str(run_no))
        return (
            self.registrations()
            .drop("row_no")
            .join(requests_df.select(*join_keys, "row_no"), join_keys)
        )

    def write_records(self, kind: RecordKind) -> None:
        """Write pending registrations to each target's ``target_<number>/<kind>`` table."""
        pending_runs = self._due_runs(kind)
        pending_df = self.registrations().filter(
            is_in_literals(col("run_no"), map(int, pending_runs))
        )
        run_concurrently(
            self._spark,
            *[
                partial(self._write_target, pending_df, kind, target_no)
                for target_no in TARGETS
            ],
        )
        for run in pending_runs:
            self._written(kind).add(run)

    def _written(self, kind: RecordKind) -> MarkerStore:
        return MarkerStore(self._spark, f"{self._folder}/runs/{kind.name}_written")

    def _due_runs(self, kind: RecordKind) -> set[str]:
        return self._recorded.items() - self._written(kind).items()

    def _write_target(
        self, registrations_df: DataFrame, kind: RecordKind, target_no: int
    ) -> None:
        records_df = targets.format_records_for_target(
            registrations_df, kind, target_no, keep=["run_no"]
        )
        table = Table(
            self._spark,
            f"{self._folder}/target_{target_no}/{kind.name}",
            records_df.schema,
            ["run_no"],
        )
        table.replace_partitions(records_df)
