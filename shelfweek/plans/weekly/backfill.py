"""Resumable backfill of the full feed history."""

import math
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from shelfweek.functions.parsing import parse_date
from shelfweek.operators.conform import SALES
from shelfweek.plans.weekly.load import Load, Warehouse
from shelfweek.sources.storage import MarkerStore


class Backfill:
    """Backfills a warehouse, keeping a persistent checkpoint of completed weeks.

    A week is checkpointed only after all its tables are written. A week partially written by an interrupted
    run therefore stays pending, and reloading it overwrites the partial output. Malformed rows may not
    belong to any week, so the run that completes the last week quarantines them all at once.
    """

    def __init__(self, spark: SparkSession, folder: str, load: Load):
        self.warehouse = Warehouse(spark, folder)
        self._finished = MarkerStore(spark, f"{folder}/finished_weeks")
        self._load = load

    def pending_weeks(self) -> list[date]:
        """Return the end dates of the sales weeks not yet completed, oldest first."""
        periods_df = self._load.raw_sales.select(SALES.period_text).distinct()
        week_ends_df = periods_df.select(
            parse_date(SALES.date_text(SALES.period))
        ).distinct()
        completed_weeks = self._finished.items()
        return sorted(
            week_end
            for (week_end,) in week_ends_df.collect()
            if week_end and week_end.isoformat() not in completed_weeks
        )

    def run(self, share: float = 1.0) -> list[date]:
        """Load the oldest fraction (``share``) of pending weeks in one batch, checkpoint them, and return their end dates."""
        pending_weeks = self.pending_weeks()
        batch_weeks = pending_weeks[: math.ceil(len(pending_weeks) * share)]
        if batch_weeks:
            self.warehouse.apply(
                replace(self._load, week_ends=batch_weeks, quarantines=False)
            )
        if batch_weeks == pending_weeks and (
            batch_weeks or not self.warehouse.quarantine.exists()
        ):
            self.warehouse.quarantine_only(self._load)
        for week_end in batch_weeks:
            self._finished.add(week_end.isoformat())
        return batch_weeks
