"""Curriculum data mixing with source weights that vary over the course of training.

A source's schedule is a piecewise linear function, defined by its weights at evenly spaced knots from the
start of training to the end. The area under it determines the source's share of the word budget, and its
integral up to a given time is the source's cumulative demand in words. Each source's documents are shuffled
deterministically, and each is scheduled at the time when the cumulative demand reaches its midpoint.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shelfweek.llm.expressions import document_key, temp_column_name, word_count
from shelfweek.llm.staging import materialize_if_derived, staging_scope
from shelfweek.operators.joins import join_lookup
from shelfweek.operators.ordering import add_row_numbers, add_running_totals
from shelfweek.sources.scratch import materialize

# A document is considered large if its size exceeds this fraction of its source's target.
LARGE_DOCUMENT_FRACTION = 0.05


@dataclass(frozen=True)
class Curriculum:
    """A sampling plan that defines the training order.

    ``queue`` has one row per input row: its ID ``row``, its key ``doc``, its ``size`` in words, and the
    ``source_size`` and ``target`` of its source. ``draws`` has one row for each time an input row is sampled,
    with its zero-based ``epoch`` and its ``position``, the approximate word offset of its midpoint in the mix.
    """

    docs: DataFrame
    queue: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return the words ``taken``, ``copies`` and ``first_position`` (null if never sampled) per input row."""
        draw_stats = self.draws.groupBy("row").agg(
            F.count("*").alias("copies"), F.min("position").alias("first_position")
        )
        joined = self.queue.join(draw_stats, "row", "left").fillna({"copies": 0})
        sampled_words = (col("copies") * col("size")).alias("taken")
        return joined.select(
            "doc.doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "copies",
            "first_position",
        )

    def in_training_order(self) -> DataFrame:
        """Return a document for each draw, with its ``epoch`` and ``position``, range-sorted by position."""
        key_col = temp_column_name()
        draw_col = temp_column_name()
        draws = self.draws.select(
            struct("doc", "origin").alias(key_col),
            struct("epoch", "position").alias(draw_col),
        )
        keyed = self.docs.withColumn(
            key_col, struct(document_key().alias("doc"), _source_join_key())
        ).dropDuplicates([key_col])
        scheduled = keyed.join(draws, key_col).withColumns(
            {name: col(draw_col)[name] for name in ("epoch", "position")}
        )
        return scheduled.orderBy("position", key_col, "epoch").drop(key_col, draw_col)


def build_ramp_schedules(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Build a linear ramp ``schedule`` for each ``source``.

    Weights are assigned round-robin to the sources, sorted by code point with nulls last. Every schedule
    starts at the minimum weight and ramps linearly so that its mean equals the assigned weight.
    """
    sources = add_row_numbers(
        docs.select("source").distinct(), "rank", [col("source").asc_nulls_last()]
    )
    weight = lit([float(weight) for weight in weights])[
        ((col("rank") - 1) % len(weights)).cast("int")
    ]
    return sources.select(
        "source",
        array(lit(float(min(weights))), 2 * weight - min(weights)).alias("schedule"),
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget_fraction: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> Curriculum:
    """Allocate ``budget_fraction`` of the corpus's words across the ``source`` values and schedule the documents.

    ``schedules`` has one row per ``source``. Every ``schedule`` must have the same length (at least two) and no
    negative weights. Each target is capped at ``max_epochs`` times its source's size, and the excess is
    redistributed by weight. Documents are never split, so a source misses its target by at most half a document.

    Null is treated as a regular source. Sources without a schedule get no budget. A text that is null or has
    no words has size 0 and is never sampled. Duplicate rows are counted and sampled separately. The plan is
    deterministic for a given input and ``seed``, regardless of partitioning.
    """
    docs = materialize_if_derived(docs)
    with staging_scope(docs.sparkSession) as materialize_result:
        schedules = materialize(
            schedules.select(_source_join_key(), col("schedule").cast("array<double>"))
        )
        num_knots = _validate_schedule_length(schedules)
        doc_sizes = materialize(
            docs.select(
                document_key().alias("doc"),
                _source_join_key(),
                word_count(col("text")).alias("size"),
            )
        )
        sources = materialize(
            _compute_source_targets(
                doc_sizes, schedules, num_knots, budget_fraction, max_epochs
            )
        )
        total_rates = sources.agg(
            *[
                coalesce(F.sum(rate), lit(0.0))
                for rate in _array_elements("rates", num_knots)
            ]
        ).first()

        sort_keys = [_large_document_sort_key(), xxhash64("doc", lit(seed)), "doc"]
        queued = add_running_totals(
            join_lookup(doc_sizes, sources, ["origin"]),
            {"end": col("size")},
            sort_keys,
            ["origin"],
        )
        queue = materialize_result(
            queued.withColumn("row", monotonically_increasing_id())
        )

    demand = col("epoch") * col("source_size") + col("end") - col("size") / 2
    draws = (
        queue.withColumn(
            "epoch", explode(sequence(lit(0), lit(math.ceil(max_epochs) - 1)))
        )
        .filter((col("size") > 0) & (demand < col("target")))
        .withColumn(
            "moment",
            _invert_cumulative_demand(demand, _array_elements("rates", num_knots)),
        )
        .withColumn(
            "position",
            _cumulative_demand(
                col("moment"), [lit(round(rate, 3)) for rate in total_rates]
            ),
        )
    )
    return Curriculum(
        docs, queue, draws.select("row", "doc", "origin", "size", "epoch", "position")
    )


def _source_join_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return struct("source").alias("origin")


def _large_document_sort_key() -> Column:
    """Sort large documents to the end farther from the last epoch's cutoff, so sampling stops close to the target."""
    size = col("size")
    is_late_cutoff = try_divide("target", "source_size") % 1 >= 0.5
    return (
        when(size <= LARGE_DOCUMENT_FRACTION * col("target"), 0)
        .when(is_late_cutoff, -size)
        .otherwise(size)
    )


def _array_elements(array_col: str, count: int) -> list[Column]:
    return [col(array_col)[i] for i in range(count)]


def _validate_schedule_length(schedules: DataFrame) -> int:
    length = array_size("schedule")
    is_valid = forall("schedule", lambda weight: weight >= 0) & (length >= 2)
    num_rows, num_valid, num_sources, min_length, max_length = schedules.agg(
        F.count("*"),
        count_if(is_valid),
        count_distinct("origin"),
        F.min(length),
        F.max(length),
    ).first()
    if not num_rows == num_valid == num_sources or min_length != max_length:
        raise ValueError(
            "each source needs one schedule, all with the same two or more moments and no negative weight"
        )
    return max_length or 2


def _compute_source_targets(
    doc_sizes: DataFrame,
    schedules: DataFrame,
    num_knots: int,
    budget_fraction: float,
    max_epochs: float,
) -> DataFrame:
    """Compute each source's ``target`` and ``rates``, its schedule scaled to integrate to that target.

    This is water-filling: targets are ``min(cap, level * weight)`` for a common level. With the sources sorted
    in the order they reach their caps, each yields a candidate level that spends the budget when only the
    preceding sources are capped. The largest candidate is the solution, so no loop over the sources is needed.
    """
    area = _cumulative_demand(
        lit(num_knots - 1), _array_elements("schedule", num_knots)
    )
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    # Use decimal weights so that sums do not depend on the order of addition.
    sources = source_sizes.join(schedules, "origin", "left").withColumn(
        "weight", coalesce(area, lit(0)).cast("decimal(28,12)")
    )
    size = col("source_size")
    weight = col("weight")
    saturation_order = [
        try_divide(size, weight.cast("double")).asc_nulls_last(),
        "origin",
    ]
    sources = materialize(
        add_running_totals(
            sources, {"sizes": size, "weights": weight}, saturation_order
        )
    )

    remaining_budget = budget_fraction * col("sizes_overall") - max_epochs * (
        col("sizes") - size
    )
    uncapped_weight = (col("weights_overall") - col("weights") + weight).cast("double")
    level = (
        sources.agg(F.max(try_divide(remaining_budget, uncapped_weight))).first()[0]
        or 0.0
    )
    target = least(size * float(max_epochs), level * weight)
    rates = transform("schedule", lambda rate: try_divide(rate * target, area))
    return sources.select(
        "origin", "source_size", target.alias("target"), rates.alias("rates")
    )


def _cumulative_demand(time: Column, rates: Sequence[Column]) -> Column:
    """Integrate piecewise linear rates, given at times 0, 1, 2, ..., from 0 to ``time``."""
    fractions = [
        greatest(lit(0), least(lit(1), time - i)) for i in range(len(rates) - 1)
    ]
    return sum(
        frac * (left + (right - left) * frac / 2)
        for frac, (left, right) in zip(fractions, pairwise(rates))
    )


def _invert_cumulative_demand(demand: Column, rates: Sequence[Column]) -> Column:
    """Invert ``_cumulative_demand`` by solving the quadratic of the last segment that starts below ``demand``."""
    offsets = accumulate(
        [(left + right) / 2 for left, right in pairwise(rates)], initial=lit(0.0)
    )
    candidates = []
    for i, ((left, right), offset) in enumerate(zip(pairwise(rates), offsets)):
        remaining = demand - offset
        rate_at_demand = sqrt(
            greatest(lit(0.0), left * left + 2 * (right - left) * remaining)
        )
        candidates.append(
            when(remaining > 0, i + try_divide(2 * remaining, left + rate_at_demand))
        )
    return coalesce(*reversed(candidates))
