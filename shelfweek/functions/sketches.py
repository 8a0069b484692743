"""Approximate distinct counts using fixed-size sketches that can be stored and merged."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union

# 2**14 registers: at most 16 kB per sketch, for a standard error of 0.8 percent.
LOG2_REGISTERS = 14


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate a group's distinct values into a HyperLogLog sketch."""
    return hll_sketch_agg(value, LOG2_REGISTERS)


def estimate_distinct_count(sketch: Column) -> Column:
    """Estimate a sketch's distinct count, independent of insertion order and duplicate values."""
    # Union the sketch with itself: an unmerged sketch uses a running estimate that depends on insertion order.
    return hll_sketch_estimate(hll_union(sketch, sketch))
