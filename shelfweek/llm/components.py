"""Connected components of the near-duplicate graph."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from shelfweek.executors import register_pickle_by_value
from shelfweek.operators.identity import contract_to_stars

register_pickle_by_value(__name__)

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Rewrite ``high`` to ``low`` edges so that each points to the smallest node in its connected component.

    Each task first contracts a bounded-size partition locally, so the distributed star contraction
    has fewer edges and shorter paths to process.
    """
    num_partitions = max(1, math.ceil(edges.count() / links_per_task))
    return contract_to_stars(
        edges.repartition(num_partitions).mapInArrow(
            _contract_partition, "high long, low long"
        )
    )


def with_component(nodes: DataFrame, stars: DataFrame) -> DataFrame:
    """Add the ``component`` of each ``node``, defaulting to the node itself if it has no outgoing edge."""
    joined = nodes.join(
        stars.select(col("high").alias("node"), col("low").alias("component")),
        "node",
        "left",
    )
    return joined.withColumn("component", coalesce("component", "node"))


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([batch["high"].to_numpy(), batch["low"].to_numpy()])
        for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = nodes[roots] != nodes
    yield pa.record_batch(
        {"high": nodes[is_non_root], "low": nodes[roots[is_non_root]]}
    )
