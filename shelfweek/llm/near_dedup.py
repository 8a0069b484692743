"""Near-duplicate document grouping with HyperMinHash LSH banding and exact verification.

1. Documents with identical shingle sets are collapsed into one node, so exact duplicates add no further cost.
2. Nodes are bucketed by bands of registers. In a small bucket, every pair is a candidate.
   In a large bucket, each node is paired only with the most central node.
3. Candidates are verified on the full shingle sets unless their estimated similarity is far below the threshold.
4. Large buckets may still contain edges between different components. An exact search on the nodes' rarest
   shingles (``prefix_filter``) finds these candidates, which are estimated and verified in the same way.
"""

import math
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    first,
    greatest,
    max_by,
    monotonically_increasing_id,
    struct,
)

from shelfweek.executors import register_pickle_by_value
from shelfweek.llm.arrays import list_array
from shelfweek.llm.components import connected_components, with_component
from shelfweek.llm.expressions import (
    document_key,
    select_keyed_texts,
    temp_column_name,
    with_struct_fields,
)
from shelfweek.llm.hyperminhash import (
    BANDS,
    BUCKETS,
    band_keys,
    estimate_jaccard,
    compute_registers,
)
from shelfweek.llm.prefix_filter import find_cross_component_pairs
from shelfweek.llm.staging import materialize_if_derived, staging_scope
from shelfweek.llm.words import Words, map_texts
from shelfweek.sources.scratch import materialize

register_pickle_by_value(__name__)

LARGE_BUCKET_NODES = 8
# Prune candidates whose estimated similarity is more than this many standard deviations below the threshold.
ESTIMATE_MARGIN = 6.5


def find_near_duplicate_groups(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Group documents into connected components, linking those with a Jaccard similarity of at least ``percent``.

    Similarity is computed on sets of shingles of ``shingle_words`` words, with A-Z lower-cased; a shorter text
    is a single shingle. The bands are tuned for a ``percent`` of 80 or more. For each input row, returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the minimum ID in its component), ``kept`` (whether the two
    IDs are equal), ``doc`` (its document key) and ``leader`` (the key of the first document in its group).

    Texts that are null or have no words are never linked. ``component_id`` is null only if every ID in the
    group is null. Rows with the same ID are linked only through their texts.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100")
    with staging_scope(docs.sparkSession) as persist:
        texts = materialize_if_derived(select_keyed_texts(docs))
        sketch_schema = "set_id binary, size long, registers binary, bands array<long>"
        sketch = map_texts(
            partial(_compute_sketches, width=shingle_words), sketch_schema, col("text")
        )
        sketches = materialize(with_struct_fields(texts, sketch).drop("text"))
        nodes = materialize(
            sketches.filter(col("size") > 0)
            .groupBy("set_id")
            .agg(
                F.min("doc").alias("doc"),
                *[first(name).alias(name) for name in ("size", "registers", "bands")],
            )
            .withColumn("node", monotonically_increasing_id())
        )
        components = with_component(
            nodes.select("node", "set_id", "doc"),
            _build_components(nodes, texts, percent, shingle_words),
        )
        component_leaders = components.groupBy("component").agg(
            F.min("doc").alias("leader")
        )
        leaders_by_set = components.join(component_leaders, "component").select(
            "set_id", "leader"
        )
        assignments = sketches.join(leaders_by_set, "set_id", "left")
        groups = persist(
            assignments.select("doc", "size", coalesce("leader", "doc").alias("leader"))
        )
    return groups.select(
        "doc.doc_id",
        col("size").alias("n_shingles"),
        col("leader.doc_id").alias("component_id"),
        col("doc.doc_id").eqNullSafe(col("leader.doc_id")).alias("kept"),
        "doc",
        "leader",
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Keep exactly one row for the first document of each group from ``find_near_duplicate_groups``."""
    docs = materialize_if_derived(docs)
    key = temp_column_name()
    groups = find_near_duplicate_groups(docs, percent, shingle_words)
    leaders = groups.filter(col("doc") == col("leader")).select(col("doc").alias(key))
    return (
        docs.withColumn(key, document_key())
        .dropDuplicates([key])
        .join(leaders.distinct(), key)
        .drop(key)
    )


def _build_components(
    nodes: DataFrame, texts: DataFrame, percent: int, shingle_words: int
) -> DataFrame:
    """Return an edge from each node to the minimum node in its component, excluding self-loops."""
    node_buckets = nodes.select("node", explode("bands").alias("bucket"))
    shared_buckets = materialize(
        node_buckets.groupBy("bucket").count().filter(col("count") > 1)
    )
    members = materialize(node_buckets.join(shared_buckets, "bucket"))
    is_large_bucket = col("count") > LARGE_BUCKET_NODES
    hot_nodes = materialize(
        members.filter(is_large_bucket)
        .groupBy("node")
        .agg(F.sum("count").alias("centrality"))
    )

    large_buckets = (
        members.filter(is_large_bucket).join(hot_nodes, "node").groupBy("bucket")
    )
    hubs = large_buckets.agg(
        max_by("node", struct("centrality", "node")).alias("other")
    )
    neighbours = (
        members.filter(~is_large_bucket)
        .select("bucket", col("node").alias("other"))
        .union(hubs)
    )
    candidates = materialize(
        _filter_candidate_pairs(members.join(neighbours, "bucket"), nodes, percent)
    )

    node_ids = (
        candidates.select(explode(array("high", "low")).alias("node"))
        .union(hot_nodes.select("node"))
        .distinct()
    )
    shingles = map_texts(
        partial(_compute_shingles, width=shingle_words),
        "shingles array<long>",
        col("text"),
    )
    node_texts = texts.join(
        nodes.select("node", "doc", "size").join(node_ids, "node"), "doc"
    ).dropDuplicates(["doc"])
    shingle_sets = materialize(
        with_struct_fields(node_texts, shingles).select("node", "size", "shingles")
    )
    star_edges = connected_components(
        materialize(_verify_candidate_pairs(candidates, shingle_sets, percent))
    )

    cross_pairs = find_cross_component_pairs(
        shingle_sets.join(with_component(hot_nodes.select("node"), star_edges), "node"),
        percent,
    )
    cross_edges = _verify_candidate_pairs(
        materialize(_filter_candidate_pairs(cross_pairs, nodes, percent)),
        shingle_sets,
        percent,
    )
    return connected_components(materialize(cross_edges).union(star_edges))


def _filter_candidate_pairs(
    pairs: DataFrame, nodes: DataFrame, percent: int
) -> DataFrame:
    """Return the distinct (``node``, ``other``) pairs that pass the similarity estimate, as ``high`` and ``low``."""
    threshold = percent / 100
    min_estimate = threshold - ESTIMATE_MARGIN * math.sqrt(
        threshold * (1 - threshold) / BUCKETS
    )
    ordered_pairs = pairs.select(
        greatest("node", "other").alias("high"), F.least("node", "other").alias("low")
    )
    distinct_pairs = ordered_pairs.filter(col("high") != col("low")).distinct()
    sketches = _join_pair_nodes(
        distinct_pairs, nodes.select("node", "size", "registers")
    )
    return sketches.mapInArrow(
        partial(_filter_by_estimated_jaccard, least=min_estimate), "high long, low long"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    pair_shingles = _join_pair_nodes(pairs, shingle_sets.select("node", "shingles"))
    return pair_shingles.mapInArrow(
        partial(_filter_by_exact_jaccard, percent=percent), "high long, low long"
    )


def _join_pair_nodes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    for side in ("high", "low"):
        pairs = pairs.join(
            nodes.toDF(side, *[f"{side}_{name}" for name in nodes.columns[1:]]), side
        )
    return pairs


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    return Words.verbatim(pc.ascii_lower(texts)).shingle_sets(width)


def _compute_sketches(texts: pa.Array, width: int) -> dict:
    shingle_sets = _build_shingle_sets(texts, width)
    registers = compute_registers(shingle_sets)
    return {
        "set_id": pa.array(
            [blake2b(shingles, digest_size=16).digest() for shingles in shingle_sets],
            pa.binary(),
        ),
        "size": pa.array([len(shingles) for shingles in shingle_sets], pa.int64()),
        "registers": pa.array([row.tobytes() for row in registers], pa.binary()),
        "bands": list_array(
            band_keys(registers).ravel(), np.full(len(shingle_sets), BANDS)
        ),
    }


def _compute_shingles(texts: pa.Array, width: int) -> dict:
    return {
        "shingles": pa.array(
            [shingles.view(np.int64) for shingles in _build_shingle_sets(texts, width)],
            pa.list_(pa.int64()),
        )
    }


def _filter_by_estimated_jaccard(
    batches: Iterator[pa.RecordBatch], least: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buffers = (
            b"".join(batch[name].to_pylist())
            for name in ("high_registers", "low_registers")
        )
        high, low = (
            np.frombuffer(registers, np.uint16).reshape(-1, BUCKETS)
            for registers in buffers
        )
        estimates = estimate_jaccard(
            high, low, batch["high_size"].to_numpy(), batch["low_size"].to_numpy()
        )
        yield batch.select(["high", "low"]).filter(estimates >= least)


def _filter_by_exact_jaccard(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_match = np.zeros(len(batch), bool)
        for i, (high, low) in enumerate(
            zip(batch["high_shingles"], batch["low_shingles"])
        ):
            overlap = len(
                np.intersect1d(
                    high.values.to_numpy(), low.values.to_numpy(), assume_unique=True
                )
            )
            is_match[i] = 100 * overlap >= percent * (len(high) + len(low) - overlap)
        yield batch.select(["high", "low"]).filter(is_match)
