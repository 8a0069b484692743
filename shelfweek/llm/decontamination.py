"""Benchmark contamination detection using size-partitioned MinHash containment search.

A short item and a long document have near-zero Jaccard similarity, so their MinHash signatures would
almost never collide. Items are therefore partitioned by shingle count, in powers of two, and for each
partition a document is MinHashed in blocks of that size. Under a given hash function, an item's minimum
shingle is in the document with probability equal to the containment, and is then the minimum of its block
with probability above one third. This holds regardless of the document's length or how the item is spread
across it, and determines the number of hash functions. Each candidate is verified on the full shingle sets.

The items are indexed and broadcast in shards of bounded size, so the search does not shuffle documents.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    floor,
    lit,
    octet_length,
    sort_array,
    struct,
)

from shelfweek.executors import register_pickle_by_value
from shelfweek.llm.arrays import (
    HashIndex,
    mix64,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    sorted_unique,
)
from shelfweek.llm.expressions import (
    DOCUMENT_KEY_TYPE,
    select_keyed_texts,
    join_document_results,
)
from shelfweek.llm.staging import materialize_if_derived, staging_scope
from shelfweek.llm.words import Words, split_batches, window_hashes
from shelfweek.operators.ordering import add_running_totals
from shelfweek.sources.scratch import materialize

register_pickle_by_value(__name__)

FALSE_NEGATIVE_RATE = 1e-9
SHARD_BYTES = 64 * 2**20
# Estimated index size of an item: one hash per word, plus its signature and lookup structures.
INDEX_BYTES_PER_TEXT_BYTE = 4
INDEX_BYTES_PER_ITEM = 4096

_MATCHES_SCHEMA = f"doc {DOCUMENT_KEY_TYPE}, item_id long, containment double"


def flag_contamination(
    docs: DataFrame,
    items: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Flag documents that contain at least ``percent`` of the distinct shingles of an item (``item_id``, ``text``).

    Case and punctuation are ignored. Returns the input with ``contaminated``, the sorted distinct
    matching ``item_ids`` and their maximum ``containment`` (0 if none).

    A text that is null or has fewer than ``shingle_words`` words has no shingles: such items never match
    and such documents are never flagged. An item with a null ID flags documents but is not listed.
    Duplicate items count once, and duplicate documents get the same result.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    docs = materialize_if_derived(docs)
    with staging_scope(docs.sparkSession) as materialize_result:
        texts = select_keyed_texts(docs)
        matches = [
            _find_matches(texts, ItemIndex(shard, percent, shingle_words))
            for shard in _iter_shards(items, shard_bytes)
        ]
        matches_by_doc = reduce(DataFrame.union, matches).groupBy("doc")
        results = materialize_result(
            matches_by_doc.agg(
                sort_array(collect_set("item_id")).alias("ids"),
                F.max("containment").alias("most"),
            )
        )

    def build_output(result: Column) -> Column:
        return struct(
            result.isNotNull().alias("contaminated"),
            coalesce(result["ids"], array()).alias("item_ids"),
            coalesce(result["most"], lit(0.0)).alias("containment"),
        )

    return join_document_results(docs, results, build_output)


def _iter_shards(items: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Yield the items in one or more shards, each exceeding ``shard_bytes`` by at most one item."""
    distinct_items = (
        items.select(col("item_id").cast("long"), "text")
        .filter(col("text").isNotNull())
        .distinct()
    )
    index_bytes = (
        octet_length("text").cast("long") * INDEX_BYTES_PER_TEXT_BYTE
        + INDEX_BYTES_PER_ITEM
    )
    sharded = add_running_totals(
        distinct_items, {"end": index_bytes}, ["item_id", "text"]
    )
    sharded = materialize(
        sharded.select(
            "item_id", "text", floor(col("end") / shard_bytes).alias("shard")
        )
    )
    for shard in sorted(
        row.shard for row in sharded.select("shard").distinct().collect()
    ) or [0]:
        yield sharded.filter(col("shard") == shard).toArrow()


def _find_matches(texts: DataFrame, index: "ItemIndex") -> DataFrame:
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)
    matches = materialize(
        texts.mapInArrow(
            partial(_search_batches, shared=broadcast_index), _MATCHES_SCHEMA
        )
    )
    broadcast_index.unpersist()
    return matches


def _search_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    index = shared.value
    for batch in split_batches(batches):
        if matches := list(index.matches(batch["text"])):
            rows, items, containments = map(list, zip(*matches))
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(rows),
                    "item_id": index.ids.take(items),
                    "containment": containments,
                }
            )


class SizePartition:
    """An inverted index from MinHash signature values to the items of one size class."""

    def __init__(self, items: np.ndarray, signatures: np.ndarray):
        values = signatures.ravel()
        order = np.argsort(values)
        self.values = HashIndex(values)
        self._items = items[order // signatures.shape[1]]
        self._offsets = np.append(
            np.searchsorted(values[order], self.values.keys), len(values)
        )

    def items_with(self, key_indices: np.ndarray) -> np.ndarray:
        """Return the distinct items whose signature contains any of ``values.keys[key_indices]``."""
        starts = self._offsets[key_indices]
        return sorted_unique(
            self._items[concat_ranges(starts, self._offsets[key_indices + 1] - starts)]
        )


class ItemIndex:
    """An index of benchmark items: their shingle sets, and their MinHash signatures partitioned by block size."""

    def __init__(self, items: pa.Table, percent: int, shingle_words: int):
        self._percent = percent
        self._width = shingle_words
        num_hashes = math.ceil(
            math.log(FALSE_NEGATIVE_RATE) / math.log(1 - percent / 100 / 3)
        )
        self._multipliers = mix64(
            np.arange(1, num_hashes + 1, dtype=np.uint64)
        ) | np.uint64(1)

        words = Words.folded(items["text"].combine_chunks())
        self.ids = items["item_id"].combine_chunks()
        self._sets = words.shingle_sets(shingle_words)
        searchable = np.flatnonzero(words.counts >= shingle_words)
        sizes = np.array(
            [1 << (len(self._sets[item]) - 1).bit_length() for item in searchable]
        )
        self._partitions = {}
        for size in set(sizes.tolist()):
            members = searchable[sizes == size]
            self._partitions[size] = SizePartition(members, self._signatures(members))

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
        """Yield (text row index, item index, exact containment) for each match that meets the threshold."""
        if not self._partitions:
            return
        words = Words.folded(texts)
        starts, counts = words.windows(self._width)
        shingles = window_hashes(words.hashes(), starts, self._width)
        offsets = counts_to_offsets(counts)
        for size, (rows, key_indices) in self._hits(shingles, counts).items():
            for row in sorted_unique(rows):
                doc_shingles = HashIndex(shingles[offsets[row] : offsets[row + 1]])
                for item in self._partitions[size].items_with(
                    sorted_unique(key_indices[rows == row])
                ):
                    overlap = len(doc_shingles.find(self._sets[item])[0])
                    total = len(self._sets[item])
                    if 100 * overlap >= self._percent * total:
                        yield row, item, overlap / total

    def _signatures(self, items: np.ndarray) -> np.ndarray:
        shingle_sets = [self._sets[item] for item in items]
        shingles = np.concatenate(shingle_sets)
        starts = counts_to_offsets([len(s) for s in shingle_sets])[:-1]
        return np.column_stack(
            [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in self._multipliers
            ]
        )

    def _hits(self, shingles: np.ndarray, counts: np.ndarray) -> dict[int, np.ndarray]:
        """Return, per block size, the text row and key index of each block minimum found in an item signature."""
        levels, prev_size = [], 1
        for size in sorted(self._partitions):
            layout, counts = _block_layout(counts, size // prev_size)
            levels.append((size, layout, counts_to_parent_indices(counts)))
            prev_size = size

        hits = {size: [] for size in self._partitions}
        smallest_blocks = shingles[levels[0][1]]
        for multiplier in self._multipliers:
            minima = None
            for size, layout, rows in levels:
                # A larger block's minimum can be computed from the minima of its sub-blocks.
                minima = (
                    smallest_blocks * multiplier if minima is None else minima[layout]
                ).min(axis=0)
                blocks, key_indices = self._partitions[size].values.find(minima)
                hits[size].append(np.stack([rows[blocks], key_indices]))
        return {
            size: np.concatenate(size_hits, axis=1) for size, size_hits in hits.items()
        }


def _block_layout(counts: np.ndarray, block_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split consecutive runs into blocks. Return an index matrix with one column per block, and per-run block counts.

    The last block of each run is padded with the run's last index, which does not affect the minimum.
    """
    block_size = min(block_size, counts.max(initial=1))
    block_counts = -(-counts // block_size)
    offsets = counts_to_offsets(counts)
    run_indices = counts_to_parent_indices(block_counts)
    block_starts = offsets[run_indices] + block_size * concat_ranges(0, block_counts)
    return (
        np.minimum(
            block_starts + np.arange(block_size)[:, None], offsets[run_indices + 1] - 1
        ),
        block_counts,
    )
