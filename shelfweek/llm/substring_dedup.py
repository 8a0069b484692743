"""Substring deduplication: remove every passage that occurs more than once in a corpus.

1. Each task hashes all sliding windows in a chunk of documents. Duplicates within the chunk are resolved
   locally and shuffled only once, so even a passage in a third of all documents does not create a hot key.
2. Spark partitions the hashes into fixed-size buckets, and each bucket is checked for duplicates independently.
3. The positions of duplicate windows are regrouped by source chunk and merged into maximal intervals.

A chunk emits one packed block per bucket, at 12 bytes per window; one row per window would be three times
larger. With too many buckets, blocks would shrink to single windows, so a chunk writes to at most ``FAN_OUT``
buckets. For larger corpora, an extra shuffle repartitions each bucket into sub-buckets, in groups of the target
bucket size. Each group resolves its own duplicates, so a passage present in every chunk causes no skew either.

Two windows are treated as equal if they share a 64-bit hash and a first-level bucket, chosen by a second hash.
The false positive rate per window is about 1 in 10**13 up to 32 GB, and 1 in 4 * 10**9 at 100 TB.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from shelfweek.executors import register_pickle_by_value
from shelfweek.llm.arrays import (
    find_duplicates,
    list_array,
    counts_to_offsets,
    run_starts,
    sorted_unique,
)
from shelfweek.llm.expressions import (
    DOCUMENT_KEY_TYPE,
    select_keyed_texts,
    join_document_results,
)
from shelfweek.llm.staging import (
    materialize_if_derived,
    get_shuffle_partitions,
    staging_scope,
)
from shelfweek.llm.words import (
    SECOND_BASE,
    Words,
    map_texts,
    split_batches,
    window_hashes,
)

register_pickle_by_value(__name__)

CHUNK_BYTES = 4 * 2**20
TEXT_BYTES_PER_BUCKET = 8 * 2**20
MIN_BUCKETS_PER_TASK = 4
FAN_OUT = 4096

_SPANS_TYPE = "array<struct<start: long, stop: long>>"
# In addition to its blocks, each chunk emits a metadata row listing its documents, under a unique negative bucket ID.
_REPEATS_SCHEMA = f"chunk long, places array<int>, docs array<{DOCUMENT_KEY_TYPE}>, doc_words array<long>"
_BLOCKS_SCHEMA = f"bucket long, hashes array<long>, {_REPEATS_SCHEMA}"
# A repartitioned block contains windows from many chunks, so it records the source chunk of each window.
_REPARTITIONED_BLOCKS_SCHEMA = f"{_BLOCKS_SCHEMA}, chunks array<long>"


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 35, fan_out: int = FAN_OUT
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that occurs more than once in the corpus.

    All occurrences are removed, including the first, and repeats within a document count. Returns the
    input with the remaining ``text``, ``n_words`` before removal, ``n_removed`` and ``removed_spans``
    (zero-based word indices, ``stop`` exclusive). Whitespace following a removed word is also removed.
    ``fan_out`` affects only the shuffles, not the result.

    Texts that are null, empty or shorter than a window are unchanged. Duplicate rows count as repeats too.
    """
    docs = materialize_if_derived(docs)
    with staging_scope(docs.sparkSession) as materialize_result:
        spans = materialize_result(
            find_repeated_spans(select_keyed_texts(docs), window_words, fan_out)
        )
    result_schema = (
        f"text string, n_words long, n_removed long, removed_spans {_SPANS_TYPE}"
    )
    empty_spans = array().cast(_SPANS_TYPE)
    return join_document_results(
        docs,
        spans,
        lambda result: map_texts(
            _remove_spans,
            result_schema,
            col("text"),
            coalesce(result["spans"], empty_spans),
        ),
    )


def find_repeated_spans(
    texts: DataFrame, window_words: int, fan_out: int = FAN_OUT
) -> DataFrame:
    """Return the maximal ``spans`` of repeated windows for each ``doc`` that has any."""
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        math.ceil(text_bytes / TEXT_BYTES_PER_BUCKET),
        MIN_BUCKETS_PER_TASK * get_shuffle_partitions(texts),
    )
    num_splits = math.ceil(num_buckets / fan_out)
    blocks = texts.mapInArrow(
        partial(
            _partition_windows, width=window_words, buckets=min(num_buckets, fan_out)
        ),
        _BLOCKS_SCHEMA,
    )
    if num_splits == 1:
        duplicates = blocks.groupBy("bucket").applyInArrow(
            _find_bucket_duplicates, _REPEATS_SCHEMA
        )
    else:
        salted_groups = blocks.groupBy(
            "bucket", pmod(xxhash64("chunk"), lit(num_splits))
        )
        repartitioned = salted_groups.applyInArrow(
            lambda group: _repartition_bucket(group, num_splits),
            _REPARTITIONED_BLOCKS_SCHEMA,
        )
        duplicates = repartitioned.groupBy("bucket").applyInArrow(
            _find_sub_bucket_duplicates, _REPEATS_SCHEMA
        )
    spans = duplicates.groupBy("chunk").applyInArrow(
        lambda chunk: _merge_windows(chunk, window_words),
        f"doc {DOCUMENT_KEY_TYPE}, spans {_SPANS_TYPE}",
    )
    return spans.dropDuplicates(["doc"])


def _partition_windows(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a batch per chunk: a metadata row with its documents and local duplicates, followed by its blocks."""
    for chunk_id, batch in enumerate(
        split_batches(batches, CHUNK_BYTES), start=TaskContext.get().partitionId() << 32
    ):
        words = Words.verbatim(batch["text"])
        word_hashes, (positions, _) = words.hashes(), words.windows(width)
        hashes = window_hashes(word_hashes, positions, width).view(np.int64)
        is_duplicate, is_representative = find_duplicates(hashes)
        local_duplicates = positions[is_duplicate]
        positions = positions[is_representative]
        hashes = hashes[is_representative]

        bucket_ids = (
            window_hashes(word_hashes, positions, width, SECOND_BASE)
            % np.uint64(buckets)
        ).view(np.int64)
        order = np.argsort(bucket_ids)
        nonempty_buckets, block_sizes = np.unique(bucket_ids, return_counts=True)
        doc_counts = np.append(len(batch), np.zeros_like(block_sizes))
        all_positions = np.append(local_duplicates, positions[order]).astype(np.int32)
        yield pa.record_batch(
            {
                "bucket": np.append(-1 - chunk_id, nonempty_buckets),
                "hashes": list_array(hashes[order], np.append(0, block_sizes)),
                "chunk": np.full(len(doc_counts), chunk_id),
                "places": list_array(
                    all_positions, np.append(len(local_duplicates), block_sizes)
                ),
                "docs": list_array(batch["doc"], doc_counts),
                "doc_words": list_array(words.counts, doc_counts),
            }
        )


def _find_bucket_duplicates(blocks: pa.Table) -> pa.Table:
    """Filter each block to the positions of windows that also occur in another block."""
    projected = blocks.drop_columns(["bucket", "hashes"])
    if blocks["bucket"][0].as_py() < 0:
        return projected
    positions = blocks["places"].combine_chunks()
    is_duplicate, _ = find_duplicates(_flatten_column(blocks, "hashes"))
    counts = np.bincount(
        positions.value_parent_indices().to_numpy()[is_duplicate], minlength=len(blocks)
    )
    duplicate_positions = list_array(positions.flatten().filter(is_duplicate), counts)
    return projected.set_column(
        projected.column_names.index("places"), "places", duplicate_positions
    ).filter(counts > 0)


def _repartition_bucket(blocks: pa.Table, num_splits: int) -> pa.Table:
    """Route duplicates within part of a bucket to their source chunks, and one window per hash to a sub-bucket."""
    bucket_id = blocks["bucket"][0].as_py()
    blocks = blocks.append_column("chunks", pa.nulls(len(blocks), pa.list_(pa.int64())))
    if bucket_id < 0:
        return blocks
    hashes = _flatten_column(blocks, "hashes")
    positions = _flatten_column(blocks, "places")
    chunk_ids = np.repeat(
        blocks["chunk"].to_numpy(), pc.list_value_length(blocks["places"]).to_numpy()
    )
    is_duplicate, is_representative = find_duplicates(hashes)
    duplicates = _group_windows_by_key(
        "chunk", chunk_ids, is_duplicate, places=positions
    )
    duplicates = duplicates.append_column(
        "bucket", pc.subtract(-1, duplicates["chunk"])
    )
    sub_bucket_blocks = _group_windows_by_key(
        "bucket",
        bucket_id * num_splits + hashes % num_splits,
        is_representative,
        hashes=hashes,
        places=positions,
        chunks=chunk_ids,
    )
    return _concat_with_schema(blocks, duplicates, sub_bucket_blocks)


def _find_sub_bucket_duplicates(blocks: pa.Table) -> pa.Table:
    """Return the positions of duplicate windows in a sub-bucket, grouped by source chunk."""
    projected = blocks.drop_columns(["bucket", "hashes", "chunks"])
    if blocks["bucket"][0].as_py() < 0:
        return projected
    is_duplicate, _ = find_duplicates(_flatten_column(blocks, "hashes"))
    duplicates = _group_windows_by_key(
        "chunk",
        _flatten_column(blocks, "chunks"),
        is_duplicate,
        places=_flatten_column(blocks, "places"),
    )
    return _concat_with_schema(projected, duplicates)


def _flatten_column(blocks: pa.Table, col_name: str) -> np.ndarray:
    return blocks[col_name].combine_chunks().flatten().to_numpy()


def _group_windows_by_key(
    key_col: str, keys: np.ndarray, mask: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Group the windows selected by ``mask`` into one row per key, collecting each column into a list."""
    order = np.flatnonzero(mask)[np.argsort(keys[mask])]
    unique_keys, sizes = np.unique(keys[order], return_counts=True)
    return pa.table(
        {
            key_col: unique_keys,
            **{
                name: list_array(values[order], sizes)
                for name, values in columns.items()
            },
        }
    )


def _concat_with_schema(template: pa.Table, *tables: pa.Table) -> pa.Table:
    """Concatenate tables using the schema of ``template``, filling missing columns with nulls."""
    return pa.concat_tables(
        [template.schema.empty_table(), *tables], promote_options="default"
    )


def _merge_windows(chunk: pa.Table, width: int) -> pa.Table:
    """Merge overlapping or adjacent duplicate windows into spans for each document."""
    positions, docs, word_counts = (
        chunk[name].combine_chunks().flatten()
        for name in ("places", "docs", "doc_words")
    )
    positions = sorted_unique(positions.to_numpy())
    doc_offsets = counts_to_offsets(word_counts.to_numpy())
    doc_indices = np.searchsorted(doc_offsets, positions, side="right") - 1
    is_span_start = run_starts(doc_indices) | (np.diff(positions, prepend=0) > width)
    positions_in_doc = positions - doc_offsets[doc_indices]
    spans = pa.StructArray.from_arrays(
        [
            positions_in_doc[is_span_start],
            positions_in_doc[np.roll(is_span_start, -1)] + width,
        ],
        ["start", "stop"],
    )
    affected_indices, span_counts = np.unique(
        doc_indices[is_span_start], return_counts=True
    )
    return pa.table(
        {"doc": docs.take(affected_indices), "spans": list_array(spans, span_counts)}
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> dict:
    words = Words.verbatim(texts)
    cleaned_texts = texts.to_pylist()
    removed_counts = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(spans.value_lengths().to_numpy()):
        bounds = np.column_stack(
            [field.to_numpy() for field in spans[row].values.flatten()]
        )
        text_end = words.text_starts[row + 1] - 1
        word_starts = np.append(
            words.starts[words.firsts[row] : words.firsts[row + 1]], text_end
        )
        byte_ranges = list(
            pairwise([words.text_starts[row], *word_starts[bounds.ravel()], text_end])
        )
        cleaned_texts[row] = b"".join(
            words.data[start:stop] for start, stop in byte_ranges[::2]
        ).decode()
        removed_counts[row] = np.diff(bounds).sum()
    return {
        "text": pa.array(cleaned_texts, texts.type),
        "n_words": words.counts,
        "n_removed": removed_counts,
        "removed_spans": spans,
    }
