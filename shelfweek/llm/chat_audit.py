"""Checksums of formatted conversations, computed from the output alone, for reconciliation with the source."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    sha2,
    size,
    transform,
)

from shelfweek.executors import register_pickle_by_value
from shelfweek.llm.chat import parse_turns, extract_trained_text

register_pickle_by_value(__name__)


def audit_formatting(conversations: DataFrame) -> DataFrame:
    """Summarize the output of ``format_conversations`` as one row per conversation, across all of its parts.

    Returns ``n_turns``, a SHA-256 over all roles and texts (each followed by a line feed), the length
    and SHA-256 of the text selected by the loss mask, and ``formatted_chars``.

    SHA-256 digests cannot be merged, so parts are parsed in separate tasks and then streamed
    in order through a single hasher, which never buffers the whole conversation.
    """
    turns = col("turns")
    serialized_turns = transform(
        turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parsed = conversations.withColumn("turns", parse_turns(col("formatted"))).select(
        "conv_id",
        "part",
        "n_parts",
        size(turns).cast("long").alias("n_turns"),
        array_join(serialized_turns, "").alias("listed"),
        extract_trained_text(col("segments"), col("loss_mask")).alias("trained"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    single_part_audit = parsed.filter(col("n_parts") == 1).select(
        "conv_id",
        "n_turns",
        sha2("listed", 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    parts = (
        parsed.filter(col("n_parts") > 1)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part_audit.union(
        parts.mapInArrow(
            _hash_conversation_parts, single_part_audit.schema.toNullable()
        )
    )


def _hash_conversation_parts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    keyed_parts = (
        pair for batch in batches for pair in zip(batch["conv_id"], batch.to_pylist())
    )
    for conv_id, parts in groupby(keyed_parts, itemgetter(0)):
        turns_hasher = hashlib.sha256()
        loss_hasher = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, part in parts:
            turns_hasher.update(part["listed"].encode())
            loss_hasher.update(part["trained"].encode())
            n_turns += part["n_turns"]
            loss_chars += len(part["trained"])
            formatted_chars += part["formatted_chars"]
        yield pa.record_batch(
            {
                "conv_id": pa.repeat(conv_id, 1),
                "n_turns": [n_turns],
                "turns_sha256": [turns_hasher.hexdigest()],
                "loss_chars": [loss_chars],
                "loss_sha256": [loss_hasher.hexdigest()],
                "formatted_chars": [formatted_chars],
            }
        )
