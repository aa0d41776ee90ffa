"""Best-fit packing of documents into training sequences (Ding et al., 2024).

Chunks of equal length are interchangeable, so best-fit decreasing is planned on the length
histogram (Krell et al., 2021). The plan's size depends only on the capacity. Chunks are then
assigned to the planned slots by joining on length and rank within that length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from postsieve.functions.ragged import lengths_to_offsets, get_parent_indices
from postsieve.llm.arrays import iter_text_chunks, to_binary
from postsieve.llm.positions import expand_runs, with_position
from postsieve.llm.rows import pack_row_struct, row_number, unpack_row_struct
from postsieve.llm.tokens import broadcast_encoder, prepare_for_tokenization
from postsieve.sources.local import collect_at_most, create_local_df
from postsieve.sources.workspace import Scratch, materialize

CAPACITY = 1024
CHUNKS_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class Placement(NamedTuple):
    """An assignment of ``count`` chunks of one ``length``, starting at ``first_rank``, to
    consecutive sequences. Each receives ``per_sequence`` chunks, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def chunk_documents(
    docs: DataFrame,
    *,
    end_id: int,
    capacity: int = CAPACITY,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize documents, append ``end_id``, and split into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset within the
    document), ``length`` and ``ids``. Only a document's first chunk can be shorter than
    ``capacity``. A null or empty text yields only ``end_id``. Each row is treated as a separate
    document, regardless of its ``doc_id``.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, end_id, tokenizer_path)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches):
            yield _build_chunk_batch(
                batch["doc_id"], *get_encoder().encode(batch["text"]), capacity
            )

    return prepare_for_tokenization(docs).mapInArrow(tokenize_and_chunk, CHUNKS_SCHEMA)


def pack_chunks(chunks_df: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    ``chunks_df`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other
    columns pass through and are shuffled once. Chunks of equal length are placed in ``doc_id`` and
    ``piece`` order. Duplicate rows each get their own slot, and empty input yields no sequences.
    """
    materialized_df = materialize(
        pack_row_struct(chunks_df, row_number(), "doc_id", "piece", "length")
    )
    histogram = dict(
        collect_at_most(
            materialized_df.groupBy("length").count(), capacity, "piece lengths"
        )
    )
    slots_df = _expand_placements(
        chunks_df.sparkSession, plan_best_fit(histogram, capacity)
    )
    with Scratch() as scratch:
        ranked_df = _rank_within_length(materialized_df.drop("row"), histogram, scratch)
        assignments_df = materialize(
            ranked_df.join(slots_df, ["length", "rank"]).drop("length", "rank")
        )
    packed_df = materialized_df.join(assignments_df.hint("merge"), "row_no")
    return unpack_row_struct(
        packed_df, sequence_id=col("sequence_id"), offset=col("offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences_df.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Plan best-fit decreasing bin packing for ``histogram[length]`` chunks of each length.

    This is equivalent to placing chunks one at a time, but updates whole ranges of equally filled
    sequences at once. Each length creates at most two new ranges.
    """
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"Piece lengths must be from 1 to {capacity}.")
    # Ranges are (free space, first sequence, sequence count); one sequence per chunk is enough.
    open_ranges = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        num_placed = 0
        while num_placed < count:
            free_space, first_sequence, num_available = open_ranges.pop(
                bisect_left(open_ranges, (length,))
            )
            per_sequence = min(free_space // length, count - num_placed)
            num_used = min(num_available, (count - num_placed) // per_sequence)
            plan.append(
                Placement(
                    length,
                    num_placed,
                    num_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            num_placed += num_used * per_sequence
            insort(
                open_ranges,
                (free_space - per_sequence * length, first_sequence, num_used),
            )
            if num_used < num_available:
                insort(
                    open_ranges,
                    (free_space, first_sequence + num_used, num_available - num_used),
                )
    return plan


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_offsets = lengths_to_offsets(-(-np.diff(doc_offsets) // capacity))
    doc_indices = get_parent_indices(chunk_offsets)
    chunk_indices = np.arange(chunk_offsets[-1])
    distance_to_end = (chunk_offsets[doc_indices + 1] - chunk_indices) * capacity
    token_offsets = np.append(
        np.maximum(
            doc_offsets[doc_indices + 1] - distance_to_end, doc_offsets[doc_indices]
        ),
        len(token_ids),
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": (chunk_indices - chunk_offsets[doc_indices]).astype(np.int32),
            "start": token_offsets[:-1] - doc_offsets[doc_indices],
            "length": np.diff(token_offsets),
            "ids": to_binary(token_ids, token_offsets),
        }
    )


def _expand_placements(spark: SparkSession, plan: list[Placement]) -> DataFrame:
    schema = ", ".join(f"{name} bigint" for name in Placement._fields)
    placements_df = create_local_df(
        spark, [placement._asdict() for placement in plan], schema
    )
    return expand_runs(placements_df).selectExpr(
        "length",
        "first_rank + nth AS rank",
        "first_sequence + nth DIV per_sequence AS sequence_id",
        "first_offset + nth % per_sequence * length AS offset",
    )


def _rank_within_length(
    chunks_df: DataFrame, histogram: Mapping[int, int], scratch: Scratch
) -> DataFrame:
    lengths = sorted(histogram)
    offsets = lengths_to_offsets(np.array([histogram[length] for length in lengths]))[
        :-1
    ].tolist()
    offset_rows = [
        {"length": n, "shorter": offset}
        for n, offset in zip(lengths, offsets, strict=True)
    ]
    offsets_df = create_local_df(
        chunks_df.sparkSession, offset_rows, "length bigint, shorter bigint"
    )
    indexed_df = with_position(
        chunks_df, ["length", "doc_id", "piece", "row_no"], scratch
    )
    return indexed_df.join(broadcast(offsets_df), "length").selectExpr(
        "row_no", "length", "position - shorter AS rank"
    )
