"""Read and write a corpus as range-coded token ids, sorted by ascending ``doc_id``.

The files contain *blocks* of whole documents. Each block is encoded with a fresh model and has its
own checksums, so blocks can be read in parallel and corruption is isolated to a single block. They
are stored in Parquet so that Spark can commit them on any file system. Each block is one row:

``part``, ``part_start``
    The range partition that wrote the block, and the block's token offset within that partition.
``n_ids``, ``doc_ids``, ``lengths``
    The block's token count, its document ids, and the token count of each document.
``payload``, ``checksum``
    The output of :mod:`postsieve.llm.range_coder`, and a CRC-32 of all the other fields.
"""

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from postsieve.functions.ragged import lengths_to_offsets
from postsieve.llm.arrays import iter_text_chunks, to_binary
from postsieve.llm.range_coder import CorruptBlockError, decode, encode
from postsieve.llm.tokens import broadcast_encoder, prepare_for_tokenization

BLOCK_IDS = 3_000_000
BLOCKS_SCHEMA = (
    "part bigint, part_start bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "payload binary, checksum bigint"
)
DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
# Each row holds megabytes of incompressible data, so skip compression and keep few rows per group.
PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    docs: DataFrame,
    path: str,
    *,
    end_id: int,
    tokenizer_path: str | None = None,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Write each document's token ids, terminated by ``end_id``, to a new directory at ``path``.

    A block is flushed soon after it reaches ``block_ids`` tokens, always on a document boundary. A
    null or empty text produces only ``end_id``. Rows with a null ``doc_id`` sort first, ties are
    broken by a hash of the text, and duplicate rows are preserved. Empty input produces a directory
    with no blocks.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, end_id, tokenizer_path)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _BlockBuffer(TaskContext.get().partitionId())
        for chunk in iter_text_chunks(batches):
            block.add(chunk["doc_id"], *get_encoder().encode(chunk["text"]))
            if block.n_ids >= block_ids:
                yield block.close()
        if block.n_ids:
            yield block.close()

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        prepare_for_tokenization(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    sorted_docs.mapInArrow(encode_blocks, BLOCKS_SCHEMA).write.options(
        **PARQUET_OPTIONS
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. Reading a corrupt block fails the job.
    """
    blocks = spark.read.schema(BLOCKS_SCHEMA).parquet(path)
    # One row per writer task.
    part_sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    offset = F.sum("n").over(Window.orderBy("part")) - col("n")
    with_offsets = blocks.join(
        broadcast(part_sizes.select("part", offset.alias("before_part"))), "part"
    )

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield _block_to_documents(*batch.slice(row, 1).to_pylist())

    return with_offsets.mapInArrow(decode_blocks, DOCUMENTS_SCHEMA)


class _BlockBuffer:
    """Buffers a partition's documents until they are flushed as a block."""

    def __init__(self, part: int):
        self._part = part
        self._part_start = 0
        self.n_ids = 0
        self._doc_ids = []
        self._lengths = []
        self._ids = []

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        self._doc_ids += doc_ids.to_pylist()
        self._lengths += np.diff(offsets).tolist()
        self._ids.append(ids)
        self.n_ids += len(ids)

    def close(self) -> pa.RecordBatch:
        """Return the buffered documents as one row and reset for the partition's next block."""
        block = {
            "part": self._part,
            "part_start": self._part_start,
            "n_ids": self.n_ids,
            "doc_ids": self._doc_ids,
            "lengths": self._lengths,
            "payload": encode(np.concatenate(self._ids)),
        }
        self._part_start, self.n_ids = self._part_start + self.n_ids, 0
        self._doc_ids, self._lengths, self._ids = [], [], []
        columns = {name: [value] for name, value in block.items()}
        columns["doc_ids"] = pa.array(columns["doc_ids"], pa.list_(pa.int64()))
        return pa.record_batch(columns | {"checksum": [_checksum(block)]})


def _checksum(block: dict) -> int:
    metadata = [
        block[name] for name in ("part", "part_start", "n_ids", "doc_ids", "lengths")
    ]
    return zlib.crc32(block["payload"], zlib.crc32(json.dumps(metadata).encode()))


def _block_to_documents(block: dict) -> pa.RecordBatch:
    if _checksum(block) != block["checksum"]:
        raise CorruptBlockError(
            f"Part {block['part']} is damaged from id {block['part_start']} on."
        )
    offsets = lengths_to_offsets(np.array(block["lengths"]))
    return pa.record_batch(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "start": block["before_part"] + block["part_start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary(decode(block["payload"]), offsets),
        }
    )
