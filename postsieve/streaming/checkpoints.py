"""Track which streaming checkpoints write to an output directory.

Outputs are committed by batch ID, but Spark restarts batch IDs at 0 for every new checkpoint. To
avoid collisions, each checkpoint gets a unique ID, is registered in the output directory, and is
assigned its own range of batch IDs.
"""

import json
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from postsieve.sources.files import FileSystem

BATCH_IDS_PER_CHECKPOINT = 10**10
_BATCH_LOGS = ("offsets", "commits")


def register_checkpoint(
    spark: SparkSession,
    checkpoint_dir: str,
    output_dir: str,
    allow_new_checkpoint: bool,
) -> int:
    """Register the checkpoint with ``output_dir`` and return its first batch ID.

    A new checkpoint can replace the current one only if ``allow_new_checkpoint`` is set. A
    checkpoint that has already been replaced is always rejected.
    """
    checkpoint_id = _get_or_create_checkpoint_id(spark, checkpoint_dir)
    fs = FileSystem(spark, output_dir)
    entries = (
        posixpath.basename(path) for path in fs.glob(output_dir, "_fed_by/[0-9]*-*")
    )
    registry = {
        entry_id: int(index)
        for index, entry_id in (entry.split("-") for entry in entries)
    }
    if checkpoint_id not in registry and (allow_new_checkpoint or not registry):
        fs.create(f"{output_dir}/_fed_by/{len(registry)}-{checkpoint_id}")
        registry[checkpoint_id] = len(registry)
    if registry.get(checkpoint_id) != len(registry) - 1:
        raise ValueError(
            f"{output_dir} was last filled through another checkpoint than {checkpoint_dir}. "
            "Resume with that one, or start again in a new output folder."
        )
    return registry[checkpoint_id] * BATCH_IDS_PER_CHECKPOINT


def is_same_checkpoint(batch_id: int, other_batch_id: int) -> bool:
    """Return whether two batch IDs belong to the same checkpoint."""
    return (
        batch_id // BATCH_IDS_PER_CHECKPOINT
        == other_batch_id // BATCH_IDS_PER_CHECKPOINT
    )


def has_committed(
    spark: SparkSession, location: str, expected_files: Iterable[str]
) -> bool:
    """Return whether every micro-batch started in the checkpoint at ``location`` is committed and
    all ``expected_files`` have been processed.

    Only the checkpoint logs distinguish a stopped query from one that exhausted its source.
    """
    fs = FileSystem(spark, location)
    last_started, last_committed = (
        max(_list_log_entries(fs, f"{location}/{name}"), default=-1)
        for name in _BATCH_LOGS
    )
    pending_paths = {urlsplit(file).path for file in expected_files}
    if pending_paths and last_committed >= 0:
        # An offset log entry has a version line, a metadata line, then one line per source.
        for source_index, offset in enumerate(
            fs.read_lines(f"{location}/offsets/{last_committed}")[2:]
        ):
            log_offset = -1 if offset == "-" else json.loads(offset)["logOffset"]
            pending_paths.difference_update(
                _iter_processed_files(
                    fs, f"{location}/sources/{source_index}", log_offset
                )
            )
    return last_started == last_committed and not pending_paths


def _iter_processed_files(
    fs: FileSystem, source_log_dir: str, last_offset: int
) -> Iterator[str]:
    entries = _list_log_entries(fs, source_log_dir)
    for offset in range(last_offset, -1, -1):
        for line in fs.read_lines(entries[offset])[1:]:
            yield urlsplit(json.loads(line)["path"]).path
        if entries[offset].endswith(".compact"):
            return


def _list_log_entries(fs: FileSystem, log_dir: str) -> dict[int, str]:
    """Return the entry paths of a Spark streaming metadata log, keyed by batch ID."""
    paths_by_name = {
        posixpath.basename(path): path for path in fs.glob(log_dir, "[0-9]*")
    }
    return {
        int(name.removesuffix(".compact")): path for name, path in paths_by_name.items()
    }


def _get_or_create_checkpoint_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """Return a random ID stored in the checkpoint, so a recreated checkpoint gets a new ID."""
    fs = FileSystem(spark, checkpoint_dir)
    if not fs.glob(checkpoint_dir, "name-*"):
        fs.create(f"{checkpoint_dir}/name-{uuid.uuid4().hex}")
    return fs.glob(checkpoint_dir, "name-*")[0].rpartition("-")[2]
