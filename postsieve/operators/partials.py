"""Summing one fixed-size array over all partitions: the step behind every model update."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_COLLECTED_NUMBERS = 4_000_000


def sum_over_partitions(
    rows: DataFrame,
    accumulate: Callable[[Iterator[pa.RecordBatch], np.ndarray], None],
    shape: tuple[int, ...],
    tasks: int | None = None,
) -> np.ndarray:
    """Let ``accumulate`` fill a zeroed array of ``shape`` from each partition, and add them up.

    The arrays are added by an aggregation, so only one of them is collected. With ``tasks`` given,
    the rows are read in at most that many tasks, and if all their arrays together are small they
    are collected as they are, which saves a stage.
    """
    size = int(np.prod(shape))

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        accumulate(batches, total.reshape(shape))
        filled = np.flatnonzero(total)
        yield pa.record_batch(
            {"position": filled.astype(np.int32), "value": total[filled]}
        )

    parts = (rows.coalesce(tasks) if tasks else rows).mapInArrow(
        summarize, "position int, value double"
    )
    if not tasks or tasks * size > MAX_COLLECTED_NUMBERS:
        parts = parts.groupBy("position").agg(F.sum("value").alias("value"))
    collected = parts.toArrow()
    total = np.zeros(size)
    np.add.at(total, collected["position"].to_numpy(), collected["value"].to_numpy())
    return total.reshape(shape)
