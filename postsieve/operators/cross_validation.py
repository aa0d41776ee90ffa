"""K-fold cross-validation of linear classifier hyperparameters, training all models together.

Each shard contains rows from a single fold and is skipped by the models that hold that fold out.
Rows are therefore shuffled once and never duplicated, regardless of the number of trials and folds.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, get, lit, pmod, xxhash64

from postsieve.functions.arrow import group_consecutive_rows, to_matrix
from postsieve.functions.ragged import get_run_offsets
from postsieve.operators.batches import Batch, staged_batches
from postsieve.operators.features import StoredVectors
from postsieve.operators.linear import ALGOS, UPDATE_RULES, SHARD_ROWS
from postsieve.operators.partials import sum_over_partitions
from postsieve.sources.local import create_local_df

# Hyperparameter grid: SVM L2 penalty, PA-I maximum step size and perceptron learning rate.
SETTINGS = {
    "svm": (0.00001, 0.0001, 0.001, 0.01),
    "passive_aggressive": (0.001, 0.01, 0.1, 1.0),
    "perceptron": (1.0,),
}
FOLDS = 5
# Maximum number of shards a task holds in memory at once, each with a copy of every model.
BLOCK_SHARDS = 64
RESULT_SCHEMA = (
    "algo string, setting double, fold int, rows_seen bigint, weights array<double>, "
    "intercept double, n bigint, correct bigint, chosen boolean"
)


def cross_validate(
    examples: DataFrame,
    width: int,
    settings: Mapping[str, Sequence[float]] = SETTINGS,
    folds: int = FOLDS,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return one row per algorithm, setting and held-out fold, with the model and its test results.

    Examples need a unique ``row_id`` (the fold is ``row_id % folds``), a ``batch_no``, a finite
    ``feature`` and a 0/1 ``label``. Models start at zero and train for one epoch in batch order.
    Each algorithm's ``chosen`` setting has the most ``correct`` predictions; ties go to the lowest.
    """
    trials = [
        (algo, float(value))
        for algo in settings
        for value in sorted(set(settings[algo]))
    ]
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    if not trials or not all(algo in ALGOS and value > 0 for algo, value in trials):
        raise ValueError(f"Give positive settings for any of {', '.join(ALGOS)}.")
    rows = examples.select(
        col("batch_no").cast("bigint").alias("batch"),
        pmod("row_id", lit(folds)).cast("int").alias("fold"),
        xxhash64("row_id").alias("place"),
        "feature",
        "label",
    )
    models = _FoldModels.untrained(trials, folds, width)
    with staged_batches(rows) as queue:
        fold_sizes = defaultdict(lambda: np.zeros(folds, np.int64))
        for key, fold, count in (
            queue.all_rows().groupBy("batch", "fold").count().collect()
        ):
            fold_sizes[key][fold] = count
        with queue.as_vectors(queue.keys, StoredVectors(width)) as batches:
            for batch in batches:
                models = models.after(batch, fold_sizes[batch.key], shard_rows)
        correct = models.count_correct(queue.all_rows())
    results = models.describe(
        sum(fold_sizes.values(), np.zeros(folds, np.int64)), correct
    )
    return create_local_df(examples.sparkSession, results, RESULT_SCHEMA)


@dataclass(frozen=True, eq=False)
class _FoldModels:
    """One model per trial and held-out fold. ``states[trial, fold]`` is its weights and intercept."""

    trials: list[tuple[str, float]]
    states: np.ndarray
    rows_seen: np.ndarray
    steps: np.ndarray

    @classmethod
    def untrained(cls, trials: list[tuple[str, float]], folds: int, width: int) -> Self:
        states = np.zeros((len(trials), folds, width + 1))
        return cls(trials, states, np.zeros(folds, np.int64), np.zeros(folds))

    def after(self, batch: Batch, fold_sizes: np.ndarray, shard_rows: int) -> Self:
        """Return the models after training on ``batch``, which has ``fold_sizes`` rows per fold."""
        folds = len(fold_sizes)
        n_shards = -(-fold_sizes // shard_rows)
        shard = pmod("place", get(lit(n_shards), "fold"))
        block = floor(shard / BLOCK_SHARDS) * folds + col("fold")
        sharded = batch.rows.withColumns({"shard": shard, "block": block})
        partitioned = (
            sharded.repartition(batch.tasks, "block") if batch.tasks > 1 else sharded
        )

        def accumulate_states(
            batches: Iterator[pa.RecordBatch], totals: np.ndarray
        ) -> None:
            for block_batches in group_consecutive_rows(batches, "block"):
                rows = pa.concat_batches(list(block_batches))
                other_folds = np.arange(folds) != rows["fold"][0].as_py()
                totals[:, other_folds] += self._summed_passes(rows, other_folds)

        ordered = partitioned.sortWithinPartitions("block", "shard", "place")
        totals = sum_over_partitions(
            ordered, accumulate_states, self.states.shape, batch.tasks
        )
        train_sizes = fold_sizes.sum() - fold_sizes
        means = totals / np.maximum(train_sizes, 1)[:, None]
        return replace(
            self,
            states=np.where(train_sizes[:, None] > 0, means, self.states),
            rows_seen=self.rows_seen + train_sizes,
            steps=self.steps + train_sizes / np.maximum(n_shards.sum() - n_shards, 1),
        )

    def count_correct(self, rows: DataFrame) -> np.ndarray:
        """Count each model's correct predictions on its held-out fold, by trial and fold."""
        weights = self.states[..., :-1]
        intercepts = self.states[..., -1]

        def accumulate_correct(
            batches: Iterator[pa.RecordBatch], totals: np.ndarray
        ) -> None:
            for batch in batches:
                vectors = to_matrix(batch["feature"], weights.shape[-1])
                folds = batch["fold"].to_numpy()
                is_spam = batch["label"].to_numpy() == 1
                for fold in np.unique(folds):
                    scores = (
                        vectors[folds == fold] @ weights[:, fold].T
                        + intercepts[:, fold]
                    )
                    totals[:, fold] += np.sum(
                        (scores > 0) == is_spam[folds == fold, None], axis=0
                    )

        examples = rows.select("fold", "feature", "label")
        return sum_over_partitions(
            examples, accumulate_correct, intercepts.shape
        ).astype(np.int64)

    def describe(self, fold_sizes: np.ndarray, correct: np.ndarray) -> list[dict]:
        """Build the result rows from the fold sizes and the ``correct`` prediction counts."""
        best_settings = {}
        for trial in np.argsort(-correct.sum(axis=1), kind="stable"):
            best_settings.setdefault(*self.trials[trial])
        return [
            {
                "algo": algo,
                "setting": setting,
                "fold": fold,
                "rows_seen": self.rows_seen[fold],
                "weights": state[:-1],
                "intercept": state[-1],
                "n": fold_sizes[fold],
                "correct": correct[trial, fold],
                "chosen": setting == best_settings[algo],
            }
            for trial, (algo, setting) in enumerate(self.trials)
            for fold, state in enumerate(self.states[trial])
        ]

    def _summed_passes(self, rows: pa.RecordBatch, folds: np.ndarray) -> np.ndarray:
        """Train the models for ``folds`` per shard and sum their states, weighted by shard size."""
        offsets = get_run_offsets(rows["shard"].to_numpy())
        longest_first = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[longest_first]
        lengths = np.diff(offsets)[longest_first]
        vectors = to_matrix(rows["feature"], self.states.shape[-1] - 1)
        squared_norms = np.square(vectors).sum(axis=1, keepdims=True)
        signs = 2 * rows["label"].to_numpy()[:, None] - 1
        signed_vectors = np.hstack([signs * vectors, signs])

        states = np.repeat(self.states[:, folds][:, None], len(lengths), axis=1)
        for k in range(lengths[0]):
            row_idx = starts[lengths > k] + k
            t = self.steps[folds] + k + 1
            for (algo, setting), active in zip(
                self.trials, states[:, : len(row_idx)], strict=True
            ):
                margins = np.einsum("sfd,sd->sf", active, signed_vectors[row_idx])
                decay, step_sizes = UPDATE_RULES[algo](
                    margins, squared_norms[row_idx], t, setting
                )
                active[..., :-1] *= np.reshape(decay, (-1, 1))
                active += step_sizes[..., None] * signed_vectors[row_idx, None]
        return np.einsum("s,tsfd->tfd", lengths, states)
