"""Distributed incremental training of linear classifiers, one batch at a time.

Each row's update depends on the previous one, so a batch is split into *shards*. Every shard trains
a copy of the current model for one pass, and the results are averaged, weighted by row count
(iterative parameter mixing: McDonald, Hall and Mann, 2010; Zinkevich et al., 2010). Sharding and
ordering depend only on the data, so the model is independent of Spark's partitioning.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, lit, pmod

from postsieve.functions.ragged import get_run_offsets
from postsieve.operators.features import Features, require_width
from postsieve.operators.partials import sum_over_partitions
from postsieve.operators.shard_weights import wrap_feature_rows

# The SVM's L2 penalty and PA-I's maximum step size.
L2_PENALTY = 0.0001
AGGRESSIVENESS = 1.0

SHARD_ROWS = 128

Step = tuple[float, np.ndarray]


def svm_learning_rate(t: float, penalty: float = L2_PENALTY) -> float:
    """Return the rate at step ``t``, decaying as 1/t from ``penalty ** -0.25`` (Bottou, 2012)."""
    t0 = max(round(penalty**-0.75), 2)
    return 1 / penalty / (t0 + t - 1)


def _hinge_step(
    margins: np.ndarray,
    squared_lengths: np.ndarray,
    t: float,
    penalty: float = L2_PENALTY,
) -> Step:
    """Compute a stochastic gradient descent update for the hinge loss."""
    learning_rate = svm_learning_rate(t, penalty)
    return 1 - penalty * learning_rate, learning_rate * (margins <= 1)


def _perceptron_step(
    margins: np.ndarray, squared_lengths: np.ndarray, t: float, step: float = 1.0
) -> Step:
    """Compute a fixed-size update for each misclassified example (Rosenblatt, 1958)."""
    return 1.0, step * (margins <= 0)


def _passive_aggressive_step(
    margins: np.ndarray,
    squared_lengths: np.ndarray,
    t: float,
    cap: float = AGGRESSIVENESS,
) -> Step:
    """Compute the step that restores a unit margin, up to ``cap`` (PA-I: Crammer et al., 2006)."""
    hinge_loss = (1 - margins) * ((margins < 1) & (squared_lengths > 0))
    return 1.0, np.minimum(hinge_loss / (squared_lengths + (squared_lengths == 0)), cap)


# Each rule takes the margins and squared norms of the shards' rows at step t, and returns the
# weight decay factor and each shard's step size. For a single shard, the inputs and outputs
# are scalars.
UPDATE_RULES = {
    "svm": _hinge_step,
    "perceptron": _perceptron_step,
    "passive_aggressive": _passive_aggressive_step,
}
ALGOS = tuple(UPDATE_RULES)


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A classifier with score ``dot(weights, vector) + intercept``; a positive score means spam.

    ``steps`` counts sequential updates, so parallel updates across shards count once. It increases
    monotonically, drives the SVM's learning rate schedule and defaults to ``rows_seen``.
    """

    algo: str
    weights: np.ndarray
    intercept: float = 0.0
    rows_seen: int = 0
    save_id: int | None = None
    steps: float | None = None

    def __post_init__(self):
        if self.steps is None:
            object.__setattr__(self, "steps", float(self.rows_seen))

    @classmethod
    def untrained(cls, algo: str, dim: int) -> "LinearModel":
        if algo not in UPDATE_RULES:
            raise ValueError(
                f"Unknown learner {algo!r}; choose from {', '.join(ALGOS)}."
            )
        return cls(algo, np.zeros(dim))

    @classmethod
    def from_row(cls, row: Row) -> "LinearModel":
        """Deserialize a model, raising ``ValueError`` if its weight count differs from ``dim``."""
        if len(row.weights) != row.dim:
            raise ValueError(
                f"The {row.algo} model is {len(row.weights)} wide, not {row.dim}."
            )
        weights = np.array(row.weights, dtype=np.float64)
        optional_fields = map(row.asDict().get, ("save_id", "steps"))
        return cls(row.algo, weights, row.intercept, row.rows_seen, *optional_fields)

    def as_row(self) -> dict:
        """Serialize to the format read by :meth:`from_row`."""
        return vars(self) | {"dim": self.dim}

    @property
    def dim(self) -> int:
        return len(self.weights)


def with_scores(
    rows: DataFrame, features: Features, models: Sequence[LinearModel]
) -> DataFrame:
    """Add ``scores``, an array with one score per model, computed in a single scan."""
    for model in models:
        require_width(features, model.dim, f"{model.algo} model")
    projected = features.project(rows, np.stack([model.weights for model in models]))
    scores = (
        f"get(projection, {i}) + {float(m.intercept)!r}D" for i, m in enumerate(models)
    )
    return projected.withColumn("scores", expr(f"array({', '.join(scores)})")).drop(
        "projection"
    )


def compute_model_accuracies(
    models: Sequence[LinearModel], examples: DataFrame, tasks: int
) -> tuple[np.ndarray, int | None]:
    """Compute each model's accuracy on ``examples``, which must not be empty.

    For text features, also return the total in-vocabulary term count from the same scan.
    """
    vocab_cols = ["n_known"] if "n_known" in examples.columns else []

    def count_correct(batches: Iterator[pa.RecordBatch], totals: np.ndarray) -> None:
        for batch in batches:
            vectors, is_spam = (
                wrap_feature_rows(batch, models[0].dim),
                batch["label"].to_numpy() == 1,
            )
            predictions = (
                vectors.dot(model.weights) + model.intercept > 0 for model in models
            )
            n_known = batch["n_known"].to_numpy().sum() if vocab_cols else 0
            totals += [
                *(np.sum(pred == is_spam) for pred in predictions),
                len(is_spam),
                n_known,
            ]

    labelled = examples.select("label", *vocab_cols, *_vector_columns(examples))
    *n_correct, n, n_known = sum_over_partitions(
        labelled, count_correct, (len(models) + 2,), tasks
    )
    return np.array(n_correct) / n, int(n_known) if vocab_cols else None


def shard_and_update_models(
    models: Sequence[LinearModel],
    examples: DataFrame,
    n_rows: int,
    tasks: int,
    shard_rows: int = SHARD_ROWS,
) -> list[LinearModel]:
    """Split examples by their ``place`` hash into shards of about ``shard_rows`` rows, then call
    :func:`update_models`. Larger shards take more steps per batch; more shards average out noise.
    """
    n_shards = math.ceil(n_rows / shard_rows)
    sharded = examples.withColumn("shard", pmod("place", lit(n_shards)))
    return update_models(models, sharded, tasks, steps=n_rows / n_shards)


def update_models(
    models: Sequence[LinearModel],
    examples: DataFrame,
    tasks: int,
    steps: float | None = None,
) -> list[LinearModel]:
    """Train the models for one pass, counted as ``steps`` updates (default: one per example).

    Examples have a ``shard``, a ``place`` sort key, a ``label`` of 0 or 1, and a ``feature`` that
    is dense, or sparse if there is an ``indices`` column. Spark sorts them, spilling if necessary,
    and streams them through the learner, so memory use is constant for any shard size. Small
    batches, for which ``tasks`` is 1, skip the shuffle.
    """
    width = models[0].dim
    partitioned = (
        examples.repartition(tasks, "shard") if tasks > 1 else examples.coalesce(1)
    )
    sorted_df = partitioned.sortWithinPartitions("shard", "place")
    initial_states = np.array(
        [np.append(model.weights, model.intercept) for model in models]
    )

    def accumulate_states(
        batches: Iterator[pa.RecordBatch], totals: np.ndarray
    ) -> None:
        for group_size, mean in _train_shard_groups(models, initial_states, batches):
            totals[:, :-1] += group_size * mean
            totals[:, -1] += group_size

    train_df = sorted_df.select("shard", "label", *_vector_columns(examples))
    totals = sum_over_partitions(
        train_df, accumulate_states, (len(models), width + 2), tasks
    )
    n_rows = int(totals[0, -1])
    if n_rows == 0:
        return list(models)
    return [
        LinearModel(
            model.algo,
            mean[:width],
            float(mean[width]),
            rows_seen=model.rows_seen + n_rows,
            steps=model.steps + (steps or n_rows),
        )
        for model, mean in zip(models, totals / n_rows, strict=True)
    ]


def _vector_columns(examples: DataFrame) -> list[str]:
    return ["indices", "feature"] if "indices" in examples.columns else ["feature"]


def _train_shard_groups(
    models: Sequence[LinearModel],
    initial_states: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Train on each group of complete shards, yielding its row count and mean model states.

    The first and last shards of an Arrow batch may span batches, so they are trained separately.
    """
    current_shard = None
    n_processed = 0
    states = initial_states
    for batch in batches:
        shards = batch["shard"].to_numpy()
        offsets = get_run_offsets(shards).tolist()
        for start, end in pairwise(sorted({*offsets[:2], *offsets[-2:]})):
            if shards[start] != current_shard:
                yield n_processed, states
                n_processed, states = 0, initial_states
            train_fn = (
                _train_single_shard
                if shards[start] == shards[end - 1]
                else _train_shards_vectorized
            )
            states = train_fn(models, states, n_processed, batch[start:end])
            current_shard = shards[start]
            n_processed = n_processed + end - start
    yield n_processed, states


def _train_single_shard(
    models: Sequence[LinearModel], states: np.ndarray, done: int, rows: pa.RecordBatch
) -> np.ndarray:
    """Continue training on ``rows`` from one shard and return each model's weights and intercept.

    A very large shard is a straggler for its whole batch. With no other shards to vectorize over,
    scalars are several times faster than single-element arrays.
    """
    vectors = wrap_feature_rows(rows, models[0].dim)
    signs = 2 * rows["label"].to_numpy() - 1
    examples = list(
        zip(vectors, signs.tolist(), vectors.squared_lengths.tolist(), strict=True)
    )

    def train_model(model: LinearModel, state: np.ndarray) -> np.ndarray:
        weights = state[:-1].copy()
        scale = 1.0
        intercept = float(state[-1])
        update_rule = UPDATE_RULES[model.algo]
        step_counter = count(model.steps + done + 1)
        for (indices, values), sign, squared_length in examples:
            margin = sign * (scale * float(values.dot(weights[indices])) + intercept)
            decay, step_size = update_rule(margin, squared_length, next(step_counter))
            scale *= decay
            if update := sign * float(step_size):
                intercept += update
                weights[indices] += update / scale * values
        return np.append(scale * weights, intercept)

    return np.array(list(map(train_model, models, states)))


def _train_shards_vectorized(
    models: Sequence[LinearModel], states: np.ndarray, done: int, rows: pa.RecordBatch
) -> np.ndarray:
    """Train on each shard and return each model's row-weighted mean weights and intercept.

    Step k is vectorized across shards, which are sorted longest first so active ones form a prefix.
    Storing ``scales`` separately from the weights makes weight decay O(1) in the feature dimension.
    """
    offsets = get_run_offsets(rows["shard"].to_numpy())
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    starts = offsets[longest_first]
    mixing_weights = lengths[longest_first] / rows.num_rows
    active_counts = (len(lengths) - np.cumsum(np.bincount(lengths))[:-1]).tolist()
    row_to_shard = np.repeat(np.argsort(longest_first), lengths)
    vectors = wrap_feature_rows(rows, models[0].dim)
    signs = 2 * rows["label"].to_numpy() - 1

    def train_and_average(model: LinearModel, state: np.ndarray) -> np.ndarray:
        vectors.start(state[:-1], row_to_shard)
        scales = np.ones(len(lengths))
        intercepts = np.full(len(lengths), state[-1])
        for k, n_active in enumerate(active_counts):
            idx = starts[:n_active] + k
            scale = scales[:n_active]
            intercept = intercepts[:n_active]
            margins = signs[idx] * (scale * vectors.visit(idx) + intercept)
            t = model.steps + done + k + 1
            decay, step_sizes = UPDATE_RULES[model.algo](
                margins, vectors.squared_lengths[idx], t
            )
            updates = signs[idx] * step_sizes
            scale *= decay
            intercept += updates
            vectors.step(updates / scale)
        return np.append(
            vectors.mixed(mixing_weights * scales), mixing_weights @ intercepts
        )

    return np.array(list(map(train_and_average, models, states)))
