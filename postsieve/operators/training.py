"""Incremental learners that train one batch at a time and can be saved and restored."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, Protocol, Self

import numpy as np
from pyspark.sql import DataFrame, Row

from postsieve.operators.batches import Batch
from postsieve.operators.features import Features, require_width
from postsieve.operators.kmeans import (
    NUM_CLUSTERS,
    Centres,
    assign,
    seed_along_principal_axis,
    squared_distances,
)
from postsieve.operators.linear import (
    SHARD_ROWS,
    LinearModel,
    shard_and_update_models,
    compute_model_accuracies,
    update_models,
)


class Learner(Protocol):
    """Immutable training state, saved as a few rows with the schema ``fields``."""

    fields: ClassVar[str]

    def after(self, batch: Batch, features: Features) -> Self:
        """Return a learner updated with ``batch``, whose rows are already encoded by ``features``."""

    def describe(self, previous: Self, batch: Batch, features: Features) -> list[dict]:
        """Return the rows to save for this state, produced by training ``previous`` on ``batch``."""

    def restored(self, saved_rows: list[Row]) -> Self:
        """Return a learner restored from rows produced by :meth:`describe`."""


@dataclass(frozen=True)
class ClassifierLearner:
    """Trains one linear model per algorithm on the same batches.

    Each entry of ``state`` is a model, or the name of an algorithm to train from scratch. With
    ``measure``, each batch is read a second time to compute accuracy before and after the update.
    Batches without a ``shard`` column are split into shards of ``shard_rows`` rows. This setting is
    saved with every version.
    """

    state: Sequence[LinearModel | str]
    measure: bool = True
    shard_rows: int = SHARD_ROWS

    fields: ClassVar[str] = (
        "algo string, dim int, rows_seen bigint, weights array<double>, intercept double, "
        "steps double, shard_rows int, accuracy_before double, accuracy_after double, "
        "n_known bigint"
    )

    def models(self, features: Features) -> list[LinearModel]:
        """Return the current models, raising if their dimensions do not match ``features``."""
        models = [
            (
                LinearModel.untrained(model, features.width)
                if isinstance(model, str)
                else model
            )
            for model in self.state
        ]
        for model in models:
            require_width(features, model.dim, f"{model.algo} model")
        return models

    def after(self, batch: Batch, features: Features) -> Self:
        models = self.models(features)
        if "shard" in batch.rows.columns:
            return replace(self, state=update_models(models, batch.rows, batch.tasks))
        updated = shard_and_update_models(
            models, batch.rows, batch.n, batch.tasks, self.shard_rows
        )
        return replace(self, state=updated)

    def describe(self, previous: Self, batch: Batch, features: Features) -> list[dict]:
        models = self.models(features)
        rows = [model.as_row() | {"shard_rows": self.shard_rows} for model in models]
        if self.measure:
            all_models = previous.models(features) + models
            accuracies, n_known = compute_model_accuracies(
                all_models, batch.rows, batch.tasks
            )
            for i, row in enumerate(rows):
                row["n_known"] = n_known
                row.update(
                    accuracy_before=accuracies[i],
                    accuracy_after=accuracies[len(rows) + i],
                )
        return rows

    def restored(self, saved_rows: list[Row]) -> Self:
        saved_models = {row.algo: LinearModel.from_row(row) for row in saved_rows}
        algos = [
            model if isinstance(model, str) else model.algo for model in self.state
        ]
        if sorted(saved_models) != sorted(algos):
            raise ValueError(
                f"The store holds {sorted(saved_models)}, so it cannot resume {algos}."
            )
        if saved_rows[0].shard_rows not in (None, self.shard_rows):
            raise ValueError(
                f"The store was trained in shards of {saved_rows[0].shard_rows} rows."
            )
        return replace(self, state=[saved_models[algo] for algo in algos])


@dataclass(frozen=True)
class ClusterLearner:
    """Mini-batch k-means, seeded from given centres or the first batch with two distinct points.

    Points seen before seeding accumulate in one provisional centre, which is later merged into the
    nearest seed. With ``measure``, each batch is read again to score it against the new centres.
    """

    state: Centres | None = None
    measure: bool = True
    k: int = NUM_CLUSTERS

    fields: ClassVar[str] = (
        "cluster int, absorbed bigint, centre array<double>, rows_seen bigint, "
        "score double, baseline double"
    )

    def centres(self, features: Features) -> Centres:
        """Return the current centres, raising if their dimensions do not match ``features``."""
        centres = self.state or Centres.at(np.zeros((1, features.width)))
        require_width(features, centres.width, "cluster model")
        return centres

    def after(self, batch: Batch, features: Features) -> Self:
        centres = self.centres(features)
        if len(centres.counts) < self.k:
            centres = self._seeded(centres, batch.rows)
        return replace(self, state=centres.learn(batch.rows, batch.tasks))

    def describe(self, previous: Self, batch: Batch, features: Features) -> list[dict]:
        centres = self.centres(features)
        metrics = {"rows_seen": centres.counts.sum()}
        if self.measure:
            assignment = assign(batch.rows, centres.positions, batch.tasks)
            metrics.update(score=assignment.score, baseline=assignment.baseline)
        return [row | metrics for row in centres.as_rows()]

    def restored(self, saved_rows: list[Row]) -> Self:
        return replace(self, state=Centres.from_rows(saved_rows))

    def _seeded(self, provisional: Centres, points: DataFrame) -> Centres:
        seeds = seed_along_principal_axis(points, provisional.width, self.k)
        if seeds is None:
            return provisional
        nearest = squared_distances(provisional.positions, seeds.positions).argmin(
            axis=1
        )
        assigned_counts = (nearest == np.arange(self.k)[:, None]) * provisional.counts
        return seeds.absorb(
            assigned_counts.sum(axis=1), assigned_counts @ provisional.positions
        )
