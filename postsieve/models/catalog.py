"""A table-backed catalog of pretrained word vectors and the models trained on them."""

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, desc, max_by, struct

from postsieve.models.counts import CountsStore
from postsieve.models.folder import ModelFolder
from postsieve.models.ready import Classifier, Clusterer
from postsieve.operators.embedding import Embedding
from postsieve.operators.features import Features
from postsieve.operators.kmeans import Centres
from postsieve.operators.linear import LinearModel
from postsieve.sources import tables
from postsieve.sources.local import collect_at_most

MAX_VERSIONS = 100_000


class Catalog:
    """Reads ``stop_words``, ``word_vectors``, ``linear_models`` and ``cluster_models``.

    Uncommitted saves are ignored, and *latest* means the highest committed ``save_id``.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.lineage = f"catalog {data_dir.rstrip('/')}"

    @cached_property
    def stop_words(self) -> tuple[str, ...]:
        return tables.stop_words(self.spark, self.data_dir)

    def embedding(self, *dims: int) -> Embedding:
        """Load the saved word vectors for each dimension in ``dims`` and concatenate them."""
        if unknown := set(dims) - set(tables.VECTOR_WIDTHS):
            raise ValueError(f"No saved word vectors are {min(unknown)} wide.")
        vector = concat(*(f"vector_{dim}" for dim in dims)).alias("vector")
        words = tables.read_table(self.spark, self.data_dir, "word_vectors").select(
            "word", vector
        )
        return Embedding(
            words, sum(dims), self.stop_words, "saved-" + "+".join(map(str, dims))
        )

    def recent_models(self, algo: str, dim: int, count: int) -> list[LinearModel]:
        """Return the latest ``count`` versions of a classifier, newest first."""
        predicate = (col("algo") == algo) & (col("dim") == dim)
        versions = self._committed("linear_models").filter(predicate)
        return [
            LinearModel.from_row(row)
            for row in versions.orderBy(desc("save_id")).take(count)
        ]

    def latest_models(self, model_keys: Sequence[tuple[str, int]]) -> list[LinearModel]:
        """Return the latest version for each ``(algo, dim)`` key, in the order given."""
        latest = (
            self._committed("linear_models")
            .groupBy("algo", "dim")
            .agg(max_by(struct("*"), "save_id").alias("save"))
        )
        rows = collect_at_most(latest, MAX_VERSIONS, "kinds of classifier")
        latest_by_key = {(row.algo, row.dim): row.save for row in rows}
        if missing := [key for key in model_keys if key not in latest_by_key]:
            raise LookupError(f"No committed model for {missing} in {self.data_dir}.")
        return [LinearModel.from_row(latest_by_key[key]) for key in model_keys]

    def all_models(self) -> list[LinearModel]:
        """Return all committed classifier versions, oldest first."""
        rows = collect_at_most(
            self._committed("linear_models"), MAX_VERSIONS, "model versions"
        )
        return [
            LinearModel.from_row(row)
            for row in sorted(rows, key=lambda row: row.save_id)
        ]

    def in_one_space(
        self, models: Sequence[LinearModel]
    ) -> tuple[Embedding, list[LinearModel]]:
        """Return a concatenated embedding for all the models, and the models zero-padded to match.

        This allows models of different dimensions to be scored in a single pass over the text.
        """
        dims = sorted({model.dim for model in models})

        def pad_weights(model: LinearModel) -> LinearModel:
            parts = [
                model.weights if dim == model.dim else np.zeros(dim) for dim in dims
            ]
            return replace(model, weights=np.concatenate(parts))

        return self.embedding(*dims), [pad_weights(model) for model in models]

    def classifier(
        self, algo: str, dim: int, features: Features | None = None
    ) -> Classifier:
        """Load the latest matching classifier. ``features`` defaults to the saved word vectors."""
        latest = self.recent_models(algo, dim, 1)
        if not latest:
            raise LookupError(
                f"No committed {algo} model of width {dim} in {self.data_dir}."
            )
        return Classifier(features or self.embedding(dim), latest[0], self.lineage)

    def clusterer(self, dim: int, features: Features | None = None) -> Clusterer:
        """Load the latest cluster model. ``features`` defaults to the saved word vectors."""
        versions = self._committed("cluster_models").filter(col("dim") == dim)
        latest = versions.orderBy(desc("save_id")).first()
        if latest is None:
            raise LookupError(
                f"No committed cluster model of width {dim} in {self.data_dir}."
            )
        centres = Centres(
            np.array([[centre.x1, centre.x2] for centre in latest.centres]),
            np.array([centre.n for centre in latest.centres]),
        )
        axes = np.array([latest.axis_1, latest.axis_2])
        return Clusterer(features or self.embedding(dim), axes, centres)

    def _committed(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name).filter("committed")


def open_model_store(
    spark: SparkSession, path: str
) -> ModelFolder | CountsStore | Catalog:
    """Open ``path`` as a training job's output directory, falling back to the catalog tables.

    Every store type provides ``classifier(algo, dim)`` and ``clusterer(dim)``.
    """
    model_store = ModelFolder(spark, path)
    if model_store.has_features:
        return model_store
    counts_store = CountsStore(spark, path)
    return counts_store if counts_store.exists else Catalog(spark, path)
