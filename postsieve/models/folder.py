"""Storage for a training job's output: fitted features and one model version per batch.

::

    features/version=N/attempt=X/manifest   ID, lineage, settings, stop words, labels and axes
    features/version=N/attempt=X/terms      word vectors, or the vocabulary with its weights
    versions/version=N/attempt=X            the model after its N-th batch
"""

import logging
import uuid

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from postsieve.functions.labels import CLASSES
from postsieve.models.ready import Classifier, Clusterer
from postsieve.operators.batches import Batch, BatchQueue, staged_batches
from postsieve.operators.embedding import Embedding
from postsieve.operators.features import Features, StoredVectors
from postsieve.operators.kmeans import Centres
from postsieve.operators.linear import LinearModel
from postsieve.operators.tfidf import TfIdf
from postsieve.operators.training import ClassifierLearner, ClusterLearner, Learner
from postsieve.sources.local import arrow_table
from postsieve.sources.versioned import VersionedTable
from postsieve.threads import SparkThreads

MANIFEST_SCHEMA = (
    "feature_id string, kind string, width int, labels array<string>, stop_words array<string>, "
    "dim int, axes array<array<double>>, n_messages bigint, unit_length boolean, "
    "with_length boolean, shard_terms bigint, lineage string"
)
BATCH_FIELDS = "batch bigint, micro_batch bigint, n bigint, feature_id string"
LOGGED_FIELDS = ("batch", "n", "algo", "accuracy_after", "cluster", "score")
LOG = logging.getLogger(__name__)


class ModelFolder:
    """Saves features and model versions, and loads the latest ones."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._features = VersionedTable(spark, f"{path}/features")
        self._versions: dict[str, VersionedTable] = {}

    @property
    def has_features(self) -> bool:
        return bool(self._features.versions)

    def save_features(self, features: Features) -> None:
        """Commit all stages of ``features`` atomically, superseding any previous version.

        This starts a new lineage, so subsequent models are not comparable with earlier ones.
        """
        manifest, terms = _serialize_features(features)
        manifest["lineage"] = uuid.uuid4().hex
        manifest |= {
            "feature_id": features.feature_id,
            "width": features.width,
            "labels": CLASSES,
        }
        with self._features.writing(self._features.last_version + 1) as folder:
            if terms is not None:
                terms.write.parquet(f"{folder.path}/terms")
            manifest_table = arrow_table([manifest], MANIFEST_SCHEMA)
            folder.create_parquet(f"{folder.path}/manifest", manifest_table)

    def features(self) -> Features:
        """Load the latest saved features, ready to apply without refitting."""
        return self._features_and_lineage()[0]

    def train[L: Learner](
        self, learner: L, queue: BatchQueue, keys: list[int], features: Features
    ) -> L:
        """Train on the batches in order, commit a version after each, and return the final state.

        Each version records its batch, so the model and its progress are committed atomically.
        A batch is evaluated and committed while the next one trains, and commits stay in order.
        """
        versions = self._versions_with(learner.fields)

        def commit(before: L, after: L, batch: Batch) -> None:
            metadata = {
                "batch": batch.key,
                "micro_batch": batch.micro_batch,
                "n": batch.n,
                "feature_id": features.feature_id,
            }
            rows = [metadata | row for row in after.describe(before, batch, features)]
            versions.commit_local(versions.last_version + 1, rows)
            for row in rows:
                progress = {name: row[name] for name in LOGGED_FIELDS if name in row}
                LOG.info("Committed version %d: %s", versions.last_version, progress)

        with (
            queue.as_vectors(keys, features) as batches,
            SparkThreads(self.spark, 1) as committer,
        ):
            commit_future = committer.submit(lambda: None)
            for batch in batches:
                before, learner = learner, learner.after(batch, features)
                commit_future.result()
                commit_future = committer.submit(commit, before, learner, batch)
            commit_future.result()
        return learner

    def train_afresh[L: Learner](
        self, learner: L, queue: BatchQueue, features: Features
    ) -> L:
        """Save ``features`` and train on them, superseding the stored features and models."""
        self.save_features(features)
        return self.train(learner, queue, queue.keys, features)

    def train_on_table(
        self, learner: Learner, df: DataFrame, features: Features
    ) -> DataFrame:
        """Train from scratch on the batches in ``df`` and return the new model versions."""
        previous_version = self._versions_with(learner.fields).last_version
        with staged_batches(df) as queue:
            self.train_afresh(learner, queue, features)
        return self.history(learner).filter(col("version") > previous_version)

    def resume[L: Learner](self, learner: L) -> L:
        """Restore ``learner`` from the latest commit, or return it unchanged if there is none."""
        versions = self._versions_with(learner.fields)
        return (
            learner.restored(versions.latest().collect())
            if versions.versions
            else learner
        )

    def history(self, learner: Learner | type[Learner]) -> DataFrame:
        """Return all committed versions for this learner type, with a ``version`` column."""
        return self._versions_with(learner.fields).read(numbered=True)

    def classifier(self, algo: str, dim: int | None = None) -> Classifier:
        """Load the latest ``algo`` model. Its ``save_id`` is its version number."""
        features, lineage, rows = self._latest(ClassifierLearner.fields, dim)
        for row in rows:
            if row.algo == algo:
                return Classifier(features, LinearModel.from_row(row), lineage)
        raise LookupError(f"No {algo} model is committed in {self.path}.")

    def clusterer(self, dim: int | None = None) -> Clusterer:
        """Load the latest cluster centres, in the 2D space the saved features project onto."""
        features, _, rows = self._latest(ClusterLearner.fields, dim)
        return Clusterer(features, np.eye(2), Centres.from_rows(rows))

    def _versions_with(self, fields: str) -> VersionedTable:
        if fields not in self._versions:
            schema = f"{BATCH_FIELDS}, {fields}"
            self._versions[fields] = VersionedTable(
                self.spark, f"{self.path}/versions", schema
            )
        return self._versions[fields]

    def _features_and_lineage(self) -> tuple[Features, str]:
        if not self.has_features:
            raise FileNotFoundError(f"No features are committed in {self.path}.")
        folder = self._features.folder(self._features.last_version)
        manifest = (
            self.spark.read.schema(MANIFEST_SCHEMA)
            .parquet(f"{folder}/manifest")
            .first()
        )
        if manifest.kind == "stored":
            return StoredVectors(manifest.width), manifest.lineage
        return (
            _deserialize_features(manifest, self.spark.read.parquet(f"{folder}/terms")),
            manifest.lineage,
        )

    def _latest(self, fields: str, dim: int | None) -> tuple[Features, str, list[Row]]:
        (features, lineage), versions = (
            self._features_and_lineage(),
            self._versions_with(fields),
        )
        latest = versions.read(versions.versions[-1:], numbered=True)
        rows = latest.withColumnRenamed("version", "save_id").collect()
        if not rows or rows[0].feature_id != features.feature_id:
            raise LookupError(
                f"No model is committed in {self.path} for its present features."
            )
        saved_dim = features.dim if isinstance(features, Embedding) else features.width
        if dim not in (None, saved_dim):
            raise ValueError(
                f"The vectors in {self.path} are {saved_dim} wide, not {dim}."
            )
        return features, lineage, rows


def _serialize_features(features: Features) -> tuple[dict, DataFrame | None]:
    if isinstance(features, Embedding):
        axes = None if features.axes is None else features.axes.tolist()
        settings = {
            "dim": features.dim,
            "axes": axes,
            "shard_terms": features.shard_terms,
        }
        return (
            settings | {"kind": "embedding", "stop_words": features.stop_words},
            features.words,
        )
    if isinstance(features, TfIdf):
        names = ("n_messages", "unit_length", "with_length")
        settings = {name: getattr(features, name) for name in names}
        return (
            settings | {"kind": "tfidf", "stop_words": features.stop_words},
            features.vocabulary,
        )
    return {"kind": "stored"}, None


def _deserialize_features(manifest: Row, terms: DataFrame) -> Features:
    if manifest.kind == "tfidf":
        settings = (
            manifest.width,
            manifest.n_messages,
            manifest.stop_words,
            manifest.feature_id,
        )
        options = {
            "unit_length": manifest.unit_length,
            "with_length": bool(manifest.with_length),
        }
        return TfIdf(terms, *settings, **options)
    settings = (manifest.dim, manifest.stop_words, manifest.feature_id)
    embedding = Embedding(terms, *settings, shard_terms=manifest.shard_terms)
    return (
        embedding
        if manifest.axes is None
        else embedding.with_axes(np.array(manifest.axes))
    )
