"""Persistent storage for a naive Bayes classifier.

::

    settings/version=0/attempt=X   lineage ID and the stop words excluded from all counts
    counts/                        keyed table of ham and spam counts per term
"""

import uuid
from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from postsieve.functions.labels import CLASSES
from postsieve.functions.metrics import sum_counts
from postsieve.models.ready import Classifier, Clusterer
from postsieve.operators import bayes
from postsieve.sources.keyed import KeyedTable
from postsieve.sources.versioned import VersionedTable

SETTINGS_SCHEMA = "lineage string, stop_words array<string>"


class CountsStore:
    """Accumulates term counts from batches of labelled messages and loads the latest classifier."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._saved_settings = VersionedTable(
            spark, f"{path}/settings", SETTINGS_SCHEMA
        )
        self._counts = KeyedTable(
            spark, f"{path}/counts", bayes.COUNTS_SCHEMA, ["term"], sum_counts(*CLASSES)
        )

    @property
    def exists(self) -> bool:
        return bool(self._saved_settings.versions)

    def begin(self, stop_words: Sequence[str]) -> None:
        """Initialize the store, or resume an existing one, which must use the same stop words."""
        words = sorted({word.lower() for word in stop_words})
        self._saved_settings.commit_local(
            0, [{"lineage": uuid.uuid4().hex, "stop_words": words}]
        )
        if self._settings.stop_words != words:
            raise ValueError(
                f"The counts in {self.path} were made with other stop words."
            )

    def learn(self, batch_id: int, messages: DataFrame) -> None:
        """Add the counts from ``messages`` and commit, skipping already processed batch IDs."""
        self._counts.upsert(
            batch_id, bayes.count_by_class(messages, self._settings.stop_words)
        )

    def counts(self) -> DataFrame:
        """Return term counts by class. The row with a null term holds the message counts."""
        return self._counts.read()

    def classifier(
        self, algo: str = bayes.NAIVE_BAYES, dim: int | None = None
    ) -> Classifier:
        """Build the current classifier. Its ``save_id`` is the number of batches trained on."""
        if algo != bayes.NAIVE_BAYES or not self.exists:
            raise LookupError(f"No {algo} model is committed in {self.path}.")
        if dim is not None:
            raise ValueError(
                f"The filter in {self.path} has no word vectors, of any width."
            )
        weights, model = bayes.log_odds(self.counts())
        features = bayes.TermWeightFeatures(
            weights, self._settings.stop_words, "term-counts"
        )
        latest_model = replace(model, save_id=self._counts.last_version + 1)
        return Classifier(features, latest_model, self._settings.lineage)

    def clusterer(self, dim: int | None = None) -> Clusterer:
        raise LookupError(f"No cluster model is committed in {self.path}.")

    @cached_property
    def _settings(self) -> Row:
        return self._saved_settings.latest().first()
