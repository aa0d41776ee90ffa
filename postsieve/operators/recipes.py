"""Configuration for selecting and fitting a feature pipeline."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from postsieve.operators.features import Features
from postsieve.operators.projection import onto_principal_axes
from postsieve.operators.tfidf import TfIdf
from postsieve.operators.word2vec import SHARD_TERMS, learn_embedding

WORD_VECTORS, TF_IDF, TF_IDF_AND_LENGTH = KINDS = ("word2vec", "tfidf", "tfidf-length")

FitFeatures = Callable[[DataFrame], Features]


@dataclass(frozen=True)
class FeatureRecipe:
    """Callable configuration that fits a text-to-vector pipeline on training rows.

    ``kind`` selects mean word vectors or TF-IDF. Word vectors have ``dim`` dimensions, are trained
    in shards of ``shard_terms`` terms and can be reduced to ``pca_k`` principal components. TF-IDF
    vectors are L2-normalized, optionally with the body length appended as an extra feature.
    """

    stop_words: Sequence[str]
    kind: str = WORD_VECTORS
    dim: int = 32
    pca_k: int | None = None
    shard_terms: int = SHARD_TERMS

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(
                f"Unknown features {self.kind!r}; choose from {', '.join(KINDS)}."
            )
        max_components = self.dim if self.kind == WORD_VECTORS else 0
        if self.pca_k is not None and not 1 <= self.pca_k <= max_components:
            raise ValueError(
                f"Only word vectors have principal components, from 1 to {self.dim}."
            )

    def __call__(self, messages: DataFrame) -> Features:
        if self.kind != WORD_VECTORS:
            with_length = self.kind == TF_IDF_AND_LENGTH
            return TfIdf.fit(
                messages, self.stop_words, unit_length=True, with_length=with_length
            )
        embedding = learn_embedding(
            messages, self.stop_words, self.dim, self.shard_terms
        )
        return (
            onto_principal_axes(embedding, messages, self.pca_k)
            if self.pca_k
            else embedding
        )
