"""Streaming feature extraction and term counting for a feed's labelled messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from postsieve.functions.metrics import sum_counts
from postsieve.models.folder import ModelFolder
from postsieve.operators.embedding import Embedding
from postsieve.operators.sketches import (
    SUMMARY_SCHEMA,
    frequent_terms,
    merge_frequent_terms,
)
from postsieve.operators.terms import term_statistics, term_totals
from postsieve.operators.tfidf import TfIdf
from postsieve.sources.feeds import Source, arrival_second
from postsieve.sources.keyed import KeyedTable
from postsieve.sources.tables import filter_labelled
from postsieve.sources.versioned import VersionedTable
from postsieve.sources.workspace import cached
from postsieve.streaming.runner import StreamJob

VECTORS_SCHEMA = "line_id bigint, pos int, batch_start timestamp, feature array<double>, label double"
WEIGHTS_SCHEMA = "line_id bigint, pos int, term string, weight double"
TERMS_SCHEMA = (
    "term string, n bigint, df bigint, first_seen timestamp, last_seen timestamp"
)


def featurize_feed(
    feed: Source, embedding: Embedding, output_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Append each labelled message's feature vector and label to ``vectors`` for model training."""

    def featurize(messages_df: DataFrame) -> DataFrame:
        labelled_df = filter_labelled(messages_df).select(
            "line_id", "pos", arrival_second(), "label", "text"
        )
        return embedding.transform(labelled_df)

    return StreamJob(feed, output_dir, checkpoint_dir).append(
        featurize, "vectors", VECTORS_SCHEMA
    )


def compute_feed_tfidf(
    feed: Source,
    corpus_df: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    *,
    stop_words: Sequence[str],
) -> DataFrame:
    """Append each labelled message's TF-IDF weights to the ``weights`` table.

    The first run fits and saves the vocabulary from ``corpus_df``. Every run loads the saved model.
    """
    model_store = ModelFolder(feed.spark, output_dir)
    if not model_store.has_features:
        model_store.save_features(TfIdf.fit(corpus_df, stop_words))
    tfidf = model_store.features()

    def compute_weights(messages_df: DataFrame) -> DataFrame:
        return tfidf.term_weights(
            filter_labelled(messages_df).select("line_id", "pos", "text")
        )

    return StreamJob(feed, output_dir, checkpoint_dir).append(
        compute_weights, "weights", WEIGHTS_SCHEMA
    )


def count_feed_terms(
    feed: Source, output_dir: str, checkpoint_dir: str, *, stop_words: Sequence[str]
) -> DataFrame:
    """Upsert each term's exact counts and first and last arrival times into the ``terms`` table."""
    time_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    merge_aggs = [*sum_counts("n", "df"), *time_aggs]
    table = KeyedTable(
        feed.spark, f"{output_dir}/terms", TERMS_SCHEMA, ["term"], merge_aggs
    )

    def upsert_batch(messages_df: DataFrame, batch_id: int) -> None:
        received_at = col("received_at")
        timestamped_df = filter_labelled(messages_df).select(
            "text", received_at.alias("first_seen"), received_at.alias("last_seen")
        )
        table.upsert(batch_id, term_statistics(timestamped_df, stop_words, *time_aggs))

    StreamJob(feed, output_dir, checkpoint_dir).run_on_messages(upsert_batch)
    return table.read()


def track_frequent_terms(
    feed: Source,
    output_dir: str,
    checkpoint_dir: str,
    *,
    stop_words: Sequence[str],
    min_share: float = 0.002,
) -> DataFrame:
    """Maintain a heavy-hitters sketch and return the terms that reach ``min_share``.

    The sketch uses fewer than 1,000 counters per class. It never overestimates a count, and
    underestimates by at most 0.1% of the total.
    """
    sketch_table = VersionedTable(feed.spark, f"{output_dir}/summary", SUMMARY_SCHEMA)

    def update_sketch(messages_df: DataFrame, batch_id: int) -> None:
        with cached(
            term_totals(filter_labelled(messages_df), stop_words, by=["class"])
        ) as counts_df:
            sketch_table.supersede(
                batch_id, merge_frequent_terms(sketch_table.latest(), counts_df)
            )

    StreamJob(feed, output_dir, checkpoint_dir).run_on_messages(update_sketch)
    return frequent_terms(sketch_table.latest(), min_share)
