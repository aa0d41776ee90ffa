"""Streaming classification, cluster assignment and evaluation with saved models.

``model_store`` is a training job's output directory or a directory of catalog tables. ``dim`` is
the word vector dimension and is required only for a catalog.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from postsieve.functions.frames import union_all
from postsieve.functions.labels import score_to_label, score_to_class
from postsieve.functions.metrics import (
    CONFUSION_COLUMNS,
    CONFUSION_SCHEMA,
    METRICS_SCHEMA,
    confusion_counts,
    classification_metrics,
    sum_counts,
)
from postsieve.models.catalog import open_model_store
from postsieve.models.ready import IDENTITY_SCHEMA, Classifier
from postsieve.operators.evaluation import (
    join_model_metadata,
    score_per_model,
    summarize_scores,
    with_metrics,
)
from postsieve.operators.features import StoredVectors
from postsieve.operators.linear import LinearModel
from postsieve.operators.ranking import running_totals
from postsieve.sources.feeds import Source, arrival_second
from postsieve.sources.keyed import KeyedTable
from postsieve.sources.tables import filter_labelled, filter_valid_examples
from postsieve.sources.versioned import VersionedTable, publish
from postsieve.streaming.runner import StreamJob

COUNTS_SCHEMA = f"{IDENTITY_SCHEMA}, {CONFUSION_SCHEMA}"
OVERALL_SCHEMA = f"{IDENTITY_SCHEMA}, n bigint, {CONFUSION_SCHEMA}, {METRICS_SCHEMA}"
VERDICTS_SCHEMA = (
    f"line_id bigint, pos int, {IDENTITY_SCHEMA}, score double, verdict string"
)
PREDICTIONS_SCHEMA = f"line_id bigint, pos int, {IDENTITY_SCHEMA}, label double, score double, prediction double"
ASSIGNMENTS_SCHEMA = (
    "line_id bigint, pos int, x1 double, x2 double, y_true double, y_pred int"
)


def evaluate_classifier(
    feed: Source,
    model_store: str,
    results_dir: str,
    checkpoint_dir: str,
    *,
    algo: str,
    dim: int | None = None,
) -> DataFrame:
    """Evaluate the latest classifier in ``model_store`` on a feed and return one summary row.

    Each micro-batch appends its confusion counts to ``batches`` and writes a snapshot of cumulative
    counts and metrics to ``overall``. Raises ``ValueError`` if ``results_dir`` contains results
    from a different model.
    """
    classifier = open_model_store(feed.spark, model_store).classifier(algo, dim)
    batches_table = VersionedTable(feed.spark, f"{results_dir}/batches", COUNTS_SCHEMA)
    overall_table = VersionedTable(feed.spark, f"{results_dir}/overall", OVERALL_SCHEMA)
    _require_same_model(classifier, batches_table.latest())

    def aggregate_metrics(counts_df: DataFrame) -> DataFrame:
        totals_df = counts_df.agg(*sum_counts(*CONFUSION_COLUMNS)).withColumns(
            classifier.identity
        )
        return with_metrics(totals_df).select(*overall_table.schema.names)

    def evaluate_batch(messages_df: DataFrame, batch_id: int) -> None:
        scored_df = classifier.score(
            filter_labelled(messages_df).select("label", "text")
        )
        counts_df = scored_df.agg(*confusion_counts()).withColumns(classifier.identity)
        batches_table.commit(batch_id, counts_df)
        overall_table.supersede(
            batch_id,
            aggregate_metrics(
                union_all([overall_table.latest(), batches_table.read([batch_id])])
            ),
        )

    StreamJob(feed, results_dir, checkpoint_dir).run_on_messages(evaluate_batch)
    return (
        overall_table.latest()
        if overall_table.versions
        else aggregate_metrics(batches_table.read())
    )


def evaluate_each_message(
    feed: Source, classifier: Classifier, results_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Append each labelled message's score to ``predictions`` and return the full table.

    When the feed ends, confusion counts and metrics are published to ``overall``. Raises
    ``ValueError`` if ``results_dir`` contains results from a different model.
    """
    job = StreamJob(feed, results_dir, checkpoint_dir)
    _require_same_model(classifier, job.table("predictions", PREDICTIONS_SCHEMA).read())

    def predict(messages_df: DataFrame) -> DataFrame:
        scored_df = classifier.score(
            filter_labelled(messages_df).select("line_id", "pos", "label", "text")
        )
        return scored_df.withColumn("prediction", score_to_label())

    predictions_df = job.append(predict, "predictions", PREDICTIONS_SCHEMA)
    overall_df = summarize_scores(predictions_df).withColumns(classifier.identity)
    publish(overall_df, f"{results_dir}/overall")
    return predictions_df


def evaluate_by_second(
    feed: Source,
    model_store: str,
    results_dir: str,
    checkpoint_dir: str,
    *,
    algo: str,
    dim: int | None = None,
) -> DataFrame:
    """Upsert a classifier's confusion counts per one-second arrival window.

    Late rows update their original window. Returns each window's accuracy along with the cumulative
    confusion counts and metrics up to and including that window.
    """
    classifier = open_model_store(feed.spark, model_store).classifier(algo, dim)
    schema = f"batch_start timestamp, {COUNTS_SCHEMA}"
    keys = ["batch_start", *classifier.identity]
    counts_table = KeyedTable(
        feed.spark,
        f"{results_dir}/seconds",
        schema,
        keys,
        sum_counts(*CONFUSION_COLUMNS),
    )
    _require_same_model(classifier, counts_table.read())

    def evaluate_batch(messages_df: DataFrame, batch_id: int) -> None:
        scored_df = classifier.score(
            filter_labelled(messages_df).select(arrival_second(), "label", "text")
        )
        counts_table.upsert(batch_id, scored_df.groupBy(*keys).agg(*confusion_counts()))

    StreamJob(feed, results_dir, checkpoint_dir).run_on_messages(evaluate_batch)
    per_second_df = with_metrics(counts_table.read()).select(
        "batch_start", "n", col("accuracy").alias("batch_accuracy"), *CONFUSION_COLUMNS
    )
    cumulative_df = running_totals(
        per_second_df, ["batch_start"], {name: col(name) for name in CONFUSION_COLUMNS}
    )
    return cumulative_df.select("*", *classification_metrics())


def evaluate_on_vectors(
    source: Source, models: Sequence[LinearModel], results_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Upsert confusion counts per model and ``batch_no`` for a stream of feature vectors."""
    features = StoredVectors(models[0].dim)
    results_table = KeyedTable(
        source.spark,
        f"{results_dir}/evaluations",
        f"algo string, batch_no int, save_id bigint, {CONFUSION_SCHEMA}",
        ["algo", "batch_no", "save_id"],
        sum_counts(*CONFUSION_COLUMNS),
    )

    def evaluate_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = score_per_model(
            filter_valid_examples(batch_df, features.width), features, models
        )
        counts_df = scored_df.groupBy("model", "batch_no").agg(*confusion_counts())
        results_table.upsert(
            batch_id, join_model_metadata(counts_df, models).drop("dim", "rows_seen")
        )

    StreamJob(source, results_dir, checkpoint_dir).run(evaluate_batch)
    return results_table.read()


def classify_feed(
    feed: Source,
    model_store: str,
    results_dir: str,
    checkpoint_dir: str,
    *,
    algo: str,
    dim: int | None = None,
) -> DataFrame:
    """Append the score and predicted class of every message, labelled or not, to ``verdicts``."""
    classifier = open_model_store(feed.spark, model_store).classifier(algo, dim)

    def classify(messages_df: DataFrame) -> DataFrame:
        scored_df = classifier.score(messages_df.select("line_id", "pos", "text"))
        return scored_df.withColumn("verdict", score_to_class())

    job = StreamJob(feed, results_dir, checkpoint_dir)
    return job.append(classify, "verdicts", VERDICTS_SCHEMA)


def assign_clusters(
    feed: Source,
    model_store: str,
    results_dir: str,
    checkpoint_dir: str,
    *,
    dim: int | None = None,
) -> DataFrame:
    """Append each labelled message's 2D coordinates, label and cluster to ``assignments``."""
    clusterer = open_model_store(feed.spark, model_store).clusterer(dim)

    def predict_clusters(messages_df: DataFrame) -> DataFrame:
        labelled_df = filter_labelled(messages_df).select(
            "line_id", "pos", "label", "text"
        )
        return clusterer.plot_table(labelled_df, "line_id", "pos")

    job = StreamJob(feed, results_dir, checkpoint_dir)
    return job.append(predict_clusters, "assignments", ASSIGNMENTS_SCHEMA)


def _require_same_model(classifier: Classifier, results_df: DataFrame) -> None:
    """Raise if the results belong to another model, so a resumed evaluation cannot mix counts."""
    identity = classifier.identity
    expected_identity = struct(*(value.alias(name) for name, value in identity.items()))
    if mismatch := results_df.filter(struct(*identity) != expected_identity).first():
        model = classifier.model
        raise ValueError(
            f"The stored results are for {mismatch.algo} version {mismatch.save_id} of {mismatch.lineage}, "
            f"but the latest is {model.save_id}, for {model.algo} of {classifier.lineage}. "
            "Test it in a new folder, with a new checkpoint."
        )
