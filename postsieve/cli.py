"""Train, evaluate and apply spam classifiers and clustering models on Spark."""

import argparse
import json
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from urllib.parse import urlsplit

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from postsieve import jobs
from postsieve.models.catalog import open_model_store
from postsieve.models.folder import ModelFolder
from postsieve.operators.bayes import NAIVE_BAYES
from postsieve.operators.cluster_counts import K_VALUES
from postsieve.operators.cross_validation import FOLDS, SETTINGS
from postsieve.operators.evaluation import unpivot_confusion_matrix
from postsieve.operators.kmeans import NUM_CLUSTERS
from postsieve.operators.linear import ALGOS, SHARD_ROWS
from postsieve.operators.recipes import KINDS, WORD_VECTORS, FeatureRecipe
from postsieve.operators.training import ClassifierLearner
from postsieve.operators.word2vec import SHARD_TERMS
from postsieve.plans.registry import QUERIES, run_query
from postsieve.session import build_session
from postsieve.sources import tables
from postsieve.sources.feeds import Source, parquet_feed, socket_feed, text_feed
from postsieve.sources.versioned import publish, read_published
from postsieve.streaming import ingest, scoring, training

Args = argparse.Namespace

CLI_OPTIONS = {
    "query": {
        "choices": QUERIES,
        "metavar": "QUERY",
        "help": "a name that `queries` lists",
    },
    "--data-dir": {"required": True, "help": "the folder of input tables"},
    "--save-to": {
        "help": "keep the result, and all that the query saves, in this folder"
    },
    "--corpus": {
        "required": True,
        "help": "Parquet with mail_id, batch_no, text and class",
    },
    "--vectors": {
        "required": True,
        "help": "Parquet with row_id, batch_no, feature and label",
    },
    "--source": {"required": True, "help": "a file, a folder, or socket://HOST:PORT"},
    "--format": {
        "choices": ["parquet", "text"],
        "default": "parquet",
        "help": "of source files",
    },
    "--live": {
        "action": "store_true",
        "help": "look for new files every second until stopped",
    },
    "--feed-name": {
        "required": True,
        "help": "what this feed is called in the message table",
    },
    "--checkpoint-dir": {"required": True, "help": "give the same one again to resume"},
    "--model-dir": {
        "required": True,
        "help": "where features and model versions are committed",
    },
    "--model-store": {
        "required": True,
        "help": "a model folder, or a folder of saved tables",
    },
    "--results-dir": {"required": True},
    "--output-dir": {"required": True},
    "--features-dir": {
        "required": True,
        "help": "the folder of a job that saved features",
    },
    "--algo": {"choices": (*ALGOS, NAIVE_BAYES), "required": True},
    "--algos": {
        "choices": ALGOS,
        "nargs": "+",
        "default": ALGOS,
        "help": "trained side by side",
    },
    "--dim": {
        "type": int,
        "default": 32,
        "help": "width of the word vectors (default: 32)",
    },
    "--saved-dim": {
        "type": int,
        "help": "which width to take from a folder of saved tables",
    },
    "--stop-words": {
        "help": "Parquet with a `word` column (default: Spark's English list)"
    },
    "--kind": {"choices": KINDS, "default": WORD_VECTORS, "help": "of features"},
    "--pca-k": {
        "type": int,
        "help": "reduce word vectors to this many principal components",
    },
    "--k": {"type": int, "default": NUM_CLUSTERS, "help": "the number of clusters"},
    "--counts": {"type": int, "nargs": "+", "default": K_VALUES, "help": "of clusters"},
    "--folds": {"type": int, "default": FOLDS, "help": "of the cross-validation"},
    "--settings": {
        "type": json.loads,
        "default": SETTINGS,
        "help": 'like {"svm": [0.01, 0.1]}',
    },
    "--shard-rows": {
        "type": int,
        "default": SHARD_ROWS,
        "help": "messages per sequential pass",
    },
    "--shard-terms": {
        "type": int,
        "default": SHARD_TERMS,
        "help": "terms per word-vector shard",
    },
    "--bootstrap": {
        "help": "fit features on this corpus, not on the feed; a live job needs one"
    },
    "--lateness": {
        "type": int,
        "help": "seconds of feed that a live job waits for late lines",
    },
    "--quiet-seconds": {
        "type": float,
        "help": "the pause after which a live job learns the rest",
    },
    "--max-batches": {"type": int, "help": "leave later batches to the next run"},
}
SOURCE_OPTIONS = ("--source", "--format", "--live", "--checkpoint-dir")
STREAMING_OPTIONS = ("--lateness", "--quiet-seconds", "--max-batches")
TRAINING_OPTIONS = (*SOURCE_OPTIONS, "--model-dir", *STREAMING_OPTIONS)
SAVED_MODEL_OPTIONS = ("--model-store", "--saved-dim")
EMBEDDING_OPTIONS = ("--dim", "--stop-words", "--shard-terms")
CLASSIFIER_OPTIONS = ("--algos", "--shard-rows")


def train_classifiers(spark: SparkSession, args: Args) -> DataFrame:
    """Fit word vectors on a feed and train classifiers on them in one-second batches."""
    return training.train_classifiers(
        **_build_fitting_kwargs(spark, args),
        **_build_classifier_kwargs(args),
        **_words(spark, args),
    )


def train_tfidf_classifiers(spark: SparkSession, args: Args) -> DataFrame:
    """Train classifiers on a feed's TF-IDF vectors in one-second batches."""
    return training.train_tfidf_classifiers(
        **_build_fitting_kwargs(spark, args),
        **_build_classifier_kwargs(args),
        stop_words=_stop_words(spark, args),
    )


def train_naive_bayes(spark: SparkSession, args: Args) -> DataFrame:
    """Train a naive Bayes classifier on a feed, without fitting features first."""
    dirs = (args.model_dir, args.checkpoint_dir)
    stop_words = _stop_words(spark, args)
    return training.train_naive_bayes(
        _build_source(spark, args), *dirs, stop_words=stop_words
    )


def train_on_features(spark: SparkSession, args: Args) -> DataFrame:
    """Train classifiers on a feed using a feature pipeline saved by another job."""
    return training.train_on_feed(
        **_build_training_kwargs(spark, args),
        learner=ClassifierLearner(args.algos, shard_rows=args.shard_rows),
        features=ModelFolder(spark, args.features_dir).features(),
    )


def resume_classifier(spark: SparkSession, args: Args) -> DataFrame:
    """Resume training a saved classifier in a new model directory."""
    classifier = open_model_store(spark, args.model_store).classifier(
        args.algo, args.saved_dim
    )
    return training.resume_classifier(
        **_build_training_kwargs(spark, args),
        saved=classifier,
        shard_rows=args.shard_rows,
    )


def train_clusters(spark: SparkSession, args: Args) -> DataFrame:
    """Fit word vectors and a 2D PCA projection on a feed, and train k-means on the result."""
    return training.train_clusters(
        **_build_fitting_kwargs(spark, args), k=args.k, **_words(spark, args)
    )


def resume_clusters(spark: SparkSession, args: Args) -> DataFrame:
    """Resume training a saved clustering model in a new model directory."""
    clusterer = open_model_store(spark, args.model_store).clusterer(args.saved_dim)
    return training.resume_clusters(
        **_build_training_kwargs(spark, args), saved=clusterer
    )


def train_word_vectors(spark: SparkSession, args: Args) -> DataFrame:
    """Train word vectors on an entire feed and save them for other jobs."""
    dirs = (args.output_dir, args.checkpoint_dir)
    return training.learn_word_vectors(
        _build_source(spark, args), *dirs, **_words(spark, args)
    ).words


def evaluate(spark: SparkSession, args: Args) -> DataFrame:
    """Evaluate a classifier on a feed and save its confusion matrix and metrics."""
    return scoring.evaluate_classifier(
        **_build_scoring_kwargs(spark, args), algo=args.algo
    )


def report(spark: SparkSession, args: Args) -> DataFrame:
    """Show the labelled confusion matrix for the results saved by `evaluate`."""
    return unpivot_confusion_matrix(
        read_published(spark, f"{args.results_dir}/overall"), "save_id"
    )


def classify(spark: SparkSession, args: Args) -> DataFrame:
    """Classify every message in a feed and save the predictions."""
    return scoring.classify_feed(**_build_scoring_kwargs(spark, args), algo=args.algo)


def assign_clusters(spark: SparkSession, args: Args) -> DataFrame:
    """Save the coordinates, class and cluster of every labelled message in a feed."""
    return scoring.assign_clusters(**_build_scoring_kwargs(spark, args))


def ingest_feed(spark: SparkSession, args: Args) -> DataFrame:
    """Merge a feed into a message table and quarantine invalid records."""
    feeds = {args.feed_name: _build_source(spark, args)}
    return ingest.ingest_feeds(feeds, args.output_dir, args.checkpoint_dir)


def fit_features(spark: SparkSession, args: Args) -> DataFrame:
    """Fit and save a text feature pipeline for `train-on-features`."""
    corpus = spark.read.parquet(args.corpus)
    recipe = FeatureRecipe(kind=args.kind, pca_k=args.pca_k, **_words(spark, args))
    return jobs.fit_and_apply_chain(corpus, args.output_dir, recipe)


def holdout(spark: SparkSession, args: Args) -> DataFrame:
    """Train and evaluate a classifier on a 10:1 train/test split of a corpus."""
    corpus = spark.read.parquet(args.corpus)
    return jobs.evaluate_on_holdout(
        corpus,
        args.output_dir,
        algo=args.algo,
        shard_rows=args.shard_rows,
        **_words(spark, args),
    )


def cluster_corpus(spark: SparkSession, args: Args) -> DataFrame:
    """Cluster a corpus using only its text."""
    corpus = spark.read.parquet(args.corpus)
    return jobs.cluster_corpus(corpus, args.output_dir, k=args.k, **_words(spark, args))


def tune_settings(spark: SparkSession, args: Args) -> DataFrame:
    """Tune classifier hyperparameters by cross-validation on stored vectors."""
    vectors = spark.read.parquet(args.vectors)
    options = {
        "settings": args.settings,
        "folds": args.folds,
        "shard_rows": args.shard_rows,
    }
    return jobs.tune_settings(vectors, args.output_dir, width=args.dim, **options)


def tune_cluster_count(spark: SparkSession, args: Args) -> DataFrame:
    """Evaluate several values of k on stored vectors, using a saved clustering model's PCA axes."""
    axes = open_model_store(spark, args.model_store).clusterer(args.saved_dim).word_axes
    vectors = spark.read.parquet(args.vectors)
    return jobs.tune_cluster_count(
        vectors, args.output_dir, axes=axes, counts=args.counts
    )


def classify_corpus(spark: SparkSession, args: Args) -> DataFrame:
    """Update the stored predictions for a corpus using a classifier's latest version."""
    classifier = open_model_store(spark, args.model_store).classifier(
        args.algo, args.saved_dim
    )
    corpus = spark.read.parquet(args.corpus)
    return jobs.update_predictions(corpus, args.output_dir, classifier).read()


def run(spark: SparkSession, args: Args) -> DataFrame:
    """Run a named query on a directory of input tables."""
    result = run_query(args.query, spark, args.data_dir, args.save_to)
    return publish(result, f"{args.save_to}/result") if args.save_to else result


COMMANDS: dict[Callable[[SparkSession, Args], DataFrame], Sequence[str]] = {
    train_classifiers: (
        *TRAINING_OPTIONS,
        "--bootstrap",
        *CLASSIFIER_OPTIONS,
        *EMBEDDING_OPTIONS,
    ),
    train_tfidf_classifiers: (
        *TRAINING_OPTIONS,
        "--bootstrap",
        *CLASSIFIER_OPTIONS,
        "--stop-words",
    ),
    train_naive_bayes: (*SOURCE_OPTIONS, "--model-dir", "--stop-words"),
    train_on_features: (*TRAINING_OPTIONS, *CLASSIFIER_OPTIONS, "--features-dir"),
    resume_classifier: (
        *TRAINING_OPTIONS,
        *SAVED_MODEL_OPTIONS,
        "--algo",
        "--shard-rows",
    ),
    train_clusters: (*TRAINING_OPTIONS, "--bootstrap", "--k", *EMBEDDING_OPTIONS),
    resume_clusters: (*TRAINING_OPTIONS, *SAVED_MODEL_OPTIONS),
    train_word_vectors: (*SOURCE_OPTIONS, "--output-dir", *EMBEDDING_OPTIONS),
    evaluate: (*SOURCE_OPTIONS, *SAVED_MODEL_OPTIONS, "--results-dir", "--algo"),
    report: ("--results-dir",),
    classify: (*SOURCE_OPTIONS, *SAVED_MODEL_OPTIONS, "--results-dir", "--algo"),
    assign_clusters: (*SOURCE_OPTIONS, *SAVED_MODEL_OPTIONS, "--results-dir"),
    ingest_feed: (*SOURCE_OPTIONS, "--feed-name", "--output-dir"),
    fit_features: ("--corpus", "--output-dir", "--kind", "--pca-k", *EMBEDDING_OPTIONS),
    holdout: ("--corpus", "--output-dir", "--algo", "--shard-rows", *EMBEDDING_OPTIONS),
    cluster_corpus: ("--corpus", "--output-dir", "--k", *EMBEDDING_OPTIONS),
    tune_settings: (
        "--vectors",
        "--output-dir",
        "--dim",
        "--settings",
        "--folds",
        "--shard-rows",
    ),
    tune_cluster_count: ("--vectors", "--output-dir", *SAVED_MODEL_OPTIONS, "--counts"),
    classify_corpus: ("--corpus", "--output-dir", *SAVED_MODEL_OPTIONS, "--algo"),
    run: ("query", "--data-dir", "--save-to"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="postsieve", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("queries", help="List the named queries.").set_defaults(
        command=None
    )
    for command, options in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **CLI_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    if args.command is None:
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("postsieve").setLevel(logging.INFO)
    result = args.command(build_session(), args)
    if "version" in result.columns:
        result = result.orderBy("version", ascending=False)
    result.show()


def _build_source(spark: SparkSession, args: Args) -> Source:
    address = urlsplit(args.source)
    if address.scheme == "socket":
        source = socket_feed(spark, address.hostname, address.port)
    else:
        source_factory = text_feed if args.format == "text" else parquet_feed
        source = source_factory(spark, args.source, live=args.live)
    if source.live:
        _stop_streams_on_interrupt(spark)
    return source


def _stop_streams_on_interrupt(spark: SparkSession) -> None:
    """Stop streams on the first SIGINT so the job can finish gracefully; a second one kills it."""

    def stop_streams() -> None:
        for query in spark.streams.active:
            query.stop()

    def on_interrupt(signum: int, frame: object) -> None:
        signal.signal(signum, signal.SIG_DFL)
        # The interrupted thread may be in the middle of a call to the JVM and cannot make another.
        threading.Thread(target=stop_streams).start()

    signal.signal(signal.SIGINT, on_interrupt)


def _stop_words(spark: SparkSession, args: Args) -> Sequence[str]:
    if args.stop_words:
        return tables.read_stop_words(spark, args.stop_words)
    return StopWordsRemover.loadDefaultStopWords("english")


def _words(spark: SparkSession, args: Args) -> dict:
    stop_words = _stop_words(spark, args)
    return {"dim": args.dim, "stop_words": stop_words, "shard_terms": args.shard_terms}


def _build_training_kwargs(spark: SparkSession, args: Args) -> dict:
    trigger_args = {
        name: getattr(args, name) for name in vars(training.DEFAULT_TRIGGER_POLICY)
    }
    return {
        "feed": _build_source(spark, args),
        "model_dir": args.model_dir,
        "checkpoint_dir": args.checkpoint_dir,
        "pace": training.Pace(
            **{name: value for name, value in trigger_args.items() if value is not None}
        ),
    }


def _build_fitting_kwargs(spark: SparkSession, args: Args) -> dict:
    bootstrap = spark.read.parquet(args.bootstrap) if args.bootstrap else None
    return _build_training_kwargs(spark, args) | {"bootstrap": bootstrap}


def _build_classifier_kwargs(args: Args) -> dict:
    return {"algos": args.algos, "shard_rows": args.shard_rows}


def _build_scoring_kwargs(spark: SparkSession, args: Args) -> dict:
    return {
        "feed": _build_source(spark, args),
        "model_store": args.model_store,
        "results_dir": args.results_dir,
        "checkpoint_dir": args.checkpoint_dir,
        "dim": args.saved_dim,
    }
