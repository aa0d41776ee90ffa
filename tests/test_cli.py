"""End-to-end CLI tests, from training through reporting."""

import signal
import threading
import time

import pytest

from postsieve.cli import main
from postsieve.models.folder import ModelFolder
from postsieve.plans.registry import QUERIES
from postsieve.sources.versioned import VersionedTable, read_published


@pytest.fixture
def on_feed(spark, awkward_dir, tmp_path_factory):
    """Return a function that runs a command on the training feed with a fresh checkpoint."""

    def run(command_line: str) -> None:
        checkpoint_dir = tmp_path_factory.mktemp("checkpoint")
        feed_args = f"--source {awkward_dir}/train_lines.parquet --checkpoint-dir {checkpoint_dir}"
        main(f"{command_line} {feed_args}".split())

    return run


def test_queries_command_lists_all_queries(capsys):
    main(["queries"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


@pytest.mark.parametrize("query", ["preview_mail", "classify_mail"])
def test_run_command_saves_query_result(spark, awkward_dir, tmp_path, query):
    main(["run", query, "--data-dir", awkward_dir, "--save-to", str(tmp_path)])
    assert read_published(spark, f"{tmp_path}/result").count() >= 20


@pytest.mark.parametrize(
    "train", ["train-classifiers --dim 8", "train-tfidf-classifiers"]
)
def test_train_evaluate_and_report(on_feed, tmp_path, capsys, train):
    on_feed(f"{train} --model-dir {tmp_path}/model")
    on_feed(
        f"evaluate --model-store {tmp_path}/model --algo svm --results-dir {tmp_path}/test"
    )
    main(["report", "--results-dir", f"{tmp_path}/test"])
    assert "True Pos" in capsys.readouterr().out


def test_reuse_word_vectors_resume_and_classify(spark, on_feed, awkward_dir, tmp_path):
    stop_words_arg = f"--stop-words {awkward_dir}/stop_words.parquet"
    on_feed(
        f"train-word-vectors --dim 8 --output-dir {tmp_path}/words {stop_words_arg}"
    )
    on_feed(
        f"train-on-features --features-dir {tmp_path}/words --model-dir {tmp_path}/a"
    )
    on_feed(
        f"resume-classifier --model-store {tmp_path}/a --algo svm --model-dir {tmp_path}/b"
    )
    initial, resumed = (
        ModelFolder(spark, f"{tmp_path}/{name}").classifier("svm") for name in "ab"
    )
    assert resumed.model.rows_seen == 2 * initial.model.rows_seen
    assert resumed.features.feature_id == initial.features.feature_id

    classify_cmd = (
        f"classify --model-store {tmp_path}/b --algo svm --results-dir {tmp_path}/out"
    )
    with pytest.raises(ValueError, match="8 wide, not 32"):
        on_feed(f"{classify_cmd} --saved-dim 32")
    on_feed(classify_cmd)
    assert (
        VersionedTable(spark, f"{tmp_path}/out/verdicts").read().count()
        > initial.model.rows_seen
    )


def test_train_resume_and_assign_clusters(spark, on_feed, tmp_path):
    on_feed(f"train-clusters --dim 8 --k 3 --model-dir {tmp_path}/a")
    on_feed(f"resume-clusters --model-store {tmp_path}/a --model-dir {tmp_path}/b")
    on_feed(f"assign-clusters --model-store {tmp_path}/b --results-dir {tmp_path}/out")
    assigned_count = VersionedTable(spark, f"{tmp_path}/out/assignments").read().count()
    counts = ModelFolder(spark, f"{tmp_path}/b").clusterer().centres.counts
    assert (len(counts), counts.sum()) == (3, 2 * assigned_count)


def test_interrupted_live_job_trains_on_all_queued_rows(
    spark, on_feed, awkward_dir, tmp_path
):
    def interrupt_after_first_batch():
        deadline = time.monotonic() + 120
        while (
            0 not in VersionedTable(spark, f"{tmp_path}/queue")
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        if spark.streams.active:
            signal.raise_signal(signal.SIGINT)

    original_handler = signal.getsignal(signal.SIGINT)
    threading.Thread(target=interrupt_after_first_batch, daemon=True).start()
    try:
        bootstrap_arg = f"--bootstrap {awkward_dir}/mail.parquet"
        on_feed(
            f"train-classifiers --live {bootstrap_arg} --dim 8 --model-dir {tmp_path}"
        )
    finally:
        signal.signal(signal.SIGINT, original_handler)
    queued_count = VersionedTable(spark, f"{tmp_path}/queue").read().count()
    assert (
        ModelFolder(spark, str(tmp_path)).classifier("svm").model.rows_seen
        == queued_count
    )


def test_ingest_feed_tags_messages_with_feed_name(spark, on_feed, tmp_path):
    on_feed(f"ingest-feed --feed-name inbound --output-dir {tmp_path}")
    messages_df = VersionedTable(spark, f"{tmp_path}/messages").read()
    assert messages_df.select("feed").distinct().collect() == [("inbound",)]


def test_classify_corpus_rerun_does_not_duplicate_predictions(
    spark, awkward_dir, tmp_path
):
    corpus = f"{awkward_dir}/mail.parquet"
    model = f"{awkward_dir} --algo svm --saved-dim 64"
    command = f"classify-corpus --corpus {corpus} --model-store {model} --output-dir {tmp_path}"
    for _ in range(2):
        main(command.split())
    expected_count = spark.read.parquet(corpus).filter("text IS NOT NULL").count()
    assert read_published(spark, f"{tmp_path}/verdicts").count() == expected_count


@pytest.mark.parametrize(
    ("command", "width"),
    [("fit-features --pca-k 3", 3), ("cluster-corpus", 2), ("holdout --algo svm", 8)],
)
def test_corpus_jobs_save_features(spark, awkward_dir, tmp_path, command, width):
    main(
        f"{command} --dim 8 --corpus {awkward_dir}/mail.parquet --output-dir {tmp_path}".split()
    )
    assert ModelFolder(spark, str(tmp_path)).features().width == width


@pytest.mark.parametrize("kind", ["word2vec", "tfidf"])
def test_classifier_dimension_matches_saved_features(
    spark, on_feed, awkward_dir, tmp_path, kind
):
    features_dir = f"{tmp_path}/chain"
    corpus = f"{awkward_dir}/mail.parquet"
    main(
        f"fit-features --kind {kind} --dim 8 --corpus {corpus} --output-dir {features_dir}".split()
    )
    on_feed(
        f"train-on-features --features-dir {features_dir} --shard-rows 16 --model-dir {tmp_path}/m"
    )
    width = ModelFolder(spark, features_dir).features().width
    assert (width == 8) == (kind == "word2vec")
    latest_df = VersionedTable(spark, f"{tmp_path}/m/versions").latest()
    assert set(latest_df.select("dim", "shard_rows").collect()) == {(width, 16)}


def test_shard_terms_option_is_saved_with_features(spark, awkward_dir, tmp_path):
    corpus_arg = f"--corpus {awkward_dir}/mail.parquet"
    main(
        f"fit-features {corpus_arg} --dim 4 --shard-terms 700 --output-dir {tmp_path}".split()
    )
    assert ModelFolder(spark, str(tmp_path)).features().shard_terms == 700


def test_naive_bayes_supports_evaluate_and_classify(spark, on_feed, tmp_path):
    on_feed(f"train-naive-bayes --model-dir {tmp_path}/model")
    model_args = f"--model-store {tmp_path}/model --algo naive_bayes"
    on_feed(f"evaluate {model_args} --results-dir {tmp_path}/test")
    on_feed(f"classify {model_args} --results-dir {tmp_path}/inbound")
    metrics = read_published(spark, f"{tmp_path}/test/overall").first()
    assert metrics.accuracy > 0.8
    assert (
        VersionedTable(spark, f"{tmp_path}/inbound/verdicts").read().count()
        >= metrics.n
    )
    with pytest.raises(ValueError, match="its own folder"):
        on_feed(f"resume-classifier {model_args} --model-dir {tmp_path}/other")


def test_tune_hyperparameters_and_cluster_count(spark, awkward_dir, tmp_path):
    vectors_arg = f"--vectors {awkward_dir}/feature_rows.parquet"
    tuning_args = '--settings {"svm":[0.1,1]} --folds 3'
    main(f"tune-settings {vectors_arg} {tuning_args} --output-dir {tmp_path}/a".split())
    assert read_published(spark, f"{tmp_path}/a/comparison").count() == 2 * 3
    model_args = f"--model-store {awkward_dir} --saved-dim 32"
    main(
        f"tune-cluster-count {vectors_arg} {model_args} --counts 2 5 --output-dir {tmp_path}/b".split()
    )
    assert read_published(spark, f"{tmp_path}/b/comparison").count() == 2 + 5
