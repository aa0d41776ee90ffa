"""Tests for streaming jobs: micro-batch boundaries, late data, restarts, replays and crashes."""

import copy
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from postsieve.models.catalog import Catalog
from postsieve.models.folder import ModelFolder
from postsieve.operators.embedding import Embedding
from postsieve.operators.linear import ALGOS
from postsieve.operators.lookup import TermLookup
from postsieve.operators.tfidf import TfIdf
from postsieve.operators.training import ClassifierLearner
from postsieve.plans.feeds import quarantine_bad_records
from postsieve.plans.registry import QUERIES
from postsieve.sources import feeds, versioned
from postsieve.sources.feeds import Source, socket_feed, text_feed
from postsieve.sources.files import FileSystem
from postsieve.sources.versioned import MARKER, VersionedTable
from postsieve.streaming import ingest, runner, scoring, training
from postsieve.streaming.checkpoints import has_committed
from tests import samples
from tests.compare import assert_same_rows, collect_rows
from tests.jobs import StreamJobHarness
from tests.samples import make_line

STREAMED_TABLES = ("train_lines", "test_lines", "feature_rows")
HAM = ("lunch notes", "ham")
SPAM = ("free cash", "spam")


@pytest.fixture
def job(spark, tmp_path):
    return StreamJobHarness(spark, tmp_path)


@pytest.fixture(scope="module")
def embedding(spark, awkward_dir):
    return Catalog(spark, awkward_dir).embedding(32)


@pytest.fixture(scope="module")
def unbroken(spark, tmp_path_factory, embedding):
    """Return baseline model versions from an uninterrupted run on the whole feed in one file."""
    job = StreamJobHarness(spark, tmp_path_factory.mktemp("unbroken"))
    job.add(*samples.feed(2))
    return job.train(embedding)


def seconds_and_sizes(versions: list[dict]) -> list[tuple[int, int]]:
    return [(row["batch_start"].second, row["n"]) for row in versions]


def delete_last_commit(checkpoint_dir: str) -> None:
    """Delete the last commit to simulate a crash between a handler's writes and Spark's commit."""
    commits_dir = Path(checkpoint_dir) / "stream" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@contextmanager
def crash_before_committing(version_folder: str):
    """Inject and expect a crash between writing the given version's data and its commit marker."""
    original_create = FileSystem.create

    def create_or_crash(fs, path, content=b""):
        if version_folder in path and path.endswith(MARKER):
            raise InterruptedError("staged crash")
        original_create(fs, path, content)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(FileSystem, "create", create_or_crash)
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="staged crash"
        ):
            yield


@contextmanager
def stop_after_one_micro_batch(spark):
    """Call ``query.stop()`` from another thread as soon as one micro-batch has been processed."""
    stop_thread = threading.Thread(target=stop_all, args=[spark])

    @contextmanager
    def process_then_stop():
        yield
        if stop_thread.ident is None:
            [query] = spark.streams.active
            stop_thread.start()
            while query.isActive:
                time.sleep(0.01)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(runner, "temporary_tables", process_then_stop)
        yield
    stop_thread.join()


def stop_all(spark) -> None:
    for query in spark.streams.active:
        query.stop()


@contextmanager
def training_live(job: StreamJobHarness, features, pace: training.Pace):
    """Train in the background until exit, yielding a function that waits for a table version."""

    def wait_for(table: str, version: int) -> None:
        deadline = time.monotonic() + 120
        while version not in job.table(table):
            assert not future.done(), future.result()
            assert time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(job.train, features, pace, ["perceptron"], live=True)
        try:
            yield wait_for
        finally:
            stop_all(job.spark)
    future.result()


@pytest.mark.parametrize(
    "name",
    [
        "ingest_feeds_stream",
        "feed_batch_counts_stream",
        "featurize_feed_stream",
        "train_word_vectors",
        "tfidf_frozen_stream",
        "vocabulary_upsert_stream",
        "approx_frequent_terms_stream",
        "classify_feed_stream",
        "assign_clusters_stream",
        "evaluate_svm_stream",
        "running_metrics_stream",
        "upsert_evaluations_stream",
    ],
)
def test_restart_with_replay_and_late_data_matches_single_run(
    spark, awkward_dir, tmp_path, name
):
    tables = samples.make_edge_case_tables()
    data_dir = samples.write_tables(
        tmp_path, tables | {t: tables[t][::2] for t in STREAMED_TABLES}
    )
    output_dir = str(tmp_path / "out")
    QUERIES[name](spark, data_dir, output_dir)

    delete_last_commit(f"{output_dir}/checkpoint")
    for table in STREAMED_TABLES:
        samples.write_rows(
            tmp_path / f"{table}.parquet" / "late.parquet", table, tables[table][1::2]
        )
    assert_same_rows(
        QUERIES[name](spark, data_dir, output_dir), QUERIES[name](spark, awkward_dir)
    )


def test_training_is_independent_of_micro_batch_boundaries(
    job, embedding, unbroken, awkward_dir
):
    for part in range(3):
        job.add(*samples.feed(2)[part::3])
    assert_same_rows(job.train(embedding, files_per_trigger=1), unbroken)
    assert sorted({second for second, _ in seconds_and_sizes(unbroken)}) == [0, 1, 3, 7]
    rejects_df = job.table("rejects").read().drop("received_at")
    assert_same_rows(rejects_df, quarantine_bad_records(job.spark, awkward_dir))


@pytest.mark.parametrize(
    "moment",
    [
        "rejects/version=0",
        "queue/version=0",
        "features/version=0",
        "versions/version=2",
    ],
)
def test_training_after_crash_matches_uninterrupted_run(
    job, embedding, unbroken, moment
):
    job.add(*samples.feed(2))
    with crash_before_committing(moment):
        job.train(embedding)
    assert_same_rows(job.train(embedding), unbroken)


@pytest.mark.parametrize("name", ["restart_perceptron_stream", "train_clusters_stream"])
def test_uncommitted_version_and_replay_do_not_change_results(
    spark, awkward_dir, tmp_path, name
):
    with crash_before_committing("versions/version=2"):
        QUERIES[name](spark, awkward_dir, str(tmp_path))
    delete_last_commit(f"{tmp_path}/checkpoint")
    resumed_df = QUERIES[name](spark, awkward_dir, str(tmp_path))
    assert len(list(tmp_path.glob("versions/version=2/attempt=*"))) == 2
    assert_same_rows(resumed_df, QUERIES[name](spark, awkward_dir))


def test_task_retries_do_not_change_model_versions(job, setting, embedding, unbroken):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("staged loss of an executor")

    def inject_task_failure(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    job.add(*samples.feed(2))
    source = Source(inject_task_failure(job.feed().rows))
    features = copy.copy(embedding)
    features.transform = lambda df: inject_task_failure(embedding.transform(df))
    versions_df = training.train_on_feed(
        source, *job.folders, ClassifierLearner(ALGOS), features
    )
    assert_same_rows(versions_df.drop("micro_batch"), unbroken)


def test_micro_batch_recomputation_is_deterministic(
    job, monkeypatch, embedding, unbroken
):
    monkeypatch.setattr(runner, "cached", nullcontext)
    for part in range(2):
        job.add(*samples.feed(2)[part::2])
    assert_same_rows(job.train(embedding, files_per_trigger=1), unbroken)


def test_stopped_or_replayed_run_trains_on_each_batch_exactly_once(
    job, embedding, unbroken
):
    job.add(*samples.feed(2))
    assert_same_rows(job.train(embedding, training.Pace(max_batches=1)), unbroken[:3])
    for _ in range(2):
        delete_last_commit(job.checkpoint)
        assert_same_rows(job.train(embedding), unbroken)


def test_trains_on_late_rows_exactly_once_with_frozen_features(job, embedding):
    fit_row_counts = []

    def fit(messages_df):
        fit_row_counts.append(messages_df.count())
        return embedding

    job.add(make_line(1, 0, HAM, SPAM), make_line(2, 4, SPAM))
    first_run = job.train(fit, algos=["svm"])
    job.add(make_line(1, 0, HAM, SPAM), make_line(3, 0.5, HAM), make_line(4, 9, SPAM))
    second_run = job.train(fit, algos=["svm"])
    assert second_run[:2] == first_run
    assert seconds_and_sizes(second_run) == [(0, 2), (4, 1), (0, 1), (9, 1)]
    assert (second_run[-1]["rows_seen"], fit_row_counts) == (5, [3])
    with pytest.raises(ValueError, match="cannot resume"):
        job.train(fit, algos=["perceptron"])


def test_training_rejects_resume_with_different_features(
    spark, job, embedding, awkward_dir
):
    job.add(make_line(1, 0, HAM, SPAM))
    job.train(embedding)
    with pytest.raises(ValueError, match="frozen on features 'saved-32'"):
        job.train(Catalog(spark, awkward_dir).embedding(64))


def test_live_job_trains_on_windows_behind_watermark(spark, job, embedding):
    job.add(make_line(1, 0, HAM, SPAM), make_line(2, 8, SPAM), make_line(3, 9, HAM))
    with training_live(
        job, embedding, training.Pace(lateness=2, quiet_seconds=600)
    ) as wait_for:
        wait_for("versions", 0)
        job.add(make_line(4, 8.5, HAM), make_line(5, 20, SPAM))
        wait_for("versions", 2)
    versions_df = job.table("versions").read(numbered=True).orderBy("version")
    assert versions_df.selectExpr("batch % 60", "n").collect() == [
        (0, 2),
        (8, 2),
        (9, 1),
        (20, 1),
    ]
    assert ModelFolder(spark, job.output).classifier("perceptron").model.rows_seen == 6


def test_live_job_trains_on_all_pending_rows_when_idle(job, embedding):
    job.add(make_line(1, 0, HAM, SPAM))
    with training_live(job, embedding, training.Pace(quiet_seconds=0)) as wait_for:
        wait_for("versions", 0)
    assert job.table("versions").read().select("n").collect() == [(2,)]


def test_live_job_requires_prefitted_features(job, embedding):
    job.add(make_line(1, 0, HAM, SPAM))
    with pytest.raises(ValueError, match="bootstrap corpus"):
        job.train(lambda messages_df: embedding, live=True)


@pytest.mark.parametrize(
    "name",
    [
        "restart_perceptron_stream",
        "train_perceptron_stream",
        "train_clusters_stream",
        "train_tfidf_classifier_stream",
    ],
)
def test_resume_after_stop_matches_uninterrupted_run(
    spark, tmp_path, monkeypatch, name
):
    tables = samples.make_edge_case_tables()
    data_dir = samples.write_tables(tmp_path, tables)
    for table in ("train_lines", "feature_rows"):
        for part in range(3):
            file = tmp_path / f"{table}.parquet" / f"{part}.parquet"
            samples.write_rows(file, table, tables[table][part::3])
    expected = collect_rows(QUERIES[name](spark, data_dir, f"{tmp_path}/unbroken"))

    monkeypatch.setattr(feeds, "BYTES_PER_CORE_AND_TRIGGER", 1)
    with stop_after_one_micro_batch(spark):
        QUERIES[name](spark, data_dir, f"{tmp_path}/stopped")
    if name != "restart_perceptron_stream":
        assert not ModelFolder(spark, f"{tmp_path}/stopped").has_features
    assert_same_rows(QUERIES[name](spark, data_dir, f"{tmp_path}/stopped"), expected)

    def read_versions(run: str):
        table = VersionedTable(spark, f"{tmp_path}/{run}/versions")
        return table.read(numbered=True).drop("micro_batch", "feature_id")

    assert_same_rows(read_versions("stopped"), read_versions("unbroken"))


def test_end_of_input_requires_all_files_committed_regardless_of_name(spark, tmp_path):
    job = StreamJobHarness(spark, tmp_path / "with space é")
    for i in range(12):
        (job.source / f"100% of {i}.txt").write_text("[]" * (i % 2))
    feed = text_feed(spark, str(job.source), files_per_trigger=1)
    assert runner.StreamJob(feed, *job.folders).run(lambda batch_df, batch_id: None)
    (job.source / "unread.txt").write_text("[]")
    assert not has_committed(spark, f"{job.checkpoint}/stream", feed.present_files())


def test_query_returns_one_row_per_window_after_late_update(spark, tmp_path):
    initial_lines = {"train_lines": [make_line(1, 0, HAM, SPAM), make_line(2, 4, SPAM)]}
    data_dir = samples.write_tables(
        tmp_path, samples.make_edge_case_tables() | initial_lines
    )
    QUERIES["resume_classifier_stream"](spark, data_dir, f"{tmp_path}/out")
    late_path = tmp_path / "train_lines.parquet" / "late.parquet"
    samples.write_rows(late_path, "train_lines", [make_line(3, 0.5, HAM)])
    windows_df = QUERIES["resume_classifier_stream"](spark, data_dir, f"{tmp_path}/out")
    window_0, window_4 = windows_df.orderBy("batch_start").collect()
    assert window_0.rows_seen == window_4.rows_seen + 1


def test_large_embedding_is_joined_once_and_temp_data_is_removed(
    job, embedding, monkeypatch
):
    joins = []
    original_encode = TermLookup._encode_in_blocks
    monkeypatch.setattr(
        TermLookup,
        "_encode_in_blocks",
        lambda *args: joins.append(1) or original_encode(*args),
    )
    checkpoint_dir = Path(job.spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    job.add(*samples.feed(2))
    large_embedding = Embedding(
        embedding.words, 32, embedding.stop_words, "large", broadcast_bytes=0
    )
    assert len(job.train(large_embedding, algos=["svm"])) == 4
    assert (len(joins), set(checkpoint_dir.iterdir())) == (1, paths_before)


def test_long_live_run_expires_and_compacts_old_versions(job, embedding, monkeypatch):
    monkeypatch.setattr(feeds, "BYTES_PER_CORE_AND_TRIGGER", 1)
    monkeypatch.setattr(versioned, "MERGED_VERSIONS", 3)
    for second in range(10):
        job.add(make_line(second, second, HAM, SPAM, (None, "ham")))
    with training_live(job, embedding, training.Pace(lateness=0)) as wait_for:
        wait_for("rejects", 9)
        wait_for("versions", 8)
    assert [path.name for path in Path(job.output, "queue").iterdir()] == ["version=9"]
    assert job.table("rejects").versions == [8, 9]
    assert (
        job.table("rejects").read().count()
        == job.table("versions").read().count()
        == 10
    )


def test_evaluation_rejects_different_algorithm_or_training_run(
    job, embedding, tmp_path
):
    job.add(make_line(1, 0, HAM, SPAM))
    job.train(embedding)
    retrain_job = StreamJobHarness(job.spark, tmp_path / "again")
    retrain_job.add(make_line(1, 0, SPAM))
    retrain_job.train(embedding)
    eval_dirs = (f"{tmp_path}/results", f"{tmp_path}/results-checkpoint")
    assert (
        scoring.evaluate_classifier(job.feed(), job.output, *eval_dirs, algo="svm")
        .first()
        .n
        == 2
    )
    for store, algo in ((job.output, "perceptron"), (retrain_job.output, "svm")):
        with pytest.raises(ValueError, match="results are for svm version 0"):
            scoring.evaluate_classifier(job.feed(), store, *eval_dirs, algo=algo)


def test_count_by_second_rejects_different_checkpoint(job):
    job.add(make_line(1, 0, HAM))
    ingest.count_by_second(job.feed(), *job.folders)
    with pytest.raises(ValueError, match="another checkpoint"):
        ingest.count_by_second(job.feed(), job.output, f"{job.checkpoint}-new")


def test_replay_with_new_checkpoint_ingests_only_new_rows(job):
    job.add(make_line(1, 0, HAM, SPAM), make_line(2, 30, HAM, (None, "ham")))
    ingest.ingest_feeds({"a": job.feed()}, *job.folders)
    job.add(make_line(3, 5, HAM))
    job.add()
    replayed_feeds = {"a": job.feed(files_per_trigger=1)}
    stored_df = ingest.ingest_feeds(replayed_feeds, job.output, f"{job.checkpoint}-new")
    assert sorted(stored_df.select("line_id", "pos").collect()) == [
        (1, 0),
        (1, 1),
        (2, 0),
        (3, 0),
    ]
    rejects_df = job.table("rejects").read().select(*ingest.MESSAGE_KEY, "reason")
    assert rejects_df.collect() == [("a", 2, 1, "null_body")]
    with pytest.raises(ValueError, match="another checkpoint"):
        ingest.ingest_feeds({"a": job.feed()}, *job.folders)


def test_non_replayable_source_accumulates_counts_across_runs(job):
    job.add(make_line(1, 0, HAM, SPAM))
    source_without_ids = Source(job.feed().rows.drop("line_id"), replayable=False)
    for run_count in (1, 2):
        [counts] = ingest.count_by_second(source_without_ids, *job.folders).collect()
        assert (counts.lines, counts.usable) == (run_count, 2 * run_count)


def test_socket_feed_schema_matches_text_feed(spark, job):
    feed = socket_feed(spark, "localhost", 6100)
    assert feed.rows.dtypes == text_feed(spark, str(job.source)).rows.dtypes
    assert (feed.rows.isStreaming, feed.live, feed.replayable) == (True, True, False)


def test_text_feed_reads_files_once_and_keeps_duplicate_lines(spark, job):
    (job.source / "a.txt").write_text(
        '[["s", "é", "junk"], ["s", "", "ham"], ["s", "x"]]\n{bad\n' * 2
    )
    ingest.land_complete_messages(text_feed(spark, str(job.source)), *job.folders)
    (job.source / "b.txt").write_text('[["s", "é", "junk"]]')
    landed_df = ingest.land_complete_messages(
        text_feed(spark, str(job.source)), *job.folders
    )
    assert sorted(landed_df.collect()) == [("", "ham")] * 2 + [("é", "junk")] * 3


def test_assigns_unique_ids_to_lines_without_ids(spark, job, awkward_dir):
    (job.source / "a.txt").write_text('[["s", "cash", null]]\n' * 3)
    feed = text_feed(spark, str(job.source))
    predictions_df = scoring.classify_feed(
        feed, awkward_dir, *job.folders, algo="svm", dim=32
    )
    assert len({row.line_id for row in predictions_df.collect()}) == 3


def test_evaluation_retains_all_batches_and_rejects_newer_model(
    spark, job, awkward_dir, tmp_path
):
    def evaluate(model_store: str):
        feed = job.feed(files_per_trigger=1)
        return scoring.evaluate_classifier(
            feed, model_store, *job.folders, algo="svm", dim=32
        )

    assert evaluate(awkward_dir).select("n", "f1").collect() == [(0, 0)]
    job.add(make_line(1, 0, HAM, SPAM))
    job.add(make_line(2, 0, HAM))
    with crash_before_committing("overall/version=1"):
        evaluate(awkward_dir)
    assert evaluate(awkward_dir).first().n == 3
    batches_df = job.table("batches").read(numbered=True)
    assert sorted(batches_df.selectExpr("version", "tn + fp + fn + tp").collect()) == [
        (0, 2),
        (1, 1),
    ]

    newer_model = {"linear_models": [(99, 32, True, "svm", 0, [0.0] * 32, 0.0)]}
    with pytest.raises(ValueError, match="latest is 99"):
        evaluate(
            samples.write_tables(
                tmp_path / "newer", samples.make_edge_case_tables() | newer_model
            )
        )


def test_resumed_stream_does_not_refit_vocabulary(
    spark, awkward_dir, tmp_path, monkeypatch
):
    first_run = collect_rows(
        QUERIES["tfidf_frozen_stream"](spark, awkward_dir, str(tmp_path))
    )
    monkeypatch.delattr(TfIdf, "fit")
    assert_same_rows(
        QUERIES["tfidf_frozen_stream"](spark, awkward_dir, str(tmp_path)), first_run
    )
