"""Tests for versioned tables, upserts, model persistence and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, count, count_if, lit

from postsieve.functions.metrics import sum_counts
from postsieve.models.catalog import Catalog
from postsieve.models.folder import ModelFolder
from postsieve.models.ready import IDENTITY_SCHEMA, Classifier, Clusterer
from postsieve.models.verdicts import PredictionTable
from postsieve.operators.features import StoredVectors
from postsieve.operators.labels import assign_train_test_split
from postsieve.plans import corpus, feeds, learning
from postsieve.sources import versioned
from postsieve.sources.keyed import KeyedTable
from postsieve.sources.versioned import VersionedTable, publish, read_published
from postsieve.sources.workspace import materialize, shared_dir
from tests import samples
from tests.compare import assert_same_rows


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_commit_is_idempotent_per_version(spark, tmp_path):
    path = str(tmp_path / "with space")
    VersionedTable(spark, path).commit(3, spark.range(2))
    table = VersionedTable(spark, path, "id long")
    table.commit(3, spark.range(5))
    table.commit_local(10, [{"id": 7}])
    table.commit_local(10, [{"id": 8}])
    assert (table.versions, ids(table.read()), ids(table.latest())) == (
        [3, 10],
        [0, 1, 7],
        [7],
    )


def test_failed_write_commits_nothing_and_can_be_retried(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id long")
    with pytest.raises(PySparkException):
        table.commit(0, spark.range(9).filter(assert_true(col("id") < 8).isNull()))
    with pytest.raises(InterruptedError), table.writing(0) as folder:
        spark.range(9).write.mode("append").parquet(folder.path)
        raise InterruptedError
    assert ids(VersionedTable(spark, str(tmp_path), "id long").read()) == []
    table.commit(0, spark.range(2))
    assert ids(VersionedTable(spark, str(tmp_path)).read()) == [0, 1]


def test_publish_supersedes_previous_version_without_deleting_it(spark, tmp_path):
    first_df = publish(spark.range(2), str(tmp_path))
    publish(spark.range(3), str(tmp_path))
    assert (ids(first_df), ids(read_published(spark, str(tmp_path)))) == (
        [0, 1],
        [0, 1, 2],
    )


def test_supersede_expires_only_snapshots_from_current_run(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).commit(0, spark.range(1))
    table = VersionedTable(spark, str(tmp_path))
    for version in (1, 2, 3):
        table.supersede(version, spark.range(version))
    assert VersionedTable(spark, str(tmp_path)).versions == [0, 2, 3]


@pytest.mark.parametrize("rewrite_bytes", [0, 2**30])
def test_upsert_is_idempotent_across_replays_and_restarts(
    spark, tmp_path, rewrite_bytes
):
    def open_table() -> KeyedTable:
        limits = {"rewrite_bytes": rewrite_bytes, "max_pending": 2}
        return KeyedTable(
            spark, str(tmp_path), "id long, n long", ["id"], sum_counts("n"), **limits
        )

    table = open_table()
    for version in range(8):
        updates_df = spark.range(version + 1, numPartitions=1).withColumn(
            "n", lit(1).cast("long")
        )
        table.upsert(version, updates_df)
        open_table().upsert(version, updates_df)
        assert sorted(open_table().read().collect()) == [
            (i, version + 1 - i) for i in range(version + 1)
        ]


def test_append_compacts_versions_from_current_run_without_data_loss(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MERGED_VERSIONS", 2)
    VersionedTable(spark, str(tmp_path)).append(0, spark.range(1))
    log = VersionedTable(spark, str(tmp_path))
    for version in range(1, 12):
        for _ in range(2):
            log.append(version, spark.range(version, version + 1, numPartitions=1))
        assert ids(VersionedTable(spark, str(tmp_path)).read()) == list(
            range(version + 1)
        )
    assert (
        log.versions == VersionedTable(spark, str(tmp_path)).versions == [0, 8, 10, 11]
    )
    assert len(list(tmp_path.iterdir())) == 5


def scores(spark, save_id: int, scores_by_mail_id: dict, lineage: str = "first"):
    model_key = ("svm", "saved-32", lineage)
    rows = [
        (mail_id, *model_key, save_id, score)
        for mail_id, score in scores_by_mail_id.items()
    ]
    return spark.createDataFrame(rows, f"mail_id long, {IDENTITY_SCHEMA}, score double")


def test_retrained_model_overwrites_predictions_regardless_of_version(spark, tmp_path):
    table = PredictionTable(spark, str(tmp_path))
    table.merge(scores(spark, 1103, {1: -1.0, 2: -1.0}))
    table.merge(scores(spark, 9, {1: 1.0}, lineage="retrained"))
    predictions = sorted(table.read().select("mail_id", "lineage", "verdict").collect())
    assert predictions == [(1, "retrained", "spam"), (2, "first", "ham")]


def test_prediction_merge_upserts_idempotently(spark, tmp_path):
    table = PredictionTable(spark, str(tmp_path))
    old_df = scores(spark, 1, {1: -1.0, 2: 1.0, 3: 1.0})
    new_df = scores(spark, 2, {2: 0.0, 3: 2.0, 4: 1.0})
    table.merge(old_df)
    assert table.changed().count() == 0
    for scores_df in (new_df, new_df, old_df):
        table.merge(scores_df)
        predictions = sorted(
            table.read().select("mail_id", "save_id", "verdict").collect()
        )
        assert predictions == [
            (1, 1, "ham"),
            (2, 2, "ham"),
            (3, 2, "spam"),
            (4, 2, "spam"),
        ]
        assert table.changed().collect() == [(2, 1.0, 0.0, "ham")]


def test_quarantine_rerun_does_not_duplicate_rejects(spark, awkward_dir, tmp_path):
    first_run_df = feeds.quarantine_bad_records(spark, awkward_dir, str(tmp_path))
    feeds.quarantine_bad_records(spark, awkward_dir, str(tmp_path))
    assert_same_rows(read_published(spark, f"{tmp_path}/rejects"), first_run_df)


def test_holdout_split_is_ten_to_one_and_partitioned_by_split(
    spark, small_dir, tmp_path
):
    split_df = corpus.holdout_split(spark, small_dir, str(tmp_path))
    for subset_df in (
        split_df,
        split_df.filter("class = 'ham'"),
        split_df.filter("class = 'spam'"),
    ):
        n, n_test = subset_df.agg(count("*"), count_if(col("split") == "test")).first()
        assert abs(n_test - n / 11) <= 2 + 1.3 * np.sqrt(n)
    mail_df = spark.read.parquet(f"{small_dir}/mail.parquet")
    for split in ("train", "test"):
        [partition_dir] = tmp_path.rglob(f"split={split}")
        assert_same_rows(
            spark.read.parquet(str(partition_dir)),
            mail_df.filter(assign_train_test_split("mail_id") == split),
        )


def test_catalog_skips_incomplete_saves(spark, awkward_dir):
    catalog = Catalog(spark, awkward_dir)
    saves = samples.make_edge_case_tables()["linear_models"]
    committed_ids = [save[0] for save in saves if save[1:4] == (64, True, "svm")]
    assert catalog.classifier("svm", 64).model.save_id == max(committed_ids)
    assert len(catalog.clusterer(64).centres.counts) == 2
    with pytest.raises(LookupError):
        catalog.classifier("svm", 16)


def test_rejects_model_with_mismatched_dimension(spark, awkward_dir, tmp_path):
    catalog = Catalog(spark, awkward_dir)
    with pytest.raises(ValueError, match="128 wide"):
        Classifier(catalog.embedding(32), catalog.classifier("svm", 128).model)
    with pytest.raises(ValueError, match="128 wide"):
        Clusterer(StoredVectors(2), np.eye(2, 128), catalog.clusterer(128).centres)

    truncated_models = [(1, 32, True, "svm", 0, [1.0, 2.0], 0.0)]
    samples.write_tables(
        tmp_path, samples.make_edge_case_tables() | {"linear_models": truncated_models}
    )
    with pytest.raises(ValueError, match="2 wide"):
        Catalog(spark, str(tmp_path)).classifier("svm", 32)


def test_model_is_not_loaded_with_newer_features(spark, awkward_dir, tmp_path):
    learning.svm_batch_updates(spark, awkward_dir, str(tmp_path))
    store = ModelFolder(spark, str(tmp_path))
    assert store.classifier("svm").model.save_id == 3
    store.save_features(Catalog(spark, awkward_dir).embedding(32))
    with pytest.raises(LookupError, match="present features"):
        store.classifier("svm")


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(conf={}, sparkContext=context))
