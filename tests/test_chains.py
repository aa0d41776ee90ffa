"""Tests for training with previously fitted and saved feature pipelines (chains)."""

import math

import numpy as np
import pytest

from postsieve import jobs
from postsieve.models.folder import ModelFolder
from postsieve.operators.recipes import TF_IDF_AND_LENGTH, FeatureRecipe
from postsieve.operators.training import ClassifierLearner
from postsieve.plans.common_sql import LABELLED_MAIL, TERMS, labelled_records_cte
from postsieve.plans.experiments import train_on_saved_chains_stream
from postsieve.sources import tables
from postsieve.streaming import training
from tests import plain, samples
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.jobs import StreamJobHarness

CHAINS = ("words", "plane", "tfidf")
COVERAGE_BY_SECOND = f"""
WITH vocabulary AS (
    WITH {LABELLED_MAIL}, {TERMS} SELECT term, count(*) AS seen FROM terms GROUP BY term
),
chains (chain, width, least) AS (
    VALUES ('words', 128, 5), ('plane', 2, 5)
    UNION ALL SELECT 'tfidf', count(*) + 1, 1 FROM vocabulary
),
{labelled_records_cte("train_lines")}, {TERMS}
SELECT chain, batch_start, width, count(DISTINCT id) AS n,
    count(*) FILTER (seen >= least) AS n_known
FROM messages LEFT JOIN terms USING (id) LEFT JOIN vocabulary USING (term), chains
GROUP BY ALL"""


@pytest.mark.parametrize("query", ["train_on_saved_chains_stream"])
def test_each_chain_has_unique_id_and_expected_width_and_coverage(
    spark, outcome, query, data_dir
):
    actual = plain.only(outcome.rows, "chain", "batch_start", "width", "n", "n_known")
    assert_same_rows(actual, run_sql(data_dir, COVERAGE_BY_SECOND))
    saved_chains = [
        ModelFolder(spark, f"{outcome.output_dir}/chains/{c}").features()
        for c in CHAINS
    ]
    assert len({chain.feature_id for chain in saved_chains}) == len(CHAINS)
    for name, chain in zip(CHAINS, saved_chains, strict=True):
        store = ModelFolder(spark, f"{outcome.output_dir}/models/{name}")
        feature_ids = [
            row.feature_id for row in store.history(ClassifierLearner).collect()
        ]
        assert feature_ids == [chain.feature_id] * (len(outcome.rows) // len(CHAINS))


def test_chains_reach_target_accuracy_and_rerun_skips_fitting(
    spark, large_dir, tmp_path, monkeypatch
):
    rows = collect_rows(train_on_saved_chains_stream(spark, large_dir, str(tmp_path)))
    for _, batches in plain.group_by_key(rows, "chain"):
        accuracies, sizes = plain.columns_to_array(batches, "accuracy", "n").T
        assert np.average(accuracies, weights=sizes) >= 0.85
    monkeypatch.delattr(jobs, "fit_features")
    assert_same_rows(
        train_on_saved_chains_stream(spark, large_dir, str(tmp_path)), rows
    )


def test_resumed_chains_match_uninterrupted_standalone_jobs(
    spark, awkward_dir, tmp_path
):
    mail = tables.read_table(spark, awkward_dir, "mail")
    lines = samples.feed(2)
    paths = {kind: str(tmp_path / kind) for kind in ("word2vec", TF_IDF_AND_LENGTH)}
    for kind, path in paths.items():
        jobs.fit_features(mail, path, FeatureRecipe(samples.STOP_WORDS, kind, dim=4))
    job = StreamJobHarness(spark, tmp_path / "together")
    learner = ClassifierLearner(["svm"])
    job.add(*lines[:60])
    job.add(*lines[60:])
    for trigger_policy in (training.Pace(max_batches=2), training.Pace()):
        feed = job.feed(files_per_trigger=1)
        combined_df = training.train_on_chains(
            feed, *job.folders, learner, paths, trigger_policy
        )
    for kind, path in paths.items():
        dirs = (f"{path}-model", f"{path}-stream")
        chain = ModelFolder(spark, path).features()
        standalone_df = training.train_on_feed(job.feed(), *dirs, learner, chain).drop(
            "micro_batch"
        )
        assert_same_rows(
            combined_df.filter(combined_df.chain == kind).select(
                *standalone_df.columns
            ),
            standalone_df,
        )


def test_length_feature_is_last_and_included_in_projection(
    spark, awkward_dir, tmp_path
):
    recipe = FeatureRecipe(samples.STOP_WORDS, TF_IDF_AND_LENGTH)
    chain = jobs.fit_features(
        tables.read_table(spark, awkward_dir, "mail"), str(tmp_path), recipe
    )
    mail = tables.read_mail_with_body(spark, awkward_dir).selectExpr(
        "mail_id", "text", "text AS body"
    )
    directions = np.random.default_rng(0).normal(size=(2, chain.width))
    projected = {
        row.mail_id: row.projection for row in chain.project(mail, directions).collect()
    }
    for row in chain.transform(mail).collect():
        vector = np.zeros(chain.width)
        vector[row.indices] = row.feature
        assert vector[-1] == pytest.approx(math.log1p(len(row.body)) / 10)
        assert projected[row.mail_id] == pytest.approx(directions @ vector)
