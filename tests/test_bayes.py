"""Naive Bayes tests on synthetic mail: hand-computed values, batching, recovery and replay."""

import math

import pytest

from postsieve.models.catalog import open_model_store
from postsieve.models.counts import CountsStore
from postsieve.operators import bayes
from postsieve.sources import tables
from postsieve.sources.versioned import read_published
from postsieve.streaming import scoring, training
from tests import samples
from tests.compare import assert_same_rows
from tests.jobs import StreamJobHarness
from tests.samples import START, STOP_WORDS, make_line


def train(job: StreamJobHarness, stop_words=STOP_WORDS, **options):
    return training.train_naive_bayes(
        job.feed(**options), *job.folders, stop_words=stop_words
    )


def test_scores_and_metrics_match_hand_computed_values(spark, tmp_path):
    train_job = StreamJobHarness(spark, tmp_path / "train")
    eval_job = StreamJobHarness(spark, tmp_path / "test")
    train_job.add(
        make_line(
            1, 0, ("Cash the cash", "spam"), ("lunch  cash", "ham"), (" ", "ham")
        ),
        make_line(2, 0, ("cash", "junk")),
        (3, START, "{broken"),
    )
    eval_job.add(
        make_line(
            1, 0, ("cash CASH new", "spam"), ("", "ham"), ("the", "spam"), ("x", None)
        )
    )
    counts = {row.term: (row.ham, row.spam) for row in train(train_job).collect()}
    assert counts == {None: (2, 1), "cash": (1, 2), "lunch": (1, 0), "": (1, 0)}
    assert train_job.table("rejects").read().count() == 2

    saved_model = open_model_store(spark, train_job.output).classifier(
        bayes.NAIVE_BAYES, None
    )
    scored = scoring.evaluate_each_message(
        eval_job.feed(), saved_model, *eval_job.folders
    ).orderBy("pos")
    prior_odds = 2 / 3
    cash_ratio = (3 / 5) / (2 / 6)
    empty_ratio = (1 / 5) / (2 / 6)
    odds = [math.exp(row.score) for row in scored.collect()]
    assert odds == pytest.approx(
        [prior_odds * cash_ratio**2, prior_odds * empty_ratio, prior_odds]
    )
    overall = read_published(spark, f"{eval_job.output}/overall").first()
    assert (overall.tn, overall.fp, overall.fn, overall.tp, overall.recall) == (
        1,
        0,
        1,
        1,
        0.5,
    )

    train_job.add(make_line(4, 1, ("prize", "spam")))
    train(train_job)
    updated_model = CountsStore(spark, train_job.output).classifier()
    with pytest.raises(ValueError, match="stored results"):
        scoring.evaluate_each_message(eval_job.feed(), updated_model, *eval_job.folders)
    with pytest.raises(ValueError, match="other stop words"):
        train(train_job, ["cash"])


def test_counts_are_unaffected_by_batching_crashes_and_late_duplicates(
    spark, tmp_path, monkeypatch
):
    lines = samples.feed(2)
    baseline_job = StreamJobHarness(spark, tmp_path / "a")
    resumed_job = StreamJobHarness(spark, tmp_path / "b")
    baseline_job.add(*lines)
    resumed_job.add(*lines[80:])
    resumed_job.add(*lines[30:90])
    original_learn = CountsStore.learn

    def crash_after_commit(store, batch_id, messages):
        original_learn(store, batch_id, messages)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(CountsStore, "learn", crash_after_commit)
        train(resumed_job, files_per_trigger=1)
    resumed_job.add(*lines[:40])
    assert_same_rows(train(resumed_job, files_per_trigger=1), train(baseline_job))


def test_features_match_with_and_without_vocabulary_broadcast(spark, awkward_dir):
    mail = tables.read_labelled_mail(spark, awkward_dir).select(
        "mail_id", "label", "text"
    )
    weights, _ = bayes.log_odds(bayes.count_by_class(mail, STOP_WORDS))
    joined = bayes.TermWeightFeatures(
        weights, STOP_WORDS, "counts", broadcast_bytes=0
    ).transform(mail)
    assert_same_rows(
        joined, bayes.TermWeightFeatures(weights, STOP_WORDS, "counts").transform(mail)
    )
