"""Tests for data leakage from holdout messages, the test feed and, in clustering, class labels."""

from postsieve.plans import clusters, experiments
from tests import samples
from tests.compare import assert_same_rows


def test_holdout_messages_do_not_leak_into_vectors_or_model(
    spark, awkward_dir, tmp_path
):
    tables = samples.make_edge_case_tables()
    tables["mail"] += [
        (11_000 + 11 * i, 1, None, "cash novel " * 50, "ham") for i in range(20)
    ]
    augmented_df = experiments.holdout_evaluation(
        spark, samples.write_tables(tmp_path, tables)
    )
    expected_df = experiments.holdout_evaluation(spark, awkward_dir)
    assert_same_rows(augmented_df.filter("mail_id < 11000"), expected_df)


def test_evaluation_feed_does_not_leak_into_vocabulary_or_model(
    spark, awkward_dir, tmp_path
):
    tables = samples.make_edge_case_tables()
    tables["test_lines"].append(samples.make_line(1000, 0, ("cash novel " * 50, "ham")))
    query = experiments.train_tfidf_classifier_stream
    augmented_df = query(spark, samples.write_tables(tmp_path, tables))
    assert_same_rows(augmented_df.filter("line_id < 1000"), query(spark, awkward_dir))


def test_labels_do_not_leak_into_projections_or_clusters(spark, awkward_dir, tmp_path):
    tables = samples.make_edge_case_tables()
    tables["mail"] = [(*row[:-1], None) for row in reversed(tables["mail"])]
    unlabelled_df = clusters.cluster_mail_from_text(
        spark, samples.write_tables(tmp_path, tables)
    )
    expected_df = clusters.cluster_mail_from_text(spark, awkward_dir)
    assert_same_rows(unlabelled_df.drop("y_true"), expected_df.drop("y_true"))
