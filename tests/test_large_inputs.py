"""Tests for large-input code paths, triggered on small data by lowering the size thresholds."""

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from postsieve.operators import partials
from postsieve.operators.joins import join_counted_keys
from postsieve.operators.ranking import (
    rank_top_n,
    get_count_at_rank,
    running_totals,
    select_top_n,
)
from postsieve.plans import evaluation
from postsieve.sources.local import collect_at_most
from tests.compare import assert_same_rows, collect_rows


def test_shuffle_join_distributes_hot_key_across_partitions(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    term = when(col("id") % 2 == 0, "").otherwise(col("id").cast("string"))
    skewed_df = spark.range(40_000).withColumn("term", term)
    counts_df = (
        skewed_df.filter("id < 30000").groupBy("term").agg(count("*").alias("n"))
    )

    joined_df = join_counted_keys(
        skewed_df, counts_df, "term", xxhash64("id"), broadcast_bytes=0
    )
    assert_same_rows(joined_df, skewed_df.join(counts_df, "term"))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 1.2 * np.mean(partition_sizes)


def test_range_partitioned_running_totals_match_single_window(spark):
    df = spark.range(500).withColumn("n", col("id") % 7)
    order_by = [desc("n"), "id"]
    sum_cols = {"place": lit(1), "n": col("n")}
    partitioned_df = running_totals(df, order_by, sum_cols, rows_per_window=60)
    assert_same_rows(partitioned_df, running_totals(df, order_by, sum_cols))


@pytest.mark.parametrize(
    ("place", "expected"), [(1, 9), (2, 4), (3, 4), (4, 1), (5, 0)]
)
def test_get_count_at_rank(spark, place, expected):
    counts_df = spark.createDataFrame([(4,), (9,), (1,), (4,)], "n long")
    assert get_count_at_rank(counts_df, place) == expected


@pytest.mark.parametrize("limit", [0, 1000])
def test_partial_sums_match_whether_collected_or_aggregated(spark, monkeypatch, limit):
    def accumulate_count_and_sum(batches, acc):
        for batch in batches:
            acc += [[batch.num_rows, 0], [0, batch["id"].to_numpy().sum()]]

    monkeypatch.setattr(partials, "MAX_COLLECTED_NUMBERS", limit)
    totals = partials.sum_over_partitions(
        spark.range(100, numPartitions=9), accumulate_count_and_sum, (2, 2), tasks=4
    )
    assert totals.tolist() == [[100, 0], [0, 4950]]


def test_multi_scan_model_scoring_matches_single_scan(spark, awkward_dir, monkeypatch):
    expected = collect_rows(evaluation.learning_curve(spark, awkward_dir))
    monkeypatch.setattr(evaluation, "MODELS_PER_SCAN", 7)
    assert_same_rows(evaluation.learning_curve(spark, awkward_dir), expected)


def test_top_n_breaks_large_tie_at_cutoff_by_key(spark):
    counts_df = spark.range(2000).selectExpr(
        "lpad(id, 4, '0') AS term", "if(id < 1990, 1L, id) AS n"
    )
    expected = [f"{i:04}" for i in [*range(1999, 1989, -1), *range(90)]]
    assert sorted(
        row.term for row in select_top_n(counts_df, "term", 100).collect()
    ) == sorted(expected)
    ranked_df = rank_top_n(counts_df, "term", 100, "place").select("place", "term")
    assert sorted(ranked_df.collect()) == list(enumerate(expected))


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "words")) == 3
    with pytest.raises(ValueError, match="at most 3 words"):
        collect_at_most(spark.range(4), 3, "words")
