from pyspark.sql.functions import desc, greatest, lit, spark_partition_id

from postsieve.llm.positions import expand_runs, with_position
from postsieve.llm.rows import pack_row_struct, unpack_row_struct
from postsieve.sources.workspace import Scratch


def test_unpack_overwrites_matching_columns_and_preserves_others(spark):
    df = spark.sql("SELECT 1 AS Score, 2 AS `a.b c`, 3 AS row")
    result = unpack_row_struct(pack_row_struct(df), score=lit(9), added=lit(8))
    assert result.first().asDict() == {"score": 9, "a.b c": 2, "row": 3, "added": 8}


def test_positions_are_contiguous_with_skewed_sort_key(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(4000).withColumn("value", greatest("id", lit(3000)))
    with Scratch() as scratch:
        indexed_df = with_position(df, [desc("value"), desc("id")], scratch)
        assert indexed_df.filter("position = 3999 - id").count() == 4000
        assert len(indexed_df.inputFiles()) == 8


def test_long_run_is_expanded_across_partitions(spark):
    expanded_df = expand_runs(spark.sql("SELECT 100000 AS count"))
    assert expanded_df.selectExpr("count(DISTINCT nth)", "max(nth)").first() == (
        100_000,
        99_999,
    )
    assert (
        expanded_df.groupBy(spark_partition_id())
        .count()
        .filter("count > 20000")
        .isEmpty()
    )
