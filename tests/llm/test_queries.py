"""Tests for the queries and the corpus pipeline against the stored tables."""

import re
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from postsieve.llm import queries, queries_sql
from postsieve.sources.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_untouched,
    count_by_columns,
    documents,
)


def column_by_id(data_dir: str, table: str, column: str) -> dict:
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return {row["doc_id"]: row[column] for row in rows}


@pytest.mark.parametrize(
    "name", ["benchmark_overlap", "deduplicate_lines", "nearest_vectors"]
)
def test_queries_match_reference_sql(spark, small_dir, name):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "embeddings"):
            conn.read_parquet(f"{small_dir}/{table}.parquet").create_view(table)
        expected = conn.execute(getattr(queries_sql, name.upper()))
        result = getattr(queries, name)(spark, small_dir)
        assert result.columns == [column[0] for column in expected.description]
        assert count_by_columns(result, *result.columns) == Counter(expected.fetchall())


def test_token_files_list_the_checksum_of_every_document(spark, small_dir, token_ids):
    texts = dict(sorted(column_by_id(small_dir, "documents", "text").items()))
    ids = [np.array([*token_ids(text), 0], "<u4") for text in texts.values()]
    offsets = accumulate(map(len, ids[:-1]), initial=0)
    expected = zip(texts, offsets, map(len, ids), map(zlib.crc32, ids), strict=True)
    assert sorted(queries.round_trip_token_files(spark, small_dir).collect()) == list(
        expected
    )


def test_packing_wastes_under_one_percent_of_capacity(spark, small_dir):
    pieces = queries.pack_documents(spark, small_dir).collect()
    capacity = 1024 * len({row.sequence_id for row in pieces})
    assert 0.99 * capacity < sum(row.length for row in pieces) <= capacity


def test_shard_sizes_are_balanced_within_one_percent(spark, small_dir):
    shards = queries.shard_documents(spark, small_dir).groupBy("shard").sum("size")
    loads = dict(shards.collect())
    assert sorted(loads) == list(range(40)) and max(loads.values()) < 1.01 * min(
        loads.values()
    )


def test_quality_is_predicted_on_held_out_documents(spark, small_dir):
    labels = column_by_id(small_dir, "labels", "quality")
    scored = queries.score_quality(spark, small_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in scored if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.95


def test_languages_are_predicted_on_held_out_documents(spark, small_dir):
    labels = column_by_id(small_dir, "documents", "lang")
    held_out_rows = (
        queries.identify_languages(spark, small_dir).filter("held_out").collect()
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in held_out_rows]) > 0.99
    )
    assert np.mean([row.rejected for row in held_out_rows]) < 0.01


def test_pii_is_flagged_only_in_text_with_digits_or_at_signs(spark, small_dir):
    texts = column_by_id(small_dir, "documents", "text")
    flagged = (
        queries.find_personal_data(spark, small_dir).filter("spans != ''").collect()
    )
    assert flagged and all(re.search("[0-9@]", texts[row.doc_id]) for row in flagged)


def test_exact_duplicates_share_fingerprint_and_component(spark, small_dir):
    texts = column_by_id(small_dir, "documents", "text")
    groups = queries.group_near_duplicates(spark, small_dir).collect()
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in groups)
    assert len({(texts[row.doc_id], *row[1:]) for row in groups}) == len(
        set(texts.values())
    )


def test_each_stage_drops_only_its_target_document(spark, small_dir):
    stored = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()[:120]
    clean_text = " ".join(
        max((row["text"].split() for row in stored), key=lambda words: len(set(words)))
    )
    leaked_text = (
        pq.read_table(f"{small_dir}/benchmark.parquet")["text"][0]
        .as_py()
        .replace("\n", " ")
    )
    lines = "\n".join(clean_text[start : start + 200] for start in (0, 200, 400))
    reversed_text = " ".join(reversed(clean_text.split()))
    injected = {
        -11: "12 34",
        -12: lines,
        -22: lines,
        -13: reversed_text.replace(" ", "  "),
        -14: leaked_text,
    }
    rows = [(row["doc_id"], row["text"]) for row in stored]
    rows += [*injected.items(), (-23, reversed_text), *EDGE_CASE_DOCUMENTS]
    languages = spark.read.parquet(f"{small_dir}/documents.parquet").filter(
        "doc_id < 120"
    )
    docs = materialize(
        documents(spark, rows).join(languages["doc_id", "lang"], "doc_id", "left")
    )

    *filters, (_, pack) = corpus_pipeline.STAGES
    tracked_ids = {*injected, -23}
    for (_, stage), dropped_id in zip(filters, (-11, -12, -13, -14), strict=True):
        input_docs, docs = docs, materialize(stage(spark, docs, small_dir))
        assert_columns_untouched(docs, input_docs)
        assert tracked_ids - {
            doc_id for (doc_id,) in count_by_columns(docs, "doc_id")
        } == {dropped_id}
        tracked_ids.remove(dropped_id)
    first_pieces = pack(spark, docs, small_dir).filter(col("piece") == 0)
    assert count_by_columns(first_pieces, "doc_id") == count_by_columns(docs, "doc_id")


def test_pipeline_runs_on_empty_tables(spark, small_dir, tmp_path):
    for name in ("documents.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_table(f"{small_dir}/{name}")[:0], tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
