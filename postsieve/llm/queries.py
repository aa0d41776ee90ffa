"""Queries that run each operator on a directory of tables and return comparable digests.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``, ``quality``),
``benchmark`` (``item_id``, ``text``) and ``embeddings`` (``vec_id``, ``embedding``).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    sort_array,
    transform,
)

from postsieve.llm.decontamination import find_contamination
from postsieve.llm.language import LanguageModel
from postsieve.llm.line_dedup import remove_repeated_lines
from postsieve.llm.packing import chunk_documents, pack_chunks
from postsieve.llm.pii.model import PiiModel
from postsieve.llm.pii.rules import RULES
from postsieve.llm.quality import QualityModel
from postsieve.llm.sharding import assign_shards, document_size, text_group_key
from postsieve.llm.simhash import near_duplicate_groups
from postsieve.llm.token_files import read_token_files, write_token_files
from postsieve.llm.top_k import quantize, top_k_inner_products
from postsieve.sources.tables import table_path
from postsieve.sources.workspace import resolve_output_dir

PACKING_END_ID, FILE_END_ID = 2, 0
SHARDS = 40
VECTOR_SCALE = 1024
QUERY_ONE_IN = 100
NEIGHBOURS = 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Flag the third of ids excluded from training as ``held_out``. Null ids are never held out."""
    bucket = crc32(col("doc_id").cast("string")) % 3
    return bucket.eqNullSafe(1).alias("held_out")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's position."""
    chunks = chunk_documents(_read_texts(spark, data_dir), end_id=PACKING_END_ID)
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def round_trip_token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as range-coded token files, read them back and return checksums."""
    path = f"{resolve_output_dir(spark, output_dir)}/tokens"
    write_token_files(_read_texts(spark, data_dir), path, end_id=FILE_END_ID)
    decoded = read_token_files(spark, path)
    return decoded.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained without the held-out labels."""
    docs = _read_texts(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    scored = QualityModel.fit(docs, labels.filter(~is_held_out())).score(docs)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out(), "score", predicted)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched items."""
    overlap = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids = sort_array(array_compact("matches.item_id").cast("array<string>"))
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size(item_ids).cast("bigint").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, keeping identical texts together."""
    doc_metadata = _read_texts(spark, data_dir).select(
        "doc_id",
        document_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        text_group_key().alias("group"),
    )
    assigned = assign_shards(doc_metadata, SHARDS, size=col("size"), group=col("group"))
    # Balancing by bytes does not guarantee stable assignments when a shard is added.
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line passages from the documents, keeping the first occurrence."""
    return remove_repeated_lines(_read_texts(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for each id divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    query_vectors = vectors.filter(col("vec_id") % QUERY_ONE_IN == 0)
    return top_k_inner_products(query_vectors, vectors, NEIGHBOURS)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rule-based PII per document and list all spans, including the classifier's."""

    def format_spans(col_name: str) -> Column:
        formatted = transform(
            col_name, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("rule_spans", lambda span: span.kind == kind)
        return array_size(matching_spans).cast("bigint").alias(f"n_{kind}")

    docs = _read_texts(spark, data_dir)
    detected = PiiModel.fit(docs).find(docs)
    digest = sha2(format_spans("rule_spans"), 256).alias("base_sha256")
    return detected.select(
        "doc_id", *map(count_spans, RULES), digest, format_spans("spans").alias("spans")
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using dictionaries built without the held-out set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = LanguageModel.fit(docs.filter(~is_held_out())).identify(
        _read_texts(spark, data_dir)
    )
    return predictions.select("doc_id", is_held_out(), "lang_pred", "score", "rejected")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Documents are linked when the Hamming distance between their fingerprints is at most 3.
    """
    groups = near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
