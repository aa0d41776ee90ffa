"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory.
All stages but the last preserve the input columns, and empty input produces empty output.

As a script, it takes the input table directory and a new output directory for the packed chunks.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from postsieve.llm.decontamination import decontaminate
from postsieve.llm.language import LanguageModel
from postsieve.llm.line_dedup import trim_documents
from postsieve.llm.packing import chunk_documents, pack_chunks
from postsieve.llm.queries import PACKING_END_ID, is_held_out, read_table
from postsieve.llm.simhash import drop_near_duplicates
from postsieve.session import build_session
from postsieve.sources.workspace import Scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has an ambiguous language."""
    return LanguageModel.fit(docs.filter(~is_held_out())).drop_rejected(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence, and drop documents left blank."""
    return trim_documents(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their content overlapping the benchmark."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ``ids`` and its position in a 1,024-token sequence."""
    chunks = chunk_documents(docs, end_id=PACKING_END_ID).withColumn(
        "ids_crc32", crc32("ids")
    )
    packed = pack_chunks(chunks)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    *filters, (_, pack) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    materialized = []
    with Scratch() as scratch:
        for _, stage in filters:
            docs = scratch.store(stage(spark, docs, sf_dir))
            scratch.release(*materialized)
            materialized = [docs]
        # Packing materializes its chunks eagerly, so the result stays valid after scratch cleanup.
        return pack(spark, docs, sf_dir)


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
