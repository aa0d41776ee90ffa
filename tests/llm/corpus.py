"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row document row_no n first hash start starts lines covered digest length position rank count "
    "group size weight shard slot fingerprint leader spans matches found proven verdict score "
    "rejected contaminated n_words n_removed ids offset"
).split()


def generate_text(seed: int, num_words: int, words_per_line: int = 9) -> str:
    """Generate deterministic multiline text from synthetic words."""
    rng = random.Random(seed)
    syllables = ["ta", "ri", "mon", "el", "ku", "sha", "o", "pen", "di", "é"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, num_words, words_per_line)
    )


EDGE_CASE_DOCUMENTS: list[Document] = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\n\n\n "),
    (903, "word"),
    (904, "ÄB İx Σς    日本語 🙂 a\x00b it's <|endoftext|> ."),
    (905, generate_text(905, 30_000)),
    (906, "x" * 50_000),
    (907, generate_text(907, 40)),
    (907, generate_text(907, 40)),
    (908, generate_text(908, 40)),
    (908, generate_text(909, 40)),
    (None, generate_text(910, 40)),
    (None, None),
    (-5, generate_text(911, 40)),
    (2**62, generate_text(911, 40)),
]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame with ``CONFLICTING_COLUMNS``, coalesced to three partitions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{"doc_id": id_, "text": text} for id_, text in rows], schema
    )
    extra_columns = {name: lit("mine") for name in CONFLICTING_COLUMNS}
    return spark.createDataFrame(table).coalesce(3).withColumns(extra_columns)


def count_by_columns(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each distinct combination of values in ``columns``."""
    return Counter(map(tuple, df.select(*columns).collect()))


def assert_columns_untouched(result_df: DataFrame, docs_df: DataFrame) -> None:
    assert result_df.dtypes == docs_df.dtypes
    assert set(count_by_columns(result_df, *CONFLICTING_COLUMNS)) == {
        ("mine",) * len(CONFLICTING_COLUMNS)
    }
