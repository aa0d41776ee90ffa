"""Tests for tokenization and stop word removal across Spark, Arrow and MLlib transformers."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover, Tokenizer

from postsieve.functions.arrow import tokenize
from postsieve.functions.text import WHITE_SPACE, snippet, terms, tokens
from tests import plain, samples

TEXTS = [text for text in samples.EDGE_CASE_TEXTS if text is not None]
SPECIAL_CAPITALS = ["İSTANBUL", "ΟΔΟΣ ΣΟΦΟΣ\nΣ", "STRAẞE ǅ K"]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Hello  World", ["hello", "", "world"]),
        (" A b ", ["", "a", "b"]),
        ("", [""]),
        (" \t\n", []),
        ("a\r\nb", ["a", "", "b"]),
        ("a b　c\x1fd\x85", ["a b　c\x1fd\x85"]),
    ],
)
def test_tokenization_edge_cases(spark, text, expected):
    row = spark.createDataFrame([(text,)], "text string").select(tokens()).first()
    assert row[0] == expected == tokenize(pa.array([text]))[0].as_py()


@settings(deadline=None, database=None)
@given(st.lists(st.text(WHITE_SPACE + "aZ.İΣσẞЖ🎁 \0", max_size=12), max_size=8))
def test_arrow_tokens_match_reference(texts):
    actual = tokenize(pa.array(["sliced off", *texts], pa.string())[1:])
    assert actual.to_pylist() == [plain.tokens(text) for text in texts]


def test_spark_and_arrow_tokens_match_for_unicode_letters(spark):
    letters = " ".join(chr(code) for code in range(0x20000) if chr(code).isalpha())
    texts = [
        *TEXTS,
        *SPECIAL_CAPITALS,
        letters,
        letters.replace("İ", "").replace("Σ", ""),
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    spark_tokens = [row[0] for row in df.select(tokens()).collect()]
    assert spark_tokens == tokenize(pa.array(texts)).to_pylist()
    assert spark_tokens == [plain.tokens(text) for text in texts]


def test_terms_match_mllib(spark):
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    df = spark.createDataFrame([(text,) for text in TEXTS], "text string")
    tokenized_df = Tokenizer(inputCol="text", outputCol="tokens").transform(df)
    mllib_df = StopWordsRemover(inputCol="tokens", outputCol="terms").transform(
        tokenized_df
    )
    for row in mllib_df.select(
        "tokens", "terms", tokens(), terms(stop_words)
    ).collect():
        assert row[:2] == row[2:]


def test_empty_stop_word_list_keeps_all_tokens(spark):
    df = spark.createDataFrame([("The end",)], "text string")
    assert df.select(terms([])).first()[0] == ["the", "end"]


def test_snippet_truncates_by_code_points(spark):
    df = spark.createDataFrame([("🎁" * 20,), ("🎁" * 21,)], "text string")
    assert [row[0] for row in df.select(snippet()).collect()] == [
        "🎁" * 20,
        "🎁" * 17 + "...",
    ]
