import random

import pytest
from pyspark.sql.functions import col

from postsieve.llm.language import LanguageModel
from postsieve.sources.local import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_untouched,
    count_by_columns,
    documents,
)

# Syllables for two synthetic languages.
SYLLABLES = {
    "north": ["skra", "ulf", "heim", "gard", "vik"],
    "south": ["la", "mió", "que", "ñe"],
}


def generate_language_text(lang: str, seed: int, num_words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


def create_labelled_df(spark, pairs):
    rows = [{"lang": lang, "text": text, "hash": "mine"} for lang, text in pairs]
    return create_local_df(spark, rows, "lang string, text string, hash string")


def verdicts(spark, model: LanguageModel, *texts) -> list[tuple]:
    predictions = (
        model.identify(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    return [(row.lang_pred, row.rejected) for row in predictions]


TRAINING_SAMPLES = [
    (lang, generate_language_text(lang, seed))
    for lang in SYLLABLES
    for seed in range(20)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_samples = [(None, "no language"), ("mute", None), ("mute", "12 34")]
    return LanguageModel.fit(
        create_labelled_df(spark, TRAINING_SAMPLES + invalid_samples)
    )


def test_predicts_language_with_smallest_compressed_size(spark, model):
    assert sorted(model.dictionaries) == ["north", "south"]
    texts = [generate_language_text("north", 99).upper(), "Lamióque, ñelala!"]
    assert verdicts(spark, model, *texts) == [("north", False), ("south", False)]


def test_long_text_is_not_truncated(spark, model):
    text = "lalala " * 50_000 + generate_language_text("north", 99)
    assert verdicts(spark, model, text) == [("north", False)]


def test_texts_without_letters_are_undetermined_and_ties_are_rejected(spark, model):
    predictions = verdicts(spark, model, None, "", "12 … 34 🙂", "совсем другой язык")
    assert predictions == [("und", True)] * 3 + [("north", True)]


def test_scores_all_edge_cases_and_drops_only_rejected_rows(spark, model):
    docs_df = documents(
        spark,
        [*EDGE_CASE_DOCUMENTS, *[(None, generate_language_text("south", 99))] * 2],
    )
    scored_df = model.identify(docs_df)
    accepted_df = model.drop_rejected(docs_df)
    assert (
        scored_df.filter(col("score").between(0, 1)).count()
        == len(EDGE_CASE_DOCUMENTS) + 2
    )
    assert_columns_untouched(accepted_df, docs_df)
    assert count_by_columns(accepted_df, "text") == count_by_columns(
        scored_df.filter("NOT rejected"), "text"
    )
    assert (
        count_by_columns(accepted_df, "text")[generate_language_text("south", 99),] == 2
    )


def test_dictionaries_are_bounded_and_independent_of_order_and_duplicates(spark):
    limits = {"sample_texts": 5, "dictionary_bytes": 300}
    baseline = LanguageModel.fit(create_labelled_df(spark, TRAINING_SAMPLES), **limits)
    assert baseline == LanguageModel.fit(
        create_labelled_df(spark, TRAINING_SAMPLES[::-1] + TRAINING_SAMPLES[:7] * 9),
        **limits,
    )
    assert all(250 < len(content) <= 301 for content in baseline.dictionaries.values())


def test_handles_single_language_and_empty_input(spark):
    single_lang_model = LanguageModel.fit(
        create_labelled_df(spark, TRAINING_SAMPLES[:20])
    )
    assert verdicts(
        spark, single_lang_model, generate_language_text("north", 99), "язык"
    ) == [("north", False), ("north", True)]
    untrained_model = LanguageModel.fit(create_labelled_df(spark, []))
    assert verdicts(spark, untrained_model, "words") == [("und", True)]
    assert single_lang_model.identify(documents(spark, [])).isEmpty()
