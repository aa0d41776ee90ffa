"""All names, addresses and numbers in these tests are fictitious."""

import random
import re

import numpy as np
import pytest

from postsieve.llm.logistic import fit_logistic, sigmoid
from postsieve.llm.pii.model import PiiModel, estimate_accuracies
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, assert_columns_untouched, documents

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
MASKING_CASES = {
    "🙂 mail jo.doe@example.com now": "🙂 mail [EMAIL] now",
    "write to jo [at] example [dot] org.": "write to [EMAIL].",
    "from 10.0.0.7 and 10[.]0[.]0[.]8": "from [IP] and [IP]",
    "host 2001:db8::8a2e:370:7334 is up": "host [IP] is up",
    "pay 4111 1111 1111 1111 or 3782 822463 10005!": "pay [CARD] or [CARD]!",
    "+1 (202) 555-0143 or (202) 555-0178": "[PHONE] or [PHONE]",
    "please call 2025550199 today": "please call [PHONE] today",
    "we met Maria Quill and Dr. Odo Fenwick": "we met [NAME] and Dr. [NAME]",
    "+1.2.3.4@example.com": "[EMAIL]",
}
NON_PII_TEXTS = [
    "order 2025550199 shipped on 2024-01-15",
    "the number 9807915762804490 fails its check, as does 4111111111111112",
    "version 1.2.300.4.5 of 999.1.1.1 at 12:30:45",
    "in New York, on Peter Street",
    "commit 9233a8ecf7c5b09fe5949719b6b82bc4",
    "",
    None,
]


def passes(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(float(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        if {"email": "@", "ip": "."}.get(kind, "") in text
        for match in re.finditer(pattern, text)
        if passes(kind, match[0])
    ]


@pytest.fixture(scope="module")
def examples(spark):
    return documents(spark, enumerate([*MASKING_CASES, *NON_PII_TEXTS]))


@pytest.fixture(scope="module")
def model(examples):
    return PiiModel.fit(examples)


def test_rule_spans_match_reference_regexes_and_are_always_retained(spark, model):
    rng = random.Random(1)
    parts = [
        *"..@+-- (a🙂\n",
        "1",
        "25",
        "256",
        "007",
        "b.c",
        "x@y.z",
        "1.2.3",
        "4111111111111111",
    ]
    rows = [
        (i, "".join(rng.choices(parts, k=40))) for i in range(600)
    ] + EDGE_CASE_DOCUMENTS
    rows += [
        (1000, "1" * 100_000),
        (1001, "a@b" + ".c" * 50_000),
        (1002, "1.2.3.4, " * 3000),
    ]
    results = model.find(documents(spark, rows)).collect()
    assert len(results) == len(rows)
    assert {span.kind for row in results for span in row.rule_spans} == set(
        REFERENCE_PATTERNS
    )
    for row in results:
        assert list(map(tuple, row.rule_spans)) == reference_spans(row.text or "")
        assert set(row.rule_spans) <= set(row.spans)
        assert len(set(row.spans)) == len(row.spans)


def test_classifier_redacts_pii_missed_by_rules_and_preserves_non_pii(examples, model):
    masked_df = model.redact(examples)
    assert_columns_untouched(masked_df, examples)
    assert [row.text for row in masked_df.orderBy("doc_id").collect()] == [
        *MASKING_CASES.values(),
        *NON_PII_TEXTS,
    ]


def test_estimates_accuracies_from_unlabelled_votes():
    rng = np.random.default_rng(1)
    true_accuracies = np.array([0.95, 0.6, 0.8, 0.7])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = labels * np.where(rng.random((50_000, 4)) < true_accuracies, 1, -1)
    votes *= rng.random((50_000, 4)) < 0.7
    distinct_votes, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_accuracies(
        distinct_votes, counts, np.full(4, 0.75)
    ) == pytest.approx(true_accuracies, abs=0.02)


def test_logistic_fit_converges_with_highly_skewed_counts():
    rng = np.random.default_rng(0)
    for _ in range(100):
        features = rng.integers(-1, 2, (30, 20))
        counts = 10 ** rng.uniform(0, 11, 30)
        labels = sigmoid(rng.normal(0, 6, 30))
        weights = fit_logistic(features, labels, counts, ridge=0.05)
        gradient = (
            counts * (sigmoid(features @ weights) - labels)
        ) @ features + 0.05 * weights
        assert np.abs(gradient).max() < 1e-6 * counts.max()


def test_detection_plan_has_no_python_udfs_or_shuffles(spark, small_dir, model, capsys):
    model.find(spark.read.parquet(f"{small_dir}/documents.parquet")).explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)


def test_rules_apply_without_training_data(spark):
    empty_df = documents(spark, [])
    untrained_model = PiiModel.fit(empty_df)
    assert untrained_model.find(empty_df).isEmpty()
    assert (
        untrained_model.redact(documents(spark, [(1, "a@example.com")])).first().text
        == "[EMAIL]"
    )
