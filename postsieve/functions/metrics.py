"""Confusion matrix counts and classification metrics. Spam is the positive class."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    floor,
    format_string,
    greatest,
    lit,
    try_divide,
)

CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")
CONFUSION_SCHEMA = "tn bigint, fp bigint, fn bigint, tp bigint"
METRICS = ("accuracy", "precision", "recall", "f1")
METRICS_SCHEMA = "accuracy double, precision double, recall double, f1 double"


def confusion_counts(
    label_col: str = "label", score_col: str = "score"
) -> list[Column]:
    """Return aggregates for the four confusion matrix counts. A positive score predicts spam."""
    is_spam = col(label_col) == 1
    predicted_spam = col(score_col) > 0
    return [
        count_if(~is_spam & ~predicted_spam).alias("tn"),
        count_if(~is_spam & predicted_spam).alias("fp"),
        count_if(is_spam & ~predicted_spam).alias("fn"),
        count_if(is_spam & predicted_spam).alias("tp"),
    ]


def sum_counts(*columns: str) -> list[Column]:
    """Return aggregates that sum each count column, keeping its name. Empty input gives 0."""
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in columns]


def confusion_total() -> Column:
    """Return the total row count as the sum of the four confusion matrix columns."""
    return col("tn") + col("fp") + col("fn") + col("tp")


def classification_metrics() -> list[Column]:
    """Compute accuracy and spam precision, recall and F1 from the confusion matrix columns."""
    tn, fp, fn, tp = (col(name) for name in CONFUSION_COLUMNS)
    return [
        safe_divide(tp + tn, confusion_total()).alias("accuracy"),
        safe_divide(tp, tp + fp).alias("precision"),
        safe_divide(tp, tp + fn).alias("recall"),
        safe_divide(2 * tp, 2 * tp + fp + fn).alias("f1"),
    ]


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 when ``denominator`` is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def format_percent(numerator: str, denominator: str) -> Column:
    """Format a ratio like ``21.80%``, using integer arithmetic to round half to even."""
    scaled = col(numerator) * 10_000
    divisor = greatest(denominator, lit(1))
    quotient = call_function("div", scaled, divisor)
    remainder = scaled % divisor
    round_up = (2 * remainder > divisor) | (
        (2 * remainder == divisor) & (quotient % 2 == 1)
    )
    basis_points = quotient + round_up.cast("bigint")
    return format_string("%d.%02d%%", floor(basis_points / 100), basis_points % 100)
