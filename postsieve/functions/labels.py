"""Fixed ham/spam label encoding and conversion of scores to predictions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, when

HAM, SPAM = "ham", "spam"
CLASSES = (HAM, SPAM)


def encode_label(class_col: str = "class") -> Column:
    """Encode exact matches of ``ham`` as 0.0 and ``spam`` as 1.0, and anything else as null.

    The encoding is fixed because frequency-based indexing flips when the majority class changes.
    """
    return when(col(class_col) == HAM, 0.0).when(col(class_col) == SPAM, 1.0)


def is_labelled(label_col: str = "label") -> Column:
    """Check whether a numeric label encodes one of the two classes."""
    return col(label_col).isin(0.0, 1.0)


def score_to_label(score_col: str = "score") -> Column:
    """Return the predicted label: 1.0 for a positive score, otherwise 0.0."""
    return (col(score_col) > 0).cast("double")


def score_to_class(score_col: str = "score") -> Column:
    """Return the predicted class: ``spam`` for a positive score, otherwise ``ham``."""
    return when(col(score_col) > 0, SPAM).otherwise(HAM)


def class_counts(label_col: str = "label") -> list[Column]:
    """Return ``ham`` and ``spam`` aggregates that count the rows with each label."""
    return [
        count_if(col(label_col) == value).alias(name)
        for value, name in enumerate(CLASSES)
    ]
