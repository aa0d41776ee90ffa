"""Rule-based detection of high-confidence PII, using a strict regex and a validator per kind.

The patterns use possessive quantifiers and only start where a match is possible, so a run of a
million letters or digits is scanned in linear time without overflowing the stack.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from postsieve.llm.pii.spans import find_all, filter_spans

MAILBOX = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
OCTET = r"(?>0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?![0-9]))"


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def has_digit_count_between(value: Column, min_digits: int, max_digits: int) -> Column:
    return length(extract_digits(value)).between(min_digits, max_digits)


def passes_luhn(value: Column) -> Column:
    """Return whether the digits pass the Luhn checksum used by payment cards."""

    def luhn_term(digit: Column, index: Column) -> Column:
        product = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(split(reverse(extract_digits(value)), ""), luhn_term)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


class Rule(NamedTuple):
    """A PII rule that accepts matches of ``pattern`` that pass ``check``.

    ``only_if`` is a prefilter regex that must occur within every match.
    """

    only_if: str
    pattern: str
    check: Callable[[Column], Column]


RULES = {
    "email": Rule(
        "@",
        MAILBOX + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": Rule(
        "[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
    ),
    "card": Rule(
        "[0-9]",
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: has_digit_count_between(value, 16, 19) & passes_luhn(value),
    ),
    "phone": Rule(
        r"\+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: has_digit_count_between(value, 8, 15),
    ),
}


def rule_spans(text: Column, kind: str) -> Column:
    """Return the spans of one PII kind, ordered by start offset.

    A match that fails validation is dropped and not retried.
    """
    rule = RULES[kind]
    matches = find_all(text, rule.pattern, rule.only_if)
    return filter_spans(matches, kind, lambda match: rule.check(match.value))
