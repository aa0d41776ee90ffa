"""Tokenization and stop word removal for message bodies.

*Tokens* come from splitting the lowercased body on each ASCII whitespace character. Leading and
inner empty tokens are kept and trailing ones are dropped, except that an empty body yields one
empty token. A *term* is a token that is not a stop word.
"""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    length,
    lit,
    lower,
    rtrim,
    split,
    substring,
    when,
)

# Space, tab, line feed, vertical tab, form feed and carriage return: the JVM's \s.
WHITE_SPACE = " \t\n\v\f\r"


def tokens(text_col: str = "text") -> Column:
    """Split the string column ``text_col`` into tokens, preserving order."""
    token_list = split(lower(rtrim(text_col, lit(WHITE_SPACE))), r"\s")
    return when(col(text_col).rlike(r"\A\s++\z"), array()).otherwise(token_list)


def terms(stop_words: Sequence[str], text_col: str = "text") -> Column:
    """Tokenize ``text_col`` and remove stop words, preserving order and duplicates."""
    return without_stop_words(tokens(text_col), stop_words)


def without_stop_words(token_list: Column, stop_words: Sequence[str]) -> Column:
    """Remove stop words from an array of lowercase tokens."""
    return F.filter(token_list, lambda token: ~is_stop_word(token, stop_words))


def is_stop_word(token: Column, stop_words: Sequence[str]) -> Column:
    """Check whether a lowercase token is in ``stop_words``, which are lowercased first."""
    return token.isin(*_lower_case_literals(tuple(stop_words)))


@lru_cache(maxsize=8)
def _lower_case_literals(words: tuple[str, ...]) -> tuple[Column, ...]:
    """Convert ``words`` to lowercase literals. Cached because each costs several JVM calls."""
    return tuple(lit(word.lower()) for word in words)


def snippet(text_col: str = "text", max_length: int = 20) -> Column:
    """Truncate text to ``max_length`` code points, ending with an ellipsis if truncated."""
    truncated = concat(substring(text_col, 1, max_length - 3), lit("..."))
    return when(length(text_col) > max_length, truncated).otherwise(col(text_col))
