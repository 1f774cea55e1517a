"""Helpers for blank text detection and tokenisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_SPACE = r"\P{IsWhite_Space}"

# Matches a sequence with no Unicode whitespace, excluding leading and trailing ASCII
# punctuation. A match must be at least two characters long.
TOKEN = rf"[{NOT_SPACE}&&\P{{Punct}}]{NOT_SPACE}+(?<!\p{{Punct}})"


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only Unicode whitespace."""
    return text.isNull() | ~text.rlike(NOT_SPACE)


def tokens(text: Column, pattern: str = TOKEN) -> Column:
    """Tokenise the text, preserving order and case. Null input returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def count_occurrences_capped(text: Column, char: str, max_count: int) -> Column:
    """Count the occurrences of a punctuation character, capped at ``max_count``."""
    return F.when(
        text.contains(char), F.size(F.split(text, f"\\{char}", max_count + 1)) - 1
    ).otherwise(0)


def has_lower_case(text: Column) -> Column:
    return text.rlike(r"\p{Ll}")
