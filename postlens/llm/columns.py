"""Column expressions shared by several corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, translate

# Matches a run of characters other than ASCII controls, whitespace and punctuation. A-Z must be lowercased first.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A-Z, so that the result does not depend on the Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def words(text: Column | str) -> Column:
    """Split a text into lowercased words. A null text returns an empty array."""
    return regexp_extract_all(ascii_lower(coalesce(text, lit(""))), lit(WORD), 0)
