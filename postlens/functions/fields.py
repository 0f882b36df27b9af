"""Expressions over the label and image fields of a post."""

from pyspark.sql import Column
from pyspark.sql.functions import col, substring_index, when

from postlens.schema import FAKE, HUMOR, REAL


def key_prefix(value: Column | str, separator: str = "_") -> Column:
    """Return the text before the first ``separator``, or the whole value if there is none."""
    return substring_index(value, separator, 1)


def extract_event(image_ids_col: str = "image_ids") -> Column:
    """Extract a post's news event from the prefix of its first image id."""
    return key_prefix(image_ids_col).alias("event")


def merged_label(label: str = "label") -> Column:
    """Map the humor label to fake and leave all other values unchanged."""
    return when(col(label) == HUMOR, FAKE).otherwise(col(label)).alias("label")


def is_fake(label: str = "label") -> Column:
    """Return whether the label is exactly fake or humor."""
    return col(label).isin(FAKE, HUMOR)


def is_real(label: str = "label") -> Column:
    """Return whether the label is exactly real."""
    return col(label) == REAL


def has_usable_label(label: str = "label") -> Column:
    """Return whether the label is valid for training. The result is never null."""
    return col(label).isNotNull() & col(label).isin(FAKE, HUMOR, REAL)
