"""The three sentiment labels and their two encodings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at, when

# Class index for each label, used as the training target.
CATEGORIES = {"neutral": 0, "positive": 1, "negative": 2}

# User-facing polarity score for each label.
POLARITIES = {"neutral": 0, "positive": 1, "negative": -1}

LABELS = tuple(CATEGORIES)
NUM_CLASSES = len(CATEGORIES)


def translate(value: Column, mapping: Mapping) -> Column:
    """Look up a value in a small mapping, returning null if there is no match."""
    return coalesce(
        *(when(value == key, result) for key, result in mapping.items()), lit(None)
    )


def is_known(label: Column) -> Column:
    """Check whether the label exactly matches one of ``LABELS``. Never returns null."""
    return label.isNotNull() & label.isin(*LABELS)


def category(label: Column) -> Column:
    """Return the class index for a label, or null if the label is unknown."""
    return translate(label, CATEGORIES)


def polarity(label: Column) -> Column:
    """Return the polarity score for a label, or null if the label is unknown."""
    return translate(label, POLARITIES)


def category_to_polarity(class_index: Column) -> Column:
    """Convert a class index to a polarity score. Null and unknown indices default to neutral."""
    polarity_map = create_map(
        *(
            lit(mapping[label])
            for label in LABELS
            for mapping in (CATEGORIES, POLARITIES)
        )
    )
    return coalesce(
        try_element_at(polarity_map, class_index), lit(POLARITIES["neutral"])
    )


def polarity_to_label(score: Column) -> Column:
    """Return the label for a polarity score, or null if the score is unknown."""
    return translate(score, {value: label for label, value in POLARITIES.items()})
