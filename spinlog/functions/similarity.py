"""Text similarity metrics, ranging from 0 to 1."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    array_union,
    greatest,
    length,
    levenshtein,
    lit,
    substr,
    transform,
    try_divide,
)

from spinlog.functions.text import ngram_start_positions


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams, or null if the text is shorter than three characters."""
    return array_distinct(
        transform(
            ngram_start_positions(text, 3), lambda start: substr(text, start, lit(3))
        )
    )


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the intersection size of two arrays divided by their union size, or null if both are empty."""
    return try_divide(
        array_size(array_intersect(left, right)), array_size(array_union(left, right))
    )


def containment(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of distinct elements of ``left`` that are in ``right``, or null if ``left`` is empty."""
    return try_divide(
        array_size(array_intersect(left, right)), array_size(array_distinct(left))
    )


def edit_similarity(left: Column | str, right: Column | str) -> Column:
    """Return one minus the Levenshtein distance normalized by the length of the longer text."""
    return 1 - try_divide(
        levenshtein(left, right), greatest(length(left), length(right))
    )
