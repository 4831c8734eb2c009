"""Normalize titles and names so that spelling variants compare equal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    trim,
    when,
)

_BRACKETED_REGEX = r"[(\[][^)\]]*[)\]]"
_WORD_REGEX = r"[\p{L}\p{N}]+"
_WORD_SEPARATOR_REGEX = r"[^\p{L}\p{N}]+"


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def lower_trim(text: Column | str) -> Column:
    """Lowercase the text and trim leading and trailing spaces."""
    return lower(trim(text))


def strip_bracketed_tags(text: Column | str) -> Column:
    """Remove bracketed tags such as ``(Official Video)`` or ``[Live]``."""
    return regexp_replace(text, _BRACKETED_REGEX, "")


def normalized(text: Column | str) -> Column:
    """Join the lowercase words outside brackets with single spaces. An empty result is null so it never matches."""
    return null_if_empty(
        trim(
            regexp_replace(
                strip_bracketed_tags(lower(text)), _WORD_SEPARATOR_REGEX, " "
            )
        )
    )


def words(text: Column | str) -> Column:
    """Tokenize the text into an array of lowercase alphanumeric words."""
    return regexp_extract_all(lower(text), lit(_WORD_REGEX), 0)


def spelling(text: Column | str) -> Column:
    """Lowercase the text and remove all non-alphanumeric characters."""
    return regexp_replace(lower(text), _WORD_SEPARATOR_REGEX, "")


def name_key(name: Column | str) -> Column:
    """Build a match key from a name's sorted words, excluding "the". Returns null if no words remain."""
    return null_if_empty(array_join(sort_array(array_remove(words(name), "the")), " "))


def ngram_start_positions(text: Column | str, ngram_size: Column | int) -> Column:
    """Return the 1-based start positions of all character n-grams, or null if the text is too short for one."""
    last_start = length(text) - ngram_size + 1
    return when(last_start >= 1, sequence(lit(1), last_start))
