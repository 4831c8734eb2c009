"""Helpers for LIKE patterns stored in column values.

``%`` matches any sequence of characters and ``_`` matches exactly one. A backslash escapes any character, and a
trailing backslash is ignored. Spark's ``like`` raises on patterns such as ``AC\\DC``, so they are converted to regexes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_position,
    array_remove,
    concat,
    greatest,
    lit,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    rlike,
    size,
    split,
    struct,
    transform,
    when,
)

_UNESCAPED_WILDCARD_REGEX = r"(?s)\A(?:[^\\%_]++|\\.)*+[%_]"
_TOKEN_REGEX = r"(?s)\\.?|."
_ESCAPE_REGEX = r"(?s)\\(.?)"


def has_wildcard(pattern: Column | str) -> Column:
    return rlike(pattern, lit(_UNESCAPED_WILDCARD_REGEX))


def unescaped(pattern: Column | str) -> Column:
    """Unescape a wildcard-free pattern to the literal string it matches."""
    return regexp_replace(pattern, _ESCAPE_REGEX, "$1")


def literal_segments(pattern: Column | str) -> Column:
    """Return the possibly empty literal segments between wildcards, in order. Every match contains all of them."""
    delimited = transform(
        _tokens(pattern),
        lambda token: when(token.isin("%", "_"), "\0").otherwise(unescaped(token)),
    )
    return split(array_join(delimited, ""), "\0")


def outline(pattern: Column | str) -> Column:
    """Extract the fixed-position literal characters: those before the first ``%`` and after the last.

    Returns a struct of ``places`` (their positions, negative if counted from the end), ``letters`` (the characters),
    ``template`` (the pattern with them replaced by ``_``), ``length`` (the minimum match length) and ``is_open``
    (whether longer strings can match).
    """

    def build_outline(tokens: Column) -> Column:
        num_tokens = size(tokens)
        is_open = array_contains(tokens, "%")
        prefix = F.slice(
            tokens,
            1,
            when(is_open, array_position(tokens, "%") - 1).otherwise(num_tokens),
        )
        suffix_size = greatest(array_position(reverse(tokens), "%") - 1, lit(0))
        reversed_suffix = F.slice(reverse(tokens), 1, suffix_size)
        middle = F.slice(
            tokens, size(prefix) + 1, num_tokens - size(prefix) - suffix_size
        )
        positions = concat(
            transform(prefix, lambda token, index: when(token != "_", index + 1)),
            transform(
                reversed_suffix, lambda token, index: when(token != "_", -index - 1)
            ),
        )
        return struct(
            array_compact(positions).alias("places"),
            array_join(
                transform(
                    array_remove(concat(prefix, reversed_suffix), "_"), unescaped
                ),
                "",
            ).alias("letters"),
            concat(
                _repeat_underscore(size(prefix)),
                array_join(middle, ""),
                _repeat_underscore(suffix_size),
            ).alias("template"),
            size(array_remove(tokens, "%")).alias("length"),
            is_open.alias("is_open"),
        )

    # Bind the tokens to a lambda variable so that Spark evaluates them only once.
    return transform(array(array_remove(_tokens(pattern), "\\")), build_outline)[0]


def like_to_regex(pattern: Column | str) -> Column:
    """Convert a LIKE pattern to an equivalent anchored regular expression.

    Each ``%`` opens an atomic group that commits to the first match of the following segment. This avoids catastrophic
    backtracking: a pattern with many wildcards needs at most one pass per segment.
    """

    def token_to_regex(token: Column) -> Column:
        literal = regexp_replace(unescaped(token), r"\p{Punct}", r"\\$0")
        return when(token == "%", ")(?>.*?").when(token == "_", ".").otherwise(literal)

    return concat(
        lit(r"(?s)\A(?>"),
        array_join(transform(_tokens(pattern), token_to_regex), ""),
        lit(r"\z)"),
    )


def _repeat_underscore(count: Column) -> Column:
    return repeat(lit("_"), count.cast("int"))


def _tokens(pattern: Column | str) -> Column:
    return regexp_extract_all(pattern, lit(_TOKEN_REGEX), 0)
