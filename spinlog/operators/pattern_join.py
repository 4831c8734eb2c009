"""A case-insensitive LIKE join that avoids a cross join of texts and patterns.

Patterns without wildcards use an equi-join. Every other pattern is indexed by its most selective anchor: the n-gram of
its literal segments, or the length constraint, that matches the fewest texts. Within an anchor, patterns that differ
only in characters at fixed positions share a template. Each text is tested once per template, and its characters at
those positions then form the join key that finds the matching patterns. Short anchors therefore cost one regex match
per text and template rather than per text and pattern. Anchors with many texts and many templates are handled by a
tiled join. The result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    least,
    lit,
    lower,
    rlike,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from spinlog.functions.patterns import (
    like_to_regex,
    has_wildcard,
    literal_segments,
    outline,
    unescaped,
)
from spinlog.functions.text import ngram_start_positions
from spinlog.operators.bags import union_all
from spinlog.operators.costly import repartition_by_keys, with_costly_columns
from spinlog.operators.joins import lookup, tiled_join
from spinlog.session import materialize, materialize_all

# Allowed anchor n-gram sizes. Texts are split into n-grams once for each size in use.
ANCHOR_SIZES = (16, 8, 4, 2, 1)
_MIN_SELECTIVE_ANCHOR_SIZE = 4

# Boundary markers added to texts and patterns so that an anchor can match a prefix or suffix.
_START, _END = "\x02", "\x03"


def join_on_like_patterns(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the distinct, lowercased (``pattern``, ``text``) pairs where the pattern matches the whole text.

    Each input must have a single column. Nulls never match. The result is materialized.
    """
    texts = texts.dropna().select(lower(texts[0]).alias("text"))
    is_wildcard = has_wildcard(patterns[0])
    pattern = lower(patterns[0]).alias("pattern")
    literal_patterns = patterns.filter(~is_wildcard).select(pattern).distinct()
    wildcard_patterns = patterns.filter(is_wildcard).select(pattern).distinct()
    texts, literal_patterns, candidate_anchors = materialize_all(
        repartition_by_keys(texts.distinct(), "text"),
        literal_patterns.withColumn("text", unescaped("pattern")),
        _candidate_anchors(wildcard_patterns),
    )
    return materialize(
        _match_wildcard_patterns(texts, candidate_anchors).unionByName(
            literal_patterns.join(texts, "text")
        )
    )


def _match_wildcard_patterns(
    texts: DataFrame, candidate_anchors: DataFrame
) -> DataFrame:
    postings = materialize(_build_postings(texts, candidate_anchors))
    # An anchor that matches no text has a null count, so it sorts first and eliminates its pattern.
    anchor_counts = lookup(
        candidate_anchors, postings.groupBy("piece").count(), ["piece"], "left"
    )
    best_anchors = anchor_counts.groupBy("pattern").agg(
        F.min(struct("count", "piece"))["piece"].alias("piece")
    )
    parsed_patterns = with_costly_columns(best_anchors, {"outline": outline("pattern")})
    pattern_index = materialize(
        parsed_patterns.select(
            "pattern", "piece", "outline.template", "outline.places", "outline.letters"
        )
    )

    template_keys = ["piece", "template", "places"]
    templates = with_costly_columns(
        pattern_index.select(*template_keys).distinct(),
        {"regex": like_to_regex("template")},
    )
    candidate_pairs = tiled_join(postings, templates, ["piece"])
    hashed_texts = texts.withColumn("text_hash", xxhash64("text"))
    template_matches = lookup(candidate_pairs, hashed_texts, ["text_hash"]).filter(
        rlike("text", "regex")
    )
    extracted_chars = array_join(
        transform("places", lambda position: substr("text", position, lit(1))), ""
    )
    pattern_matches = lookup(
        with_costly_columns(template_matches, {"letters": extracted_chars}),
        pattern_index,
        [*template_keys, "letters"],
    )
    return pattern_matches.select("pattern", "text").distinct()


def _build_postings(texts: DataFrame, candidate_anchors: DataFrame) -> DataFrame:
    """Build an inverted index from each candidate anchor (``piece``) to the ``text_hash`` of every text it matches."""
    anchor_params = candidate_anchors.agg(
        struct(
            collect_set("size").alias("sizes"), collect_set("at_least").alias("lengths")
        )
    )
    marked_texts = texts.select(
        "text",
        _add_boundary_markers("text").alias("run"),
        anchor_params.scalar().alias("in_use"),
    )
    text_hash = xxhash64("text").alias("text_hash")
    text_length = F.length("text")
    ngram_postings = _hash_ngrams(
        marked_texts.withColumn("size", explode("in_use.sizes")), text_hash
    ).drop("size")
    satisfied_min_lengths = F.filter(
        "in_use.lengths", lambda min_length: min_length <= text_length
    )
    min_length_hashes = transform(
        satisfied_min_lengths,
        lambda min_length: _length_anchor_hash(min_length, lit(True)),
    )
    length_postings = marked_texts.select(
        text_hash,
        explode(
            array_append(
                min_length_hashes, _length_anchor_hash(text_length, lit(False))
            )
        ),
    )
    return lookup(
        ngram_postings.union(length_postings),
        candidate_anchors.select("piece").distinct(),
        ["piece"],
        "left_semi",
    )


def _candidate_anchors(patterns: DataFrame) -> DataFrame:
    """Return each pattern's candidate anchors: its length constraint and the largest n-grams of each literal segment.

    Very short segments are used only when the pattern has no longer ones.
    """
    segmented_patterns = with_costly_columns(
        patterns, {"runs": literal_segments(_add_boundary_markers("pattern"))}
    )
    max_segment_length = array_max(transform("runs", lambda segment: F.length(segment)))
    segments = segmented_patterns.select(
        "pattern", max_segment_length.alias("longest"), explode("runs").alias("run")
    )
    eligible_segments = segments.filter(
        F.length("run") >= least("longest", lit(_MIN_SELECTIVE_ANCHOR_SIZE))
    )
    size = coalesce(*[when(F.length("run") >= size, size) for size in ANCHOR_SIZES])

    length = col("outline.length")
    is_min_length = col("outline.is_open")
    length_anchors = with_costly_columns(
        patterns, {"outline": outline("pattern")}
    ).select(
        "pattern",
        _length_anchor_hash(length, is_min_length).alias("piece"),
        when(is_min_length, length).alias("at_least"),
    )
    return union_all(
        [
            _hash_ngrams(eligible_segments.withColumn("size", size), col("pattern")),
            length_anchors,
        ]
    )


def _length_anchor_hash(length: Column, is_min_length: Column) -> Column:
    return xxhash64(is_min_length, length)


def _hash_ngrams(runs: DataFrame, id_col: Column) -> DataFrame:
    """Hash every n-gram of ``size`` characters in the ``run`` column."""
    ngram_starts = runs.select(id_col, "run", "size").withColumn(
        "start", explode(ngram_start_positions("run", col("size")))
    )
    return ngram_starts.withColumn(
        "piece", xxhash64(substr("run", "start", "size"))
    ).drop("run", "start")


def _add_boundary_markers(text: str) -> Column:
    return concat(lit(_START), text, lit(_END))
