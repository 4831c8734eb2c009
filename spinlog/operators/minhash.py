"""Approximate text similarity join using MinHash LSH and trigram Jaccard similarity."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, xxhash64

from spinlog.functions.similarity import jaccard_similarity, trigrams
from spinlog.operators.costly import repartition_by_keys, with_costly_columns
from spinlog.operators.joins import tiled_join
from spinlog.session import materialize

# Unrelated texts (similarity around 0.1) collide on a band of this many hashes about once in a million. Each extra
# hash makes collisions ten times rarer, but requires more bands for the same recall.
BAND_WIDTH = 6
MAX_BANDS = 1_000

# Signatures are computed in parts because the code generated for a single very wide aggregate is slow.
HASHES_PER_PART = 30


def find_similar_texts(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    recall: float = 0.98,
    width: int = BAND_WIDTH,
) -> DataFrame:
    """Return pairs of different texts, one from each input, with an exact ``similarity`` of at least ``threshold``.

    Each input must have a single column. Texts become candidates when any band of their MinHash signatures matches.
    A pair exactly at the threshold is found with probability at least ``recall``, and more similar pairs almost
    always. Texts shorter than three characters never match. Whether a pair is found depends only on its two texts
    and the parameters, never on other rows.
    """
    (left_column,), (right_column,) = left.columns, right.columns
    all_texts = (
        left.toDF("text")
        .withColumn("is_left", lit(True))
        .union(right.select("*", lit(False)))
    )
    num_bands = required_band_count(threshold, recall, width)
    by_text = repartition_by_keys(all_texts.distinct(), "text").groupBy("text")
    with_side_flags = by_text.agg(
        F.max("is_left").alias("is_left"), (~F.min("is_left")).alias("is_right")
    )
    signatures = materialize(_with_lsh_bands(with_side_flags, num_bands, width))

    def explode_bands(side_flag: str, text_column: str) -> DataFrame:
        return signatures.filter(side_flag).select(
            col("text").alias(text_column), explode("bands").alias("band")
        )

    collisions = tiled_join(
        explode_bands("is_left", left_column),
        explode_bands("is_right", right_column),
        ["band"],
    )
    candidates = repartition_by_keys(
        collisions.filter(col(left_column) != col(right_column)).drop("band"),
        left_column,
        right_column,
    ).distinct()
    with_trigrams = with_costly_columns(
        candidates, {"one": trigrams(left_column), "other": trigrams(right_column)}
    )
    scored = with_costly_columns(
        with_trigrams, {"similarity": jaccard_similarity("one", "other")}
    )
    return scored.filter(col("similarity") >= threshold).select(
        left_column, right_column, "similarity"
    )


def required_band_count(
    threshold: float, recall: float, width: int = BAND_WIDTH
) -> int:
    """Return the number of bands of ``width`` hashes needed to achieve ``recall`` for pairs at the threshold."""
    if not (0 < threshold < 1 and 0 < recall < 1 - (1 - threshold**width) ** MAX_BANDS):
        raise ValueError(
            f"a recall of {recall} is out of reach at a threshold of {threshold}"
        )
    return math.ceil(math.log(1 - recall, 1 - threshold**width))


def _with_lsh_bands(texts: DataFrame, num_bands: int, width: int) -> DataFrame:
    """Compute at least ``num_bands`` LSH band hashes per text, split across one ``bands`` array per signature part."""
    bands_per_part = max(HASHES_PER_PART // width, 1)
    with_trigrams = with_costly_columns(texts, {"grams": trigrams("text")})
    parts = with_trigrams.withColumn(
        "part", explode(sequence(lit(1), lit(math.ceil(num_bands / bands_per_part))))
    )
    hashed_trigrams = parts.withColumn("gram", explode("grams")).withColumn(
        "gram", xxhash64("part", "gram")
    )
    minhash_exprs = [
        f"min(xxhash64(gram, {seed}))" for seed in range(bands_per_part * width)
    ]
    band_exprs = [
        f"xxhash64({', '.join(minhash_exprs[band::bands_per_part])})"
        for band in range(bands_per_part)
    ]
    return hashed_trigrams.groupBy(*texts.columns, "part").agg(
        expr(f"array({', '.join(band_exprs)})").alias("bands")
    )
