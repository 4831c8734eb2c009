"""Train a classifier on manually labeled pairs to predict whether a video and a catalog entry are the same song."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat_ws,
    contains,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    split,
)

from spinlog.functions.periods import timestamp_ntz_literal
from spinlog.functions.similarity import (
    containment,
    edit_similarity,
    jaccard_similarity,
    trigrams,
)
from spinlog.functions.text import name_key, normalized
from spinlog.operators.costly import ensure_parallelism, with_costly_columns
from spinlog.session import materialize, new_scratch_path
from spinlog.sources.dataset import MATCH_REVIEWS, read_table

HOLDOUT_START_DATE = date(2024, 2, 19)
REGULARIZATION = 0.01


def train_matcher(reviews_df: DataFrame, model_path: str) -> None:
    """Fit a logistic regression to the pairs that have an ``is_match`` label, and save it to a new path."""
    labeled_df = _with_features(reviews_df.filter(isnotnull("is_match"))).select(
        reviews_df.is_match.cast("double"), "features"
    )
    # One all-zero example per class acts as a prior, and keeps the fit defined when a class is missing from the data.
    prior_df = reviews_df.sparkSession.range(0, 2, 1, 1).select(
        "id", array_repeat(lit(0.0), len(_build_feature_columns()))
    )
    training_df = materialize(labeled_df.union(prior_df).toDF("label", "features"))
    estimator = LogisticRegression(regParam=REGULARIZATION, tol=1e-4, family="binomial")
    estimator.fit(
        training_df.withColumn("features", array_to_vector(col("features")))
    ).save(model_path)


def score_pairs(pairs_df: DataFrame, model_path: str) -> DataFrame:
    """Add a saved model's match probability as ``score``, and its boolean prediction as ``predicted``.

    Only ``title``, ``track_title``, ``artist_name``, ``catalog_track`` and ``catalog_artist`` are used. Any may be null.
    """
    features_df = _with_features(pairs_df).withColumn(
        "features", array_to_vector(col("features"))
    )
    scored_df = (
        LogisticRegressionModel.read()
        .session(pairs_df.sparkSession)
        .load(model_path)
        .transform(features_df)
    )
    # Round for reproducibility: later digits depend on the order in which tasks finished during training.
    score = F.round(vector_to_array(col("probability"))[1], 6)
    return scored_df.select(
        *pairs_df.columns, score.alias("score"), (score >= 0.5).alias("predicted")
    )


def _with_features(pairs_df: DataFrame) -> DataFrame:
    """Add ``features``, an array of title and artist similarity scores and missing-value indicators."""
    text_columns = {
        "_song": coalesce(normalized("track_title"), normalized("title")),
        "_video": normalized(concat_ws(" ", "artist_name", "title", "track_title")),
        "_artist": name_key("artist_name"),
        "_track": normalized("catalog_track"),
        "_credit": normalized("catalog_artist"),
    }
    token_columns = {
        f"{name}_grams": trigrams(name) for name in ("_video", "_track", "_credit")
    }
    token_columns |= {f"{name}_words": split(name, " ") for name in ("_song", "_track")}
    artist_similarity = edit_similarity("_artist", name_key("_credit"))
    similarity_columns = {
        "_track_found": containment("_track_grams", "_video_grams"),
        "_artist_found": greatest(
            containment("_credit_grams", "_video_grams"), artist_similarity
        ),
    }
    enriched_df = reduce(
        with_costly_columns,
        (text_columns, token_columns, similarity_columns),
        ensure_parallelism(pairs_df),
    )
    features = [
        coalesce(feature.cast("double"), lit(0.0))
        for feature in _build_feature_columns()
    ]
    return enriched_df.withColumn("features", array(*features))


def _build_feature_columns() -> list[Column]:
    word_count_diff = array_size("_track_words") - array_size("_song_words")
    return [
        col("_song") == col("_track"),
        edit_similarity("_song", "_track"),
        jaccard_similarity("_song_words", "_track_words"),
        word_count_diff > 0,
        isnotnull("track_title") & (word_count_diff < 0),
        contains("_video", "_track"),
        col("_track_found"),
        col("_artist_found"),
        least("_track_found", "_artist_found"),
        *[isnull(name) for name in ("track_title", "_artist", "_track", "_credit")],
    ]


def learned_isrc_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every pair in the review queue with a model trained on the labeled pairs queued before the holdout date."""
    is_held_out = col("queued_at") >= timestamp_ntz_literal(HOLDOUT_START_DATE)
    reviews_df = read_table(spark, data_dir, MATCH_REVIEWS).withColumn(
        "held_out", is_held_out
    )
    model_path = new_scratch_path(spark, "matcher")
    train_matcher(reviews_df.filter(~col("held_out")), model_path)
    return score_pairs(reviews_df, model_path).select(
        "review_id", "held_out", "score", "predicted"
    )
