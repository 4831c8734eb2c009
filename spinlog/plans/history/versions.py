"""Convert change logs to SCD Type 2 versions and field-level audit trails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnull, lit, struct

from spinlog.model import (
    ITEM_METADATA,
    MEDIA_ITEMS,
    PLAYLIST_METADATA,
    TIME_COLUMN,
    ChangeLog,
)
from spinlog.operators.joins import lookup, with_group_aggregates
from spinlog.operators.timeline import add_sequence_columns, deduplicate_by_key_and_time
from spinlog.session import materialize
from spinlog.sources.dataset import read_table


def build_validity_intervals(df: DataFrame, log: ChangeLog) -> DataFrame:
    """Return each key's versions, numbered from 1 and valid until the next change. The latest has a null ``valid_to``."""
    versions = add_sequence_columns(
        _drop_unchanged_rows(df, log).drop("previous"), log.keys, log.values
    )
    return versions.select(
        *log.keys,
        col("sequence_no").cast("int").alias("version"),
        col(TIME_COLUMN).alias("valid_from"),
        col("next_time").alias("valid_to"),
        *log.values,
    )


def extract_field_changes(df: DataFrame, log: ChangeLog) -> DataFrame:
    """Return one row per changed field, with the old and new values as strings.

    ``seen_before`` is true if the field had the new value earlier in the key's history.
    """
    field_structs = [
        struct(
            lit(name), col(f"previous.{name}").cast("string"), col(name).cast("string")
        )
        for name in log.values
    ]
    unpivoted = _drop_unchanged_rows(df, log).select(
        *log.primary_key,
        isnull("previous").alias("is_first"),
        inline(array(*field_structs)).alias("field", "old_value", "new_value"),
    )
    initial_or_changed = unpivoted.filter(
        col("is_first") | ~col("old_value").eqNullSafe(col("new_value"))
    )
    # Wrap the value in a struct to make the join null-safe.
    with_join_key = initial_or_changed.withColumn(
        "setting", struct("field", "new_value")
    )
    with_first_seen = with_group_aggregates(
        with_join_key, [*log.keys, "setting"], F.min(TIME_COLUMN).alias("first_adopted")
    )
    return with_first_seen.filter(~col("is_first")).select(
        *log.primary_key,
        "field",
        "old_value",
        "new_value",
        (col("first_adopted") < col(TIME_COLUMN)).alias("seen_before"),
    )


def _drop_unchanged_rows(df: DataFrame, log: ChangeLog) -> DataFrame:
    """Deduplicate by key and timestamp, then keep only rows that differ from the ``previous`` values."""
    ordered = add_sequence_columns(
        deduplicate_by_key_and_time(df, log.keys, log.values), log.keys, log.values
    )
    changed = ordered.filter(~struct(*log.values).eqNullSafe(col("previous")))
    return materialize(changed.select(*log.columns, "previous"))


def item_version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each stored video's metadata with its validity interval."""
    items = read_table(spark, data_dir, MEDIA_ITEMS).select(
        col("id").alias("media_item_id"), "source_id"
    )
    versions = build_validity_intervals(
        read_table(spark, data_dir, ITEM_METADATA), ITEM_METADATA
    )
    return lookup(versions, items, ["media_item_id"]).select(
        *items.columns, *versions.columns[1:]
    )


def metadata_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of changes to each stored playlist's name, cover, owner and length."""
    return extract_field_changes(
        read_table(spark, data_dir, PLAYLIST_METADATA), PLAYLIST_METADATA
    )
