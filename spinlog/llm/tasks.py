"""Run vectorized NumPy and Arrow code in Spark tasks, on batches of bounded size."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import spinlog
from spinlog.functions.columns import unique_column_name
from spinlog.llm.kernels.arrays import lengths_to_offsets
from spinlog.operators.costly import ensure_parallelism, repartition_by_keys
from spinlog.session import new_scratch_path
from spinlog.sources.files import Folder

BATCH_BYTES = 4 * 2**20

ColumnBatch = dict[str, "np.ndarray | pa.Array | list"]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_initialized_app_ids: set[str] = set()
_init_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers, and limit the Arrow batch size unless the session already sets it."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    with _init_lock:
        if spark.sparkContext.applicationId not in _initialized_app_ids:
            folder = Folder(
                spark, new_scratch_path(spark, "code", lasting=True)
            )  # Executors that start later need it too.
            folder.create("spinlog-tasks.zip", _zip_package())
            spark.sparkContext.addPyFile(folder.path_of("spinlog-tasks.zip"))
            _initialized_app_ids.add(spark.sparkContext.applicationId)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query. Intended for queries that write out their results."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def apply_text_udf(
    docs: DataFrame,
    compute: Callable[[pa.Array], ColumnBatch],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``compute`` to ``text`` as an Arrow UDF and return a struct column. No other column is sent to Python."""
    prepare_workers(docs.sparkSession)
    arrow_schema = _to_pyarrow_schema(schema)

    def compute_struct(texts: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(compute(texts[part]), arrow_schema)
            for part in slice_by_bytes(texts, batch_bytes)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in every filter on its result.
    return arrow_udf(compute_struct, StructType.fromDDL(schema)).asNondeterministic()(
        valid_utf8_text()
    )


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct expression into top-level columns, replacing existing columns of the same name."""
    temp_col = unique_column_name(docs, "derived")
    df = ensure_parallelism(docs).withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def filter_by_struct(
    docs: DataFrame, struct_col: Column, condition: Callable[[Column], Column]
) -> DataFrame:
    """Filter rows by applying ``condition`` to an expensive struct expression, leaving the columns unchanged."""
    temp_col = unique_column_name(docs, "derived")
    return (
        ensure_parallelism(docs)
        .withColumn(temp_col, struct_col)
        .where(condition(col(temp_col)))
        .drop(temp_col)
    )


def map_text_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to each partition, with input batches bounded by the byte size of ``text``."""

    def compute_on_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        return compute(
            batch[part] for batch in batches for part in slice_by_bytes(batch["text"])
        )

    return map_batches(
        rows.withColumn("text", valid_utf8_text()), compute_on_slices, schema
    )


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[ColumnBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of columns keyed by name."""
    prepare_workers(rows.sparkSession)
    arrow_schema = _to_pyarrow_schema(schema)
    return rows.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in compute(batches)
        ),
        schema,
    )


def map_groups(
    rows: DataFrame,
    keys: list[str],
    compute: Callable[[pa.Table], ColumnBatch],
    schema: str,
) -> DataFrame:
    """Run ``applyInArrow`` on groups that are bounded in size but compute-intensive."""
    prepare_workers(rows.sparkSession)
    arrow_schema = _to_pyarrow_schema(schema)
    grouped = repartition_by_keys(rows, *keys).groupBy(*keys)
    return grouped.applyInArrow(
        lambda group: pa.table(_to_record_batch(compute(group), arrow_schema)), schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    compute: Callable[[pa.Table, pa.Table], ColumnBatch],
    schema: str | StructType,
) -> DataFrame:
    """Cogroup two DataFrames by ``key`` and apply ``compute`` to each pair of groups, as in ``map_groups``."""
    arrow_schema = _to_pyarrow_schema(schema)
    cogrouped = (
        repartition_by_keys(left_df, key)
        .groupBy(key)
        .cogroup(repartition_by_keys(right_df, key).groupBy(key))
    )
    return cogrouped.applyInArrow(
        lambda left, right: pa.table(
            _to_record_batch(compute(left, right), arrow_schema)
        ),
        schema,
    )


def batch_to_columns(batch: pa.RecordBatch) -> ColumnBatch:
    return dict(zip(batch.column_names, batch.columns))


def slice_by_bytes(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> list[slice]:
    """Return contiguous slices of ``texts`` of about ``batch_bytes`` each. An individual text is never split."""
    offsets = lengths_to_offsets(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
    target_offsets = np.linspace(
        0, offsets[-1], max(1, round(offsets[-1] / batch_bytes)), endpoint=False
    )
    split_points = np.unique(np.searchsorted(offsets, target_offsets[1:]))
    return [
        slice(*bounds)
        for bounds in pairwise(
            [0, *split_points[split_points < len(texts)].tolist(), len(texts)]
        )
    ]


def _to_pyarrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _to_record_batch(columns: ColumnBatch, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column := columns[field.name], pa.Array)
            else pa.array(column, field.type)
        )
        for field in arrow_schema
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def _zip_package() -> bytes:
    package_dir = Path(spinlog.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
