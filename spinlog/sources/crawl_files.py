"""Read crawler output: JSON arrays of observations, parsed so that an invalid value affects only its own field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    exists,
    explode,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    size,
    split,
    struct,
    substr,
    to_json,
    transform,
    translate,
    url_decode,
    when,
    xxhash64,
)

from spinlog.model import FEED, REQUIRED_FEED_FIELDS, Table
from spinlog.operators.costly import ensure_parallelism, with_costly_columns
from spinlog.sources.files import Folder, require_path

MALFORMED = "malformed"
BAD_TYPE = "bad_type"
MISSING_REQUIRED = "missing_required"

DEAD_LETTERS = Table(
    "dead_letters",
    {
        "file_name": "string",
        "record_no": "int",
        "reason": "string",
        "field": "string",
        "content": "string",
    },
)

# The only formats accepted for typed fields. A plain cast would also accept "1.0", " 7" or a timestamp with a time zone.
_INTEGER_PATTERN = r"\A-?\d+\z"
_ISO_TIMESTAMP_NTZ_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "timestamp_ntz": _ISO_TIMESTAMP_NTZ_PATTERN,
}
_TYPED_FIELDS = [
    name for name, data_type in FEED.columns.items() if data_type in _TYPE_PATTERNS
]

# Matches a field whose value is a JSON number that would not round-trip, because Spark would parse it as a double.
_INEXACT_NUMBER_PATTERN = (
    rf'([{{,]\s*+"(?:{"|".join(FEED.columns)})"\s*+:\s*+)(?=-0|-?\d++[.eE])'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?)(?=\s*+[,}])"
)

# Matches JSON text up to and including the next bracket outside a string literal.
_NEXT_BRACKET_PATTERN = r'(?s)\G(?:[^"\[\]{}]++|"(?:[^"\\]++|\\.)*+")*+[\[\]{}]'
# Candidate suffixes for completing a truncated array, number, object member, string, escape sequence or literal.
_JSON_COMPLETION_SUFFIXES = (
    "",
    "{}",
    "0",
    ":0",
    '"":0',
    'b000"',
    'b000":0',
    "rue",
    "ue",
    "e",
    "alse",
    "lse",
    "se",
    "ull",
    "ll",
    "l",
)

_RAW_RECORD_SCHEMA = (
    "struct<" + ", ".join(f"{name}: string" for name in FEED.columns) + ">"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def read_crawl_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw crawl files as ``file_name`` and ``content``. Raises ``ValueError`` if the path does not exist.

    The path is a file, directory or glob of JSON array files, unless it ends in

    * ``.parquet``: a landing table that already has the two columns, which avoids listing many small files;
    * ``.jsonl``: JSON Lines, which unlike an array is splittable. Each line is treated as a single-record file.

    Directories are read recursively. ``file_name`` is relative to the input directory, or to the directory containing
    a glob's first wildcard. A zero-byte array file is returned with empty content.
    """
    require_path(spark, path)
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema("file_name string, content string").parquet(path)
    reader = spark.read.option("recursiveFileLookup", True)
    depth = Folder(spark, path).depth()
    if path.rstrip("/").endswith(".jsonl"):
        json_array = concat(lit("["), "value", lit("]"))
        return reader.text(path).select(
            _extract_file_name("_metadata.file_path", depth),
            json_array.alias("content"),
        )
    binary_files = reader.format("binaryFile").load(path)
    # Spark lists zero-byte files but returns no rows for them. The anti join uses only names, so content is read once.
    listed_files = spark.range(1).select(
        explode(split(lit("\n".join(binary_files.inputFiles()) or None), "\n")).alias(
            "uri"
        )
    )
    non_empty_files = _decode_files(binary_files, depth)
    empty_files = listed_files.select(_extract_file_name("uri", depth)).join(
        non_empty_files, "file_name", "left_anti"
    )
    return non_empty_files.unionByName(empty_files.withColumn("content", lit("")))


def stream_crawl_files(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the JSON array files that arrive in a directory or its subdirectories, as ``file_name`` and ``content``.

    Spark's file source emits no rows for zero-byte files; use ``read_crawl_files`` on the same directory to find them.
    """
    require_path(spark, folder)
    reader = spark.readStream.format("binaryFile").options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    binary_files = reader.schema(
        "path string, modificationTime timestamp, length long, content binary"
    ).load(folder)
    return _decode_files(binary_files, Folder(spark, folder).depth())


def parse_crawl_files(files: DataFrame) -> DataFrame:
    """Parse files into one row per record: ``file_name``, a 1-based ``record_no`` and the typed feed fields.

    A value that does not match its type becomes null. An invalid record also has a ``reason``, the first invalid
    ``field`` and its ``content`` serialized as a single-record file. A file that is not a JSON array of objects
    produces a single row with ``record_no`` 0 and the file's full content.
    """
    contents = ensure_parallelism(files.select("file_name", "content"))
    with_quoted_numbers = regexp_replace("content", _INEXACT_NUMBER_PATTERN, '$1"$2"')
    parsed_df = with_costly_columns(
        contents,
        {
            "envelope": _parse_envelope(
                with_quoted_numbers, _compute_end_marker("content")
            )
        },
    )
    records = get("envelope.parts", 0)
    is_well_formed = _is_well_formed(col("envelope"), _compute_end_marker("content"))
    exploded_df = parsed_df.select(
        "file_name",
        when(~is_well_formed, coalesce("content", lit(""))).alias("unreadable"),
        when(is_well_formed, records)
        .otherwise(array(lit(None).cast(_RAW_RECORD_SCHEMA)))
        .alias("records"),
    ).select("file_name", "unreadable", posexplode("records").alias("index", "raw"))
    typed_df = with_costly_columns(
        exploded_df, {name: _cast_field(name) for name in FEED.columns}
    )
    invalid_record_json = when(col("fault").isNotNull(), to_json(array("raw")))
    return typed_df.withColumn("fault", _get_first_error()).select(
        "file_name",
        when(col("unreadable").isNull(), col("index") + 1)
        .otherwise(0)
        .alias("record_no"),
        *FEED.columns,
        "fault.*",
        coalesce("unreadable", invalid_record_json).alias("content"),
    )


def select_all_records(records: DataFrame) -> DataFrame:
    """Return all valid and invalid records from ``parse_crawl_files``, excluding the rows for malformed files."""
    return records.filter(col("record_no") > 0).select(
        "file_name", "record_no", *FEED.columns
    )


def dead_letters(records: DataFrame) -> DataFrame:
    """Return the invalid rows from ``parse_crawl_files``, in a format that can be parsed again once corrected."""
    return records.filter(col("reason").isNotNull()).select(*DEAD_LETTERS.columns)


def select_valid_records(records: DataFrame) -> DataFrame:
    """Return the rows from ``parse_crawl_files`` that passed validation."""
    return records.filter(col("reason").isNull()).select(
        "file_name", "record_no", *FEED.columns
    )


def repair_truncated_files(files: DataFrame) -> DataFrame:
    """Close each truncated file's JSON array after its last complete record. Drops files malformed in other ways.

    A file is considered truncated if some suffix makes the text after that record valid JSON. The parser validates
    the candidate suffixes here; the records themselves are validated later, when the repaired file is parsed.
    """

    def update_nesting(acc: Column, chunk: Column) -> Column:
        bracket = right(chunk, lit(1))
        offset = acc["read"] + length(chunk)
        pushed_stack = concat(translate(bracket, "[{", "]}"), acc["closers"])
        bracket_stack = when(bracket.isin("[", "{"), pushed_stack).otherwise(
            substr(acc["closers"], lit(2))
        )
        last_record_end = when(
            (bracket == "}") & (bracket_stack == "]"), offset
        ).otherwise(acc["whole"])
        return struct(
            bracket_stack.alias("closers"),
            offset.alias("read"),
            last_record_end.alias("whole"),
        )

    initial_state = struct(
        lit("").alias("closers"), lit(0).alias("read"), lit(0).alias("whole")
    )
    nesting = aggregate(
        regexp_extract_all("content", lit(_NEXT_BRACKET_PATTERN), 0),
        initial_state,
        update_nesting,
    )
    scanned_df = with_costly_columns(
        ensure_parallelism(files.select("file_name", "content")), {"nesting": nesting}
    )
    remainder = substr("content", col("nesting.whole") + 1)
    candidates_df = with_costly_columns(
        scanned_df.filter("nesting.whole > 0"), {"rest": remainder}
    )

    def parse_with_suffix(suffix: Column) -> Column:
        return _parse_envelope(
            concat(lit("[{}"), "rest", suffix, "nesting.closers"),
            _compute_end_marker("rest"),
        )

    parse_attempts = transform(lit(list(_JSON_COMPLETION_SUFFIXES)), parse_with_suffix)
    repaired_content = concat(left("content", "nesting.whole"), lit("]"))
    is_truncated = exists(
        parse_attempts,
        lambda envelope: _is_well_formed(envelope, _compute_end_marker("rest")),
    )
    return candidates_df.filter(is_truncated).select(
        "file_name", repaired_content.alias("content")
    )


def _extract_file_name(uri_col: str, depth: int) -> Column:
    relative_path = regexp_replace(
        uri_col, rf"\A[^/]*(//[^/]*)?/([^/]+/){{{depth}}}", ""
    )
    return url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias("file_name")


def _decode_files(binary_files: DataFrame, depth: int) -> DataFrame:
    text = regexp_replace(col("content").cast("string"), "\\A\N{BYTE ORDER MARK}", "")
    return binary_files.select(
        _extract_file_name("_metadata.file_path", depth), text.alias("content")
    )


def _compute_end_marker(content_col: str) -> Column:
    return xxhash64(content_col).cast("string")


def _parse_envelope(content: Column, end_marker: Column) -> Column:
    """Parse the content inside a JSON envelope, as the first of two arrays. The second holds the end marker.

    On its own, ``from_json`` ignores trailing text after an array and treats a bare object as a single-element array.
    Inside the envelope, both cases stop the parser from reaching the end marker, so they can be detected.
    """
    envelope_json = concat(
        lit('{"parts":['), content, lit(',[{"playlist_id":"'), end_marker, lit('"}]]}')
    )
    return from_json(
        envelope_json,
        f"parts array<array<{_RAW_RECORD_SCHEMA}>>, broken string",
        _STRICT_JSON_OPTIONS,
    )


def _is_well_formed(envelope: Column, end_marker: Column) -> Column:
    parts = envelope["parts"]
    return (
        envelope["broken"].isNull()
        & (size(parts) == 2)
        & (get(get(parts, 1), 0)["playlist_id"] == end_marker)
        & forall(get(parts, 0), lambda record: record.isNotNull())
    ).eqNullSafe(True)


def _cast_field(name: str) -> Column:
    raw_value = col(f"raw.{name}")
    data_type = FEED.columns[name]
    if name not in _TYPED_FIELDS:
        return raw_value
    return when(
        raw_value.rlike(_TYPE_PATTERNS[data_type]), raw_value.try_cast(data_type)
    )


def _get_first_error() -> Column:
    error_checks = [(isnotnull("unreadable"), MALFORMED, None)]
    error_checks += [
        (isnotnull(f"raw.{name}") & isnull(name), BAD_TYPE, name)
        for name in _TYPED_FIELDS
    ]
    error_checks += [
        (isnull(name), MISSING_REQUIRED, name) for name in REQUIRED_FEED_FIELDS
    ]
    return coalesce(
        *[
            when(
                condition,
                struct(
                    lit(reason).alias("reason"),
                    lit(field).cast("string").alias("field"),
                ),
            )
            for condition, reason, field in error_checks
        ]
    )
