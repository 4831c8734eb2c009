"""Count tokens using a persistent cache keyed by content digest, so each text is encoded only once per tokenizer."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, lit, octet_length, sha2, unhex

from spinlog.llm.corpus import read_documents
from spinlog.llm.tasks import (
    ColumnBatch,
    map_text_batches,
    prepare_workers,
    valid_utf8_text,
)
from spinlog.llm.tokenizer import Tokenizer
from spinlog.operators.joins import lookup
from spinlog.session import materialize, new_scratch_path
from spinlog.sources.files import Folder

TOKEN_LIMIT = 512

_CACHE_ENTRY_SCHEMA = "digest binary, n_tokens long"


class TokenCountCache:
    """A Parquet cache of token counts, keyed by the SHA-256 of the content and partitioned by tokenizer version.

    Each run appends its own subdirectory and each entry is valid independently, so the cache stays correct after a
    partial failure or when concurrent runs add the same text.
    """

    def __init__(self, spark: SparkSession, path: str, tokenizer: Tokenizer):
        prepare_workers(spark)
        self._spark, self._tokenizer = spark, tokenizer
        self._path = Folder(spark, path).path_of(f"tokenizer={tokenizer.version}")

    def entries(self) -> DataFrame:
        """Return the cached ``digest`` and ``n_tokens`` for this tokenizer. Concurrent runs may leave duplicates."""
        if not Folder(self._spark, self._path).exists():
            return self._spark.range(0).select(
                lit(b"").alias("digest"), col("id").alias("n_tokens")
            )
        return (
            self._spark.read.schema(_CACHE_ENTRY_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self._path)
        )

    def count(
        self, docs: DataFrame, normalize: Callable[[Column], Column] = lambda text: text
    ) -> DataFrame:
        """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``cached`` (true on a cache hit) for every row of ``docs``.

        Sizes, digests and token counts are computed on the text after ``normalize``, with null treated as empty and
        invalid UTF-8 replaced by U+FFFD. No other normalization is applied by default, since case and whitespace affect
        the count. Duplicate rows and rows with null IDs are preserved; only ``doc_id`` and ``text`` are read.

        The cache is scanned once and filtered to the requested digests. Texts are shuffled only if there are misses.
        """
        content = coalesce(normalize(valid_utf8_text()), lit(""))
        keyed_df = docs.select("doc_id", content.alias("text")).withColumn(
            "digest", unhex(sha2("text", 256))
        )
        requests_df = materialize(
            keyed_df.select(
                "doc_id", "digest", octet_length("text").cast("long").alias("n_bytes")
            )
        )
        digests_df = requests_df.select("digest").distinct()
        cached_df = self.entries().join(digests_df, "digest", "left_semi")
        hits_df = materialize(
            cached_df.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
        )
        misses_df = materialize(digests_df.join(hits_df, "digest", "left_anti"))
        counts_df = hits_df.withColumn("cached", lit(True))
        if not misses_df.isEmpty():
            deduped_df = keyed_df.groupBy("digest").agg(first("text").alias("text"))
            new_entries_df = self._append(
                deduped_df.join(misses_df, "digest", "left_semi")
            )
            counts_df = counts_df.union(new_entries_df.withColumn("cached", lit(False)))
        return lookup(requests_df, counts_df, ["digest"]).select(
            "doc_id", "n_bytes", "n_tokens", "cached"
        )

    def _append(self, texts_df: DataFrame) -> DataFrame:
        """Tokenize the texts, append their counts to the cache and return the new entries."""
        tokenizer = self._tokenizer
        path = f"{self._path}/{uuid.uuid4().hex}"

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            for batch in batches:
                _, offsets = tokenizer.encode(batch["text"])
                yield {"digest": batch["digest"], "n_tokens": np.diff(offsets)}

        map_text_batches(texts_df, count_tokens, _CACHE_ENTRY_SCHEMA).write.parquet(
            path
        )
        return self._spark.read.schema(_CACHE_ENTRY_SCHEMA).parquet(path)


def cached_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, using a fresh cache, and whether it exceeds 512 tokens."""
    cache = TokenCountCache(
        spark, new_scratch_path(spark, "token-counts"), Tokenizer.load(spark)
    )
    counts_df = cache.count(read_documents(spark, data_dir))
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
