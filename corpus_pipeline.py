"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. Every stage accepts null ids, duplicate rows, extra columns and empty tables.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from spinlog.llm.corpus import read_benchmark, read_documents
from spinlog.llm.decontamination import Decontaminator
from spinlog.llm.jaccard_join import JaccardJoin
from spinlog.llm.language import filter_by_language, train_language_model
from spinlog.llm.packing import GeneticPacker, assemble_sequences, tokenize_and_split
from spinlog.llm.substring_dedup import deduplicate_and_drop_empty
from spinlog.llm.tokenizer import Tokenizer
from spinlog.session import build_session, materialize_job


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or are not mostly in a language learned from the ``lang`` labels.

    If no row has a ``lang`` label, all texts that contain a letter are kept.
    """
    return filter_by_language(docs, train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% Jaccard similarity on 5-word shingles)."""
    return JaccardJoin(shingle_words=5, percent=80).deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated 35-word spans, drop texts with no remaining words, and update ``n_chars``."""
    return deduplicate_and_drop_empty(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order."""
    return Decontaminator(read_benchmark(spark, sf_dir)).clean(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment, with its token ``ids`` and its position in a 2,048-token sequence."""
    segments_df = tokenize_and_split(docs, Tokenizer.load(spark))
    return GeneticPacker().pack(segments_df.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_job(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data_dir)).write.parquet(args.output)


if __name__ == "__main__":
    main()
