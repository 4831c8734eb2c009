"""Test encoding, token counts and token shards, using the tokenizer libraries as the reference."""

import os
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lower

from spinlog.llm.corpus import read_documents
from spinlog.llm.kernels.encoders import FragmentEncoder
from spinlog.llm.kernels.wavelet import ShardFile, WaveletMatrix
from spinlog.llm.token_counts import TokenCountCache, cached_token_counts
from spinlog.llm.token_shards import wavelet_token_shards, write_token_shards
from spinlog.llm.tokenizer import Tokenizer
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_docs_df,
    library_ids,
    library_tokenizer,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset

BOUNDARY_SIZES = [1, 63, 64, 511, 512, 513, 3000]
TEXT_FRAGMENTS = [
    *" \n\t\r'.,!|<>1asé漢🙂\x00\x1c\x85\xa0 　",
    "the",
    "'ll",
    "  ",
    "<|endoftext|>",
    "ß",
]


@pytest.fixture(scope="module")
def forgetful_encoder():
    return FragmentEncoder(library_tokenizer(), capacity=30)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.none()
        | st.text(max_size=20)
        | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
    )
)
def test_fragment_encoder_matches_reference_tokenizer(forgetful_encoder, texts):
    ids, offsets = forgetful_encoder(pa.array(texts, pa.string()))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(library_ids, texts))


def test_edge_case_token_counts_match_reference_tokenizer(spark, tmp_path):
    cache = TokenCountCache(spark, str(tmp_path), Tokenizer.load(spark))
    counts_df = cache.count(
        with_conflicting_columns(
            create_docs_df(spark, EDGE_CASE_ROWS), "digest", "n_tokens"
        )
    )
    expected = [
        (id_, len((text or "").encode()), len(library_ids(text)), False)
        for id_, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(counts_df) == to_multiset(expected)
    assert cache.count(create_docs_df(spark, [])).collect() == []


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    cache = TokenCountCache(spark, str(tmp_path), Tokenizer.load(spark))
    cache.count(create_docs_df(spark, [(1, "a b"), (2, "a b"), (3, None), (4, "")]))
    assert cache.entries().count() == 2
    second_run_df = cache.count(
        create_docs_df(spark, [(5, "a b"), (6, "new one"), (7, "new one")])
    )
    assert to_multiset(second_run_df.select("doc_id", "cached")) == to_multiset(
        [(5, True), (6, False), (7, False)]
    )
    cache_files = set(tmp_path.rglob("*.parquet"))
    assert (
        cache.count(create_docs_df(spark, [(8, "A B")]), normalize=lower).first().cached
    )
    assert (
        cache.entries().count() == 3 and set(tmp_path.rglob("*.parquet")) == cache_files
    )


def test_cache_entries_are_isolated_per_tokenizer(spark, tmp_path):
    text = "Counting TOKENS,   twice über"
    sp_processor = sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    expected = {
        "word_bpe_49k.json": library_ids(text, "word_bpe_49k.json"),
        "piece_bpe_32k.model": sp_processor.encode(text),
    }
    for tokenizer_file, ids in expected.items():
        counts_df = TokenCountCache(
            spark, str(tmp_path), Tokenizer.load(spark, tokenizer_file)
        ).count(create_docs_df(spark, [(1, text)]))
        assert to_multiset(counts_df.select("n_tokens", "cached")) == to_multiset(
            [(len(ids), False)]
        )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, tmp_path):
    corrupt_df = spark.sql(
        "select 1L as doc_id, cast(x'61ff62' as string) as text"
    )  # Intentionally invalid UTF-8.
    counts_df = TokenCountCache(spark, str(tmp_path), Tokenizer.load(spark)).count(
        corrupt_df
    )
    assert counts_df.first().n_tokens == len(library_ids("a�b"))


@settings(max_examples=60, deadline=None)
@given(
    st.sampled_from([1, 2, 3, 256, 257, 70_000]),
    st.sampled_from(BOUNDARY_SIZES),
    st.integers(0, 99),
)
def test_wavelet_matrix_access_rank_and_select_match_plain_array(
    vocab_size, size, seed
):
    ids = np.random.default_rng(seed).integers(vocab_size, size=size).astype(np.uint32)
    serialized = ShardFile(
        pa.array([None], pa.int64()), np.array([0, size]), WaveletMatrix.of(ids)
    ).to_bytes()
    matrix = ShardFile.from_bytes(serialized).tokens
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(size)).tolist()
        == ids.tolist()
    )
    for token in (ids[0], ids[-1], vocab_size):
        assert matrix.rank(token, np.arange(size + 1)).tolist() == [
            0,
            *np.cumsum(ids == token),
        ]
        assert (
            matrix.select(token, np.arange(matrix.count(token))).tolist()
            == np.flatnonzero(ids == token).tolist()
        )


def test_rejects_corrupt_shard():
    serialized = ShardFile(
        pa.array([1]),
        np.array([0, 900]),
        WaveletMatrix.of(np.arange(900, dtype=np.uint32)),
    ).to_bytes()
    with pytest.raises(zstandard.ZstdError):
        ShardFile.from_bytes(
            serialized[:200] + bytes([serialized[200] ^ 1]) + serialized[201:]
        )
    with pytest.raises(ValueError):
        ShardFile.from_bytes(b"something else")


def test_shards_round_trip_and_support_token_queries(cluster_like, tmp_path):
    rows = EDGE_CASE_ROWS + [(100 + i, generate_text(40, i)) for i in range(60)]
    docs_df = with_conflicting_columns(
        create_docs_df(cluster_like, rows), "start", "ids"
    )
    path = str(tmp_path / "with space")
    shards = write_token_shards(
        docs_df, path, Tokenizer.load(cluster_like), shard_tokens=500
    )
    # Simulate a partial file left by a task that failed mid-write.
    Path(path, "tokens-000000-00000-00000000.wm").write_bytes(b"SPINWM01 cut off")

    doc_rows = sorted(shards.documents().collect(), key=lambda row: row.start)
    ids = [tuple(np.frombuffer(row.ids, "<u4").tolist()) for row in doc_rows]
    assert to_multiset(zip([row.doc_id for row in doc_rows], ids)) == to_multiset(
        (id_, (*library_ids(text), 0)) for id_, text in rows
    )
    assert [row.doc_id for row in doc_rows] == [
        None,
        None,
        *sorted(id_ for id_, _ in rows if id_ is not None),
    ]
    assert [row.start for row in doc_rows] == [0, *accumulate(map(len, ids[:-1]))]
    assert shards.manifest().count() > 8

    tokens = [token for doc in ids for token in doc]
    top_token, top_count = Counter(tokens).most_common(1)[0]
    assert to_multiset(shards.tokens_between(400, 2500)) == to_multiset(
        list(enumerate(tokens))[400:2500]
    )
    assert to_multiset(shards.counts([top_token, 50_000])) == to_multiset(
        [(top_token, top_count), (50_000, 0)]
    )
    locations = [
        (row.start + offset, row.doc_id, offset)
        for row in doc_rows
        for offset in range(row.n_tokens)
    ]
    assert to_multiset(shards.occurrences(top_token)) == to_multiset(
        location for location in locations if tokens[location[0]] == top_token
    )
    with pytest.raises(FileExistsError):
        write_token_shards(docs_df, path, Tokenizer.load(cluster_like))


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        write_token_shards(
            create_docs_df(spark, []), str(tmp_path), Tokenizer.load(spark)
        )
        .documents()
        .collect()
        == []
    )


def test_queries_match_reference_tokenizer(spark, folders):
    docs = sorted(
        read_documents(spark, folders["small"]).select("doc_id", "text").collect()
    )
    ids = [library_ids(text) for _, text in docs]
    starts = accumulate([0, *(len(doc) + 1 for doc in ids)])
    assert to_multiset(cached_token_counts(spark, folders["small"])) == to_multiset(
        (id_, len(text.encode()), len(doc), len(doc) > 512)
        for (id_, text), doc in zip(docs, ids)
    )
    assert to_multiset(wavelet_token_shards(spark, folders["small"])) == to_multiset(
        (id_, start, len(doc) + 1, zlib.crc32(np.array([*doc, 0], "<u4")))
        for (id_, _), doc, start in zip(docs, ids, starts)
    )
