import pytest

import corpus_pipeline
from spinlog.llm.corpus import read_documents
from spinlog.session import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    library_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(55, seed=900)
ITEM = generate_text(24, seed=901)
CLEAN_DOCS = [(100 + n, generate_text(150, seed=n + 100)) for n in range(20)]
DIRTY_DOCS = [
    (200, CLEAN_DOCS[0][1]),
    (201, CLEAN_DOCS[1][1] + " and a little more"),
    (202, f"{generate_text(90, 902)} {PASSAGE}"),
    (203, f"{PASSAGE} {generate_text(90, 903)}"),
    (204, f"{generate_text(90, 904)} {ITEM}"),
]


def write_documents(spark, data_dir, rows) -> str:
    documents = [
        (doc_id, text, "aa", None, text and len(text) or 0) for doc_id, text in rows
    ]
    with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, documents), "score", "n_words"
    ).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, "item_id long, text string", [(1, ITEM)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    data_dir = write_documents(
        spark, tmp_path, EDGE_CASE_ROWS + CLEAN_DOCS + DIRTY_DOCS
    )
    docs_df = original_df = read_documents(spark, data_dir)
    stage_diffs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs_df = to_multiset(docs_df.select("doc_id", "text")), materialize(
            stage(spark, docs_df, data_dir)
        )
        after = to_multiset(docs_df.select("doc_id", "text"))
        stage_diffs.append((before - after, after - before))
        assert (
            docs_df.dtypes == original_df.dtypes
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )

    rows_without_letters = [
        (doc_id, text)
        for doc_id, text in EDGE_CASE_ROWS
        if not any(map(str.isalpha, text or ""))
    ]
    assert stage_diffs == [
        (to_multiset(rows_without_letters), to_multiset([])),
        (to_multiset([EDGE_CASE_ROWS[4], *DIRTY_DOCS[:2]]), to_multiset([])),
        (
            to_multiset(DIRTY_DOCS[2:4]),
            to_multiset(
                [(202, f"{generate_text(90, 902)} "), (203, generate_text(90, 903))]
            ),
        ),
        (to_multiset(DIRTY_DOCS[4:]), to_multiset([])),
    ]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(
        len(library_ids(row.text)) + 1 for row in docs_df.collect()
    )


@pytest.mark.parametrize(
    "rows", [[], CLEAN_DOCS + DIRTY_DOCS], ids=["empty", "planted"]
)
def test_pipeline_end_to_end(spark, tmp_path, rows):
    pieces_df = corpus_pipeline.run(spark, write_documents(spark, tmp_path, rows))
    assert {piece.doc_id for piece in pieces_df.collect()} == {
        doc_id for doc_id, _ in rows
    } - {200, 201, 204}
