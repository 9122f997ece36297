from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    reference_token_ids,
    random_text,
    table,
)


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(doc_id, int(doc_id < 40)) for doc_id in (*range(20), *range(40, 50))]
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    table(
        spark, [(1, random_text(500, 12))], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    clean_rows = [(n, random_text(100 + n, 30 + 10 * n)) for n in range(20)]
    duplicate_rows = [(20, clean_rows[19][1]), (21, f"{clean_rows[18][1]} more")]
    contaminated_row = (22, f"{random_text(122, 90)} {random_text(500, 10)}")
    # This is a dummy credential for testing.
    secret_row = (23, f"{random_text(123, 400)} token: madeupforthetest")
    spam_rows = [(n, "BUY!!! $$$ " * n) for n in range(40, 55)]
    documents_df = make_corpus(
        spark,
        [
            *clean_rows,
            *duplicate_rows,
            contaminated_row,
            secret_row,
            *spam_rows,
            *EDGE_CASE_ROWS,
        ],
    )
    documents_df.write.parquet(f"{folder}/documents.parquet")

    pieces = corpus_pipeline.run(spark, folder, f"{folder}/out").collect()
    stage_dfs = [
        spark.read.parquet(f"{folder}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.columns == documents_df.columns for stage_df in stage_dfs)
    filtered, deduplicated, decontaminated, redacted = (
        Counter((row.doc_id, row.text) for row in stage_df.collect())
        for stage_df in stage_dfs
    )
    assert (
        filtered.keys()
        >= {
            *clean_rows,
            *duplicate_rows,
            contaminated_row,
            secret_row,
            EDGE_CASE_ROWS[4],
            EDGE_CASE_ROWS[5],
        }
        and not filtered.keys() & spam_rows
    )
    assert filtered - deduplicated == Counter([*duplicate_rows, EDGE_CASE_ROWS[7]])
    assert deduplicated - decontaminated == {contaminated_row: 1}
    redacted_text = secret_row[1].replace("madeupforthetest", "[SECRET]")
    assert (decontaminated - redacted, redacted - decontaminated) == (
        {secret_row: 1},
        {(23, redacted_text): 1},
    )
    assert stage_dfs[-1].filter("doc_id = 23").first().n_chars == len(redacted_text)
    assert sum(piece.length for piece in pieces) == sum(
        map(len, reference_token_ids([text for _, text in redacted], 1))
    )


def test_empty_corpus_produces_no_pieces(spark, folder):
    make_corpus(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
