"""End-to-end tests for the corpus pipeline."""

import pyarrow.parquet as pq

import corpus_pipeline
from probelake.workspace import stage_as_table
from tests.comparing import rows_of
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    make_documents_table,
)


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [
        (100 + n, generate_text(1500, 100 + n), "aa", f"s{n % 3}") for n in range(30)
    ]
    exact_duplicate = (200, clean_rows[0][1].replace(" ", "\n"), "aa", "s0")
    near_duplicate = (201, clean_rows[1][1] + " ending", "aa", "s0")
    documents_df = stage_df = make_documents_df(
        spark, [*clean_rows, exact_duplicate, near_duplicate, *EDGE_CASE_ROWS]
    )
    ids_by_stage = [[row.doc_id for row in stage_df.select("doc_id").collect()]]
    for name, apply_stage in corpus_pipeline.STAGES:
        assert stage_df.dtypes == documents_df.dtypes
        stage_df = stage_as_table(apply_stage(spark, stage_df, ""), name)
        ids_by_stage.append(
            [doc_id for (doc_id,) in rows_of(stage_df.select("doc_id"))]
        )

    (
        input_ids,
        language_filtered_ids,
        exact_deduped_ids,
        near_deduped_ids,
        mixed_ids,
        encoded_ids,
    ) = ids_by_stage
    assert {1, 2, 3, 8} <= set(input_ids) - set(language_filtered_ids)
    assert 200 in language_filtered_ids and 200 not in exact_deduped_ids
    assert set(exact_deduped_ids) - set(near_deduped_ids) == {201}
    assert {doc_id for doc_id, *_ in clean_rows} <= set(near_deduped_ids)
    assert set(mixed_ids) <= set(near_deduped_ids) and len(mixed_ids) > len(
        near_deduped_ids
    )
    assert encoded_ids == mixed_ids


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    pq.write_table(make_documents_table([]), tmp_path / "documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and "ids" in result_df.columns
