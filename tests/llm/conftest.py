"""Corpus fixture shared by the LLM operator tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, make_documents_table


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request, sample_tables, tmp_path) -> str:
    """Return a directory with a `documents` table. Generated tables include conflicting columns."""
    if request.param == "sample":
        return sample_tables
    table = make_documents_table(EDGE_CASE_ROWS if request.param == "odd" else [])
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    pq.write_table(table, tmp_path / "documents.parquet")
    return str(tmp_path)
