"""Test corpus queries against DuckDB reference SQL on sample and edge-case data."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from talkdex.llm import queries, queries_sql
from tests.llm.corpus import DOCUMENTS_SCHEMA, make_edge_case_documents
from tests.support import assert_same_rows, write_parquet

SQL_REFERENCES = {
    queries.similar_documents: queries_sql.SIMILAR_DOCUMENTS,
    queries.nearest_vectors: queries_sql.NEAREST_VECTORS,
    queries.repeats_removed: queries_sql.REPEATS_REMOVED,
}


def run_corpus_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return pa.table(connection.sql(sql)).to_pylist()


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    write_parquet(
        data_dir / "documents.parquet", make_edge_case_documents(), DOCUMENTS_SCHEMA
    )
    valid_rows = [(0, [1.0, 2.0])] * 2 + [
        (1, [3.0, 0.0]),
        (2, [1.0, 1.0]),
        (-50, [-0.3, 0.1]),
    ]
    invalid_rows = [
        (None, [9.0, 9.0]),
        (50, None),
        (100, [math.nan, 1.0]),
        (3, [None, 1.0]),
    ]
    ids, vectors = zip(*valid_rows, *invalid_rows)
    pq.write_table(
        pa.table({"vec_id": ids, "embedding": vectors}), data_dir / "embeddings.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("query", SQL_REFERENCES)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        query(spark, data_dir), run_corpus_sql(data_dir, SQL_REFERENCES[query])
    )
