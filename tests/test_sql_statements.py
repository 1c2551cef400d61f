"""Check that each query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

import duckdb
import pytest

from floorwatch.cli import QUERY_MODULES, get_public_functions
from floorwatch.sources.dataset import TABLE_SCHEMAS, table_path
from tests.support import assert_same_rows

QUERY_SQL_CASES = [
    pytest.param(query, getattr(module, f"{name.upper()}_SQL"), id=name)
    for module in QUERY_MODULES
    for name, query in get_public_functions(module).items()
    if hasattr(module, f"{name.upper()}_SQL")
]


@pytest.mark.parametrize(("query", "statement"), QUERY_SQL_CASES)
def test_query_matches_duckdb_result(spark, data_dir, query, statement):
    with duckdb.connect() as conn:
        for table_name in TABLE_SCHEMAS:
            conn.read_parquet(table_path(data_dir, table_name)).create_view(table_name)
        expected = conn.sql(statement).to_arrow_table()

    result_df = query(spark, data_dir)

    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected.to_pylist())
