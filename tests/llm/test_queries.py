import pytest

from renewlens.llm import queries, sql
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.nearest_vectors, sql.NEAREST_VECTORS),
        (queries.exact_duplicates, sql.EXACT_DUPLICATES),
        (queries.near_duplicates, sql.NEAR_DUPLICATES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_matches_sql(query(spark, sample_dir), statement, sample_dir)
