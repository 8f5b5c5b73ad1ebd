import pytest

from tests.compare import assert_matches_sql
from waybill.llm import queries, queries_sql


@pytest.mark.parametrize(
    "query, sql, beyond_sql",
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP, []),
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS, []),
        (queries.near_copy_groups, queries_sql.NEAR_COPY_GROUPS, []),
        (queries.language_model_scores, queries_sql.UNIGRAM_SCORES, ["score"]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_reference_sql(spark, export, query, sql, beyond_sql):
    assert_matches_sql(query(spark, export).drop(*beyond_sql), sql, export)
