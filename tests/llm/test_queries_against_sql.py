import pytest

from itinera.llm import queries, queries_sql
from tests.comparison import assert_matches_sql

QUERIES = [
    (queries.quality_verdicts, queries_sql.QUALITY_VERDICTS_SQL),
    (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS_SQL),
    (queries.best_inner_products, queries_sql.BEST_INNER_PRODUCTS_SQL),
    (queries.phrase_collocations, queries_sql.PHRASE_COLLOCATIONS_SQL),
]


@pytest.mark.parametrize(
    ("query", "statement"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)
def test_query_matches_reference_sql(spark, medium_folder, query, statement):
    assert_matches_sql(query(spark, medium_folder), statement, medium_folder)
