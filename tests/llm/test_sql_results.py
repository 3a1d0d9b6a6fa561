"""Check that each corpus query with a reference SQL statement returns the same result as that statement."""

import duckdb
import pytest

from reelrank.llm import queries, queries_sql
from tests.support import assert_same_rows, query_duckdb

# Each case is (query, reference SQL, predicate matching the rows that the query flags or modifies).
REFERENCE_SQL_CASES = [
    (
        queries.near_duplicate_report,
        queries_sql.NEAR_DUPLICATE_REPORT,
        "component_id < doc_id",
    ),
    (
        queries.pages_without_boilerplate,
        queries_sql.PAGES_WITHOUT_BOILERPLATE,
        "n_dropped > 0",
    ),
    (queries.contamination_report, queries_sql.CONTAMINATION_REPORT, "contaminated"),
    (
        queries.repeated_passage_report,
        queries_sql.REPEATED_PASSAGE_REPORT,
        "n_spans > 1",
    ),
]


@pytest.mark.parametrize(
    "query, statement, acted_on",
    REFERENCE_SQL_CASES,
    ids=[query.__name__ for query, *_ in REFERENCE_SQL_CASES],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement, acted_on):
    expected = query_duckdb(sample_dir, statement, ["documents", "benchmark", "pages"])
    assert duckdb.from_arrow(expected).filter(acted_on).fetchall()
    assert_same_rows(query(spark, sample_dir), expected)
