"""Tests for the built-in corpus queries, covering parity with DuckDB and physical plans."""

import pytest

from tests.compare import assert_matches_sql
from tidyward.llm import queries, queries_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.line_dedup, queries_sql.LINE_DEDUP),
        (queries.jaccard_join, queries_sql.JACCARD_JOIN),
        (queries.exact_dedup, queries_sql.EXACT_DEDUP),
        (queries.top_k_search, queries_sql.TOP_K_SEARCH),
        (queries.url_filter, queries_sql.URL_FILTER),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    assert_matches_sql(query(spark, medium_dir), sql, medium_dir)


def test_suffix_array_dedup_shuffles_text_column_once(spark, small_dir, as_if_large):
    result = queries.suffix_array_dedup(spark, small_dir)
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("text:string>") == 1


def test_url_filter_prunes_html_column(spark, small_dir):
    assert (
        "html"
        not in queries.url_filter(spark, small_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
