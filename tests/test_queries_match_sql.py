"""Check query results against their reference SQL implementations."""

import functools

import pytest
from riskframe.plans import features, streams
from riskframe.plans.catalog import all_queries
from riskframe.plans.sql import has_sql, load_sql
from riskframe.session import in_parallel
from riskframe.sources import schemas
from tests.support import assert_matches_sql, assert_rows_equal, as_tuples, run_sql

EQUIVALENT_QUERIES = {
    "sink_table": "build_features",
    "stream_clean_launches": "clean_launches",
}
QUERIES = {
    name: query
    for name, query in all_queries().items()
    if has_sql(EQUIVALENT_QUERIES.get(name, name))
}


@pytest.fixture(scope="module")
def merged_log(small_data):
    return run_sql(load_sql("upsert_launches"), small_data)


def test_refreshed_features_match_full_rebuild_from_merged_log(
    spark, small_data, merged_log
):
    old_ids = set(
        run_sql(load_sql("clean_launches"), small_data)["launch_id"].to_pylist()
    )
    raw = merged_log.select(schemas.RAW_LAUNCHES.names)
    rebuilt = as_tuples(
        run_sql(load_sql("build_base_features"), small_data, raw_launches=raw)
    )
    assert_rows_equal(
        features.refresh_features(spark, small_data),
        [(*row, row[0] not in old_ids) for row in rebuilt],
    )


def test_streaming_upserts_match_cleaned_merged_log(spark, small_data, merged_log):
    result_df = streams.stream_upsert_launches(spark, small_data)
    cleaned = run_sql(load_sql("clean_launches"), small_data, raw_launches=merged_log)
    assert_rows_equal(result_df, as_tuples(cleaned.select(result_df.columns)))


def test_queries_match_sql_on_edge_case_data(spark, odd_data):
    def check_query(name: str) -> None:
        assert_matches_sql(QUERIES[name](spark, odd_data), load_sql(name), odd_data)

    names = (
        "build_features",
        "upsert_launches",
        "eda_report",
        "compare_models",
        "input_drift",
        "screen_scenarios",
    )
    in_parallel(spark, [functools.partial(check_query, name) for name in names])
