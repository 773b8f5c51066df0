"""Check that partition sizes stay bounded as the input grows, regardless of the shuffle partition setting."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators import drift, history, ordering
from tests.support import as_tuples, assert_rows_equal


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [
        partition["count"]
        for partition in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def launches(spark, count: int, location_length: int = 0) -> DataFrame:
    return spark.range(count).selectExpr(
        "id AS launch_id",
        "timestamp_seconds(id div 3) AS launch_date",
        "int(id % 11 > 0) AS mission_success",
        "string(id % 7) AS rocket_family",
        "string(id % 5) AS launch_site",
        "string(id % 2) AS country",
        f"repeat('x', {location_length}) AS location",
    )


@pytest.mark.parametrize("strict", [False, True])
def test_history_feature_partition_sizes_stay_bounded_as_input_grows(
    spark, monkeypatch, strict
):
    expected = as_tuples(
        history.with_history_features(launches(spark, 12_000), strict=strict)
    )
    monkeypatch.setattr(ordering, "TARGET_RANGE_BYTES", 3 * 2**20)
    small_df, large_df = (
        history.with_history_features(launches(spark, n), strict=strict)
        for n in (12_000, 48_000)
    )
    assert (
        max(count_rows_per_partition(small_df)) < 5_000
        and max(count_rows_per_partition(large_df)) < 5_000
    )
    assert_rows_equal(small_df, expected)


def test_wide_row_partitions_stay_within_target_bytes(spark, monkeypatch):
    monkeypatch.setattr(ordering, "TARGET_RANGE_BYTES", 2 * 2**20)
    numbered_df = ordering.with_position(
        launches(spark, 12_000, location_length=1_000), ["launch_id"]
    )
    assert (
        max(count_rows_per_partition(numbered_df)) * 1_000 < ordering.TARGET_RANGE_BYTES
    )


def test_drift_value_count_partition_sizes_are_bounded(spark, monkeypatch):
    df = spark.range(1_000).selectExpr(
        "if(id < 800, 'train', 'test') AS split", "id AS size", "'a' AS kind"
    )
    monkeypatch.setattr(drift, "CELLS_PER_TASK", 200)
    assert (
        max(count_rows_per_partition(drift._value_counts(df, ["kind"], ["size"])))
        <= 200
    )
    expected = [("kind", 800, 200, 0, 0, 0.0, 0), ("size", 800, 200, 0, 0, 1.0, 200)]
    assert_rows_equal(drift.input_drift(df, ["kind"], ["size"]), expected)
