"""Tests for physical plan properties that affect performance at scale but not query results."""

import re

import pytest
from pyspark.sql import DataFrame

from riskframe.config import MODEL_INPUTS
from riskframe.operators import attribution, ordering, splits
from riskframe.operators import reports as report_operators
from riskframe.plans import evaluation, reports, weather
from riskframe.plans.dataset import Dataset


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_features_shuffle_launches_once_without_python_udfs(
    spark, small_data, many_ranges, plan_of
):
    plan = plan_of(Dataset(spark, small_data).features())
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert sum("launch_id" in columns for columns in exchange_inputs) == 1
    assert not re.search(
        "SinglePartition|NestedLoop|Cartesian|SortMergeJoin|Python", plan
    )


def test_cleaning_prunes_columns_and_parses_dates_once(spark, small_data, plan_of):
    plan = plan_of(reports.top_values(spark, small_data))
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert "detail" in read_schema and "location" not in read_schema
    assert plan.count("Mon|Tue") == 1 and "TakeOrderedAndProject" in plan


def test_each_weather_file_is_parsed_once(spark, small_data, plan_of):
    assert plan_of(weather.union_weather(spark, small_data)).count("from_json(") == 1


def test_forecast_filters_are_pushed_down(spark, small_data, plan_of):
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*)", plan_of(evaluation.brier_score(spark, small_data))
    )
    assert "In(outcome" in pushed_filters and "p_success" in pushed_filters


def test_top_reasons_evaluates_udf_once_without_shuffle(
    spark, small_data, small_features, plan_of
):
    features = spark.read.parquet(small_features)
    explainer = attribution.Explainer(
        Dataset(spark, small_data).model(), attribution.sample_background(features)
    )
    plan = plan_of(
        attribution.top_reasons(
            explainer.explain(features), MODEL_INPUTS, 5, "launch_id"
        )
    )
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan


def test_reports_aggregate_launches_once(
    spark, small_data, small_features, plan_of, monkeypatch
):
    plans, stage = [], report_operators.stage
    monkeypatch.setattr(
        report_operators,
        "stage",
        lambda rates: plans.append(plan_of(rates)) or stage(rates),
    )
    dataset = Dataset(spark, small_data)
    assert small_features not in plan_of(
        report_operators.dashboard(spark.read.parquet(small_features))
    )
    assert "raw_launches" not in plan_of(
        report_operators.eda_report(dataset.raw_log(), dataset.launches())
    )
    assert [plan.count(") Scan parquet") for plan in plans] == [1, 1]


def test_top_launch_pads_does_not_sort_before_join(spark, small_data, plan_of):
    plan_tree = plan_of(weather.top_launch_pads(spark, small_data)).partition("\n\n")[0]
    assert "Sort" not in plan_tree[plan_tree.index("BroadcastHashJoin") :]


def test_materialized_split_filter_is_pushed_down(spark, small_features, plan_of):
    plan = plan_of(
        splits.split_materialized(spark.read.parquet(small_features)).filter(
            splits.is_training()
        )
    )
    assert (
        "Exchange" not in plan
        and "LessThan(launch_date" in re.search(r"PushedFilters: (.*)", plan)[1]
    )


@pytest.mark.parametrize(
    ("rows", "cores", "ranges"),
    [
        (0, 8, 1),
        (10_000, 8, 1),
        (200_000, 8, 8),
        (10**9, 8, 512),
        (10**12, 4000, 32768),
    ],
)
def test_range_count_scales_with_row_count_up_to_limit(rows, cores, ranges):
    assert ordering.range_count(rows, cores) == ranges
