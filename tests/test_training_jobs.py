"""Tests for training jobs, using a dataset large enough for meaningful holdout metrics."""

import functools
from pathlib import Path

import numpy as np
import pytest
from riskframe.jobs import end_to_end, training
from riskframe.jobs.features import FeatureSources
from riskframe.jobs.training import TrainingOptions
from riskframe.plans.dataset import Dataset
from riskframe.plans.sql import load_sql
from tests.support import pairwise_auc, run_sql

TWO_FOLDS = TrainingOptions(folds=2)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("training")


@pytest.fixture(scope="module")
def features(spark, medium_data) -> str:
    return Dataset(spark, medium_data).feature_table()


@pytest.fixture(scope="module")
def whole_run(spark, medium_data, folder):
    dataset = Dataset(spark, medium_data)
    paths = {
        "raw_log": dataset.path("raw_launches"),
        "output": folder / "run",
        **dataset.feature_sources(),
    }
    return functools.partial(
        end_to_end.raw_log_to_risk, spark, **paths, options=TWO_FOLDS
    )


@pytest.fixture(scope="module")
def split(medium_data):
    return (
        run_sql(load_sql("time_split"), medium_data).to_pandas().sort_values("position")
    )


@pytest.fixture(scope="module")
def lag(medium_data):
    """Return a function that computes baseline ROC AUC (vehicle prior success rate) minus model ROC AUC."""
    prior_rates = run_sql(load_sql("prior_success_rate"), medium_data).to_pandas()

    def compute_auc_gap(scored_df, score_col: str = "success_probability") -> float:
        joined_df = scored_df.merge(prior_rates)
        baseline_auc = pairwise_auc(
            joined_df.vehicle_prior_success_rate, joined_df.mission_success
        )
        return baseline_auc - pairwise_auc(
            joined_df[score_col], joined_df.mission_success
        )

    return compute_auc_gap


def test_time_series_cv_is_empty_with_too_few_launches(spark, small_features, tmp_path):
    spark.read.parquet(small_features).limit(5).write.parquet(str(tmp_path / "few"))
    assert training.time_series_cv(
        spark, tmp_path / "few", tmp_path / "windows"
    ).isEmpty()
