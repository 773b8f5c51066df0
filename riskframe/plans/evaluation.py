"""Queries that evaluate and recalibrate forecasts from external models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.config import ID_COL
from riskframe.functions.risk import is_flagged
from riskframe.jobs.reports import choose_thresholds
from riskframe.operators import calibration, categories, metrics
from riskframe.plans.dataset import Dataset
from riskframe.sources.tables import stage


def _rename_rows_to_forecasts(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.withColumnRenamed("rows", "forecasts")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models on ranking and probability error metrics."""
    return _rename_rows_to_forecasts(
        metrics.compute_ranking_metrics(Dataset(spark, data_dir).forecasts())
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC per model: the probability that a success is ranked above a failure."""
    return metrics.compute_accuracy_metrics(
        Dataset(spark, data_dir).forecasts()
    ).select("model_name", "roc_auc")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's average precision for the success and failure classes."""
    return compare_models(spark, data_dir).select(
        "model_name", "ap_success", "ap_failure"
    )


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Brier score of each model and of a baseline that always predicts the observed rate."""
    return metrics.brier_score(Dataset(spark, data_dir).forecasts())


def metrics_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy metrics per model and rocket family."""
    data = Dataset(spark, data_dir)
    families = categories.group_rare_categories(
        stage(data.launches(ID_COL, "rocket_family")), ["rocket_family"]
    ).drop("rocket_family")
    forecasts = data.forecasts(ID_COL)
    # Both sides of the join grow with the log. AQE splits partitions skewed by launches with many forecasts.
    joined = forecasts.rows.join(families, ID_COL)
    return _rename_rows_to_forecasts(
        metrics.compute_accuracy_metrics(
            forecasts.with_rows(joined, "rocket_family_grouped")
        )
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per model and class at the default (0.5) and operating thresholds."""
    forecasts = Dataset(spark, data_dir).forecasts()
    rules = {
        "default": F.col(forecasts.score) < 0.5,
        "operating": is_flagged(forecasts.score),
    }
    return metrics.classification_report(forecasts, rules)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full precision-recall curve for the failure class."""
    forecasts = Dataset(spark, data_dir).forecasts()
    return metrics.pr_curve(metrics.compute_operating_points(forecasts), forecasts.by)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's operating threshold: the failure probability that maximizes failure-class F1."""
    data = Dataset(spark, data_dir)
    return choose_thresholds(
        spark,
        data.path("forecasts"),
        data.output("thresholds"),
        data.output("metadata"),
    )


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute predicted and observed success rates in ten quantile bins per model."""
    return _rename_rows_to_forecasts(
        metrics.calibration_curve(Dataset(spark, data_dir).forecasts())
    ).drop("brier_score")


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model's calibration against observed outcomes."""
    forecasts = Dataset(spark, data_dir).forecasts()
    return metrics.calibration_report(
        metrics.calibration_curve(forecasts), forecasts.by
    )


def calibrate_isotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate all forecasts with an isotonic regression fitted per model."""
    forecasts = Dataset(spark, data_dir).forecasts()
    return calibration.apply_knots(forecasts, calibration.fit_isotonic(forecasts)).drop(
        forecasts.label
    )


def calibrate_sigmoid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate all forecasts with a sigmoid fitted per model."""
    forecasts = Dataset(spark, data_dir).forecasts()
    return calibration.apply_sigmoid(
        forecasts, calibration.fit_sigmoid(forecasts)
    ).drop(forecasts.label)


def calibration_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check on a temporal holdout whether isotonic calibration improves each model and preserves its ranking."""
    return calibration.evaluate_on_holdout(
        Dataset(spark, data_dir).forecasts("issued_at"), "issued_at"
    )


def approx_calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calibration curves using approximate quantiles as bin edges."""
    return _rename_rows_to_forecasts(
        metrics.approx_calibration_curve(Dataset(spark, data_dir).forecasts())
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC and optimal threshold without computing a full curve."""
    return _rename_rows_to_forecasts(
        metrics.approx_ranking_figures(Dataset(spark, data_dir).forecasts())
    )
