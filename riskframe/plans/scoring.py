"""Queries that score real and hypothetical launches with the saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.config import (
    CATEGORICAL_INPUTS,
    ID_COL,
    LABEL_COL,
    MODEL_INPUTS,
    PROBABILITY_COL,
    TIME_COL,
    HISTORY_FEATURES,
)
from riskframe.functions import risk
from riskframe.jobs import scoring as jobs
from riskframe.operators import cleaning, scoring
from riskframe.operators.scoring import BAND, RISK, SCENARIO_ID
from riskframe.plans.dataset import Dataset
from riskframe.session import in_parallel
from riskframe.sources.tables import repartition_small_scan


def _scored_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return scoring.with_risk(*in_parallel(spark, [data.features, data.model]))


def _scored_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return scoring.with_risk(
        scoring.fill_default_inputs(data.scenarios()), data.model()
    )


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the success probability and risk score of each historical launch."""
    return _scored_launches(spark, data_dir).select(
        ID_COL, TIME_COL, LABEL_COL, PROBABILITY_COL, RISK
    )


def risk_band_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed failure rate per risk band and decade."""
    return scoring.backtest_risk_bands(_scored_launches(spark, data_dir), ["decade"])


def score_upcoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score launches with no outcome yet, using point-in-time history features."""
    data = Dataset(spark, data_dir)

    def load_valid_and_pending() -> DataFrame:
        return cleaning.parse_launches(data.raw_log()).filter(
            cleaning.is_valid() | cleaning.is_pending()
        )

    features, model = in_parallel(
        spark, [lambda: data.features(load_valid_and_pending, strict=True), data.model]
    )
    return scoring.with_risk(features.filter(F.col(LABEL_COL).isNull()), model).select(
        ID_COL,
        TIME_COL,
        *CATEGORICAL_INPUTS,
        *HISTORY_FEATURES,
        "vehicle_age_days",
        "weather_available",
        PROBABILITY_COL,
        RISK
    )


def model_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's metadata: its threshold, ROC AUC and Brier score on the latest launches."""
    data = Dataset(spark, data_dir)
    return jobs.describe_model(
        spark, data.feature_table(), data_dir, data.output("described")
    )


def screen_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each scenario for scoring and report its invalid inputs."""
    data = Dataset(spark, data_dir)
    accepted_path, quarantine_path = map(data.output, ("accepted", "quarantine"))
    return jobs.screen_scenarios(
        spark,
        data.path("scenarios"),
        data.path("raw_launches"),
        accepted_path,
        quarantine_path,
    )


def score_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hypothetical launches, returning their filled inputs, probabilities, risk score, band and label."""
    data = Dataset(spark, data_dir)
    return jobs.score_scenarios(
        spark, data.path("scenarios"), data_dir, data.output("scores")
    )


def scenario_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing scenario inputs with default values."""
    return scoring.fill_default_inputs(Dataset(spark, data_dir).scenarios()).select(
        SCENARIO_ID, *MODEL_INPUTS
    )


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scenario's unrounded success probability and the derived risk score."""
    return _scored_scenarios(spark, data_dir).select(SCENARIO_ID, PROBABILITY_COL, RISK)


def risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scenario count and the minimum and maximum score per risk band."""
    return (
        _scored_scenarios(spark, data_dir)
        .groupBy(BAND)
        .agg(
            F.count("*").alias("scenarios"),
            F.min(RISK).alias("lowest_score"),
            F.max(RISK).alias("highest_score"),
        )
    )


def threshold_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each scenario's label at the operating and default (0.5) thresholds."""
    return _scored_scenarios(spark, data_dir).select(
        SCENARIO_ID,
        risk.predicted_label(PROBABILITY_COL).alias("operating_label"),
        risk.likelier_label(PROBABILITY_COL).alias("likelier_label"),
    )


def contrast_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk difference between each scenario and its base scenario."""
    data = Dataset(spark, data_dir)
    return scoring.contrast_scenarios(data.scenarios(), data.model())


def score_scenario_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each base scenario over a grid of wind speeds and prior vehicle success rates."""
    data = Dataset(spark, data_dir)
    grid = scoring.score_grid(
        repartition_small_scan(data.scenarios(), SCENARIO_ID).filter(
            F.col("base_id").isNull()
        ),
        data.model(),
    )
    return grid.select(
        SCENARIO_ID, "wind_kmh", "vehicle_rate_pct", PROBABILITY_COL, RISK, BAND
    )
