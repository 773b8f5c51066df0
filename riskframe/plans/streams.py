"""Queries that run a streaming job over an input table and return its sink table."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.plans.dataset import Dataset
from riskframe.streaming import launches, scores, weather
from riskframe.streaming.runner import StreamRun


def _configure_sink(data: Dataset) -> tuple[str, StreamRun]:
    return data.output("table"), StreamRun(data.output("checkpoint"))


def stream_clean_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw records as they arrive and return the launch table."""
    data = Dataset(spark, data_dir)
    return launches.stream_clean_launches(
        spark, data.path("raw_launches"), *_configure_sink(data)
    )


def stream_upsert_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected launches into the launch table as files arrive."""
    data = Dataset(spark, data_dir)
    return launches.stream_upsert_launches(
        spark,
        data.path("raw_launches"),
        data.path("launch_files"),
        *_configure_sink(data)
    )


def stream_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate launch volume and success rate per year and country."""
    data = Dataset(spark, data_dir)
    return launches.stream_success_rates(
        spark, data.path("raw_launches"), *_configure_sink(data)
    )


def stream_track_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running launch statistics for each rocket family, pad and country."""
    data = Dataset(spark, data_dir)
    return launches.stream_track_records(
        spark, data.path("raw_launches"), *_configure_sink(data)
    )


def stream_weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate weather records by facility and day, keeping the first values fetched."""
    data = Dataset(spark, data_dir)
    return weather.stream_weather_days(
        spark, data.path("weather_responses"), *_configure_sink(data)
    )


def stream_score_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score scenarios with the saved model as they arrive."""
    data = Dataset(spark, data_dir)
    return scores.stream_score_scenarios(
        spark, data.path("scenarios"), data_dir, *_configure_sink(data)
    )


def stream_forecast_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track forecast error and alert counts per model and month."""
    data = Dataset(spark, data_dir)
    return scores.stream_forecast_monitor(
        spark, data.path("forecasts"), *_configure_sink(data)
    )
