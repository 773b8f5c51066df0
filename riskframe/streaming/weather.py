"""Streaming ingestion of weather API responses."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.config import WEATHER_MEASURES
from riskframe.jobs.weather import FETCHED_DAYS_SCHEMA
from riskframe.operators import weather
from riskframe.sources import schemas
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.tables import repartition_small_scan
from riskframe.streaming.runner import StreamRun


def stream_weather_days(
    spark: SparkSession, responses: str, output: str, run: StreamRun
) -> DataFrame:
    """Build the daily weather table as responses arrive, keeping the earliest fetched values per site and day."""
    table = KeyedTable(
        spark,
        output,
        FETCHED_DAYS_SCHEMA,
        weather.DAY_KEY,
        weather.FETCH_ORDER,
        keep="first",
    )
    responses_df = run.read(spark, responses, schemas.WEATHER_RESPONSES)
    run.merge(
        responses_df,
        table,
        lambda df: weather.get_response_daily_weather(
            repartition_small_scan(df, "response_id"), "first"
        ),
    )
    return table.read().select(*weather.DAY_KEY, "response_id", *WEATHER_MEASURES)
