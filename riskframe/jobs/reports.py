"""Jobs that write historical tables for charts and dashboards, and select a threshold per forecaster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import cleaning, metrics, reports
from riskframe.sources import schemas
from riskframe.sources.launch_files import read_raw_log
from riskframe.sources.tables import read_table, require_replaceable, write_table


def eda_report(spark: SparkSession, raw_log: str, output: str) -> DataFrame:
    """Write raw status counts, plus launch counts and success rates by period, rocket family and country."""
    raw_df = read_raw_log(spark, raw_log)
    return write_table(
        reports.eda_report(raw_df, cleaning.clean_launches(raw_df)), output
    )


def historical_dashboard(spark: SparkSession, features: str, output: str) -> DataFrame:
    """Write success rates by decade, country, rocket family and payload class for a stored feature table."""
    return write_table(
        reports.dashboard(read_table(spark, features, schemas.BASE_FEATURES)), output
    )


def choose_thresholds(
    spark: SparkSession, forecasts: str, output: str, metadata: str
) -> DataFrame:
    """Write each forecaster's operating threshold and metrics, and export the thresholds to ``metadata`` as JSON Lines."""
    scored = metrics.usable_forecasts(read_table(spark, forecasts, schemas.FORECASTS))
    best_thresholds_df = write_table(
        metrics.best_threshold(metrics.compute_operating_points(scored), scored.by),
        output,
    )
    metadata_df = best_thresholds_df.select(
        *scored.by, F.col("threshold").alias("chosen_threshold_failure_prob")
    )
    require_replaceable(spark, metadata)
    metadata_df.write.mode("overwrite").json(str(metadata))
    return best_thresholds_df
