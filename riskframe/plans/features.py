"""Queries that build the feature table and its individual features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.config import (
    CATEGORICAL_INPUTS,
    CATEGORY_COLS,
    HISTORY_KEYS,
    ID_COL,
    LABEL_COL,
    MODEL_INPUTS,
    TIME_COL,
    HISTORY_FEATURES,
)
from riskframe.functions import launch
from riskframe.functions.text import contains_ignore_case
from riskframe.jobs import features as jobs
from riskframe.jobs.launches import clean_launches
from riskframe.operators import categories, history
from riskframe.operators.features import HISTORY_COLUMNS
from riskframe.plans.dataset import Dataset
from riskframe.plans.launches import FAMILY_SEARCH
from riskframe.sources import schemas
from riskframe.sources.tables import read_table, stage, write_table

VEHICLE = {"vehicle": "rocket_family"}


def build_base_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build capacity, history and grouped-category features from the cleaned table's CSV files."""
    data = Dataset(spark, data_dir)
    cleaned_path = data.output("launches.csv")
    clean_launches(spark, data.path("raw_launches"), cleaned_path)
    return jobs.build_base_features(
        spark, cleaned_path, data.output("features.csv"), data.path("capacity_patterns")
    )


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full feature table with the label and all 17 model inputs for each launch."""
    data = Dataset(spark, data_dir)
    return jobs.build_features(
        spark,
        data.path("raw_launches"),
        data.output("launches"),
        data.output("features"),
        **data.feature_sources(),
    )


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the base features to reflect late-arriving launches and corrections."""
    data = Dataset(spark, data_dir)
    raw_path, updates_path, patterns_path = map(
        data.path, ("raw_launches", "launch_files", "capacity_patterns")
    )
    return jobs.refresh_features(
        spark, raw_path, updates_path, data.output("features"), patterns_path
    )


def sink_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full feature table as CSV with a header."""
    data = Dataset(spark, data_dir)
    return write_table(
        data.features().select(*schemas.FEATURES.names), data.output("features.csv")
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the launch ID, the model inputs in order, and the label."""
    return Dataset(spark, data_dir).features().select(ID_COL, *MODEL_INPUTS, LABEL_COL)


def capacity_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each rocket family's payload capacity, showing the matched pattern or use of the fallback."""
    data = Dataset(spark, data_dir)
    families = (
        data.launches().groupBy("rocket_family").agg(F.count("*").alias("launches"))
    )
    return data.capacities().add_to(families, "rocket_family")


def payload_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload capacity and payload class of each launch."""
    data = Dataset(spark, data_dir)
    launches = data.capacities().add_to(data.launches(ID_COL, "rocket_family"))
    class_name = launch.payload_class_name(
        launch.payload_class_index("payload_capacity_kg")
    )
    return launches.select(
        ID_COL, "payload_capacity_kg", class_name.alias("payload_class")
    )


def group_rare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each launch's family, pad and country, with rare values grouped as ``other``."""
    launches = stage(Dataset(spark, data_dir).launches(ID_COL, *CATEGORY_COLS))
    return categories.group_rare_categories(launches, CATEGORY_COLS).select(
        ID_COL, *CATEGORICAL_INPUTS
    )


def _select_history_feature(
    spark: SparkSession, data_dir: str, figure: str
) -> DataFrame:
    history_df = history.with_history_features(
        Dataset(spark, data_dir).launches(*HISTORY_COLUMNS)
    )
    return history_df.select(ID_COL, *(f"{prefix}_{figure}" for prefix in HISTORY_KEYS))


def prior_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the prior flights of each launch's family, pad and country."""
    return _select_history_feature(spark, data_dir, "prior_flights")


def prior_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prior success rate of each launch's family, pad and country."""
    return _select_history_feature(spark, data_dir, "prior_success_rate")


def vehicle_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vehicle age at each launch, in whole days since the family's first launch."""
    launches = Dataset(spark, data_dir).launches(
        ID_COL, TIME_COL, LABEL_COL, "rocket_family"
    )
    return history.with_history_features(launches, VEHICLE).select(
        ID_COL, "rocket_family", "vehicle_age_days"
    )


def family_history(
    spark: SparkSession, data_dir: str, search: str = FAMILY_SEARCH
) -> DataFrame:
    """Return per-launch history features for rocket families whose name contains ``search``."""
    launches = stage(
        Dataset(spark, data_dir).launches(ID_COL, TIME_COL, "rocket_family", LABEL_COL)
    )
    matching = launches.filter(contains_ignore_case("rocket_family", search))
    history_df = history.with_history_features(
        matching, VEHICLE, cold_start=history.overall_success_rate(launches)
    )
    return history_df.select(
        *launches.columns, "vehicle_prior_flights", "vehicle_prior_success_rate"
    )


def strict_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time history features using only data from strictly before each launch."""
    history_df = history.with_point_in_time_history(
        Dataset(spark, data_dir).launches(*HISTORY_COLUMNS)
    )
    return history_df.select(ID_COL, *HISTORY_FEATURES)


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure leakage from simultaneous or future outcomes into the standard history features."""
    return history.leakage_audit(Dataset(spark, data_dir).launches(*HISTORY_COLUMNS))


def event_prior_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time history features per user from the event log, treating errors as failures."""
    events = read_table(spark, Dataset(spark, data_dir).path("events"), schemas.EVENTS)
    outcome = (F.col("event_type") != "error").cast("int").alias("outcome")
    # Events have no unique ID, so a random salt distributes those with equal timestamps. Results are unaffected.
    outcomes = (
        events.select("event_id", "user_id", "ts", outcome)
        .dropna()
        .withColumn("lot", F.rand())
    )
    history_df = history.with_point_in_time_history(
        outcomes, {"user": "user_id"}, time="ts", row_id="lot", outcome="outcome"
    )
    return history_df.select(
        *outcomes.drop("lot").columns,
        F.col("user_prior_flights").alias("prior_events"),
        F.col("user_prior_success_rate").alias("prior_success_rate"),
        F.col("user_age_days").alias("age_days"),
    )
