"""Queries that summarize the launch history: profiles, volumes and success rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.config import CATEGORY_COLS, ID_COL, LABEL_COL, TIME_COL
from riskframe.jobs import reports as jobs
from riskframe.operators import categories, history, profiling, reports
from riskframe.plans.dataset import Dataset
from riskframe.plans.features import VEHICLE
from riskframe.sources import schemas
from riskframe.sources.tables import stage, write_table


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw status counts, plus volume and success rate by year, decade, top families and top countries."""
    data = Dataset(spark, data_dir)
    return jobs.eda_report(spark, data.path("raw_launches"), data.output("eda"))


def historical_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute success rates by decade, country, rocket family and payload class from the stored feature table."""
    data = Dataset(spark, data_dir)
    features_path = data.output("features")
    write_table(
        data.base_features().select(*schemas.BASE_FEATURES.names), features_path
    )
    return jobs.historical_dashboard(spark, features_path, data.output("dashboard"))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by raw status."""
    return reports.status_counts(Dataset(spark, data_dir).raw_log())


def volume_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count launches per year and decade. Decade subtotal rows have a null year."""
    return reports.volume_by_period(Dataset(spark, data_dir).launches())


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 rocket families by launch count."""
    return reports.busiest(
        Dataset(spark, data_dir).launches(), "rocket_family", 20
    ).drop("success_rate")


def top_group_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute success rates for the top 15 families and top 10 countries by volume, without grouping rare values."""
    return reports.top_group_rates(Dataset(spark, data_dir).launches())


def rate_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the success rate of each decade with at least five launches."""
    return reports.rate_by_decade(Dataset(spark, data_dir).launches())


def _grouped(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return categories.group_rare_categories(
        stage(Dataset(spark, data_dir).launches(ID_COL, column, LABEL_COL)), [column]
    )


def rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute success rates for the top eight countries by volume, ranking rare ones together as ``other``."""
    return reports.rate_by_country(_grouped(spark, data_dir, "country"))


def rate_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute success rates for the top ten rocket families by volume."""
    return reports.rate_by_family(_grouped(spark, data_dir, "rocket_family"))


def rate_by_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the success rate of each payload class."""
    data = Dataset(spark, data_dir)
    return reports.rate_by_payload(data.capacities().add_to(data.launches()))


def rate_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the success rate of each pad that meets the minimum launch count."""
    return reports.rate_by_group(Dataset(spark, data_dir).launches(), "launch_site")


def _vehicle_history(
    spark: SparkSession, data_dir: str, numbered: bool = False
) -> DataFrame:
    launches = Dataset(spark, data_dir).launches(
        ID_COL, TIME_COL, LABEL_COL, "rocket_family", "decade"
    )
    return history.with_history_features(launches, VEHICLE, numbered=numbered)


def rate_by_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and prior success rates by vehicle age in years."""
    return reports.rate_by_maturity(_vehicle_history(spark, data_dir))


def pick_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select launches for spot checks: the earliest, those with the lowest vehicle age, and some by position."""
    history_df = _vehicle_history(spark, data_dir, numbered=True)
    return reports.pick_rows(
        stage(
            history_df,
            "position",
            ID_COL,
            TIME_COL,
            "rocket_family",
            "vehicle_age_days",
            "row_count",
        )
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in the cleaned table and the feature table."""
    data = Dataset(spark, data_dir)
    launch_nulls, feature_nulls = (
        profiling.null_counts(table).select(F.lit(name).alias("table_name"), "*")
        for name, table in (
            ("launches", data.launches()),
            ("features", data.features().to(schemas.FEATURES)),
        )
    )
    return launch_nulls.unionByName(feature_nulls)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the feature table."""
    return profiling.dataset_summary(Dataset(spark, data_dir).features())


def flag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute capacity and weather data coverage per decade, as launch counts and proportions."""
    return (
        Dataset(spark, data_dir)
        .features()
        .groupBy("decade")
        .agg(*profiling.coverage_aggregates())
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the full log: row count, date range, success rate and category cardinality."""
    return profiling.dataset_profile(Dataset(spark, data_dir).launches())


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dataset profile for the full log and the chronological training and test sets."""
    return profiling.split_profile(
        Dataset(spark, data_dir).split_launches(LABEL_COL, *CATEGORY_COLS)
    )


def long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of rare rocket families and the top families' share of launches."""
    return profiling.long_tail_summary(Dataset(spark, data_dir).launches())


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the families and launches retained at each rare-family frequency threshold."""
    return profiling.threshold_sweep(Dataset(spark, data_dir).launches())


def cardinality_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each categorical column's cardinality before and after grouping rare values."""
    return categories.compare_cardinality(
        Dataset(spark, data_dir).launches(), CATEGORY_COLS
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of families, pads and payloads, per decade and overall."""
    columns_by_alias = {
        "families": "rocket_family",
        "sites": "launch_site",
        "payloads": "payload_desc",
    }
    return profiling.approx_distinct_profile(
        Dataset(spark, data_dir).launches(), "decade", columns_by_alias
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent families, pads and countries, with approximate counts."""
    return profiling.approx_frequent_values(
        Dataset(spark, data_dir).launches(), CATEGORY_COLS
    )
