"""Queries that ingest, parse and validate the launch log."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.config import ID_COL, LABEL_COL, TIME_COL, TIME_ORDER_COLS
from riskframe.functions.dates import to_calendar_date
from riskframe.functions.text import contains_ignore_case
from riskframe.jobs import launches as jobs
from riskframe.operators import cleaning, history, ordering, splits
from riskframe.plans.dataset import Dataset
from riskframe.sources import schemas
from riskframe.sources.tables import read_table

FAMILY_SEARCH = "pelgrave 9"


def ingest_launch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all records from the incoming CSV files into one raw table."""
    data = Dataset(spark, data_dir)
    return jobs.ingest_launch_files(
        spark, data.path("launch_files"), data.output("delivered")
    )


def upsert_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming launches and corrections into the raw log and return the result."""
    data = Dataset(spark, data_dir)
    return jobs.upsert_launches(
        spark,
        data.path("raw_launches"),
        data.path("launch_files"),
        data.output("log"),
        data.output("quarantine"),
    )


def clean_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed, labelled launch table and write it as CSV."""
    data = Dataset(spark, data_dir)
    return jobs.clean_launches(
        spark, data.path("raw_launches"), data.output("launches.csv")
    )


def scan_typed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table as CSV and read back its typed columns, as a downstream job would."""
    data = Dataset(spark, data_dir)
    cleaned_path = data.output("launches.csv")
    jobs.clean_launches(spark, data.path("raw_launches"), cleaned_path)
    return read_table(spark, cleaned_path, schemas.LAUNCHES).drop(*schemas.RAW_FIELDS)


def rejected_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows rejected during cleaning, with the rejection reason."""
    data = Dataset(spark, data_dir)
    quarantined = jobs.quarantine_launches(
        spark, data.path("raw_launches"), data.output("quarantine")
    )
    return quarantined.select(ID_COL, "datum", "status_mission", "reason")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, range and completeness of the cleaned log in one row."""
    data = Dataset(spark, data_dir)
    return jobs.quality_report(spark, data.path("raw_launches"), data.output("quality"))


def _select_parsed_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return cleaning.parse_launches(Dataset(spark, data_dir).raw_log()).select(
        ID_COL, *columns
    )


def parse_launch_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw date string and its parsed timestamp (null if invalid)."""
    return _select_parsed_columns(spark, data_dir, "datum", TIME_COL)


def year_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year and decade from each raw row."""
    return _select_parsed_columns(spark, data_dir, "year", "decade")


def binary_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw status and its 0/1 label (null if the status is not an outcome)."""
    return _select_parsed_columns(spark, data_dir, "status_mission", LABEL_COL)


def rocket_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the rocket family from each raw row."""
    return _select_parsed_columns(spark, data_dir, "rocket_family")


def payload_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the payload description from each raw row."""
    return _select_parsed_columns(spark, data_dir, "payload_desc")


def site_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the launch pad and country from each raw row."""
    return _select_parsed_columns(spark, data_dir, "launch_site", "country")


def parse_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw cost string and its parsed numeric value."""
    return _select_parsed_columns(spark, data_dir, "rocket", "cost_musd")


def drop_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return launch timestamps and labels, dropping rows that lack either."""
    return Dataset(spark, data_dir).launches(ID_COL, TIME_COL, LABEL_COL)


def day_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each launch's calendar date, used as a join key for weather data."""
    return (
        Dataset(spark, data_dir)
        .launches()
        .select(ID_COL, to_calendar_date(TIME_COL).alias("date"))
    )


def filter_contains(
    spark: SparkSession, data_dir: str, search: str = FAMILY_SEARCH
) -> DataFrame:
    """Return launches whose rocket family contains ``search`` (case-insensitive)."""
    launches = Dataset(spark, data_dir).launches(
        ID_COL, TIME_COL, "rocket_family", LABEL_COL
    )
    return launches.filter(contains_ignore_case("rocket_family", search))


def chronological_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each launch a zero-based index in chronological order."""
    return ordering.with_position(
        Dataset(spark, data_dir).launches(ID_COL, TIME_COL), TIME_ORDER_COLS
    ).drop("row_count")


def order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order timestamps in the log."""
    return history.find_order_violations(Dataset(spark, data_dir).launches())


def sample_n(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return a deterministic sample of ``n`` launches."""
    return splits.sample_n(
        Dataset(spark, data_dir).launches(ID_COL, TIME_COL, "rocket_family", LABEL_COL),
        n,
        ID_COL,
    )
