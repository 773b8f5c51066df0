"""Queries over facilities, the weather archive and fetched weather responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.config import ID_COL, LABEL_COL, TIME_COL, WEATHER_MEASURES
from riskframe.functions.dates import decade
from riskframe.jobs import weather as jobs
from riskframe.operators import reports, weather
from riskframe.plans.dataset import Dataset


def scan_weather_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all daily records from the readable archive files."""
    data = Dataset(spark, data_dir)
    records = jobs.scan_weather_archive(
        spark, data.path("weather_files"), data.output("days"), data.output("rejects")
    )
    return records.select(
        "file_name", "record_no", "site_key", "chunk_start", "date", *WEATHER_MEASURES
    )


def flatten_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid weather responses into daily records."""
    data = Dataset(spark, data_dir)
    records = jobs.flatten_weather(
        spark,
        data.path("weather_responses"),
        data.output("days"),
        data.output("rejects"),
    )
    return records.select(
        "response_id", "record_no", "site_key", "date", *WEATHER_MEASURES
    )


def union_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive to one record per facility and day."""
    return weather.get_archive_daily_weather(Dataset(spark, data_dir).archive())


def sink_weather_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write archived and fetched daily weather, partitioned by facility and decade."""
    data = Dataset(spark, data_dir)
    archive_path, responses_path = map(
        data.path, ("weather_files", "weather_responses")
    )
    daily_weather = jobs.store_weather_days(
        spark, archive_path, responses_path, data.output("days")
    )
    return daily_weather.select("site_key", "decade", "date", *WEATHER_MEASURES)


def upsert_weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all fetched responses into the daily weather table and return the result."""
    data = Dataset(spark, data_dir)
    archive_path, responses_path = map(
        data.path, ("weather_files", "weather_responses")
    )
    return jobs.upsert_weather_days(
        spark, archive_path, responses_path, data.output("days")
    )


def match_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each launch's location string to a facility and its coordinates."""
    data = Dataset(spark, data_dir)
    return data.facilities().add_to(data.launches(ID_COL, "location")).drop("location")


def top_launch_pads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top ten pads at known facilities, by launch count, for weather enrichment."""
    data = Dataset(spark, data_dir)
    return weather.top_launch_pads(data.launches(), data.facilities())


def facility_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last launch date of each facility selected for weather enrichment."""
    data = Dataset(spark, data_dir)
    launches = jobs.stage_pad_launches(spark, data.path("raw_launches"))
    return weather.get_facility_date_ranges(
        launches, weather.top_launch_pads(launches, data.facilities())
    )


def chunk_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the weather chunks, of up to a decade each, that cover each facility's date range."""
    return weather.build_chunk_manifest(facility_spans(spark, data_dir))


def missing_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find required chunks that are missing from the archive or end before the required date."""
    return weather.missing_chunks(
        chunk_manifest(spark, data_dir), Dataset(spark, data_dir).archive()
    )


def weather_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the archive from fetched responses and return the status of each required chunk."""
    data = Dataset(spark, data_dir)
    return jobs.weather_backfill(
        spark,
        data.path("raw_launches"),
        data.path("weather_responses"),
        archive_folder=data.output("archive"),
        output=data.output("chunks"),
        older_archive=data.path("weather_files"),
        facilities=data.path("facilities"),
    )


def enrich_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join launch-day weather to launches from the top pads at known facilities, and flag the rest."""
    data = Dataset(spark, data_dir)
    raw_path, archive_path, facilities_path = map(
        data.path, ("raw_launches", "weather_files", "facilities")
    )
    return jobs.enrich_weather(
        spark, raw_path, archive_path, data.output("enriched"), facilities_path
    )


def enrich_weather_all_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join launch-day weather to each launch by location, using the archive and all responses."""
    data = Dataset(spark, data_dir)
    launches = weather.with_site_key(
        data.launches(ID_COL, TIME_COL, "location"), data.facilities()
    )
    return weather.with_weather(
        launches, weather.get_current_daily_weather(data.archive(), data.responses())
    ).drop(TIME_COL, "location")


def _launches_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    launches, _ = jobs.launches_with_weather(
        spark, *map(data.path, ("raw_launches", "weather_files", "facilities"))
    )
    return launches


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count launches with weather data by facility and decade."""
    return reports.weather_coverage(
        _launches_with_weather(spark, data_dir).withColumn(
            "decade", decade(F.year(TIME_COL))
        )
    )


def rate_by_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the success rate by launch-day wind speed."""
    return reports.rate_by_wind(_launches_with_weather(spark, data_dir))


def filter_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of three cohorts: launches with weather, launches with a known wind speed, and failures."""
    cohorts = {
        "with_weather": F.col("weather_available"),
        "with_wind": F.col("wind_speed_max_kmh").isNotNull(),
        "failures": F.col(LABEL_COL) == 0,
    }
    members = reports.explode_cohorts(_launches_with_weather(spark, data_dir), cohorts)
    return members.select("cohort", ID_COL, LABEL_COL, "wind_speed_max_kmh")
