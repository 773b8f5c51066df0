"""Deduplicate weather by facility and day, plan the required archive chunks, and join weather to launches."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskframe.config import ID_COL, TIME_COL, WEATHER_MEASURES
from riskframe.functions.dates import to_calendar_date, decade, parse_iso_day
from riskframe.functions.launch import facility_field
from riskframe.operators.joins import fits_broadcast, lookup_join
from riskframe.operators.lookup import FacilityLookup
from riskframe.operators.merging import Keep, deduplicate_by_key
from riskframe.operators.ordering import top_k
from riskframe.session import in_parallel
from riskframe.sources import weather_files
from riskframe.sources.tables import stage

DAY_KEY = ("site_key", "date")
CHUNK_KEY = ("site_key", "chunk_start", "chunk_end")
FETCH_ORDER = ("fetched_at", "response_id")
TOP_PADS = 10
# Number of top pads to consider as candidates for each pad requested.
_CANDIDATES_PER_PAD = 3


def get_archive_daily_weather(files: DataFrame) -> DataFrame:
    """Deduplicate the archive by facility and day, keeping the first record of the earliest chunk."""
    records = weather_files.explode_daily_records(
        weather_files.parse_archive(files)
    ).filter(F.col("date").isNotNull())
    deduplicated = deduplicate_by_key(
        records, DAY_KEY, ["chunk_start", "file_name", "record_no"], "first"
    )
    return deduplicated.select(*DAY_KEY, "chunk_start", *WEATHER_MEASURES)


def get_response_daily_weather(responses: DataFrame, keep: Keep) -> DataFrame:
    """Return one row per facility and day, from the first or last valid response fetched.

    Within a response, the first record for a day is always kept.
    """
    records = weather_files.explode_daily_records(
        weather_files.parse_responses(responses)
    ).filter(F.col("date").isNotNull())
    precedence = F.col("record_no") if keep == "first" else -F.col("record_no")
    versions = records.select(
        *DAY_KEY, *FETCH_ORDER, precedence.alias("precedence"), *WEATHER_MEASURES
    )
    return deduplicate_by_key(
        versions, DAY_KEY, [*FETCH_ORDER, "precedence"], keep
    ).drop("precedence")


def get_current_daily_weather(files: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per facility and day from the latest response, falling back to the archive."""
    combined = get_response_daily_weather(responses, "last").unionByName(
        get_archive_daily_weather(files), allowMissingColumns=True
    )
    return deduplicate_by_key(combined, DAY_KEY, FETCH_ORDER, "last").select(
        *DAY_KEY, *WEATHER_MEASURES
    )


def top_launch_pads(
    launches: DataFrame, facilities: FacilityLookup, top_n: int = TOP_PADS
) -> DataFrame:
    """Rank the ``top_n`` pads by launch count, among those whose earliest launch matches a known facility."""
    order_by = [F.desc("launch_count"), "launch_site"]
    # Counts and times use a hash aggregate. Locations need a sort, so aggregate them only for the top pads' first launches.
    pads = launches.groupBy("launch_site").agg(
        F.count("*").alias("launch_count"), F.min(TIME_COL).alias(TIME_COL)
    )
    top_pads = F.broadcast(pads.orderBy(*order_by).limit(_CANDIDATES_PER_PAD * top_n))
    first_launches = launches.join(top_pads, ["launch_site", TIME_COL]).groupBy(
        "launch_site", "launch_count"
    )
    candidates = facilities.add_to(
        first_launches.agg(F.min_by("location", ID_COL).alias("location")),
        "launch_site",
    )
    ranked = top_k(candidates.filter(F.col("site_key").isNotNull()), order_by, top_n)
    return ranked.select(
        "launch_site", "rank", "site_key", "lat", "lon", "launch_count"
    )


@dataclass(frozen=True)
class PadWeather:
    """The collected rows of ``top_launch_pads`` and the daily weather for their facilities."""

    pads: list[Row]
    days: DataFrame

    def add_to(self, launches: DataFrame) -> DataFrame:
        """Add ``site_key`` and the facility's weather to launches from the selected pads."""
        site_key_by_pad = F.create_map(
            *(
                F.lit(value)
                for pad in self.pads
                for value in (pad.launch_site, pad.site_key)
            )
        )
        site_key = F.try_element_at(
            site_key_by_pad.cast("map<string, string>"), "launch_site"
        )
        return with_weather(launches.withColumn("site_key", site_key), self.days)


@dataclass(frozen=True)
class WeatherSource:
    """Known facilities, and one weather row per facility and day."""

    facilities: FacilityLookup
    days: DataFrame

    def for_busiest_pads(
        self, launches: DataFrame, top_n: int = TOP_PADS
    ) -> PadWeather:
        """Select the top pads, filtering a large archive to their facilities so that it can be broadcast."""
        weather = stage(self.days)
        pads, can_broadcast = in_parallel(
            weather.sparkSession,
            [
                top_launch_pads(launches, self.facilities, top_n).collect,
                lambda: fits_broadcast(weather),
            ],
        )
        return PadWeather(
            pads,
            (
                weather
                if can_broadcast
                else weather.filter(
                    F.col("site_key").isin([pad.site_key for pad in pads])
                )
            ),
        )


def with_site_key(launches: DataFrame, facilities: FacilityLookup) -> DataFrame:
    """Add ``site_key`` by matching each launch's location to a facility, falling back to the location's second field."""
    matched = facilities.add_to(launches).drop("lat", "lon")
    return matched.withColumn(
        "site_key", F.coalesce("site_key", facility_field("location"))
    )


def with_weather(launches: DataFrame, weather: DataFrame) -> DataFrame:
    """Join weather measures on ``site_key`` and launch date. ``weather_available`` flags the matched rows."""
    joined = lookup_join(
        launches.withColumn("date", to_calendar_date(TIME_COL)),
        weather,
        DAY_KEY,
        ID_COL,
        found="weather_available",
    )
    return joined.select(*launches.columns, "weather_available", *WEATHER_MEASURES)


def with_missing_weather(launches: DataFrame) -> DataFrame:
    """Add null weather measures and set ``weather_available`` to false."""
    return launches.withColumns(
        {
            "weather_available": F.lit(False),
            **dict.fromkeys(WEATHER_MEASURES, F.lit(None).cast("double")),
        }
    )


def get_facility_date_ranges(launches: DataFrame, pads: DataFrame) -> DataFrame:
    """Return the first and last launch date per facility, for the pads from ``top_launch_pads``."""
    launch_date = to_calendar_date(TIME_COL)
    pad_launches = launches.join(F.broadcast(pads), "launch_site")
    return pad_launches.groupBy("site_key", "lat", "lon").agg(
        F.min(launch_date).alias("first_launch_day"),
        F.max(launch_date).alias("last_launch_day"),
    )


def build_chunk_manifest(date_ranges: DataFrame) -> DataFrame:
    """Split each facility's date range into whole-year chunks, one per calendar decade that it overlaps."""
    first_year = F.year("first_launch_day")
    last_year = F.year("last_launch_day")
    decades = date_ranges.withColumn(
        "decade", F.explode(F.sequence(decade(first_year), last_year, F.lit(10)))
    )
    chunks = decades.withColumns(
        {
            "chunk_start": F.greatest("decade", first_year),
            "chunk_end": F.least(F.col("decade") + 9, last_year),
        }
    )
    return chunks.select(
        *CHUNK_KEY,
        F.make_date("chunk_start", F.lit(1), F.lit(1)).alias("start_date"),
        F.make_date("chunk_end", F.lit(12), F.lit(31)).alias("end_date"),
        weather_files.chunk_file_name("site_key", "chunk_start").alias("file_name"),
        *date_ranges.drop("site_key").columns,
    )


def with_archive_status(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Add each chunk's ``stored`` flag, and its file's record count (``records``) and latest date (``stored_until``).

    A manifest has a few rows per selected pad, so it is broadcast and only its files are parsed.
    """
    parsed_files = weather_files.parse_archive(
        files.join(F.broadcast(manifest), "file_name", "left_semi")
    )
    dates = F.transform("records", lambda record: parse_iso_day(record["date"]))
    file_stats = parsed_files.groupBy("file_name").agg(
        F.max(F.coalesce(F.array_size("records"), F.lit(0)))
        .cast("bigint")
        .alias("records"),
        F.max(F.array_max(dates)).alias("stored_until"),
    )
    return manifest.join(F.broadcast(file_stats), "file_name", "left").withColumn(
        "stored", F.col("records").isNotNull()
    )


def missing_chunks(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Return the chunks whose file is missing (``absent``) or ends before the chunk's end date (``short``)."""
    is_complete = F.coalesce(F.col("stored_until") >= F.col("end_date"), F.lit(False))
    reason = F.when(F.col("stored"), "short").otherwise("absent")
    incomplete_chunks = with_archive_status(manifest, files).filter(~is_complete)
    return incomplete_chunks.select(*CHUNK_KEY, reason.alias("reason"), "stored_until")


def get_first_valid_responses(chunks: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the ``response_id`` and ``records`` of the earliest valid response for each manifest chunk."""
    matched = responses.join(
        F.broadcast(chunks.select(*CHUNK_KEY, "file_name")), list(CHUNK_KEY)
    )
    valid_response = F.when(
        F.col("records").isNotNull(), F.struct(*FETCH_ORDER, "records")
    )
    earliest = (
        weather_files.parse_responses(matched)
        .groupBy(*CHUNK_KEY, "file_name")
        .agg(F.min(valid_response).alias("first"))
    )
    return earliest.filter(F.col("first").isNotNull()).select(
        *CHUNK_KEY, "file_name", "first.response_id", "first.records"
    )
