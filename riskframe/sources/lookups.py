"""Small lookup tables, read from a path or built from defaults for the real-world launch log."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.sources import schemas
from riskframe.sources.tables import read_table

# Payload capacity in kg by substring of the rocket family name, in match priority order.
CAPACITY_KG = (
    ("Falcon 9", 22800),
    ("Falcon Heavy", 63800),
    ("Atlas V", 18850),
    ("Delta IV", 28790),
    ("Delta II", 6100),
    ("Soyuz", 7020),
    ("Proton", 23000),
    ("Ariane 5", 21000),
    ("Ariane 6", 21600),
    ("Long March 2", 9200),
    ("Long March 3", 11500),
    ("Long March 5", 25000),
    ("PSLV", 3800),
    ("GSLV", 5000),
    ("H-IIA", 10000),
    ("H-IIB", 19000),
    ("Electron", 300),
    ("New Shepard", 0),
    ("Space Shuttle", 27500),
    ("Titan", 21640),
    ("Cosmos", 1400),
    ("Vostok", 4730),
    ("Zenit", 13740),
    ("Tsyklon", 4000),
    ("Molniya", 1600),
    ("Voskhod", 5700),
)

# Launch facilities with their latitude and longitude, in match priority order.
FACILITIES = (
    ("Cape Canaveral", 28.5721, -80.648),
    ("Kennedy Space Center", 28.5721, -80.648),
    ("Baikonur Cosmodrome", 45.965, 63.305),
    ("Plesetsk Cosmodrome", 62.925, 40.577),
    ("Vandenberg", 34.742, -120.572),
    ("Guiana Space Centre", 5.239, -52.768),
    ("Kourou", 5.239, -52.768),
    ("Xichang", 28.246, 102.026),
    ("Jiuquan", 40.958, 100.291),
    ("Taiyuan", 38.849, 111.608),
    ("Tanegashima", 30.4, 130.97),
    ("Satish Dhawan", 13.733, 80.235),
    ("Sriharikota", 13.733, 80.235),
    ("Wallops", 37.94, -75.466),
)

# Display label for each model feature.
FEATURE_LABELS = (
    ("rocket_family_grouped", "Rocket family"),
    ("launch_site_grouped", "Launch site"),
    ("country_grouped", "Country/agency"),
    ("payload_capacity_kg", "Payload capacity"),
    ("payload_capacity_known", "Payload capacity is a known value"),
    ("vehicle_prior_flights", "Rocket family's prior flight count"),
    ("vehicle_prior_success_rate", "Rocket family's historical success rate"),
    ("site_prior_flights", "Launch site's prior flight count"),
    ("site_prior_success_rate", "Launch site's historical success rate"),
    ("country_prior_flights", "Country/agency's prior flight count"),
    ("country_prior_success_rate", "Country/agency's historical success rate"),
    ("vehicle_age_days", "Days since this rocket family's first flight"),
    ("decade", "Decade of launch"),
    ("weather_available", "Weather data available"),
    ("wind_speed_max_kmh", "Max wind speed on launch day"),
    ("temp_max_c", "Max temperature on launch day"),
    ("precipitation_mm", "Precipitation on launch day"),
)


def _with_priority(entries: tuple[tuple, ...]) -> list[tuple]:
    return [(priority, *entry) for priority, entry in enumerate(entries, 1)]


def capacity_patterns(spark: SparkSession, path: str | None = None) -> DataFrame:
    schema = schemas.CAPACITY_PATTERNS
    return (
        read_table(spark, path, schema)
        if path
        else spark.createDataFrame(_with_priority(CAPACITY_KG), schema)
    )


def facilities(spark: SparkSession, path: str | None = None) -> DataFrame:
    schema = schemas.FACILITIES
    return (
        read_table(spark, path, schema)
        if path
        else spark.createDataFrame(_with_priority(FACILITIES), schema)
    )


def load_feature_labels(spark: SparkSession, path: str | None = None) -> DataFrame:
    schema = schemas.FEATURE_LABELS
    return (
        read_table(spark, path, schema)
        if path
        else spark.createDataFrame(FEATURE_LABELS, schema)
    )
