"""Schemas of the tables that the library reads and writes. Timestamps are in UTC."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from riskframe.config import INPUT_TYPES, WEATHER_MEASURES

_TYPES = {
    "string": StringType(),
    "binary": BinaryType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
}


def columns(base: Iterable[StructField] = (), /, **extra: str | DataType) -> StructType:
    """Build a schema from the ``base`` fields followed by the ``extra`` columns. Does not require a Spark session."""
    fields = [
        StructField(name, _TYPES[dtype] if isinstance(dtype, str) else dtype)
        for name, dtype in extra.items()
    ]
    return StructType([*base, *fields])


RAW_FIELDS = (
    "company_name",
    "location",
    "datum",
    "detail",
    "status_rocket",
    "rocket",
    "status_mission",
)
_MEASURES = dict.fromkeys(WEATHER_MEASURES, "double")
_WEATHER_INPUTS = {"weather_available": "boolean", **_MEASURES}

RAW_LAUNCHES = columns(launch_id="bigint", **dict.fromkeys(RAW_FIELDS, "string"))
LAUNCHES = columns(
    RAW_LAUNCHES,
    launch_date="timestamp",
    year="int",
    decade="int",
    rocket_family="string",
    payload_desc="string",
    country="string",
    launch_site="string",
    cost_musd="double",
    mission_success="int",
)
BASE_FEATURES = columns(
    columns(
        launch_id="bigint",
        launch_date="timestamp",
        year="int",
        decade="int",
        mission_success="int",
    ),
    **{
        name: dtype
        for name, dtype in INPUT_TYPES.items()
        if name not in ("decade", *_WEATHER_INPUTS)
    },
)
FEATURES = columns(BASE_FEATURES, **_WEATHER_INPUTS)

FOLDER_FILES = columns(
    path="string", modificationTime=TimestampType(), length="bigint", content="binary"
)
LAUNCH_FILES = columns(
    file_id="bigint", file_name="string", landed_at="timestamp", content="binary"
)

CAPACITY_PATTERNS = columns(priority="bigint", pattern="string", capacity_kg="int")
FACILITIES = columns(priority="bigint", site_key="string", lat="double", lon="double")
FEATURE_LABELS = columns(feature="string", label="string")

WEATHER_FILES = columns(file_name="string", content="string")
WEATHER_RESPONSES = columns(
    response_id="bigint",
    site_key="string",
    chunk_start="int",
    chunk_end="int",
    fetched_at="timestamp",
    http_status="int",
    body="string",
)

SCENARIOS = columns(
    scenario_id="bigint", base_id="bigint", submitted_at="timestamp", **INPUT_TYPES
)
FORECASTS = columns(
    forecast_id="bigint",
    launch_id="bigint",
    model_name="string",
    issued_at="timestamp",
    p_success="double",
    outcome="int",
)
EVENTS = columns(
    event_id="bigint", ts="timestamp", user_id="bigint", event_type="string"
)

LEAF_TEST = columns(
    feature="string",
    op="string",
    threshold="double",
    category="string",
    if_null="boolean",
)
MODEL_LEAVES = columns(
    leaf_id="bigint",
    member_no="int",
    tree_no="int",
    tests=ArrayType(LEAF_TEST),
    leaf_value="double",
)
MODEL_KNOTS = columns(member_no="int", knot_x="double", knot_y="double")
MODEL_SLOTS = columns(column_name="string", value="string", slot="int", member_no="int")
CATEGORY_EFFECTS = columns(column_name="string", value="string", effect="double")
MODEL_METADATA = columns(
    model_type="string",
    calibration="string",
    chosen_threshold_failure_prob="double",
    roc_auc="double",
    brier_score="double",
)
