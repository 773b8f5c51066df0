"""Names and constants that tie the generic operators to the launch log."""

ID_COL = "launch_id"
TIME_COL = "launch_date"
LABEL_COL = "mission_success"
PROBABILITY_COL = "success_probability"
TIME_ORDER_COLS = (TIME_COL, ID_COL)

# Prefix of each track record, and the launch column it is kept for.
HISTORY_KEYS = {"vehicle": "rocket_family", "site": "launch_site", "country": "country"}
CATEGORY_COLS = tuple(HISTORY_KEYS.values())
HISTORY_FEATURES = tuple(
    f"{kind}_prior_{figure}"
    for kind in HISTORY_KEYS
    for figure in ("flights", "success_rate")
)

UNKNOWN = "unknown"
OTHER = "other"
MIN_CATEGORY_COUNT = 10
TEST_FRACTION = 0.2
SEED = 42

# Success rate assumed when there is no history at all.
PRIOR_SUCCESS_RATE = 0.9
# Failure probability from which a launch is flagged, unless the model's metadata names another.
DEFAULT_THRESHOLD = 0.24

WEATHER_MEASURES = ("wind_speed_max_kmh", "temp_max_c", "precipitation_mm")

# The model's inputs in input order: type, and the value used when a scenario gives none.
_INPUT_SPECS = {
    "rocket_family_grouped": ("string", OTHER),
    "launch_site_grouped": ("string", OTHER),
    "country_grouped": ("string", OTHER),
    "payload_capacity_kg": ("int", 9000),
    "payload_capacity_known": ("boolean", False),
    "vehicle_prior_flights": ("bigint", 0),
    "vehicle_prior_success_rate": ("double", PRIOR_SUCCESS_RATE),
    "site_prior_flights": ("bigint", 0),
    "site_prior_success_rate": ("double", PRIOR_SUCCESS_RATE),
    "country_prior_flights": ("bigint", 0),
    "country_prior_success_rate": ("double", PRIOR_SUCCESS_RATE),
    "vehicle_age_days": ("bigint", 0),
    "decade": ("int", 2020),
    "weather_available": ("boolean", False),
    "wind_speed_max_kmh": ("double", None),
    "temp_max_c": ("double", None),
    "precipitation_mm": ("double", None),
}
MODEL_INPUTS = tuple(_INPUT_SPECS)
INPUT_TYPES = {name: kind for name, (kind, _) in _INPUT_SPECS.items()}
INPUT_DEFAULTS = {name: default for name, (_, default) in _INPUT_SPECS.items()}
CATEGORICAL_INPUTS = tuple(
    name for name in MODEL_INPUTS if INPUT_TYPES[name] == "string"
)
NUMERIC_INPUTS = tuple(name for name in MODEL_INPUTS if INPUT_TYPES[name] != "string")
