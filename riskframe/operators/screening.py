"""Validate submitted scenarios before scoring."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.config import CATEGORICAL_INPUTS, MODEL_INPUTS, WEATHER_MEASURES
from riskframe.functions.columns import as_double
from riskframe.operators import categories
from riskframe.operators.scoring import SCENARIO_ID

# Inclusive (min, max) bounds for each numeric input.
INPUT_RANGES = {
    "payload_capacity_kg": (0, 65_000),
    "vehicle_prior_flights": (0, 300),
    "vehicle_prior_success_rate": (0, 1),
    "site_prior_flights": (0, 500),
    "site_prior_success_rate": (0, 1),
    "country_prior_flights": (0, math.inf),
    "country_prior_success_rate": (0, 1),
    "vehicle_age_days": (0, 20_000),
    "decade": (1960, 2020),
    "wind_speed_max_kmh": (0, 100),
    "temp_max_c": (-20, 45),
    "precipitation_mm": (0, 100),
}


def validate_scenarios(scenarios: DataFrame, known_values: DataFrame) -> DataFrame:
    """Add ``accepted``, the invalid input count (``faults``) and their comma-separated names (``faulty_inputs``).

    A categorical value must appear in ``known_values``, keyed by ``column_name`` and ``value``. A numeric value
    must be within its ``INPUT_RANGES``; a decade must also be a multiple of 10, and a weather measure requires
    ``weather_available`` to be true. Missing, null or NaN inputs count as not provided and always pass.
    """
    inputs = [name for name in MODEL_INPUTS if name in scenarios.columns]
    known_flags = {
        name: f"_{name}_known" for name in inputs if name in CATEGORICAL_INPUTS
    }
    no_weather = (
        ~F.col("weather_available").eqNullSafe(True)
        if "weather_available" in inputs
        else F.lit(True)
    )

    def is_invalid(name: str) -> Column:
        if name in known_flags:
            return F.col(name).isNotNull() & F.col(known_flags[name]).isNull()
        value = as_double(name)
        out_of_range = ~value.between(*INPUT_RANGES[name])
        if name in WEATHER_MEASURES:
            return out_of_range | (value.isNotNull() & no_weather)
        return out_of_range | (value % 10 != 0) if name == "decade" else out_of_range

    checks = (
        F.when(is_invalid(name), name)
        for name in inputs
        if name in known_flags or name in INPUT_RANGES
    )
    invalid = F.array_compact(F.array(*checks).cast("array<string>"))
    lookup = known_values.select(*categories.VALUE_KEY, F.lit(True).alias("_listed"))
    joined = categories.look_up_values(
        scenarios, lookup, "_listed", known_flags, SCENARIO_ID
    )
    results = {
        "accepted": F.size(invalid) == 0,
        "faults": F.size(invalid),
        "faulty_inputs": F.array_join(invalid, ","),
    }
    return joined.withColumns(results).drop(*known_flags.values())
