"""Expressions that parse the free-text fields of a launch record."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.config import UNKNOWN
from riskframe.functions.columns import as_column
from riskframe.functions.text import (
    parse_decimal,
    equals_ignore_case,
    normalize_whitespace,
    strip,
)

FAILURE_STATUSES = ("failure", "partial failure", "prelaunch failure")

# Maps each payload class to its inclusive upper capacity bound in kg.
PAYLOAD_CLASSES = {
    "Small (<3t)": 3000,
    "Medium (3-10t)": 10000,
    "Large (10-25t)": 25000,
    "Heavy (25t+)": float("inf"),
}

# Matches the whole word "Block" and a number. Matching the first letter before checking the word boundary halves the cost.
_BLOCK_VARIANT_PATTERN = r"[Bb](?iU)(?<!\w.)lock\s*\d+\b"


def _fill_unknown(text: Column) -> Column:
    return F.coalesce(text, F.lit(UNKNOWN))


def mission_success(status: Column | str) -> Column:
    """Return 1 for success, 0 for any failure status, otherwise null. Ignores case but does not trim whitespace."""
    return F.when(equals_ignore_case(status, "success"), 1).when(
        equals_ignore_case(status, *FAILURE_STATUSES), 0
    )


def rocket_family(detail: Column | str) -> Column:
    """Extract the vehicle name from the first pipe-delimited field, removing any ``Block <n>`` variant."""
    vehicle = F.regexp_replace(
        F.substring_index(detail, "|", 1), _BLOCK_VARIANT_PATTERN, ""
    )
    return _fill_unknown(F.nullif(normalize_whitespace(vehicle), F.lit("")))


def payload_desc(detail: Column | str) -> Column:
    """Extract the payload description from the second pipe-delimited field, which may be empty."""
    return _fill_unknown(strip(F.get(F.split(detail, r"\|", 3), 1)))


def launch_site(location: Column | str) -> Column:
    """Extract the launch pad from the first comma-separated field of a location."""
    return _fill_unknown(strip(F.substring_index(location, ",", 1)))


def country(location: Column | str) -> Column:
    """Extract the country from the last comma-separated field of a location."""
    return _fill_unknown(strip(F.substring_index(location, ",", -1)))


def facility_field(location: Column | str) -> Column:
    """Return the second comma-separated field of a location, or null if it is absent."""
    return strip(F.get(F.split(location, ",", 3), 1))


def cost_musd(cost: Column | str) -> Column:
    """Parse a cost such as ``1,160.0`` as a double, or return null if invalid."""
    return parse_decimal(F.replace(strip(cost), F.lit(",")))


def payload_class_index(capacity_kg: Column | str) -> Column:
    """Return the zero-based index of the capacity's class in ``PAYLOAD_CLASSES``, or null for 0 kg or less."""
    capacity = as_column(capacity_kg)
    return F.when(
        capacity > 0,
        sum(
            (capacity > upper_bound).cast("int")
            for upper_bound in PAYLOAD_CLASSES.values()
        ),
    )


def payload_class_name(class_index: Column | str) -> Column:
    return F.get(F.lit(list(PAYLOAD_CLASSES)), class_index)
