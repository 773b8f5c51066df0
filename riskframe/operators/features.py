"""Build the feature table: each launch's label and the 17 model inputs."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.config import (
    CATEGORY_COLS,
    HISTORY_KEYS,
    ID_COL,
    LABEL_COL,
    MIN_CATEGORY_COUNT,
    TIME_COL,
)
from riskframe.functions.dates import decade
from riskframe.operators import weather
from riskframe.operators.categories import group_rare_values
from riskframe.operators.history import with_history_features
from riskframe.operators.lookup import CapacityLookup
from riskframe.session import in_parallel
from riskframe.sources.tables import stage

# Launch columns required for the history features and for the full feature set, respectively.
HISTORY_COLUMNS = (ID_COL, TIME_COL, LABEL_COL, *CATEGORY_COLS)
SOURCE_COLUMNS = (*HISTORY_COLUMNS, "location")
TOTAL_FLIGHTS = tuple(f"{kind}_total_flights" for kind in HISTORY_KEYS)


def with_grouped_categories(
    history_df: DataFrame, min_count: int = MIN_CATEGORY_COUNT
) -> DataFrame:
    """Add grouped categories, using ``other`` for counts below ``min_count``. Requires the history features."""
    return history_df.withColumns(
        {
            f"{column}_grouped": group_rare_values(column, count_col, min_count)
            for column, count_col in zip(CATEGORY_COLS, TOTAL_FLIGHTS)
        }
    )


def with_base_features(
    launches: DataFrame,
    capacities: CapacityLookup,
    min_count: int = MIN_CATEGORY_COUNT,
    **history: bool,
) -> DataFrame:
    """Add history features, grouped categories and payload capacity, shuffling the launches only once.

    ``history`` options are forwarded to ``with_history_features``.
    """
    features_df = with_grouped_categories(
        with_history_features(launches, **history), min_count
    )
    return capacities.add_to(
        features_df.withColumns(
            {"year": F.year(TIME_COL), "decade": decade(F.year(TIME_COL))}
        )
    )


def with_features(
    launches: DataFrame,
    capacities: CapacityLookup,
    source: weather.WeatherSource | None,
    min_count: int = MIN_CATEGORY_COUNT,
    **history: bool,
) -> DataFrame:
    """Add the base features and launch-day weather for the busiest pads. Weather is missing if ``source`` is None."""
    launches = stage(launches, *SOURCE_COLUMNS)
    build_base_features = functools.partial(
        with_base_features, launches, capacities, min_count, **history
    )
    if source is None:
        return weather.with_missing_weather(build_base_features())
    completed_df = launches.filter(F.col(LABEL_COL).isNotNull())
    features_df, pad_weather = in_parallel(
        launches.sparkSession,
        [build_base_features, lambda: source.for_busiest_pads(completed_df)],
    )
    return pad_weather.add_to(features_df)
