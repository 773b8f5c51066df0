"""Point-in-time history features for any log of timestamped binary outcomes."""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.config import (
    PRIOR_SUCCESS_RATE,
    HISTORY_KEYS,
    ID_COL,
    LABEL_COL,
    TIME_COL,
)
from riskframe.functions.dates import timestamp_diff
from riskframe.operators import ordering
from riskframe.session import in_parallel
from riskframe.sources.tables import stage, staged_row_count

ColdStart = Literal["overall", "prior"] | float | Column


def with_history_features(
    events: DataFrame,
    keys: Mapping[str, str] = HISTORY_KEYS,
    *,
    time: str = TIME_COL,
    row_id: str = ID_COL,
    outcome: str = LABEL_COL,
    strict: bool = False,
    cold_start: ColdStart = "overall",
    numbered: bool = False,
) -> DataFrame:
    """Add features computed from the preceding events for each of a row's keys.

    ``keys`` maps an output prefix to a key column. Each prefix gets ``_prior_flights``, ``_prior_success_rate``,
    ``_age_days`` since the key's first event, and the key's ``_total_flights`` over the whole log.
    Spark prunes unused columns, and all keys share one shuffle. If ``numbered``, the same shuffle
    also adds ``position``, the count of all earlier events, and the total ``row_count``.

    Events are ordered by ``time``, then ``row_id``; if ``strict``, history excludes events with the same
    timestamp. Events with a null outcome receive features but do not contribute to any aggregate.

    ``cold_start`` is the success rate for keys with no history. ``"overall"``, the mean of the whole log,
    leaks future outcomes. ``"prior"``, the mean of all earlier events, and a fixed rate do not.
    """
    events = stage(events)
    has_outcome = F.col(outcome).isNotNull()
    flight_indicator = has_outcome.cast("int")
    flight_time = F.when(has_outcome, F.col(time))
    cold_start_rate, aggregates = _resolve_cold_start(
        events, outcome, flight_indicator, cold_start
    )
    if numbered:
        aggregates |= {
            "position": ordering.sum_before(flight_indicator),
            "row_count": ordering.sum_overall(flight_indicator),
        }
    derived_cols = {}
    for prefix, key in keys.items():
        flights_col = f"{prefix}_prior_flights"
        successes_col = f"_{prefix}_successes"
        first_seen_col = f"_{prefix}_debut"
        aggregates[flights_col] = ordering.sum_before(flight_indicator, key)
        aggregates[successes_col] = ordering.sum_before(outcome, key)
        aggregates[first_seen_col] = ordering.min_before(flight_time, key)
        aggregates[f"{prefix}_total_flights"] = ordering.sum_overall(
            flight_indicator, key
        )
        derived_cols[f"{prefix}_prior_success_rate"] = F.coalesce(
            F.try_divide(successes_col, flights_col), cold_start_rate
        )
        derived_cols[f"{prefix}_age_days"] = timestamp_diff(
            "DAY", F.coalesce(first_seen_col, time), time
        )

    if strict:
        aggregated_df = ordering.with_strict_running_aggregates(
            events, time, row_id, aggregates
        )
    else:
        aggregated_df = ordering.with_running_aggregates(
            events, [time, row_id], aggregates
        )
    return aggregated_df.withColumns(derived_cols).drop(
        *(name for name in aggregates if name.startswith("_"))
    )


def _resolve_cold_start(
    events: DataFrame, outcome: str, flight_indicator: Column, cold_start: ColdStart
) -> tuple[Column, dict[str, ordering.WindowAggregate]]:
    """Return the cold-start rate expression and the window aggregates it depends on."""
    if not isinstance(cold_start, str):
        return F.lit(cold_start), {}
    if cold_start == "overall":
        # Compute the row count in parallel so it is cached for the next step.
        rate, _ = in_parallel(
            events.sparkSession,
            [
                lambda: overall_success_rate(events, outcome),
                lambda: staged_row_count(events),
            ],
        )
        return rate, {}
    if cold_start == "prior":
        prior_aggregates = {
            "_all_successes": ordering.sum_before(outcome),
            "_all_flights": ordering.sum_before(flight_indicator),
        }
        return (
            F.coalesce(F.try_divide(*prior_aggregates), F.lit(PRIOR_SUCCESS_RATE)),
            prior_aggregates,
        )
    raise ValueError(
        f"cold_start must be 'overall', 'prior' or a rate, not {cold_start!r}"
    )


def overall_success_rate(events: DataFrame, outcome: str = LABEL_COL) -> Column:
    """Return the mean outcome of all ``events`` as a literal column."""
    return F.lit(events.agg(F.avg(outcome)).first()[0]).cast("double")


def with_point_in_time_history(
    events: DataFrame, keys: Mapping[str, str] = HISTORY_KEYS, **columns: str
) -> DataFrame:
    """Add history features whose prior counts, rates and ages use only strictly earlier events."""
    return with_history_features(
        events, keys, strict=True, cold_start="prior", **columns
    )


def leakage_audit(
    events: DataFrame, keys: Mapping[str, str] = HISTORY_KEYS
) -> DataFrame:
    """Measure leakage per key type by comparing the default history features with point-in-time ones."""
    feature_cols = [
        f"{prefix}_prior_{feature}"
        for prefix in keys
        for feature in ("flights", "success_rate")
    ]
    default_df = with_history_features(events, keys).select(
        ID_COL, TIME_COL, LABEL_COL, *keys.values(), *feature_cols
    )
    comparison_df = with_point_in_time_history(
        default_df, {f"strict_{prefix}": key for prefix, key in keys.items()}
    )

    def build_leakage_stats(prefix: str) -> Column:
        prior_flights = F.col(f"{prefix}_prior_flights")
        rate_diff = F.abs(
            F.col(f"{prefix}_prior_success_rate")
            - F.col(f"strict_{prefix}_prior_success_rate")
        )
        return F.struct(
            F.lit(prefix).alias("kind"),
            F.count("*").alias("launches"),
            F.count_if(prior_flights == 0).alias("cold_start_rows"),
            F.count_if(prior_flights > F.col(f"strict_{prefix}_prior_flights")).alias(
                "same_time_rows"
            ),
            F.avg(rate_diff).alias("mean_abs_gap"),
            F.max(rate_diff).alias("max_abs_gap"),
        )

    return comparison_df.select(F.inline(F.array(*map(build_leakage_stats, keys))))


def find_order_violations(
    events: DataFrame, sequence_col: str = ID_COL, time: str = TIME_COL
) -> DataFrame:
    """Return rows whose ``time`` is earlier than the previous row's when ordered by ``sequence_col``."""
    previous_row_agg = ordering.max_before(F.struct(sequence_col, time))
    lagged_df = ordering.with_running_aggregates(
        events.select(sequence_col, time),
        [sequence_col],
        {"previous": previous_row_agg},
    )
    previous = F.col("previous")
    return lagged_df.filter(F.col(time) < previous[time]).select(
        sequence_col,
        time,
        previous[sequence_col].alias(f"previous_{sequence_col}"),
        previous[time].alias(f"previous_{time}"),
        timestamp_diff("MINUTE", time, previous[time]).alias("minutes_back"),
    )
