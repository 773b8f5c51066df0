"""Scalable, skew-tolerant running aggregates, row positions and ranks.

A standard window sorts each key in one task, and an unpartitioned window sorts the whole table in one.
This module instead range-partitions the rows into roughly equal ranges. Aggregating by range and key
gives each range's starting offsets from the preceding ranges. This small offset table is shuffled with
the data rows and sorts ahead of them, so standard windows within each range give exact results.
The rows are shuffled once and never joined, regardless of the number of grouping keys. Ranges are
bounded in rows and bytes, so a larger table produces more tasks rather than larger ones.
"""

import functools
import itertools
import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, TimestampType

from riskframe.functions.columns import as_column
from riskframe.functions.dates import epoch_micros
from riskframe.operators.joins import size_in_memory
from riskframe.sources.tables import stage, staged_row_count

MIN_RANGE_ROWS = 10_000
TARGET_RANGE_ROWS = 2_000_000
# Target combined memory footprint of all sorts within one range.
TARGET_RANGE_BYTES = 192 * 2**20
MAX_RANGES = 2**15
_SORT_BYTES_PER_ROW = 32
_SAMPLE_PER_RANGE = 24
_MIN_SAMPLE = 2_000
_SALTS = 2**30

_RANGE = "_range"
_POINT = "_point"
_GROUPING = "_grouping"
_IS_ROW = "_is_row"
_INSTANT = "_instant"
_EXACT_TIMES = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True, eq=False)
class WindowAggregate:
    """A sum, minimum or maximum over the preceding rows in a group, or over the whole group."""

    combine: Callable[[Column | str], Column]
    value: Column | str | int
    by: tuple[str, ...] = ()
    whole: bool = False

    @property
    def column(self) -> Column:
        return F.col(self.value) if isinstance(self.value, str) else F.lit(self.value)


def sum_before(value: Column | str, *by: str) -> WindowAggregate:
    return WindowAggregate(F.sum, value, by)


def count_before(*by: str) -> WindowAggregate:
    return WindowAggregate(F.sum, 1, by)


def min_before(value: Column | str, *by: str) -> WindowAggregate:
    return WindowAggregate(F.min, value, by)


def max_before(value: Column | str, *by: str) -> WindowAggregate:
    return WindowAggregate(F.max, value, by)


def sum_overall(value: Column | str, *by: str) -> WindowAggregate:
    return WindowAggregate(F.sum, value, by, whole=True)


def count_overall(*by: str) -> WindowAggregate:
    return WindowAggregate(F.sum, 1, by, whole=True)


def with_running_aggregates(
    df: DataFrame, order_by: Sequence[str], aggregates: Mapping[str, WindowAggregate]
) -> DataFrame:
    """Add one column per aggregate. ``order_by`` sorts ascending and must be unique within each group.

    For an empty window, a sum is 0 and a minimum or maximum is null.
    """
    staged_df = stage(df)
    common_keys = [
        key
        for key in _keys(aggregates)
        if all(key in agg.by for agg in aggregates.values())
    ]
    keyed_df = staged_df.withColumn(_POINT, F.struct(*common_keys, *order_by))
    bounds = _sample_range_bounds(
        keyed_df,
        staged_row_count(staged_df),
        _choose_range_count(staged_df, aggregates),
    )

    def build_preceding_window(window: WindowSpec, *order_cols: str) -> WindowSpec:
        return window.orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)

    return _aggregate_in_ranges(
        keyed_df,
        bounds,
        aggregates,
        earlier_ranges=lambda window: build_preceding_window(window, _RANGE),
        earlier_rows=lambda window: build_preceding_window(window, _IS_ROW, *order_by),
        carry_columns={},
    )


def with_strict_running_aggregates(
    df: DataFrame, time: str, salt_by: str, aggregates: Mapping[str, WindowAggregate]
) -> DataFrame:
    """Like ``with_running_aggregates``, but over rows with a strictly earlier ``time``, which must be non-null.

    ``salt_by`` spreads skewed timestamps across several ranges and never affects the result.
    """
    staged_df = stage(df)
    salt = F.pmod(F.xxhash64(salt_by), F.lit(_SALTS))
    time_micros = (
        F.unix_micros(time)
        if staged_df.schema[time].dataType == TimestampType()
        else epoch_micros(time)
    )
    keyed_df = staged_df.withColumn(_INSTANT, time_micros).withColumn(
        _POINT, F.struct(_INSTANT, salt.alias("salt"))
    )
    bounds = _isolate_skewed_timestamps(
        _sample_range_bounds(
            keyed_df,
            staged_row_count(staged_df),
            _choose_range_count(staged_df, aggregates),
        )
    )

    def build_preceding_window(window: WindowSpec) -> WindowSpec:
        return window.orderBy(_INSTANT).rangeBetween(Window.unboundedPreceding, -1)

    just_before_range = {_INSTANT: F.min(_INSTANT) - 1}
    return _aggregate_in_ranges(
        keyed_df,
        bounds,
        aggregates,
        build_preceding_window,
        build_preceding_window,
        just_before_range,
    )


def with_position(
    df: DataFrame, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based ``position`` within each group and the group's ``row_count``."""
    return with_running_aggregates(
        df, order_by, {"position": count_before(*by), "row_count": count_overall(*by)}
    )


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a one-based ``rank`` within each group, in ascending ``order_by`` order."""
    order_cols = {
        f"_order_{index}": as_column(column) for index, column in enumerate(order_by)
    }
    ranked_df = with_running_aggregates(
        df.withColumns(order_cols), list(order_cols), {"rank": count_before(*by)}
    )
    return ranked_df.withColumn("rank", (F.col("rank") + 1).cast("int")).drop(
        *order_cols
    )


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows with a one-based ``rank``. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )


def range_count(rows: int, cores: int) -> int:
    """Return a power-of-two range count that keeps the cores busy and each range near its target size."""
    target_ranges = max(min(cores, rows / MIN_RANGE_ROWS), rows / TARGET_RANGE_ROWS, 1)
    return min(2 ** math.ceil(math.log2(target_ranges)), MAX_RANGES)


def _keys(aggregates: Mapping[str, WindowAggregate]) -> list[str]:
    return list(dict.fromkeys(key for agg in aggregates.values() for key in agg.by))


def _choose_range_count(
    staged_df: DataFrame, aggregates: Mapping[str, WindowAggregate]
) -> int:
    """Double ``range_count`` until each range fits its memory target. A task holds one sorted copy per grouping."""
    row_count = staged_row_count(staged_df)
    num_ranges = range_count(
        row_count, staged_df.sparkSession.sparkContext.defaultParallelism
    )
    if row_count <= MIN_RANGE_ROWS:
        return num_ranges
    num_groupings = len({agg.by for agg in aggregates.values()})
    sort_bytes = num_groupings * (
        size_in_memory(staged_df)
        + row_count * (8 * len(aggregates) + _SORT_BYTES_PER_ROW)
    )
    while sort_bytes > num_ranges * TARGET_RANGE_BYTES and num_ranges < MAX_RANGES:
        num_ranges *= 2
    return num_ranges


def _sample_range_bounds(keyed_df: DataFrame, rows: int, num_ranges: int) -> list[str]:
    """Return ascending JSON-encoded bounds that split the table into ``num_ranges`` ranges, a power of two.

    The bounds come from a size-limited sample and affect only partition balance, not results.
    """
    if num_ranges == 1:
        return []
    sample_size = max(num_ranges * _SAMPLE_PER_RANGE, _MIN_SAMPLE)
    sampled_df = (
        keyed_df.select(_POINT)
        .sample(min(sample_size / rows, 1.0), seed=0)
        .orderBy(_POINT)
    )
    sample = sampled_df.select(F.to_json(_POINT, _EXACT_TIMES)).take(2 * sample_size)
    return [
        sample[len(sample) * index // num_ranges][0] for index in range(1, num_ranges)
    ]


def _isolate_skewed_timestamps(bounds: list[str]) -> list[str]:
    """Adjust the bounds so that each timestamp either falls within one range or gets dedicated ranges."""
    adjusted_bounds = []
    for time_micros, group in itertools.groupby(
        json.loads(bound).get(_INSTANT) for bound in bounds
    ):
        num_bounds = len(list(group))
        salts = (_SALTS * step // max(num_bounds - 1, 1) for step in range(num_bounds))
        adjusted_bounds += [
            json.dumps({_INSTANT: time_micros, "salt": salt}) for salt in salts
        ]
    return adjusted_bounds


def _with_range_id(keyed_df: DataFrame, bounds: list[str]) -> DataFrame:
    """Assign each row a range ID by binary search; each step is one projection over a constant array."""
    bounds_type = ArrayType(keyed_df.schema[_POINT].dataType)
    ranged_df = keyed_df.withColumn(_RANGE, F.lit(0))
    stride = len(bounds) + 1
    while stride > 1:
        level_bounds = F.from_json(
            F.lit(f"[{','.join(bounds[stride // 2 - 1 :: stride])}]"),
            bounds_type,
            _EXACT_TIMES,
        )
        in_upper_half = F.when(
            F.col(_POINT) >= F.get(level_bounds, _RANGE), 1
        ).otherwise(0)
        ranged_df = ranged_df.withColumn(_RANGE, 2 * F.col(_RANGE) + in_upper_half)
        stride //= 2
    return ranged_df.drop(_POINT)


def _compute_range_offsets(
    rows: DataFrame,
    aggregates: Mapping[str, WindowAggregate],
    earlier_ranges: Callable[[WindowSpec], WindowSpec],
    carry_columns: Mapping[str, Column],
) -> DataFrame:
    """Return one offset row per range and group, holding the group's initial aggregate values in that range."""
    keys = _keys(aggregates)
    groupings = dict.fromkeys(tuple(sorted(agg.by)) for agg in aggregates.values())
    per_range_df = rows.groupingSets(
        [[_RANGE, *by] for by in groupings], _RANGE, *keys
    ).agg(
        F.grouping_id().alias(_GROUPING),
        *(column.alias(name) for name, column in carry_columns.items()),
        *(agg.combine(agg.column).alias(name) for name, agg in aggregates.items()),
    )
    all_ranges = Window.partitionBy(_GROUPING, *keys)
    preceding_ranges = earlier_ranges(all_ranges)
    grouping_col = F.col(_GROUPING)

    def build_offset_column(name: str, agg: WindowAggregate) -> Column:
        grouping_id = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in agg.by
        )
        offset = agg.combine(name).over(all_ranges if agg.whole else preceding_ranges)
        return F.when(grouping_col == grouping_id, offset).alias(name)

    return per_range_df.select(
        _RANGE,
        *keys,
        *carry_columns,
        *itertools.starmap(build_offset_column, aggregates.items()),
    )


def _aggregate_in_ranges(
    keyed_df: DataFrame,
    bounds: list[str],
    aggregates: Mapping[str, WindowAggregate],
    earlier_ranges: Callable[[WindowSpec], WindowSpec],
    earlier_rows: Callable[[WindowSpec], WindowSpec],
    carry_columns: Mapping[str, Column],
) -> DataFrame:
    ranged_df = _with_range_id(keyed_df, bounds)
    # Offset rows already hold the whole-group totals, so data rows must not add to them.
    input_cols = {
        name: agg.column
        for name, agg in aggregates.items()
        if not (agg.whole and bounds)
    }
    df = ranged_df.withColumns({**input_cols, _IS_ROW: F.lit(True)})
    if bounds:
        df = df.unionByName(
            _compute_range_offsets(
                ranged_df, aggregates, earlier_ranges, carry_columns
            ),
            allowMissingColumns=True,
        )
        df = df.repartitionById(len(bounds) + 1, _RANGE)
    else:
        df = df.coalesce(1)

    @functools.cache
    def get_window(by: tuple[str, ...], whole_group: bool) -> WindowSpec:
        group_window = Window.partitionBy(*by, _RANGE)
        return group_window if whole_group else earlier_rows(group_window)

    def build_aggregate_column(name: str, agg: WindowAggregate) -> Column:
        result = agg.combine(name).over(get_window(agg.by, agg.whole and not bounds))
        return F.zeroifnull(result) if agg.combine is F.sum else result

    passthrough_cols = [
        name for name in keyed_df.columns if name not in (_POINT, _INSTANT, *aggregates)
    ]
    aggregated_df = df.select(
        *passthrough_cols,
        _IS_ROW,
        *(
            build_aggregate_column(name, agg).alias(name)
            for name, agg in aggregates.items()
        ),
    )
    return aggregated_df.filter(_IS_ROW).drop(_IS_ROW)
