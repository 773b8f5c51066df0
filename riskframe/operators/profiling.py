"""Profile a launch table's size, ranges, nulls and skew, either exactly or with mergeable sketches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.config import CATEGORY_COLS, LABEL_COL, TIME_COL
from riskframe.functions.columns import as_double

SWEEP_THRESHOLDS = (10, 15, 20, 25)
# 2**14 registers give a standard error of 0.8%.
_HLL_BITS = 14
_TRACKED_VALUES = 10_000


def null_counts(df: DataFrame) -> DataFrame:
    """Count nulls in a single pass, returning one row per column."""

    def column_counts(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
        )

    return df.select(F.inline(F.array(*map(column_counts, df.columns))))


def quality_counts(launches: DataFrame) -> DataFrame:
    """Count ``rows``, ``successes`` and each column's ``missing`` values by year, family, pad and country.

    This takes a single pass over the launches, and every quality report metric is derived from the result.
    """
    missing = F.struct(
        *((F.count("*") - F.count(name)).alias(name) for name in launches.columns)
    )
    return launches.groupBy("year", "decade", *CATEGORY_COLS).agg(
        F.count("*").alias("rows"),
        F.sum(LABEL_COL).alias("successes"),
        missing.alias("missing"),
    )


def quality_report(counts: DataFrame, raw_row_count: int) -> DataFrame:
    """Summarize ``quality_counts`` in one row: row counts, year range, cardinalities, success rate and missing costs."""
    return counts.agg(
        _sum_or_zero(F.col("rows")).alias("total_rows"),
        (raw_row_count - _sum_or_zero(F.col("rows"))).alias("dropped_rows"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("rocket_family").alias("unique_rocket_families"),
        F.count_distinct("launch_site").alias("unique_launch_sites"),
        F.count_distinct("country").alias("unique_countries"),
        F.bround(F.sum("successes") / F.sum("rows"), 4).alias("success_rate_overall"),
        F.bround(100 * F.sum("missing.cost_musd") / F.sum("rows"), 1).alias(
            "cost_missing_pct"
        ),
    )


def summary_aggregates() -> list[Column]:
    """Return aggregate expressions for the launch count, first and last launch times, and success rate."""
    return [
        F.count("*").alias("launches"),
        F.min(TIME_COL).alias("first_launch"),
        F.max(TIME_COL).alias("last_launch"),
        F.avg(LABEL_COL).alias("success_rate"),
    ]


def _profile_aggregates() -> list[Column]:
    return [
        *summary_aggregates(),
        F.count_distinct("rocket_family").alias("families"),
        F.count_distinct("launch_site").alias("sites"),
        F.count_distinct("country").alias("countries"),
    ]


def dataset_profile(launches: DataFrame) -> DataFrame:
    return launches.agg(*_profile_aggregates())


def split_profile(launches: DataFrame) -> DataFrame:
    """Profile each ``split``, with a grand total row named ``all``."""
    return (
        launches.rollup("split")
        .agg(*_profile_aggregates())
        .fillna("all", ["split"])
        .filter(F.col("launches") > 0)
    )


def coverage_aggregates() -> list[Column]:
    """Return aggregate expressions for the count and share of launches with a known capacity, and with weather."""
    aggregates = []
    for name, flag in (
        ("capacity", "payload_capacity_known"),
        ("weather", "weather_available"),
    ):
        aggregates += [
            F.count_if(flag).alias(f"with_{name}"),
            F.avg(F.col(flag).cast("int")).alias(f"{name}_share"),
        ]
    return aggregates


def dataset_summary(features: DataFrame) -> DataFrame:
    """Compute summary statistics for the feature table."""
    return features.agg(
        F.count("*").alias("launches"),
        F.avg(LABEL_COL).alias("success_rate"),
        F.count_distinct("rocket_family_grouped").alias("families_tracked"),
        *coverage_aggregates(),
    )


def _sum_or_zero(counts: Column) -> Column:
    return F.coalesce(F.sum(counts), F.lit(0))


def long_tail_summary(launches: DataFrame, column: str = "rocket_family") -> DataFrame:
    """Count the rare values of ``column`` and compute the share of launches covered by the top 20 values."""
    count = F.col("count")
    value_counts = launches.groupBy(column).count().select(count)
    top_counts = (
        value_counts.orderBy(count.desc()).limit(20).select(count.alias("busiest"))
    )
    return value_counts.unionByName(top_counts, allowMissingColumns=True).agg(
        _sum_or_zero(count).alias("launches"),
        F.count(count).alias("families"),
        F.count_if(count == 1).alias("families_with_1"),
        F.count_if(count <= 5).alias("families_up_to_5"),
        F.count_if(count <= 15).alias("families_up_to_15"),
        _sum_or_zero(F.col("busiest")).alias("top_20_launches"),
        (F.sum("busiest") / F.sum(count)).alias("top_20_share"),
    )


def threshold_sweep(
    launches: DataFrame,
    column: str = "rocket_family",
    thresholds: Sequence[int] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """For each threshold, count the values whose frequency strictly exceeds it and the launches they cover."""
    count = F.col("count")

    def threshold_stats(threshold: int) -> Column:
        covered_launches = _sum_or_zero(F.when(count > threshold, count))
        return F.struct(
            F.lit(threshold).alias("min_count"),
            F.count_if(count > threshold).alias("families_kept"),
            covered_launches.alias("launches_kept"),
            (covered_launches / F.sum(count)).alias("coverage"),
        )

    return (
        launches.groupBy(column)
        .count()
        .select(F.inline(F.array(*map(threshold_stats, thresholds))))
    )


def approx_distinct_profile(
    df: DataFrame, period_col: str, columns: Mapping[str, str]
) -> DataFrame:
    """Estimate distinct counts of ``columns`` (output name to input column), per period and overall (``all``)."""
    # Values are hashed first because the sketch would skip empty strings.
    sketches = df.groupBy(F.col(period_col).alias("period")).agg(
        F.count("*").alias("launches"),
        *(
            F.hll_sketch_agg(F.xxhash64(column), _HLL_BITS).alias(name)
            for name, column in columns.items()
        ),
    )
    merged = sketches.rollup("period").agg(
        F.sum("launches").alias("launches"),
        *(F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in columns),
    )
    return merged.withColumn(
        "period", F.coalesce(F.col("period").cast("string"), F.lit("all"))
    ).filter("launches > 0")


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.0075
) -> DataFrame:
    """Find values whose estimated share of the rows is at least ``min_share``, without grouping by value.

    The estimation error is less than 0.1% of the row count.
    """

    def top_values(column: str) -> Column:
        top = F.call_function(
            "approx_top_k",
            F.col(column),
            F.lit(int(2 / min_share)),
            F.lit(_TRACKED_VALUES),
        )
        return F.struct(
            F.lit(column).alias("column_name"),
            top.alias("top"),
            F.count("*").alias("total_launches"),
        )

    value_counts = df.select(F.inline(F.array(*map(top_values, columns)))).select(
        "column_name", F.inline("top").alias("value", "launches"), "total_launches"
    )
    return value_counts.filter(F.col("launches") >= min_share * F.col("total_launches"))


def approx_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count and approximate median (0.01% rank error; 0 if it has no values)."""

    def estimate_median(column: str) -> Column:
        return F.struct(
            F.lit(column).alias("feature"),
            F.count(as_double(column)).alias("value_count"),
            F.coalesce(
                F.approx_percentile(as_double(column), 0.5, 10_000), F.lit(0.0)
            ).alias("fill_value"),
        )

    return df.select(F.inline(F.array(*map(estimate_median, columns))))
