"""Jobs that build and refresh the feature table."""

import functools
import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskframe.config import (
    CATEGORY_COLS,
    HISTORY_KEYS,
    ID_COL,
    LABEL_COL,
    MIN_CATEGORY_COUNT,
    OTHER,
)
from riskframe.jobs.launches import clean_launches
from riskframe.jobs.reporting import report, run_unless_done
from riskframe.jobs.weather import load_weather
from riskframe.operators import cleaning, merging, profiling
from riskframe.operators.features import (
    HISTORY_COLUMNS,
    SOURCE_COLUMNS,
    with_base_features,
    with_features,
)
from riskframe.operators.lookup import CapacityLookup
from riskframe.session import in_parallel
from riskframe.sources import lookups, schemas, storage
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.launch_files import (
    parse_deliveries,
    read_deliveries,
    read_raw_log,
)
from riskframe.sources.tables import read_table, stage, staged_row_count, write_table

REFRESHED_FEATURES_SCHEMA = schemas.columns(schemas.BASE_FEATURES, is_new="boolean")
# The stored table also keeps the features' source columns. Launches that become invalid are soft-deleted with a null label.
_STORED_FEATURES_SCHEMA = schemas.columns(
    REFRESHED_FEATURES_SCHEMA, **dict.fromkeys(CATEGORY_COLS, "string"), revision="int"
)


def load_capacities(
    spark: SparkSession, capacity_patterns: str | None
) -> CapacityLookup:
    return CapacityLookup(lookups.capacity_patterns(spark, capacity_patterns))


@dataclass(frozen=True)
class FeatureSources:
    """Paths to auxiliary feature inputs, and the launch count below which a category is grouped as ``other``.

    Lookups without a path fall back to the built-in tables.
    """

    weather_archive: str | None = None
    capacity_patterns: str | None = None
    facilities: str | None = None
    min_count: int = MIN_CATEGORY_COUNT

    def features(
        self,
        spark: SparkSession,
        load_launches: Callable[[], DataFrame],
        **history_options: bool,
    ) -> DataFrame:
        """Compute all features, loading the launches and the auxiliary inputs in parallel."""
        inputs = in_parallel(
            spark,
            [
                lambda: stage(load_launches(), *SOURCE_COLUMNS),
                lambda: load_capacities(spark, self.capacity_patterns),
                lambda: (
                    load_weather(spark, self.weather_archive, self.facilities)
                    if self.weather_archive
                    else None
                ),
            ],
        )
        return with_features(*inputs, self.min_count, **history_options)


def build_base_features(
    spark: SparkSession,
    clean_table: str,
    output: str,
    capacity_patterns: str | None = None,
    min_count: int = MIN_CATEGORY_COUNT,
) -> DataFrame:
    """Write capacity, launch history and grouped-category features for a stored clean table."""
    launches_df, capacities = in_parallel(
        spark,
        [
            lambda: stage(
                read_table(spark, clean_table, schemas.LAUNCHES), *HISTORY_COLUMNS
            ),
            lambda: load_capacities(spark, capacity_patterns),
        ],
    )
    return _write_and_validate(
        with_base_features(launches_df, capacities, min_count),
        schemas.BASE_FEATURES.names,
        output,
    )


def build_features(
    spark: SparkSession,
    raw_log: str,
    clean_table: str,
    output: str,
    weather_archive: str | None = None,
    capacity_patterns: str | None = None,
    facilities: str | None = None,
    min_count: int = MIN_CATEGORY_COUNT,
) -> DataFrame:
    """Build the clean table and the full feature table from the raw log and the weather archive."""
    sources = FeatureSources(weather_archive, capacity_patterns, facilities, min_count)
    return write_features(
        sources.features(spark, lambda: clean_launches(spark, raw_log, clean_table)),
        output,
    )


def write_features(features_df: DataFrame, output: str) -> DataFrame:
    return _write_and_validate(features_df, schemas.FEATURES.names, output)


def _write_and_validate(
    features_df: DataFrame, columns: list[str], output: str
) -> DataFrame:
    """Write the table and collect metrics in a single pass, then check base features for nulls and report."""

    def count_groups(prefix: str, key: str) -> Column:
        # Each retained category has exactly one first flight, so counting those gives the distinct count.
        grouped_col = F.col(f"{key}_grouped")
        retained_count = F.count_if(
            (grouped_col != OTHER) & (F.col(f"{prefix}_prior_flights") == 0)
        )
        return (
            retained_count + F.least(F.count_if(grouped_col == OTHER), F.lit(1))
        ).alias(f"{key}_grouped")

    observation = Observation()
    observed_df = features_df.select(*columns).observe(
        observation,
        *profiling.summary_aggregates(),
        *(profiling.coverage_aggregates() if "weather_available" in columns else ()),
        F.struct(
            *(F.count_if(F.col(name).isNull()).alias(name) for name in columns)
        ).alias("missing_values"),
        F.struct(*(count_groups(*item) for item in HISTORY_KEYS.items())).alias(
            "groups"
        ),
    )
    output_df = write_table(observed_df, output)
    metrics = {
        **observation.get,
        **{
            name: observation.get[name].asDict()
            for name in ("missing_values", "groups")
        },
    }
    columns_with_nulls = [
        name for name in schemas.BASE_FEATURES.names if metrics["missing_values"][name]
    ]
    if columns_with_nulls:
        raise ValueError(
            f"The feature table at {output} has missing values in {', '.join(columns_with_nulls)}"
        )
    report(features_df.sparkSession, output, **metrics)
    return output_df


def refresh_features(
    spark: SparkSession,
    raw_log: str,
    deliveries: str,
    output: str,
    capacity_patterns: str | None = None,
) -> DataFrame:
    """Update the stored features for ``raw_log`` with all delivered launches and corrections.

    The log is cleaned only if ``output`` has not already been built from it. If the deliveries change
    any launch, history features are recomputed, because a late-arriving launch affects all later
    launches from the same country. Only rows whose features changed are written.
    ``is_new`` marks launches that had no features before the deliveries.
    """
    table = KeyedTable(spark, output, _STORED_FEATURES_SCHEMA, [ID_COL], ["revision"])
    capacities = load_capacities(spark, capacity_patterns)

    def write_initial_features() -> None:
        launches_df = stage(
            cleaning.clean_launches(read_raw_log(spark, raw_log)), *HISTORY_COLUMNS
        )
        table.replace(
            with_base_features(launches_df, capacities)
            .withColumn("is_new", F.lit(False))
            .to(_STORED_FEATURES_SCHEMA)
        )

    inputs = {
        "files": [
            storage.fingerprint(spark, path) for path in (raw_log, capacity_patterns)
        ]
    }
    _, updates_df = in_parallel(
        spark,
        [
            lambda: run_unless_done(spark, output, inputs, write_initial_features),
            lambda: stage(
                merging.get_latest_records(
                    parse_deliveries(read_deliveries(spark, deliveries))
                )
            ),
        ],
    )
    _upsert_features(table, updates_df, capacities)
    return (
        table.read().dropna(subset=LABEL_COL).select(*REFRESHED_FEATURES_SCHEMA.names)
    )


def _upsert_features(
    table: KeyedTable, updates_df: DataFrame, capacities: CapacityLookup
) -> None:
    def join(
        left_df: DataFrame, right_df: DataFrame, how: str, on: Column | str = ID_COL
    ) -> DataFrame:
        left_df, right_df = table.join_sides(left_df, right_df)
        return left_df.join(right_df, on, how)

    stored_df = table.read()
    valid_df = cleaning.clean_launches(updates_df).select(*HISTORY_COLUMNS)
    affected_df = stage(
        join(stored_df, updates_df.select(ID_COL), "left_semi").select(
            *HISTORY_COLUMNS, "is_new"
        )
    )
    invalid_df = affected_df.select(ID_COL).join(valid_df, ID_COL, "left_anti")
    latest_df = valid_df.unionByName(invalid_df, allowMissingColumns=True).join(
        affected_df.select(ID_COL, "is_new"), ID_COL, "left"
    )
    changed_df = stage(latest_df.fillna(True, ["is_new"]).subtract(affected_df))
    if not staged_row_count(changed_df):
        return
    merged_df = join(
        stored_df.select(*changed_df.columns), changed_df.select(ID_COL), "left_anti"
    ).union(changed_df)
    recomputed_df = (
        with_base_features(merged_df.dropna(subset=LABEL_COL), capacities)
        .to(_STORED_FEATURES_SCHEMA)
        .drop("revision")
    )
    previous_df = stored_df.select(
        *(F.col(name).alias(f"_{name}") for name in recomputed_df.columns)
    )
    equality_conditions = {
        name: F.col(name) == F.col(f"_{name}") for name in recomputed_df.columns
    }
    # Without the coalesce, every equality would become a join key and Spark would reshuffle both sides on them.
    is_unchanged = equality_conditions.pop(ID_COL) & F.coalesce(
        functools.reduce(operator.and_, equality_conditions.values()), F.lit(False)
    )
    changed_features_df = join(recomputed_df, previous_df, "left_anti", is_unchanged)
    upserts_df = changed_features_df.unionByName(
        changed_df.filter(F.col(LABEL_COL).isNull()), allowMissingColumns=True
    )
    table.merge(upserts_df.withColumn("revision", F.lit(table.next_part())))
