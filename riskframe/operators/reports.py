"""Historical launch volumes and success rates."""

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.config import LABEL_COL, MIN_CATEGORY_COUNT, OTHER, WEATHER_MEASURES
from riskframe.functions import launch
from riskframe.operators.categories import group_rare_values
from riskframe.operators.ordering import top_k, with_rank
from riskframe.session import in_parallel
from riskframe.sources.tables import stage

_MIN_DECADE_LAUNCHES = 5


def _rate_aggregates() -> list[Column]:
    return [F.count("*").alias("launches"), F.avg(LABEL_COL).alias("success_rate")]


def _launch_count_desc(key: str) -> list[Column | str]:
    return [-F.col("launches"), key]


def status_counts(raw: DataFrame) -> DataFrame:
    """Count and rank the raw mission statuses, ignoring nulls."""
    counts = (
        raw.dropna(subset="status_mission")
        .groupBy("status_mission")
        .agg(F.count("*").alias("launches"))
    )
    return with_rank(counts, _launch_count_desc("status_mission"))


def volume_by_period(launches: DataFrame) -> DataFrame:
    """Count launches per year, with decade subtotals in rows whose year is null. Empty periods are omitted."""
    periods = launches.groupingSets([["decade", "year"], ["decade"]], "decade", "year")
    return periods.agg(F.count("*").alias("launches"))


def _success_rates(launches: DataFrame, key: str) -> DataFrame:
    return launches.groupBy(key).agg(*_rate_aggregates())


def _success_rates_per_key(launches: DataFrame, *keys: str) -> list[DataFrame]:
    """Compute the equivalent of ``_success_rates`` for each key in a single pass over the launches."""
    grouped = launches.groupingSets([[key] for key in keys], *keys)
    rates = stage(
        grouped.agg(
            F.array(*map(F.grouping, keys)).alias("summed_over"), *_rate_aggregates()
        )
    )
    return [
        rates.filter(rates.summed_over[index] == 0).select(
            key, "launches", "success_rate"
        )
        for index, key in enumerate(keys)
    ]


def _rank_by_key(rates: DataFrame, min_launches: int = 1) -> DataFrame:
    # Years have four digits, so this unpartitioned window ranks a few thousand rows at most.
    rank = F.row_number().over(Window.orderBy(rates.columns[0]))
    return rates.filter(F.col("launches") >= min_launches).withColumn("rank", rank)


def _top_by_launch_count(rates: DataFrame, k: int, min_launches: int = 1) -> DataFrame:
    return top_k(
        rates.filter(F.col("launches") >= min_launches),
        _launch_count_desc(rates.columns[0]),
        k,
    )


def _rank_decades(rates: DataFrame) -> DataFrame:
    return _rank_by_key(rates, _MIN_DECADE_LAUNCHES)


def _top_countries(rates: DataFrame) -> DataFrame:
    return _top_by_launch_count(rates, 8, MIN_CATEGORY_COUNT)


def _top_families(rates: DataFrame) -> DataFrame:
    return _top_by_launch_count(
        rates.filter(F.col("rocket_family_grouped") != OTHER), 10
    )


def _rank_payload_classes(rates: DataFrame) -> DataFrame:
    ranked = top_k(
        rates.dropna(subset="payload_class"),
        ["payload_class"],
        len(launch.PAYLOAD_CLASSES),
    )
    return ranked.withColumn(
        "payload_class", launch.payload_class_name("payload_class")
    )


def _with_payload_class(features: DataFrame) -> DataFrame:
    return features.withColumn(
        "payload_class", launch.payload_class_index("payload_capacity_kg")
    )


def busiest(launches: DataFrame, key: str, k: int, min_launches: int = 1) -> DataFrame:
    """Rank the ``k`` most frequent values of ``key``, with launch count and success rate. Ties are broken by value."""
    return _top_by_launch_count(_success_rates(launches, key), k, min_launches)


def rate_by_decade(features: DataFrame) -> DataFrame:
    return _rank_decades(_success_rates(features, "decade"))


def rate_by_country(features: DataFrame) -> DataFrame:
    return _top_countries(_success_rates(features, "country_grouped"))


def rate_by_family(features: DataFrame) -> DataFrame:
    return _top_families(_success_rates(features, "rocket_family_grouped"))


def rate_by_payload(features: DataFrame) -> DataFrame:
    """Compute the launch count and success rate per payload class, ranked from lightest to heaviest."""
    return _rank_payload_classes(
        _success_rates(_with_payload_class(features), "payload_class")
    )


def rate_by_group(
    launches: DataFrame, column: str, min_count: int = MIN_CATEGORY_COUNT
) -> DataFrame:
    """Compute the success rate per value of ``column``, ranked by launch count. Rare values are grouped as ``other``."""
    grouped_col = f"{column}_grouped"
    value_counts = launches.groupBy(column).agg(
        F.count("*").alias("rows"), F.sum(LABEL_COL).alias("successes")
    )
    rates = value_counts.groupBy(
        group_rare_values(column, "rows", min_count).alias(grouped_col)
    ).agg(
        F.sum("rows").alias("launches"),
        (F.sum("successes") / F.sum("rows")).alias("success_rate"),
    )
    ranked = with_rank(
        rates.filter(F.col("launches") >= min_count), _launch_count_desc(grouped_col)
    )
    return ranked.select(grouped_col, "rank", "launches", "success_rate")


def _union_ranked_tables(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Union ranked tables, storing each table's name in ``name_col`` and its first column in ``label``."""
    labelled = (
        table.select(
            F.lit(name).alias(name_col),
            table[0].cast("string").alias("label"),
            "rank",
            "launches",
            "success_rate",
        )
        for name, table in tables.items()
    )
    return functools.reduce(DataFrame.unionByName, labelled)


def _top_groups(families: DataFrame, countries: DataFrame) -> dict[str, DataFrame]:
    return {
        "family": _top_by_launch_count(families, 15),
        "country": _top_by_launch_count(countries, 10),
    }


def top_group_rates(launches: DataFrame) -> DataFrame:
    """Compute the launch count and success rate of the top families and countries, without grouping rare values."""
    return _union_ranked_tables(
        _top_groups(*_success_rates_per_key(launches, "rocket_family", "country")),
        "section",
    )


def eda_report(raw: DataFrame, launches: DataFrame) -> DataFrame:
    """Report raw status counts, plus launch counts and success rates by year, decade, family and country."""
    statuses, (years, decades, families, countries) = in_parallel(
        raw.sparkSession,
        [
            lambda: status_counts(raw),
            lambda: _success_rates_per_key(
                launches, "year", "decade", "rocket_family", "country"
            ),
        ],
    )
    sections = {
        "status": statuses.withColumn("success_rate", F.lit(None).cast("double")),
        "year": _rank_by_key(years),
        "decade": _rank_by_key(decades),
    }
    return _union_ranked_tables(sections | _top_groups(families, countries), "section")


def dashboard(features: DataFrame) -> DataFrame:
    """Compute success rates by decade, country, rocket family and payload class."""
    decades, countries, families, payloads = _success_rates_per_key(
        _with_payload_class(features),
        "decade",
        "country_grouped",
        "rocket_family_grouped",
        "payload_class",
    )
    slices = {
        "decade": _rank_decades(decades),
        "country": _top_countries(countries),
        "family": _top_families(families),
        "payload": _rank_payload_classes(payloads),
    }
    return _union_ranked_tables(slices, "slice")


def rate_by_wind(launches: DataFrame, bucket_width_kmh: int = 10) -> DataFrame:
    """Compute the success rate per launch-day wind speed bucket, excluding launches with no wind data."""
    wind = F.col("wind_speed_max_kmh")
    bucket = (
        F.floor(wind / bucket_width_kmh).cast("double") * bucket_width_kmh
    ).try_cast("int")
    with_wind = launches.filter(wind.isNotNull())
    return with_wind.groupBy(bucket.alias("wind_from_kmh")).agg(
        *_rate_aggregates(), F.avg(wind).alias("mean_wind_kmh")
    )


def rate_by_maturity(launches: DataFrame) -> DataFrame:
    """Compare the observed and mean prior success rates by decade and vehicle service year."""
    service_year = F.floor(F.col("vehicle_age_days") / 365).cast("int")
    return launches.groupBy("decade", service_year.alias("service_year")).agg(
        F.count("*").alias("launches"),
        F.count_distinct("rocket_family").alias("families"),
        F.avg(LABEL_COL).alias("success_rate"),
        F.avg("vehicle_prior_success_rate").alias("mean_prior_success_rate"),
    )


def weather_coverage(launches: DataFrame) -> DataFrame:
    """Count the launches with a weather record, and those with every measure, per facility and decade."""
    has_all_measures = sum(F.col(name) for name in WEATHER_MEASURES).isNotNull()
    facility_launches = launches.filter(F.col("site_key").isNotNull())
    return facility_launches.groupBy("site_key", "decade").agg(
        F.count("*").alias("launches"),
        F.count_if("weather_available").alias("with_weather"),
        F.count_if(has_all_measures).alias("with_all_measures"),
        (F.count_if("weather_available") / F.count("*")).alias("coverage"),
    )


def explode_cohorts(df: DataFrame, cohorts: Mapping[str, Column]) -> DataFrame:
    """Explode each row into one row per matching condition, with the condition's name in ``cohort``."""
    matching_cohorts = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in cohorts.items()))
    )
    return df.withColumn("cohort", F.explode(matching_cohorts))


def pick_rows(
    numbered: DataFrame,
    first: int = 15,
    youngest: int = 5,
    positions: Sequence[int] = (0, 100, 500, 1000, -1),
) -> DataFrame:
    """Select rows to spot-check: the ``first`` rows, those of the ``youngest`` vehicles, and those at ``positions``.

    A negative position counts from the end.
    """
    position = F.col("position")
    selections = {
        "first": numbered.filter(position < first),
        "youngest": numbered.orderBy("vehicle_age_days", position).limit(youngest),
        "spot": numbered.filter(
            position.isin(*positions) | (position - F.col("row_count")).isin(*positions)
        ),
    }
    labelled = (
        df.select(F.lit(name).alias("selection"), "*")
        for name, df in selections.items()
    )
    return functools.reduce(DataFrame.unionByName, labelled).drop("row_count")
