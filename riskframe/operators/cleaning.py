"""Parse the raw launch log into typed, labelled records. Transformations are row-wise, so they support streaming."""

import re

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from riskframe.config import LABEL_COL, TIME_COL
from riskframe.functions import dates, launch
from riskframe.functions.columns import with_columns_evaluated_once
from riskframe.sources import schemas
from riskframe.sources.tables import require_columns

# Matches the header of an exported row index: Spark names a blank header _c0, pandas "Unnamed: 0".
_INDEX_HEADER = re.compile(r"\s*$|_c\d+$|Unnamed")


def is_index_column(name: str) -> bool:
    return _INDEX_HEADER.match(name) is not None


def drop_index_columns(df: DataFrame) -> DataFrame:
    return df.drop(*filter(is_index_column, df.columns))


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Convert column names to lower snake case: ``Status Mission`` becomes ``status_mission``."""
    return df.toDF(*("_".join(name.strip().lower().split(" ")) for name in df.columns))


def parse_launches(raw: DataFrame) -> DataFrame:
    """Add typed columns to every raw row. Invalid dates and statuses are parsed as null."""
    require_columns(raw, schemas.RAW_LAUNCHES.names, "The raw launch log")
    required_cols = {
        TIME_COL: dates.parse_launch_date("datum"),
        LABEL_COL: launch.mission_success("status_mission"),
    }
    return with_columns_evaluated_once(raw, required_cols).select(
        *raw.columns,
        TIME_COL,
        F.year(TIME_COL).alias("year"),
        dates.decade(F.year(TIME_COL)).alias("decade"),
        launch.rocket_family("detail").alias("rocket_family"),
        launch.payload_desc("detail").alias("payload_desc"),
        launch.country("location").alias("country"),
        launch.launch_site("location").alias("launch_site"),
        launch.cost_musd("rocket").alias("cost_musd"),
        LABEL_COL,
    )


def is_valid() -> Column:
    """Return whether a parsed row has both a date and an outcome."""
    return F.col(TIME_COL).isNotNull() & F.col(LABEL_COL).isNotNull()


def is_pending() -> Column:
    """Return whether a parsed row has a date but no mission status yet."""
    return F.col(TIME_COL).isNotNull() & F.col("status_mission").isNull()


def clean_launches(
    raw: DataFrame, counts: Observation | str | None = None
) -> DataFrame:
    """Return rows with a valid date and outcome, including both raw and typed columns.

    ``counts`` observes ``rows_read`` and ``rows_dropped`` in the same pass. For streaming, pass an observation name.
    """
    parsed_df = parse_launches(raw)
    if counts is not None:
        parsed_df = parsed_df.observe(
            counts,
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(~is_valid()).alias("rows_dropped"),
        )
    return parsed_df.where(is_valid())


def get_rejected_launches(raw: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, with a ``reason``: date, status or both."""
    reason = (
        F.when(F.col(LABEL_COL).isNotNull(), "date")
        .when(F.col(TIME_COL).isNotNull(), "status")
        .otherwise("both")
    )
    return (
        parse_launches(raw)
        .where(~is_valid())
        .select(*raw.columns, reason.alias("reason"))
    )
