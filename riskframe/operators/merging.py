"""Deduplication, upserts and change detection for versioned records."""

import functools
import operator
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.config import ID_COL
from riskframe.sources.schemas import RAW_FIELDS

Keep = Literal["first", "last"]

DELIVERY_ORDER = ("landed_at", "file_id", "record_no")


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str], keep: Keep
) -> DataFrame:
    """Keep the first or last row per key, ordered by ``version_cols`` with nulls first.

    Uses an aggregation, so a key with many versions is reduced to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*key_cols, *version_cols)]
    selected_row = {"first": F.min, "last": F.max}[keep](
        F.struct(*version_cols, *value_cols)
    )
    return (
        df.groupBy(*key_cols)
        .agg(selected_row.alias("_best"))
        .select(*key_cols, "_best.*")
        .select(*df.columns)
    )


def apply_changes(
    target_df: DataFrame,
    changes_df: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
    keep: Keep,
) -> DataFrame:
    """Upsert ``changes_df`` into ``target_df``, resolving conflicts as in ``deduplicate_by_key``.

    Both inputs must have one row per key. Only the key columns of ``target_df`` are read twice.
    """
    key_cols = list(key_cols)
    row_struct = F.struct(
        *version_cols,
        *(name for name in target_df.columns if name not in (*key_cols, *version_cols))
    )
    joined_df = target_df.join(
        changes_df.select(*key_cols, row_struct.alias("_change")), key_cols, "left"
    )
    selected_row = {"first": F.least, "last": F.greatest}[keep](row_struct, "_change")
    updated_df = joined_df.select(*key_cols, F.inline(F.array(selected_row)))
    inserted_df = changes_df.join(
        target_df.select(*key_cols).join(changes_df, key_cols, "left_semi"),
        key_cols,
        "left_anti",
    )
    return updated_df.unionByName(inserted_df).select(*target_df.columns)


def get_latest_records(df: DataFrame) -> DataFrame:
    """Return the most recently delivered record for each launch, dropping records with a null launch ID."""
    return deduplicate_by_key(
        df.filter(F.col(ID_COL).isNotNull()), [ID_COL], DELIVERY_ORDER, "last"
    )


def with_merge_action(source_df: DataFrame, raw_log_df: DataFrame) -> DataFrame:
    """Add an ``action`` column marking each record as inserted, updated or unchanged relative to ``raw_log_df``."""
    existing_df = raw_log_df.join(source_df.select(ID_COL), ID_COL, "left_semi").select(
        ID_COL, F.struct(*RAW_FIELDS).alias("_logged")
    )
    existing_row = F.col("_logged")
    is_unchanged = functools.reduce(
        operator.and_,
        (F.col(name).eqNullSafe(existing_row[name]) for name in RAW_FIELDS),
    )
    action = (
        F.when(existing_row.isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return (
        source_df.join(existing_df, ID_COL, "left")
        .withColumn("action", action)
        .drop("_logged")
    )
