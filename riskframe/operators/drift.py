"""Measure feature drift between the training and test splits."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.config import CATEGORICAL_INPUTS, NUMERIC_INPUTS
from riskframe.functions.columns import as_double
from riskframe.operators import ordering, splits
from riskframe.sources.tables import stage, staged_row_count

# Approximate limit on cells (rows x inputs) aggregated per task, since nearly all values may be distinct.
CELLS_PER_TASK = 2_000_000

_VALUE = ("input_no", "number", "category")


def input_drift(
    rows: DataFrame,
    categorical_cols: Sequence[str] = CATEGORICAL_INPUTS,
    numeric_cols: Sequence[str] = NUMERIC_INPUTS,
) -> DataFrame:
    """Return drift metrics and per-split non-null and missing counts for each input. Requires a ``split`` column.

    ``distance`` is the exact Kolmogorov-Smirnov distance for numeric inputs and the total variation distance
    for categorical inputs. ``unseen`` counts test values outside the training range or in categories absent
    from training. Both are null if either split has no non-null values.
    """
    numeric_value = F.col("number")
    train_count = F.col("train")
    test_count = F.col("test")
    has_value = numeric_value.isNotNull() | F.col("category").isNotNull()
    window_aggs = {}
    for split in ("train", "test"):
        window_aggs[f"{split}_below"] = ordering.sum_before(
            F.when(has_value, F.col(split)), "input_no"
        )
        window_aggs[f"{split}_values"] = ordering.sum_overall(
            F.when(has_value, F.col(split)), "input_no"
        )
    counts_df = ordering.with_running_aggregates(
        _value_counts(rows, categorical_cols, numeric_cols),
        ["number", "category"],
        window_aggs,
    )
    counts_df = counts_df.withColumn(
        "feature", F.get(F.lit([*categorical_cols, *numeric_cols]), "input_no")
    )

    def abs_proportion_diff(train_rows: Column, test_rows: Column) -> Column:
        return F.when(
            has_value,
            F.abs(
                F.try_divide(train_rows, "train_values")
                - F.try_divide(test_rows, "test_values")
            ),
        )

    def sum_if(count: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    ks_distance = F.max(
        abs_proportion_diff(
            counts_df.train_below + train_count, counts_df.test_below + test_count
        )
    )
    distance = F.when(F.col("feature").isin(*numeric_cols), ks_distance).otherwise(
        F.sum(abs_proportion_diff(train_count, test_count)) / 2
    )
    outside_train_range = (counts_df.train_below == 0) | (
        counts_df.train_below == counts_df.train_values
    )
    unseen_count = sum_if(
        test_count,
        has_value & (train_count == 0) & (numeric_value.isNull() | outside_train_range),
    )
    return counts_df.groupBy("feature", "train_values", "test_values").agg(
        sum_if(train_count, ~has_value).alias("train_missing"),
        sum_if(test_count, ~has_value).alias("test_missing"),
        distance.alias("distance"),
        F.when(distance.isNotNull(), unseen_count).alias("unseen"),
    )


def _value_counts(
    rows: DataFrame, categorical_cols: Sequence[str], numeric_cols: Sequence[str]
) -> DataFrame:
    """Count each input's values per split. Null is always included, even if its count is zero.

    Uses two-stage aggregation: count within hash buckets of rows, then sum the partial counts by value. Both
    stages get more partitions as the table grows, and a hot key yields only one row per bucket, limiting skew.
    """
    input_cols = [*categorical_cols, *numeric_cols]
    staged_df = stage(rows, "split", *input_cols)
    cell_count = staged_row_count(staged_df) * len(input_cols)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(cell_count / CELLS_PER_TASK), parallelism)

    def build_value_struct(name: str) -> Column:
        numeric_value, category = (
            (as_double(name), None) if name in numeric_cols else (None, F.col(name))
        )
        return F.struct(
            F.lit(input_cols.index(name)).alias("input_no"),
            F.lit(numeric_value).cast("double").alias("number"),
            F.lit(category).cast("string").alias("category"),
        )

    placeholder_df = rows.sparkSession.range(1, numPartitions=1).select(
        F.lit(None).cast("string").alias("split")
    )
    inputs_df = staged_df.select("split", *input_cols).unionByName(
        placeholder_df, allowMissingColumns=True
    )
    bucketed_df = inputs_df.withColumn(
        "_lot", F.pmod(F.hash(*inputs_df.columns), F.lit(num_partitions))
    ).repartitionById(num_partitions, "_lot")
    unpivoted_df = bucketed_df.select(
        "_lot", "split", F.inline(F.array(*map(build_value_struct, input_cols)))
    )
    partial_counts_df = unpivoted_df.groupBy("_lot", *_VALUE).agg(
        F.count_if(splits.is_training()).alias("train"),
        F.count_if(~splits.is_training()).alias("test"),
    )
    grouped_by_value = partial_counts_df.repartition(num_partitions, *_VALUE).groupBy(
        *_VALUE
    )
    return grouped_by_value.agg(
        F.sum("train").alias("train"), F.sum("test").alias("test")
    )
