"""Count, group and encode categorical values, using one long-format table for multiple columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.config import ID_COL, MIN_CATEGORY_COUNT, OTHER
from riskframe.functions.columns import as_column
from riskframe.operators import ordering
from riskframe.operators.joins import lookup_join
from riskframe.sources.tables import stage

VALUE_KEY = ("column_name", "value")


def unpivot_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into ``(column_name, value)`` rows, dropping nulls."""
    return df.unpivot([], list(columns), *VALUE_KEY).filter(F.col("value").isNotNull())


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        unpivot_values(df, columns)
        .groupBy(*VALUE_KEY)
        .agg(F.count("*").alias("launches"))
    )


def group_rare_values(
    value: Column | str, count: Column | str, min_count: int = MIN_CATEGORY_COUNT
) -> Column:
    """Return the value if it occurs at least ``min_count`` times, otherwise ``other``. Nulls are preserved."""
    value = as_column(value)
    return F.when(value.isNull() | (as_column(count) >= min_count), value).otherwise(
        OTHER
    )


def look_up_values(
    df: DataFrame,
    lookup_df: DataFrame,
    lookup_col: str,
    output_cols: Mapping[str, str],
    row_id: str = ID_COL,
) -> DataFrame:
    """Join each column in ``output_cols`` to a long-format lookup, adding ``lookup_col`` under the mapped name."""
    lookup_df = stage(lookup_df)
    for column, output_col in output_cols.items():
        keyed_df = df.withColumns(
            {"column_name": F.lit(column), "value": F.col(column)}
        )
        df = lookup_join(keyed_df, lookup_df, VALUE_KEY, row_id).select(
            *df.columns, F.col(lookup_col).alias(output_col)
        )
    return df


def group_rare_categories(
    df: DataFrame,
    columns: Sequence[str],
    min_count: int = MIN_CATEGORY_COUNT,
    learn_from: DataFrame | None = None,
    row_id: str = ID_COL,
) -> DataFrame:
    """Add ``<column>_grouped`` columns using value counts from ``learn_from``, which defaults to ``df``."""
    counts_df = value_counts(df if learn_from is None else learn_from, columns)
    output_cols = {column: f"{column}_grouped" for column in columns}
    joined_df = look_up_values(
        df,
        counts_df.filter(F.col("launches") >= min_count),
        "launches",
        output_cols,
        row_id,
    )
    return joined_df.withColumns(
        {
            name: group_rare_values(column, name, min_count)
            for column, name in output_cols.items()
        }
    )


def with_placeholder_rows(
    counts_df: DataFrame, columns: Sequence[str], value: str | None
) -> DataFrame:
    """Add a zero-count row for each column so that every column appears in summaries."""
    placeholders_df = counts_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name"),
        F.lit(value).alias("value"),
        F.lit(0).alias("launches"),
    )
    return counts_df.unionByName(placeholders_df)


def compare_cardinality(
    df: DataFrame, columns: Sequence[str], min_count: int = MIN_CATEGORY_COUNT
) -> DataFrame:
    """Return each column's cardinality before and after grouping, and the number of rows with a rare value."""
    grouped_value = group_rare_values("value", "launches", min_count)
    counts_df = with_placeholder_rows(value_counts(df, columns), columns, None)
    return counts_df.groupBy("column_name").agg(
        F.count("value").alias("distinct_before"),
        (
            F.count_if(grouped_value != OTHER)
            + F.least(F.count_if(grouped_value == OTHER), F.lit(1))
        ).alias("distinct_after"),
        F.sum(
            F.when(F.col("launches") < min_count, F.col("launches")).otherwise(0)
        ).alias("rare_launches"),
    )


def count_grouped_values(
    df: DataFrame, columns: Sequence[str], min_count: int = MIN_CATEGORY_COUNT
) -> DataFrame:
    """Return value counts for the ``<column>_grouped`` columns, including ``other`` even if its count is zero."""
    counts_df = with_placeholder_rows(value_counts(df, columns), columns, OTHER)
    return counts_df.groupBy(
        F.concat("column_name", F.lit("_grouped")).alias("column_name"),
        group_rare_values("value", "launches", min_count).alias("value"),
    ).agg(F.sum("launches").alias("launches"))


def assign_category_codes(counts_df: DataFrame) -> DataFrame:
    """Assign zero-based codes to each column's values in code-point order; an unused ``other`` comes last."""
    ranked_df = ordering.with_rank(
        counts_df, [F.col("launches") == 0, "value"], by=["column_name"]
    )
    return ranked_df.select(*VALUE_KEY, (F.col("rank") - 1).alias("code"), "launches")


def encode(
    df: DataFrame,
    codes_df: DataFrame,
    code_cols: Mapping[str, str],
    row_id: str = ID_COL,
) -> DataFrame:
    """Encode each column into its code column. Null or unknown values are replaced with ``other`` and get its code."""
    codes_df = stage(codes_df)
    other_codes = dict(
        codes_df.filter(F.col("value") == OTHER).select("column_name", "code").collect()
    )
    fallback_exprs = {}
    for column, code_col in code_cols.items():
        fallback_exprs[column] = F.when(F.col(code_col).isNull(), OTHER).otherwise(
            F.col(column)
        )
        fallback_exprs[code_col] = F.coalesce(code_col, F.lit(other_codes[column]))
    return look_up_values(df, codes_df, "code", code_cols, row_id).withColumns(
        fallback_exprs
    )


def decode(
    df: DataFrame,
    codes_df: DataFrame,
    code_cols: Mapping[str, str],
    row_id: str = ID_COL,
) -> DataFrame:
    """Decode each column from its code column. Unknown codes decode to ``other``."""
    codes_df = stage(codes_df)
    for column, code_col in code_cols.items():
        keyed_df = df.withColumns(
            {"column_name": F.lit(column), "code": F.col(code_col)}
        )
        joined_df = lookup_join(keyed_df, codes_df, ["column_name", "code"], row_id)
        df = joined_df.withColumn(column, F.coalesce("value", F.lit(OTHER))).drop(
            *codes_df.columns
        )
    return df
