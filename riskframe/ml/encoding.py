"""Feature encoding for the 17 model inputs: one-hot categorical features, then unscaled numeric features.

Categories and medians are learned from training rows only. An unseen category is encoded as all zeros,
and a missing numeric value is imputed with the training median, or 0 if all training values were missing.
Every category in the training data is encoded; the mapping stays in a lookup table and is applied with joins.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.config import (
    CATEGORICAL_INPUTS,
    ID_COL,
    LABEL_COL,
    MODEL_INPUTS,
    NUMERIC_INPUTS,
)
from riskframe.functions.columns import as_double
from riskframe.operators import categories, ordering, splits
from riskframe.operators.quantiles import exact_medians
from riskframe.sources import schemas, storage
from riskframe.sources.tables import (
    read_table,
    require_columns,
    stage,
    staged_row_count,
    write_table,
)

VECTOR, NUMBERS = "features", "_numbers"
_EFFECTS_TABLE = "category_effects.parquet"
_MEDIANS_FILE = "medians.json"


def fit_medians(train_df: DataFrame) -> dict[str, float]:
    return {
        name: median or 0.0
        for name, median in exact_medians(train_df, NUMERIC_INPUTS).items()
    }


def impute_numeric_inputs(medians: Mapping[str, float]) -> dict[str, Column]:
    """Return expressions that cast each numeric input to double and fill missing values with its median."""
    return {
        name: F.coalesce(as_double(name), F.lit(median))
        for name, median in medians.items()
    }


def build_imputation_report(df: DataFrame) -> DataFrame:
    """Report each numeric input's ``fill_value`` and its missing value counts in the train and test splits."""
    is_train = splits.is_training()

    def build_report_row(name: str, median: float) -> Column:
        is_missing = as_double(name).isNull()
        return F.struct(
            F.lit(name).alias("feature"),
            F.lit(median).alias("fill_value"),
            F.count_if(is_missing & is_train).alias("train_missing"),
            F.count_if(is_missing & ~is_train).alias("test_missing"),
        )

    return df.select(
        F.inline(
            F.array(
                *(
                    build_report_row(*item)
                    for item in fit_medians(df.filter(is_train)).items()
                )
            )
        )
    )


def fit_one_hot_slots(train_df: DataFrame) -> DataFrame:
    """Assign a vector index (``slot``) to each training category, in input order and then code-point order."""
    input_position = F.array_position(
        F.lit(list(CATEGORICAL_INPUTS)), F.col("column_name")
    )
    values_df = categories.unpivot_values(train_df, CATEGORICAL_INPUTS).distinct()
    ranked_df = ordering.with_rank(values_df, [input_position, "value"])
    return ranked_df.select(*categories.VALUE_KEY, (F.col("rank") - 1).alias("slot"))


def nonzero_slots(
    df: DataFrame, slots: DataFrame, medians: Mapping[str, float], row_id: str = ID_COL
) -> DataFrame:
    """Return the feature vectors in long format, with one ``(slot, slot_name, value)`` row per nonzero entry.

    Categories are never collected to the driver, so there is no limit on their cardinality.
    """
    slots = stage(slots)
    slot_cols = {name: f"_{name}_slot" for name in CATEGORICAL_INPUTS}

    def build_entry(slot: Column, name: Column, value: Column) -> Column:
        return F.struct(
            slot.alias("slot"), name.alias("slot_name"), value.alias("value")
        )

    entries = [
        build_entry(F.col(slot_col), F.concat(F.lit(f"{name}="), name), F.lit(1.0))
        for name, slot_col in slot_cols.items()
    ]
    for slot, (name, value) in enumerate(
        impute_numeric_inputs(medians).items(), staged_row_count(slots)
    ):
        entries.append(build_entry(F.lit(slot), F.lit(name), value))
    long_df = categories.look_up_values(df, slots, "slot", slot_cols, row_id).select(
        row_id, F.inline(F.array(*entries))
    )
    return long_df.filter(F.col("slot").isNotNull() & (F.col("value") != 0))


def with_feature_vector(
    df: DataFrame, slots: DataFrame, medians: Mapping[str, float], row_id: str = ID_COL
) -> DataFrame:
    """Add a sparse ``features`` column for MLlib estimators, using the same encoding as ``nonzero_slots``."""
    slots = stage(slots)
    slot_ranges = (
        slots.groupBy("column_name").agg(F.min("slot"), F.count("*")).collect()
    )
    slot_ranges.sort(key=lambda row: row[1])
    index_cols = {name: f"_{name}_index" for name, _, _ in slot_ranges}
    # An unseen category gets the index just past its input's known categories, which the encoder drops.
    index_exprs = {
        index_cols[name]: F.coalesce(F.col(index_cols[name]) - offset, F.lit(size))
        for name, offset, size in slot_ranges
    }
    numeric_exprs = {
        f"_{name}": value for name, value in impute_numeric_inputs(medians).items()
    }
    encoded_df = categories.look_up_values(
        df, slots, "slot", index_cols, row_id
    ).withColumns(index_exprs | numeric_exprs)
    one_hot_cols = [f"_{name}_indicators" for name in index_cols]
    if slot_ranges:
        max_indexes = [
            F.lit(size).alias(index_cols[name]) for name, _, size in slot_ranges
        ]
        encoder = OneHotEncoder(
            inputCols=list(index_exprs), outputCols=one_hot_cols, dropLast=True
        )
        encoded_df = encoder.fit(
            df.sparkSession.range(1, numPartitions=1).select(*max_indexes)
        ).transform(encoded_df)
    assembler = VectorAssembler(
        inputCols=[*one_hot_cols, *numeric_exprs], outputCol=VECTOR
    )
    return assembler.transform(encoded_df).select(*df.columns, VECTOR)


@dataclass(frozen=True)
class NarrowEncoding:
    """Encodes each input as one number: the category's ``effect`` (0 if unseen) or the imputed numeric value."""

    effects: DataFrame
    medians: Mapping[str, float]

    def with_numbers(self, df: DataFrame) -> DataFrame:
        """Add the encoded values as the ``NUMBERS`` array column, in input order."""
        require_columns(df, MODEL_INPUTS, "The table to score")
        effect_cols = {name: f"_{name}_effect" for name in CATEGORICAL_INPUTS}
        hashed_df = df.withColumn("_spread", F.xxhash64(*MODEL_INPUTS))
        joined_df = categories.look_up_values(
            hashed_df, self.effects, "effect", effect_cols, "_spread"
        )
        feature_array = F.array(
            *map(F.zeroifnull, effect_cols.values()),
            *impute_numeric_inputs(self.medians).values(),
        )
        return joined_df.select(*df.columns, feature_array.alias(NUMBERS))

    def save(self, spark: SparkSession, folder: str) -> None:
        write_table(self.effects, storage.join(folder, _EFFECTS_TABLE))
        storage.write_json(
            spark, storage.join(folder, _MEDIANS_FILE), dict(self.medians)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NarrowEncoding":
        effects = read_table(
            spark, storage.join(folder, _EFFECTS_TABLE), schemas.CATEGORY_EFFECTS
        )
        return cls(
            effects, storage.read_json(spark, storage.join(folder, _MEDIANS_FILE))
        )


def fit_target_encoding(
    train_df: DataFrame, overall_rate: float, smoothing: float = 20.0
) -> DataFrame:
    """Compute each category's effect as its smoothed success rate minus the overall rate.

    ``smoothing`` is a pseudo-count that shrinks each rate towards the overall rate to avoid overfitting rare categories.
    """
    long_df = train_df.unpivot(
        [LABEL_COL], list(CATEGORICAL_INPUTS), *categories.VALUE_KEY
    ).dropna(subset="value")
    effect = (F.sum(LABEL_COL) - F.count("*") * overall_rate) / (
        F.count("*") + smoothing
    )
    return long_df.groupBy(*categories.VALUE_KEY).agg(effect.alias("effect"))
