"""Queries for training data preparation: splits, class weights, imputation and encoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.config import (
    CATEGORICAL_INPUTS,
    CATEGORY_COLS,
    ID_COL,
    LABEL_COL,
    MODEL_INPUTS,
    NUMERIC_INPUTS,
    TIME_COL,
)
from riskframe.ml import encoding
from riskframe.operators import categories, drift, profiling, splits
from riskframe.operators.scoring import SCENARIO_ID
from riskframe.plans.dataset import Dataset
from riskframe.session import in_parallel
from riskframe.sources.tables import stage

_CODE_COLUMNS = dict(
    zip(CATEGORICAL_INPUTS, ("family_code", "site_code", "country_code"))
)


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index launches chronologically and hold out the latest 20% as the test set."""
    return (
        Dataset(spark, data_dir)
        .split_launches()
        .select(ID_COL, TIME_COL, "position", "split")
    )


def _training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(
        Dataset(spark, data_dir).split_launches(LABEL_COL).filter(splits.is_training()),
        ID_COL,
        LABEL_COL,
        "position",
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training launch to a stratified calibration fold."""
    return splits.with_stratified_fold(_training_labels(spark, data_dir)).drop(
        "position"
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each training launch to balance the success and failure classes."""
    train_df = _training_labels(spark, data_dir)
    return train_df.select(
        ID_COL,
        LABEL_COL,
        splits.balanced_weight(splits.class_counts(train_df)).alias("weight"),
    )


def group_rare_from_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rare categories for all launches using training set frequencies."""
    df = stage(
        Dataset(spark, data_dir).split_launches(*CATEGORY_COLS),
        ID_COL,
        "split",
        *CATEGORY_COLS
    )
    return categories.group_rare_categories(
        df, CATEGORY_COLS, learn_from=df.filter(splits.is_training())
    ).drop(*CATEGORY_COLS)


def category_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values of each grouped category, which are the values allowed in a scenario."""
    counts = categories.count_grouped_values(
        Dataset(spark, data_dir).launches(), CATEGORY_COLS
    )
    return counts.filter(F.col("launches") > 0).drop("launches")


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stable integer codes to the sorted values of each grouped category."""
    return categories.assign_category_codes(
        categories.count_grouped_values(
            Dataset(spark, data_dir).launches(), CATEGORY_COLS
        )
    )


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode scenario categories with the historical codes, returning the codes and their decoded values."""
    scenarios = (
        Dataset(spark, data_dir).scenarios().select(SCENARIO_ID, *CATEGORICAL_INPUTS)
    )
    encoded = categories.encode(
        scenarios, category_codes(spark, data_dir), _CODE_COLUMNS, SCENARIO_ID
    )
    return encoded.select(SCENARIO_ID, *_CODE_COLUMNS.values(), *CATEGORICAL_INPUTS)


def _split_inputs(
    spark: SparkSession, data_dir: str, inputs: tuple[str, ...]
) -> DataFrame:
    return stage(
        splits.with_split(Dataset(spark, data_dir).features(numbered=True)),
        ID_COL,
        "split",
        *inputs
    )


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each model input between the training set and the latest launches."""
    return drift.input_drift(
        splits.with_split(Dataset(spark, data_dir).features(numbered=True))
    )


def training_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact training median and the number of imputed values for each numeric input."""
    return encoding.build_imputation_report(
        _split_inputs(spark, data_dir, NUMERIC_INPUTS)
    )


def approx_training_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate training medians of the numeric inputs in a single pass."""
    train_df = splits.with_split(
        Dataset(spark, data_dir).features(numbered=True)
    ).filter(splits.is_training())
    return profiling.approx_medians(train_df, NUMERIC_INPUTS)


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric inputs for all launches with the training medians."""
    df = _split_inputs(spark, data_dir, NUMERIC_INPUTS)
    return df.withColumns(
        encoding.impute_numeric_inputs(
            encoding.fit_medians(df.filter(splits.is_training()))
        )
    )


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each launch's nonzero one-hot indicators. Categories unseen in training produce none."""
    features = Dataset(spark, data_dir).base_features(numbered=True)
    df = stage(splits.with_split(features), ID_COL, "split", *CATEGORICAL_INPUTS)
    return encoding.nonzero_slots(
        df, encoding.fit_one_hot_slots(df.filter(splits.is_training())), {}
    ).drop("value")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each launch's feature vector in sparse form, with one row per nonzero entry."""
    df = _split_inputs(spark, data_dir, MODEL_INPUTS)
    train_df = df.filter(splits.is_training())
    slots, medians = in_parallel(
        spark,
        [
            lambda: stage(encoding.fit_one_hot_slots(train_df)),
            lambda: encoding.fit_medians(train_df),
        ],
    )
    return encoding.nonzero_slots(df, slots, medians)
