"""Jobs that train and evaluate models on a chronological split of a stored feature table."""

import functools
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.config import (
    ID_COL,
    LABEL_COL,
    PROBABILITY_COL,
    TEST_FRACTION,
    TIME_ORDER_COLS,
)
from riskframe.functions import risk
from riskframe.jobs.reporting import collect_records, report
from riskframe.ml.calibrated import CrossCalibrated
from riskframe.ml.learners import MAX_TRAINING_ROWS, Boosted, Forest, Learner, Logistic
from riskframe.ml.metadata import ModelMetadata
from riskframe.ml.store import Model, save_model
from riskframe.operators import metrics, ordering, profiling, splits
from riskframe.operators.metrics import Scored
from riskframe.session import in_parallel
from riskframe.sources import schemas, storage
from riskframe.sources.tables import read_first_table, read_table, stage, write_table

RAW_PROBABILITY_COL = "raw_probability"


@dataclass(frozen=True)
class TrainingOptions:
    """Training settings: test fraction (the most recent launches), number of folds and training row limit.

    Calibration, evaluation and scoring always use every row.
    """

    test_share: float = TEST_FRACTION
    folds: int = splits.FOLDS
    max_training_rows: int = MAX_TRAINING_ROWS

    def learner(self, learner_cls: type[Learner]) -> Learner:
        return learner_cls(max_training_rows=self.max_training_rows)


class TrainingRun(NamedTuple):
    model: Model
    metadata: ModelMetadata
    predictions: DataFrame


def read_split_features(
    spark: SparkSession, *paths: str | None, test_share: float = TEST_FRACTION
) -> DataFrame:
    """Load the first readable feature table and add the train/test ``split`` column."""
    return splits.split_materialized(
        read_first_table(spark, [path for path in paths if path], schemas.FEATURES),
        test_share,
    )


def get_train_test_sets(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets."""
    return df.filter(splits.is_training()), df.filter(~splits.is_training())


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, dfs)


def _collect_summaries(
    spark: SparkSession, **builders: Callable[[], DataFrame]
) -> dict[str, list[dict]]:
    """Compute small summary tables in parallel and collect them as report entries."""
    return dict(
        zip(
            builders,
            in_parallel(
                spark,
                [
                    lambda build=build: collect_records(build())
                    for build in builders.values()
                ],
            ),
        )
    )


def train_logistic(
    spark: SparkSession,
    features: str,
    output: str,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Train the class-balanced logistic baseline and write its prediction for every launch."""
    features_df = read_split_features(spark, features, test_share=options.test_share)
    scored_df = (
        options.learner(Logistic)
        .fit(features_df.filter(splits.is_training()))
        .transform(features_df)
    )
    predicted_label = risk.likelier_label(PROBABILITY_COL).alias("predicted_label")
    predictions_df = write_table(
        scored_df.select(ID_COL, "split", LABEL_COL, PROBABILITY_COL, predicted_label),
        output,
    )
    test_scores = Scored(predictions_df.filter(~splits.is_training()))
    summaries = _collect_summaries(
        spark,
        sides=lambda: features_df.groupBy("split").agg(*profiling.summary_aggregates()),
        test=lambda: metrics.compute_ranking_metrics(test_scores),
        classes=lambda: metrics.classification_report(
            test_scores, {"default": F.col("predicted_label") == risk.FAILURE}
        ),
    )
    report(spark, output, **summaries)
    return predictions_df


def _train_and_test(
    spark: SparkSession,
    learner_cls: type[Learner],
    features: str,
    output: str,
    options: TrainingOptions,
) -> DataFrame:
    train_df, test_df = get_train_test_sets(
        read_split_features(spark, features, test_share=options.test_share)
    )
    scored_df = options.learner(learner_cls).fit(train_df).transform(test_df)
    predictions_df = write_table(
        scored_df.select(ID_COL, LABEL_COL, PROBABILITY_COL), output
    )
    report(
        spark,
        output,
        test=collect_records(metrics.compute_ranking_metrics(Scored(predictions_df))),
    )
    return predictions_df


def train_boosted(
    spark: SparkSession,
    features: str,
    output: str,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Train boosted trees for comparison with the forest and write their test set predictions."""
    return _train_and_test(spark, Boosted, features, output, options)


def train_forest(
    spark: SparkSession,
    features: str,
    output: str,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Train the uncalibrated forest and write its test set predictions."""
    return _train_and_test(spark, Forest, features, output, options)


def train_calibrated_forest(
    spark: SparkSession,
    features: str,
    output: str,
    fallback_features: str | None = None,
    calibration: str = "isotonic",
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Train, calibrate, evaluate and save the final forest, with its threshold, curves and test predictions."""
    features_df = read_split_features(
        spark, features, fallback_features, test_share=options.test_share
    )
    return fit_final_model(
        features_df, output, calibration, compare_raw=True, options=options
    ).predictions


def fit_final_model(
    features_df: DataFrame,
    output_dir: str,
    calibration: str = "isotonic",
    compare_raw: bool = False,
    options: TrainingOptions = TrainingOptions(),
) -> TrainingRun:
    """Train and save the calibrated forest. ``features_df`` must have a ``split`` column.

    With ``compare_raw``, also train and evaluate an uncalibrated forest. The threshold is tuned
    on the test set, so the metrics at that threshold are optimistic.
    """
    spark = features_df.sparkSession
    (train_df, test_df), forest = get_train_test_sets(features_df), options.learner(
        Forest
    )
    learners = [CrossCalibrated(forest, calibration, options.folds)]
    score_cols = {"calibrated": PROBABILITY_COL}
    if compare_raw:
        learners.append(forest)
        score_cols = {"raw": RAW_PROBABILITY_COL, **score_cols}
    model, *raw_models = in_parallel(
        spark, [functools.partial(learner.fit, train_df) for learner in learners]
    )
    if compare_raw:
        test_df = (
            raw_models[0]
            .transform(test_df)
            .withColumnRenamed(PROBABILITY_COL, RAW_PROBABILITY_COL)
        )
    test_scores = Scored(
        stage(model.transform(test_df), ID_COL, LABEL_COL, *score_cols.values())
    )
    scores_by_model = test_scores.side_by_side(score_cols, "model")

    def write_artifact(df: DataFrame, name: str) -> DataFrame:
        return write_table(df, storage.join(output_dir, name))

    def tune_threshold() -> tuple[float, DataFrame, list[dict]]:
        operating_points_df = stage(metrics.compute_operating_points(test_scores))
        write_artifact(metrics.pr_curve(operating_points_df), "pr_curve")
        threshold = metrics.best_threshold(operating_points_df).first().threshold
        prediction_cols = {
            "threshold": F.lit(threshold),
            "predicted_label": risk.predicted_label(PROBABILITY_COL, threshold),
        }
        class_metrics_df = metrics.classification_report(
            test_scores, {"operating": risk.is_flagged(PROBABILITY_COL, threshold)}
        )
        return (
            threshold,
            write_artifact(
                test_scores.rows.withColumns(prediction_cols), "predictions"
            ),
            collect_records(class_metrics_df),
        )

    def evaluate_calibration() -> list[dict]:
        curves_df = write_artifact(
            metrics.calibration_curve(scores_by_model), "calibration_curves"
        )
        return collect_records(
            metrics.calibration_report(curves_df, scores_by_model.by)
        )

    (
        (threshold, predictions_df, class_metrics),
        calibration_errors,
        ranking_metrics,
        _,
    ) = in_parallel(
        spark,
        [
            tune_threshold,
            evaluate_calibration,
            lambda: collect_records(metrics.compute_ranking_metrics(scores_by_model)),
            lambda: save_model(spark, model, output_dir),
        ],
    )
    calibrated_metrics = next(
        record for record in ranking_metrics if record["model"] == "calibrated"
    )
    metadata = ModelMetadata(
        model.model_type,
        model.calibration,
        threshold,
        calibrated_metrics["roc_auc"],
        calibrated_metrics["brier_score"],
    )
    metadata.save(spark, output_dir)
    report(
        spark,
        output_dir,
        test=ranking_metrics,
        calibration=calibration_errors,
        threshold=threshold,
        classes=class_metrics,
    )
    return TrainingRun(model, metadata, predictions_df)


def time_series_cv(
    spark: SparkSession,
    features: str,
    output: str,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Run expanding-window cross-validation, testing each fold with a forest trained on all earlier launches."""
    indexed_df = ordering.with_position(
        read_table(spark, features, schemas.FEATURES), TIME_ORDER_COLS
    )
    folds_df = stage(splits.with_expanding_fold(indexed_df, options.folds))
    fold_specs = collect_records(
        folds_df.select("fold", "train_rows").dropna().distinct()
    )

    def fit_and_score_fold(fold: int, train_rows: int) -> DataFrame:
        forest = options.learner(Forest).fit(
            folds_df.filter(F.col("position") < train_rows)
        )
        return forest.transform(folds_df.filter(F.col("fold") == fold))

    scored_folds = in_parallel(
        spark, [functools.partial(fit_and_score_fold, **spec) for spec in fold_specs]
    )
    scored_df = (
        _union_all(scored_folds)
        if scored_folds
        else folds_df.limit(0).withColumn(PROBABILITY_COL, F.lit(None).cast("double"))
    )
    predictions_df = write_table(
        scored_df.select(ID_COL, "fold", "train_rows", LABEL_COL, PROBABILITY_COL),
        output,
    )
    report(
        spark,
        output,
        folds=collect_records(
            metrics.compute_ranking_metrics(Scored(predictions_df, ["fold"])).orderBy(
                "fold"
            )
        ),
    )
    return predictions_df
