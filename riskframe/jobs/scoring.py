"""Jobs for validating scenarios and scoring with a saved model of any type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.config import (
    CATEGORY_COLS,
    ID_COL,
    LABEL_COL,
    MIN_CATEGORY_COUNT,
    MODEL_INPUTS,
    PROBABILITY_COL,
    TEST_FRACTION,
    TIME_COL,
)
from riskframe.jobs import training
from riskframe.jobs.reporting import report
from riskframe.jobs.training import TrainingOptions
from riskframe.ml.metadata import ModelMetadata, metadata_table, operating_threshold
from riskframe.ml.store import Model, load_model
from riskframe.operators import categories, cleaning, metrics, scoring, screening
from riskframe.operators.scoring import RISK, SCENARIO_ID
from riskframe.session import in_parallel
from riskframe.sources import schemas
from riskframe.sources.launch_files import read_raw_log
from riskframe.sources.tables import (
    read_all_columns,
    read_table,
    stage,
    staged_row_count,
    write_table,
)

# Two vehicles that any usable model must distinguish: (name, prior flights, prior success rate, age in days).
_SANITY_VEHICLES = (("mature", 150, 0.98, 3600), ("unproven", 2, 0.5, 60))
_SANITY_COLUMNS = "name string, vehicle_prior_flights int, vehicle_prior_success_rate double, vehicle_age_days int"


def read_scenarios(spark: SparkSession, path: str) -> DataFrame:
    """Read a scenario table. Only the id is required; missing inputs are read as null and extra columns are ignored."""
    return read_table(spark, path, schemas.SCENARIOS, required=[SCENARIO_ID])


def score_batch(
    spark: SparkSession, features: str, model: str, output: str
) -> DataFrame:
    """Write the success probability and risk score of every launch in a stored feature table."""
    scored_df = scoring.with_risk(
        read_table(spark, features, schemas.FEATURES), load_model(spark, model)
    )
    return write_table(
        scored_df.select(ID_COL, TIME_COL, LABEL_COL, PROBABILITY_COL, RISK), output
    )


def score_scenarios(
    spark: SparkSession,
    scenarios: str,
    model: str,
    output: str,
    country_like_site: bool = False,
) -> DataFrame:
    """Score hypothetical launches and write their imputed inputs, probabilities, risk score, band and label."""
    scored_df = scoring.score_scenarios(
        read_scenarios(spark, scenarios),
        load_model(spark, model),
        operating_threshold(spark, model),
        country_like_site,
    )
    return write_table(
        scored_df.select(SCENARIO_ID, *MODEL_INPUTS, *scoring.PREDICTION_COLUMNS),
        output,
    )


def screen_scenarios(
    spark: SparkSession,
    scenarios: str,
    raw_log: str,
    output: str,
    quarantine: str,
    min_count: int = MIN_CATEGORY_COUNT,
) -> DataFrame:
    """Write valid scenarios unchanged, and quarantine those with unknown categories or out-of-range values.

    Quarantined scenarios keep all their columns and list their invalid inputs. Returns each scenario's validation result.
    """
    scenarios_df = read_all_columns(
        spark, scenarios, schemas.SCENARIOS, required=[SCENARIO_ID]
    )
    known_categories = categories.count_grouped_values(
        cleaning.clean_launches(read_raw_log(spark, raw_log)), CATEGORY_COLS, min_count
    )
    validated_df = screening.validate_scenarios(scenarios_df, known_categories)
    accepted_df, rejected_df = in_parallel(
        spark,
        [
            lambda: write_table(
                validated_df.filter("accepted").select(*scenarios_df.columns), output
            ),
            lambda: write_table(
                validated_df.filter("NOT accepted").drop("accepted"), quarantine
            ),
        ],
    )
    report(
        spark,
        output,
        accepted=staged_row_count(accepted_df),
        quarantined=staged_row_count(rejected_df),
    )
    return validated_df.select(SCENARIO_ID, "accepted", "faults", "faulty_inputs")


def compute_model_metadata(model: Model, test_df: DataFrame) -> ModelMetadata:
    """Return the model type and calibration, with the best threshold, ROC AUC and Brier score on ``test_df``."""
    scored = metrics.Scored(
        stage(model.transform(test_df), ID_COL, LABEL_COL, PROBABILITY_COL).dropna()
    )
    test_metrics, best_point = in_parallel(
        test_df.sparkSession,
        [
            lambda: metrics.compute_accuracy_metrics(scored).first(),
            lambda: metrics.best_threshold(
                metrics.compute_operating_points(scored)
            ).first(),
        ],
    )
    return ModelMetadata(
        model.model_type,
        model.calibration,
        best_point.threshold,
        test_metrics.roc_auc,
        test_metrics.brier_score,
    )


def describe_model(
    spark: SparkSession,
    features: str,
    model: str,
    output: str,
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Write metadata for a model that has none, computing its threshold and metrics on the test set."""
    _, test_df = training.get_train_test_sets(
        training.read_split_features(spark, features, test_share=test_share)
    )
    compute_model_metadata(load_model(spark, model), test_df).save(spark, output)
    return metadata_table(spark, output)


def sanity_check_model(spark: SparkSession, model: Model) -> dict:
    """Raise ``ValueError`` unless the model gives an unproven vehicle a higher risk score than a mature one."""
    vehicles_df = scoring.fill_default_inputs(
        spark.createDataFrame(_SANITY_VEHICLES, _SANITY_COLUMNS).coalesce(1)
    )
    risk_scores = dict(
        scoring.with_risk(vehicles_df, model).select("name", RISK).collect()
    )
    if None in risk_scores.values() or risk_scores["unproven"] <= risk_scores["mature"]:
        raise ValueError(
            f"The model does not find an unproven vehicle riskier than a mature one: {risk_scores}"
        )
    return {RISK: risk_scores, "unproven_is_riskier": True}


def compare_reloaded_scores(
    scenarios: DataFrame, trained_model: Model, reloaded_model: Model
) -> DataFrame:
    """Return each scenario's success probability from both the trained model and its reloaded copy."""
    scored_df = trained_model.transform(
        scoring.fill_default_inputs(scenarios)
    ).withColumnRenamed(PROBABILITY_COL, "probability_before")
    probability_after = F.col(PROBABILITY_COL).alias("probability_after")
    return reloaded_model.transform(scored_df).select(
        SCENARIO_ID, "probability_before", probability_after
    )


def model_round_trip(
    spark: SparkSession,
    features: str,
    scenarios: str,
    model: str,
    output: str,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Train, save, reload and sanity-check the final model, then write scenario scores from before and after reloading."""
    features_df = training.read_split_features(
        spark, features, test_share=options.test_share
    )
    trained_model = training.fit_final_model(features_df, model, options=options).model
    reloaded_model = load_model(spark, model)
    metadata = ModelMetadata.load(spark, model)
    sanity_check = sanity_check_model(spark, reloaded_model)
    metadata_columns = {
        field: F.lit(getattr(metadata, field))
        for field in ("model_type", "calibration", "threshold")
    }
    output_df = write_table(
        compare_reloaded_scores(
            read_scenarios(spark, scenarios), trained_model, reloaded_model
        ).withColumns(metadata_columns),
        output,
    )
    report(spark, output, sanity_check=sanity_check)
    return output_df
