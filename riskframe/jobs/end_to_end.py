"""The end-to-end pipeline as a single resumable job."""

import dataclasses
import functools

from pyspark.sql import DataFrame, SparkSession

from riskframe.config import ID_COL, LABEL_COL, MIN_CATEGORY_COUNT, PROBABILITY_COL
from riskframe.jobs import features, launches, training
from riskframe.jobs.reporting import read_report, report, run_unless_done
from riskframe.jobs.training import TrainingOptions
from riskframe.ml.store import load_model
from riskframe.operators import scoring
from riskframe.sources import schemas, storage
from riskframe.sources.tables import read_table, staged_row_count, write_table


def raw_log_to_risk(
    spark: SparkSession,
    raw_log: str,
    output: str,
    weather_archive: str | None = None,
    capacity_patterns: str | None = None,
    facilities: str | None = None,
    min_count: int = MIN_CATEGORY_COUNT,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Clean the log, build features, train and calibrate the model, then score every launch.

    Each stage writes to its own directory under ``output``. Its report is written last and records
    the input files, settings and upstream run it used. A rerun skips a stage only if all of these
    are unchanged.
    """
    clean_path, quality_path, features_path, model_path, scores_path = (
        storage.join(output, name)
        for name in ("launches", "quality", "features", "model", "scores")
    )
    lookup_paths = (weather_archive, capacity_patterns, facilities)
    run_stage = functools.partial(run_unless_done, spark)

    def read_clean_launches() -> DataFrame:
        return read_table(spark, clean_path, schemas.LAUNCHES)

    @functools.cache
    def get_split_features() -> DataFrame:
        return training.read_split_features(
            spark, features_path, test_share=options.test_share
        )

    def check_quality() -> None:
        launches.write_quality_report(
            read_clean_launches(),
            read_report(spark, clean_path)["rows_read"],
            quality_path,
        )

    def build_features() -> None:
        features.write_features(
            features.FeatureSources(*lookup_paths, min_count).features(
                spark, read_clean_launches
            ),
            features_path,
        )

    def train_model() -> None:
        training.fit_final_model(get_split_features(), model_path, options=options)

    def score_launches() -> None:
        scored_df = scoring.with_risk(
            get_split_features(), load_model(spark, model_path)
        )
        output_df = write_table(
            scored_df.select(
                ID_COL, "split", LABEL_COL, PROBABILITY_COL, scoring.RISK, scoring.BAND
            ),
            scores_path,
        )
        report(spark, scores_path, launches=staged_row_count(output_df))

    log_fingerprint, *lookup_fingerprints = (
        storage.fingerprint(spark, path) for path in (raw_log, *lookup_paths)
    )
    cleaned_at = run_stage(
        clean_path,
        {"raw_log": log_fingerprint},
        lambda: launches.clean_launches(spark, raw_log, clean_path),
    )
    run_stage(quality_path, {"launches": cleaned_at}, check_quality)
    built_at = run_stage(
        features_path,
        {
            "launches": cleaned_at,
            "lookups": lookup_fingerprints,
            "min_count": min_count,
        },
        build_features,
    )
    trained_at = run_stage(
        model_path, {"features": built_at, **dataclasses.asdict(options)}, train_model
    )
    run_stage(scores_path, {"model": trained_at}, score_launches)
    return spark.read.parquet(scores_path)
