"""Streaming jobs that score submitted scenarios and monitor labelled forecasts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.risk import is_flagged
from riskframe.ml.metadata import operating_threshold
from riskframe.ml.store import load_model
from riskframe.operators import metrics, scoring
from riskframe.sources import schemas
from riskframe.streaming.runner import StreamRun


def stream_score_scenarios(
    spark: SparkSession, scenarios: str, model: str, output: str, run: StreamRun
) -> DataFrame:
    """Score incoming scenarios with a saved model and append each score exactly once."""
    scenarios_df = run.read(spark, scenarios, schemas.SCENARIOS)
    scored_df = scoring.score_scenarios(
        scenarios_df, load_model(spark, model), operating_threshold(spark, model)
    )
    output_df = scored_df.select(
        scoring.SCENARIO_ID, "submitted_at", *scoring.PREDICTION_COLUMNS
    )
    run.append(output_df, output)
    return spark.read.schema(output_df.schema).parquet(str(output))


def stream_forecast_monitor(
    spark: SparkSession, forecasts: str, output: str, run: StreamRun
) -> DataFrame:
    """Maintain monthly error metrics and alert counts for each model.

    Duplicates can arrive arbitrarily late, so every forecast id is retained in the state store.
    ``session.SETTINGS`` uses the RocksDB state store; custom sessions should do the same.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["forecast_id"], return_index=True)[1])

    # Deduplicate locally first: streaming deduplication runs after the shuffle, where a hot key would cause skew.
    forecasts_df = run.read(spark, forecasts, schemas.FORECASTS).mapInArrow(
        deduplicate_batches, schemas.FORECASTS
    )
    valid_forecasts = metrics.usable_forecasts(forecasts_df, "issued_at")
    score = F.col(valid_forecasts.score)
    outcome = F.col(valid_forecasts.label)
    failed, flagged = outcome == 0, is_flagged(score)
    monthly_df = valid_forecasts.rows.groupBy(
        "model_name", F.trunc("issued_at", "month").alias("month")
    ).agg(
        F.count("*").alias("forecasts"),
        F.count_if(failed).alias("failures"),
        F.count_if(flagged).alias("flagged"),
        F.count_if(flagged & failed).alias("caught"),
        F.avg(score).alias("mean_predicted_prob"),
        F.avg((score - outcome) ** 2).alias("brier_score"),
    )
    return run.keep_totals(monthly_df, ["model_name", "month"], output)
