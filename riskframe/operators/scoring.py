"""Score real and hypothetical launches with any model whose ``transform`` adds a success probability."""

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.config import (
    DEFAULT_THRESHOLD,
    INPUT_DEFAULTS,
    INPUT_TYPES,
    LABEL_COL,
    MODEL_INPUTS,
    PROBABILITY_COL,
)
from riskframe.functions import risk
from riskframe.functions.columns import as_double
from riskframe.operators.joins import lookup_join
from riskframe.sources.tables import stage

RISK, BAND = "risk_score_0_100", "risk_band"
SCENARIO_ID = "scenario_id"
PREDICTION_COLUMNS = (
    PROBABILITY_COL,
    "failure_probability",
    RISK,
    BAND,
    "predicted_label",
)

GRID_WINDS_KMH = (0, 20, 40, 60, 80, 100)
GRID_VEHICLE_RATES_PCT = (50, 80, 90, 100)


def with_risk(df: DataFrame, model: Transformer) -> DataFrame:
    """Add the unrounded success probability, the risk score and its band."""
    return (
        model.transform(df)
        .withColumn(RISK, risk.risk_score(PROBABILITY_COL))
        .withColumn(BAND, risk.risk_band(RISK))
    )


def fill_default_inputs(
    scenarios: DataFrame, country_like_site: bool = False
) -> DataFrame:
    """Fill missing, null or NaN model inputs with their defaults.

    If ``country_like_site`` is set, the country's history features are replaced with the pad's.
    """

    def value_or_default(name: str) -> Column:
        dtype = INPUT_TYPES[name]
        default = F.lit(INPUT_DEFAULTS[name]).cast(dtype)
        if name not in scenarios.columns:
            return default
        return F.coalesce(
            as_double(name) if dtype == "double" else F.col(name).try_cast(dtype),
            default,
        )

    inputs = {name: value_or_default(name) for name in MODEL_INPUTS}
    if country_like_site:
        inputs |= {
            f"country_prior_{metric}": inputs[f"site_prior_{metric}"]
            for metric in ("flights", "success_rate")
        }
    return scenarios.withColumns(inputs)


def score_scenarios(
    scenarios: DataFrame,
    model: Transformer,
    threshold: float = DEFAULT_THRESHOLD,
    country_like_site: bool = False,
) -> DataFrame:
    """Fill in defaults, then add both class probabilities (to four decimals), risk score, band and predicted label."""
    return with_risk(
        fill_default_inputs(scenarios, country_like_site), model
    ).withColumns(
        {
            PROBABILITY_COL: risk.round_half_even(PROBABILITY_COL, 4),
            "failure_probability": risk.round_half_even(
                risk.failure_probability(PROBABILITY_COL), 4
            ),
            "predicted_label": risk.predicted_label(PROBABILITY_COL, threshold),
        }
    )


def score_grid(
    scenarios: DataFrame,
    model: Transformer,
    winds_kmh: Sequence[int] = GRID_WINDS_KMH,
    vehicle_rates_pct: Sequence[int] = GRID_VEHICLE_RATES_PCT,
) -> DataFrame:
    """Score each scenario at every combination of wind speed and vehicle success rate."""
    grid = fill_default_inputs(scenarios).withColumn(
        "wind_kmh", F.explode(F.lit(list(winds_kmh)))
    )
    grid = grid.withColumn(
        "vehicle_rate_pct", F.explode(F.lit(list(vehicle_rates_pct)))
    )
    overrides = {
        "weather_available": F.lit(True),
        "wind_speed_max_kmh": F.col("wind_kmh").cast("double"),
        "vehicle_prior_success_rate": F.col("vehicle_rate_pct") / 100,
    }
    return with_risk(grid.withColumns(overrides), model)


def contrast_scenarios(scenarios: DataFrame, model: Transformer) -> DataFrame:
    """Compare each scenario's risk with that of the baseline scenario referenced by its ``base_id``."""
    scored = stage(
        with_risk(fill_default_inputs(scenarios), model),
        SCENARIO_ID,
        "base_id",
        RISK,
        BAND,
        *MODEL_INPUTS,
    )
    bases = scored.select(
        F.col(SCENARIO_ID).alias("base_id"),
        F.struct(RISK, BAND, *MODEL_INPUTS).alias("base"),
    )
    referenced_bases = bases.join(
        scored.select("base_id").distinct(), "base_id", "left_semi"
    )
    base = F.col("base")
    return lookup_join(
        scored, referenced_bases, ["base_id"], SCENARIO_ID, "inner"
    ).select(
        SCENARIO_ID,
        "base_id",
        sum(
            (~F.col(name).eqNullSafe(base[name])).cast("int") for name in MODEL_INPUTS
        ).alias("inputs_changed"),
        RISK,
        base[RISK].alias("base_risk_score"),
        risk.round_half_even(F.col(RISK) - base[RISK], 1).alias("risk_change"),
        BAND,
        base[BAND].alias("base_risk_band"),
    )


def backtest_risk_bands(
    scored: DataFrame, group_by: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count the scored launches that failed, were flagged, and both, per group and risk band."""
    failed = F.col(LABEL_COL) == 0
    flagged = risk.is_flagged(PROBABILITY_COL, threshold)
    band_stats = scored.groupBy(*group_by, BAND).agg(
        F.count(PROBABILITY_COL).alias("launches"),
        F.count_if(failed).alias("failures"),
        (F.count_if(failed) / F.count("*")).alias("failure_rate"),
        F.avg(risk.failure_probability(PROBABILITY_COL)).alias(
            "mean_failure_probability"
        ),
        F.count_if(flagged).alias("flagged"),
        F.count_if(flagged & failed).alias("caught"),
    )
    # Drop unscored launches after aggregating, because filtering on the probability would score rows twice.
    return band_stats.filter(F.col("launches") > 0)
