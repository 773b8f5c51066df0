"""Shapley contributions of the model inputs to each row's success probability.

Values are estimated by permutation sampling (Strumbelj and Kononenko, 2014). Each sample (a *walk*) starts
from a background row and substitutes the explained row's inputs in permutation order. An input's
contribution is the mean change in score caused by its substitution. Each permutation is also evaluated
in reverse (antithetic sampling), which makes the estimate exact up to pairwise interactions. All rows use
the same seeded permutations, so results are reproducible, and a row's contributions always sum to its
score minus the mean background score.
"""

import functools
import math
import random
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.config import ID_COL, MODEL_INPUTS, PROBABILITY_COL, SEED
from riskframe.functions import risk
from riskframe.ml.tree_model import TreeModel
from riskframe.operators.ordering import top_k
from riskframe.operators.splits import sample_n
from riskframe.sources.tables import require_columns

CONTRIBUTIONS_COL = "contributions"
BACKGROUND_ROWS = 50
MAX_BACKGROUND_ROWS = 10_000
# Minimum total permutations, rounded up so that every background row gets the same number.
MIN_PERMUTATIONS = 100


def sample_background(
    features_df: DataFrame, size: int = BACKGROUND_ROWS, row_id: str = ID_COL
) -> DataFrame:
    """Return a deterministic sample of rows to use as the baseline for explanations."""
    return sample_n(features_df.select(row_id, *MODEL_INPUTS), size, row_id)


class Explainer:
    """Estimates Shapley values for a model's scores against a small background dataset."""

    def __init__(
        self,
        model: Transformer,
        background_df: DataFrame,
        min_permutations: int = MIN_PERMUTATIONS,
        seed: int = SEED,
    ) -> None:
        self.model = model
        self.min_walks = min_permutations
        self.seed = seed
        self.spark = background_df.sparkSession
        self.background = (
            background_df.select(*MODEL_INPUTS).limit(MAX_BACKGROUND_ROWS + 1).toArrow()
        )
        if len(self.background) > MAX_BACKGROUND_ROWS:
            raise ValueError(
                f"A background may have at most {MAX_BACKGROUND_ROWS} rows"
            )

    @functools.cached_property
    def base_value(self) -> float | None:
        """The mean score over the background dataset."""
        scored_df = self.model.transform(
            self.spark.createDataFrame(self.background).coalesce(1)
        )
        return scored_df.agg(F.avg(PROBABILITY_COL)).first()[0]

    def explain(self, df: DataFrame, row_id: str = ID_COL) -> DataFrame:
        """Add ``contributions``: an array with one Shapley value per model input, in input order."""
        require_columns(df, MODEL_INPUTS, "The table to explain")
        if not len(self.background):
            return df.withColumn(
                CONTRIBUTIONS_COL,
                F.array_repeat(F.lit(None).cast("double"), len(MODEL_INPUTS)),
            )
        if isinstance(self.model, TreeModel):
            return df.withColumn(CONTRIBUTIONS_COL, self._walk_in_batches(df))
        return df.join(self._walk_as_rows(df, row_id), row_id)

    def _walks(self, num_inputs: int) -> Iterator[tuple[int, list[int]]]:
        """Yield (background row index, permutation) pairs, rotating permutations so inputs cover all positions."""
        background_size = len(self.background)
        rng = random.Random(self.seed)
        permutation = list(range(num_inputs))
        for pair_idx in range(
            background_size * math.ceil(self.min_walks / (2 * background_size))
        ):
            permutation = (
                rng.sample(permutation, num_inputs)
                if pair_idx % max(num_inputs, 1) == 0
                else permutation[1:] + permutation[:1]
            )
            yield pair_idx % background_size, permutation
            yield pair_idx % background_size, permutation[::-1]

    def _walk_in_batches(self, df: DataFrame) -> Column:
        """Compute contributions for a tree model in Arrow batches.

        Each substitution is one bitwise AND of leaf masks, so permutations are never materialized as rows.
        """
        masks = self.model.masks
        used_inputs = self.model.inputs
        num_inputs = len(MODEL_INPUTS)
        background_bins = masks.bins(
            [self.background[name].combine_chunks() for name in used_inputs],
            len(self.background),
        )
        background_indices, permutations = zip(*self._walks(len(used_inputs)))
        input_indices = [MODEL_INPUTS.index(name) for name in used_inputs]

        @F.arrow_udf("array<double>")
        def contributions(*columns: pa.Array) -> pa.Array:
            shap_values = np.zeros((len(columns[0]), num_inputs))
            bins = masks.bins(columns[1:], len(shap_values))
            shap_values[:, input_indices] = masks.contributions(
                bins, background_bins[:, background_indices], permutations
            )
            offsets = np.arange(len(shap_values) + 1, dtype=np.int32) * num_inputs
            return pa.ListArray.from_arrays(
                offsets, pa.array(shap_values.ravel(), from_pandas=True)
            )

        return contributions(*self.model.arguments())

    def _walk_as_rows(self, df: DataFrame, row_id: str) -> DataFrame:
        """Compute contributions for any other model by scoring one row per permutation step.

        The steps are generated, scored and aggregated within the task that holds the explained row.
        """
        num_inputs = len(MODEL_INPUTS)
        background_indices, permutations = zip(*self._walks(num_inputs))
        swapped_at = pa.array(
            [
                [permutation.index(idx) + 1 for idx in range(num_inputs)]
                for permutation in permutations
            ]
        )
        samples_table = (
            self.background.select(MODEL_INPUTS)
            .take(list(background_indices))
            .append_column("swapped_at", swapped_at)
        )
        samples = (
            self.spark.createDataFrame(samples_table)
            .agg(F.sort_array(F.collect_list(F.struct("*"))))
            .scalar()
        )

        steps_df = df.select(row_id, *MODEL_INPUTS, samples.alias("walks")).withColumn(
            "walk", F.explode("walks")
        )
        steps_df = steps_df.withColumn(
            "step", F.explode(F.sequence(F.lit(0), F.lit(num_inputs)))
        )
        sample, step = F.col("walk"), F.col("step")
        swap_steps = [sample["swapped_at"][idx] for idx in range(num_inputs)]
        perturbed_inputs = {
            name: F.when(swap_step <= step, F.col(name)).otherwise(sample[name])
            for name, swap_step in zip(MODEL_INPUTS, swap_steps)
        }

        def mean_score_at(target_step: Column) -> Column:
            return F.avg(F.when(step == target_step, F.col(PROBABILITY_COL)))

        shap_values = F.array(
            *(
                mean_score_at(swap_step) - mean_score_at(swap_step - 1)
                for swap_step in swap_steps
            )
        )
        return (
            self.model.transform(steps_df.withColumns(perturbed_inputs))
            .groupBy(row_id)
            .agg(shap_values.alias(CONTRIBUTIONS_COL))
        )


def input_labels(labels_df: DataFrame) -> list[str]:
    """Return the display label of each model input, in input order, falling back to the input name."""
    label_rows = (
        labels_df.where(F.col("feature").isin(*MODEL_INPUTS))
        .select("feature", "label")
        .take(len(MODEL_INPUTS))
    )
    return [dict(label_rows).get(name, name) for name in MODEL_INPUTS]


def _lookup_by_input_index(values: Sequence[str]) -> Column:
    return F.get(F.lit(list(values)), "input_no")


def explode_contributions(
    explained_df: DataFrame, *keep_cols: Column | str
) -> DataFrame:
    """Explode each row into one row per model input, with ``input_no``, ``feature`` and ``shap_value``."""
    # An inner explode would make Spark check for an empty array first, computing the contributions twice.
    exploded_df = explained_df.select(
        *keep_cols,
        F.posexplode_outer(CONTRIBUTIONS_COL).alias("input_no", "shap_value"),
    )
    return exploded_df.withColumn("feature", _lookup_by_input_index(MODEL_INPUTS))


def _input_description_columns(labels: Sequence[str]) -> list[Column]:
    """Return columns for the name, display label and string value of the input at ``input_no``."""
    values = (
        F.when(F.col("input_no") == idx, F.col(name).cast("string"))
        for idx, name in enumerate(MODEL_INPUTS)
    )
    return [
        _lookup_by_input_index(MODEL_INPUTS).alias("feature"),
        _lookup_by_input_index(labels).alias("label"),
        F.coalesce(*values, F.lit("null")).alias("value"),
    ]


def explode_labelled_inputs(
    df: DataFrame, labels: Sequence[str], *keep_cols: str
) -> DataFrame:
    """Explode each row into one row per model input, with its display label and string value."""
    exploded_df = df.withColumn(
        "input_no", F.explode(F.lit(list(range(len(MODEL_INPUTS)))))
    )
    return exploded_df.select(*keep_cols, *_input_description_columns(labels))


def get_top_k_inputs(
    explained_df: DataFrame, labels: Sequence[str], k: int, *keep_cols: str
) -> DataFrame:
    """Return each row's top ``k`` inputs by absolute ``shap_value``, without a shuffle. Ties keep input order."""

    def build_sort_struct(idx: int) -> Column:
        value = F.get(CONTRIBUTIONS_COL, idx)
        return F.struct(
            (-F.abs(value)).alias("order"),
            F.lit(idx).alias("input_no"),
            value.alias("shap_value"),
        )

    top_inputs = F.slice(
        F.sort_array(F.array(*map(build_sort_struct, range(len(MODEL_INPUTS))))), 1, k
    )
    reasons_df = explained_df.select(
        "*", F.posexplode(top_inputs).alias("place", "reason")
    ).select("*", "reason.*")
    return reasons_df.select(
        *keep_cols,
        (F.col("place") + 1).alias("rank"),
        *_input_description_columns(labels),
        "shap_value",
    )


def top_reasons(
    explained_df: DataFrame, labels: Sequence[str], k: int, *keep_cols: str
) -> DataFrame:
    """Format ``get_top_k_inputs`` for display: round to four decimals and add a direction and a description."""
    reasons_df = get_top_k_inputs(explained_df, labels, k, *keep_cols).withColumns(
        {
            "shap_value": risk.round_half_even("shap_value", 4),
            "direction": risk.direction("shap_value"),
        }
    )
    return reasons_df.withColumn(
        "plain_language", risk.format_reason("label", "value", "direction")
    )


def _mean_per_input(
    explained_df: DataFrame,
    labels: Sequence[str],
    transform: Callable[[Column], Column],
) -> DataFrame:
    means = F.array(
        *(
            F.avg(transform(F.get(CONTRIBUTIONS_COL, idx)))
            for idx in range(len(MODEL_INPUTS))
        )
    )
    summary_df = explained_df.agg(
        F.count("*").alias("rows"), means.alias("means")
    ).where(F.col("rows") > 0)
    exploded_df = summary_df.select(
        "rows", F.posexplode("means").alias("input_no", "mean")
    )
    return exploded_df.withColumns(
        {
            "feature": _lookup_by_input_index(MODEL_INPUTS),
            "label": _lookup_by_input_index(labels),
        }
    )


def global_importance(explained_df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Rank all inputs by mean absolute contribution."""
    means_df = _mean_per_input(explained_df, labels, F.abs)
    return top_k(means_df, [F.desc("mean"), "input_no"], len(MODEL_INPUTS)).select(
        "feature",
        "label",
        F.col("rows").alias("launches"),
        F.col("mean").alias("mean_abs_shap"),
        "rank",
    )


def failure_factors(
    explained_failures_df: DataFrame, labels: Sequence[str], k: int = 8
) -> DataFrame:
    """Return the ``k`` inputs with the lowest mean signed contribution."""
    means_df = _mean_per_input(explained_failures_df, labels, lambda value: value)
    return top_k(means_df, ["mean", "input_no"], k).select(
        "rank",
        "feature",
        "label",
        F.col("rows").alias("failures"),
        F.col("mean").alias("mean_shap_on_failures"),
    )
