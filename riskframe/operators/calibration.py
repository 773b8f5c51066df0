"""Per-group probability calibration with isotonic regression and Platt scaling."""

import itertools
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import integer_divide
from riskframe.functions.risk import round_half_even
from riskframe.operators import metrics, ordering, splits
from riskframe.operators.joins import fits_broadcast, lookup_join
from riskframe.operators.metrics import Scored
from riskframe.sources.tables import stage, staged_row_count

# Pickle this module by value so executors can run the pooling code without the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CALIBRATED = "calibrated_probability"

# Maximum number of blocks a task merges at a time. Must be at least two.
MAX_MERGE_BLOCKS = 1_000_000
# Maximum number of knots to send to every task. Above this, interpolation uses a sort-merge on score.
MAX_SHIPPED_KNOTS = 200_000

_MAX_NEWTON_STEPS = 100
# Convergence tolerance. Newton's method converges quadratically, so a step this small leaves an error near 1e-10.
_LAST_STEP = 1e-5


def _find_pool_starts(
    groups: np.ndarray, rows: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Merge adjacent sorted blocks until each group's success rates strictly increase; return pool start indices."""
    starts, prev_num_pools = np.arange(len(rows)), np.inf
    # Vectorized merging of non-increasing runs is fast while it removes many blocks. A stack pass merges the rest.
    while len(starts) < 0.9 * prev_num_pools:
        rates = successes / rows
        prev_num_pools = len(starts)
        run_starts = np.flatnonzero(
            (np.diff(rates, prepend=-1) > 0) | (np.diff(groups, prepend=-1) != 0)
        )
        starts, groups = starts[run_starts], groups[run_starts]
        rows, successes = np.add.reduceat(rows, run_starts), np.add.reduceat(
            successes, run_starts
        )
    pools: list[tuple[int, int, int, int]] = []
    for start, group, row_count, success_count in zip(
        *(values.tolist() for values in (starts, groups, rows, successes))
    ):
        while (
            pools
            and pools[-1][1] == group
            and pools[-1][3] * row_count >= success_count * pools[-1][2]
        ):
            start, _, prev_rows, prev_successes = pools.pop()
            row_count = row_count + prev_rows
            success_count = success_count + prev_successes
        pools.append((start, group, row_count, success_count))
    return np.array([pool[0] for pool in pools], dtype=np.int64)


def _pooler(by: list[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def pool_blocks(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.assign(group=pdf.groupby(by, dropna=False).ngroup()).sort_values(
            ["group", "low"]
        )
        groups, rows, successes, high = (
            pdf[name].to_numpy() for name in ("group", "rows", "successes", "high")
        )
        starts = _find_pool_starts(groups, rows, successes)
        return pdf.iloc[starts][[*by, "low"]].assign(
            high=np.maximum.reduceat(high, starts),
            rows=np.add.reduceat(rows, starts),
            successes=np.add.reduceat(successes, starts),
        )

    return pool_blocks


def fit_isotonic(scored: Scored) -> DataFrame:
    """Fit a least-squares isotonic regression per group and return its knots ``(knot_x, knot_y)``.

    The pool adjacent violators algorithm (PAVA) gives the same fit in any merge order, so blocks are
    first pooled within each range partition, and the remaining blocks are merged in bounded chunks.
    """
    by = [*scored.by, "_all"]
    pool_blocks = _pooler(by)

    def pool_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(pool_blocks, batches)

    score = F.col("score")
    row_count = F.col("successes") + F.col("failures")
    blocks_df = scored.per_score().select(
        *scored.by,
        F.lit(0).alias("_all"),
        score.alias("low"),
        score.alias("high"),
        row_count.alias("rows"),
        "successes",
    )
    partitioned_df = blocks_df.repartitionByRange(
        *scored.by, "low"
    ).sortWithinPartitions(*scored.by, "low")
    pooled_df = _pool_adjacent_blocks(
        stage(partitioned_df.mapInPandas(pool_batches, blocks_df.schema)), by
    )
    endpoints = F.explode(F.array_distinct(F.array("low", "high")))
    return pooled_df.select(
        *scored.by,
        endpoints.alias("knot_x"),
        (F.col("successes") / F.col("rows")).alias("knot_y"),
    )


def _pool_adjacent_blocks(blocks_df: DataFrame, by: list[str]) -> DataFrame:
    """Pool adjacent blocks in chunks, offsetting the boundaries by half a chunk on alternate passes.

    After two consecutive passes with no merges, every block has been compared with its neighbours.
    """
    offsets = itertools.cycle((0, MAX_MERGE_BLOCKS // 2))
    unchanged_passes = 0
    while staged_row_count(blocks_df) > MAX_MERGE_BLOCKS:
        chunk_id = integer_divide(F.col("position") + next(offsets), MAX_MERGE_BLOCKS)
        chunks = (
            ordering.with_position(blocks_df, ["low"], by)
            .withColumn("_stretch", chunk_id)
            .groupBy(*by, "_stretch")
        )
        prev_count = staged_row_count(blocks_df)
        blocks_df = stage(chunks.applyInPandas(_pooler(by), blocks_df.schema))
        unchanged_passes = (
            unchanged_passes + 1 if staged_row_count(blocks_df) == prev_count else 0
        )
        if unchanged_passes == 2:
            return blocks_df
    return blocks_df.groupBy(*by).applyInPandas(_pooler(by), blocks_df.schema)


def apply_knots(scored: Scored, knots: DataFrame) -> DataFrame:
    """Add ``calibrated_probability`` by linear interpolation between the group's knots, clamped at the endpoints."""
    knots = stage(knots)
    if staged_row_count(knots) <= MAX_SHIPPED_KNOTS:
        return scored.rows.withColumn(
            CALIBRATED, _interpolate_with_broadcast(scored, knots)
        )
    return _interpolate_with_sort_merge(scored, knots)


def _interpolate_with_broadcast(scored: Scored, knots: DataFrame) -> Column:
    group_key = F.to_json(F.struct(*scored.by))
    knots_pdf = (
        knots.select(group_key.alias("group"), "knot_x", "knot_y")
        .toArrow()
        .to_pandas()
        .sort_values("knot_x")
    )
    knots_by_group = {
        key: (pdf["knot_x"].to_numpy(), pdf["knot_y"].to_numpy())
        for key, pdf in knots_pdf.groupby("group")
    }

    @F.pandas_udf("double")
    def calibrate(groups: pd.Series, scores: pd.Series) -> pd.Series:
        raw_scores = scores.to_numpy()
        calibrated_scores = np.full(len(scores), np.nan)
        for key, indices in groups.groupby(groups).indices.items():
            if key in knots_by_group:
                calibrated_scores[indices] = np.interp(
                    raw_scores[indices], *knots_by_group[key]
                )
        return pd.Series(calibrated_scores)

    return calibrate(group_key, scored.score)


def _interpolate_with_sort_merge(scored: Scored, knots: DataFrame) -> DataFrame:
    """Interpolate by sorting the knots and rows together by score.

    The calibration curve is non-decreasing, so running maxima identify each row's segment.
    """
    by, score = list(scored.by), F.col(scored.score)
    next_knot_aggs = {
        "_x1": ordering.min_before("knot_x", *by),
        "_y1": ordering.min_before("knot_y", *by),
    }
    knots = ordering.with_running_aggregates(
        knots.withColumn("_descending", -F.col("knot_x")),
        ["_descending"],
        next_knot_aggs,
    )
    endpoints = {
        "_x0": F.col("knot_x"),
        "_y0": F.col("knot_y"),
        "_x1": F.coalesce("_x1", "knot_x"),
        "_y1": F.coalesce("_y1", "knot_y"),
    }
    segments_df = knots.withColumns(
        {scored.score: F.col("knot_x"), **endpoints}
    ).select(*by, scored.score, *endpoints)
    # The ID only spreads tied scores across range partitions and sorts rows after the knots, whose ID is null.
    indexed_df = scored.rows.withColumn("_row", F.monotonically_increasing_id())
    window_aggs = {name: ordering.max_before(name, *by) for name in endpoints}
    window_aggs["_lowest"] = ordering.WindowAggregate(
        F.min, "_y0", tuple(by), whole=True
    )
    combined_df = indexed_df.unionByName(segments_df, allowMissingColumns=True)
    matched_df = ordering.with_running_aggregates(
        combined_df, [scored.score, "_row"], window_aggs
    ).dropna(subset="_row")
    x0, y0, x1, y1 = map(F.col, endpoints)
    interpolated = F.coalesce(
        F.try_divide(y1 - y0, x1 - x0) * (score - x0) + y0, y0, "_lowest"
    )
    return matched_df.select(
        *scored.rows.columns, F.when(score.isNotNull(), interpolated).alias(CALIBRATED)
    )


def evaluate_on_holdout(scored: Scored, time: str) -> DataFrame:
    """Fit isotonic regression on each group's earlier rows and compare raw and calibrated scores on the holdout."""
    split_df = stage(splits.time_split(scored.rows, [time, scored.row_id], scored.by))
    knots = fit_isotonic(scored.with_rows(split_df.where(splits.is_training())))
    holdout_df = apply_knots(
        scored.with_rows(
            split_df.where(~splits.is_training() & (F.col("row_count") > 1))
        ),
        knots,
    )
    # Round so that floating-point error from the interpolation does not break ties.
    holdout_df = holdout_df.withColumn(CALIBRATED, round_half_even(CALIBRATED, 9))
    holdout_scored = scored.with_rows(holdout_df, "row_count")
    metrics_df = metrics.compute_accuracy_metrics(
        holdout_scored.side_by_side(
            {"raw": scored.score, "calibrated": CALIBRATED}, "kind"
        )
    )
    return metrics_df.groupBy(*scored.by).agg(
        F.max(F.col("row_count") - F.col("rows")).alias("fit_rows"),
        F.max("rows").alias("test_rows"),
        *(
            F.max(F.when(F.col("kind") == kind, F.col(metric_col))).alias(
                f"{prefix}_{kind}"
            )
            for prefix, metric_col in (("auc", "roc_auc"), ("brier", "brier_score"))
            for kind in ("raw", "calibrated")
        ),
    )


def sigmoid_probability(score: Column) -> Column:
    """Return the calibrated probability for ``score``. Rows must be joined to their ``fit_sigmoid`` parameters."""
    return 1 / (1 + F.exp(-_log_odds(score)))


def _scale_score(score: Column) -> Column:
    return (score - F.col("centre")) / F.col("width")


def _log_odds(score: Column) -> Column:
    return F.col("slope") * _scale_score(score) + F.col("intercept")


def fit_sigmoid(scored: Scored) -> DataFrame:
    """Fit a sigmoid per group to smoothed targets, as in Platt (1999). Requires a grouping column.

    Each Newton iteration updates all groups in a single aggregation over the distinct scores.
    """
    by = list(scored.by)
    score_counts_df = stage(scored.per_score())
    params_df = stage(_init_sigmoid_params(score_counts_df, by))
    # The parameter table's size is constant, so check only once whether it can be broadcast.
    can_broadcast = fits_broadcast(params_df)
    update_params = _newton_step(params_df.columns)
    for _ in range(_MAX_NEWTON_STEPS):
        if can_broadcast:
            params_df = score_counts_df.sparkSession.createDataFrame(
                update_params(
                    score_counts_df.join(F.broadcast(params_df), by)
                ).toArrow()
            )
        else:
            params_df = stage(
                update_params(lookup_join(score_counts_df, params_df, by, "score"))
            )
        if params_df.where(
            F.greatest(F.abs("slope_step"), F.abs("intercept_step")) > _LAST_STEP
        ).isEmpty():
            return params_df.select(*scored.by, "centre", "width", "slope", "intercept")
    raise ArithmeticError(
        f"The sigmoid fit did not converge in {_MAX_NEWTON_STEPS} steps"
    )


def apply_sigmoid(scored: Scored, params_df: DataFrame) -> DataFrame:
    """Add ``calibrated_probability`` using each group's fitted sigmoid."""
    joined_df = lookup_join(scored.rows, params_df, scored.by, scored.row_id)
    return joined_df.select(
        *scored.rows.columns, sigmoid_probability(F.col(scored.score)).alias(CALIBRATED)
    )


def _init_sigmoid_params(score_counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Initialize each group's parameters to the best intercept-only fit."""
    successes = F.sum("successes")
    failures = F.sum("failures")
    success_target = (successes + 1) / (successes + 2)
    failure_target = 1 / (failures + 2)
    mean_target = (successes * success_target + failures * failure_target) / (
        successes + failures
    )
    return score_counts_df.groupBy(*by).agg(
        success_target.alias("success_target"),
        failure_target.alias("failure_target"),
        F.avg("score").alias("centre"),
        F.coalesce(
            F.nullif(F.max("score") - F.min("score"), F.lit(0.0)), F.lit(1.0)
        ).alias("width"),
        F.log(mean_target / (1 - mean_target)).alias("intercept"),
        *(F.lit(0.0).alias(name) for name in ("slope", "slope_step", "intercept_step")),
        F.lit(float("inf")).alias("best_loss"),
    )


def _newton_step(state_cols: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Build an update that takes a Newton step if the loss improved, or else backtracks by half the last step."""
    x = _scale_score(F.col("score"))
    z = _log_odds(F.col("score"))
    p = sigmoid_probability(F.col("score"))
    row_count = F.col("successes") + F.col("failures")
    target = F.col("successes") * F.col("success_target") + F.col("failures") * F.col(
        "failure_target"
    )
    residual = target - row_count * p
    weight = row_count * (p * (1 - p) + 1e-12)
    terms = {
        "loss": row_count * (F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))))
        - target * z,
        "r": residual,
        "rx": residual * x,
        "w": weight,
        "wx": weight * x,
        "wxx": weight * x * x,
    }
    sums = [F.sum(term).alias(name) for name, term in terms.items()]

    loss, r, rx, w, wx, wxx = map(F.col, terms)
    slope_step = F.coalesce(
        F.try_divide(w * rx - wx * r, w * wxx - wx * wx), F.lit(0.0)
    )
    improved = loss <= F.col("best_loss") * (1 + 1e-10)
    updates = {"best_loss": F.least(loss, "best_loss")}
    for name, step in (("slope", slope_step), ("intercept", (r - wx * slope_step) / w)):
        half_step = F.col(f"{name}_step") / 2
        updates[name] = F.col(name) + F.when(improved, step).otherwise(-half_step)
        updates[f"{name}_step"] = F.when(improved, step).otherwise(half_step)
    return (
        lambda df: df.groupBy(*state_cols)
        .agg(*sums)
        .withColumns(updates)
        .select(*state_cols)
    )
