"""Per-group evaluation metrics for predicted probabilities: ranking, error, thresholds and calibration.

Exact rank-based metrics use a *score table*: one row per distinct score, with cumulative counts
from ``ordering.with_running_aggregates``. Tied scores are aggregated before the shuffle, and no
group has to be sorted in a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.config import ID_COL, LABEL_COL, PROBABILITY_COL
from riskframe.functions.columns import integer_divide
from riskframe.functions.risk import FAILURE, SUCCESS, failure_probability
from riskframe.operators import ordering
from riskframe.operators.joins import lookup_join
from riskframe.sources.tables import stage

BINS = 10
_SKETCH_ACCURACY = 10_000
_SEARCH_STEPS = 10


@dataclass(frozen=True)
class Scored:
    """Predictions with a success probability ``score`` and a binary ``label``, grouped by the ``by`` columns."""

    rows: DataFrame
    by: Sequence[str] = ()
    score: str = PROBABILITY_COL
    label: str = LABEL_COL
    row_id: str = ID_COL

    def with_rows(self, df: DataFrame, *extra_group_cols: str) -> "Scored":
        return Scored(
            df, [*self.by, *extra_group_cols], self.score, self.label, self.row_id
        )

    def side_by_side(self, score_cols: Mapping[str, str], name_col: str) -> "Scored":
        """Unpivot score columns to evaluate them together, storing their names in the grouping column ``name_col``."""
        id_cols = [*self.by, self.label, self.row_id]
        unpivoted_df = self.rows.unpivot(
            id_cols,
            [F.col(column).alias(name) for name, column in score_cols.items()],
            name_col,
            "_score",
        )
        return Scored(
            unpivoted_df, [*self.by, name_col], "_score", self.label, self.row_id
        )

    def per_score(self, score: Column | None = None) -> DataFrame:
        """Count ``successes`` and ``failures`` per group and distinct ``score``."""
        score = F.col(self.score) if score is None else score
        return self.rows.groupBy(*self.by, score.alias("score")).agg(
            *self.class_counts()
        )

    def class_counts(self) -> list[Column]:
        label = F.col(self.label)
        return [
            F.count_if(label == 1).alias("successes"),
            F.count_if(label == 0).alias("failures"),
        ]


def usable_forecasts(forecasts: DataFrame, *extra_cols: str) -> Scored:
    """Return deduplicated forecasts with a valid probability and outcome, grouped by model."""
    valid_df = forecasts.filter(
        F.col("outcome").isin(0, 1) & F.col("p_success").between(0, 1)
    )
    distinct_df = valid_df.select(
        "forecast_id", "model_name", "p_success", "outcome", *extra_cols
    ).distinct()
    return Scored(distinct_df, ["model_name"], "p_success", "outcome", "forecast_id")


def _with_cumulative_counts(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add counts at lower scores (``_below``) and group totals (``_total``) for each class and for distinct scores."""
    aggregates = {}
    for name, value in (
        ("successes", "successes"),
        ("failures", "failures"),
        ("scores", F.lit(1)),
    ):
        aggregates[f"{name}_below"] = ordering.sum_before(value, *by)
        aggregates[f"{name}_total"] = ordering.sum_overall(value, *by)
    return ordering.with_running_aggregates(counts_df, ["score"], aggregates)


def _count_at_or_above(name: str) -> Column:
    return F.col(f"{name}_total") - F.col(f"{name}_below")


def _flagged_count() -> Column:
    return _count_at_or_above("successes") + _count_at_or_above("failures")


def _auc_contribution(positives_col: str, negatives_col: str) -> Column:
    """Return the fraction of all positive-negative pairs in which a positive at this score ranks higher."""
    concordant_pairs = F.col(positives_col) * (
        F.col(f"{negatives_col}_below") + F.col(negatives_col) / 2
    )
    return F.try_divide(
        concordant_pairs,
        F.col(f"{positives_col}_total").cast("double")
        * F.col(f"{negatives_col}_total"),
    )


def _squared_error() -> Column:
    return (
        F.col("successes") * (1 - F.col("score")) ** 2
        + F.col("failures") * F.col("score") ** 2
    )


def _row_count() -> Column:
    return F.col("successes") + F.col("failures")


def brier_score(scored: Scored) -> DataFrame:
    """Compute each group's Brier score and the baseline score from always predicting its base rate."""
    return scored.rows.groupBy(*scored.by).agg(
        F.avg((F.col(scored.score) - F.col(scored.label)) ** 2).alias("brier_score"),
        F.var_pop(scored.label).alias("base_rate_brier_score"),
    )


def compute_accuracy_metrics(scored: Scored) -> DataFrame:
    """Compute the row count, observed and predicted success rates, Brier score and ROC AUC per group.

    Tied pairs get half credit in the AUC, which is null if either class is absent.
    """
    scores_df = _with_cumulative_counts(scored.per_score(), scored.by)
    return scores_df.groupBy(*scored.by).agg(
        F.sum(_row_count()).alias("rows"),
        (F.sum("successes") / F.sum(_row_count())).alias("success_rate"),
        (F.sum(_row_count() * F.col("score")) / F.sum(_row_count())).alias(
            "mean_predicted_prob"
        ),
        (F.sum(_squared_error()) / F.sum(_row_count())).alias("brier_score"),
        F.sum(_auc_contribution("successes", "failures")).alias("roc_auc"),
    )


def compute_ranking_metrics(scored: Scored) -> DataFrame:
    """Compute row and failure counts, ROC AUC, Brier score and per-class average precision for each group."""
    # Rank each class separately: failures use 1 - score, where rounding can turn distinct scores into ties.
    scored_by_class = scored.with_rows(
        scored.rows.withColumn("_for_success", F.explode(F.lit([True, False]))),
        "_for_success",
    )
    for_success = F.col("_for_success")
    score = F.when(for_success, F.col(scored.score)).otherwise(
        failure_probability(scored.score)
    )
    scores_df = _with_cumulative_counts(
        scored_by_class.per_score(score), scored_by_class.by
    )

    def sum_for_class(value: Column, class_filter: Column = for_success) -> Column:
        return F.sum(F.when(class_filter, value))

    def average_precision(positives_col: str, class_filter: Column) -> Column:
        precision_sum = sum_for_class(
            F.col(positives_col)
            * (_count_at_or_above(positives_col) / _flagged_count()),
            class_filter,
        )
        return F.coalesce(
            F.try_divide(precision_sum, sum_for_class(F.col(positives_col))), F.lit(0.0)
        )

    return scores_df.groupBy(*scored.by).agg(
        sum_for_class(_row_count()).alias("rows"),
        sum_for_class(F.col("failures")).alias("failures"),
        sum_for_class(_auc_contribution("successes", "failures")).alias("roc_auc"),
        (sum_for_class(_squared_error()) / sum_for_class(_row_count())).alias(
            "brier_score"
        ),
        average_precision("successes", for_success).alias("ap_success"),
        average_precision("failures", ~for_success).alias("ap_failure"),
    )


def _compute_operating_points(scores_df: DataFrame) -> DataFrame:
    """Add classification metrics to a score table, using each failure probability as an inclusive threshold."""
    true_positives = _count_at_or_above("failures")
    failures = F.col("failures_total")
    return scores_df.withColumns(
        {
            "threshold": F.col("score"),
            "flagged": _flagged_count(),
            "caught": true_positives,
            "precision": true_positives / _flagged_count(),
            "recall": F.coalesce(F.try_divide(true_positives, failures), F.lit(1.0)),
            "f1": 2 * true_positives / (_flagged_count() + failures),
            "lift": F.try_divide(
                true_positives / _flagged_count(),
                failures / (failures + F.col("successes_total")),
            ),
        }
    )


def compute_operating_points(scored: Scored) -> DataFrame:
    """Return one operating point per group and distinct failure probability, for ``pr_curve`` and ``best_threshold``."""
    return _compute_operating_points(
        _with_cumulative_counts(
            scored.per_score(failure_probability(scored.score)), scored.by
        )
    )


def pr_curve(points_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the precision-recall curve for the failure class. Point 0 flags no rows; thresholds then descend."""
    point_no = _count_at_or_above("scores")
    start_values = {
        "point_no": 0,
        "threshold": None,
        "flagged": 0,
        "caught": 0,
        "precision": 1.0,
        "recall": 0.0,
    }
    point = F.struct(point_no.alias("point_no"), *list(start_values)[1:])
    start_point = F.struct(
        *(F.lit(value).alias(name) for name, value in start_values.items())
    )
    return points_df.select(
        *by,
        F.inline(
            F.when(point_no == 1, F.array(start_point, point)).otherwise(F.array(point))
        ),
    )


def _threshold_sort_key() -> Column:
    return F.struct("f1", -F.col("threshold"))


def best_threshold(points_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the threshold that maximises failure-class F1 per group, breaking ties by lowest threshold."""
    best_point = F.max_by(
        F.struct("threshold", "precision", "recall", "f1", "lift"),
        _threshold_sort_key(),
    )
    return points_df.groupBy(*by).agg(best_point.alias("best")).select(*by, "best.*")


def classification_report(scored: Scored, rules: Mapping[str, Column]) -> DataFrame:
    """Compute per-class and averaged precision, recall and F1 for each named failure prediction rule."""
    is_failure = F.col(scored.label) == 0

    def build_confusion_matrix(rule_name: str, predicted_failure: Column) -> Column:
        return F.struct(
            F.lit(rule_name).alias("rule"),
            F.count_if(is_failure & predicted_failure).alias("caught"),
            F.count_if(is_failure & ~predicted_failure).alias("missed"),
            F.count_if(~is_failure & predicted_failure).alias("false_alarms"),
            F.count_if(~is_failure & ~predicted_failure).alias("cleared"),
        )

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))

    def compute_class_metrics(
        true_positives: Column, false_negatives: Column, false_positives: Column
    ) -> dict[str, Column]:
        return {
            "precision": safe_divide(true_positives, true_positives + false_positives),
            "recall": safe_divide(true_positives, true_positives + false_negatives),
            "f1": safe_divide(
                2 * true_positives,
                2 * true_positives + false_negatives + false_positives,
            ),
        }

    tp, fn, fp, tn = map(F.col, ("caught", "missed", "false_alarms", "cleared"))
    failure_metrics = compute_class_metrics(tp, fn, fp)
    success_metrics = compute_class_metrics(tn, fp, fn)
    failures, successes = tp + fn, tn + fp
    row_count = failures + successes

    def build_report_row(
        name: str, failure_weight: Column | float, support: Column
    ) -> Column:
        weighted_metrics = (
            (
                failure_weight * failure_metrics[key]
                + (1 - failure_weight) * success_metrics[key]
            ).alias(key)
            for key in failure_metrics
        )
        return F.struct(
            F.lit(name).alias("line"), *weighted_metrics, support.alias("support")
        )

    report_rows = F.array(
        build_report_row(FAILURE, 1.0, failures),
        build_report_row(SUCCESS, 0.0, successes),
        build_report_row("macro avg", 0.5, row_count),
        build_report_row("weighted avg", safe_divide(failures, row_count), row_count),
    )
    confusion_df = scored.rows.groupBy(*scored.by).agg(
        F.inline(F.array(*(build_confusion_matrix(*rule) for rule in rules.items())))
    )
    return confusion_df.select(
        *scored.by,
        "rule",
        F.inline(report_rows),
        safe_divide(tp + tn, row_count).alias("accuracy"),
    )


def calibration_curve(scored: Scored, bins: int = BINS) -> DataFrame:
    """Compute predicted and observed success rates in exact quantile bins; equal scores share a bin.

    Edge ``k`` of ``n`` sorted scores lies at position ``(n - 1) * k / bins``. A score is above that edge
    exactly when the number of lower-scored rows exceeds this position, so its bin can be derived from
    its rank using integer arithmetic.
    """
    rows_below = F.col("successes_below") + F.col("failures_below")
    last_index = F.col("successes_total") + F.col("failures_total") - 1
    bin_index = (
        F.when(rows_below > 0, integer_divide(bins * rows_below - 1, last_index))
        .otherwise(0)
        .cast("int")
    )
    scores_df = _with_cumulative_counts(scored.per_score(), scored.by)
    return scores_df.groupBy(*scored.by, bin_index.alias("bin")).agg(
        F.sum(_row_count()).alias("rows"),
        (F.sum(_row_count() * F.col("score")) / F.sum(_row_count())).alias(
            "mean_predicted_prob"
        ),
        (F.sum("successes") / F.sum(_row_count())).alias("fraction_of_positives"),
        (F.sum(_squared_error()) / F.sum(_row_count())).alias("brier_score"),
    )


def calibration_report(curve_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarise each group's calibration curve with its unweighted mean absolute error across bins and Brier score."""
    return curve_df.groupBy(*by).agg(
        F.count("*").cast("int").alias("bins"),
        F.avg(
            F.abs(F.col("mean_predicted_prob") - F.col("fraction_of_positives"))
        ).alias("mean_calibration_error"),
        (F.sum(F.col("rows") * F.col("brier_score")) / F.sum("rows")).alias(
            "brier_score"
        ),
    )


def _with_quantile_edges(
    scored: Scored, values: Column, quantiles: Sequence[float]
) -> DataFrame:
    """Add an ``edges`` column holding the approximate quantiles of ``values`` for each row's group."""
    df = stage(scored.rows)
    edges = F.approx_percentile(
        values,
        F.from_json(F.lit(str(list(quantiles))), "array<double>"),
        _SKETCH_ACCURACY,
    )
    if not scored.by:
        return df.withColumn("edges", df.agg(edges).scalar())
    return lookup_join(
        df, df.groupBy(*scored.by).agg(edges.alias("edges")), scored.by, scored.row_id
    )


def approx_calibration_curve(scored: Scored, bins: int = BINS) -> DataFrame:
    """Compute a calibration curve with bin edges from a quantile sketch to avoid a sort."""
    score = F.col(scored.score)
    df = _with_quantile_edges(scored, score, [edge / bins for edge in range(1, bins)])
    binned_df = df.withColumn(
        "bin",
        sum((F.get("edges", edge) < score).cast("int") for edge in range(bins - 1)),
    )
    return binned_df.groupBy(*scored.by, "bin").agg(
        F.min(F.get("edges", F.col("bin") - 1)).alias("lower_edge"),
        F.min(F.get("edges", "bin")).alias("upper_edge"),
        F.count("*").alias("rows"),
        F.avg(score).alias("mean_predicted_prob"),
        F.avg(scored.label).alias("fraction_of_positives"),
    )


def approx_ranking_figures(scored: Scored) -> DataFrame:
    """Estimate ROC AUC and the best threshold from a histogram of about 2,000 bins per group.

    Bin edges are quantiles of the failure rows' scores, and each edge value has its own bin. At most about
    0.1% of the failures lie between adjacent edges, which bounds the error of both estimates regardless
    of the score distribution. The F1 of the returned threshold is exact.
    """
    num_edges = 2**_SEARCH_STEPS - 1
    # The negated score gives the same order as the failure probability, without the rounding error.
    negated_score = -F.col(scored.score)
    failure_prob = failure_probability(scored.score)
    df = _with_quantile_edges(
        scored,
        F.when(F.col(scored.label) == 0, negated_score),
        [edge / (num_edges - 1) for edge in range(num_edges)],
    )
    edges_below = F.col("passed")
    df = df.withColumn("passed", F.lit(0))
    for step in (2**power for power in reversed(range(_SEARCH_STEPS))):
        df = df.withColumn(
            "passed",
            edges_below
            + F.when(
                F.get("edges", edges_below + step - 1) < negated_score, step
            ).otherwise(0),
        )
    lower_edge = F.get("edges", edges_below - 1)
    upper_edge = F.get("edges", edges_below)
    bin_key = F.struct(
        edges_below,
        upper_edge == negated_score,
        1 + lower_edge == failure_prob,
        1 + upper_edge == failure_prob,
    ).alias("cell")
    histogram_df = df.groupBy(*scored.by, bin_key).agg(
        *scored.class_counts(),
        F.min(negated_score).alias("doubt"),
        F.min(failure_prob).alias("score"),
        F.max(failure_prob).alias("top"),
    )

    group_window = Window.partitionBy(*scored.by)
    ordered_window = group_window.orderBy("doubt")
    for name in ("successes", "failures"):
        histogram_df = histogram_df.withColumns(
            {
                f"{name}_below": F.sum(name).over(ordered_window) - F.col(name),
                f"{name}_total": F.sum(name).over(group_window),
            }
        )
    is_valid_threshold = (F.col("failures_total") > 0) & (
        F.lag("top", default=-1.0).over(ordered_window) < F.col("score")
    )
    points_df = _compute_operating_points(histogram_df).withColumn(
        "is_cut", is_valid_threshold
    )
    metrics_df = points_df.groupBy(*scored.by).agg(
        F.sum(_row_count()).alias("rows"),
        F.sum("failures").alias("failures"),
        F.sum(_auc_contribution("failures", "successes")).alias("roc_auc"),
        F.max_by(
            F.struct("threshold", "f1"), F.when(F.col("is_cut"), _threshold_sort_key())
        ).alias("best"),
    )
    return metrics_df.select("*", "best.*").drop("best")
