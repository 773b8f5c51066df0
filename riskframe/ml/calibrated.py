"""Cross-validated probability calibration for any estimator, following Zadrozny and Elkan (2002)."""

import functools
from collections.abc import Mapping, Sequence
from typing import Literal, get_args

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.config import (
    ID_COL,
    LABEL_COL,
    MODEL_INPUTS,
    PROBABILITY_COL,
    TIME_ORDER_COLS,
)
from riskframe.ml.leaves import UNCALIBRATED, Leaf, Sigmoid
from riskframe.ml.models import BoostedModel, LinearModel
from riskframe.ml.tree_model import (
    KNOTS_TABLE,
    MAX_MODEL_ROWS,
    TreeModel,
    group_knots_by_member,
    read_knots,
)
from riskframe.operators import calibration, splits
from riskframe.operators.metrics import Scored
from riskframe.session import in_parallel
from riskframe.sources import storage
from riskframe.sources.tables import stage, staged_row_count, write_table

CalibrationMethod = Literal["isotonic", "sigmoid"]
EnsembleMember = TreeModel | LinearModel | BoostedModel

_MEMBER_COL = "member_no"


class CrossCalibrated(Estimator):
    """For each fold, fits ``learner`` on the other folds and a calibrator on the entire held-out fold.

    The fitted model averages the calibrated scores. Rows are assigned to folds in ``order_by`` order,
    and up to ``parallelism`` folds are trained concurrently.
    """

    def __init__(
        self,
        learner: Estimator,
        method: CalibrationMethod = "isotonic",
        folds: int = splits.FOLDS,
        parallelism: int = 5,
        order_by: Sequence[str] = TIME_ORDER_COLS,
    ) -> None:
        super().__init__()
        if method not in get_args(CalibrationMethod):
            raise ValueError(
                f"The calibration method must be one of {', '.join(get_args(CalibrationMethod))}, not {method!r}"
            )
        self.learner = learner
        self.method = method
        self.folds = folds
        self.parallelism = parallelism
        self.order_by = order_by

    def _fit(self, dataset: DataFrame) -> "TreeModel | CalibratedAverage":
        input_df = dataset.select(
            *dict.fromkeys((ID_COL, *self.order_by, LABEL_COL, *MODEL_INPUTS))
        )
        folds_df = stage(
            splits.with_stratified_fold(input_df, self.folds, order_by=self.order_by)
        )
        fold_filters = [F.col("fold") == fold for fold in range(self.folds)]
        fit_tasks = (
            functools.partial(self.learner.fit, folds_df.filter(~in_fold))
            for in_fold in fold_filters
        )
        members = in_parallel(dataset.sparkSession, fit_tasks, self.parallelism)

        holdout_dfs = (
            member.transform(folds_df.filter(in_fold))
            for member, in_fold in zip(members, fold_filters)
        )
        scores = Scored(
            functools.reduce(DataFrame.unionByName, holdout_dfs).withColumnRenamed(
                "fold", _MEMBER_COL
            ),
            [_MEMBER_COL],
        )
        if self.method == "isotonic":
            return CalibratedAverage(
                members, knots=stage(calibration.fit_isotonic(scores))
            ).simplified()
        return CalibratedAverage(members, sigmoids=_fit_sigmoids(scores)).simplified()


class CalibratedAverage(Transformer):
    """Averages the members' scores, each calibrated by the knots or sigmoid keyed by its index in ``members``.

    The number of knots grows with the data, so they stay in a DataFrame of ``member_no``, ``knot_x`` and ``knot_y``.
    Members without a calibrator are excluded from the average.
    """

    _FILE = "average.json"

    def __init__(
        self,
        members: Sequence[EnsembleMember],
        knots: DataFrame | None = None,
        sigmoids: Mapping[int, Sigmoid] | None = None,
    ) -> None:
        super().__init__()
        self.members = list(members)
        self.knots = knots
        self.sigmoids = dict(sigmoids or {})
        self.model_type = members[0].model_type
        self.calibration = "sigmoid" if knots is None else "isotonic"

    def simplified(self) -> "TreeModel | CalibratedAverage":
        """Merge the ensemble into one ``TreeModel`` if possible, since that is faster to score and explain."""
        if not isinstance(self.members[0], TreeModel):
            return self
        if (
            self.knots is not None
            and staged_row_count(stage(self.knots)) > MAX_MODEL_ROWS
        ):
            return self
        knots = group_knots_by_member(
            [] if self.knots is None else self.knots.collect()
        )
        forests = dict(enumerate(self.members))
        leaves = [
            leaf._replace(member_no=member_no)
            for member_no, forest in forests.items()
            for leaf in forest.leaves
        ]
        encodings = {
            member_no: encoding
            for member_no, forest in forests.items()
            for encoding in forest.encodings.values()
        }
        return TreeModel(leaves, knots, encodings, self.sigmoids)

    def save(self, spark: SparkSession, folder: str) -> None:
        paths = _member_folders(folder, len(self.members))
        in_parallel(
            spark,
            [
                functools.partial(model.save, spark, path)
                for model, path in zip(self.members, paths)
            ],
        )
        if self.knots is not None:
            write_table(self.knots, storage.join(folder, KNOTS_TABLE))
        metadata = {
            "members": len(self.members),
            "model_type": self.model_type,
            "sigmoids": self.sigmoids,
        }
        storage.write_json(spark, storage.join(folder, self._FILE), metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CalibratedAverage":
        metadata = storage.read_json(spark, storage.join(folder, cls._FILE))
        (model_cls,) = (
            candidate
            for candidate in get_args(EnsembleMember)
            if candidate.model_type == metadata["model_type"]
        )
        paths = _member_folders(folder, metadata["members"])
        members = in_parallel(
            spark, [functools.partial(model_cls.load, spark, path) for path in paths]
        )
        if metadata["sigmoids"]:
            return cls(
                members,
                sigmoids={
                    int(member_no): Sigmoid(*params)
                    for member_no, params in metadata["sigmoids"].items()
                },
            )
        return cls(members, read_knots(spark, folder))

    @classmethod
    def of_forests(
        cls, leaves: Sequence[Leaf], knots: DataFrame
    ) -> "CalibratedAverage":
        """Build an ensemble from the leaves and knots of a ``TreeModel``, renumbering its members from 0."""
        member_nos = sorted({leaf.member_no for leaf in leaves})
        forests = [
            TreeModel(
                [leaf for leaf in leaves if leaf.member_no == n], {n: UNCALIBRATED}
            )
            for n in member_nos
        ]
        member_index = (
            F.array_position(F.lit(member_nos), F.col(_MEMBER_COL)) - 1
        ).cast("int")
        return cls(forests, stage(knots.withColumn(_MEMBER_COL, member_index)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = dataset
        score_cols = [f"_score_{member_no}" for member_no in range(len(self.members))]
        for member_no, (model, name) in enumerate(zip(self.members, score_cols)):
            scored_df = self._calibrate(
                model.transform(scored_df), member_no
            ).withColumnRenamed(calibration.CALIBRATED, name)
        num_scores = sum(F.col(name).isNotNull().cast("int") for name in score_cols)
        return scored_df.withColumn(
            PROBABILITY_COL,
            F.try_divide(sum(map(F.zeroifnull, score_cols)), num_scores),
        ).drop(*score_cols)

    def _calibrate(self, scored_df: DataFrame, member_no: int) -> DataFrame:
        if self.knots is not None:
            member_scores = Scored(
                scored_df.withColumn(_MEMBER_COL, F.lit(member_no)), [_MEMBER_COL]
            )
            return calibration.apply_knots(member_scores, self.knots).drop(_MEMBER_COL)
        slope, intercept = (
            F.lit(value).cast("double")
            for value in self.sigmoids.get(member_no, (None, None))
        )
        return scored_df.withColumn(
            calibration.CALIBRATED,
            1 / (1 + F.exp(-(slope * F.col(PROBABILITY_COL) + intercept))),
        )


def _member_folders(folder: str, members: int) -> list[str]:
    return [storage.join(folder, f"member-{member_no}") for member_no in range(members)]


def _fit_sigmoids(scores: Scored) -> dict[int, Sigmoid]:
    return {
        row[_MEMBER_COL]: Sigmoid(
            row.slope / row.width, row.intercept - row.slope * row.centre / row.width
        )
        for row in calibration.fit_sigmoid(scores).collect()
    }
