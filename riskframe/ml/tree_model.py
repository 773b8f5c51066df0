"""Tree ensemble model that averages calibrated forests, persisted as a leaves table and a knots table."""

import bisect
import functools
import itertools
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.config import CATEGORICAL_INPUTS, MODEL_INPUTS, PROBABILITY_COL
from riskframe.ml.leaf_masks import LeafMasks
from riskframe.ml.leaves import UNCALIBRATED, Condition, Knots, Leaf, Sigmoid
from riskframe.session import in_parallel
from riskframe.sources import schemas, storage, tables

LEAVES_TABLE = "model_leaves.parquet"
KNOTS_TABLE = "model_knots.parquet"
_SLOTS_TABLE = "model_slots.parquet"
_MEMBERS_FILE = "members.json"
# The model is serialized to every task, so each of its tables has a row limit. Forests with more knots
# than this are trained, stored and applied as a ``CalibratedAverage``, which keeps its knots in a DataFrame.
MAX_MODEL_ROWS = 200_000


class TooManyKnots(ValueError):
    """Raised when there are too many calibration knots to send to every task."""


class Encoding(NamedTuple):
    """One-hot slots and medians used to train an ensemble member; its split conditions already reflect them."""

    slots: DataFrame
    medians: dict[str, float]


class TreeModel(Transformer):
    """Adds ``success_probability`` to a batch or streaming DataFrame containing the model inputs.

    A leaf matches when all its conditions are true; a malformed condition is false. An ensemble member's
    raw score is the mean value of its matching leaves, which is then calibrated with its knots or sigmoid.
    The probability is the mean over members with a calibrator and a matching leaf, or null if there are none.

    Rows are scored in Arrow batches. With nested CASE expressions, even 200 leaves generate a method
    too large for the JVM to compile, which runs several times slower.
    """

    model_type = "RandomForest"

    def __init__(
        self,
        leaves: Sequence[Leaf],
        knots: Mapping[int, Knots],
        encodings: Mapping[int, Encoding] | None = None,
        sigmoids: Mapping[int, Sigmoid] | None = None,
    ) -> None:
        super().__init__()
        self.leaves = list(leaves)
        self.knots = {
            member: sorted(set(points)) for member, points in knots.items() if points
        }
        self.encodings = dict(encodings or {})
        self.sigmoids = dict(sigmoids or {})

    @property
    def calibration(self) -> str:
        if self.sigmoids:
            return "sigmoid"
        return (
            "none"
            if all(points == list(UNCALIBRATED) for points in self.knots.values())
            else "isotonic"
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "TreeModel":
        readers = [
            lambda: read_leaves(spark, model_dir),
            lambda: read_knots(spark, model_dir).take(MAX_MODEL_ROWS + 1),
        ]
        leaves, knot_rows = in_parallel(spark, readers)
        if len(knot_rows) > MAX_MODEL_ROWS:
            raise TooManyKnots(
                f"The knots in {model_dir} have to stay a table; use load_model"
            )
        if not storage.exists(spark, storage.join(model_dir, _MEMBERS_FILE)):
            return cls(leaves, group_knots_by_member(knot_rows))
        metadata = storage.read_json(spark, storage.join(model_dir, _MEMBERS_FILE))
        sigmoids = {
            int(member): Sigmoid(*params)
            for member, params in metadata["sigmoids"].items()
        }
        return cls(
            leaves,
            group_knots_by_member(knot_rows),
            _load_encodings(spark, model_dir, metadata["medians"]),
            sigmoids,
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        def write_rows(name: str, schema: StructType, rows: list[tuple]) -> None:
            table = pa.Table.from_struct_array(
                pa.array(rows, pa.struct(to_arrow_schema(schema)))
            )
            tables.write_table(
                spark.createDataFrame(table, schema).coalesce(1),
                storage.join(model_dir, name),
            )

        write_rows(
            LEAVES_TABLE,
            schemas.MODEL_LEAVES,
            [(leaf_id, *leaf) for leaf_id, leaf in enumerate(self.leaves)],
        )
        write_rows(
            KNOTS_TABLE,
            schemas.MODEL_KNOTS,
            [
                (member, *point)
                for member, points in self.knots.items()
                for point in points
            ],
        )
        if self.encodings:
            slot_dfs = (
                encoding.slots.withColumn("member_no", F.lit(member))
                for member, encoding in self.encodings.items()
            )
            tables.write_table(
                functools.reduce(DataFrame.unionByName, slot_dfs),
                storage.join(model_dir, _SLOTS_TABLE),
            )
        medians = {
            member: encoding.medians for member, encoding in self.encodings.items()
        }
        storage.write_json(
            spark,
            storage.join(model_dir, _MEMBERS_FILE),
            {"medians": medians, "sigmoids": self.sigmoids},
        )

    @functools.cached_property
    def inputs(self) -> list[str]:
        """The model inputs used by at least one split condition, in input order."""
        used_features = {
            condition.feature for leaf in self.leaves for condition in leaf.tests
        }
        return [name for name in MODEL_INPUTS if name in used_features]

    @functools.cached_property
    def members(self) -> dict[int, list[list[Leaf]]]:
        """The trees of each member with a calibrator, excluding leaves that reference an unknown input."""
        members = defaultdict(lambda: defaultdict(list))
        calibrated_members = {*self.knots, *self.sigmoids}
        for leaf in self.leaves:
            if leaf.member_no in calibrated_members and all(
                condition.feature in MODEL_INPUTS for condition in leaf.tests
            ):
                members[leaf.member_no][leaf.tree_no].append(leaf)
        return {member: list(trees.values()) for member, trees in members.items()}

    @functools.cached_property
    def masks(self) -> LeafMasks:
        return _build_leaf_masks(self.members, self.knots | self.sigmoids, self.inputs)

    def arguments(self) -> list[Column]:
        """Return the UDF arguments for ``masks``: a literal that provides the batch length, then the inputs."""
        return [F.lit(True), *map(F.col, self.inputs)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        tables.require_columns(dataset, MODEL_INPUTS, "The table to score")
        masks = self.masks

        @F.arrow_udf("double")
        def success_probability(*columns: pa.Array) -> pa.Array:
            return pa.array(
                masks.scores(masks.bins(columns[1:], len(columns[0]))), from_pandas=True
            )

        return dataset.withColumn(
            PROBABILITY_COL, success_probability(*self.arguments())
        )


def read_leaves(spark: SparkSession, model_dir: str) -> list[Leaf]:
    leaves_df = _read_model_table(spark, model_dir, LEAVES_TABLE, schemas.MODEL_LEAVES)
    rows = tables.collect_at_most(
        leaves_df, MAX_MODEL_ROWS, f"The table of leaves in {model_dir}"
    )
    return [
        Leaf(
            member,
            tree,
            tuple(Condition(*(condition or (None, None))) for condition in conditions),
            value,
        )
        for _, member, tree, conditions, value in sorted(
            rows, key=lambda row: row.leaf_id
        )
    ]


def read_knots(spark: SparkSession, model_dir: str) -> DataFrame:
    return _read_model_table(spark, model_dir, KNOTS_TABLE, schemas.MODEL_KNOTS)


def _read_model_table(
    spark: SparkSession, model_dir: str, name: str, schema: StructType
) -> DataFrame:
    if not storage.exists(spark, storage.join(model_dir, name)):
        raise FileNotFoundError(
            f"There is no model in {model_dir}: {name} is missing; train one first"
        )
    return tables.read_table(spark, storage.join(model_dir, name), schema)


def group_knots_by_member(rows: Iterable[tuple[int, float, float]]) -> dict[int, Knots]:
    knots = defaultdict(list)
    for member, *point in rows:
        knots[member].append(tuple(point))
    return knots


def _load_encodings(
    spark: SparkSession, model_dir: str, medians: Mapping[str, dict]
) -> dict[int, Encoding]:
    if not medians:
        return {}
    slots_df = tables.read_table(
        spark, storage.join(model_dir, _SLOTS_TABLE), schemas.MODEL_SLOTS
    )
    return {
        int(member): Encoding(
            slots_df.where(F.col("member_no") == int(member)).drop("member_no"),
            member_medians,
        )
        for member, member_medians in medians.items()
    }


def _make_calibration_fn(
    calibration: Knots | Sigmoid,
) -> Callable[[np.ndarray], np.ndarray]:
    if isinstance(calibration, Sigmoid):
        slope, intercept = calibration
        return lambda scores: np.exp(-np.logaddexp(0, -(slope * scores + intercept)))
    knot_x, knot_y = np.array(calibration, dtype=float).T.copy()
    return lambda scores: np.interp(scores, knot_x, knot_y)


def _failing_bins(condition: Condition, split_points: list) -> np.ndarray:
    """Return the indices of the feature bins for which the condition is false."""
    bins = np.arange(len(split_points) + 1)
    if condition.operand is not None:
        negated_op = {
            "<=": np.greater,
            ">": np.less_equal,
            "=": np.not_equal,
            "!=": np.equal,
        }[condition.op]
        bins = bins[
            negated_op(bins, bisect.bisect_left(split_points, condition.operand))
        ]
    return bins if condition.if_null else np.append(bins, len(split_points) + 1)


def _build_leaf_masks(
    members: Mapping[int, list[list[Leaf]]],
    calibrators: Mapping[int, Knots | Sigmoid],
    inputs: list[str],
) -> LeafMasks:
    """Build bitmasks with one bit per leaf, where each word holds leaves from a single tree."""
    words, member_spans = [], []
    for member, trees in members.items():
        start = len(words)
        words += [word for tree in trees for word in itertools.batched(tree, 64)]
        member_spans.append(
            (slice(start, len(words)), _make_calibration_fn(calibrators[member]))
        )
    word_dtype = np.min_scalar_type(2 ** max(map(len, words), default=1) - 1)
    all_leaves_mask = np.array(
        [2 ** len(word) - 1 for word in words], dtype=word_dtype
    ).reshape(-1, 1)

    conditions = {
        condition for word in words for leaf in word for condition in leaf.tests
    }
    split_points = {
        name: sorted(
            {condition.operand for condition in conditions if condition.feature == name}
            - {None}
        )
        for name in inputs
    }
    failing_bins = {
        condition: _failing_bins(condition, split_points[condition.feature])
        for condition in conditions
    }
    bin_masks = {
        name: all_leaves_mask.repeat(len(split_points[name]) + 2, axis=1)
        for name in inputs
    }
    leaf_values = np.zeros((len(words), 8 * word_dtype.itemsize + 1))
    for word_idx, word in enumerate(words):
        leaf_values[word_idx, : len(word)] = [leaf.leaf_value for leaf in word]
        condition_masks = defaultdict(int)
        for bit, leaf in enumerate(word):
            for condition in leaf.tests:
                condition_masks[condition] |= 1 << bit
        for condition, mask in condition_masks.items():
            bin_masks[condition.feature][
                word_idx, failing_bins[condition]
            ] &= ~word_dtype.type(mask)

    typed_splits = [
        points if name in CATEGORICAL_INPUTS else np.array(points, dtype=float)
        for name, points in split_points.items()
    ]
    return LeafMasks(
        typed_splits,
        list(bin_masks.values()),
        all_leaves_mask,
        leaf_values,
        member_spans,
    )
