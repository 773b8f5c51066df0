"""Fitted linear and gradient-boosted models. Each adds ``success_probability`` and can be saved and loaded."""

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.config import PROBABILITY_COL
from riskframe.ml.encoding import NUMBERS, VECTOR, NarrowEncoding
from riskframe.sources import storage

# Clamp inputs to this magnitude, because infinite terms with opposite signs would sum to NaN.
_MAX_INPUT_MAGNITUDE = 1e150


class LinearModel(Transformer):
    """Logistic regression on the encoded inputs. Each category's coefficient is stored as its effect in the encoding."""

    model_type, calibration = "LogisticRegression", "none"
    _FILE = "coefficients.json"

    def __init__(
        self, encoding: NarrowEncoding, coefficients: Sequence[float], intercept: float
    ) -> None:
        super().__init__()
        self.encoding = encoding
        self.coefficients = list(coefficients)
        self.intercept = intercept

    def save(self, spark: SparkSession, folder: str) -> None:
        self.encoding.save(spark, folder)
        params = {"coefficients": self.coefficients, "intercept": self.intercept}
        storage.write_json(spark, storage.join(folder, self._FILE), params)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LinearModel":
        return cls(
            NarrowEncoding.load(spark, folder),
            **storage.read_json(spark, storage.join(folder, cls._FILE))
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = (
            F.greatest(
                F.lit(-_MAX_INPUT_MAGNITUDE),
                F.least(F.col(NUMBERS)[i], F.lit(_MAX_INPUT_MAGNITUDE)),
            )
            * coefficient
            for i, coefficient in enumerate(self.coefficients)
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
        return (
            self.encoding.with_numbers(dataset)
            .withColumn(PROBABILITY_COL, probability)
            .drop(NUMBERS)
        )


class BoostedModel(Transformer):
    """An MLlib gradient-boosted tree model bundled with the feature encoding used to train it."""

    model_type, calibration = "GradientBoosting", "none"
    _FILE = "trees.json"

    def __init__(self, encoding: NarrowEncoding, trees: GBTClassificationModel) -> None:
        super().__init__()
        self.encoding, self.trees = encoding, trees

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model. MLlib deletes before overwriting, so the trees go in a subfolder named after their UID."""
        self.encoding.save(spark, folder)
        if not storage.exists(spark, storage.join(folder, self.trees.uid)):
            self.trees.save(storage.join(folder, self.trees.uid))
        storage.write_json(
            spark, storage.join(folder, self._FILE), {"folder": self.trees.uid}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BoostedModel":
        trees_path = storage.join(
            folder, storage.read_json(spark, storage.join(folder, cls._FILE))["folder"]
        )
        return cls(
            NarrowEncoding.load(spark, folder), GBTClassificationModel.load(trees_path)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features_df = self.encoding.with_numbers(dataset).withColumn(
            VECTOR, array_to_vector(F.col(NUMBERS))
        )
        passthrough_cols = [name for name in dataset.columns if name != PROBABILITY_COL]
        return self.trees.transform(features_df).select(
            *passthrough_cols, vector_to_array("probability")[1].alias(PROBABILITY_COL)
        )
