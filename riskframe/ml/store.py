"""Save and load models of any supported type."""

from typing import get_args

from pyspark.sql import SparkSession

from riskframe.ml.calibrated import CalibratedAverage
from riskframe.ml.models import BoostedModel, LinearModel
from riskframe.ml.tree_model import TooManyKnots, TreeModel, read_knots, read_leaves
from riskframe.sources import storage

Model = TreeModel | LinearModel | BoostedModel | CalibratedAverage

_MODEL_TYPE_FILE = "model.json"
_MODEL_TYPES = {model_cls.__name__: model_cls for model_cls in get_args(Model)}


def save_model(spark: SparkSession, model: Model, folder: str) -> None:
    """Save the model with its encodings and calibrators, overwriting any existing model in ``folder``."""
    metadata_path = storage.join(folder, _MODEL_TYPE_FILE)
    storage.write_json(spark, metadata_path, {"kind": None})
    model.save(spark, folder)
    storage.write_json(spark, metadata_path, {"kind": type(model).__name__})


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load the model in ``folder``. Without a metadata file, assume a forest stored as leaf and knot tables."""
    metadata_path = storage.join(folder, _MODEL_TYPE_FILE)
    class_name = (
        storage.read_json(spark, metadata_path)["kind"]
        if storage.exists(spark, metadata_path)
        else TreeModel.__name__
    )
    if class_name not in _MODEL_TYPES:
        raise FileNotFoundError(f"The model in {folder} is unfinished; save it again")
    try:
        return _MODEL_TYPES[class_name].load(spark, folder)
    except TooManyKnots:
        return CalibratedAverage.of_forests(
            read_leaves(spark, folder), read_knots(spark, folder)
        )
