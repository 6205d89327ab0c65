"""Saving and loading models.

A model path is a directory of versioned JSON files, each a complete model with its preprocessing and threshold.
Loading reads the latest version. Overwriting adds a new version, so a detector that starts during a save sees
either the old model or the new one, and earlier versions stay available for audits.
"""

from dataclasses import asdict, fields, is_dataclass
from typing import Any

from pyspark.sql import Row, SparkSession

from txnsieve import files
from txnsieve.models.autoencoder import AmountAutoencoder
from txnsieve.models.features import FeatureSpace, Scaler
from txnsieve.models.kmeans import ClusterModel
from txnsieve.models.linear import LinearModel
from txnsieve.models.logistic import FraudClassifier
from txnsieve.models.pipelines import import_kmeans_pipeline
from txnsieve.models.wide_autoencoder import WideAutoencoder

Model = (
    ClusterModel | LinearModel | AmountAutoencoder | WideAutoencoder | FraudClassifier
)

MODEL_TYPES = {
    "kmeans": ClusterModel,
    "linear": LinearModel,
    "amount_autoencoder": AmountAutoencoder,
    "wide_autoencoder": WideAutoencoder,
    "fraud_classifier": FraudClassifier,
}


def require_new_path(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` already exists."""
    if files.exists(spark, path):
        raise FileExistsError(
            f"{path} exists; choose another model path or ask to overwrite"
        )


def save_model(
    spark: SparkSession, model: Model, path: str, *, overwrite: bool = False
) -> None:
    """Save ``model`` as the latest version at ``path``. Raise if the path exists, unless ``overwrite`` is set."""
    if not overwrite:
        require_new_path(spark, path)
    model_type = next(
        name
        for name, model_class in MODEL_TYPES.items()
        if isinstance(model, model_class)
    )
    version = max(_versions(spark, path), default=0) + 1
    files.write_json(
        spark,
        _version_path(path, version),
        {"kind": model_type, "model": asdict(model)},
    )


def load_model(spark: SparkSession, path: str) -> Model:
    """Load the latest model at ``path``, falling back to the k-means model of a Spark ML pipeline saved there."""
    versions = _versions(spark, path)
    if not versions and files.exists(spark, f"{path}/stages"):
        return import_kmeans_pipeline(spark, path)
    if not versions:
        raise FileNotFoundError(f"no model is saved at {path}")
    document = files.read_json(spark, _version_path(path, max(versions)))
    return _from_dict(MODEL_TYPES[document["kind"]], document["model"])


def _versions(spark: SparkSession, path: str) -> list[int]:
    return [
        int(name.removeprefix("model-").removesuffix(".json"))
        for name in files.list_names(spark, path, "model-")
    ]


def _version_path(path: str, version: int) -> str:
    return f"{path}/model-{version:06d}.json"


def _from_dict(target_type: Any, value: Any) -> Any:
    if not is_dataclass(target_type):
        return value
    return target_type(
        **{
            field.name: _from_dict(field.type, value[field.name])
            for field in fields(target_type)
        }
    )


def kmeans_from_row(row: Row) -> ClusterModel:
    """Build a model from a row of a ``kmeans_models`` table."""
    labels = {
        "merchant": row.merchants,
        "txn_type": row.txn_types,
        "txn_location": row.txn_locations,
    }
    return ClusterModel(FeatureSpace(labels), row.centres, model_id=row.model_id)


def autoencoder_from_row(row: Row) -> AmountAutoencoder:
    """Build a model from a row of an ``autoencoder_models`` table."""
    weights = (row.in_weights, row.in_biases, row.out_weights, row.out_bias)
    return AmountAutoencoder(
        Scaler(row.amount_mean, row.amount_deviation), *weights, model_id=row.model_id
    )
