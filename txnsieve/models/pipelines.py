"""Import models saved as Spark ML pipelines."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.feature import OneHotEncoderModel, StringIndexerModel, VectorAssembler
from pyspark.sql import SparkSession

from txnsieve.models.features import FeatureSpace
from txnsieve.models.kmeans import ClusterModel
from txnsieve.schemas import MEMBER_NAMES

FIELD_OF_COLUMN = {
    column: field
    for field, member in MEMBER_NAMES.items()
    for column in (field, member)
}


def import_kmeans_pipeline(spark: SparkSession, path: str) -> ClusterModel:
    """Load a saved pipeline as a :class:`ClusterModel` with the same labels, centres and cluster numbers.

    The pipeline must index categorical columns (keeping unseen labels), one-hot encode them, assemble them after the
    amount and end in a k-means stage. Its files are not modified. The model has no threshold until it is calibrated.
    """
    *feature_stages, kmeans_model = (
        PipelineModel.read().session(spark).load(path).stages
    )
    indexed_cols, encoded_cols, assembler_cols = {}, {}, []
    for stage in feature_stages:
        if isinstance(stage, StringIndexerModel):
            for (source, target), labels in zip(
                _input_output_columns(stage), stage.labelsArray
            ):
                indexed_cols[target] = (FIELD_OF_COLUMN.get(source), list(labels))
        elif isinstance(stage, OneHotEncoderModel):
            encoded_cols |= {
                target: indexed_cols[source]
                for source, target in _input_output_columns(stage)
                if source in indexed_cols
            }
        elif isinstance(stage, VectorAssembler):
            assembler_cols = stage.getInputCols()
        else:
            raise ValueError(
                f"the pipeline at {path} has a {type(stage).__name__}, which cannot be imported"
            )

    if not isinstance(kmeans_model, KMeansModel) or [
        FIELD_OF_COLUMN.get(name) for name in assembler_cols[:1]
    ] != ["amount"]:
        raise ValueError(
            f"the pipeline at {path} is not k-means on the amount followed by categories"
        )
    space = FeatureSpace(
        dict(encoded_cols.get(name, (None, [])) for name in assembler_cols[1:])
    )
    centres = [centre.tolist() for centre in kmeans_model.clusterCenters()]
    if None in space.labels or len(centres[0]) != space.size:
        raise ValueError(
            f"the pipeline at {path} does not give each label of a transaction field one slot"
        )
    return ClusterModel(space, centres)


def _input_output_columns(
    stage: StringIndexerModel | OneHotEncoderModel,
) -> list[tuple[str, str]]:
    if stage.isSet("inputCols"):
        return list(zip(stage.getInputCols(), stage.getOutputCols()))
    return [(stage.getInputCol(), stage.getOutputCol())]
