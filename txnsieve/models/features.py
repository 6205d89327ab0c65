"""Transaction feature vectors: the amount in slot 0, followed by a one-hot block per categorical field.

A vector is fully described by its amount and one label index per field, so scoring works on those
four columns and never materialises the vector.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnsieve.functions.expressions import (
    array_literal,
    doubles_sql,
    expand_struct_once,
    deterministic_uniform,
)
from txnsieve.schemas import CATEGORY_FIELDS
from txnsieve.sources.literal import create_dataframe

# Models store their full vocabulary, so a field above this cardinality cannot be treated as categorical.
MAX_LABELS = 1_000_000
# Vocabularies up to this size use an array search, most frequent label first; larger ones use a join.
MAX_SEARCHED_LABELS = 1024


class NoTrainingData(ValueError):
    """Raised when there are no rows to fit a model on."""


@dataclass(frozen=True)
class Scaler:
    """Standardises amounts to z-scores. The default parameters leave amounts unchanged."""

    mean: float = 0.0
    deviation: float = 1.0

    @classmethod
    def fit(cls, df: DataFrame) -> "Scaler":
        """Fit the mean and population standard deviation of finite amounts. A constant amount scales to exactly 0."""
        mean, stddev, min_amount, max_amount = df.agg(
            *(f("amount") for f in (F.avg, F.stddev_pop, F.min, F.max))
        ).first()
        return (
            cls(float(min_amount or 0.0))
            if min_amount == max_amount or not stddev
            else cls(float(mean), stddev)
        )

    def z(self) -> Column:
        """Return the z-score of ``amount``."""
        return (F.col("amount").cast("double") - self.mean) / self.deviation


def is_held_out(key: str = "row_no", share: float = 0.2, seed: int = 42) -> Column:
    """Return whether a row is in the test set. The random split depends only on the row's key and the seed."""
    return deterministic_uniform(seed, key) < share


def explode_field_labels(fields: Sequence[str] = CATEGORY_FIELDS) -> Column:
    """Return an expression that unpivots ``fields`` into rows of ``field_name`` and ``label``."""
    stack_args = ", ".join(f"'{field}', {field}" for field in fields)
    return F.expr(f"stack({len(fields)}, {stack_args}) AS (field_name, label)")


def count_labels(
    df: DataFrame, fields: Sequence[str] = CATEGORY_FIELDS, weight: str | None = None
) -> DataFrame:
    """Count the non-null labels of all fields in one scan, returning ``field_name``, ``label`` and ``n_rows``."""
    labels_df = df.select(
        explode_field_labels(fields),
        (F.col(weight) if weight else F.lit(1)).alias("weight"),
    )
    return (
        labels_df.filter(F.col("label").isNotNull())
        .groupBy("field_name", "label")
        .agg(F.sum("weight").alias("n_rows"))
    )


def index_labels(df: DataFrame, fields: Sequence[str] = CATEGORY_FIELDS) -> DataFrame:
    """Return :func:`count_labels` with a zero-based ``label_index`` per field, by descending frequency, then label."""
    window = Window.partitionBy("field_name").orderBy(F.desc("n_rows"), "label")
    return count_labels(df, fields).withColumn(
        "label_index", F.row_number().over(window) - 1
    )


@dataclass(frozen=True)
class FeatureSpace:
    """The vocabulary of each categorical field in slot order, and the amount scaler."""

    labels: dict[str, list[str]]
    scaler: Scaler = Scaler()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        fields: Sequence[str] = CATEGORY_FIELDS,
        *,
        weight: str | None = None,
        scaler: Scaler = Scaler(),
    ) -> "FeatureSpace":
        """Build each field's vocabulary, in the same order as :func:`index_labels`."""
        counts = count_labels(df, fields, weight).limit(MAX_LABELS + 1).collect()
        if len(counts) > MAX_LABELS:
            raise ValueError(
                f"{', '.join(fields)} have more than {MAX_LABELS} labels, too many for 0/1 slots"
            )
        counts.sort(key=lambda row: (-row.n_rows, row.label))
        return cls(
            {
                field: [row.label for row in counts if row.field_name == field]
                for field in fields
            },
            scaler,
        )

    @property
    def size(self) -> int:
        """The length of a feature vector."""
        return 1 + sum(len(labels) for labels in self.labels.values())

    @property
    def blocks(self) -> dict[str, slice]:
        """The slice of the feature vector that holds each field's one-hot block."""
        offsets = np.cumsum([1, *map(len, self.labels.values())]).tolist()
        return {
            field: slice(start, end)
            for field, start, end in zip(self.labels, offsets, offsets[1:])
        }

    @property
    def columns(self) -> list[str]:
        """The columns that :meth:`encode` adds."""
        return ["x", *(f"{field}_index" for field in self.labels)]

    def slot_names(self) -> list[tuple[str, str | None]]:
        """Return the ``(field, label)`` pair for each slot."""
        return [
            ("amount", None),
            *(
                (field, label)
                for field, labels in self.labels.items()
                for label in labels
            ),
        ]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``x``, the scaled amount, and ``<field>_index``. Null and unseen labels get index ``len(labels)``."""
        feature_cols = [self.scaler.z().alias("x")]
        for field, labels in self.labels.items():
            if len(labels) <= MAX_SEARCHED_LABELS:
                position = F.array_position(
                    array_literal(labels, "string"), F.col(field)
                )
            else:
                label_positions = zip(labels, range(1, len(labels) + 1))
                lookup_df = create_dataframe(
                    df.sparkSession,
                    label_positions,
                    f"{field} string, _{field}_place int",
                )
                df = df.join(lookup_df, field, "left")
                position = F.col(f"_{field}_place")
            index = F.pmod(
                F.coalesce(position, F.lit(0)).cast("int") - 1, len(labels) + 1
            )
            feature_cols.append(index.alias(f"{field}_index"))
        return df.select("*", expand_struct_once(F.struct(*feature_cols))).drop(
            *(f"_{field}_place" for field in self.labels)
        )

    def points(self, df: DataFrame) -> DataFrame:
        """Return only the encoded columns, with a ``weight`` of 1 per row."""
        return self.encode(df).select(*self.columns, F.lit(1).alias("weight"))

    def folded_points(self, df: DataFrame) -> DataFrame:
        """Return deduplicated :meth:`points` with their row counts as ``weight``. Speeds up multi-pass algorithms."""
        return self.encode(df).groupBy(*self.columns).agg(F.count("*").alias("weight"))

    def slot_sql(self, field: str) -> str:
        """Return the SQL expression for :meth:`slot`."""
        return f"IF({field}_index < {len(self.labels[field])}, {field}_index + {self.blocks[field].start}, NULL)"

    def slot(self, field: str) -> Column:
        """Return the vector index of an encoded row's label for ``field``, or null if the label is null or unseen."""
        return F.expr(self.slot_sql(field))

    def slots(self) -> list[Column]:
        """Return each field's :meth:`slot` as ``<field>_slot``, replacing null with the vector length."""
        return [
            F.coalesce(self.slot(field), F.lit(self.size)).alias(f"{field}_slot")
            for field in self.labels
        ]

    def squared_distance(self, point: Sequence[float]) -> Column:
        """Return the squared Euclidean distance from an encoded row to ``point``.

        A one-hot block's contribution depends only on the row's label, so it is precomputed per label and looked up.
        """
        point = np.asarray(point, dtype=float)
        # Codegen would inline a scalar literal. An array lookup keeps the generated code identical for every
        # point, so k-means iterations reuse a class that the JVM has already optimised.
        terms = [f"pow(x - {doubles_sql([point[0]] * 2)}[int(isnan(x))], 2)"]
        for field, block in self.blocks.items():
            squares = point[block] ** 2
            label_contributions = (
                np.maximum(squares.sum() - squares, 0) + (1 - point[block]) ** 2
            )
            terms.append(
                f"{doubles_sql([*label_contributions, squares.sum()])}[{field}_index]"
            )
        return F.expr(" + ".join(terms))

    def assemble(self, encoded_df: DataFrame) -> DataFrame:
        """Add a sparse ``features`` vector to encoded rows, for MLlib estimators and evaluators."""
        fields = [field for field, labels in self.labels.items() if labels]
        index_cols = [f"{field}_index" for field in fields]
        one_hot_cols = [f"{field}_block" for field in fields]
        for field, index_col in zip(fields, index_cols):
            # Declaring the cardinality in the metadata saves the encoder a pass over the data.
            nominal_attr = {"type": "nominal", "num_vals": len(self.labels[field]) + 1}
            encoded_df = encoded_df.withMetadata(index_col, {"ml_attr": nominal_attr})
        if fields:
            encoded_df = (
                OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols)
                .fit(encoded_df)
                .transform(encoded_df)
            )
        return (
            VectorAssembler(inputCols=["x", *one_hot_cols], outputCol="features")
            .transform(encoded_df)
            .drop(*one_hot_cols)
        )
