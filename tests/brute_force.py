"""Brute-force reference implementations of the model computations, using dense vectors and pairwise distances."""

import numpy as np
import pandas as pd

from txnsieve.schemas import CATEGORY_FIELDS
from txnsieve.sources.tables import get_table_path


def read_finite_history(data_dir: str) -> pd.DataFrame:
    df = pd.read_parquet(get_table_path(data_dir, "txn_history"))
    return df[np.isfinite(df.amount)].sort_values("row_no", ignore_index=True)


def load_kmeans_models(data_dir: str) -> list[tuple[dict[str, list[str]], np.ndarray]]:
    """Return the category labels and centroids of each saved model, oldest first."""
    models = pd.read_parquet(get_table_path(data_dir, "kmeans_models")).sort_values(
        "model_id"
    )
    return [
        (
            dict(
                zip(
                    CATEGORY_FIELDS,
                    (model.merchants, model.txn_types, model.txn_locations),
                )
            ),
            np.stack(model.centres),
        )
        for model in models.itertuples()
    ]


def labels_by_frequency(df: pd.DataFrame) -> dict[str, list[str]]:
    counts = {field: df[field].value_counts().items() for field in CATEGORY_FIELDS}
    return {
        field: [label for _, label in sorted((-n, label) for label, n in pairs)]
        for field, pairs in counts.items()
    }


def z_scores(amounts: pd.Series) -> np.ndarray:
    return ((amounts - amounts.mean()) / amounts.std(ddof=0)).to_numpy()


def feature_vectors(
    df: pd.DataFrame,
    labels: dict[str, list[str]] | None = None,
    *,
    scaled: bool = False
) -> np.ndarray:
    labels = labels or labels_by_frequency(df)
    indicators = [
        df[field] == label
        for field, field_labels in labels.items()
        for label in field_labels
    ]
    return np.column_stack(
        [z_scores(df.amount) if scaled else df.amount, *indicators]
    ).astype(float)


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [((points - other) ** 2).sum(axis=1) for other in other_points]
    )


def within_cluster_sum_of_squares(points: np.ndarray, clusters: np.ndarray) -> float:
    """Return the sum of squared distances from each point to its cluster mean."""
    return sum(
        points[clusters == label].var(axis=0).sum() * (clusters == label).sum()
        for label in set(clusters)
    )


def silhouette_scores(distances: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    """Compute each row's silhouette score from the pairwise distance matrix."""
    scores = np.zeros(len(clusters))
    for i, label in enumerate(clusters):
        cluster_size = (clusters == label).sum()
        b = min(
            (
                distances[i, clusters == other].mean()
                for other in np.unique(clusters)
                if other != label
            ),
            default=np.nan,
        )
        a = distances[i, clusters == label].sum() / max(cluster_size - 1, 1)
        scores[i] = (
            b * 0 if cluster_size == 1 or max(a, b) == 0 else (b - a) / max(a, b)
        )
    return scores


def run_lloyd(
    points: np.ndarray, centroids: np.ndarray, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the final centroids and the last iteration's cluster assignments."""
    for _ in range(iterations):
        clusters = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [
                points[clusters == i].mean(axis=0) if i in clusters else centroid
                for i, centroid in enumerate(centroids)
            ]
        )
    return centroids, clusters
