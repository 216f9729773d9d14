"""Dense-vector helpers for tests that compute expected results by brute force."""

import numpy as np
from pyspark.ml.functions import array_to_vector

from moodmill.operators.layout import create_local_df


def make_examples_df(spark, points, labels):
    """Build a DataFrame of labelled feature vectors with sequential IDs starting at 0."""
    records = zip(range(len(points)), map(int, labels), points.tolist())
    df = create_local_df(
        spark, records, "comment_id bigint, category int, features array<double>"
    )
    return df.withColumn("features", array_to_vector("features"))


def pairwise_distances(points):
    """Return the Euclidean distance matrix with the diagonal set to infinity."""
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    np.fill_diagonal(distances, np.inf)
    return distances
