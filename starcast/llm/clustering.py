"""In-memory clustering of a bounded number of unit vectors within a single task."""

from __future__ import annotations

import numpy as np

MAX_ITERATIONS = 10
# Vectors within this cosine distance are treated as identical.
COSINE_TOLERANCE = 1e-9


def spherical_kmeans(unit_vectors: np.ndarray, count: int, seed: int = 0) -> np.ndarray:
    """Return up to `count` unit centroids for one or more unit vectors, dropping empty clusters.

    Uses k-means++ initialisation (Arthur and Vassilvitskii, 2007) followed by Lloyd iterations.
    """
    rng = np.random.default_rng(seed)
    initial_centroids = []
    distances = np.full(len(unit_vectors), 2.0)
    while len(initial_centroids) < count and distances.any():
        initial_centroids.append(
            unit_vectors[rng.choice(len(distances), p=distances / distances.sum())]
        )
        distances = np.minimum(distances, 1 - unit_vectors @ initial_centroids[-1])
        distances[distances < COSINE_TOLERANCE] = 0
    centroids = np.array(initial_centroids)
    for _ in range(MAX_ITERATIONS):
        membership = (
            find_nearest_centroid(unit_vectors, centroids)
            == np.arange(len(centroids))[:, None]
        )
        sums = membership.astype(unit_vectors.dtype) @ unit_vectors
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids[np.unique(find_nearest_centroid(unit_vectors, centroids))]


def farthest_first_clustering(unit_vectors: np.ndarray, count: int) -> np.ndarray:
    """Assign each unit vector to one of up to `count` clusters, keeping the maximum radius small.

    Each new centre is the vector farthest from all previous centres (Gonzalez, 1985). Outliers
    therefore get their own cluster, whereas k-means would let them widen a large one.
    """
    max_similarity = np.full(len(unit_vectors), -np.inf)
    labels = np.zeros(len(unit_vectors), int)
    for label in range(count):
        similarity = unit_vectors @ unit_vectors[max_similarity.argmin()]
        labels[similarity > max_similarity] = label
        max_similarity = np.maximum(max_similarity, similarity)
    return labels


def find_nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest unit centroid by cosine similarity."""
    return (vectors @ centroids.T).argmax(axis=1)
