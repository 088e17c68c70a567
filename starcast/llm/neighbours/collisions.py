"""Maximum inner product search by collision counting: query-aware LSH (Huang et al., 2015).

Vectors are sorted along individual random projections. A window centred on the query expands in
all sorted arrays at once (virtual rehashing with wider buckets), and vectors that fall into enough
windows are scored exactly. Expansion stops when the windows cover the distance to the k-th best
vector, so how clustered the data is affects the search cost but not the recall.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from statistics import NormalDist

import numpy as np

# Bounds on the factor by which the windows grow in one step.
SLOWEST_GROWTH, FASTEST_GROWTH = 1.25, 4.0
# The initial radius is the median needed by this many trial queries sampled from the block.
TRIAL_QUERIES, SMALLEST_RADIUS = 9, 1 / 64
# Probability that a vector at distance r from the query falls into a window of half-width r.
COLLISION_PROBABILITY = 2 * NormalDist().cdf(1) - 1
# Visiting one entry of a sorted array costs about as much as comparing this many page numbers.
TRAVERSAL_COST = 64
NUM_PAGES = 255
VERIFY_BATCH_SIZE = 192

# The positions of candidate vectors within a block, and their scores.
ScoredCandidates = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Hashing:
    """LSH parameters. About `recall` or more of the true neighbours reach the collision threshold."""

    projections: int = 128
    recall: float = 0.95
    seed: int = 0

    @property
    def threshold(self) -> int:
        """The minimum collision count for a vector to be scored exactly."""
        mean = self.projections * COLLISION_PROBABILITY
        count_distribution = NormalDist(
            mean, math.sqrt(mean * (1 - COLLISION_PROBABILITY))
        )
        return max(1, math.ceil(count_distribution.inv_cdf(1 - self.recall)))

    def directions(self, dim: int) -> np.ndarray:
        """Generate random unit-variance directions, orthogonalised to reduce noise in the counts."""
        # Sampling in enough dimensions keeps the projections near-Gaussian even when `dim` is small.
        rng = np.random.default_rng(self.seed)
        padded_dim = max(dim, 32)
        shape = (
            math.ceil(self.projections / padded_dim),
            padded_dim,
            min(padded_dim, self.projections),
        )
        bases = np.linalg.qr(rng.standard_normal(shape)).Q
        return np.hstack(bases).T[: self.projections, :dim] * math.sqrt(padded_dim)


@dataclass(frozen=True)
class ProjectionIndex:
    """A block sorted along each projection, stored as each vector's page and each page's first key.

    Windows cover whole pages, so a vector's position in a sorted array needs only one byte.
    """

    pages: np.ndarray
    keys: np.ndarray

    @classmethod
    def build(cls, hashing: Hashing, vectors: np.ndarray) -> ProjectionIndex:
        """Project and sort one block of vectors."""
        # An extra coordinate maps all vectors onto the unit sphere, where maximising the inner
        # product is equivalent to minimising the distance (Neyshabur and Srebro, 2015).
        vector_norms = norms(vectors)
        scale = vector_norms.max()
        page_size = math.ceil(len(vectors) / NUM_PAGES)
        augmented = np.column_stack(
            [vectors / scale, np.sqrt(1 - (vector_norms / scale) ** 2)]
        )
        projected = hashing.directions(augmented.shape[1]) @ augmented.T
        order = np.argsort(projected, axis=1)
        pages = np.empty(projected.shape, np.uint8)
        np.put_along_axis(pages, order, np.arange(len(vectors)) // page_size, axis=1)
        return cls(pages, np.take_along_axis(projected, order[:, ::page_size], axis=1))


class CollisionIndex:
    """Searches one block for `count` neighbours, building a projection index if none is given."""

    def __init__(
        self,
        hashing: Hashing,
        count: int,
        vectors: np.ndarray,
        projection_index: ProjectionIndex | None = None,
    ):
        projection_index = projection_index or ProjectionIndex.build(hashing, vectors)
        vector_norms = norms(vectors)
        self._vectors = vectors
        self._count = count
        self._threshold = hashing.threshold
        self._scale = vector_norms.max()
        self._directions = hashing.directions(vectors.shape[1] + 1)
        # Offset each sorted array into a disjoint key range so one binary search covers them all.
        self._widest = 2 * np.linalg.norm(self._directions, axis=1).max() + 1
        self._bands = 3 * self._widest * np.arange(hashing.projections)
        self._pages, self._page_keys = (
            projection_index.pages,
            projection_index.keys + self._bands[:, None],
        )
        self._page_size = math.ceil(len(vectors) / NUM_PAGES)
        self._shifted, self._inside = np.empty_like(self._pages), np.empty(
            self._pages.shape, bool
        )

        trial_indices = np.linspace(0, len(vectors) - 1, TRIAL_QUERIES).astype(int)
        cosines = np.sort(
            (vectors[trial_indices] / vector_norms[trial_indices, None])
            @ (vectors.T / self._scale)
        )
        median_cosine = np.median(cosines[:, -min(count + 1, len(vectors))])
        self._first_radius = min(
            max(_chord_distance(median_cosine), SMALLEST_RADIUS), self._widest
        )

    def __call__(
        self, query: np.ndarray, exclude_mask: np.ndarray, floor: float = -math.inf
    ) -> ScoredCandidates:
        """Return the positions and exact scores of the vectors that reach the collision threshold.

        The windows expand only as far as needed to find vectors that score at least `floor`.
        """
        norm = norms(query[None])[0]
        centres = self._directions[:, :-1] @ (query / norm) + self._bands
        windows = self._windows(centres, 0.0)[[0, 0]]
        collisions = np.zeros(len(exclude_mask), np.min_scalar_type(len(centres)))
        unscored = ~exclude_mask
        k = min(self._count, np.count_nonzero(unscored))
        positions = np.empty(0, np.intp)
        scores = np.empty(0)
        stop_radius = min(
            max(_chord_distance(floor / norm / self._scale), SMALLEST_RADIUS),
            self._widest,
        )
        radius = min(self._first_radius, stop_radius)
        while k:
            new_windows = self._windows(centres, radius)
            collisions = self._recount(collisions, windows, new_windows)
            windows = new_windows
            candidates = np.flatnonzero(unscored & (collisions >= self._threshold))
            unscored[candidates] = False
            positions = np.concatenate([positions, candidates])
            scores = np.concatenate([scores, *self._verify(candidates, query)])
            if len(scores) >= k:
                kth_cosine = np.partition(scores, -k)[-k] / norm / self._scale
                stop_radius = min(stop_radius, _chord_distance(kth_cosine))
            if radius >= stop_radius:
                break
            # Collision counts grow no faster than the radius, so this step rarely overshoots.
            growth_factor = self._threshold / max(
                1, np.sort(collisions, kind="stable")[-k]
            )
            radius = min(
                stop_radius,
                radius * min(max(growth_factor, SLOWEST_GROWTH), FASTEST_GROWTH),
            )
        return positions, scores

    @cached_property
    def _order(self) -> np.ndarray:
        order = np.argsort(self._pages, axis=1, kind="stable")
        return order.astype(np.min_scalar_type(len(self._vectors)))

    def _windows(self, centres: np.ndarray, radius: float) -> np.ndarray:
        """Return the half-open range of pages within `radius` of the centre in each sorted array."""
        flat_indices = np.searchsorted(
            self._page_keys.ravel(), [centres - radius, centres + radius]
        )
        low, high = flat_indices - self._page_keys.shape[1] * np.arange(len(centres))
        return np.array([np.maximum(low - 1, 0), high])

    def _recount(
        self, collisions: np.ndarray, old_windows: np.ndarray, new_windows: np.ndarray
    ) -> np.ndarray:
        """Update collision counts incrementally, or with a full scan if the windows grew a lot."""
        if (
            np.abs(new_windows - old_windows).sum() * TRAVERSAL_COST
            < self._page_keys.size
        ):
            boundaries = (
                self._page_size
                * np.array([new_windows[0], *old_windows, new_windows[1]]).T
            ).tolist()
            added_slices = (
                (ids[a:b], ids[c:d])
                for ids, (a, b, c, d) in zip(self._order, boundaries)
            )
            increments = np.bincount(
                np.concatenate([*chain(*added_slices)]), minlength=len(collisions)
            )
            return collisions + increments.astype(collisions.dtype)
        low, high = new_windows.astype(np.uint8)[:, :, None]
        # Page numbers below the window wrap around as unsigned, so one comparison checks both bounds.
        np.subtract(self._pages, low, out=self._shifted)
        np.less(self._shifted, high - low, out=self._inside)
        return self._inside.view(np.uint8).sum(axis=0, dtype=collisions.dtype)

    def _verify(self, positions: np.ndarray, query: np.ndarray) -> list[np.ndarray]:
        """Compute exact scores in batches that fit in the CPU cache."""
        batches = (
            positions[i : i + VERIFY_BATCH_SIZE]
            for i in range(0, len(positions), VERIFY_BATCH_SIZE)
        )
        return [
            inner_products(self._vectors.take(batch, axis=0), query)
            for batch in batches
        ]


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Score each row against `query`. Unlike matmul, equal rows score equally at any position."""
    return np.einsum("ij,j->i", vectors, query)


def norms(vectors: np.ndarray) -> np.ndarray:
    """Compute the L2 norms of non-zero rows without overflow or underflow."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _chord_distance(cosine: float) -> float:
    """Convert cosine similarity to the Euclidean distance between two unit vectors."""
    return math.sqrt(max(0.0, 2 - 2 * cosine))
