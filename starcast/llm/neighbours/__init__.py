"""Approximate nearest neighbour search by maximum inner product.

`index` partitions the vectors into blocks by direction and sorts each block along random
projections at build time. `search` routes a query only to the blocks that could improve on its
current neighbours, and `collisions` finds the neighbours within a block by collision counting.
"""

from starcast.llm.neighbours.collisions import CollisionIndex, Hashing
from starcast.llm.neighbours.index import VectorIndex, build_index
from starcast.llm.neighbours.search import (
    measure_recall,
    nearest_neighbours,
    search_index,
)

__all__ = [
    "CollisionIndex",
    "Hashing",
    "VectorIndex",
    "build_index",
    "measure_recall",
    "nearest_neighbours",
    "search_index",
]
