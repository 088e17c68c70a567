"""Parse pipe-delimited genre strings. Genre names are matched exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    lit,
    split,
    transform,
    xxhash64,
)

# Placeholder that the catalogue uses for a movie without genres.
NO_GENRE = "(no genres listed)"

# Valid genre names in a well-formed catalogue.
STANDARD_GENRES = (
    "Action",
    "Adventure",
    "Animation",
    "Children",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Fantasy",
    "Film-Noir",
    "Horror",
    "IMAX",
    "Musical",
    "Mystery",
    "Romance",
    "Sci-Fi",
    "Thriller",
    "War",
    "Western",
)


def parse_genres() -> Column:
    """Split `genres` into distinct non-empty names, keeping `NO_GENRE`. Used by reports."""
    tokens = split(coalesce("genres", lit("")), r"\|")
    return array_distinct(array_remove(tokens, ""))


def parse_model_genres() -> Column:
    """Return the genres used as model features: the parsed genres without `NO_GENRE`."""
    return array_remove(parse_genres(), NO_GENRE)


def hash_genres() -> Column:
    """Return the model genres as 64-bit hashes, which are cheaper to shuffle than names."""
    return transform(parse_model_genres(), lambda genre: xxhash64(genre))


def has_genre_string() -> Column:
    """Return true unless `genres` equals `NO_GENRE`. Null input gives null, which filters drop."""
    return col("genres") != NO_GENRE
