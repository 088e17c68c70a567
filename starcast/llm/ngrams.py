"""Hashed counts of the character n-grams of whole texts, for use inside tasks."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from starcast.llm.batches import iter_text_slices
from starcast.operators import arrays

SPACE = ord(" ")
# An odd number near 2**32 divided by the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Texts are worked on in runs that stay in the processor's cache. A longer text takes several.
CHARACTERS_AT_ONCE = 2**17
TEXT_BATCH_SIZE = 2**10

# A text's distinct slots in ascending order, and a number for each.
SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class NgramHasher:
    """Runs of 1 to `longest` characters, hashed into 2 ** `bits` slots.

    Letters are lower-cased and keep their marks. Whatever else stands between them is one space,
    and so are both ends of a text.
    """

    longest: int = 3
    bits: int = 16

    def __post_init__(self):
        if self.longest < 1 or not 0 < self.slots * TEXT_BATCH_SIZE <= 2**32:
            raise ValueError(f"{self} is out of range")

    @property
    def slots(self) -> int:
        return 2**self.bits

    def counts(self, texts: pa.Array) -> Iterator[SparseVector]:
        """The slots of each non-null text with their counts; none if it has no letter."""
        for part in iter_text_slices(texts, CHARACTERS_AT_ONCE // 2):
            for start in range(part.start, part.stop, TEXT_BATCH_SIZE):
                some = texts[
                    start : min(start + TEXT_BATCH_SIZE, part.stop)
                ].to_pylist()
                cells, counts = self._count_cells(*_normalize_code_points(some))
                cuts = np.searchsorted(
                    cells, np.arange(1, len(some), dtype=np.uint32) << self.bits
                )
                slots = (cells & (self.slots - 1)).astype(np.intp)
                yield from zip(np.split(slots, cuts), np.split(counts, cuts))

    def _count_cells(self, letters: np.ndarray, owners: np.ndarray) -> SparseVector:
        """A cell is the number of a text followed by the bits of a slot."""
        cells = np.empty(0, np.uint32)
        counts = np.empty(0, np.int64)
        for start in range(0, len(letters), CHARACTERS_AT_ONCE):
            window = slice(start, start + CHARACTERS_AT_ONCE + self.longest - 1)
            found = np.concatenate(list(self._cells(letters[window], owners[window])))
            more, added = np.unique(found, return_counts=True)
            if start:
                more, places = np.unique(
                    np.concatenate([cells, more]), return_inverse=True
                )
                added = np.bincount(places, np.concatenate([counts, added])).astype(
                    np.int64
                )
            cells, counts = more, added
        return cells, counts

    def _cells(self, letters: np.ndarray, owners: np.ndarray) -> Iterator[np.ndarray]:
        hashes = np.zeros(CHARACTERS_AT_ONCE, np.uint32)
        bases = owners << self.bits
        for last in range(min(self.longest, len(letters))):
            n = min(len(letters) - last, CHARACTERS_AT_ONCE)
            hashes = (
                hashes[:n] ^ (hashes[:n] >> 15) ^ letters[last : last + n]
            ) * HASH_MULTIPLIER
            whole = (
                owners[:n] == owners[last : last + n] if last else letters[:n] != SPACE
            )
            yield (bases[:n] | (hashes >> (32 - self.bits)))[whole]


def _normalize_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The normalised code points of the texts that have a letter, and the text of each."""
    points = np.frombuffer(f" {'  '.join(texts)} ".encode("utf-32-le"), np.uint32)
    sizes = np.array([len(text) + 2 for text in texts])
    is_letter, folded = _build_character_tables(int(points.max()).bit_length())
    letters = folded.take(points)
    starts = arrays.offsets(sizes)[:-1]
    kept = letters != SPACE
    kept[1:] |= kept[:-1].copy()
    kept[starts] = True
    kept &= np.repeat(np.logical_or.reduceat(is_letter.take(points), starts), sizes)
    return letters[kept], np.repeat(np.arange(len(texts), dtype=np.uint32), sizes)[kept]


@cache
def _build_character_tables(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For the code points of up to so many bits: whether each is a letter, and what it becomes."""
    characters = [chr(point) for point in range(min(2**bits, sys.maxunicode + 1))]
    kinds = [unicodedata.category(character)[0] for character in characters]
    folded = [
        ord(c.lower()[0]) if kind in "LM" else SPACE
        for c, kind in zip(characters, kinds)
    ]
    return np.array(kinds) == "L", np.array(folded, np.uint32)
