"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015) that stores one shard's token ids.

Ids are re-encoded in descending order of frequency and stored as bit planes, most significant bit
first. After each plane, the entries are stably partitioned with 0 bits before 1 bits. This groups
similar codes, so the planes compress well. Planes are compressed in blocks with a cumulative count
of ones, so rank and select only need to decompress a single block per position.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard

BLOCK_BITS = 2**16


@dataclass(frozen=True)
class BitPlane:
    """A bit vector of `length` bits, stored as compressed `blocks`.

    `ones` holds the cumulative count of set bits before each block, followed by the total.
    """

    length: int
    blocks: list[bytes]
    ones: list[int]

    @property
    def zeros(self) -> int:
        return self.length - self.ones[-1]

    def block(self, block_index: int) -> np.ndarray:
        """Decompress one block into a boolean array."""
        packed = np.frombuffer(zstandard.decompress(self.blocks[block_index]), np.uint8)
        size = min(BLOCK_BITS, self.length - block_index * BLOCK_BITS)
        return np.unpackbits(packed, count=size).view(bool)

    def bit(self, position: int) -> int:
        """Return the bit at `position`."""
        return int(self.block(position // BLOCK_BITS)[position % BLOCK_BITS])

    def rank(self, bit: int, position: int) -> int:
        """Count the occurrences of `bit` before `position`."""
        block_index, offset = divmod(position, BLOCK_BITS)
        ones = self.ones[block_index] + (
            np.count_nonzero(self.block(block_index)[:offset]) if offset else 0
        )
        return int(ones if bit else position - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of `bit` at the given zero-based, ascending `ranks`."""
        start_ranks = np.array(self.ones[:-1])
        start_ranks = (
            start_ranks
            if bit
            else BLOCK_BITS * np.arange(len(start_ranks)) - start_ranks
        )
        positions = [np.empty(0, np.int64)]
        for block_index, block_ranks in enumerate(
            np.split(ranks, np.searchsorted(ranks, start_ranks[1:]))
        ):
            if len(block_ranks):
                offsets = np.flatnonzero(self.block(block_index) == bit)
                positions.append(
                    block_index * BLOCK_BITS
                    + offsets[block_ranks - start_ranks[block_index]]
                )
        return np.concatenate(positions)

    def descend(self, bit: int, position: int) -> int:
        """Return the next-plane position of the first entry with `bit` at or after `position`."""
        return bit * self.zeros + self.rank(bit, position)


@dataclass(frozen=True)
class WaveletMatrix:
    """A non-empty sequence of ids, stored as bit planes of their indices in `alphabet`."""

    alphabet: list[int]
    planes: list[BitPlane]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build a wavelet matrix from a sequence of non-negative ids."""
        size = int(ids.max()) + 1
        counts = sum(
            np.bincount(chunk, minlength=size) for chunk in _runs(ids, 16 * BLOCK_BITS)
        )
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(size, np.min_scalar_type(len(alphabet) - 1))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code[ids], []
        compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        for shift in reversed(range(max(1, (len(alphabet) - 1).bit_length()))):
            blocks = []
            ones = [0]
            zero_chunks = []
            one_chunks = []
            for chunk in _runs(codes, BLOCK_BITS):
                bits = (chunk & (1 << shift)) != 0
                blocks.append(compressor.compress(np.packbits(bits)))
                zero_chunks.append(chunk.compress(~bits))
                one_chunks.append(chunk.compress(bits))
                ones.append(ones[-1] + len(one_chunks[-1]))
            planes.append(BitPlane(len(ids), blocks, ones))
            np.concatenate(zero_chunks + one_chunks, out=codes)
        return cls(alphabet.tolist(), planes)

    def __len__(self) -> int:
        return self.planes[0].length

    def access(self, position: int) -> int:
        """Return the id at `position`."""
        code = 0
        for plane in self.planes:
            bit = plane.bit(position)
            code = 2 * code + bit
            position = plane.descend(bit, position)
        return self.alphabet[code]

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of `token` in the range [`start`, `end`)."""
        return len(self._narrow(token, start, len(self) if end is None else end))

    def positions(self, token: int) -> np.ndarray:
        """Return the positions of `token` in ascending order."""
        leaf_range = self._narrow(token, 0, len(self))
        indices = np.arange(leaf_range.start, leaf_range.stop)
        for plane, bit in reversed(self._path(token)) if leaf_range else ():
            indices = plane.select(bit, indices - bit * plane.zeros)
        return indices

    def decode(self) -> np.ndarray:
        """Decode the full sequence of ids as a uint32 array."""
        codes = np.zeros(len(self), np.min_scalar_type(len(self.alphabet) - 1))
        buffer = np.empty_like(codes)
        for shift, plane in enumerate(reversed(self.planes)):
            codes[plane.zeros :] |= 1 << shift
            for block_index, chunk in enumerate(_runs(buffer, BLOCK_BITS)):
                bits = plane.block(block_index)
                for bit, offsets in enumerate(
                    (np.flatnonzero(~bits), np.flatnonzero(bits))
                ):
                    source_start = plane.descend(bit, block_index * BLOCK_BITS)
                    chunk[offsets] = codes[source_start : source_start + len(offsets)]
            codes, buffer = buffer, codes
        return np.array(self.alphabet, "<u4")[codes]

    def _path(self, token: int) -> list[tuple[BitPlane, int]]:
        bits = format(self.alphabet.index(token), f"0{len(self.planes)}b")
        return list(zip(self.planes, map(int, bits)))

    def _narrow(self, token: int, start: int, end: int) -> range:
        if token not in self.alphabet:
            return range(0)
        for plane, bit in self._path(token):
            start = plane.descend(bit, start)
            end = plane.descend(bit, end)
        return range(start, end)


def _runs(values: np.ndarray, chunk_size: int) -> list[np.ndarray]:
    return [
        values[start : start + chunk_size]
        for start in range(0, len(values), chunk_size)
    ]
