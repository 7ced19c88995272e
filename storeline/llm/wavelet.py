"""Wavelet matrix: a sequence of small integers as compressed bit-planes that
answer which value stands where, how often a value occurs and where it occurs.

Values are numbered by how often they occur, the most frequent first, so the
upper planes hold few ones and compress well. The highest bits of all numbers
form the first plane; for each next plane the numbers are dealt by the bit
before, zeros first, in their order. A file holds the planes in compressed
blocks, with the ones before every block, so a reader opens only the blocks
that an answer needs.
"""

from __future__ import annotations

import io
import json
import struct
from collections import OrderedDict
from typing import BinaryIO

import numpy as np
import zstandard

MAGIC = b"WVMX0001"
BLOCK = 1 << 16  # bits
KEPT_BLOCKS = 512


def write_matrix(out: BinaryIO, values: np.ndarray, extra: dict[str, np.ndarray]) -> None:
    """Write non-negative ``values``, the largest of them well within memory,
    and the small arrays ``extra``."""
    press = zstandard.ZstdCompressor(level=1)
    n, blocks = len(values), -(-len(values) // BLOCK)
    times = np.bincount(values)
    alphabet = np.argsort(-times, kind="stable")[:np.count_nonzero(times)]
    bits = max(1, (len(alphabet) - 1).bit_length())
    number = np.zeros(len(times), np.uint16 if bits <= 16 else np.uint32)
    number[alphabet] = np.arange(len(alphabet))
    values = number[values]
    ones = np.zeros((bits, blocks + 1), np.int64)
    sizes = np.zeros((bits, blocks), np.int64)
    planes = []
    dealt = np.empty_like(values)
    for level in range(bits):
        mask = values.dtype.type(1 << (bits - 1 - level))
        for b in range(blocks):
            ones[level, b + 1] = ones[level, b] + np.count_nonzero(values[b * BLOCK:(b + 1) * BLOCK] & mask)
        zeros = n - ones[level, -1]
        for b in range(blocks):  # block by block, so that all of it stays in the processor's cache
            part = values[b * BLOCK:(b + 1) * BLOCK]
            plane = (part & mask).astype(bool)
            planes.append(press.compress(np.packbits(plane).tobytes()))
            sizes[level, b] = len(planes[-1])
            one, zero = ones[level, b], b * BLOCK - ones[level, b]
            if one == ones[level, b + 1]:
                dealt[zero:zero + len(part)] = part
                continue
            high = np.compress(plane, part)
            dealt[zeros + one:zeros + one + len(high)] = high
            dealt[zero:zero + len(part) - len(high)] = np.compress(~plane, part)
        values, dealt = dealt, values
    arrays = {"ones": ones, "sizes": sizes, "alphabet": alphabet} | extra
    head = json.dumps({"n": n, "bits": bits, "arrays": {k: [str(v.dtype), v.shape] for k, v in arrays.items()}}).encode()
    body = press.compress(b"".join(np.ascontiguousarray(v).tobytes() for v in arrays.values()))
    out.write(MAGIC + struct.pack("<QQ", len(head), len(body)) + head + body)
    for block in planes:
        out.write(block)


class WaveletMatrix:
    """Reader of a file of :func:`write_matrix`, which must be seekable."""

    def __init__(self, file: BinaryIO):
        self.file = file
        start = file.read(len(MAGIC) + 16)
        if start[:len(MAGIC)] != MAGIC:
            raise ValueError("not a wavelet matrix file")
        head_size, body_size = struct.unpack("<QQ", start[len(MAGIC):])
        head = json.loads(file.read(head_size))
        self.unpress = zstandard.ZstdDecompressor()
        body = io.BytesIO(self.unpress.decompress(file.read(body_size)))
        self.extra = {k: np.frombuffer(body.read(int(np.prod(shape)) * np.dtype(kind).itemsize), kind).reshape(shape)
                      for k, (kind, shape) in head["arrays"].items()}
        self.n, self.bits = head["n"], head["bits"]
        self.ones, self.alphabet = self.extra.pop("ones"), self.extra.pop("alphabet")
        sizes = self.extra.pop("sizes")
        ends = np.cumsum(sizes).reshape(sizes.shape) + len(start) + head_size + body_size
        self.places = np.stack([ends - sizes, sizes], axis=-1)
        self.zeros = self.n - self.ones[:, -1]
        self._blocks: OrderedDict = OrderedDict()

    def __len__(self) -> int:
        return self.n

    def _block(self, level: int, b: int) -> np.ndarray:
        """The bits of one block."""
        if (level, b) not in self._blocks:
            at, size = self.places[level, b].tolist()
            self.file.seek(at)
            packed = np.frombuffer(self.unpress.decompress(self.file.read(size)), np.uint8)
            self._blocks[level, b] = np.unpackbits(packed, count=min(BLOCK, self.n - b * BLOCK))
            if len(self._blocks) > KEPT_BLOCKS:
                self._blocks.popitem(last=False)
        return self._blocks[level, b]

    def _ones_before(self, level: int, places: np.ndarray) -> np.ndarray:
        """How many ones a plane holds before each place."""
        out = self.ones[level][places // BLOCK].copy()
        inside = places % BLOCK > 0
        for b in np.unique(places[inside] // BLOCK):
            here = inside & (places // BLOCK == b)
            out[here] += np.cumsum(self._block(level, b), dtype=np.int64)[places[here] % BLOCK - 1]
        return out

    def access(self, places) -> np.ndarray:
        """The values at ``places``."""
        places = np.asarray(places, np.int64)
        if len(places) and (places.min() < 0 or places.max() >= self.n):
            raise IndexError("place outside the sequence")
        out = np.zeros(len(places), np.int64)
        for level in range(self.bits):
            before = self._ones_before(level, places)
            bit = self._ones_before(level, places + 1) - before
            places = np.where(bit == 1, self.zeros[level] + before, places - before)
            out = out << 1 | bit
        return self.alphabet[out]

    def _number(self, value: int) -> int | None:
        """The number under which the planes hold a value, None if it never occurs."""
        found = np.flatnonzero(self.alphabet == value)
        return int(found[0]) if len(found) else None

    def _span(self, number: int, start: int, stop: int) -> np.ndarray:
        """Where the occurrences between two places end up below the last plane."""
        span = np.array([start, stop], np.int64)
        for level in range(self.bits):
            before = self._ones_before(level, span)
            span = self.zeros[level] + before if number >> (self.bits - 1 - level) & 1 else span - before
        return span

    def count(self, value: int, start: int = 0, stop: int | None = None) -> int:
        """How often ``value`` occurs from ``start`` to before ``stop``."""
        number = self._number(value)
        if number is None:
            return 0
        a, b = self._span(number, start, self.n if stop is None else stop)
        return int(b - a)

    def occurrences(self, value: int, first: int = 0, most: int | None = None) -> np.ndarray:
        """The places of ``value``, ascending: all, or ``most`` from number ``first`` on."""
        number = self._number(value)
        if number is None:
            return np.zeros(0, np.int64)
        a, b = self._span(number, 0, self.n).tolist()
        a = min(a + first, b)
        places = np.arange(a, b if most is None else min(b, a + most))
        for level in reversed(range(self.bits)):
            if number >> (self.bits - 1 - level) & 1:
                places = self._select(level, 1, places - self.zeros[level])
            else:
                places = self._select(level, 0, places)
        return places

    def _select(self, level: int, bit: int, numbers: np.ndarray) -> np.ndarray:
        """The places of the ones, or zeros, with these numbers, from 0."""
        held = self.ones[level] if bit else np.minimum(np.arange(self.ones.shape[1]) * BLOCK, self.n) - self.ones[level]
        block = np.searchsorted(held, numbers, side="right") - 1
        out = np.zeros(len(numbers), np.int64)
        for b in np.unique(block):
            here = block == b
            out[here] = b * BLOCK + np.flatnonzero(self._block(level, b) == bit)[numbers[here] - held[b]]
        return out

    def values(self) -> np.ndarray:
        """The whole sequence, from the last plane up."""
        out = np.zeros(self.n, np.uint16 if self.bits <= 16 else np.uint32)
        above = np.empty_like(out)
        for level in reversed(range(self.bits)):
            high = out.dtype.type(1 << (self.bits - 1 - level))
            self.file.seek(int(self.places[level, 0, 0]) if self.n else 0)
            for b, size in enumerate(self.places[level, :, 1].tolist()):
                part = above[b * BLOCK:(b + 1) * BLOCK]
                one = self.ones[level, b]
                zero, ones = b * BLOCK - one, self.ones[level, b + 1] - one
                packed = self.file.read(size)
                if not ones:
                    part[:] = out[zero:zero + len(part)]
                    continue
                packed = self.unpress.decompress(packed)
                plane = np.unpackbits(np.frombuffer(packed, np.uint8), count=len(part)).view(bool)
                part[np.flatnonzero(~plane)] = out[zero:zero + len(part) - ones]
                part[np.flatnonzero(plane)] = out[self.zeros[level] + one:self.zeros[level] + one + ones] | high
            out, above = above, out
        return self.alphabet.astype(np.uint32)[out]
