"""Words of whole texts as numpy arrays, for operators that compare texts word by word.

An Arrow batch of texts is cut into blocks of a few hundred kilobytes (one text is never cut), so the
working arrays stay in the processor's cache and a worker's memory does not grow with the batch.
Every word gets a 64-bit code; equal words have equal codes in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_MASK = (1 << 64) - 1


def _numbers(seed: int, n: int) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers."""
    return np.random.Generator(np.random.PCG64(seed)).integers(1, _MASK, n, dtype=np.uint64, endpoint=True) | np.uint64(1)


_BYTE = _numbers(11, 256)
_PLACE = _numbers(12, 1024)
_STEP = _numbers(13, 1)[0]


def _table(word_bytes: np.ndarray, lower: bool) -> np.ndarray:
    """The number each byte adds to its word's code; 0 for bytes between words."""
    source = np.arange(256)
    if lower:
        source[65:91] += 32
    return np.where(word_bytes, _BYTE[source], np.uint64(0))


_all = np.arange(256)
#: Runs of bytes other than space, tab, newline, vertical tab, form feed and carriage return.
SPACED = _table(~np.isin(_all, [9, 10, 11, 12, 13, 32]), lower=False)
#: Runs of ASCII letters and digits and all other-than-ASCII characters, with A-Z read as a-z.
PLAIN = _table((_all >= 128) | ((_all >= 48) & (_all < 58)) | ((_all >= 65) & (_all < 91)) | ((_all >= 97) & (_all < 123)), lower=True)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, so that any of their bits can be used by themselves."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """The words of consecutive texts. Text ``i`` has words ``first[i]`` up to ``first[i + 1]``."""

    row: int
    data: np.ndarray
    begin: np.ndarray
    first: np.ndarray
    start: np.ndarray
    code: np.ndarray
    spaced: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def end(self) -> np.ndarray:
        """Where each word ends in ``data``."""
        stop = np.flatnonzero(self.spaced)
        at = np.searchsorted(stop, self.start)
        ends = np.append(stop, len(self.data))[at]
        return np.minimum(ends, np.repeat(self.begin[1:], np.diff(self.first)))

    def text_of(self) -> np.ndarray:
        """The text each word belongs to, counted within the block."""
        return np.repeat(np.arange(len(self), dtype=np.int64), np.diff(self.first))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and code of every run of ``size`` words that lies within one text."""
        n = len(self.code) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = self.code[:n].copy()
        for j in range(1, size):
            total *= _STEP
            total += self.code[j : j + n]
        inside = np.ones(n, bool)
        for j in self.first[1:-1]:
            inside[max(0, j - size + 1) : j] = False
        at = np.flatnonzero(inside)
        return at, mix(total[at])


def _text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets of each text and all bytes; a null text has no bytes."""
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return at, np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def word_blocks(texts: pa.Array | pa.ChunkedArray, kind: np.ndarray = SPACED, block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """Words of every text, in blocks of whole texts; ``row`` is the first text of a block."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    at, data = _text_buffers(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(at, at[low] + block_bytes, "right")) - 1)
        yield _split(low, data[at[low] : at[high]], at[low : high + 1] - at[low], kind)
        low = high


def _split(row: int, data: np.ndarray, begin: np.ndarray, kind: np.ndarray) -> Words:
    part = kind[data]
    spaced = part == 0
    opens = ~spaced
    opens[1:] &= spaced[:-1]
    edge = begin[:-1][begin[:-1] < begin[1:]]
    opens[edge] = ~spaced[edge]
    start = np.flatnonzero(opens)
    first = np.searchsorted(start, begin)
    if not len(start):
        return Words(row, data, begin, first, start, np.zeros(0, np.uint64), spaced)
    place = np.zeros(len(data), np.int32)
    place[start] = start
    place = np.arange(len(data), dtype=np.int32) - np.maximum.accumulate(place)
    part *= _PLACE[place & 1023]
    if len(far := np.flatnonzero(place > 1023)):
        part[far] *= mix((place[far] >> 10).astype(np.uint64)) | np.uint64(1)
    return Words(row, data, begin, first, start, mix(np.add.reduceat(part, start)), spaced)
