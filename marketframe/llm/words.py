"""Words of whole texts as arrays: positions, hashes and window hashes, without a Python object per word.

Texts arrive as Arrow string columns.  All functions work on blocks of whole
texts laid end to end, so their cost follows the bytes, and one very long text
simply makes a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

# Bytes that belong to a word.  UTF-8 keeps every byte of a non-ASCII character above 0x7F,
# so both rules can be applied bytewise.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

_MASK = (1 << 64) - 1
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASES = (0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F)
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class TextBlock(NamedTuple):
    """Whole texts end to end: ``data`` holds their UTF-8 bytes, text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte spans of all words of a block; text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_blocks(texts: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of whole texts; a null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1)
        own = offsets[first: last + 1]
        yield TextBlock(first, data[own[0]: own[-1]], own - own[0])
        first = last


def find_words(block: TextBlock, word_bytes: np.ndarray = NOT_BLANK) -> Words:
    """Spans of the maximal runs of ``word_bytes``; no word reaches into the next text."""
    inside = word_bytes[block.data]
    n = len(inside)
    cuts = block.offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[cuts] = inside[cuts]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, block.offsets))


def _powers(base: int, n: int, least: int = BLOCK_BYTES + 1, known: dict = {}) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and its inverse modulo 2**64 for ``i < n``, kept between calls for usual block sizes, ``least`` at least."""
    have = known.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, least)
        have = []
        for b in (base, pow(base, -1, 1 << 64)):
            out = np.full(size, b, dtype=np.uint64)
            out[0] = 1
            have.append(np.multiply.accumulate(out))
        if size <= 4 * BLOCK_BYTES:
            known[base] = have
    return have[0][:n], have[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _running(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, out=out[1:])
    return out


def hash_words(data: np.ndarray, words: Words, byte_values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash per word that depends on its bytes alone."""
    up, down = _powers(_BYTE_BASE, len(data) + 1)
    total = _running(byte_values[data] * up[: len(data)])
    return mix((total[words.ends] - total[words.starts]) * down[words.starts] + (words.ends - words.starts).astype(np.uint64))


def lower_case_values() -> np.ndarray:
    """Byte values for ``hash_words`` that treat A-Z as a-z."""
    out = _BYTE_VALUES.copy()
    out[0x41:0x5B] = out[0x61:0x7B]
    return out


def hash_windows(hashes: np.ndarray, length: int, which: int = 0) -> np.ndarray:
    """Hash of the ``length`` words that start at each word; entries whose window leaves the text are for the caller to drop.

    ``which`` picks one of two independent hash functions.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    up, down = _powers(_WORD_BASES[which], len(hashes), BLOCK_BYTES // 4)
    total = _running(hashes * up)
    return mix((total[length:] - total[:n]) * down[:n] + np.uint64(which))


def window_owners(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the text and of the first word for every window of ``length`` words that lies within one text."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    owners = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    return owners, np.arange(len(owners)) - before[owners] + bounds[:-1][owners]
