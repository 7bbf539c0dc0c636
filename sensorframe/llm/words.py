"""Vectorised word hashing of text columns, for use inside Arrow batches."""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 500_000
BASE = np.uint64(0x9E3779B97F4A7C15)          # odd, so it has an inverse modulo 2**64
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

# White space that separates words: 0x20 and 0x09-0x0D.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

# Every ASCII character but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

# Words beyond this length are hashed one by one.
LONG_WORD = 128
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


@dataclass
class Words:
    """The words of some texts: their hashes, byte spans and the texts' word offsets.

    Words of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``; ``starts``
    and ``ends`` are byte positions in ``data``, all texts joined.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    data: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit keys so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xCA9B0A7EC1DAB2F5)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes joined, and the texts' byte offsets; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def release_memory() -> None:
    """Hand freed memory back to the system, as Python workers live on between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)       # only glibc has it
    if trim:
        trim(0)


def pieces(offsets: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``limit`` bytes; a longer text is its own range."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, last
        first = last


def distinct(keys: np.ndarray) -> np.ndarray:
    """Sorted distinct keys."""
    keys = np.sort(keys)
    return keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans, eight bytes of every word at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    size = ends - starts
    out = mix(size.astype(np.uint64) + BASE)
    at = np.flatnonzero(size <= LONG_WORD)
    for done in range(0, LONG_WORD, 8):
        at = at[size[at] > done]
        if not len(at):
            break
        value = eight[starts[at] + done] & _KEEP[np.minimum(size[at] - done, 8)]
        out[at] = mix(out[at] * BASE ^ value)
    for i in np.flatnonzero(size > LONG_WORD):
        word = data[starts[i]:ends[i]].tobytes()
        out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return out


def split_words(texts: pa.Array | pa.ChunkedArray, separators: np.ndarray = SPACES,
                lower: bool = False) -> Words:
    """Split texts at separator bytes and hash each word with 64 bits.

    ``separators`` flags the byte values that part words; ``lower`` folds A-Z
    (other letters stay as they are). Null and empty texts have no words.
    """
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    hashes, starts, ends = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first, last in pieces(offsets):
        at = offsets[first]
        start, end = _spans(data[at:offsets[last]], offsets[first + 1:last] - at, separators)
        hashes.append(word_hashes(data[at:offsets[last]], start, end))
        starts.append(start + at)
        ends.append(end + at)
    start = np.concatenate(starts)
    return Words(np.concatenate(hashes), start, np.concatenate(ends), np.searchsorted(start, offsets), data)


def _spans(data: np.ndarray, joins: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in joined texts that meet at ``joins``."""
    inside = ~separators[data]
    joins = joins[(joins > 0) & (joins < len(data))]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[joins] = inside[joins]
    closes[:-1] &= ~inside[1:]
    closes[joins - 1] = inside[joins - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all runs of ``size`` words inside one text, and their 64-bit hashes."""
    n = len(words.hashes)
    if n < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    weights = np.cumprod(np.full(size, BASE))
    value = np.zeros(n - size + 1, np.uint64)
    if size <= 8:
        for i in range(size):
            value += words.hashes[i:n - size + 1 + i] * weights[i]
    else:
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * np.cumprod(np.full(n, BASE)))])
        value = (total[size:] - total[:-size]) * np.cumprod(np.full(n - size + 1, INVERSE))
    left = np.repeat(words.offsets[1:], np.diff(words.offsets))[:n - size + 1] - np.arange(n - size + 1)
    at = np.flatnonzero(left >= size)
    return at, mix(value[at])
