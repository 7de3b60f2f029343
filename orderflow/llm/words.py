"""Fast word splitting and hashing of Arrow text columns, for use inside tasks.

A slice of a text column is treated as one byte array: a 256-entry class table
says which bytes belong to words, and every word gets a 64-bit hash from one
running sum over the bytes. No Python object is made per word, but for the rare very
long ones, so a task splits and hashes tens of megabytes of text per second within a
few dozen megabytes of memory. Words are identified by their hashes; two different words among a
billion share one with a chance of a few per cent, and then count as one word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
LONG_WORD = 256  # bytes

_BYTES = np.arange(256)
# Words are what stands between ASCII white space.
SPACED = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
# Words are runs of ASCII letters and digits and of anything beyond ASCII.
ALPHANUMERIC = (
    ((_BYTES >= 48) & (_BYTES <= 57))
    | ((_BYTES >= 65) & (_BYTES <= 90))
    | ((_BYTES >= 97) & (_BYTES <= 122))
    | (_BYTES >= 128)
)

_random = np.random.default_rng(20240607)
_SYMBOLS = _random.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _SYMBOLS.copy()
_FOLDED[65:91] = _SYMBOLS[97:123]
_STEPS = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 & ~7 | 3
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


@dataclass
class Words:
    """The words of some texts: ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray  # the texts' bytes
    bounds: np.ndarray  # where each text begins in them, and the end
    starts: np.ndarray  # where each word begins
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all their bits; one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and each text's bounds; null texts are empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None:
        return np.empty(0, np.uint8), bounds
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each."""
    _, bounds = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def split_words(texts: pa.Array, kind: np.ndarray = SPACED, fold_case: bool = True, sides: np.ndarray | None = None) -> Words:
    """Split texts into words and hash each; ``fold_case`` lower-cases A to Z.

    ``sides`` marks bytes as 1 or 2, or 0 for neither: words are cut between a 1 and a 2."""
    data, bounds = text_bytes(texts)
    inside = kind[data]
    edges = np.empty(len(data) + 1, bool)
    edges[0], edges[-1] = True, True
    np.not_equal(inside[1:], inside[:-1], out=edges[1:-1]) if len(data) else None
    if sides is not None and len(data):
        side = sides[data]
        edges[1:-1] |= side[1:] + side[:-1] * np.uint8(4) == 6
        edges[1:-1] |= side[1:] * np.uint8(4) + side[:-1] == 6
    edges[bounds] = True
    at = np.flatnonzero(edges)
    is_word = inside[at[:-1]] if len(data) else np.empty(0, bool)
    starts, ends = at[:-1][is_word], at[1:][is_word]
    return Words(data, bounds, starts, ends, hash_spans(data, starts, ends, fold_case), np.searchsorted(starts, bounds))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool) -> np.ndarray:
    """A 64-bit hash of each span of bytes, equal for equal content.

    Powers modulo 2**64 cancel out over long regular patterns, so that different spans of
    a thousand bytes could get equal sums. Long spans are hashed one by one instead."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    symbols = (_FOLDED if fold_case else _SYMBOLS)[data]
    symbols *= up[: len(data)]
    np.cumsum(symbols, out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    for one in np.flatnonzero(ends - starts > LONG_WORD):
        span = data[starts[one] : ends[one]].tobytes()
        hashes[one] = int.from_bytes(blake2b(span.lower() if fold_case else span, digest_size=8).digest(), "little")
    return hashes


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < length:
        made = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            table = np.full(max(length, SLICE_BYTES + SLICE_BYTES // 4), base, np.uint64)
            table[0] = 1
            made.append(np.cumprod(table))
        _powers = (made[0], made[1])
    return _powers


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive entries, whatever text they are in."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for step in range(size):
        total += hashes[step : step + count] * _STEPS[step]
    return mix(total)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every ``size`` consecutive words of each text.

    A text with fewer words, but not none, gives one shingle of all its words.
    Returns the hashes, the number of the text each is from, and the position
    of its first word among all words.
    """
    counts = words.counts
    number = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), number)
    within = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    at = words.first[:-1][text] + within
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    hashes = runs(padded, size)[at]
    for one in np.flatnonzero((counts > 0) & (counts < size)):
        own = np.zeros(size, np.uint64)
        own[: counts[one]] = words.hashes[words.first[one] : words.first[one + 1]]
        hashes[np.searchsorted(text, one)] = runs(own, size)[0]
    return hashes, text, at


def gather_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans of a byte array as an Arrow column of texts."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    taken = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)]
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(taken))]
    return pa.Array.from_buffers(pa.large_string(), len(starts), buffers).cast(pa.string())


def join_words(words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, one space between them."""
    starts, ends, texts = words.starts[kept], words.ends[kept], words.text_of_word[kept]
    spaced = np.append(texts[1:] == texts[:-1], False)[: len(texts)]  # not a text's last word
    lengths = ends - starts + spaced
    past = np.concatenate([[0], np.cumsum(lengths)])
    data = words.data[np.arange(past[-1]) + np.repeat(starts - past[:-1], lengths)]
    data[past[1:][spaced] - 1] = 32
    bounds = past[np.searchsorted(texts, np.arange(len(words.first)))]
    return gather_spans(data, bounds[:-1], bounds[1:])
