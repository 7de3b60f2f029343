"""Find stretches of text that repeat themselves, and keep each repeated unit once.

A run is a stretch of words with a period: words that far apart are the same, as in a
looping generator's output or a menu pasted many times. Whatever the run, some block of
words in it that is at least a period long starts at one of a few evenly spaced places,
and the block's next occurrence lies one period on, in the neighbouring window. So block
lengths are tried that double in two steps, and one question is asked per place and
length: where after this place does the block stand next? Blocks that are equal are
neighbours in the suffix array, and a wavelet tree over that array answers for all places
together. Each answer is a candidate period; the run is then extended as far as it goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from orderflow.llm.tables import add_text_columns
from orderflow.llm.words import SPACED, Words, join_words, mix, runs, split_words

RUNS = T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")]))


class Factors:
    """The suffix array of a sequence, and how far equal stretches of it reach.

    ``classes[k]`` numbers the stretches of 2**k symbols, equal ones alike; ``order`` has
    all positions sorted by what follows them and ``place`` is its inverse."""

    def __init__(self, symbols: np.ndarray):
        _, number, sizes = np.unique(symbols, return_inverse=True, return_counts=True)
        place = (np.cumsum(sizes) - sizes)[number]  # where the symbol's positions begin in the order
        self.classes = [place.astype(np.int32)]
        open_ = np.flatnonzero(sizes[number] > 1)
        step = 1
        while len(open_):
            after = np.append(place, -1)[np.minimum(open_ + step, len(place))]
            ranks = np.argsort(place[open_] * (len(place) + 1) + after)
            open_, after = open_[ranks], after[ranks]
            old = place[open_]
            group = np.append(True, old[1:] != old[:-1])
            part = group | np.append(True, after[1:] != after[:-1])
            at = np.arange(len(open_))
            first = lambda starts: np.maximum.accumulate(np.where(starts, at, 0))
            place = place.copy()
            place[open_] = old + first(part) - first(group)
            self.classes.append(place.astype(np.int32))
            open_ = open_[~(part & np.append(part[1:], True))]
            step *= 2
        self.place = place
        self.order = np.empty_like(place)
        self.order[place] = np.arange(len(place))

    def reach(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many symbols from positions ``a`` on equal those from ``b`` on, a < b;
        with ``back``, how many before them do."""
        total = np.zeros(len(a), np.int64)
        for k in range(len(self.classes) - 1, -1, -1):
            x, y = (a - total - (1 << k), b - total - (1 << k)) if back else (a + total, b + total)
            valid = (x >= 0) & (y < len(self.place))
            total += (valid & (self.classes[k][np.where(valid, x, 0)] == self.classes[k][np.where(valid, y, -1)])) << k
        return total


class WaveletTree:
    """Answers where a range of an array holds its next greater value."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in range(max(1, int(len(values)).bit_length()) - 1, -1, -1):
            one = (values >> bit) & 1 == 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(~one, dtype=np.int32)]).astype(np.int32)))
            values = np.concatenate([values[~one], values[one]])

    def successor(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The least value above ``value`` among places ``low`` to ``high`` (exclusive), or -1."""
        below, a, b = np.zeros(len(low), np.int64), low, high
        for bit, zeros in self.levels:
            za, zb = zeros[a], zeros[b]
            up = ((value + 1) >> bit) & 1 == 1
            below += np.where(up, zb - za, 0)
            a, b = np.where(up, zeros[-1] + a - za, za), np.where(up, zeros[-1] + b - zb, zb)
        found, rest, a, b = np.zeros(len(low), np.int64), below, low, high
        for bit, zeros in self.levels:
            za, zb = zeros[a], zeros[b]
            up = rest >= zb - za
            rest = np.where(up, rest - (zb - za), rest)
            found |= up.astype(np.int64) << bit
            a, b = np.where(up, zeros[-1] + a - za, za), np.where(up, zeros[-1] + b - zb, zb)
        return np.where(below < high - low, found, -1)


def block_lengths(shortest: int, exponent: int, longest: int) -> Iterator[tuple[int, int]]:
    """Lengths of 2**k and 3 * 2**k words, and how far apart to try each, so that in every
    run with a period up to ``longest`` some block and its next copy lie within the run."""
    valley = shortest // exponent  # runs of about this period leave the least room
    before = 0
    for length in sorted(x << k for k in range(longest.bit_length() + 1) for x in (1, 3)):
        if before < longest and (before or 4 * length > 3 * valley):
            periods = [min(max(q, before + 1), length) for q in (valley, valley + 1)]
            yield length, min(max(shortest, exponent * q) - q for q in periods) - length + 1
            before = length


def periodic_runs(symbols: np.ndarray, shortest: int, exponent: int) -> np.ndarray:
    """Rows of start, length and smallest period of all runs, by start, then period."""
    factors = Factors(symbols)
    tree = WaveletTree(factors.order)
    shared = np.append(0, factors.reach(*np.sort([factors.order[:-1], factors.order[1:]], axis=0)))
    found = [np.empty((0, 3), np.int64)]
    for length, distance in block_lengths(shortest, exponent, min(len(symbols) // exponent, int(shared.max()))):
        edges = np.append(np.flatnonzero(shared < length), len(shared))
        at = np.arange(0, len(symbols), distance)
        group = np.searchsorted(edges, factors.place[at], "right")
        low, high = edges[group - 1], edges[group]
        again = high - low > 1
        at = at[again]
        period = tree.successor(low[again], high[again], at) - at
        near = (period > 0) & (period <= length)
        at, period = at[near], period[near]
        start = at - factors.reach(at, at + period, back=True)
        rows = np.stack([start, at + factors.reach(at, at + period) + period - start, period], axis=1)
        found.append(rows[rows[:, 1] >= np.maximum(shortest, exponent * period)])
    rows = np.unique(np.concatenate(found), axis=0)
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _runs_of_texts(words: Words, shortest: int, exponent: int) -> tuple[np.ndarray, np.ndarray]:
    """All runs of some texts, their starts among all words, and the text of each."""
    # Any run holds this many words twice; most texts hold none, and are done.
    width = min(max(shortest, exponent * q) - q for q in (shortest // exponent, shortest // exponent + 1))
    text = words.text_of_word
    salted = words.hashes + mix(text.astype(np.uint64) + np.uint64(1))
    blocks = runs(salted, width)
    _, first, number = np.unique(blocks, return_index=True, return_counts=True)
    chosen = np.flatnonzero(np.isin(text, text[first[number > 1]]))
    if not len(chosen):
        return np.empty((0, 3), np.int64), np.empty(0, np.int64)
    found = periodic_runs(salted[chosen], shortest, exponent)
    found[:, 0] = chosen[found[:, 0]]
    return found, text[found[:, 0]]


def collapse_runs(
    df: DataFrame, shortest: int = 24, exponent: int = 3, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row.

    A run is a longest stretch of at least ``shortest`` words that holds its smallest
    period ``exponent`` times (3 or more); ``runs`` lists ``start`` (a word's number from
    0), ``length`` and ``period`` of each, by start, then period. ``collapsed`` is the text
    without the words that a run has after its first period, single spaces between the
    rest. Words stand between ASCII white space. Null and empty texts have no runs and
    collapse to an empty text. Input columns with the new names are replaced."""
    if exponent < 3 or shortest < exponent:
        raise ValueError("a run must hold its period three times or more")

    def compute(batch: pa.RecordBatch) -> dict[str, object]:
        words = split_words(batch.column(text), SPACED, fold_case=False)
        found, texts = _runs_of_texts(words, shortest, exponent)
        start, length, period = found.T
        dropped = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(dropped, start + period, 1)
        np.add.at(dropped, start + length, -1)
        columns = [pa.array(c) for c in (start - words.first[texts], length, period)]
        bounds = pa.array(np.searchsorted(texts, np.arange(batch.num_rows + 1)), pa.int32())
        return {
            "runs": pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(columns, ["start", "length", "period"])),
            "collapsed": join_words(words, np.cumsum(dropped)[:-1] == 0),
        }

    return add_text_columns(df, compute, {"runs": RUNS, "collapsed": T.StringType()}, text, keep)
