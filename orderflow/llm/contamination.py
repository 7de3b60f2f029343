"""Find and remove training texts that repeat benchmark passages word for word.

Each run of documents in a task is a shard. Its suffix array holds the positions
whose first words occur in the benchmark, sorted by the words that follow; every
benchmark suffix is then looked up in it by binary search, which gives all the
places where its window of words stands. The benchmark is a query set: it is read
in blocks of bounded size, and each block is sent to the tasks and searched for in
all documents, in one stage and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.llm.tables import add_text_columns
from orderflow.llm.words import ALPHANUMERIC, runs, split_words

WINDOW = 10
BLOCK_CHARS = 16 << 20
# Positions enter the suffix array if their first words open a benchmark window.
OPENING = 4

FIELDS = {
    "n_words": T.LongType(),
    "hits": T.ArrayType(T.LongType()),
    "items": T.ArrayType(T.StringType()),
}


class BenchmarkBlock:
    """The windows of some benchmark items, by length, sorted by their words."""

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int = WINDOW):
        words = split_words(pa.array(texts, pa.large_string()), ALPHANUMERIC)
        self.ids = np.array(ids, dtype=object)
        self.by_length = []
        counts = words.counts
        lengths = np.minimum(counts, window)
        for length in np.unique(lengths[lengths > 0]):
            items = np.flatnonzero(lengths == length)
            number = counts[items] - length + 1
            item = np.repeat(items, number)
            within = np.arange(len(item)) - np.repeat(np.cumsum(number) - number, number)
            at = words.first[:-1][item] + within
            keys, inverse = np.unique(_suffixes(words.hashes, at, length), return_inverse=True)
            owners = np.unique(np.stack([inverse, item]), axis=1)
            first = np.searchsorted(owners[0], np.arange(len(keys) + 1))
            opening = min(int(length), OPENING)
            openings = np.unique(runs(words.hashes, opening)[at])
            self.by_length.append((int(length), keys, first, owners[1], opening, openings))


def _suffixes(hashes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The words from each position on, as byte strings that sort by them."""
    rows = hashes.astype(">u8")[at[:, None] + np.arange(length)]
    return np.ascontiguousarray(rows).view(f"S{8 * length}").reshape(len(at))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Positions of the values that are in a sorted array."""
    filled = np.zeros(1 << 16, bool)
    filled[(known & np.uint64(0xFFFF)).astype(np.int64)] = True
    maybe = np.flatnonzero(filled[(values & np.uint64(0xFFFF)).astype(np.int64)])
    place = np.minimum(np.searchsorted(known, values[maybe]), len(known) - 1)
    return maybe[known[place] == values[maybe]]


def search_shard(texts: pa.Array, block: BenchmarkBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where the block's windows stand in some texts.

    Returns the number of words of each text, one flag per word that is inside a
    window, the first word of each text, and pairs of (text, item) that share one.
    """
    words = split_words(texts, ALPHANUMERIC)
    edge = np.zeros(len(words.hashes) + 1, np.int64)
    pairs = [np.empty((2, 0), np.int64)]
    for length, keys, first, owners, opening, openings in block.by_length:
        at = _among(runs(words.hashes, opening), openings)
        text = np.searchsorted(words.first, at, "right") - 1
        fits = at + length <= words.first[text + 1]
        at, text = at[fits], text[fits]
        if not len(at):
            continue
        suffixes = _suffixes(words.hashes, at, length)
        order = np.argsort(suffixes)
        suffixes, at, text = suffixes[order], at[order], text[order]
        low, high = np.searchsorted(suffixes, keys, "left"), np.searchsorted(suffixes, keys, "right")
        found = np.flatnonzero(high > low)
        number = (high - low)[found]
        key = np.repeat(found, number)
        place = np.repeat(low[found], number) + np.arange(len(key)) - np.repeat(np.cumsum(number) - number, number)
        np.add.at(edge, at[place], 1)
        np.add.at(edge, at[place] + length, -1)
        text, key = np.unique(np.stack([text[place], key]), axis=1)
        number = (first[1:] - first[:-1])[key]
        spot = np.repeat(first[:-1][key], number) + np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
        pairs.append(np.stack([np.repeat(text, number), owners[spot]]))
    return words.counts, np.cumsum(edge[:-1]) > 0, words.first, np.unique(np.concatenate(pairs, axis=1), axis=1)


def benchmark_blocks(benchmark: DataFrame, item: str, text: str, window: int, block_chars: int) -> Iterator[BenchmarkBlock]:
    """Read the benchmark in blocks of at most ``block_chars``, or one item."""
    ids: list[str | None] = []
    texts: list[str | None] = []
    size = 0
    rows = benchmark.select(F.col(item).cast("string"), F.col(text)).where(F.length(text) > 0)
    for key, value in rows.toLocalIterator():
        if ids and size + len(value) > block_chars:
            yield BenchmarkBlock(ids, texts, window)
            ids, texts, size = [], [], 0
        ids.append(key)
        texts.append(value)
        size += len(value)
    yield BenchmarkBlock(ids, texts, window)


def find_benchmark_passages(
    df: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_chars: int = BLOCK_CHARS,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add ``n_words``, ``hits`` and ``items`` to each text.

    ``hits`` lists the runs of words found in the benchmark as start, end, start,
    end and so on, ends exclusive; ``items`` are the distinct ids of the items with
    a window in the text, as strings. A window is ``window`` consecutive words of an
    item, or all words of a shorter one; letter case A to Z and punctuation don't
    count. Null and empty texts have no words and no hits; an item without an id
    still gives hits, and a null in ``items``. Input columns with these names are
    replaced.
    """
    context = df.sparkSession.sparkContext
    kept = [c for c in (df.columns if keep is None else keep) if c not in FIELDS]
    found = df.select(*dict.fromkeys([*kept, text]))
    earlier = False
    for block in benchmark_blocks(benchmark, item, item_text, window, block_chars):
        shared = context.broadcast(block)
        columns = [*dict.fromkeys([*kept, text])]
        found = add_text_columns(found, _searcher(shared, text, earlier), FIELDS, text, columns + list(FIELDS) * earlier)
        earlier = True
    return found.select(*kept, *FIELDS)


def _searcher(shared, text: str, earlier: bool):
    def compute(batch: pa.RecordBatch) -> dict[str, object]:
        block = shared.value
        counts, hit, first, (owner, item) = search_shard(batch.column(text), block)
        before_hits = batch.column("hits").to_pylist() if earlier else None
        before_items = batch.column("items").to_pylist() if earlier else None
        names = block.ids[item]
        hits: list[list[int]] = [[]] * batch.num_rows
        items: list[list[str]] = [[]] * batch.num_rows
        touched = set(np.unique(owner).tolist())
        if earlier:
            touched |= {i for i, x in enumerate(before_hits) if x}
        for i in touched:
            own = hit[first[i] : first[i + 1]].copy()
            mine = {*names[np.searchsorted(owner, i) : np.searchsorted(owner, i, "right")]}
            if earlier:
                for start, end in zip(before_hits[i][::2], before_hits[i][1::2]):
                    own[start:end] = True
                mine |= {*before_items[i]}
            hits[i] = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]))).tolist()
            items[i] = sorted(mine, key=lambda x: (x is None, x))
        return {"n_words": counts, "hits": hits, "items": items}

    return compute


def remove_contaminated(df: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows of ``df``, with its columns, that share no window with the benchmark."""
    clashing = [c for c in df.columns if c in FIELDS]
    renamed = df.withColumnsRenamed({c: f"_own_{c}" for c in clashing})
    found = find_benchmark_passages(renamed, benchmark, f"_own_{text}" if text in clashing else text, **options)
    return found.where(F.size("hits") == 0).drop(*FIELDS).withColumnsRenamed({f"_own_{c}": c for c in clashing})
