"""Find phrases whose words stand together more often than chance.

A phrase can only be frequent if all its parts are. So phrases are counted from short to
long, and long ones only where their parts were frequent. The frequent phrases form a
stream of counts that is kept in two orders: by their first words, where a phrase follows
its own beginnings, and by their last words, where it follows its own ends. One sweep over
each order gives the counts of a phrase's parts and tells which phrases a longer one
stands for; then the two streams are merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.words import Words, gather_spans, hash_spans, runs, slices, split_words, text_bytes
from orderflow.operators.ranking import sort_in_pieces
from orderflow.session import shared_work_dir

FILTER_BITS = 27
HELD = 1 << 20  # counts that a task keeps before it passes them on

_BYTES = np.arange(256)
_BREAK = np.isin(_BYTES, [ord(c) for c in ".,;:!?"]) | ((_BYTES >= 10) & (_BYTES <= 13))
_WORD = ~(_BREAK | (_BYTES == 32) | (_BYTES == 9))
_PLAIN = np.arange(256, dtype=np.uint8)  # lower case, and spaces for tabs
_PLAIN[65:91] += 32
_PLAIN[9] = 32


def frequent_phrases(df: DataFrame, least: int = 100, longest: int = 5, text: str = "text", lang: str = "lang") -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times in a language.

    Returns ``lang``, ``words``, ``number`` (occurrences, overlapping ones included) and
    ``total``, the number of all words of the language. Punctuation and line ends part
    phrases; A to Z are lower-cased. Null and empty texts have no words; texts without a
    language are ``und``.

    Phrases are first counted by their hashes. Which ones may be frequent is kept as a table
    of 2**27 bits, whatever their number, and these are then counted by their words. A bit
    that several phrases share lets some rare ones be counted in vain.
    """
    shared_work_dir(df.sparkSession)
    texts = df.select(F.col(text).alias("text"), F.coalesce(F.col(lang), F.lit("und")).alias("lang"))
    table = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    # Phrases of four words and more are few by then and are counted together.
    for sizes in [[size] for size in range(1, min(longest, 3) + 1)] + [list(range(4, longest + 1))] * (longest > 3):
        known = df.sparkSession.sparkContext.broadcast(table)
        hashed = texts.mapInArrow(_hash_counter(sizes, known), "key bigint, number bigint")
        table = table | _bits_of(hashed.groupBy("key").agg(F.sum("number").alias("number")).where(F.col("number") >= least))
        known.destroy()
    known = df.sparkSession.sparkContext.broadcast(table)
    counted = texts.mapInArrow(_phrase_counter(longest, known), "lang string, phrase string, number bigint")
    sums = counted.groupBy("lang", "phrase").agg(F.sum("number").alias("number"))
    found = sums.where((F.col("number") >= least) | F.col("phrase").isNull()).checkpoint()
    totals = found.where("phrase is null").select("lang", F.col("number").alias("total"))
    phrases = found.where("phrase is not null").join(totals, "lang")
    return phrases.select("lang", F.split("phrase", " ").alias("words"), "number", "total")


@dataclass
class _Phrases:
    """Where the phrases of some texts begin, by size, and their hashes."""

    words: Words
    langs: pa.DictionaryArray

    def __post_init__(self):
        data, bounds = text_bytes(self.langs.dictionary)
        self.lang = self.langs.indices.to_numpy(zero_copy_only=False)[self.words.text_of_word]
        self.salt = hash_spans(data, bounds[:-1], bounds[1:], False)[self.lang]
        self.piece = np.cumsum(_BREAK[self.words.data], dtype=np.int32)[self.words.starts] + self.words.text_of_word

    def keys(self, size: int) -> np.ndarray:
        return runs(self.words.hashes, size) + self.salt[: max(0, len(self.salt) - size + 1)]

    def unbroken(self, size: int) -> np.ndarray:
        count = max(0, len(self.piece) - size + 1)
        return self.piece[:count] == self.piece[len(self.piece) - count :]


def _phrases_of(batches: Iterator[pa.RecordBatch]) -> Iterator[_Phrases]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield _Phrases(split_words(part.column("text"), _WORD), pc.dictionary_encode(part.column("lang")))


def _summed(counts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the ``number`` of rows with the same ``key`` over the slices of a task's texts.

    Frequent phrases are in many slices. Of their other columns the first row's are kept.
    Sums are passed on when more than half of ``HELD`` rows have different keys."""
    held: list[pa.RecordBatch] = []

    def total() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        held.clear()
        key = rows.column("key").to_numpy()
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
        number = np.add.reduceat(rows.column("number").to_numpy()[order], first)
        rows = rows.take(pa.array(order[first]))
        return rows.set_column(rows.schema.get_field_index("number"), "number", pa.array(number))

    def parts(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start in range(0, rows.num_rows, 100_000):
            yield rows.slice(start, 100_000)

    for batch in counts:
        if batch.num_rows:
            held.append(batch)
        if sum(one.num_rows for one in held) >= HELD:
            rows = total()
            if rows.num_rows > HELD // 2:
                yield from parts(rows)
            else:
                held.append(rows)
    if held:
        yield from parts(total())


def _hash_counter(sizes: list[int], known: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that counts the hashes of its texts' phrases of the given sizes.

    Phrases with a part, one word shorter than the first size, that isn't ``known`` are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shorter = sizes[0] - 1
        for texts in _phrases_of(batches):
            frequent = _has_bit(known.value, texts.keys(shorter)) if shorter else None
            for size in sizes:
                counted = texts.unbroken(size)
                for step in range(size - shorter + 1 if shorter else 0):
                    counted &= frequent[step : step + len(counted)]
                keys, number = np.unique(texts.keys(size)[counted], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(number)], ["key", "number"])

    return lambda batches: _summed(count(batches))


def _phrase_counter(longest: int, known: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that counts the ``known`` phrases of its texts, and as a null phrase all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "lang", "phrase", "number"]
        for texts in _phrases_of(batches):
            langs = texts.langs.dictionary
            data, bounds = text_bytes(langs)
            salt = hash_spans(data, bounds[:-1], bounds[1:], False)
            total = np.bincount(texts.lang, minlength=len(langs))
            yield pa.RecordBatch.from_arrays([pa.array(salt.view(np.int64)), langs, pa.nulls(len(langs), pa.string()), pa.array(total)], names)
            for size in range(1, longest + 1):
                keys = texts.keys(size)
                at = np.flatnonzero(texts.unbroken(size) & _has_bit(known.value, keys))
                found, first, number = np.unique(keys[at], return_index=True, return_counts=True)
                at = at[first]
                columns = [found.view(np.int64), langs.take(pa.array(texts.lang[at])), _phrases(texts.words, at, size), number]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _summed(count(batches)):
            yield batch.select(["lang", "phrase", "number"])

    return run


def _phrases(words: Words, at: np.ndarray, size: int) -> pa.Array:
    """The phrases that begin at the given words, with single spaces."""
    starts, ends = words.starts[at], words.ends[at + size - 1]
    letters = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    found = gather_spans(_PLAIN[words.data], starts, ends)
    if (ends - starts > letters[at + size] - letters[at] + size - 1).any():
        found = pc.replace_substring_regex(found, " +", " ")
    return found


def _bits_of(keys: DataFrame) -> np.ndarray:
    """A table with one bit set per key."""
    place = F.shiftrightunsigned("key", 64 - FILTER_BITS) + 1
    rows = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for part, bits in rows.collect():  # 16 MB at most
        table[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def _has_bit(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bits = (8 * len(table)).bit_length() - 1
    place = (keys >> np.uint64(64 - bits)).astype(np.int64)
    return (table[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def counts_of_beginnings(phrases: DataFrame, longest: int) -> DataFrame:
    """Add ``parts``: how often a phrase's first word occurs, its first two, and so on.

    In the order of their words, the last phrase of k words before a longer one is what
    that one begins with. A partition learns from a table with one row per partition
    which phrases came last before its own."""
    placed = sort_in_pieces(phrases, [F.asc("lang"), F.asc("words")])
    sizes = range(1, longest)
    of_size = lambda k: F.when(F.size("words") == k, F.col("number"))
    ends = placed.groupBy("_piece").agg(*[F.max_by(of_size(k), F.when(F.size("words") == k, F.col("_at"))).alias(f"_{k}") for k in sizes])
    earlier = Window.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(F.col("_piece").alias("_of"), *[F.last(f"_{k}", True).over(earlier).alias(f"_{k}") for k in sizes])
    so_far = Window.partitionBy("_piece").orderBy("_at")
    swept = placed.select("*", *[F.last(of_size(k), True).over(so_far).alias(f"_own_{k}") for k in sizes])
    parts = F.slice(F.array(*[F.coalesce(f"_own_{k}", f"_{k}") for k in sizes]), F.lit(1), F.size("words") - 1)
    joined = swept.join(F.broadcast(carried), F.col("_piece") == F.col("_of"))
    return joined.select(*phrases.columns, parts.alias("parts"))


def find_collocations(
    df: DataFrame, least: int = 100, longest: int = 5, covered: int = 100, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """Phrases of two words or more with their association score.

    Returns ``lang``, ``phrase``, ``number`` (a), ``left`` and ``right`` (l and r, the
    counts of the two parts), ``total`` (n, the language's words) and ``score``,
    1000 a n / (l r) rounded down, of the cut at which it is least, the first such cut.
    A phrase is left out if a longer one that holds it occurs in ``covered`` per cent of
    its places or more. Texts are read as in ``frequent_phrases``; an empty table gives
    an empty result."""
    phrases = frequent_phrases(df, least, longest, text, lang)
    forward = counts_of_beginnings(phrases, longest).where(F.size("words") > 1)
    backward = counts_of_beginnings(phrases.withColumn("words", F.reverse("words")), longest).where(F.size("words") > 1)

    # A longer phrase that takes a phrase's place does so with each word it adds.
    stands_for = lambda stream: stream.where(F.col("number") * 100 >= F.element_at("parts", -1) * covered)
    shorter = F.slice("words", F.lit(1), F.size("words") - 1)
    replaced = stands_for(forward).select("lang", shorter.alias("words")).union(
        stands_for(backward).select("lang", F.reverse(shorter).alias("words"))
    )
    ends = backward.select("lang", F.reverse("words").alias("words"), F.reverse("parts").alias("ends"))
    wide = lambda count: count.cast("decimal(19,0)")
    score = lambda left, right: F.call_function("div", wide(F.col("number") * 1000) * wide(F.col("total")), wide(left) * wide(right))
    cuts = F.transform("parts", lambda left, i: F.struct(score(left, F.get("ends", i)).alias("score"), i, left.alias("left"), F.get("ends", i).alias("right")))
    scored = forward.join(ends.hint("merge"), ["lang", "words"]).join(replaced, ["lang", "words"], "left_anti")
    return scored.withColumn("cut", F.array_min(cuts)).select(
        "lang", F.array_join("words", " ").alias("phrase"), "number", "cut.left", "cut.right", "total", "cut.score"
    )
