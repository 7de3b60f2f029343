"""Pack tokenised texts into training sequences of a fixed length.

Each task packs its texts as they come, in bounded space: a few sequences stay
open, a piece goes into the one it fills best, and when it fits none, the fullest
is closed to make room. What is still open at a task's end is packed again by ever
fewer tasks, so that little padding remains however many tasks there were.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.llm.words import SPACED, slices, split_words

LENGTH = 2048
END_ID = 1
OPEN = 64

PIECES = T.StructType([
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("ids_crc32", T.LongType()),
    T.StructField("doc_tokens", T.LongType()),
    T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType()),
])


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words seen before.

    This holds for tokenizers that never join text across white space, drop the white
    space itself and never join a letter with punctuation but the apostrophe. So words
    are remembered without their commas and quotes, which leaves fewer of them to
    encode. The memory is emptied when it reaches ``most`` words.
    """

    def __init__(self, path: str, most: int = 2_000_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        special = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        self.sides = np.zeros(256, np.uint8)
        self.sides[[ord(c) for c in string.ascii_letters]] = 1
        self.sides[[ord(c) for c in string.punctuation if c not in "'" + special]] = 2
        self.most = most
        self.forget()

    def forget(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.place = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)
        self.first = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and where those of each text begin."""
        words = split_words(texts, SPACED, fold_case=False, sides=self.sides)
        hashes, example, codes = np.unique(words.hashes, return_index=True, return_inverse=True)
        spot = np.searchsorted(self.known, hashes)
        fresh = np.append(self.known, np.uint64(0))[spot] != hashes if len(self.known) else np.ones(len(hashes), bool)
        if len(self.known) + fresh.sum() > self.most and len(self.known):
            self.forget()
            fresh[:] = True
        if fresh.any():
            self._learn(words, hashes[fresh], example[fresh])
        entry = self.place[np.searchsorted(self.known, hashes)][codes]
        lengths = (self.first[1:] - self.first[:-1])[entry]
        ends = np.cumsum(lengths)
        take = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[entry] - (ends - lengths), lengths)
        return self.ids[take], np.concatenate([[0], ends])[words.first]

    def _learn(self, words, hashes: np.ndarray, example: np.ndarray) -> None:
        data = words.data.tobytes()
        spans = zip(words.starts[example].tolist(), words.ends[example].tolist())
        found = self.tokenizer.encode_batch_fast([data[a:b].decode() for a, b in spans], add_special_tokens=False)
        lists = [x.ids for x in found]
        lengths = np.fromiter(map(len, lists), np.int64, len(lists))
        entries = len(self.first) - 1 + np.arange(len(lists))
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in lists for i in x), np.uint32, lengths.sum())])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known, self.place = known[order], np.concatenate([self.place, entries])[order]


class OpenSequences:
    """A fixed number of open sequences that pieces are placed into by best fit."""

    def __init__(self, length: int, number: int, first_id: int):
        self.length, self.number, self.next_id = length, number, first_id
        self.room: dict[int, int] = {}
        self.pieces: dict[int, list] = {}

    def place(self, size: int, piece: tuple) -> list[tuple[int, list]]:
        """Place one piece; returns the sequences this closes."""
        closed = []
        best = min((i for i, room in self.room.items() if room >= size), key=self.room.get, default=None)
        if best is None:
            if len(self.room) >= self.number:
                closed.append(self.close(min(self.room, key=self.room.get)))
            best = self.next_id
            self.next_id += 1
            self.room[best], self.pieces[best] = self.length, []
        self.pieces[best].append((*piece, self.length - self.room[best]))
        self.room[best] -= size
        if not self.room[best]:
            closed.append(self.close(best))
        return closed

    def close(self, sequence: int) -> tuple[int, list]:
        del self.room[sequence]
        return sequence, self.pieces.pop(sequence)


_encoders: dict[str, WordEncoder] = {}


def pack_texts(
    df: DataFrame,
    tokenizer: str,
    text: str = "text",
    key: str = "doc_id",
    length: int = LENGTH,
    open_sequences: int = OPEN,
    keep_ids: bool = False,
) -> DataFrame:
    """Cut every text's ids into pieces and give each a place in a sequence.

    A text's ids are those of its words and one end id; a null or empty text has the
    end id only. Full sequences are cut from a long text first, so that only its rest
    needs a partner. Each row is a piece: the text's key, ``start`` among its ids,
    ``length``, ``ids_crc32`` of the ids as little-endian 32-bit numbers, ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence, and with ``keep_ids`` the ``ids``.
    Repeated rows are packed each on its own; columns but the key aren't returned.
    """
    kind = df.schema[key]
    ids = [T.StructField("ids", T.ArrayType(T.IntegerType()))] * keep_ids
    schema = T.StructType([T.StructField("key", kind.dataType), *PIECES, *ids, T.StructField("open", T.BooleanType())])

    def first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = WordEncoder(tokenizer)
        windows = OpenSequences(length, open_sequences, TaskContext.get().partitionId() << 40)
        waiting: dict[int, tuple] = {}
        number = 0
        for batch in batches:
            for part in slices(batch, text):
                found, first = _encoders[tokenizer].encode(part.column(text))
                found = np.insert(found, first[1:], END_ID).astype("<u4")
                first = first + np.arange(len(first))
                done = []
                keys = part.column(key).to_pylist()
                for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                    for start in range(a, b, length):
                        own = found[start : min(b, start + length)]
                        waiting[number] = (keys[i], start - a, len(own), zlib.crc32(own), b - a, own if keep_ids else None)
                        for sequence, pieces in windows.place(len(own), (number,)):
                            done += [(*waiting.pop(n), sequence, offset) for n, offset in pieces]
                        number += 1
                yield _batch(done, schema, keep_ids, False)
        left = [(*waiting[n], sequence, offset) for sequence, pieces in windows.pieces.items() for n, offset in pieces]
        yield _batch(left, schema, keep_ids, True)

    placed = df.select(F.col(key), F.col(text)).mapInArrow(first_pass, schema).checkpoint()
    tasks, level, results = placed.rdd.getNumPartitions(), 1, []
    while tasks > 1:
        tasks = -(-tasks // 32)
        results.append(placed.where(~F.col("open")))
        again = placed.where("open").repartition(tasks, "sequence_id").sortWithinPartitions(F.desc("length"), "key", "start")
        placed = again.mapInArrow(_merger(schema, length, open_sequences, keep_ids, level), schema).checkpoint()
        level += 1
    for part in results:
        placed = placed.unionByName(part)
    return placed.drop("open").withColumnRenamed("key", key)


def _merger(schema: T.StructType, length: int, number: int, keep_ids: bool, level: int):
    """Packs pieces of sequences that earlier tasks left open."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = OpenSequences(length, number, (level << 56) + (TaskContext.get().partitionId() << 40))
        for batch in batches:
            done = []
            columns = [batch.column(c).to_pylist() for c in ("key", "start", "length", "ids_crc32", "doc_tokens")]
            columns.append([x.values.to_numpy() for x in batch.column("ids")] if keep_ids else [None] * batch.num_rows)
            for piece in zip(*columns):
                for sequence, pieces in windows.place(piece[2], piece):
                    done += [(*x[:-1], sequence, x[-1]) for x in pieces]
            yield _batch(done, schema, keep_ids, False)
        left = [(*x[:-1], sequence, x[-1]) for sequence, pieces in windows.pieces.items() for x in pieces]
        yield _batch(left, schema, keep_ids, True)

    return run


def _batch(rows: list[tuple], schema: T.StructType, keep_ids: bool, is_open: bool) -> pa.RecordBatch:
    from pyspark.sql.pandas.types import to_arrow_schema

    key, start, size, crc, tokens, ids, sequence, offset = zip(*rows) if rows else [()] * 8
    columns = [key, start, size, crc, tokens, sequence, offset, *[ids] * keep_ids, [is_open] * len(rows)]
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, to_arrow_schema(schema))], schema.fieldNames())
