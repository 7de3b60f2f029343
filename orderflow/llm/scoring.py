"""Score texts with a Katz backoff language model of word pairs.

A pair seen in training keeps its Good-Turing discounted share of its first word's
occurrences. What the discounts free goes to the words not seen after that word, in
proportion to their own frequency, scaled so that the chances of all words sum to one.

Training and scoring share one shuffle. Every pair of consecutive words goes to the
partition of its first word, where the counts of both are complete. The few first words
that are too common for one partition are dealt out by their second word as well, and
their totals added up afterwards. Single-word chances are needed everywhere. Those of
common words are kept in a table of bounded size that every task has. For its rare words,
each partition asks the partitions that hold the counts of all words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.words import SPACED, slices, split_words

START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
COMMON = 500_000  # at most so many words have a share of 1 / COMMON or more
RARE = np.uint64(1 << 63)
DISCOUNTED = 5  # pairs seen more often keep their full count
BLOCK_BITS = 10
_LEVEL = "zstd"


def _pack(values: np.ndarray) -> bytes:
    return len(values).to_bytes(8, "little") + pa.compress(values.tobytes(), _LEVEL, asbytes=True)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    number = int.from_bytes(packed[:8], "little")
    return np.frombuffer(pa.decompress(packed[8:], number * np.dtype(kind).itemsize, _LEVEL, asbytes=True), kind)


def _with_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All words with ``END`` after each text, and where each text begins."""
    words = split_words(texts, SPACED)
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def _dealt(words: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of rare words by the partition that holds their counts, and each one's bounds."""
    to = (words & ~RARE) % np.uint64(parts)
    order = np.argsort(to, kind="stable")
    return order, np.searchsorted(to[order], np.arange(parts + 1)).astype(np.int32)


class CommonWords:
    """The words with a large share of all tokens, and their counts."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]

    def codes(self, words: np.ndarray) -> np.ndarray:
        """Each common word's place in the table; rare words are their hashes with the top bit set."""
        if not len(self.words):
            return words | RARE
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[place] == words, place.astype(np.uint64), words | RARE)


def count_words(df: DataFrame, text: str) -> DataFrame:
    """``word`` (a hash) and ``n`` for every word of the texts and their ends."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, 16 << 20):
                found = np.concatenate([_with_ends(piece.column(text))[0] for piece in slices(part, text)])
                words, n = np.unique(found, return_counts=True)
                to = words % np.uint64(parts)
                order = np.argsort(to, kind="stable")
                edges = np.searchsorted(to[order], np.arange(parts + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(edges, x[order]) for x in (words.view(np.int64), n.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(parts), pa.int32()), *lists], ["part", "words", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = [(b.column("words").flatten().to_numpy(), b.column("counts").flatten().to_numpy()) for b in batches]
        if both:
            words, place = np.unique(np.concatenate([w for w, _ in both]), return_inverse=True)
            n = np.bincount(place, np.concatenate([c for _, c in both])).astype(np.int64)
            for start in range(0, len(words), 100_000):
                rows = [pa.array(x[start : start + 100_000]) for x in (words, n)]
                yield pa.RecordBatch.from_arrays(rows, ["word", "n"])

    sent = df.select(text).mapInArrow(count, "part int, words array<bigint>, counts array<int>")
    return sent.repartition(parts, "part").mapInArrow(add, "word bigint, n bigint")


def discounts(seen: np.ndarray) -> np.ndarray:
    """The share that a pair seen r times keeps, for r = 0 to ``DISCOUNTED``.

    ``seen[r]`` is the number of pairs seen r times, up to ``DISCOUNTED`` + 1. Where
    these numbers are too few or irregular for Good-Turing, half a count is taken off."""
    kept = np.ones(DISCOUNTED + 1)
    lost = (DISCOUNTED + 1) * seen[DISCOUNTED + 1] / max(seen[1], 1)
    for r in range(1, DISCOUNTED + 1):
        share = (r + 1) * seen[r + 1] / (r * seen[r]) if seen[r] else 0
        value = (share - lost) / (1 - lost) if lost < 1 else 0
        kept[r] = value if 0 < value < 1 else 1 - 0.5 / r
    return kept


def score_texts(df: DataFrame, training: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The model's score of every text, learnt from the rows where ``training`` is true.

    Returns per row: ``key``, ``training``, ``n_tokens`` (words and one end), ``n_known`` of
    them that occur in training, ``train_tokens``, ``base_score`` and ``score``: the log10
    probability by add-one word frequencies and by the model. Null texts are empty: they
    have their end only. Letter case A to Z doesn't count. Rows that repeat a key are
    scored each on its own. With no training rows every word is equally likely.
    """
    spark = df.sparkSession
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))  # all pairs of a partition are sorted in memory
    is_training = F.coalesce(F.col(training), F.lit(False))
    table = count_words(df.where(is_training), text).checkpoint()
    total, vocabulary = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    is_common = F.col("n") >= max(1, total / COMMON)
    found = table.where(is_common).toArrow()  # COMMON rows at most
    common = CommonWords(found["word"].to_numpy().view(np.uint64), found["n"].to_numpy().astype(np.float64))
    is_heavy = common.counts > total / (4 * parts)  # 4 * parts words at most
    heavy, heavy_counts = common.words[is_heavy], common.counts[is_heavy]
    end_count = int((table.where(F.col("word") == int(END)).agg(F.sum("n")).first()[0]) or 0)
    shared = spark.sparkContext.broadcast((common, heavy, heavy_counts))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Deal the word pairs out by their first word, sorted and packed."""
        common, heavy, _ = shared.value
        for batch in batches:
            for piece in slices(batch, text):
                after, first = _with_ends(piece.column(text))
                before = np.concatenate([[START], after[:-1]])
                before[first[:-1]] = START
                row = np.repeat(np.arange(piece.num_rows), np.diff(first))
                code = common.codes(after)
                spread = np.isin(before, heavy) | (before == START)
                to = (np.where(spread, before + after * np.uint64(31), before) >> np.uint64(20)) % np.uint64(parts)
                order = np.lexsort((code, before, to))
                edges = np.searchsorted(to[order], np.arange(parts + 1))
                before, code, row = before[order], code[order], row[order].astype(np.uint32)
                low, high = code.astype(np.uint32), (code >> np.uint64(32)).astype(np.uint32)  # packs well: most are common
                ids = piece.column("_row").to_numpy()
                learns = piece.column("_train").to_numpy(zero_copy_only=False)
                made = []
                for part, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                    if a < b:
                        heads = np.flatnonzero(np.diff(before[a:b], prepend=~before[a]))
                        rows, local = np.unique(row[a:b], return_inverse=True)
                        packed = (before[a:b][heads], np.diff(np.append(heads, b - a)).astype(np.uint32), low[a:b], high[a:b],
                                  local.astype(np.uint16 if len(rows) < 65536 else np.uint32), ids[rows], learns[rows])
                        made.append((part, len(rows) >= 65536, *map(_pack, packed)))
                columns = [pa.array(list(c), kind) for c, kind in zip(zip(*made), [pa.int32(), pa.bool_(), *[pa.binary()] * 7])]
                yield pa.RecordBatch.from_arrays(columns, _SENT)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the pairs of a partition and look up those of every text."""
        common, heavy, heavy_counts = shared.value
        made, home = [], None
        for batch in batches:
            for home, wide, *packed in zip(*[c.to_pylist() for c in batch.columns]):
                kinds = (np.uint64, np.uint32, np.uint32, np.uint32, np.uint32 if wide else np.uint16, np.int64, np.bool_)
                made.append([_unpack(x, kind) for x, kind in zip(packed, kinds)])
        if not made:
            return
        heads, lengths, code, high = (np.concatenate([m[i] for m in made]) for i in range(4))
        codes, word = np.unique(code | (high.astype(np.uint64) << np.uint64(32)), return_inverse=True)
        word = word.astype(np.int32)
        is_rare = codes >= RARE  # their chances aren't known here
        chance = np.zeros(len(codes))
        chance[~is_rare] = common.counts[codes[~is_rare].astype(np.int64)] / (total + 1)
        row = np.concatenate([m[4] + np.int32(at) for m, at in zip(made, np.cumsum([0] + [len(m[5]) for m in made]))])
        ids, learns = (np.concatenate([m[i] for m in made]) for i in (5, 6))
        del made, packed, batch, code, high
        firsts, first = np.unique(heads, return_inverse=True)
        del heads
        first = np.repeat(first.astype(np.int32), lengths)
        learnt = learns[row]
        pairs = (first.astype(np.uint64) << np.uint64(32)) | word.astype(np.uint64)
        order = np.argsort(pairs, kind="stable")
        new = np.diff(pairs[order], prepend=~pairs[order[:1]]) != 0
        pair = np.empty(len(order), np.int32)
        pair[order] = np.cumsum(new, dtype=np.int32) - 1
        leaders = order[new]
        del pairs, order, new
        times = np.bincount(pair[learnt], minlength=len(leaders))
        seen = times > 0
        of, follower, own = first[leaders][seen], word[leaders][seen], times[seen]
        n = np.bincount(of, own, len(firsts))
        place = np.minimum(np.searchsorted(heavy, firsts), max(0, len(heavy) - 1))
        is_heavy = (heavy[place] == firsts) if len(heavy) else np.zeros(len(firsts), bool)
        n[is_heavy] = heavy_counts[place[is_heavy]] if len(heavy) else 0
        n[firsts == START] = end_count
        # Of each first word: the count held by its pairs of each low count, and its followers' chances.
        low = [np.bincount(of[own == r], minlength=len(firsts)) * r for r in range(1, DISCOUNTED + 1)]
        taken = np.bincount(of, chance[follower], len(firsts))
        of_pair = times.astype(np.int32)[pair]
        del pair
        texts, text_of = np.unique(ids, return_inverse=True)
        text_of = text_of.astype(np.int32)[row]
        del row
        sums = np.zeros((DISCOUNTED + 3, len(texts)))
        for start in range(0, len(first), 1 << 19):  # keeps the values in between small
            some = slice(start, start + (1 << 19))
            head, r, text_no, new = first[some], of_pair[some], text_of[some], of_pair[some] == 0
            add = lambda values: np.bincount(text_no, values, len(texts))
            is_word = firsts[head] != START
            sums[0] += add(np.where(is_word, np.log10(n + 1)[head], 0))
            sums[1] += add(is_word & (n[head] > 0))
            sums[2] += add(np.log10(np.where(new, np.where(is_rare, 1, chance)[word[some]], r / (n[head] + 1))))
            for level in range(1, DISCOUNTED + 1):
                sums[2 + level] += add(r == level)
        unseen = of_pair == 0
        del of_pair
        needed, local = np.unique(first[unseen], return_inverse=True)
        split = np.flatnonzero(is_heavy | (firsts == START))
        kept = np.union1d(needed, split)
        # What rare words add later: to the score of texts, and to the chances of followers.
        late = unseen & is_rare[word]
        pair = is_rare[follower] & np.isin(of, kept)
        asked, place = np.unique(np.concatenate([word[late], follower[pair]]), return_inverse=True)
        columns = [
            texts, sums.astype(np.float32).ravel(),
            np.concatenate([np.bincount(np.minimum(own, DISCOUNTED + 2), minlength=DISCOUNTED + 3)]).astype(np.int64),
            firsts[kept], np.concatenate([x[kept].astype(np.float64) for x in (n, taken, *low)]),
            np.searchsorted(kept, needed)[local].astype(np.uint32), text_of[unseen].astype(np.uint32), np.isin(kept, split),
            codes[asked], place.astype(np.uint32), text_of[late].astype(np.uint32), np.searchsorted(kept, of[pair]).astype(np.uint32),
        ]
        packed = [pa.array([_pack(c)], pa.binary()) for c in columns]
        yield pa.RecordBatch.from_arrays([pa.array([home], pa.int32()), *packed], ["home", *_COUNTED, *_ASKED])

    numbered = df.select(F.col(key).alias("_key"), text, is_training.alias("_train")).withColumn("_row", F.monotonically_increasing_id())
    sent = numbered.select("_row", text, "_train").mapInArrow(send, "part int, wide boolean, " + ", ".join(f"{c} binary" for c in _SENT[2:]))
    binaries = lambda names: ", ".join(f"{c} binary" for c in names)
    counted = sent.repartition(parts, "part").mapInArrow(count, "home int, " + binaries([*_COUNTED, *_ASKED])).checkpoint()

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Deal the rare words that a partition needs out to those who hold their counts."""
        for batch in batches:
            for home, packed in zip(*[c.to_pylist() for c in batch.columns]):
                words = _unpack(packed, np.uint64)
                order, edges = _dealt(words, parts)
                lists = pa.ListArray.from_arrays(edges, words[order].view(np.int64))
                asked = pa.RecordBatch.from_arrays([pa.array(np.arange(parts), pa.int32()), pa.array(np.full(parts, home), pa.int32()), lists], ["part", "home", "words"])
                yield asked.filter(pa.array(np.diff(edges) > 0))

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        """The counts of the words asked for, 0 for unknown ones."""
        lists = asked["words"].combine_chunks()
        words, known, n = lists.flatten().to_numpy(), held["code"].to_numpy(), held["n"].to_numpy()
        order = np.argsort(known)
        place = order[np.minimum(np.searchsorted(known, words, sorter=order), len(known) - 1)] if len(known) else None
        counts = np.where(known[place] == words, n[place], 0) if len(known) else np.zeros(len(words), np.int64)
        edges = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).astype(np.int32)
        return pa.table({"home": asked["home"], "part": asked["part"], "counts": pa.ListArray.from_arrays(edges, counts)})

    def add_rare(counted: pa.Table, answers: pa.Table) -> pa.Table:
        """Add what a partition's rare words contribute, now that their counts are known."""
        row = {c: counted[c][0].as_py() for c in counted.column_names}
        words, place, text_of, first = (_unpack(row[c], k) for c, k in zip(_ASKED, (np.uint64, np.uint32, np.uint32, np.uint32)))
        order, edges = _dealt(words, parts)
        counts = np.zeros(len(words))
        for part, found in zip(answers["part"].to_pylist(), answers["counts"]):
            counts[order[edges[part] : edges[part + 1]]] = found.values.to_numpy()
        sums = _unpack(row["sums"], np.float32).reshape(DISCOUNTED + 3, -1).copy()
        facts = _unpack(row["facts"], np.float64).reshape(DISCOUNTED + 2, -1).copy()
        # An unknown word is as likely as one that was seen once.
        sums[2] += np.bincount(text_of, np.log10(np.maximum(counts, 1) / (total + 1))[place[: len(text_of)]], sums.shape[1])
        facts[1] += np.bincount(first, counts[place[len(text_of) :]] / (total + 1), facts.shape[1])
        row |= {"sums": _pack(sums.ravel()), "facts": _pack(facts.ravel())}
        return pa.table({c: pa.array([row[c]], pa.binary()) for c in _COUNTED})

    code = F.col("word").bitwiseOR(F.lit(-(1 << 63)))
    held = table.where(~is_common).select(code.alias("code"), "n").withColumn("part", F.expr(f"int(pmod(code & {(1 << 63) - 1}, {parts}))"))
    asked = counted.select("home", "asked").mapInArrow(ask, "part int, home int, words array<bigint>")
    answers = asked.groupBy("part").cogroup(held.groupBy("part")).applyInArrow(answer, "home int, part int, counts array<bigint>")
    counted = counted.groupBy("home").cogroup(answers.groupBy("home")).applyInArrow(add_rare, binaries(_COUNTED)).checkpoint()

    seen = np.zeros(DISCOUNTED + 3)
    by_times = counted.select("seen").mapInArrow(_times_seen, "times int, pairs bigint")
    for times, pairs in by_times.groupBy("times").agg(F.sum("pairs")).collect():  # a few rows
        seen[times] = pairs
    facts = [f"fact{i}" for i in range(DISCOUNTED + 2)]
    dealt = counted.select("firsts", "facts", "split").mapInArrow(_split_facts, "word bigint, " + ", ".join(f"{f} double" for f in facts))
    dealt = dealt.groupBy("word").agg(F.max("fact0").alias("fact0"), *[F.sum(f).alias(f) for f in facts[1:]])
    held = {row[0]: np.array(row[1:]) for row in dealt.collect()}  # 4 * parts words and START at most
    keeps = discounts(seen)
    model = spark.sparkContext.broadcast((keeps, held))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keeps, held = model.value
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                kinds = (np.int64, np.float32, np.int64, np.uint64, np.float64, np.uint32, np.uint32, np.bool_)
                texts, sums, _, firsts, facts, of, text_of, split = (_unpack(x, k) for x, k in zip(row, kinds))
                sums, facts = sums.reshape(DISCOUNTED + 3, -1).astype(np.float64), facts.reshape(DISCOUNTED + 2, -1).copy()
                for i in np.flatnonzero(split):
                    facts[:, i] = held[int(firsts[i].view(np.int64))]
                free = (1 + (1 - keeps[1:]) @ facts[2:]) / (facts[0] + 1)
                backoff = np.log10(free / np.maximum(1 - facts[1], 1e-12))
                score = sums[2] + np.log10(keeps[1:]) @ sums[3:] + np.bincount(text_of, backoff[of], len(texts))
                blocks, edges = np.unique(texts >> BLOCK_BITS, return_index=True)
                edges = np.append(edges, len(texts)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(edges, x) for x in (texts, sums[0], sums[1], score)]
                yield pa.RecordBatch.from_arrays([pa.array(blocks), *lists], ["block", *_SCORED])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add up what the partitions have found for each text."""
        made = [[batch.column(c).flatten().to_numpy() for c in _SCORED] for batch in batches]
        if made:
            texts, values = (np.concatenate([m[0] for m in made]), [np.concatenate([m[i] for m in made]) for i in (1, 2, 3)])
            rows, place = np.unique(texts, return_inverse=True)
            columns = [rows, *[np.bincount(place, v, len(rows)) for v in values]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], _SCORED)

    # Sums travel as arrays, one for each block of neighbouring texts and partition.
    scored = counted.mapInArrow(finish, "block bigint, _row array<bigint>, base array<double>, known array<double>, score array<double>")
    scored = scored.repartition(parts, "block").mapInArrow(add, "_row bigint, base double, known double, score double")

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, text):
                number = split_words(piece.column(text), SPACED).counts + 1
                yield pa.RecordBatch.from_arrays([*[piece.column(c) for c in ("_row", "_key", "_train")], pa.array(number)], ["_row", "_key", "_train", "n_tokens"])

    fields = [df.schema[key].dataType.simpleString(), "boolean"]
    rows = numbered.mapInArrow(lengths, f"_row bigint, _key {fields[0]}, _train {fields[1]}, n_tokens bigint")
    scale = float(np.log10(total + vocabulary + 1)) if total else 0.0
    return rows.join(scored, "_row").select(
        F.col("_key").alias(key),
        F.col("_train").alias("training"),
        "n_tokens",
        (F.col("known") + int(end_count > 0)).cast("bigint").alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") + float(np.log10(end_count + 1)) - F.col("n_tokens") * scale).alias("base_score"),
        "score",
    )


_SCORED = ["_row", "base", "known", "score"]
_SENT = ["part", "wide", "firsts", "lengths", "low", "high", "rows", "ids", "learns"]
_COUNTED = ["texts", "sums", "seen", "firsts", "facts", "unseen_first", "unseen_text", "split"]
_ASKED = ["asked", "place", "late_text", "late_first"]


def _times_seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many pairs a partition has seen so many times."""
    for batch in batches:
        for (seen,) in zip(batch.column("seen").to_pylist()):
            pairs = _unpack(seen, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(pairs)), pa.int32()), pa.array(pairs)], ["times", "pairs"])


def _split_facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A partition's totals of the first words that are dealt out over several."""
    for batch in batches:
        for firsts, facts, split in zip(*[c.to_pylist() for c in batch.columns]):
            chosen = _unpack(split, np.bool_)
            values = _unpack(facts, np.float64).reshape(DISCOUNTED + 2, -1)[:, chosen]
            words = _unpack(firsts, np.uint64)[chosen].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words), *map(pa.array, values)], ["word", *[f"fact{i}" for i in range(DISCOUNTED + 2)]]
            )
