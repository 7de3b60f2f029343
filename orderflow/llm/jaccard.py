"""Link documents whose word shingles have a high Jaccard similarity, exactly.

Documents that may be similar are put into groups of bounded size, and the union of
each group's shingles is kept. A document's overlap with the union bounds its
similarity to every member, so a group is opened only if that bound reaches the
threshold; its members are then compared one by one.

Which groups a document has to ask is found by blocks of shingles. Two sets with the
wanted similarity differ in at most D shingles. If both are dealt by hash into more
than D blocks, one block at least is equal in both. A block is far rarer than a single
shingle, so a line that a third of all documents share brings few of them together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.llm.components import connected_components
from orderflow.llm.tables import add_text_columns
from orderflow.llm.words import SPACED, mix, shingles, slices, split_words

# Shingles of the members of a group, and of the documents that ask it at once.
GROUP_TOKENS = 200_000
BROADCAST_NODES = 2_000_000


def text_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and where each text's begin."""
    found, text, _ = shingles(split_words(texts, SPACED), size)
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    found, text = found[new], text[new]
    return found, np.searchsorted(text, np.arange(len(texts) + 1))


def _totals(values: np.ndarray, place: np.ndarray, length: int) -> np.ndarray:
    """Sums of 64-bit values by place, modulo 2**64, whatever their order."""
    low = np.bincount(place, (values & np.uint64(0xFFFFFFFF)).astype(np.float64), length)
    high = np.bincount(place, (values >> np.uint64(32)).astype(np.float64), length)
    return low.astype(np.uint64) + (high.astype(np.uint64) << np.uint64(32))


def _repeated(ordered: np.ndarray) -> np.ndarray:
    """Which entries of a sorted array have an equal neighbour."""
    same = np.zeros(len(ordered) + 1, bool)
    same[1:-1] = ordered[1:] == ordered[:-1]
    return (same[1:] | same[:-1])[: len(ordered)]


def set_names(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for each set, equal for equal sets."""
    sizes = np.diff(first)
    total = _totals(mix(found), np.repeat(np.arange(len(sizes)), sizes), len(sizes))
    return mix(total + sizes.astype(np.uint64)).view(np.int64)


class BlockScheme:
    """Deals sets into blocks, by classes of set size."""

    def __init__(self, threshold: float, largest: int = 1 << 40):
        bounds = [1, 2]
        while bounds[-1] < largest:
            bounds.append(max(bounds[-1] + 1, int((bounds[-1] - 1) / threshold + 1e-9) + 1))
        self.bounds = np.array(bounds)
        top = self.bounds[1:] - 1
        both = top + np.floor(top / threshold + 1e-9)
        self.differ = np.floor(both * (1 - threshold) / (1 + threshold) + 1e-9).astype(np.int64)
        self.blocks = self.differ + np.ceil(0.1 * self.differ).astype(np.int64) + 3
        self.threshold = threshold

    def keys(self, found: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys of the sets' blocks, the set each is from, and how many keys each set
        has in common with any similar one at least.

        A set is dealt by the scheme of its size class and of the one below, where
        smaller partners are. If so many blocks stay empty that the rest might all
        differ, the set's lowest shingles are keys as well; both partners of a pair
        have them then."""
        sizes = np.diff(first)
        sets = np.repeat(np.arange(len(sizes)), sizes)
        made = []
        needs = np.full(len(sizes), np.iinfo(np.int64).max)
        for below in (0, 1):
            scheme = np.searchsorted(self.bounds, np.maximum(sizes, 1), "right") - 1 - below
            used = (scheme >= 0) & (sizes > 0)
            blocks = np.where(used, self.blocks[scheme], 0)
            start = np.cumsum(blocks) - blocks
            own = used[sets]
            tokens, of = found[own], sets[own]
            salted = mix(tokens + scheme[of].astype(np.uint64))
            place = start[of] + (salted % blocks[of].astype(np.uint64)).astype(np.int64)
            total = _totals(salted, place, blocks.sum())
            filled = np.flatnonzero(np.bincount(place, minlength=blocks.sum()))
            owner = np.searchsorted(start, filled, "right") - 1
            name = mix((filled - start[owner]).astype(np.uint64) + (scheme[owner].astype(np.uint64) << np.uint64(40)))
            made.append((mix(total[filled] + name), owner))
            equal = np.bincount(owner, minlength=len(sizes)) - self.differ[scheme]
            needs = np.where(used, np.minimum(needs, np.maximum(equal, 1)), needs)
            for one in np.flatnonzero(used & (equal <= 0)):
                low = np.sort(found[first[one] : first[one + 1]])
                low = low[: len(low) - int(np.ceil(self.threshold * len(low) - 1e-9)) + 1]
                made.append((mix(low ^ np.uint64(scheme[one] + 1)), np.full(len(low), one)))
        return np.concatenate([k for k, _ in made]), np.concatenate([o for _, o in made]), needs


def shared_blocks(df: DataFrame, text: str, size: int, threshold: float) -> DataFrame:
    """``key`` and ``node`` of the blocks that two different sets or more have.

    Keys travel as arrays, a row for each run of texts and partition, and are matched
    by sorting them within their partition."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scheme = BlockScheme(threshold)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, 8 << 20):
                keys, nodes = [], []
                for piece in slices(part, text):
                    found, first = text_sets(piece.column(text), size)
                    own, owner, _ = scheme.keys(found, first)
                    keys.append(own)
                    nodes.append(set_names(found, first)[owner])
                both = np.concatenate(keys), np.concatenate(nodes)
                to = (both[0] % np.uint64(parts)).astype(np.int64)
                order = np.argsort(to, kind="stable")
                edges = np.searchsorted(to[order], np.arange(parts + 1))
                lists = [pa.ListArray.from_arrays(edges.astype(np.int32), x[order].view(np.int64)) for x in both]
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(parts), pa.int32()), *lists], ["part", "keys", "nodes"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, nodes = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for batch in batches:
            keys.append(batch.column("keys").flatten().to_numpy())
            nodes.append(batch.column("nodes").flatten().to_numpy())
            del batch
        key = np.concatenate(keys)
        order = np.argsort(key)
        order = order[_repeated(key[order])]  # blocks that one set alone has go first
        key = key[order]
        node = np.concatenate(nodes)[order]
        del keys, nodes, order
        pa.default_memory_pool().release_unused()
        order = np.lexsort((node, key))
        key, node = key[order], node[order]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (node[1:] != node[:-1])
        key, node = key[new], node[new]
        several = _repeated(key)
        key, node = key[several], node[several]
        for start in range(0, max(1, len(key)), 100_000):
            rows = [pa.array(x[start : start + 100_000]) for x in (key, node)]
            yield pa.RecordBatch.from_arrays(rows, ["key", "node"])

    sent = df.select(text).mapInArrow(cut, "part int, keys array<bigint>, nodes array<bigint>")
    return sent.repartition(parts, "part").mapInArrow(match, "key bigint, node bigint")


def compare_group(members: list, queries: list, threshold: float) -> list[tuple[int, int]]:
    """Links between the queries and a group's members.

    Sets are (name, sorted shingles). Of the links found, only those are returned that
    connect sets not yet connected."""
    tokens = np.concatenate([t for _, t in members])
    owner = np.repeat(np.arange(len(members)), [len(t) for _, t in members])
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    union, first = np.unique(tokens, return_index=True)
    first = np.append(first, len(tokens))
    sizes = np.array([len(t) for _, t in members])
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    links = []
    for name, own in queries:
        place = np.searchsorted(union, own)
        place = place[union[np.minimum(place, len(union) - 1)] == own]
        if len(place) < threshold * len(own) - 1e-9:
            continue  # no member can be similar enough
        number = first[place + 1] - first[place]
        spot = np.repeat(first[place] - (np.cumsum(number) - number), number) + np.arange(number.sum())
        common = np.bincount(owner[spot], minlength=len(members))
        for i in np.flatnonzero(common >= threshold * (len(own) + sizes - common) - 1e-9):
            a, b = root(name), root(members[i][0])
            if a != b:
                parent[a] = b
                links.append((name, members[i][0]))
    return links


def similar_links(df: DataFrame, text: str, key: str, size: int, threshold: float) -> DataFrame:
    """Edges ``a``, ``b`` between set names that connect all similar sets."""
    blocks = shared_blocks(df, text, size, threshold).checkpoint()
    scheme = BlockScheme(threshold)

    def measure(batch: pa.RecordBatch) -> dict[str, object]:
        found, first = text_sets(batch.column(text), size)
        return {"node": set_names(found, first), "n": np.diff(first), "needs": scheme.keys(found, first)[2]}

    fields = {name: T.LongType() for name in ("node", "n", "needs")}
    own = df.select(F.col(key).alias("_key"), text)
    sets = add_text_columns(own, measure, fields, text, ["_key"]).join(blocks.select("node").distinct(), "node", "left_semi")
    sets = sets.groupBy("node").agg(F.min("_key").alias("_key"), F.first("n").alias("n"), F.first("needs").alias("needs")).checkpoint()

    # A document's group is that of its most common block, in parts of bounded size.
    weighed = blocks.join(sets.select("node", "n"), "node")
    totals = blocks.groupBy("key").agg(F.count("*").alias("members"))
    home = weighed.join(totals, "key").groupBy("node", "n").agg(F.max(F.struct("members", "key")).alias("home"))
    home = home.select("node", "n", F.col("home.key").alias("home")).checkpoint()
    parts = home.groupBy("home").agg(F.ceil(F.sum("n") / GROUP_TOKENS).alias("parts"))
    group = F.xxhash64("home", F.pmod(F.xxhash64("node"), "parts"))
    grouped = home.join(parts, "home").select("node", "n", group.alias("group")).checkpoint()
    alone = grouped.groupBy("group").agg(F.count("*").alias("_size")).where("_size = 1").select(F.col("group").alias("asked"))

    # Each pair of groups is looked at from one side. A document asks a group only if it
    # has as many blocks in common with the group's members as with a similar document.
    keyed = blocks.join(grouped, "node")
    asked = keyed.select("key", F.col("group").alias("asked")).distinct()
    common = keyed.join(asked, "key").where("group <= asked").groupBy("node", "n", "group", "asked").agg(F.count("*").alias("common"))
    # A document that is its whole group has nothing to ask it.
    itself = alone.select(F.col("asked").alias("group"), "asked")
    common = common.join(itself, ["group", "asked"], "left_anti").drop("group")
    visits = common.join(sets.select("node", "needs"), "node").where("common >= needs")
    visits = visits.select("node", "n", F.col("asked").alias("group")).checkpoint()
    shares = visits.groupBy("group").agg(F.ceil(F.sum("n") / (4 * GROUP_TOKENS)).alias("shares"))
    queries = visits.join(shares, "group").select("group", F.pmod(F.xxhash64("node"), "shares").alias("share"), "node", F.lit(False).alias("member"))
    members = grouped.join(shares, "group").select(
        "group", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shares") - 1)).alias("share"), "node", F.lit(True).alias("member")
    )

    def compare(rows: pa.Table) -> pa.Table:
        names, tokens = rows["node"].to_numpy(), rows["tokens"].combine_chunks()
        first, flat = tokens.offsets.to_numpy(), tokens.values.to_numpy().view(np.uint64)
        each: tuple[dict, dict] = ({}, {})  # repeated rows of a table count once
        for name, member, a, b in zip(names.tolist(), rows["member"].to_pylist(), first[:-1], first[1:]):
            each[member][name] = flat[a:b]
        links = compare_group(list(each[True].items()), list(each[False].items()), threshold) if each[True] else []
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    opened = members.join(visits.select("group").distinct(), "group", "left_semi").unionByName(queries).checkpoint()

    # Only now are shingles read, of one document for each set that is looked at.
    def compute(batch: pa.RecordBatch) -> dict[str, object]:
        found, first = text_sets(batch.column(text), size)
        return {"node": set_names(found, first), "tokens": pa.ListArray.from_arrays(first.astype(np.int32), found.view(np.int64))}

    chosen = sets.join(opened.select("node").distinct(), "node", "left_semi").select(F.col("_key").alias("_chosen")).distinct().checkpoint()
    few = opened.count() <= BROADCAST_NODES
    small = F.broadcast if few else (lambda table: table)
    texts = own.join(small(chosen), F.col("_key").eqNullSafe(F.col("_chosen")), "left_semi")
    tokens = add_text_columns(texts, compute, {"node": T.LongType(), "tokens": T.ArrayType(T.LongType())}, text, [])
    opened = tokens.join(small(opened), "node")
    return opened.groupBy("group", "share").applyInArrow(compare, "a bigint, b bigint")


def similar_documents(
    df: DataFrame, text: str = "text", key: str = "doc_id", size: int = 5, threshold: float = 0.8
) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row of ``df``.

    Two texts are linked if the Jaccard similarity of their sets of ``size``-word
    shingles is ``threshold`` or more; a text with fewer words has one shingle of them
    all. ``component_id`` is the smallest key that can be reached by links, a row's own
    included. Null and empty texts have no shingles and no links. Repeated rows are
    linked with each other; an empty table gives an empty result.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, object]:
        found, first = text_sets(batch.column(text), size)
        return {"n_shingles": np.diff(first), "_set": set_names(found, first)}

    rows = add_text_columns(df, compute, {"n_shingles": T.LongType(), "_set": T.LongType()}, text, [key]).checkpoint()
    smallest = rows.where("n_shingles > 0").groupBy("_set").agg(F.min(key).alias("_own"))
    labels = connected_components(similar_links(df, text, key, size, threshold))
    named = smallest.join(labels, smallest["_set"] == labels["node"], "left").withColumn("label", F.coalesce("label", "_set"))
    reached = named.groupBy("label").agg(F.min("_own").alias("component_id"))
    found = named.join(reached, "label").select(F.col("_set").alias("_of"), "component_id")
    joined = rows.join(found, (F.col("_set") == F.col("_of")) & (F.col("n_shingles") > 0), "left")
    return joined.select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))


def keep_one_of_similar(df: DataFrame, text: str = "text", key: str = "doc_id", size: int = 5, threshold: float = 0.8) -> DataFrame:
    """The rows of ``df`` whose key is the smallest of their component, one for each
    component; rows without a key are kept."""
    found = similar_documents(df.where(F.col(key).isNotNull()), text, key, size, threshold)
    dropped = found.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("_dropped")).distinct().checkpoint()
    few = dropped.count() <= BROADCAST_NODES
    return df.join(F.broadcast(dropped) if few else dropped, df[key] == F.col("_dropped"), "left_anti")
