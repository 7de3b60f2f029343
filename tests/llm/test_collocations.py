"""Phrase counts and scores against plain recomputation on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from orderflow.llm import collocations

COLUMNS = "text string, lang string, phrase string, number int"


def counted(rows, longest: int):
    counts, total = defaultdict(Counter), Counter()
    for text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    return counts, total


def expected(rows, least: int, longest: int, covered: int):
    found = {}
    counts, total = counted(rows, longest)
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        held = {
            p[i : i + size]
            for p, a in frequent.items()
            for size in range(2, len(p))
            for i in range(len(p) - size + 1)
            if 100 * a >= covered * own[p[i : i + size]]
        }
        for p, a in frequent.items():
            if p not in held:
                score, k = min((1000 * a * total[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                found[lang, " ".join(p)] = (a, own[p[:k]], own[p[k:]], total[lang], score)
    return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["a", "A", "b", "ça", "d\x01", "e-f", "g", "É", "h"]
    glue = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b"]
    made = lambda n: "".join(rng.choice(words) + rng.choice(glue) for _ in range(n))
    texts = [made(rng.randrange(60)) for _ in range(60)] + [made(5000), None, "", " .;", "one", "one"]
    return [(t, rng.choice(["xx", "yy", "und", None]), "clash", 1) for t in texts] + [("new york city hall " * 9, "zz", None, None)] * 2


@pytest.mark.parametrize("longest, covered", [(5, 100), (3, 80), (2, 100)])
def test_collocations_equal_plain_counts(spark, rows, longest, covered):
    df = spark.createDataFrame(rows, COLUMNS).repartition(5)
    got = collocations.find_collocations(df, least=6, longest=longest, covered=covered)
    assert {(r[0], r[1]): tuple(r[2:]) for r in got.collect()} == expected(rows, 6, longest, covered)


def test_shared_filter_bits_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(collocations, "FILTER_BITS", 15)
    wide = spark.createDataFrame([(" ".join(f"w{i}" for i in range(3000)), "xx", None, None)] * 6 + rows, COLUMNS)
    got = collocations.frequent_phrases(wide, least=6, longest=4)
    counts, _ = counted([*rows, *[(" ".join(f"w{i}" for i in range(3000)), "xx")] * 6], 4)
    want = {(lang, *p): a for lang, own in counts.items() for p, a in own.items() if a >= 6}
    assert {(r.lang, *r.words): r.number for r in got.collect()} == want


@pytest.mark.parametrize("held", [1 << 20, 40])
def test_a_task_sums_its_counts_before_it_passes_them_on(monkeypatch, held):
    monkeypatch.setattr(collocations, "HELD", held)
    slices = [pa.RecordBatch.from_pydict({"key": list(range(i, i + 10)), "phrase": [f"p{k}" for k in range(i, i + 10)], "number": [1] * 10}) for i in [0, 5] * 20]
    got = pa.Table.from_batches(collocations._summed(iter(slices))).to_pylist()
    assert sorted((r["key"], r["phrase"], r["number"]) for r in got) == [(k, f"p{k}", 40 if 5 <= k < 10 else 20) for k in range(15)]
    many = [pa.RecordBatch.from_pydict({"key": list(range(i, i + 30)), "number": [1] * 30}) for i in range(0, 300, 30)]
    assert sum(batch.num_rows for batch in collocations._summed(iter(many))) == 300


def test_no_texts(spark):
    assert collocations.find_collocations(spark.createDataFrame([], COLUMNS)).count() == 0
