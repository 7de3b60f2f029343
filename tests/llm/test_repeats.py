"""Periodic runs against a search of every period, on made-up repetitive texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from orderflow.llm import queries, repeats


def all_runs(words: list, shortest: int, exponent: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            own = words[start : start + length]
            if end > start and length >= max(shortest, exponent * period) and not any(own[p:] == own[:-p] for p in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def loops(rng: random.Random, size: int) -> list[int]:
    words: list[int] = []
    while len(words) < size:
        unit = [rng.randrange(rng.choice([2, 3, 50])) for _ in range(rng.randrange(1, 40))]
        words += (unit * 6)[: rng.randrange(1, 5 * len(unit) + 2)]
    return words


@pytest.mark.parametrize("shortest, exponent", [(24, 3), (3, 3), (10, 4), (40, 3), (7, 3)])
def test_runs_equal_a_search_of_every_period(shortest, exponent):
    rng = random.Random(shortest)
    for _ in range(150):
        words = loops(rng, rng.randrange(20, 300))
        got = repeats.periodic_runs(np.array(words, np.uint64), shortest, exponent)
        assert list(map(tuple, got.tolist())) == all_runs(words, shortest, exponent)


def test_texts_keep_one_period_of_each_run(spark):
    rng = random.Random(4)
    texts = [" ".join(f"wörd{x}" for x in loops(rng, 150)) for _ in range(40)]
    texts += [None, "", " \n", "a " * 23, "A " * 24, "a  b\t" * 12 + "a", "same " * 30, "same " * 30, "A a " * 20000, "a b c"]
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string").coalesce(2)
    got = repeats.collapse_runs(df)
    assert got.columns == ["doc_id", "text", "runs", "collapsed"]
    for row in got.collect():
        words = re.findall(r"[^ \t-\r]+", row.text or "")
        want = all_runs(words, 24, 3) if len(words) < 10_000 else [(0, 40_000, 2)]
        assert [tuple(run) for run in row.runs] == want
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(word for i, word in enumerate(words) if i not in dropped)
    top = {row.doc_id: row for row in queries.periodic_runs(df).collect()}
    assert (top[44].n_runs, top[44].start, top[44].length, top[44].period, top[44].exponent_milli) == (1, 0, 24, 1, 24000)
    assert (top[40].n_runs, top[40].start, top[40].exponent_milli) == (0, None, None)


def test_no_texts_and_too_few_periods(spark):
    empty = spark.createDataFrame([], "text string")
    assert repeats.collapse_runs(empty).count() == 0
    with pytest.raises(ValueError):
        repeats.collapse_runs(empty, exponent=2)
