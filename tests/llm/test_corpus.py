"""Corpus operators against plain recomputation on small made-up texts.

The rows hold nulls, empty and long texts, copies, repeated keys and columns whose names
clash with those that the operators add. All personal data is invented for the tests.
"""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderflow.llm import contamination, jaccard, packing, pii, quality, scoring, sharding, toxicity, urls

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "se") for b in ("dor", "fin", "gal", "hem", "jit", "kov")]


def prose(seed: int, number: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)).translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(number))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 200)
    edited = base.split()
    edited[100] = "changed"
    rows = [(i, prose(100 + i, 60 + i)) for i in range(30)]
    rows += [(40, base), (41, base.upper()), (42, " ".join(edited)), (43, prose(2, 80) + " " + " ".join(base.split()[20:90]))]
    rows += [(50, None), (51, ""), (52, "two words"), (53, "two words"), (54, " \n "), (None, base), (40, base), (55, prose(3, 30000))]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(key, text, "en", f"s{i % 3}" if i % 7 else None, i) for i, (key, text) in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words long")


def shingle_set(text: str | None, size: int) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def test_similar_documents_equal_all_pairs(docs, texts):
    sets = [(key, shingle_set(text, 5)) for key, text in texts if key is not None]
    linked = defaultdict(set)
    for a, x in sets:
        for b, y in sets:
            if x and y and len(x & y) >= 0.8 * len(x | y):
                linked[a].add(b)
    want = {}
    for key, _ in sets:
        reached, new = {key}, {key}
        while new:
            new = set().union(*(linked[k] for k in new)) - reached
            reached |= new
        want[key] = min(reached)
    got = jaccard.similar_documents(docs.where("doc_id is not null")).collect()
    assert len(got) == len(sets)
    assert {r.doc_id: r.component_id for r in got} == want
    kept = jaccard.keep_one_of_similar(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, *want.values()}


def test_long_regular_words_stay_different(spark):
    # Made-up words of two letters in a pattern whose halves mirror each other.
    one = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    other = one.translate(str.maketrans("ab", "ba"))
    rows = [(1, one), (2, other), (3, one.upper()), (4, f"{one} x y z {other} x y z"), (5, f"{other} x y z {one} x y z")]
    found = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), size=4, threshold=0.85)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 1), (2, 1, 2), (3, 1, 1), (4, 5, 4), (5, 5, 5)]


def test_block_keys_are_shared_by_all_similar_sets():
    import numpy as np

    rng, scheme = np.random.default_rng(0), jaccard.BlockScheme(0.8)
    for size in [*range(1, 40), 200, 1000]:
        one = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        gone = int(len(one) * 0.2 + 1e-9)
        other = one[gone:]
        (a, _, need_a), (b, _, need_b) = (scheme.keys(x, np.array([0, len(x)])) for x in (one, other))
        assert len(np.intersect1d(a, b)) >= max(1, min(need_a[0], need_b[0]))


def test_benchmark_passages(spark, docs, texts):
    items = [(1, " ".join(texts[4][1].split()[5:20])), (2, "Two, WORDS"), (3, None), (4, prose(999, 40)), (1, " ".join(texts[5][1].split()[:12]))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block_chars in (1, 1 << 20):  # several blocks give what one gives
        rows = contamination.find_benchmark_passages(docs, bench, block_chars=block_chars).collect()
        hits = {r.doc_id: (list(r.hits), list(r["items"])) for r in rows if r.hits}
        assert hits == {4: ([5, 20], ["1"]), 5: ([0, 12], ["1"]), 52: ([0, 2], ["2"]), 53: ([0, 2], ["2"])}
    kept = contamination.remove_contaminated(docs, bench)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 4


def test_shards_are_balanced_and_reproducible(docs):
    once = sharding.shuffle_into_shards(docs.select("doc_id", "n_words"), ["doc_id", "n_words"], 5, seed=3)
    again = sharding.shuffle_into_shards(docs.select("doc_id", "n_words").repartition(7), ["doc_id", "n_words"], 5, seed=3)
    rows = sorted(map(tuple, once.collect()), key=str)
    assert rows == sorted(map(tuple, again.collect()), key=str)
    slots = defaultdict(list)
    for *_, shard, slot in rows:
        slots[shard].append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_url_rules_equal_the_longest_fit(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x/", "block"), ("www.a.com", "/x/y", "allow"), ("net", "/e", "block")]
    pages = ["http://a.com/x/1", "http://WWW.a.com/x/yy?q", "http://www.a.com/x/z", "https://b.net/e", "http://b.net/f#/e", "http://ba.com", "a.com/x/", None, "://", "http://ba.com/x/"]
    df = spark.createDataFrame([(i, u, "own") for i, u in enumerate(pages * 2)], "page_id int, url string, rule string")
    got = urls.judge_urls(df, spark.createDataFrame(rules, "host string, path string, verdict string"), default="none").collect()
    assert len(got) == len(pages) * 2
    for r in got:
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)]
        assert (r.rule, r.verdict) == (max(fits)[1:] if fits else (None, "none")), r


def test_personal_data_spans(docs):
    text = "mail a.b@c.example.org, card 4111 1111 1111 1111, ip 10.0.0.256 or 10.0.0.25, +1 (212) 555-0199."
    spans, failed = pii.pattern_spans(text)
    assert [text[a:b] for a, b, _ in spans] == ["a.b@c.example.org", "4111 1111 1111 1111", "10.0.0.25", "+1 (212) 555-0199"]
    assert ("10.0.0.256", "ip") in [(text[a:b], kind) for a, b, kind in failed]
    masked = pii.mask_personal_data(docs.limit(3).withColumn("text", F.lit(text)), None).first()
    assert masked.text == "mail [email], card [card], ip 10.0.0.256 or [ip], [phone]."
    assert pii.learn_tagger(docs) is None  # nothing to learn from
    assert pii.find_personal_data(docs, None).where("size(spans) > 0").count() == 0


def test_quality_keeps_usual_texts(docs):
    rated = {r.doc_id: r for r in quality.rate_quality(docs).collect() if r.doc_id is not None}
    assert all(rated[i].kept for i in range(30)) and not any(rated[i].kept for i in (50, 51, 52, 54))
    assert quality.keep_good_texts(docs).columns == docs.columns


def test_toxic_words_are_learnt_from_positive_and_unlabelled_texts(spark):
    rows = [(i, prose(i, 40) + (" vile" if i % 5 == 0 else "")) for i in range(600)] + [(None, None), (700, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(df, toxicity.learn_toxicity(df.where("doc_id < 300"), labels)).collect()
    assert all((r.score >= 0.3) == (r.doc_id % 5 == 0) for r in scored if r.doc_id is not None and 300 <= r.doc_id < 600)


def test_language_model(docs, texts):
    rows = scoring.score_texts(docs.withColumn("train", F.col("n_words") % 4 != 0), "train").collect()
    assert len(rows) == len(texts) and all(r.score < 0 for r in rows)
    counts = defaultdict(int)
    for i, (_, text) in enumerate(texts):
        for word in [*(text or "").lower().split(), None]:
            counts[word] += i % 4 != 0
    known = {r.doc_id: r.n_known for r in rows}
    for key, text in texts[:30]:
        assert known[key] == sum(counts[w] > 0 for w in [*text.split(), None])
    assert {r.train_tokens for r in rows} == {sum(counts.values())}


def katz_score(words: list, pairs: Counter, single: Counter, keeps) -> float:
    total, score = sum(single.values()), 0.0
    one = lambda w: max(single[w], 1) / (total + 1)
    for before, word in zip(["<start>", *words], [*words, None]):
        after = {w: n for (b, w), n in pairs.items() if b == before}
        count = sum(after.values()) + 1
        kept = {w: n * keeps[min(n, len(keeps) - 1)] if n < len(keeps) else n for w, n in after.items()}
        if word in after:
            score += math.log10(kept[word] / count)
        else:
            score += math.log10((count - sum(kept.values())) / count / (1 - sum(map(one, after))) * one(word))
    return score


@pytest.mark.parametrize("common", [scoring.COMMON, 100, 1])
def test_language_model_knows_each_rare_word(docs, texts, monkeypatch, common):
    """However few words every task has in its table, each word keeps its own chance."""
    monkeypatch.setattr(scoring, "COMMON", common)
    found = defaultdict(list)
    for r in scoring.score_texts(docs.withColumn("train", F.col("n_words") % 4 != 0), "train").collect():
        found[r.doc_id].append(r.score)
    pairs, single = Counter(), Counter()
    for i, (_, text) in enumerate(texts):
        words = (text or "").lower().split()
        if i % 4:
            single.update([*words, None])
            pairs.update(zip(["<start>", *words], [*words, None]))
    times = Counter(min(n, scoring.DISCOUNTED + 2) for n in pairs.values())
    keeps = scoring.discounts(np.array([times[i] for i in range(scoring.DISCOUNTED + 3)], float))
    for key, text in texts[:30:4] + texts[30:38]:
        assert min(abs(katz_score((text or "").lower().split(), pairs, single, keeps) - x) for x in found[key]) < 1e-3


def test_word_encoder_gives_the_tokenizers_ids():
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["a<|endoftext|>b <|startoftext|>", "it's, dogs',x 's'll.'re !'s", "...a'.b e\u0301'se\u0301, a,'s", "don'T-'tis x\u0301,\u0301a", None, "", "$$$ a$b"]
    ids, first = encoder.encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[first[i] : first[i + 1]].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_packed_ids_are_the_tokenizers(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_texts(docs.where("doc_id != 40"), path, open_sequences=2, keep_ids=True).collect()
    sequences, found = defaultdict(list), defaultdict(list)
    for r in pieces:
        sequences[r.sequence_id].append((r.offset, r.length))
        found[r.doc_id].append((r.start, r.ids))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    for key, text in texts:
        if key not in (None, 40):
            assert sum((ids for _, ids in sorted(found[key])), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_pipeline_sequences_hold_their_tokens(spark, docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = corpus_pipeline.pack_sequences(spark, docs.where("doc_id in (42, 55)").repartition(3), "").collect()
    for key, text in texts:
        if key in (42, 55):
            pieces = sorted((r for r in rows if r.doc_id == key), key=lambda r: r.start)
            assert [i for r in pieces for i in r.ids] == [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_ID]
