"""Secret scans against plain pattern matching and on invented secrets.

All passwords, tokens and keys here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa

from orderflow.llm import secrets

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def plain(text: str | None) -> list[str]:
    text = text or ""
    spans = [(*m.span(), 0) for m in re.finditer(ASSIGN, text, re.ASCII) if len(m[2]) >= 6]
    spans += [(*m.span(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(*m.span(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{secrets.KINDS[kind]}:{a}:{b}" for a, b, kind in sorted(spans, key=lambda s: (s[0], s[2]))]


def odd_texts() -> list[str | None]:
    rng = random.Random(3)
    parts = ["Token", "api_key", "APIKEY", "pass", "passwd", "ſecret", "secret", " = ", ": ", '="', "'", "é", "\n", "AKIA", "AKI", " "]
    parts += ["0123456789abcdef", "deadbeef01", "ABCDEFGH12345678", "abc", "x-y/z", "日本", "Ab1", "="]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(300)]
    ends = ["0123456789ab", "0123456789ab", "", "", "0123456789ab0123456789ab"]  # stretches that end with their text
    return [*texts, None, "", *ends, "token=token:abcdefgh", "x" * 100_000 + " secret: abcdef", "secret: abcdef", "secret: abcdef"]


def test_patterns_equal_plain_matching(spark):
    rows = [(i, text, "clash") for i, text in enumerate(odd_texts())]
    df = spark.createDataFrame(rows, "id long, text string, secrets string").coalesce(2)
    got = secrets.find_secrets(df)
    assert got.columns == ["id", "text", "secrets"]
    for row in got.collect():
        assert [s for s in row.secrets if not s.startswith("novel")] == plain(row.text)


def test_no_texts(spark):
    empty = spark.createDataFrame([], "text string")
    assert secrets.common_identifiers(empty) == []
    assert secrets.find_secrets(empty).count() == 0


def test_novel_strings_are_told_from_names():
    rng = random.Random(8)
    alphabet = string.ascii_letters + string.digits
    keys = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(20, 44))) + "7q" for _ in range(300)]
    parts = secrets.IDENTIFIERS
    names = [rng.choice("_-/").join(rng.choice(parts) for _ in range(rng.randrange(2, 5))) + str(rng.randrange(10)) for _ in range(300)]
    names = [rng.choice([str, str.upper, str.title])(name) for name in names if len(name) >= secrets.SHORTEST]
    around = "Use the private key {} für den Zugang, and renew it soon."
    found = lambda strings: sum(map(bool, secrets.secret_spans(pa.array([around.format(s) for s in strings])))) / len(strings)
    assert found(keys) >= 0.97
    assert found(names) <= 0.03
    at = around.index("{}")
    assert secrets.secret_spans(pa.array([around.format(keys[0])])) == [[(at, at + len(keys[0]), "novel")]]
    assert secrets.secret_spans(pa.array([f"The parcel {keys[0]} has been sent."])) == [[]]


def test_names_of_the_corpus_become_known(spark):
    rows = [(f"the login key grumblefitz{i}zorkquandry is {i}",) for i in range(20)] + [("key Xy7kW2pQ9zLm4RtB8vNc",)] * 30
    known = secrets.common_identifiers(spark.createDataFrame(rows, "text string"))
    assert known == ["zorkquandry", "grumblefitz"]
    name = b"zorkquandry88grumblefitz"
    assert secrets.novelty(name, b"the key") > secrets.NOVEL > secrets.novelty(name, b"the key", tuple(known))
