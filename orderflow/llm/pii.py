"""Find and mask personal data: e-mail and IP addresses, card and phone numbers.

Patterns give the plain cases. A character tagger, trained on the spans that the
patterns find in a sample of the corpus, adds what they miss, such as a card number
that follows another number. It reads only the surroundings of digits and ``@``,
since every kind has one. Its windows overlap; their scores are blended, and one
best tag sequence is found for a whole stretch of text, so that no span is cut at a
window's edge.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.llm.tables import add_text_columns
from orderflow.llm.tagger import KINDS, PAD, TAGS, SpanTagger, encode_characters

Span = tuple[int, int, str]  # start, end (exclusive), kind

WINDOW, STRIDE, MARGIN = 64, 32, 24

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# The optional part makes a failed run of digits one step, however long it is.
_IP = re.compile(r"[0-9]++(?:(\.[0-9]+)(\.[0-9]+)(\.[0-9]+))?")
_CARD = re.compile(r"[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_REGION = re.compile(r"[0-9@](?:[^0-9@]{0,48}[0-9@])*+")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(x) * 2 for x in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(x - 9 * (x > 9) for x in doubled)) % 10 == 0


def _is_valid(kind: str, found: str) -> bool:
    digits = "".join(c for c in found if "0" <= c <= "9")
    if kind in ("card", "phone") and not re.fullmatch(r"[+(]?[0-9][0-9 ()./-]*", found):
        return False
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "ip":
        parts = found.split(".")
        return len(parts) == 4 and all(p.isascii() and p.isdigit() and int(p[-9:]) <= 255 and len(p.lstrip("0")) <= 3 for p in parts)
    return bool(re.fullmatch(r"[^\s@]+@[^\s@]+\.[^\s@.]+", found))


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Spans that the patterns find, and those that only look like one."""
    spans: list[Span] = []
    failed: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            spans.append((start, done, "email"))
        at = text.find("@", max(at + 1, done))
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        for found in pattern.finditer(text):
            if kind != "ip" or found.group(1):
                (spans if _is_valid(kind, found.group()) else failed).append((*found.span(), kind))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]))), failed


def _regions(text: str) -> list[tuple[int, int]]:
    """Stretches of text around digits and ``@``."""
    return [(max(0, m.start() - MARGIN), min(len(text), m.end() + MARGIN)) for m in _REGION.finditer(text)]


def _windows(text: str, start: int, end: int) -> tuple[list[int], np.ndarray]:
    codes = encode_characters(text[start:end])
    firsts = list(range(0, max(1, len(codes) - WINDOW + STRIDE), STRIDE))
    padded = np.full(firsts[-1] + WINDOW, PAD)
    padded[: len(codes)] = codes[: len(padded)]
    return firsts, np.stack([padded[i : i + WINDOW] for i in firsts])


def training_windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Windows of character codes with the tags of the patterns' spans.

    Windows with something that only looks like personal data are left out."""
    spans, failed = pattern_spans(text)
    tags = np.zeros(len(text) + WINDOW, np.int64)
    for start, end, kind in spans:
        tags[start:end] = 2 + 2 * KINDS.index(kind)
        tags[start] -= 1
    unclear = np.zeros(len(text) + WINDOW, bool)
    for start, end, _ in failed:
        unclear[start:end] = tags[start:end] == 0
    codes, marks = [np.empty((0, WINDOW), np.int64)], [np.empty((0, WINDOW), np.int64)]
    for start, end in _regions(text):
        firsts, rows = _windows(text, start, end)
        for first, row in zip(firsts, rows):
            own = slice(start + first, start + first + WINDOW)
            if not unclear[own].any():
                codes.append(row[None])
                marks.append(np.where(row == PAD, 0, tags[own])[None])
    return np.concatenate(codes), np.concatenate(marks)


def learn_tagger(df: DataFrame, text: str = "text", key: str = "doc_id", sample: int = 2000, steps: int = 120) -> SpanTagger | None:
    """Train on at most ``sample`` texts that have a digit or ``@``, chosen by a
    hash of their key; none if the patterns find nothing in them."""

    def compute(batch: pa.RecordBatch) -> dict[str, object]:
        made = [training_windows(x or "") for x in batch.column(text).to_pylist()]
        return {"codes": [c.ravel().tolist() for c, _ in made], "tags": [t.ravel().tolist() for _, t in made]}

    lists = T.ArrayType(T.IntegerType())
    chosen = df.where(F.col(text).rlike("[0-9@]")).select(key, text).orderBy(F.xxhash64(key), key).limit(sample)
    rows = add_text_columns(chosen, compute, {"codes": lists, "tags": lists}, text, []).toArrow()
    codes, tags = (np.array([x for r in rows[c].to_pylist() for x in r], np.int64).reshape(-1, WINDOW) for c in ("codes", "tags"))
    if not tags.any():
        return None
    tagger = SpanTagger()
    tagger.fit(codes, tags, steps)
    return tagger


def tagged_spans(texts: list[str], tagger: SpanTagger) -> list[list[Span]]:
    """Valid spans that the tagger finds in each text."""
    found: list[list[Span]] = [[] for _ in texts]
    regions = [(i, *region) for i, text in enumerate(texts) for region in _regions(text)]
    regions.sort(key=lambda r: r[2] - r[1])
    while regions:
        # Regions of like length go through together, up to a bounded number of characters.
        longest = regions[-1][2] - regions[-1][1]
        part = regions[-max(1, 65536 // (longest + WINDOW)) :]
        del regions[-len(part) :]
        cut = [_windows(texts[i], start, end) for i, start, end in part]
        scores = np.concatenate([tagger.scores(rows) for _, rows in cut]) if len(part) == 1 else tagger.scores(np.concatenate([rows for _, rows in cut]))
        centre = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1))[:, None]
        blended = np.zeros((len(part), longest + 2 * WINDOW, TAGS))
        weight = np.zeros((len(part), longest + 2 * WINDOW, 1))
        window = 0
        for row, (firsts, _) in enumerate(cut):
            for first in firsts:
                blended[row, first : first + WINDOW] += centre * scores[window]
                weight[row, first : first + WINDOW] += centre
                window += 1
        blended /= np.maximum(weight, 1)
        for row, (_, start, end) in enumerate(part):
            blended[row, end - start :, 1:] = -1e4
        for (i, start, end), tags in zip(part, tagger.best_tags(blended)):
            kinds = (tags + 1) // 2
            edges = np.flatnonzero((np.diff(kinds, prepend=0) != 0) | ((tags % 2 == 1) & (kinds > 0)))
            for first, last in zip(edges, [*edges[1:], len(tags)]):
                if kinds[first]:
                    own, kind = texts[i][start + first : min(end, start + last)], KINDS[kinds[first] - 1]
                    found[i] += _checked(texts[i], start + int(first), own, kind)
    return found


def _checked(text: str, start: int, found: str, kind: str) -> list[Span]:
    """The span without punctuation around it, or else its valid parts."""
    for pattern in (r"[^\s.,;-].*[^\s.,;(-]", r"\S*[^\s.,;-]"):
        spans = [(start + m.start(), start + m.end(), kind) for m in re.finditer(pattern, found, re.DOTALL)]
        valid = [
            (a, b, kind) for a, b, _ in spans
            if _is_valid(kind, text[a:b]) and not text[a - 1 : a].isalnum() and not text[b : b + 1].isalnum()
        ]
        if valid:
            return valid
    return []


def all_spans(texts: list[str | None], tagger: SpanTagger | None) -> tuple[list[list[Span]], list[list[Span]]]:
    """The patterns' spans, and these with the tagger's that overlap none of them."""
    base: list[list[Span]] = [[] for _ in texts]
    places = [i for i, text in enumerate(texts) if text and re.search("[0-9@]", text)]
    for i in places:
        base[i] = pattern_spans(texts[i])[0]
    every = [list(spans) for spans in base]
    if tagger is not None:
        for i, spans in zip(places, tagged_spans([texts[i] for i in places], tagger)):
            taken = sorted((start, end) for start, end, _ in base[i])
            reach = np.maximum.accumulate([0, *(end for _, end in taken)])
            every[i] += [s for s in spans if reach[bisect_left(taken, (s[1],))] <= s[0]]
            every[i].sort(key=lambda s: (s[0], KINDS.index(s[2])))
    return base, every


def find_personal_data(
    df: DataFrame, tagger: SpanTagger | None, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``base_spans`` and ``spans``: the patterns' spans, and all of them.

    A span is ``kind:start:end`` in characters, the end exclusive. Null and empty texts
    have none. Input columns with these names are replaced."""
    shared = df.sparkSession.sparkContext.broadcast(tagger)

    def compute(batch: pa.RecordBatch) -> dict[str, object]:
        base, every = all_spans(batch.column(text).to_pylist(), shared.value)
        show = lambda rows: [[f"{kind}:{start}:{end}" for start, end, kind in spans] for spans in rows]
        return {"base_spans": show(base), "spans": show(every)}

    lists = T.ArrayType(T.StringType())
    return add_text_columns(df, compute, {"base_spans": lists, "spans": lists}, text, keep)


def mask_personal_data(df: DataFrame, tagger: SpanTagger | None, text: str = "text") -> DataFrame:
    """``df`` with each span in ``text`` replaced by its kind, such as ``[email]``.

    Overlapping spans become one mask; other text, null ones too, stays as it is."""
    shared = df.sparkSession.sparkContext.broadcast(tagger)

    def compute(batch: pa.RecordBatch) -> dict[str, object]:
        texts = batch.column(text).to_pylist()
        for i, spans in enumerate(all_spans(texts, shared.value)[1]):
            parts, done = [], 0
            for start, end, kind in spans:
                if start >= done:
                    parts += [texts[i][done:start], f"[{kind}]"]
                done = max(done, end)
            if spans:
                texts[i] = "".join([*parts, texts[i][done:]])
        return {text: texts}

    return add_text_columns(df, compute, {text: T.StringType()}, text).select(*df.columns)
