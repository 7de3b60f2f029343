"""Find passwords, tokens and keys in texts.

Patterns give the plain cases. Other secrets are long strings that say nothing, near a
word such as ``key`` or ``login``. Names, paths and constants are as long, but made of
parts that occur elsewhere. So each such string is compressed together with its
surroundings by a compressor that knows the corpus's identifiers, and the bytes it adds are
compared with its length: what can't be shortened is reported.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.llm.tables import add_text_columns
from orderflow.llm.words import gather_spans, text_bytes

Span = tuple[int, int, str]  # start, end (exclusive), kind

KINDS = ["assign", "access", "hex", "novel"]

_ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_NEEDS_PATTERNS = "(?i:password|passwd|secret|token|api_?key)|AKIA"
_SENSITIVE = re.compile(
    rb"(?<![a-z])(?:pass(?:word|wd|phrase|code)?|secret|token|api|auth\w*|bearer|credentials?|private|session|signature|login|keys?)(?![a-z])", re.IGNORECASE
)
SHORTEST, CONTEXT, SURROUNDINGS = 16, 48, 200
NOVEL = 0.9  # added bytes per byte

# Common parts of names in code.
IDENTIFIERS = (
    "address application archive attribute authentication authorization backend buffer callback certificate channel client "
    "component config configuration connection container content context controller credential current database default "
    "description directory document download element endpoint environment exception extension factory function generator handler "
    "identifier image index instance interface internal language library listener manager maximum message metadata method minimum "
    "module number object operation option package parameter password path pattern permission platform private process production "
    "project property protocol provider public query reference register repository request resource response result schema script "
    "secret security sequence server service session setting signature source standard status storage string system table template "
    "timeout timestamp token transaction transfer update upload user username validation value variable version window"
).split()

_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_LETTER = ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122))
_HEX = _DIGIT | ((_BYTES >= 97) & (_BYTES <= 102))
_NAME = _DIGIT | _LETTER | np.isin(_BYTES, [ord(c) for c in "+/_-"])


def _stretches(data: np.ndarray, bounds: np.ndarray, kind: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Where unbroken stretches of one kind of byte begin and end, text by text."""
    inside = np.concatenate([[False], kind[data], [False]])
    edges = inside[1:] != inside[:-1]
    cuts = bounds[inside[bounds] & inside[bounds + 1]]  # a stretch that goes on in the next text
    at = np.sort(np.concatenate([np.flatnonzero(edges), cuts, cuts])).reshape(-1, 2)
    return tuple(at[at[:, 1] - at[:, 0] >= shortest].T)


def _name_stretches(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Long strings with letters and digits."""
    starts, ends = _stretches(data, bounds, _NAME, SHORTEST)
    mixed = np.ones(len(starts), bool)
    for kind in (_DIGIT, _LETTER):
        seen = np.concatenate([[0], np.cumsum(kind[data])])
        mixed &= seen[ends] > seen[starts]
    return starts[mixed], ends[mixed]


def common_identifiers(df: DataFrame, number: int = 2000, text: str = "text") -> list[str]:
    """The name parts that most different long strings of the corpus have, at most
    ``number``, the most common one last. Copies of a string count once."""

    def compute(batch: pa.RecordBatch) -> dict[str, object]:
        data, bounds = text_bytes(batch.column(text))
        starts, ends = _name_stretches(data, bounds)
        rows = np.searchsorted(starts, bounds)
        return {"names": pa.ListArray.from_arrays(pa.array(rows, pa.int32()), gather_spans(data, starts, ends))}

    names = add_text_columns(df, compute, {"names": T.ArrayType(T.StringType())}, text, []).select(F.explode("names").alias("name")).distinct()
    parts = names.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("name"), F.lit("([a-z]{4,24})"), 1))).alias("part"))
    top = parts.groupBy("part").count().where("count > 1").orderBy(F.desc("count"), "part").limit(number)
    return [row.part for row in top.collect()][::-1]


@lru_cache(maxsize=4)
def _compressor(identifiers: tuple[str, ...]) -> zstandard.ZstdCompressor:
    known = " ".join([*identifiers, *IDENTIFIERS])
    content = f"0123456789 abcdefghijklmnopqrstuvwxyz {known.upper()} {known.title()} {known}"
    primed = zstandard.ZstdCompressionDict(content.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False, write_dict_id=False)


def novelty(found: bytes, surroundings: bytes, identifiers: tuple[str, ...] = ()) -> float:
    """Compressed bytes that a string adds to its surroundings, per byte of its own."""
    compress = _compressor(identifiers).compress
    return (len(compress(surroundings + b" " + found)) - len(compress(surroundings + b" "))) / len(found)


def pattern_spans(text: bytes) -> list[Span]:
    """Assignments to a name such as ``token``, and access key ids, in bytes."""
    spans = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    return spans + [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20]


def secret_spans(texts: pa.Array, identifiers: tuple[str, ...] = ()) -> list[list[Span]]:
    """All secrets of each text, in characters, by start and kind."""
    data, bounds = text_bytes(texts)
    found: list[list[Span]] = [[] for _ in texts]
    content = data.tobytes()
    for i in np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, _NEEDS_PATTERNS), False).to_numpy(zero_copy_only=False)):
        found[i] = [(a + int(bounds[i]), b + int(bounds[i]), kind) for a, b, kind in pattern_spans(content[bounds[i] : bounds[i + 1]])]
    owners = lambda starts: np.searchsorted(bounds, starts, "right") - 1
    starts, ends = _stretches(data, bounds, _HEX, 24)
    for i, start, end in zip(owners(starts).tolist(), starts.tolist(), ends.tolist()):
        found[i].append((start, end, "hex"))
    starts, ends = _name_stretches(data, bounds)
    for i, start, end in zip(owners(starts).tolist(), starts.tolist(), ends.tolist()):
        first, last = int(bounds[i]), int(bounds[i + 1])
        if _SENSITIVE.search(content, max(first, start - CONTEXT), start) and all(b <= start or end <= a for a, b, _ in found[i]):
            around = content[max(first, start - SURROUNDINGS) : start] + content[end : min(last, end + SURROUNDINGS)]
            if novelty(content[start:end], around, identifiers) >= NOVEL:
                found[i].append((start, end, "novel"))
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    for i, spans in enumerate(found):
        before = characters[bounds[i]]
        spans[:] = [(int(characters[a] - before), int(characters[b] - before), kind) for a, b, kind in spans]
        spans.sort(key=lambda s: (s[0], KINDS.index(s[2])))
    return found


def find_secrets(df: DataFrame, identifiers: list[str] | None = None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``secrets``: all secrets of each text as ``kind:start:end``, by start.

    Kinds are ``assign`` (a value given to a name such as ``token``), ``access`` (access
    key ids), ``hex`` (24 hexadecimal digits or more) and ``novel`` (other strings that
    resist compression, near a word such as ``key``; they overlap no other secret).
    Positions count characters, the end is exclusive. ``identifiers`` are name parts that
    count as known, such as those of ``common_identifiers``. Null and empty texts have no
    secrets; repeated rows are read each on its own. A column ``secrets`` is replaced."""
    known = tuple(identifiers or ())

    def compute(batch: pa.RecordBatch) -> dict[str, object]:
        return {"secrets": [[f"{kind}:{a}:{b}" for a, b, kind in spans] for spans in secret_spans(batch.column(text), known)]}

    return add_text_columns(df, compute, {"secrets": T.ArrayType(T.StringType())}, text, keep)
