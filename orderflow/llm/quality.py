"""Quality filtering by thresholds that each language and source sets itself.

Four measures describe a text: mean word length, symbols per word, the share of
repeated lines and the share of words in repeated three-word phrases. Their
usual range is read from quantile sketches of each (language, source) group, so
that a source of tables or poems isn't held to the habits of news. Sketches
merge: a group with few texts uses its language's, made from the groups' own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.llm.tables import add_text_columns
from orderflow.llm.words import SPACED, hash_spans, mix, shingles, split_words

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

# A text is out of range beyond the quartiles by SPREAD times their distance and
# the measure's slack, which keeps groups of nearly equal texts from being strict.
SPREAD = 3.0
BROADCAST_GROUPS = 200_000
SLACK = {"word_length": 2.0, "symbols": 0.2, "dup_lines": 0.2, "repeats": 0.2}
MEASURES = {
    "word_length": "word_chars / nullif(n_words, 0)",
    "symbols": "n_symbols / nullif(n_words, 0)",
    "dup_lines": "n_dup_lines / nullif(n_lines, 0)",
    "repeats": "n_repeat_words / nullif(n_words, 0)",
}


def count_text_features(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the counts that the quality measures are made of.

    Words are what stands between ASCII white space. ``word_chars``: code points
    in words; ``n_symbols``: characters of ``#*$%&|<>``; ``n_lines``: lines with a
    word; ``n_dup_lines``: those equal to an earlier one; ``n_repeat_words``: words
    inside three-word phrases that the text has twice or more. A null or empty
    text has zeros. Input columns with these names are replaced.
    """
    return add_text_columns(df, _features, {name: T.LongType() for name in COUNTS}, text, keep)


def _features(batch: pa.RecordBatch, column: str = "text") -> dict[str, np.ndarray]:
    words = split_words(batch.column(column), SPACED, fold_case=False)
    data, bounds, n = words.data, words.bounds, batch.num_rows

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

    breaks = np.union1d(np.flatnonzero(data == 10) + 1, bounds[:-1])
    breaks = breaks[breaks < len(data)]
    ends = np.append(breaks[1:], len(data))
    ends = ends - (data[ends - 1] == 10) if len(breaks) else ends[:0]
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, breaks)
    breaks, ends = breaks[filled], ends[filled]
    owner = np.searchsorted(bounds, breaks, "right") - 1
    lines = mix(hash_spans(data, breaks, ends, False) + owner.astype(np.uint64))
    _, first = np.unique(lines, return_index=True)
    n_lines = np.bincount(owner, minlength=n)

    phrases, text, at = shingles(words, 3)
    whole = words.counts[text] >= 3
    phrases, text, at = phrases[whole], text[whole], at[whole]
    keys = mix(phrases + text.astype(np.uint64))
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(words.starts) + 2, bool)
    for step in range(3):
        covered[at[again] + step] = True
    repeats = np.diff(np.concatenate([[0], np.cumsum(covered)])[words.first])
    letters = (data & 0xC0) != 0x80
    return {
        "n_words": words.counts,
        "word_chars": per_text(letters & SPACED[data]),
        "n_symbols": per_text(_SYMBOL[data]),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(owner[first], minlength=n),
        "n_repeat_words": repeats,
    }


def group_ranges(measured: DataFrame, groups: tuple[str, str], min_texts: int = 200) -> DataFrame:
    """The accepted range of each measure for every (language, source) group.

    Groups with fewer than ``min_texts`` texts take the range of their language,
    and languages with fewer that of all texts.
    """
    lang, source = groups
    own = measured.groupBy(lang, source).agg(
        F.count("*").alias("texts"),
        *[F.kll_sketch_agg_double(F.expr(f"double(if(n_words > 0, {x}, 0))")).alias(m) for m, x in MEASURES.items()],
    )
    merged = lambda: [F.kll_merge_agg_double(m).alias(f"wide_{m}") for m in MEASURES]
    by_lang = own.groupBy(F.col(lang).alias("_lang")).agg(F.sum("texts").alias("wide_texts"), *merged())
    overall = own.agg(*[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES])
    joined = own.join(by_lang, F.col(lang).eqNullSafe(F.col("_lang"))).join(F.broadcast(overall))
    ranges = []
    for m in MEASURES:
        sketch = (
            F.when(F.col("texts") >= min_texts, F.col(m))
            .when(F.col("wide_texts") >= min_texts, F.col(f"wide_{m}"))
            .otherwise(F.col(f"all_{m}"))
        )
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        reach = (high - low) * SPREAD + SLACK[m]
        ranges += [(low - reach).alias(f"{m}_low"), (high + reach).alias(f"{m}_high")]
    return joined.select(F.col(lang).alias("_lang"), F.col(source).alias("_source"), *ranges)


def rate_quality(
    df: DataFrame,
    text: str = "text",
    groups: tuple[str, str] = ("lang", "source"),
    keep: list[str] | None = None,
    min_texts: int = 200,
) -> DataFrame:
    """Add the text counts, ``base_failed`` and the verdict ``kept`` to each row.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    phrases. Any other text is kept if all its measures are in its group's range.
    A null language or source forms a group of its own. An empty table gives an
    empty result.
    """
    measured = count_text_features(df, text, keep)
    bounds = group_ranges(count_text_features(df, text, list(groups)), groups, min_texts).checkpoint()
    if bounds.count() <= BROADCAST_GROUPS:
        bounds = F.broadcast(bounds)
    lang, source = groups
    fits = F.lit(True)
    for m, measure in MEASURES.items():
        fits &= F.expr(f"{measure} between {m}_low and {m}_high")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        measured.join(
            bounds,
            F.col(lang).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source")),
            "left",
        )
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & F.coalesce(fits, F.lit(True)))
        .drop("_lang", "_source", *[f"{m}_{end}" for m in MEASURES for end in ("low", "high")])
    )


def keep_good_texts(df: DataFrame, text: str = "text", groups: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """The rows of ``df``, with its columns, whose text passes ``rate_quality``."""
    return rate_quality(df, text, groups).where("kept").select(*df.columns)
