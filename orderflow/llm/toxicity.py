"""Toxicity scoring learnt from confirmed toxic texts and unlabelled ones.

Texts that nobody flagged are not known to be harmless, so they aren't used as
negatives. A linear model over hashed words is trained on the non-negative
positive-unlabelled risk: the unlabelled texts' loss as negatives, less the part
that toxic texts among them cause by the class prior, never taken below zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.llm.tables import add_text_columns
from orderflow.llm.words import ALPHANUMERIC, split_words

BUCKETS = 1 << 20
# A word enters the model if its share of the toxic texts differs from its share
# of the unlabelled ones by more than so many standard errors.
EVIDENCE = 5.0


@dataclass
class ToxicityModel:
    """One weight per word bucket, and a bias."""

    weights: np.ndarray
    bias: float


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word buckets of each text, and the first of each text."""
    words = split_words(texts, ALPHANUMERIC)
    keys = np.unique(words.text_of_word * BUCKETS + (words.hashes % np.uint64(BUCKETS)).astype(np.int64))
    return keys % BUCKETS, np.searchsorted(keys, np.arange(len(texts) + 1) * BUCKETS)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])[first])


def sample_features(
    df: DataFrame, keys: DataFrame, rows: int, text: str = "text", key: str = "doc_id"
) -> tuple[np.ndarray, np.ndarray]:
    """The word buckets of the texts of at most ``rows`` of the ``keys``, chosen by a hash.

    Only keys are sorted; the chosen ones are sent to where the texts are."""

    def compute(batch: pa.RecordBatch) -> dict[str, object]:
        buckets, first = _buckets(batch.column(text))
        return {"buckets": pa.ListArray.from_arrays(first.astype(np.int32), buckets.astype(np.int32))}

    chosen = keys.select(key).distinct().orderBy(F.xxhash64(F.col(key), F.lit("sample")), key).limit(rows)
    texts = df.select(key, text).join(F.broadcast(chosen), key)  # ``rows`` keys at most
    table = add_text_columns(texts, compute, {"buckets": T.ArrayType(T.IntegerType())}, text, []).toArrow()
    lists = table["buckets"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) and lists.num_chunks else lists
    if len(table) == 0:
        return np.empty(0, np.int64), np.zeros(1, np.int64)
    lengths = np.diff(lists.offsets.to_numpy())
    return lists.flatten().to_numpy().astype(np.int64), np.concatenate([[0], np.cumsum(lengths)])


def fit_toxicity(
    toxic: tuple[np.ndarray, np.ndarray],
    unlabelled: tuple[np.ndarray, np.ndarray],
    prior: float,
    steps: int = 300,
    rate: float = 0.05,
    decay: float = 1e-4,
) -> ToxicityModel:
    """Minimise the non-negative risk by full-batch Adam steps.

    With no toxic text to learn from, every text scores the prior.
    """
    prior = float(np.clip(prior, 1e-4, 1 - 1e-4))
    bias = float(np.log(prior / (1 - prior)))
    if len(toxic[1]) < 2 or len(unlabelled[1]) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), bias)
    n_toxic, n_rest = len(toxic[1]) - 1, len(unlabelled[1]) - 1
    in_toxic = np.bincount(toxic[0], minlength=BUCKETS) / n_toxic
    in_rest = np.bincount(unlabelled[0], minlength=BUCKETS) / n_rest
    pooled = (in_toxic * n_toxic + in_rest * n_rest) / (n_toxic + n_rest)
    error = np.sqrt(pooled * (1 - pooled) * (1 / n_toxic + 1 / n_rest)) + 1e-12
    used = np.flatnonzero((np.abs(in_toxic - in_rest) > EVIDENCE * error) & (pooled * n_rest >= 5))
    place = np.full(BUCKETS, -1)
    place[used] = np.arange(len(used))
    buckets = place[np.concatenate([toxic[0], unlabelled[0]])]
    first = np.concatenate([toxic[1], unlabelled[1][1:] + toxic[1][-1]])
    text = np.repeat(np.arange(n_toxic + n_rest), np.diff(first))[buckets >= 0]
    codes = buckets[buckets >= 0]
    is_toxic = np.arange(n_toxic + n_rest) < n_toxic
    weights = np.append(np.zeros(len(used)), bias)
    moment, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        total = np.bincount(text, weights[codes], len(is_toxic)) + weights[-1]
        p = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        as_negative = -np.log1p(-np.minimum(p, 1 - 1e-12))
        rest = as_negative[~is_toxic].mean() - prior * as_negative[is_toxic].mean()
        negative = np.where(is_toxic, -prior * p / n_toxic, p / n_rest)
        slope = np.where(is_toxic, prior * (p - 1) / n_toxic, 0) + negative if rest >= 0 else -negative
        grad = np.append(np.bincount(codes, slope[text], len(used)) + decay * weights[:-1], slope.sum())
        moment += 0.1 * (grad - moment)
        square += 0.01 * (grad**2 - square)
        weights -= rate * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights, bias = weights[:-1], float(weights[-1])
    full = np.zeros(BUCKETS, np.float32)
    full[used] = weights
    return ToxicityModel(full, bias)


def learn_toxicity(
    df: DataFrame, labels: DataFrame, text: str = "text", toxic: str = "toxic", key: str = "doc_id", sample: int = 6000
) -> ToxicityModel:
    """Fit a model on at most ``sample`` toxic and twice as many unlabelled texts of ``df``.

    ``labels`` has keys and their mark (1: toxic), which also give the class prior. Rows
    with a null mark and marks of other keys are left out.
    """
    marked = labels.where(F.col(toxic).isNotNull()).select(key, toxic).join(df.select(key).distinct(), key, "left_semi")
    prior = marked.agg(F.avg(F.col(toxic).cast("double"))).first()[0] or 0.0
    return fit_toxicity(
        sample_features(df, marked.where(F.col(toxic) == 1), sample, text, key),
        sample_features(df, df, 2 * sample, text, key),
        prior,
    )


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the estimated probability that a text is toxic.

    Whole texts are read; null and empty ones score by the bias alone. An input
    column named ``score`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> dict[str, object]:
        buckets, first = _buckets(batch.column(text))
        total = _sums(shared.value.weights[buckets], first) + shared.value.bias
        return {"score": 1 / (1 + np.exp(-np.clip(total, -30, 30)))}

    return add_text_columns(df, compute, {"score": T.DoubleType()}, text, keep)
