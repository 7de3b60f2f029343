"""Corpus jobs over the tables of one folder, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import collocations, contamination, jaccard, packing, pii, quality, repeats, scoring, secrets, sharding, toxicity, urls
from orderflow.operators.ranking import sequence_within_groups

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(parts: int):
    """A document's remainder for splitting documents into training and held-out."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document goes when they are shuffled into 40 shards."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text).cast("bigint") + 16).alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.shuffle_into_shards(rows, ["doc_id", "text_crc32", "size"], shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands word for word in the benchmark."""
    found = contamination.find_benchmark_passages(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"), keep=["doc_id"]
    )
    starts = F.filter("hits", lambda _, i: i % 2 == 0)
    ends = F.filter("hits", lambda _, i: i % 2 == 1)
    total = lambda x: F.aggregate(x, F.lit(0).cast("bigint"), lambda a, b: a + b)
    return found.select(
        "doc_id",
        "n_words",
        (total(ends) - total(starts)).alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the quality verdict of each document."""
    rated = quality.rate_quality(_table(spark, folder, "documents"), keep=["doc_id", "lang", "source"])
    return rated.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the crawl rules allow each page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return urls.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of each document, learnt from three quarters of the labels."""
    documents = _table(spark, folder, "documents").withColumn("held_out", _fold(4) == 2)
    training = documents.where(~F.col("held_out"))
    model = toxicity.learn_toxicity(training, _table(spark, folder, "labels"))
    scored = toxicity.score_toxicity(documents, model, keep=["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens dealt into sequences of 2048."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_texts(_table(spark, folder, "documents"), path)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in each document."""
    documents = _table(spark, folder, "documents")
    found = pii.find_personal_data(documents, pii.learn_tagger(documents), keep=["doc_id"])
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s.startswith(f"{kind}:"))).cast("bigint")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in pii.KINDS],
        F.sha2(F.concat_ws(",", "base_spans"), 256).alias("base_sha256"),
        F.concat_ws(",", "spans").alias("spans"),
    )


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by an 85 % overlap of their four-word shingles."""
    return jaccard.similar_documents(_table(spark, folder, "documents"), size=4, threshold=0.85)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is, by word pairs of six sevenths of all documents."""
    documents = _table(spark, folder, "documents").withColumn("training", _fold(7) != 2)
    scored = scoring.score_texts(documents, "training")
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most above chance."""
    found = collocations.find_collocations(_table(spark, folder, "documents"))
    ranked = sequence_within_groups(found, ["lang"], [F.desc("score"), F.desc("number"), F.asc("phrase")], "rank")
    return ranked.where("rank <= 2000").select(
        "lang", "rank", "phrase", F.col("number").alias("a"), F.col("left").alias("l"), F.col("right").alias("r"), F.col("total").alias("n"), "score"
    )


def periodic_runs(documents: DataFrame) -> DataFrame:
    """How many runs of repeated words each document has, the one that repeats most often,
    and digests of all runs and of the text without the repeats."""
    found = repeats.collapse_runs(documents, keep=["doc_id"])
    # Fractions are compared by products, which are exact.
    more_often = lambda a, b: (
        F.when(a.length * b.period > b.length * a.period, -1)
        .when(a.length * b.period < b.length * a.period, 1)
        .otherwise(F.when((a.start < b.start) | ((a.start == b.start) & (a.period < b.period)), -1).otherwise(1))
    )
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    top = F.get(F.array_sort("runs", more_often), F.lit(0))
    return found.withColumn("top", top).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, tokens and keys found in each document."""
    documents = _table(spark, folder, "documents")
    found = secrets.find_secrets(documents, secrets.common_identifiers(documents), keep=["doc_id"])
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.startswith(f"{kind}:"))).cast("bigint")
    patterns = F.filter("secrets", lambda s: ~s.startswith("novel:"))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(F.concat_ws(",", patterns), 256).alias("base_sha256"),
        F.concat_ws(",", "secrets").alias("spans"),
    )
