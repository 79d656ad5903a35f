"""The corpus operators applied to whole tables.

Each job takes ``(spark, root)``, where ``root`` holds the tables as
``<name>.parquet``, and returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.chat import rotate_speakers
from starmart.llm.contamination import find_passages
from starmart.llm.licenses import scan_licenses
from starmart.llm.packing import pack_documents
from starmart.llm.pages import extract_pages
from starmart.llm.quality import fit_rules, score_quality
from starmart.llm.repeats import remove_repeats
from starmart.llm.sharding import shard_documents
from starmart.llm.simhash import simhash_groups
from starmart.llm.topk import top_k
from starmart.llm.toxicity import fit_toxicity, score_toxicity
from starmart.sources.tables import read_raw


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def simhash_near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id of its near-duplicate group."""
    return simhash_groups(read_raw(spark, root, "documents"))


def _fold(divisor: int):
    """The remainder that puts a document into a fold: crc32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def toxicity_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its toxicity score, and whether its fold was held out of training."""
    docs, held_out = read_raw(spark, root, "documents"), F.coalesce(_fold(4) == 2, F.lit(False))
    model = fit_toxicity(docs.where(~held_out), read_raw(spark, root, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_sequences_job(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Places and checksums of all documents packed into sequences of at most 1024 tokens, one row per piece."""
    return pack_documents(read_raw(spark, root, "documents"), tokenizer_path or default_tokenizer(), keep_ids=False)


def benchmark_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and their similarity."""
    return find_passages(read_raw(spark, root, "documents"), read_raw(spark, root, "benchmark"))


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches by inner product of every twentieth vector among all vectors."""
    vectors = read_raw(spark, root, "embeddings")
    return top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def quality_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its quality score, and whether its fold was held out of training."""
    docs, held_out = read_raw(spark, root, "documents"), F.coalesce(_fold(3) == 1, F.lit(False))
    rules = fit_rules(docs.where(~held_out), read_raw(spark, root, "labels"))
    return score_quality(docs, rules).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(read_raw(spark, root, "pages"))


def license_notices_job(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices found in every document."""
    return scan_licenses(read_raw(spark, root, "documents"))


def unique_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once strings of 400 bytes that occur elsewhere are removed.

    ``n_repeated_words`` counts the words in passages of over 50 words that occur elsewhere, however short in bytes.
    """
    return remove_repeats(read_raw(spark, root, "documents"), length=400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "n_repeated_words")


def speaker_views_job(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation rendered from the point of view of each of its speakers."""
    return rotate_speakers(read_raw(spark, root, "conversations"))


def shards_by_metadata_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes, each holding similar documents."""
    return shard_documents(read_raw(spark, root, "documents"), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
