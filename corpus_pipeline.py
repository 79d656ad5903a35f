"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame; ``run`` writes
every result as Parquet and reads it back for the next stage.  All stages but
the last return the columns of ``documents``.  ``root`` holds the tables
``documents``, ``labels`` and ``benchmark`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.contamination import without_passages
from starmart.llm.jobs import default_tokenizer
from starmart.llm.packing import pack_documents
from starmart.llm.repeats import without_repeats
from starmart.llm.simhash import keep_one_per_group
from starmart.llm.toxicity import fit_toxicity, without_toxic
from starmart.sources.tables import read_raw, stored

# Passages of over 50 words that occur elsewhere are cut.
REPEAT_WORDS = 51


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that score as toxic, by a model fitted on the labelled documents."""
    return without_toxic(docs, fit_toxicity(docs, read_raw(spark, root, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_per_group(docs, shingle_words=4, radius=4)


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of over 50 words that occur elsewhere from the texts."""
    return without_repeats(docs, words=REPEAT_WORDS)


def drop_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    return without_passages(docs, read_raw(spark, root, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the whole ``documents`` table; returns the packed pieces."""
    docs = read_raw(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
