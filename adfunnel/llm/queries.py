"""Each operation applied with production parameters to a folder of tables.

Every function takes (spark, folder) and returns one row per document, page or conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfunnel.llm.decontaminate import find_contamination
from adfunnel.llm.mixing import mix_sources
from adfunnel.llm.packing import pack, word_count
from adfunnel.llm.quality import score_quality
from adfunnel.llm.sharding import stored_shards, write_shards
from adfunnel.llm.simhash import near_duplicates
from adfunnel.llm.tables import fold, table
from adfunnel.llm.toxicity import score_toxicity
from adfunnel.llm.urls import judge_pages
from adfunnel.session import scratch_path

SHARD_BYTES = 16 * 1024 * 1024
BATCH_TOKENS = 65_536
# The longest rule that fits a page decides.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(table(spark, folder, "documents"), shingle=3, max_bits=3)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as shards, none above 16 MiB of text unless one document is; the shard of each."""
    path = scratch_path(spark, "document-shards")
    write_shards(table(spark, folder, "documents"), SHARD_BYTES, path)
    return stored_shards(spark, path)


def packed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batch and place of every document, for batches of 65,536 padded tokens."""
    return pack(table(spark, folder, "documents"), word_count(F.col("text")), BATCH_TOKENS)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is toxic, learned from two thirds of the labels; the rest is held out."""
    held_out = fold(F.col("doc_id"), 3) == 1
    scored = score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block decision for every page."""
    return judge_pages(table(spark, folder, "pages"), URL_RULES)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words or more in every document."""
    found = find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"), span=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is of good quality, learned from three quarters of the labels."""
    held_out = fold(F.col("doc_id"), 4) == 2
    scored = score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A mix half as large again as the corpus, in which sources weigh 3, 1 and 2 in turn and none exceeds twice its size."""
    docs = table(spark, folder, "documents")
    # One row per source.
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) % 3
    weights = docs.select("source").distinct().select("source", F.when(turn == 1, 3.0).when(turn == 2, 1.0).otherwise(2.0).alias("weight"))
    mixed = mix_sources(docs, word_count(F.col("text")) - 1, weights, total_share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
