"""A training corpus from raw documents: quality, toxicity, near duplicates, benchmark passages, batches.

`run` applies the stages in order; each reads what the one before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.decontaminate import find_contamination
from adfunnel.llm.packing import pack, word_count
from adfunnel.llm.quality import train_quality
from adfunnel.llm.simhash import near_duplicates
from adfunnel.llm.tables import fold, staged, table, unused_name
from adfunnel.llm.toxicity import train_toxicity

THRESHOLD = 0.7
BATCH_TOKENS = 65_536


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of poor quality. The model learns from the labelled ones that are not held out.

    Without any such document nothing is known about quality, and all documents stay.
    """
    good = train_quality(docs, table(spark, folder, "labels"), fold(F.col("doc_id"), 4) != 2, unlearned=1.0)
    return docs.where(good(F.col("text")) >= THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents. The model learns from the labelled ones that are not held out."""
    toxic = train_toxicity(docs, table(spark, folder, "labels"), fold(F.col("doc_id"), 3) != 1)
    return docs.where(toxic(F.col("text")) < THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, or any if none has an id.

    Rows are told apart by a number of their own, so missing and repeated ids neither drop nor keep a row.
    """
    row = unused_name(docs, "_row")
    rows = staged(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), shingle=3, max_bits=3)
    members = groups.select(F.col("doc_id").alias(row), "component_id").join(rows.select(row, "doc_id"), row)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row))
    kept = members.groupBy("component_id").agg(first.alias("first")).select(f"first.{row}")
    return rows.join(kept, row, "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten or more consecutive words of a benchmark item.

    A document is judged by its text alone and known by the text's hash, whatever its id.
    """
    mark = F.xxhash64("text")
    found = find_contamination(docs.select(mark.alias("doc_id"), "text"), table(spark, folder, "benchmark"), span=10)
    name = unused_name(docs, "_mark")
    dropped = staged(found.where("contaminated").select(F.col("doc_id").alias(name)).distinct(), "contaminated")
    return docs.withColumn(name, mark).join(dropped, name, "left_anti").select(docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the documents into batches of similar length.

    The result has all columns of the documents, and n_tokens, bucket_length, batch and slot in place of any so named.
    """
    row = unused_name(docs, "_row")
    rows = staged(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    packed = pack(rows.select(F.col(row).alias("doc_id"), "text"), word_count(F.col("text")), BATCH_TOKENS).withColumnRenamed("doc_id", row)
    return rows.drop(*[name for name in packed.columns if name != row]).join(packed, row).drop(row)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over `documents` in `folder`, each result written before the next stage reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
