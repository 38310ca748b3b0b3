"""Exact duplicates by progressive refinement: length, then prefix hash, then the hash of the whole text.

Each step keeps only the groups that still hold more than one document, so whole texts are
hashed only where length and prefix already agree. All steps are grouped counts and semi
joins: a group of any size is counted before the shuffle and never gathered in one task.

Null counts as an empty text. Of equal texts the row with the largest id stays. Rows that
share an id are separate members of their group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX_CHARS = 64


def _content(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """One row per text that occurs more than once: text_sha256, keep_id and group_size."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), _content(F.col(text)).alias("text"))
    rows = rows.select("doc_id", "text", F.octet_length("text").alias("n_bytes"),
                       F.xxhash64(F.substring("text", 1, prefix_chars)).alias("prefix"))
    repeated = F.col("count") > 1
    lengths = rows.groupBy("n_bytes").count().where(repeated)
    prefixes = rows.select("n_bytes", "prefix").join(lengths, "n_bytes", "left_semi") \
        .groupBy("n_bytes", "prefix").count().where(repeated)
    return (rows.join(prefixes, ["n_bytes", "prefix"], "left_semi")
            .groupBy(F.sha2("text", 256).alias("text_sha256"))
            .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
            .where(F.col("group_size") > 1))


def mark_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id (the row of its group that stays), group_size, kept, text_sha256."""
    groups = duplicate_groups(docs, doc_id, text)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.sha2(_content(F.col(text)), 256).alias("text_sha256"))
    keep_id = F.coalesce("keep_id", "doc_id")
    return rows.join(groups, "text_sha256", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return mark_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
