"""From raw documents to token ids: toxic documents, repeated lines, near duplicates and benchmark passages go.

Each stage takes (spark, docs, source_dir) and returns what it keeps. run() writes every stage as
Parquet in the shared checkpoint folder and gives the next stage the table read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import byte_bpe, decontamination, line_dedup, near_dedup, toxicity
from stratum.session import new_work_dir

#: Matches a text with a line long enough for line_dedup to compare, by characters or by words.
COMPARED_LINE = rf"(?U)[^\n]{{{line_dedup.LEAST_CHARS}}}|(\S+[^\S\n]+){{{line_dedup.LEAST_WORDS - 1}}}\S"


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose expected severity is under the rejection threshold."""
    model = toxicity.fit_severity(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return toxicity.score_severity(docs, model).where(F.col("expected_severity") < toxicity.REJECT_FROM) \
        .drop("expected_severity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without lines seen earlier; one of which only lines too short to compare are left goes."""
    kept = line_dedup.drop_repeated_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(COMPARED_LINE))
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return docs.join(near_dedup.near_duplicates(docs).where("NOT kept").select("doc_id"), "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    found = decontamination.benchmark_matches(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return found.where(F.size("matches") == 0).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    coded = byte_bpe.encode_documents(docs, ranks, decoded="decoded")
    return coded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        "token_ids", F.decode("decoded", "UTF-8").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
