"""Training-corpus pipeline: from raw documents to piece ids.

Every stage takes the documents that the one before it kept and returns them with
the same columns; the last returns their piece ids.  Results are written between
stages, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.llm import lines, mixing, pieces, quality, simhash
from revlens.session import new_run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that do not read like ordinary text of their language."""
    return quality.keep_ordinary(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Delete passages that an earlier document, or an earlier place, has."""
    return lines.keep_first_passages(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of every group with similar fingerprints."""
    return simhash.keep_one_per_group(docs, shingle=3, most=2)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat and drop documents until every source has its target share of words."""
    return mixing.take(docs)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Piece ids of every document."""
    return pieces.encode_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table of a tables folder."""
    path, docs = new_run_dir(spark, "corpus"), spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
