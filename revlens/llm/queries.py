"""Queries that apply the corpus operators to whole tables of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from revlens.llm import language_model, lines, minhash, mixing, pieces, quality, search, sharding, simhash, urls, warc
from revlens.session import new_run_dir


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text measures and whether it reads like its language."""
    judged = quality.judge(spark.read.parquet(f"{tables}/documents.parquet"))
    return judged.select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "char_distance", "word_distance",
    )


def shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    placed = sharding.assign_shards(spark.read.parquet(f"{tables}/documents.parquet"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from each document."""
    mixed = mixing.mix(spark.read.parquet(f"{tables}/documents.parquet"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def url_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page by its URL."""
    judged = urls.judge_urls(spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url"), URL_RULES)
    return judged.select("page.page_id", "host", "path", "rule", "verdict", "score")


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    grouped = simhash.group_near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), shingle=3, most=2)
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("f")), 16, "0").alias("fingerprint"), "component_id")


def minhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate group of every document, by its pairs of neighbouring words."""
    return minhash.group_similar(spark.read.parquet(f"{tables}/documents.parquet"), length=2, percent=80)


def line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without passages of 50 words or more that an earlier place has."""
    left = lines.delete_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    return left.select("document.doc_id", "text", "n_deleted")


def sentencepiece(spark: SparkSession, tables: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    return pieces.encode_documents(spark.read.parquet(f"{tables}/documents.parquet"), verify=True)


def lm_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model scores of every document, trained on six sevenths of them."""
    return language_model.score(spark.read.parquet(f"{tables}/documents.parquet"))


def warc_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all pages to web archives and reads the records back."""
    path = new_run_dir(spark, "archives")
    warc.write_archives(spark.read.parquet(f"{tables}/pages.parquet"), path)
    read = warc.read_archives(spark, path, payloads=False)
    return read.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def top_k(spark: SparkSession, tables: str) -> DataFrame:
    """The five best inner products for every fiftieth embedding."""
    rows = spark.read.parquet(f"{tables}/embeddings.parquet")
    return search.top_k(rows.select("vec_id", search.whole_numbers(F.col("embedding")).alias("vector")), F.col("vec_id") % 50 == 0, k=5)
