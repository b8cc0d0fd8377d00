"""Corpus jobs over whole tables: each takes (spark, folder) with the tables as Parquet in ``folder``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricescope.llm import (archives, language, mixing, near_duplicates, nearest, packing, quality, repeated_lines, sharding,
                            url_filter)
from pricescope.session import work_folder

#: Verdicts on hosts and their paths; the longest rule that fits a URL decides.
HOST_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near-duplicates: 85% of four-word shingles in common."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), size=4, percent=85)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives, reads them back, and reports each capture's payload and what it revisits."""
    target = work_folder(spark, "archives")
    archives.write_archives(_table(spark, folder, "pages"), target)
    captures = archives.assemble_captures(archives.read_records(spark, target))
    fields = F.col("metadata.fields")
    return captures.select(
        fields["page-id"].cast("long").alias("page_id"), fields["payload-bytes"].cast("long").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"), F.col("response.record_type").alias("record_type"),
        fields["refers-to-page"].cast("long").alias("refers_to"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document, over 24 shards of nearly equal bytes."""
    placed = sharding.shard_documents(_table(spark, folder, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's verdict by host rules and by rules mined from the URLs of pages with toxic text."""
    pages = _table(spark, folder, "pages")
    labelled = url_filter.label_pages(pages, _table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return url_filter.filter_urls(pages, HOST_RULES, url_filter.mine_rules(labelled))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = _table(spark, folder, "embeddings")
    return nearest.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the quality verdict of every document."""
    return quality.judge_documents(_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of any document."""
    return repeated_lines.remove_repeated_lines(_table(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A training mix that lifts small sources: shares by the square root of a source's size."""
    return mixing.mix_sources(_table(spark, folder, "documents"), flatten=0.5)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that never saw a fixed quarter of them."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(True))
    model = language.train(documents.where(~held_out))
    return language.predict(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of 2048 tokens; the vocabulary is in the folder TOKENIZER_DIR names."""
    return packing.pack_documents(_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"], end_id=1, sequence_tokens=2048)
