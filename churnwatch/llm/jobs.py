"""Corpus jobs over a folder of tables, one function per query taking ``(spark, tables_root)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.llm.divergence import source_divergence
from churnwatch.llm.embedding_links import embedding_components
from churnwatch.llm.language_id import fit_languages, held_out, identify_languages
from churnwatch.llm.line_dedup import deduplicate_lines
from churnwatch.llm.mixing import mix_sources
from churnwatch.llm.ngram_join import ngram_components
from churnwatch.llm.quality_classifier import score_quality
from churnwatch.llm.quality_rules import apply_quality_rules
from churnwatch.llm.scratch import Scratch
from churnwatch.llm.sentencepiece_codec import decode_tokens, encode_texts
from churnwatch.llm.sharding import interleaved_shards
from churnwatch.llm.warc import read_archives, write_archives
from churnwatch.sources.tables import read_table

SHARDS = 40


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document, and whether they decode to the same text."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, root, "documents").select("doc_id", "text", F.xxhash64("text").alias("checksum"))
    decoded = decode_tokens(encode_texts(docs, model_file), model_file)
    same = F.coalesce(F.xxhash64("text") == F.col("checksum"), F.lit(False))
    return decoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens", same.alias("exact"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat or nearly repeat earlier ones."""
    return deduplicate_lines(read_table(spark, root, "documents"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives, read these back and list the records."""
    scratch = Scratch(spark, "archive_pages")
    archives = write_archives(read_table(spark, root, "pages"), f"{scratch.root}/archives", scratch)
    return read_archives(archives, payloads=False).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest",
                                                          "record_type", "refers_to")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Forty shards of equally many documents, each with the corpus's mixture of sources."""
    shards = interleaved_shards(read_table(spark, root, "documents"), SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return embedding_components(read_table(spark, root, "embeddings"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts that these use."""
    return apply_quality_rules(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return ngram_components(read_table(spark, root, "documents"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document a mixture of one and a half times the corpus takes."""
    return mix_sources(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that name theirs."""
    docs = read_table(spark, root, "documents")
    found = identify_languages(docs, fit_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), F.col("nearest").alias("lang_pred"), "score")


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of each language differ from each other, and the terms that mark each source."""
    return source_divergence(read_table(spark, root, "documents"))
