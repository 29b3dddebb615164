"""Queries that run the operators over whole tables.

Each takes ``(spark, tables_dir)``, applies one operator with production settings and
returns a row per document, conversation or match, with digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.llm import (collocations, decontamination, language, lines, packing, passages, pieces, quality, sharding,
                             search, simhash, suffixes)
from murmuration.sources.tables import read_table

TRAINING_SHARDS = [f"shard-{i:04d}" for i in range(256)]


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training shard of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id")
    return sharding.assign_shards(docs, ["doc_id"], TRAINING_SHARDS)


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from every document because an earlier one holds them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    out = lines.drop_repeated_lines(docs)
    return out.select("doc_id", "n_lines", "n_dropped",
                      F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    out = packing.pack_documents(read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                      "sequence_id", "offset")


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents repeat, with the edit distance."""
    return decontamination.benchmark_matches(read_table(spark, tables_dir, "documents"),
                                             read_table(spark, tables_dir, "benchmark"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the component of near copies it belongs to."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.train(docs.where(~held_out))
    return (language.identify(docs, model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document, and whether it reads like ordinary language."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return quality.judge(docs, quality.learn_references(docs))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document because a window of 20 words stands earlier."""
    out = passages.drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_string_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from every document because a string of 100 bytes stands earlier."""
    out = suffixes.drop_repeated_strings(read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids, and of the text they decode to."""
    out = pieces.encode_pieces(read_table(spark, tables_dir, "documents"))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return out.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that fit every benchmark item best."""
    return search.best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return collocations.top_collocations(read_table(spark, tables_dir, "documents"))
