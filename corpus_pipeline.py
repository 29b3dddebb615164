"""From raw documents to packed training sequences.

Every stage takes (spark, docs, tables_dir) and works on all that the stage before it kept.
``run`` writes each stage's result as Parquet in the session's checkpoint folder and reads it
again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.llm import decontamination, language, lines, packing, simhash
from murmuration.session import scratch_path
from murmuration.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without a text or a letter.

    If no document is labelled, there is no language to learn, and all others stay.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(language.has_letter(F.col("text")))
    found = language.identify(docs.select("text", F.struct("*").alias("row")), model, keep=("row",))
    return found.where(F.col("lang_pred") != language.UNKNOWN).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds, and count the characters anew.

    A missing text stays missing, and rows without an id keep all their lines.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    out = lines.drop_repeated_lines(docs.select("doc_id", "text", row))
    made = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return out.select(*[made.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def _keyed(docs: DataFrame) -> DataFrame:
    """Whole rows with keys from their id and text, since ids may be missing or shared.

    Operators tell rows apart by ``key``; ``check`` parts different rows that share it.
    """
    return docs.select("doc_id", "text", F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"),
                       F.xxhash64(F.lit("check"), "text", "doc_id").alias("check"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Rows without an id come after all others; repeated rows of the kept one go as well.
    Documents without a text or a word are near copies of each other.
    """
    rows = _keyed(docs)
    groups = simhash.near_duplicates(rows, id_col="key").select(F.col("doc_id").alias("key"), "component_id").distinct()
    firsts = (rows.select("key", "doc_id").distinct().join(groups, "key")
              .groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first"))
              .select("first.key"))
    return rows.join(firsts, "key", "left_semi").dropDuplicates(["key", "check"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; one without a text holds none."""
    rows = _keyed(docs)
    leaks = (decontamination.benchmark_matches(rows, read_table(spark, tables_dir, "benchmark"), id_col="key")
             .select(F.col("doc_id").alias("key")).distinct())
    return rows.join(leaks, "key", "left_anti").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, placed in training sequences; a missing text is the end token."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
