"""From raw documents to packed training sequences, as stages that each read what the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.llm.language_id import UNKNOWN, identified
from changestream.llm.near_duplicates import NearDuplicates, near_duplicate_groups
from changestream.llm.queries import language_model, packed_texts
from changestream.llm.source_mixing import mixed_sources
from changestream.llm.stages import written
from changestream.llm.suffix_duplicates import without_earlier_passages

#: A document that the model gives no language this probability has none that it knows.
LEAST_SCORE = 0.4
#: Texts with this share of common shingles are copies; their sketches may differ in more bits than closer ones.
COPIES = NearDuplicates(percent=80, differing_bits=32)


def in_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents written in a language that the model knows."""
    others = [name for name in docs.columns if name != "doc_id"]
    found = identified(docs, language_model(docs), keep=others)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    copies = near_duplicate_groups(docs, COPIES).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_copied_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without passages of earlier ones; a document of which nothing is left goes.

    A character that a cut has split is dropped.
    """
    others = [name for name in docs.columns if name not in ("doc_id", "text", "n_chars")]
    left = without_earlier_passages(docs, keep=others).where("n_removed < n_bytes or n_bytes = 0")
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    whole = F.when(F.col("n_removed") > 0, F.replace(text, F.lit("�"), F.lit(""))).otherwise(text)
    return left.withColumn("text", whole).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, to the nearest whole copy.

    Rows that repeat a doc_id, or have none, are taken equally often.
    """
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    taken = mixed_sources(docs).groupBy(F.col("doc_id").alias("taken_id")).agg(F.max(copies).alias("copies")).where("copies > 0")
    repeated = docs.join(taken, F.col("doc_id").eqNullSafe(F.col("taken_id"))).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(docs.columns)


def packed_into_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of the documents in pieces, each with its sequence and its offset there."""
    return packed_texts(docs)


STAGES = [
    ("language ID", in_known_languages),
    ("near-duplicates", one_of_each_group),
    ("copied passages", without_copied_passages),
    ("source mix", mixed_to_weights),
    ("packing", packed_into_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each one's result written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
