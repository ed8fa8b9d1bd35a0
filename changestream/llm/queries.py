"""The package's jobs over a folder of tables; each is a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.llm.approximate_search import near_top_k
from changestream.llm.chat_template import formatted_conversations, generated_text, read_turns
from changestream.llm.chunk_duplicates import without_repeated_chunks
from changestream.llm.exact_search import exact_top_k
from changestream.llm.host_reputation import UrlRule, judged_pages, url_path
from changestream.llm.language_id import LanguageModel, identified, labelled_sample, trained
from changestream.llm.line_duplicates import without_repeated_lines
from changestream.llm.near_duplicates import near_duplicate_groups
from changestream.llm.packing import packed, token_pieces
from changestream.llm.ranked_search import ranked_documents
from changestream.llm.source_mixing import mixed_sources
from changestream.llm.stages import written
from changestream.llm.suffix_duplicates import without_earlier_passages
from changestream.llm.token_alignment import aligned_documents

#: Which parts of the web the crawl keeps or leaves out by decision, whatever their reputation.
URL_RULES = (
    UrlRule("allow", "org/"),
    UrlRule("block", "example.org/es/"),
    UrlRule("block", "example.org/en/1"),
    UrlRule("allow", "com/fr/"),
    UrlRule("block", "com/de/"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for every page's url, from rules or the labelled documents of its host.

    The number in a page's path is the id of the document taken from it, so that
    document's label is the page's outcome: good if of quality and not toxic.
    """
    good = F.min(((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int"))
    labels = _table(spark, tables_dir, "labels").groupBy(F.col("doc_id").alias("document")).agg(good.alias("good"))
    document = F.try_to_number(F.regexp_extract(url_path(F.col("url")), r"/(\d{1,18})(?:[./]|$)", 1), F.lit("9" * 18)).cast("long")
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", document.alias("document"))
    return judged_pages(pages.join(labels, "document", "left"), URL_RULES)


def grouped_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which document of each group stays."""
    return near_duplicate_groups(_table(spark, tables_dir, "documents"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixed_sources(_table(spark, tables_dir, "documents"))


def highest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five rows with the highest integer inner products for every fiftieth embedding."""
    return exact_top_k(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def near_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the twenty nearest rows for every twentieth embedding."""
    return near_top_k(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every tokenized document lies in the training sequences, with a checksum of its token ids."""
    pieces = packed_texts(_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", "doc_tokens", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def packed_texts(docs: DataFrame) -> DataFrame:
    """The packed pieces of `docs` with their token ids."""
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed(written(pieces, "pieces"))


def documents_without_earlier_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    left = without_earlier_passages(_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def _held_out() -> Column:
    """The third of the documents whose labels no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def language_model(docs: DataFrame) -> LanguageModel | None:
    """A model trained on the labelled documents outside the held-out third."""
    texts, labels = labelled_sample(docs.where(~_held_out()))
    return trained(texts, labels) if texts else None


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out from training."""
    docs = _table(spark, tables_dir, "documents")
    return identified(docs, language_model(docs)).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def documents_without_repeated_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the passages that it shares with an earlier one."""
    left = without_repeated_chunks(_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.col("kept").cast("string").alias("text"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of every document an earlier one has, and a digest of what is left."""
    left = without_repeated_lines(_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def documents_for_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best, to be looked through for leaked items."""
    return ranked_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def documents_in_two_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer align in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    tokenizers = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return aligned_documents(_table(spark, tables_dir, "documents"), *tokenizers)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of each conversation's turns and learned text, both read back from its formatted text."""
    read = formatted_conversations(turns).withColumn("turns", read_turns(F.col("formatted")))
    learned = read.withColumn("learned", generated_text(F.col("formatted"), F.col("generated")))
    line = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return learned.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
