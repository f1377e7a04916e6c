"""Corpus queries: each applies one operator to a whole table below ``root``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.byte_repeats import remove_repeated_bytes
from cohortlab.llm.curve_packing import pack_along_curve
from cohortlab.llm.decontaminate import find_leaks
from cohortlab.llm.language_id import identify_language, train_language_model
from cohortlab.llm.line_dedup import remove_similar_lines
from cohortlab.llm.nearest import nearest_neighbours
from cohortlab.llm.page_text import extract_main_text
from cohortlab.llm.passage_dedup import remove_repeated_passages
from cohortlab.llm.quality_rules import passes, quality_ledger
from cohortlab.llm.shingle_join import link_documents
from cohortlab.llm.token_files import in_order, read_documents, write_tokens
from cohortlab.session import fresh_dir
from cohortlab.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of 2048 ids, with a checksum of every piece."""
    pieces = pack_along_curve(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as bit-packed token files in id order, and what reading them back gives."""
    path = fresh_dir(spark, "token-files")
    write_tokens(in_order(read_table(spark, root, "documents").select("doc_id", "text"), "doc_id"),
                 "doc_id", "text", path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, rule outcomes and the standard policy's verdict for every document."""
    ledger = quality_ledger(read_table(spark, root, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes("base-1")).alias("base_failed"), passes("standard-1").alias("kept"), "failures")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or slightly edited: one row per document and item."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its length."""
    texts = extract_main_text(read_table(spark, root, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from training."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_language_model(docs.where(~held_out))
    return identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 35 words or more that the corpus holds elsewhere too."""
    left = remove_repeated_passages(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the strings of 200 bytes or more that the corpus holds elsewhere too."""
    left = remove_repeated_bytes(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The component of near-duplicates that each document belongs to."""
    return link_documents(read_table(spark, root, "documents"))


def documents_without_similar_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier line of the corpus."""
    return remove_similar_lines(read_table(spark, root, "documents"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
