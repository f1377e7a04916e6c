"""From raw documents to packed training sequences, in five steps.

Each step takes the documents that the one before kept; what it decides is applied.
Between steps the documents are written as Parquet and read again, so a lost executor
or a restart repeats one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.joins import bounded_broadcast
from cohortlab.llm.curve_packing import pack_along_curve
from cohortlab.llm.decontaminate import find_leaks, keeps_part
from cohortlab.llm.line_dedup import remove_similar_lines
from cohortlab.llm.quality_rules import passes, quality_ledger
from cohortlab.llm.queries import tokenizer_file
from cohortlab.llm.shingle_join import link_documents
from cohortlab.session import materialize
from cohortlab.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass every rule of the standard quality policy."""
    rows = docs.select(F.struct("*").alias("document"), "text")
    return quality_ledger(rows, doc_id="document").where(passes("standard-1")).select("doc_id.*")


def drop_similar_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without near-copies of earlier lines; one that consisted of such lines only goes."""
    # The other columns travel as one, so that none can clash with those of the line removal.
    others = F.struct(F.lit(0).alias("_"), *[name for name in docs.columns if name not in ("doc_id", "text")])
    cut = remove_similar_lines(docs.select("doc_id", "text", others.alias("others")), carry=["others"]).where(
        (F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x00-\x20\xA0]"))
    columns = {name: F.col(name) if name in ("doc_id", "text") else F.col("others")[name] for name in docs.columns}
    if "n_chars" in columns:
        length = F.when(F.col("n_removed") > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
        columns["n_chars"] = F.coalesce(length, columns["n_chars"])
    return cut.select(*[value.alias(name) for name, value in columns.items()])


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each component of near-duplicates the document with the smallest id.

    Rows that repeat that id all stay, and so do rows without one.
    """
    copies = link_documents(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no item of the benchmark, nor what is left of one after lines were removed.

    All rows of a doc_id share its fate; rows without one stay.
    """
    benchmark, originals = read_table(spark, root, "benchmark"), read_table(spark, root, "documents")
    whole = find_leaks(docs, benchmark).select("doc_id")
    passages = bounded_broadcast(find_leaks(originals, benchmark).select("doc_id", "begin_word", "end_word").distinct())
    found = originals.select("doc_id", F.col("text").alias("original")).join(passages, "doc_id")
    # Only documents with a passage meet their present text.
    found = bounded_broadcast(materialize(spark, found, "leaking-originals"))
    parts = docs.select("doc_id", "text").join(found, "doc_id").where(
        F.udf(keeps_part, "boolean")("original", "begin_word", "end_word", "text"))
    leaks = whole.union(parts.select("doc_id")).distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences: one row per piece of a document, with its token ids."""
    return pack_along_curve(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_similar_lines),
    ("near-duplicate documents", keep_one_copy),
    ("benchmark decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All steps on the documents below ``root``; returns the packed pieces."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, root), name.replace(" ", "-"))
    return docs
