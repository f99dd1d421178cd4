"""The corpus operators applied to the tables of a folder, one function per job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.llm import licenses, personal_data
from bazaarflow.llm.fill_in_middle import fill_in_middle, restored
from bazaarflow.llm.filter_audit import audit_filters
from bazaarflow.llm.line_templates import drop_recurring_lines
from bazaarflow.llm.mixing import mix_sources
from bazaarflow.llm.near_duplicates import near_duplicate_groups
from bazaarflow.llm.packing import pack_documents
from bazaarflow.llm.quality_rules import judge_documents
from bazaarflow.llm.quality_scores import score_documents
from bazaarflow.llm.resharding import shard_places
from bazaarflow.llm.similar_sets import similar_documents

#: Shards that the corpus is stored in.
SHARDS = 24
#: One document in so many is held out from learning.
HELD_OUT = 5


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The folder's documents."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")


def duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's SimHash as hex digits and the smallest ``doc_id`` of its near-duplicates."""
    groups = near_duplicate_groups(documents(spark, source_dir))
    print_ = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", print_.alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return pack_documents(documents(spark, source_dir))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corpus with its small sources lifted, in random order."""
    return mix_sources(documents(spark, source_dir))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score per document, learned from the labels of those that aren't held out."""
    labels = spark.read.parquet(f"{source_dir.rstrip('/')}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT == 0
    scored = score_documents(documents(spark, source_dir), labels, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def license_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: how often license phrases occur, where, all licenses stated and the freedom they leave."""
    found = licenses.scan_licenses(documents(spark, source_dir))
    phrases = F.filter("statements", lambda s: s["kind"] == "phrase")

    def labels(statements: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(statements["label"])), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["word"]).alias("first_word"),
        F.array_max(phrases["word"]).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("statements")).alias("labels"),
        "score",
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its form in numbers and whether the quality rules keep it."""
    return judge_documents(documents(spark, source_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def personal_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: how much personal data it has, and where that and the words revealing it stand."""
    found = personal_data.find_personal_data(documents(spark, source_dir))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    own = F.filter("spans", lambda s: s["kind"] != personal_data.TERM)
    counts = [_count(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(own), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def documents_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents without lines whose template recurs across the corpus."""
    return drop_recurring_lines(documents(spark, source_dir))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's place in ``SHARDS`` shards of equal bytes, from one shard per source today."""
    placed = shard_places(documents(spark, source_dir), F.col("source"), SHARDS)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "old_shard",
    )


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each of five quality filters removes per language, under every order of applying them."""
    labels = spark.read.parquet(f"{source_dir.rstrip('/')}/labels.parquet")
    return audit_filters(documents(spark, source_dir), labels)


def middle_last_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each document is rearranged for learning to fill in a middle, with checksums of the result and of its undoing."""
    moved = fill_in_middle(documents(spark, source_dir))
    return moved.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def similarity_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's distinct 3-word shingles, its group of similar documents and how many it is linked to."""
    return similar_documents(documents(spark, source_dir))
