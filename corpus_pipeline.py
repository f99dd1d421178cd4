"""Prepare a corpus for training: filter, clean, deduplicate, mix and pack its documents.

Each stage takes what the one before it kept, as a stored table, and decides
over all of it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bazaarflow.llm.jobs import documents
from bazaarflow.llm.line_templates import drop_recurring_lines
from bazaarflow.llm.mixing import mix_sources
from bazaarflow.llm.near_duplicates import drop_near_duplicates
from bazaarflow.llm.packing import pack_documents
from bazaarflow.llm.quality_rules import keep_good_documents
from bazaarflow.sources.warehouse import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the weighted quality rules keep."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents without boilerplate lines."""
    return drop_recurring_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks, in random order."""
    return mix_sources(docs)


def packing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The place of every document's tokens in the training sequences."""
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns what the last one makes."""
    docs = documents(spark, source_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, source_dir))
    return STAGES[-1][1](spark, docs, source_dir)
