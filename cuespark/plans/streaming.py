"""Streaming jobs over the delivery table folder, each with its own output and checkpoint folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_output_dir
from ..sources.tables import Tables
from ..streaming import deliveries as S


def stream_lemma_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Content-lemma counts of the current version of each path, maintained as deliveries arrive."""
    out_dir = out_dir or new_output_dir(spark, "stream-lemma-counts")
    return S.stream_lemma_counts(spark, tables_dir, Tables(spark, tables_dir).lexicon, out_dir)


def stream_delivery_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_output_dir(spark, "stream-validation")
    return S.stream_delivery_validation(spark, tables_dir, out_dir).select("sub_id", "status", "n_cues")


def stream_vocabulary_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_output_dir(spark, "stream-index")
    return S.stream_vocabulary_index(spark, tables_dir, Tables(spark, tables_dir).lexicon, out_dir)
