"""The corpus tables, read from Parquet with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "media_files": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]),
    "media_tracks": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("track_idx", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("codec", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("channels", T.IntegerType()),
        T.StructField("sample_rate", T.IntegerType()),
        T.StructField("duration_ms", T.LongType()),
    ]),
    "subtitle_files": T.StructType([
        T.StructField("sub_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "speech_frames": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("start_ms", T.LongType()),
        T.StructField("end_ms", T.LongType()),
        T.StructField("prob", T.FloatType()),
    ]),
    "audio_chunks": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("chunk_idx", T.LongType()),
        T.StructField("start_sample", T.LongType()),
        T.StructField("sample_rate", T.IntegerType()),
        T.StructField("channels", T.IntegerType()),
        T.StructField("pcm", T.BinaryType()),
    ]),
    "video_stills": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("image", T.BinaryType()),
    ]),
    "deck_assets": T.StructType([
        T.StructField("deck_dir", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
    ]),
    "translation_replies": T.StructType([
        T.StructField("reply_id", T.LongType()),
        T.StructField("sub_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "transcripts": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("segment_idx", T.LongType()),
        T.StructField("start_s", T.DoubleType()),
        T.StructField("end_s", T.DoubleType()),
        T.StructField("text", T.StringType()),
    ]),
    "lexicon": T.StructType([
        T.StructField("entry_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("surface", T.StringType()),
        T.StructField("lemma", T.StringType()),
        T.StructField("is_stop", T.BooleanType()),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one corpus table from ``<base_dir>/<name>.parquet``."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the corpus tables of one folder: ``Tables(spark, d).subtitle_files``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
