"""Model jobs: transcription of pending media and token annotation, with caller-supplied backends."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audio as A
from ..operators import inference as N
from ..operators import media as M
from ..operators import vad
from ..operators.deliveries import current_deliveries
from ..operators.vocabulary import delivery_cues
from ..session import new_output_dir
from ..sources.srt import render_srt, write_srt_files
from ..sources.tables import Tables


def _segment_pieces(files: DataFrame, chunks: DataFrame, segments: DataFrame) -> DataFrame:
    spans = segments.select("file_id", F.col("seg_idx").alias("span_idx"), "start_ms", "end_ms")
    framed = A.span_frames(spans, files)
    return A.cut_pieces(framed, chunks)


def transcribe_speech_spans(spark: SparkSession, tables_dir: str,
                            backend: Callable[[], object] = N.energy_speech_model,
                            language: str = "fr") -> DataFrame:
    """Transcribe only detected speech segments; cue times are offset by each segment's start."""
    t = Tables(spark, tables_dir)
    files, chunks = A.valid_chunks(t.audio_chunks)
    segments = vad.speech_segments(t.speech_frames).join(files.select("file_id"), "file_id", "left_semi")
    cues = N.transcribe_pieces(_segment_pieces(files, chunks, segments), segments, files, backend, language)
    return N.number_transcript(cues).select("file_id", "cue_idx", "seg_idx", "start_ms", "end_ms", "text")


def transcribe_media(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     backend: Callable[[], object] = N.energy_speech_model, use_speech_spans: bool = True,
                     language: str = "fr", hotwords: tuple[str, ...] = (), initial_prompt: str = "",
                     overwrite: bool = False) -> DataFrame:
    """Whole job: transcribe pending media (no transcript yet) and write one SRT per media.

    Audio is the media's valid extracted PCM; with ``use_speech_spans`` only
    voice-activity segments are sent to the model, otherwise fixed windows.
    The numbered cues are saved before any file is written, and each SRT goes
    to ``<out_dir>/<transcript path>``.  Returns the cues read back.
    """
    out_dir = out_dir or new_output_dir(spark, "transcribe")
    t = Tables(spark, tables_dir)
    media = M.scan_media(t.media_files, ranked=False)
    pending = M.pending_media(M.artifact_paths(media), t.media_files)
    files, chunks = A.valid_chunks(t.audio_chunks)
    files = files.join(pending.select("file_id"), "file_id", "left_semi")
    chunks = chunks.join(files.select("file_id"), "file_id", "left_semi")
    if use_speech_spans:
        segments = vad.speech_segments(t.speech_frames).join(files.select("file_id"), "file_id", "left_semi")
    else:
        segments = N.fixed_windows(files)
    cues = N.transcribe_pieces(_segment_pieces(files, chunks, segments), segments, files, backend, language,
                               hotwords, initial_prompt)
    numbered = N.number_transcript(cues).select("file_id", "cue_idx", "start_ms", "end_ms", "text")
    numbered.write.mode("overwrite").parquet(os.path.join(out_dir, "cues"))
    saved = spark.read.parquet(os.path.join(out_dir, "cues"))
    docs = render_srt(saved, key="file_id").join(pending, "file_id").select(
        F.regexp_replace("srt_path", "^/+", "").alias("_name"), "srt_text")
    write_srt_files(docs, os.path.join(out_dir, "transcripts"), "_name", overwrite=overwrite) \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "written"))
    return saved


def annotate_tokens(spark: SparkSession, tables_dir: str,
                    backend: Callable[[], object] = N.lowercase_token_model) -> DataFrame:
    """Lemmas of the current deliveries' cue tokens from a token model, same columns as lemmatize."""
    cues = delivery_cues(current_deliveries(Tables(spark, tables_dir).subtitle_files, ranked=False))
    return N.annotate(cues, backend)
