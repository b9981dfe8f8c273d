"""The media library: which files are media, their output paths, tracks and transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import lang, paths
from .ranking import dense_rank_by

# File extensions that denote video and audio media (compared case-insensitively).
VIDEO_EXTENSIONS = ("mkv", "mp4", "webm", "avi")
AUDIO_EXTENSIONS = ("mp3", "wav", "m4a", "flac", "ogg")
# Folders below a lot folder that hold derived or extra files, not library media.
EXCLUDED_FOLDERS = ("sub", "output")


def media_kind(path) -> F.Column:
    ext = F.lower(paths.extension(path))
    return (F.when(ext.isin(*VIDEO_EXTENSIONS), F.lit("video"))
            .when(ext.isin(*AUDIO_EXTENSIONS), F.lit("audio")))


def scan_media(media_files: DataFrame, ranked: bool = True) -> DataFrame:
    """Media rows ``(file_id, media_id, batch_seq, stem, kind, path, folder, size_bytes)``.

    A file is media when its extension denotes audio or video and it lies
    directly in its folder rather than in a ``sub`` or ``output`` folder.
    Zero-byte files are kept.  ``batch_seq`` ranks media by path (a global
    numbering, skipped with ``ranked=False`` when only the listing is needed).
    """
    path = F.col("path")
    media = (media_files
             .select("file_id", "path", "size_bytes", media_kind(path).alias("kind"),
                     paths.parent_name(path).alias("_parent"))
             .filter(F.col("kind").isNotNull() & ~F.col("_parent").isin(*EXCLUDED_FOLDERS))
             .select("file_id", F.col("path").alias("media_id"), paths.stem(path).alias("stem"), "kind",
                     "path", paths.folder(path).alias("folder"), "size_bytes"))
    return dense_rank_by(media, ["media_id"], "batch_seq") if ranked else media


SCAN_COLUMNS = ["file_id", "media_id", "batch_seq", "stem", "kind"]


def artifact_paths(media: DataFrame, condensed_dir: str = "/condensed") -> DataFrame:
    """Transcript, translated subtitle and condensed audio paths, deck name, extraction need, stem collisions."""
    same_stem = Window.partitionBy("folder", "stem")
    return media.select(
        "file_id", "path", "kind", "stem", "folder",
        F.concat_ws("/", "folder", F.lit("output"), F.concat("stem", F.lit(".srt"))).alias("srt_path"),
        F.concat_ws("/", "folder", F.concat("stem", F.lit(".srt"))).alias("translated_path"),
        F.concat(F.lit(condensed_dir.rstrip("/") + "/"), "stem", F.lit(".mp3")).alias("condensed_path"),
        F.col("stem").alias("deck"),
        (F.col("kind") == "video").alias("needs_extraction"),
        (F.count(F.lit(1)).over(same_stem) > 1).alias("stem_collision"),
    )


ARTIFACT_COLUMNS = ["file_id", "srt_path", "translated_path", "condensed_path", "deck", "needs_extraction",
                    "stem_collision"]


def listed_nonempty(media_files: DataFrame) -> DataFrame:
    return media_files.filter(F.col("size_bytes") > 0).select(F.col("path").alias("srt_path")).distinct()


def pending_media(artifacts: DataFrame, media_files: DataFrame) -> DataFrame:
    """Media whose transcript path is not listed as a non-empty file."""
    return artifacts.join(listed_nonempty(media_files), "srt_path", "left_anti").select("file_id", "srt_path")


def with_transcript_flag(artifacts: DataFrame, media_files: DataFrame) -> DataFrame:
    listed = listed_nonempty(media_files).withColumn("has_transcript", F.lit(True))
    return (artifacts.join(listed, "srt_path", "left")
            .withColumn("has_transcript", F.coalesce("has_transcript", F.lit(False))))


def select_audio_track(media: DataFrame, media_tracks: DataFrame, language: str = "fre") -> DataFrame:
    """Per media: the smallest audio ``track_idx`` tagged ``language``; video without one falls back."""
    tags = lang.equivalents(language)
    matching = (media_tracks.dropDuplicates(["file_id", "track_idx"])
                .filter((F.col("kind") == "audio") & lang.clean_tag(F.col("language")).isin(*tags))
                .groupBy("file_id").agg(F.min("track_idx").alias("_track")))
    joined = media.select("file_id", "kind").join(matching, "file_id", "left")
    is_video = F.col("kind") == "video"
    return joined.select(
        "file_id",
        F.when(is_video, F.col("_track")).cast("int").alias("track_idx"),
        (is_video & F.col("_track").isNull()).alias("fallback"),
    )


def normalize_track_languages(media_tracks: DataFrame) -> DataFrame:
    return (media_tracks.filter(F.col("kind") == "audio").dropDuplicates(["file_id", "track_idx"])
            .select("file_id", "track_idx", lang.track_language(F.col("language")).alias("language")))


def media_stem_collisions(media: DataFrame) -> DataFrame:
    """Folders where two or more media share a stem, with their paths sorted."""
    return (media.groupBy("folder", "stem")
            .agg(F.count(F.lit(1)).cast("long").alias("n_files"),
                 F.array_join(F.array_sort(F.collect_list("path")), "\n").alias("paths"))
            .filter(F.col("n_files") >= 2))
