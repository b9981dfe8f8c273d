"""Condensing and timing jobs: cue intervals, speech spans, audio validation, slicing and writing.

A current delivery ``<dir>/<stem>.srt`` belongs to every media file
``<dir>/<stem>.<ext>`` of the library.  Spans are merged per delivery and
placed per media; audio is only ever handled in chunk-sized rows.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import audio as A
from ..operators import intervals as I
from ..operators import media as M
from ..operators import vad
from ..operators.deliveries import current_deliveries
from ..operators.vocabulary import delivery_cues
from ..session import materialize, new_output_dir
from ..sources.srt import render_srt, write_srt_files
from ..sources.tables import Tables
from ..sources.wav import write_wav_files

EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def _cues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_cues(current_deliveries(Tables(spark, tables_dir).subtitle_files, ranked=False))


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_id, sub_id)`` of media and their current delivery."""
    t = Tables(spark, tables_dir)
    ids = current_deliveries(t.subtitle_files, ranked=False).select("sub_id", "path")
    return I.media_of_deliveries(M.scan_media(t.media_files, ranked=False), ids)


def pad_intervals(spark: SparkSession, tables_dir: str, padding_ms: int = I.DEFAULT_PADDING_MS) -> DataFrame:
    return I.pad_intervals(_cues(spark, tables_dir), padding_ms)


def merge_intervals(spark: SparkSession, tables_dir: str, padding_ms: int = I.DEFAULT_PADDING_MS) -> DataFrame:
    return I.merge_intervals(I.pad_intervals(_cues(spark, tables_dir), padding_ms))


def read_audio(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid audio files; invalid chunks and files are written under ``out_dir`` with their reason."""
    out_dir = out_dir or new_output_dir(spark, "read-audio")
    checked = materialize(A.check_chunks(Tables(spark, tables_dir).audio_chunks), "checked-chunks")
    files, bad_chunks, bad_files = A.validate_checked(checked)
    bad_chunks.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantined_chunks"))
    bad_files.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantined_files"))
    return files


def _timeline(spark: SparkSession, tables_dir: str, files: DataFrame,
              padding_ms: int = I.DEFAULT_PADDING_MS, cues: DataFrame | None = None) -> DataFrame:
    spans = I.merge_intervals(I.pad_intervals(_cues(spark, tables_dir) if cues is None else cues, padding_ms))
    media_spans = _pairs(spark, tables_dir).join(spans, "sub_id").drop("sub_id", "n_cues")
    return I.condensed_timeline(media_spans, files)


def condensed_timeline(spark: SparkSession, tables_dir: str, padding_ms: int = I.DEFAULT_PADDING_MS) -> DataFrame:
    files, _ = A.valid_chunks(Tables(spark, tables_dir).audio_chunks)
    return _timeline(spark, tables_dir, files, padding_ms)


def _pieces(spark: SparkSession, tables_dir: str):
    files, chunks = A.valid_chunks(Tables(spark, tables_dir).audio_chunks)
    spans = A.span_frames(_timeline(spark, tables_dir, files), files)
    return files, spans, A.cut_pieces(spans, chunks)


def slice_audio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample count and SHA-256 of the PCM under each condensed span."""
    _, spans, pieces = _pieces(spark, tables_dir)
    return A.slice_spans(spans, pieces)


def condense_audio(spark: SparkSession, tables_dir: str, chunk_ms: int = A.DEFAULT_CHUNK_MS) -> DataFrame:
    """Condensed PCM of each media in output chunks of ``chunk_ms``: offsets, sizes and hashes."""
    files, _, pieces = _pieces(spark, tables_dir)
    return (A.output_chunks(pieces, files, chunk_ms)
            .select("file_id", "chunk_idx", "start_sample", "n_samples", F.sha2("pcm", 256).alias("sha256")))


def _condensed_wavs(spark: SparkSession, tables_dir: str, out_dir: str, overwrite: bool,
                    files: DataFrame | None = None, chunks: DataFrame | None = None):
    if files is None:
        files, chunks = A.valid_chunks(Tables(spark, tables_dir).audio_chunks)
    spans = A.span_frames(_timeline(spark, tables_dir, files), files)
    pieces = A.cut_pieces(spans, chunks)
    out = A.output_chunks(pieces, files).join(files.select("file_id", "sample_rate", "channels"), "file_id")
    manifest = write_wav_files(out, os.path.join(out_dir, "audio"), overwrite)
    return files, spans, manifest


def write_audio(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                overwrite: bool = False) -> DataFrame:
    """Write the condensed audio as one WAV per media; return the manifest read back from disk."""
    out_dir = out_dir or new_output_dir(spark, "audio")
    _, _, manifest = _condensed_wavs(spark, tables_dir, out_dir, overwrite)
    manifest.write.mode("overwrite").parquet(os.path.join(out_dir, "manifest"))
    return spark.read.parquet(os.path.join(out_dir, "manifest")).select("file_id", "n_bytes", "sha256")


def condense_media_audio(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         overwrite: bool = False) -> DataFrame:
    """Whole job: condensed WAV per media with subtitles and valid audio; skipped media are reported.

    Writes ``audio/<file_id>.wav``, the ``condensed`` summary table, the
    quarantined chunks and files, and the ``rejected`` media with reasons.
    Chunk validation (metadata only, never the audio bytes) and span
    placement are written once and shared by the audio, the reports and the
    summary, and so are the parsed cues.
    """
    out_dir = out_dir or new_output_dir(spark, "condense")
    t = Tables(spark, tables_dir)
    checked = materialize(A.check_chunks(t.audio_chunks), "checked-chunks")
    files, bad_chunks, bad_files = A.validate_checked(checked)
    files = materialize(files, "valid-audio")
    chunks = A.chunks_of(t.audio_chunks, files)
    bad_chunks.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantined_chunks"))
    bad_files.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantined_files"))
    cues = materialize(_cues(spark, tables_dir), "cues")
    timeline = materialize(_timeline(spark, tables_dir, files, cues=cues), "timeline")
    spans = materialize(A.span_frames(timeline, files), "spans")
    pieces = A.cut_pieces(spans, chunks)
    out = A.output_chunks(pieces, files).join(files.select("file_id", "sample_rate", "channels"), "file_id")
    write_wav_files(out, os.path.join(out_dir, "audio"), overwrite) \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "manifest"))
    manifest = spark.read.parquet(os.path.join(out_dir, "manifest"))
    from .decks import rejected_media
    rejected_media(spark, tables_dir, cues, files).write.mode("overwrite").parquet(os.path.join(out_dir, "rejected"))

    with_cues = _pairs(spark, tables_dir).join(
        cues.select("sub_id").distinct(), "sub_id").select("file_id").distinct()
    per_media = spans.groupBy("file_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_spans"),
        F.sum(F.col("end_ms") - F.col("start_ms")).cast("long").alias("condensed_ms"),
        F.sum("_nf").cast("long").alias("n_samples"))
    summary = (files.drop("n_samples").join(with_cues, "file_id", "left_semi")
               .join(per_media, "file_id", "left").join(manifest.select("file_id", "sha256"), "file_id", "left")
               .select("file_id", F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
                       F.coalesce("condensed_ms", F.lit(0)).cast("long").alias("condensed_ms"),
                       F.coalesce(F.col("n_samples"), F.lit(0)).cast("long").alias("n_samples"),
                       "sample_rate", "channels",
                       F.coalesce("sha256", F.lit(EMPTY_SHA256)).alias("sha256")))
    summary.write.mode("overwrite").parquet(os.path.join(out_dir, "condensed"))
    return spark.read.parquet(os.path.join(out_dir, "condensed"))


def condense_subtitles(spark: SparkSession, tables_dir: str, out_dir: str | None = None, overwrite: bool = False,
                       padding_ms: int = I.DEFAULT_PADDING_MS) -> DataFrame:
    """Whole job: subtitles for each condensed track, every cue moved to where its speech lies in it.

    A cue moves with the span that its padded interval was merged into; an end
    past the audio's end is cut to it.  Cues that start there or later have no
    place in the track.  Written as ``<out_dir>/files/<file_id>.srt``.
    """
    out_dir = out_dir or new_output_dir(spark, "condensed-subtitles")
    files, _ = A.valid_chunks(Tables(spark, tables_dir).audio_chunks)
    files = materialize(files, "valid-audio")
    cues = _cues(spark, tables_dir)
    spans = I.number_spans(I.pad_intervals(cues, padding_ms)).select("sub_id", "cue_idx", "span_idx")
    placed = (cues.join(spans, ["sub_id", "cue_idx"]).join(_pairs(spark, tables_dir), "sub_id")
              .join(files.select("file_id", "duration_ms"), "file_id").where("start_ms < duration_ms")
              .select("file_id", "span_idx", "cue_idx", "start_ms", F.least("end_ms", "duration_ms").alias("end_ms"), "text"))
    shift = _timeline(spark, tables_dir, files, padding_ms).select("file_id", "span_idx", (F.col("out_start_ms") - F.col("start_ms")).alias("shift"))
    moved = placed.join(shift, ["file_id", "span_idx"]).select(
        "file_id", "cue_idx", *[(F.col(c) + F.col("shift")).cast("long").alias(c) for c in ("start_ms", "end_ms")], "text")
    order = Window.partitionBy("file_id").orderBy("start_ms", "end_ms", "cue_idx")
    moved = materialize(moved.withColumn("number", F.row_number().over(order).cast("long")), "condensed-cues")
    docs = render_srt(moved.withColumn("cue_idx", F.col("number") - 1), "file_id")
    write_srt_files(docs.select(F.concat("file_id", F.lit(".srt")).alias("_name"), "srt_text"), os.path.join(out_dir, "files"), "_name",
                    overwrite=overwrite).write.mode("overwrite").parquet(os.path.join(out_dir, "written"))
    return moved.select("file_id", "cue_idx", "number", "start_ms", "end_ms", "text")


def speech_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each media's audio inside padded speech spans."""
    files, _ = A.valid_chunks(Tables(spark, tables_dir).audio_chunks)
    timeline = _timeline(spark, tables_dir, files)
    per = timeline.groupBy("file_id").agg(
        F.sum(F.col("end_ms") - F.col("start_ms")).cast("long").alias("condensed_ms"),
        F.count(F.lit(1)).cast("long").alias("n_spans"))
    media = files.join(_pairs(spark, tables_dir).select("file_id").distinct(), "file_id", "left_semi")
    return (media.join(per, "file_id", "left")
            .select("file_id", "duration_ms", F.coalesce("condensed_ms", F.lit(0)).cast("long").alias("condensed_ms"),
                    (F.coalesce("condensed_ms", F.lit(0)) / F.nullif(F.col("duration_ms"), F.lit(0))).alias("coverage"),
                    F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans")))


def speech_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vad.speech_segments(Tables(spark, tables_dir).speech_frames)


def speech_frame_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicates, null scores and missing stretches of the voice-activity frames per media."""
    frames = Tables(spark, tables_dir).speech_frames
    raw = frames.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct("start_ms").cast("long").alias("n_frames"),
        F.sum(F.when(F.col("prob").isNull(), 1).otherwise(0)).cast("long").alias("n_null"))
    states = vad.frame_states(frames)
    gaps = states.groupBy("file_id").agg(
        F.sum(F.when(F.col("gap_before"), 1).otherwise(0)).cast("long").alias("n_gaps"),
        F.sum(F.when(F.col("gap_before"), F.col("start_ms") - F.col("prev_end")).otherwise(0)).cast("long")
        .alias("missing_ms"))
    return raw.join(gaps, "file_id").select("file_id", "n_frames", (F.col("_rows") - F.col("n_frames")).cast("long")
                                            .alias("n_dups"), "n_null", "n_gaps", "missing_ms")


def cue_timing_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cues that are reversed, zero-length, longer than 10 s, overlap an earlier cue or start past the audio."""
    t = Tables(spark, tables_dir)
    cues = _cues(spark, tables_dir)
    files, _, _ = A.validate_audio(t.audio_chunks)
    durations = (_pairs(spark, tables_dir).join(files.select("file_id", "duration_ms"), "file_id")
                 .groupBy("sub_id").agg(F.max("duration_ms").alias("_duration")))
    earlier = Window.partitionBy("sub_id").orderBy("cue_idx").rowsBetween(Window.unboundedPreceding, -1)
    flagged = (cues.join(durations, "sub_id", "left")
               .select("sub_id", "cue_idx",
                       (F.col("end_ms") < F.col("start_ms")).alias("reversed"),
                       (F.col("end_ms") == F.col("start_ms")).alias("zero"),
                       (F.col("end_ms") - F.col("start_ms") > 10000).alias("too_long"),
                       F.coalesce(F.col("start_ms") < F.max("end_ms").over(earlier), F.lit(False)).alias("overlaps"),
                       F.coalesce(F.col("start_ms") >= F.col("_duration"), F.lit(False)).alias("beyond")))
    return flagged.filter(F.col("reversed") | F.col("zero") | F.col("too_long") | F.col("overlaps") | F.col("beyond"))


def audio_duration_mismatch(spark: SparkSession, tables_dir: str, tolerance_ms: int = 1000) -> DataFrame:
    """Media whose valid audio length and probed track duration differ by more than ``tolerance_ms``."""
    t = Tables(spark, tables_dir)
    files, _, _ = A.validate_audio(t.audio_chunks)
    media = M.scan_media(t.media_files, ranked=False)
    chosen = M.select_audio_track(media, t.media_tracks)
    tracks = t.media_tracks.dropDuplicates(["file_id", "track_idx"])
    smallest_audio = (tracks.filter(F.col("kind") == "audio").groupBy("file_id")
                      .agg(F.min("track_idx").alias("_first_audio")))
    picked = (chosen.join(smallest_audio, "file_id", "left")
              .select("file_id", F.coalesce("track_idx", "_first_audio").alias("track_idx")))
    durations = picked.join(tracks.select("file_id", "track_idx", "duration_ms"), ["file_id", "track_idx"]) \
        .filter(F.col("duration_ms").isNotNull()).select("file_id", F.col("duration_ms").alias("track_ms"))
    return (files.select("file_id", F.col("duration_ms").alias("audio_ms")).join(durations, "file_id")
            .withColumn("diff_ms", (F.col("audio_ms") - F.col("track_ms")).cast("long"))
            .filter(F.abs("diff_ms") > tolerance_ms)
            .select("file_id", "audio_ms", "track_ms", "diff_ms"))


def _intersection_ms(a: DataFrame, b: DataFrame) -> DataFrame:
    """Per file, total overlap of two sets of disjoint intervals ``(file_id, start_ms, end_ms)``."""
    return I.overlapping(a, b).groupBy("file_id").agg(F.sum("shared_ms").cast("long").alias("both_ms"))


def _union_spans(df: DataFrame) -> DataFrame:
    return (I.merge_intervals(df.withColumn("_tie", F.lit(0)), "file_id", "start_ms", "end_ms", "_tie")
            .filter(F.col("end_ms") > F.col("start_ms")).select("file_id", "start_ms", "end_ms"))


def vad_subtitle_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlap of subtitle cues with detected speech per media: lengths, precision and recall."""
    t = Tables(spark, tables_dir)
    cues = _cues(spark, tables_dir).filter(F.col("start_ms") <= F.col("end_ms"))
    cue_spans = _union_spans(_pairs(spark, tables_dir).join(cues, "sub_id").select("file_id", "start_ms", "end_ms"))
    vad_spans = _union_spans(vad.speech_segments(t.speech_frames).select("file_id", "start_ms", "end_ms"))
    media = t.speech_frames.select("file_id").distinct()

    def total(df, name):
        return df.groupBy("file_id").agg(F.sum(F.col("end_ms") - F.col("start_ms")).cast("long").alias(name))

    out = (media.join(total(cue_spans, "cue_ms"), "file_id", "left").join(total(vad_spans, "vad_ms"), "file_id", "left")
           .join(_intersection_ms(cue_spans, vad_spans), "file_id", "left")
           .select("file_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("cue_ms", "vad_ms", "both_ms")]))
    return out.select("*", (F.col("both_ms") / F.nullif("cue_ms", F.lit(0))).alias("precision"),
                      (F.col("both_ms") / F.nullif("vad_ms", F.lit(0))).alias("recall"))


def tune_speech_detection(spark: SparkSession, tables_dir: str, thresholds: Sequence[tuple[float, float]] = ((0.3, 0.2), (0.4, 0.3), (0.5, 0.4), (0.6, 0.5)),
                          silences_ms: Sequence[int] = (200, 600, 1000), pads_ms: Sequence[int] = (0, 200, 400)) -> DataFrame:
    """Whole job: rank voice-activity settings by how well the speech they find agrees with the subtitles.

    Tries every combination of a threshold pair (speech on, speech off), the
    silence that is bridged and the padding.  Frames are shuffled once for all
    threshold pairs, and only those where speech begins or ends are kept.  All
    settings share one plan, in which a media file counts as one file per
    setting.
    """
    t = Tables(spark, tables_dir)
    cues = _pairs(spark, tables_dir).join(_cues(spark, tables_dir).where("end_ms > start_ms"), "sub_id")
    cue_spans = materialize(_union_spans(cues.select("file_id", "start_ms", "end_ms"))
                            .join(t.speech_frames.select("file_id").distinct(), "file_id", "left_semi"), "cue-spans")

    def each(df, **choices):
        """Every row once per combination of choices, which become part of its ``file_id``."""
        known = [F.col("file_id")] if df.schema["file_id"].dataType.typeName() != "struct" else [F.col("file_id.*")]
        options = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip(choices, vs)]) for vs in zip(*choices.values())])
        rest = [c for c in df.columns if c != "file_id"]
        inner = df.select(*known, F.explode(options).alias("_o"), *[F.col(c).alias(f"_{c}") for c in rest])
        fields = [c for c in inner.columns if c != "_o" and c not in {f"_{c}" for c in rest}]
        return inner.select(F.struct(*fields, "_o.*").alias("file_id"), *[F.col(f"_{c}").alias(c) for c in rest])

    on, off = zip(*thresholds)
    gaps = materialize(vad.frame_gaps(t.speech_frames.join(cue_spans.select("file_id").distinct(), "file_id", "left_semi")), "frames")
    by = ["file_id", "threshold", "neg_threshold"]
    pairs = F.inline(F.array(*[F.struct(F.lit(a).alias("threshold"), F.lit(b).alias("neg_threshold")) for a, b in thresholds]))
    scan = vad.VadSettings(threshold=F.col("threshold"), neg_threshold=F.col("neg_threshold"))
    carried = materialize(vad.carried_states(gaps.select("*", pairs), scan, by), "carried-states")
    states = vad.speech_states(gaps.repartition("file_id", "_block").select("*", pairs), carried, scan, by)
    states = materialize(vad.turns(states, by).withColumn("file_id", F.struct(*by)), "speech-turns")
    runs = materialize(vad.speech_runs(states), "speech-runs")
    bounds = each(materialize(vad.frame_bounds(gaps), "frame-bounds"), threshold=on, neg_threshold=off)
    settings = vad.VadSettings(threshold=F.col("file_id.threshold"), neg_threshold=F.col("file_id.neg_threshold"),
                               min_silence_ms=F.col("file_id.min_silence_ms"), pad_ms=F.col("file_id.pad_ms"))
    grid = list(itertools.product(silences_ms, pads_ms))
    choices = {"min_silence_ms": [a for a, _ in grid], "pad_ms": [b for _, b in grid]}
    found = materialize(_union_spans(vad.segments_of_runs(each(runs, **choices), each(bounds, **choices), settings)), "found-speech")

    by = ["threshold", "min_silence_ms", "pad_ms"]
    found = found.select("file_id.*", "start_ms", "end_ms")
    both = I.overlapping(found, cue_spans).groupBy(*by).agg(F.sum("shared_ms").alias("both_ms"))
    total = found.groupBy(*by).agg(F.sum(F.col("end_ms") - F.col("start_ms")).alias("vad_ms"))
    every = spark.createDataFrame([(float(a), s, p) for a, _ in thresholds for s, p in grid], "threshold double, min_silence_ms long, pad_ms long")
    sums = (every.join(total, by, "left").join(both, by, "left")
            .withColumn("cue_ms", F.lit(cue_spans.agg(F.sum(F.col("end_ms") - F.col("start_ms"))).first()[0]).cast("long"))
            .select(*by, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("cue_ms", "vad_ms", "both_ms")])
            .withColumn("f1", 2 * F.col("both_ms") / F.nullif(F.col("cue_ms") + F.col("vad_ms"), F.lit(0))))
    # One row per setting, whatever the size of the library.
    order = Window.orderBy(F.desc_nulls_last("f1"), *by)
    return sums.select(F.row_number().over(order).cast("long").alias("rank"), "*")


def subtitle_offset_estimate(spark: SparkSession, tables_dir: str, max_offset_ms: int = 5000,
                             step_ms: int = 100) -> DataFrame:
    """Constant shift of each delivery's cues that best matches its media's speech frames.

    Cues are merged into disjoint spans; each (speech frame, nearby span)
    pair is found by a bucketed equi-join and adds +1 to the contiguous range
    of offsets that put the frame inside the span, as two difference rows.
    A running sum over the offset grid (a few hundred rows per delivery)
    gives every score.
    """
    t = Tables(spark, tables_dir)
    cues = _cues(spark, tables_dir).filter(F.col("start_ms") < F.col("end_ms"))
    spans = (I.merge_intervals(cues.withColumn("_tie", F.lit(0)), "sub_id", "start_ms", "end_ms", "_tie")
             .select("sub_id", F.col("start_ms").alias("a"), F.col("end_ms").alias("b")))
    frames = (t.speech_frames.dropDuplicates(["file_id", "start_ms"]).filter(F.col("prob") >= 0.5)
              .select("file_id", F.col("start_ms").alias("t")))
    pairs = _pairs(spark, tables_dir)
    frames = frames.join(pairs, "file_id").select("sub_id", "t")
    bucket = 2 * max_offset_ms
    fb = frames.select("sub_id", "t", F.explode(F.sequence(
        F.floor((F.col("t") - max_offset_ms) / bucket).cast("long"),
        F.floor((F.col("t") + max_offset_ms) / bucket).cast("long"))).alias("_b"))
    sb = spans.select("sub_id", "a", "b", F.explode(F.sequence(
        F.floor(F.col("a") / bucket).cast("long"), F.floor((F.col("b") - 1) / bucket).cast("long"))).alias("_b"))
    j = fb.join(sb, ["sub_id", "_b"])
    first_point = F.greatest(F.col("a"), F.col("t") - max_offset_ms)
    j = j.filter((F.col("a") <= F.col("t") + max_offset_ms) & (F.col("b") > F.col("t") - max_offset_ms)
                 & (F.floor(first_point / bucket) == F.col("_b")))
    # offsets o on the grid with a + o <= t < b + o, i.e. t - b < o <= t - a
    lo = F.greatest(F.floor((F.col("t") - F.col("b")) / step_ms) + 1, F.lit(-max_offset_ms // step_ms))
    hi = F.least(F.floor((F.col("t") - F.col("a")) / step_ms), F.lit(max_offset_ms // step_ms))
    ranges = j.select("sub_id", lo.cast("long").alias("lo"), hi.cast("long").alias("hi")).filter("lo <= hi")
    deltas = (ranges.select("sub_id", F.col("lo").alias("k"), F.lit(1).alias("d"))
              .unionByName(ranges.select("sub_id", (F.col("hi") + 1).alias("k"), F.lit(-1).alias("d")))
              .groupBy("sub_id", "k").agg(F.sum("d").alias("d")))
    with_frames = t.speech_frames.select("file_id").distinct().join(pairs, "file_id").select("sub_id").distinct()
    grid = (with_frames
            .withColumn("k", F.explode(F.sequence(F.lit(-max_offset_ms // step_ms).cast("long"),
                                                  F.lit(max_offset_ms // step_ms).cast("long")))))
    scored = (grid.join(deltas, ["sub_id", "k"], "left")
              .withColumn("score", F.sum(F.coalesce("d", F.lit(0))).over(
                  Window.partitionBy("sub_id").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("offset_ms", F.col("k") * step_ms))
    best = scored.groupBy("sub_id").agg(F.max(F.struct(
        F.col("score"), (-F.abs("offset_ms")).alias("_near"), (-F.col("offset_ms")).alias("_neg"))).alias("_m"))
    return best.select("sub_id", (-F.col("_m._neg")).cast("long").alias("offset_ms"),
                       F.col("_m.score").cast("long").alias("score"))


# ---------------------------------------------------------------- reference SQL

from .media import MEDIA_CTE
from .vocabulary import CURRENT_CUES_CTE

VALID_AUDIO_CTE = """
_chunks AS (SELECT DISTINCT ON (file_id, chunk_idx) * FROM audio_chunks),
_rate_mode AS (
  SELECT file_id, sample_rate AS m_rate FROM (
    SELECT file_id, sample_rate, row_number() OVER (PARTITION BY file_id ORDER BY count(*) DESC, sample_rate) AS rn
    FROM _chunks GROUP BY file_id, sample_rate) WHERE rn = 1
),
_ch_mode AS (
  SELECT file_id, channels AS m_ch FROM (
    SELECT file_id, channels, row_number() OVER (PARTITION BY file_id ORDER BY count(*) DESC, channels) AS rn
    FROM _chunks GROUP BY file_id, channels) WHERE rn = 1
),
_checked AS (
  SELECT c.*, octet_length(pcm) // (2 * channels) AS n_frames,
         (sample_rate = m_rate AND channels = m_ch AND octet_length(pcm) % (2 * channels) = 0) AS ok
  FROM _chunks c JOIN _rate_mode USING (file_id) JOIN _ch_mode USING (file_id)
),
_audio_files AS (
  SELECT file_id, count(*) AS n_chunks, max(chunk_idx) AS mx, bool_and(ok) AS all_ok,
         bool_and(start_sample = prev_sum) AS contiguous, sum(n_frames) AS n_samples,
         min(sample_rate) AS sample_rate, min(channels) AS channels
  FROM (SELECT *, coalesce(sum(n_frames) OVER (PARTITION BY file_id ORDER BY chunk_idx
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prev_sum
        FROM _checked)
  GROUP BY file_id
),
valid_audio AS (
  SELECT file_id, CAST(n_chunks AS BIGINT) AS n_chunks, CAST(n_samples AS BIGINT) AS n_samples,
         CAST(n_samples * 1000 // sample_rate AS BIGINT) AS duration_ms, CAST(sample_rate AS INTEGER) AS sample_rate,
         CAST(channels AS INTEGER) AS channels
  FROM _audio_files WHERE all_ok AND mx + 1 = n_chunks AND contiguous
)"""

SPANS_CTE = CURRENT_CUES_CTE + ", " + MEDIA_CTE + ", " + VALID_AUDIO_CTE + r""",
padded AS (
  SELECT sub_id, cue_idx, greatest(0, start_ms - 1000) AS pad_start_ms, end_ms + 1000 AS pad_end_ms
  FROM cues WHERE start_ms <= end_ms
),
_flagged AS (
  SELECT *, max(pad_end_ms) OVER (PARTITION BY sub_id ORDER BY pad_start_ms, cue_idx
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM padded
),
_grouped AS (
  SELECT *, sum(CASE WHEN prev_max IS NULL OR pad_start_ms >= prev_max THEN 1 ELSE 0 END)
              OVER (PARTITION BY sub_id ORDER BY pad_start_ms, cue_idx ROWS UNBOUNDED PRECEDING) - 1 AS span_idx
  FROM _flagged
),
spans AS (
  SELECT sub_id, CAST(span_idx AS BIGINT) AS span_idx, CAST(min(pad_start_ms) AS BIGINT) AS start_ms,
         CAST(max(pad_end_ms) AS BIGINT) AS end_ms, CAST(count(*) AS BIGINT) AS n_cues
  FROM _grouped GROUP BY sub_id, span_idx
),
pairs AS (
  SELECT m.file_id, d.sub_id FROM media m JOIN current_deliveries d
    ON m.folder = regexp_extract(d.path, '^(.*)/[^/]*$', 1)
   AND m.stem = regexp_replace(regexp_extract(d.path, '([^/]*)$', 1), '\.srt$', '')
),
_clamped AS (
  SELECT p.file_id, s.span_idx, s.start_ms, least(s.end_ms, a.duration_ms) AS end_ms
  FROM pairs p JOIN spans s USING (sub_id) JOIN valid_audio a USING (file_id)
  WHERE s.start_ms < a.duration_ms
),
timeline AS (
  SELECT file_id, span_idx, start_ms, end_ms,
         CAST(coalesce(sum(end_ms - start_ms) OVER (PARTITION BY file_id ORDER BY span_idx
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS out_start_ms
  FROM _clamped
)"""

PAD_INTERVALS_SQL = "WITH " + SPANS_CTE + """
SELECT sub_id, cue_idx, CAST(pad_start_ms AS BIGINT) AS pad_start_ms, CAST(pad_end_ms AS BIGINT) AS pad_end_ms
FROM padded"""

MERGE_INTERVALS_SQL = "WITH " + SPANS_CTE + "\nSELECT sub_id, span_idx, start_ms, end_ms, n_cues FROM spans"

READ_AUDIO_SQL = "WITH " + VALID_AUDIO_CTE + """
SELECT file_id, n_chunks, n_samples, duration_ms, sample_rate, channels FROM valid_audio"""

CONDENSED_TIMELINE_SQL = "WITH " + SPANS_CTE + """
SELECT file_id, span_idx, start_ms, end_ms, out_start_ms, CAST(out_start_ms + end_ms - start_ms AS BIGINT) AS out_end_ms
FROM timeline"""

SPEECH_COVERAGE_SQL = "WITH " + SPANS_CTE + """
SELECT a.file_id, a.duration_ms, CAST(coalesce(sum(t.end_ms - t.start_ms), 0) AS BIGINT) AS condensed_ms,
       coalesce(sum(t.end_ms - t.start_ms), 0) / nullif(a.duration_ms, 0) AS coverage,
       CAST(count(t.span_idx) AS BIGINT) AS n_spans
FROM valid_audio a LEFT JOIN timeline t USING (file_id)
WHERE a.file_id IN (SELECT file_id FROM pairs)
GROUP BY a.file_id, a.duration_ms"""

SPEECH_FRAME_GAPS_SQL = """
WITH raw AS (SELECT file_id, count(*) AS n_rows, count(DISTINCT start_ms) AS n_frames,
                    count(*) FILTER (WHERE prob IS NULL) AS n_null FROM speech_frames GROUP BY file_id),
gaps AS (
  SELECT file_id, count(*) FILTER (WHERE start_ms > prev_end) AS n_gaps,
         coalesce(sum(start_ms - prev_end) FILTER (WHERE start_ms > prev_end), 0) AS missing_ms
  FROM (SELECT file_id, start_ms, lag(end_ms) OVER (PARTITION BY file_id ORDER BY start_ms) AS prev_end
        FROM (SELECT DISTINCT ON (file_id, start_ms) * FROM speech_frames))
  GROUP BY file_id
)
SELECT file_id, CAST(n_frames AS BIGINT) AS n_frames, CAST(n_rows - n_frames AS BIGINT) AS n_dups,
       CAST(n_null AS BIGINT) AS n_null, CAST(n_gaps AS BIGINT) AS n_gaps, CAST(missing_ms AS BIGINT) AS missing_ms
FROM raw JOIN gaps USING (file_id)"""

CUE_TIMING_ANOMALIES_SQL = "WITH " + SPANS_CTE + """,
durations AS (SELECT p.sub_id, max(a.duration_ms) AS duration FROM pairs p JOIN valid_audio a USING (file_id)
              GROUP BY p.sub_id),
flags AS (
  SELECT c.sub_id, c.cue_idx, c.end_ms < c.start_ms AS "reversed", c.end_ms = c.start_ms AS "zero",
         c.end_ms - c.start_ms > 10000 AS too_long,
         coalesce(c.start_ms < max(c.end_ms) OVER (PARTITION BY c.sub_id ORDER BY c.cue_idx
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS "overlaps",
         coalesce(c.start_ms >= d.duration, false) AS beyond
  FROM cues c LEFT JOIN durations d USING (sub_id)
)
SELECT * FROM flags WHERE "reversed" OR "zero" OR too_long OR "overlaps" OR beyond"""

AUDIO_DURATION_MISMATCH_SQL = "WITH " + MEDIA_CTE + ", " + VALID_AUDIO_CTE + """,
_first_audio AS (SELECT file_id, min(track_idx) AS first_audio FROM _tracks WHERE kind = 'audio' GROUP BY file_id),
_picked AS (
  SELECT s.file_id, coalesce(s.track_idx, f.first_audio) AS track_idx
  FROM selected s LEFT JOIN _first_audio f USING (file_id)
),
_track_ms AS (
  SELECT p.file_id, t.duration_ms AS track_ms FROM _picked p
  JOIN _tracks t ON t.file_id = p.file_id AND t.track_idx = p.track_idx WHERE t.duration_ms IS NOT NULL
)
SELECT a.file_id, a.duration_ms AS audio_ms, t.track_ms, CAST(a.duration_ms - t.track_ms AS BIGINT) AS diff_ms
FROM valid_audio a JOIN _track_ms t USING (file_id)
WHERE abs(a.duration_ms - t.track_ms) > 1000"""
