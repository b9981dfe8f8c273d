"""PCM audio in chunks: validation, sample-exact slicing and condensing.

Audio stays in its chunk rows throughout.  Cutting spans out of chunks is a
range join, expressed as an equi-join on ``(file_id, bucket)`` where a
bucket is a fixed stretch of sample frames: each chunk and each span lists
the buckets it touches, and every matching triple contributes the overlap of
the three ranges.  Bucket ranges do not overlap, so each sample frame is cut
exactly once, whatever the chunk sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ranking import blocked_prefix_sum

# Sample frames per join bucket (about 82 s at 400 Hz, 2 s at 16 kHz).
BUCKET_FRAMES = 32768
DEFAULT_CHUNK_MS = 10000


def _mode(df: DataFrame, column: str) -> DataFrame:
    """Per file, the most common value of ``column`` (ties: the smaller)."""
    counts = df.groupBy("file_id", column).agg(F.count(F.lit(1)).alias("_n"))
    return (counts.groupBy("file_id")
            .agg(F.max(F.struct(F.col("_n"), (-F.col(column)).alias("_neg"))).alias("_m"))
            .select("file_id", (-F.col("_m._neg")).cast("int").alias(f"file_{column}")))


def check_chunks(audio_chunks: DataFrame) -> DataFrame:
    """Every distinct chunk with its sample frames and the reason it is invalid (null when valid).

    Only the length of the PCM is read; the bytes leave the scan nowhere.
    """
    chunks = (audio_chunks.select("file_id", "chunk_idx", "start_sample", "sample_rate", "channels",
                                  F.octet_length("pcm").cast("long").alias("_bytes"))
              .dropDuplicates(["file_id", "chunk_idx"]))
    meta = chunks.select("file_id", "sample_rate", "channels")
    checked = chunks.join(_mode(meta, "sample_rate"), "file_id").join(_mode(meta, "channels"), "file_id")
    reason = (F.when(F.col("sample_rate") != F.col("file_sample_rate"), F.lit("sample rate differs"))
              .when(F.col("channels") != F.col("file_channels"), F.lit("channels differ"))
              .when(F.col("_bytes") % (F.lit(2) * F.col("channels")) != 0, F.lit("truncated")))
    return checked.select("file_id", "chunk_idx", "start_sample", "sample_rate", "channels",
                          (F.col("_bytes") / (F.lit(2) * F.col("channels"))).cast("long").alias("n_frames"),
                          reason.alias("reason"))


def validate_audio(audio_chunks: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(files, quarantined_chunks, quarantined_files)``.

    A file is valid when chunks 0..max are all present and valid and each
    chunk starts where the previous one ends, chunk 0 at sample 0.  The
    continuity test joins chunk k to chunk k+1 instead of running a window
    over a file, so a very long capture is checked in parallel.
    """
    return validate_checked(check_chunks(audio_chunks))


def validate_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``validate_audio`` over the rows of ``check_chunks``."""
    nxt = checked.select("file_id", (F.col("chunk_idx") - 1).alias("chunk_idx"),
                         F.col("start_sample").alias("_next_start"))
    linked = checked.join(nxt, ["file_id", "chunk_idx"], "left")
    bad_link = (F.col("_next_start").isNotNull()
                & (F.col("_next_start") != F.col("start_sample") + F.col("n_frames")))
    per_file = linked.groupBy("file_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_chunks"),
        F.max("chunk_idx").alias("_max_idx"),
        F.sum(F.when(F.col("reason").isNotNull(), 1).otherwise(0)).alias("_n_bad"),
        F.sum(F.when(bad_link, 1).otherwise(0)).alias("_n_gaps"),
        F.sum(F.when((F.col("chunk_idx") == 0) & (F.col("start_sample") != 0), 1).otherwise(0)).alias("_bad_zero"),
        F.sum("n_frames").cast("long").alias("n_samples"),
        F.min("sample_rate").alias("sample_rate"), F.min("channels").alias("channels"))
    file_reason = (F.when(F.col("_n_bad") > 0, F.lit("invalid chunk"))
                   .when(F.col("_max_idx") + 1 != F.col("n_chunks"), F.lit("missing chunk"))
                   .when((F.col("_n_gaps") > 0) | (F.col("_bad_zero") > 0), F.lit("discontinuous")))
    judged = per_file.withColumn("reason", file_reason)
    files = (judged.filter(F.col("reason").isNull())
             .select("file_id", "n_chunks", "n_samples",
                     F.expr("n_samples * 1000 div sample_rate").cast("long").alias("duration_ms"),
                     F.col("sample_rate").cast("int"), F.col("channels").cast("int")))
    bad_chunks = checked.filter(F.col("reason").isNotNull()).select("file_id", "chunk_idx", "reason")
    bad_files = judged.filter(F.col("reason").isNotNull()).select("file_id", "reason")
    return files, bad_chunks, bad_files


def valid_chunks(audio_chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(files, chunks)``: the valid files and their chunks."""
    files, _, _ = validate_audio(audio_chunks)
    return files, chunks_of(audio_chunks, files)


def chunks_of(audio_chunks: DataFrame, files: DataFrame) -> DataFrame:
    """The chunks of valid ``files`` with their PCM, each once; the bytes are read and moved here only."""
    return (audio_chunks.join(files.select("file_id"), "file_id", "left_semi").dropDuplicates(["file_id", "chunk_idx"])
            .withColumn("n_frames", (F.octet_length("pcm") / (F.lit(2) * F.col("channels"))).cast("long")))


def _frame_at(ms: Column, rate: Column) -> Column:
    return F.floor(ms * rate / F.lit(1000)).cast("long")


def _buckets(lo: Column, hi: Column) -> Column:
    return F.explode(F.sequence(F.floor(lo / BUCKET_FRAMES).cast("long"),
                                F.floor((hi - 1) / BUCKET_FRAMES).cast("long")))


def frame_ranges(spans: DataFrame, files: DataFrame) -> DataFrame:
    """Sample-frame range ``[f0, f1)`` of each span, cut at the audio's end, and its length ``_nf``."""
    return (spans.join(files.select("file_id", "n_samples", "sample_rate", "channels"), "file_id")
            .withColumn("f0", F.least(_frame_at(F.col("start_ms"), F.col("sample_rate")), F.col("n_samples")))
            .withColumn("f1", F.least(_frame_at(F.col("end_ms"), F.col("sample_rate")), F.col("n_samples")))
            .withColumn("_nf", F.greatest(F.col("f1") - F.col("f0"), F.lit(0))))


def span_frames(timeline: DataFrame, files: DataFrame) -> DataFrame:
    """``frame_ranges`` with each span's offset ``out_f0`` in the condensed track."""
    return blocked_prefix_sum(frame_ranges(timeline, files), ["file_id"], "span_idx", "_nf", "out_f0")


def cut_pieces(spans: DataFrame, chunks: DataFrame) -> DataFrame:
    """PCM pieces ``(file_id, span_idx, out_f0, n_frames, bpf, pcm)`` under each span, in any order.

    ``out_f0`` is the piece's first frame in the condensed track, ``bpf``
    the bytes per sample frame.
    """
    s = (spans.filter(F.col("f1") > F.col("f0"))
         .select("file_id", "span_idx", "f0", "f1", F.col("out_f0").alias("span_out_f0"),
                 _buckets(F.col("f0"), F.col("f1")).alias("_bucket")))
    c = (chunks.filter(F.col("n_frames") > 0)
         .select("file_id", F.col("start_sample").alias("c0"),
                 (F.col("start_sample") + F.col("n_frames")).alias("c1"),
                 (F.lit(2) * F.col("channels")).alias("bpf"), "pcm",
                 _buckets(F.col("start_sample"), F.col("start_sample") + F.col("n_frames")).alias("_bucket")))
    joined = s.join(c, ["file_id", "_bucket"])
    lo = F.greatest(F.col("f0"), F.col("c0"), F.col("_bucket") * BUCKET_FRAMES)
    hi = F.least(F.col("f1"), F.col("c1"), (F.col("_bucket") + 1) * BUCKET_FRAMES)
    pieces = joined.withColumn("_lo", lo).withColumn("_hi", hi).filter(F.col("_hi") > F.col("_lo"))
    return pieces.select(
        "file_id", "span_idx",
        (F.col("span_out_f0") + F.col("_lo") - F.col("f0")).alias("out_f0"),
        (F.col("_hi") - F.col("_lo")).alias("n_frames"), "bpf",
        F.substring(F.col("pcm"), ((F.col("_lo") - F.col("c0")) * F.col("bpf") + 1).cast("int"),
                    ((F.col("_hi") - F.col("_lo")) * F.col("bpf")).cast("int")).alias("pcm"))


EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def ordered_digests(pieces: DataFrame, keys: list[str], order: str) -> DataFrame:
    """SHA-256 of each key's ``pcm`` pieces concatenated in ``order``, streamed.

    Pieces are repartitioned by the key and sorted within partitions, and one
    pass over the sorted rows feeds a running hash per key, one Arrow batch
    at a time: a long span is hashed without ever being held whole.
    """
    ordered = (pieces.select(*keys, order, "pcm").repartition(*keys)
               .sortWithinPartitions(*keys, order))
    schema = ", ".join(f"{k} long" for k in keys) + ", sha256 string"

    def digest(batches):
        import hashlib

        import pyarrow as pa

        current, h, out = None, None, []
        for batch in batches:
            cols = batch.to_pydict()
            for i in range(batch.num_rows):
                key = tuple(cols[k][i] for k in keys)
                if key != current:
                    if current is not None:
                        out.append((*current, h.hexdigest()))
                    current, h = key, hashlib.sha256()
                h.update(cols["pcm"][i])
            if out:
                yield pa.RecordBatch.from_pylist([dict(zip([*keys, "sha256"], r)) for r in out])
                out = []
        if current is not None:
            yield pa.RecordBatch.from_pylist([dict(zip([*keys, "sha256"], (*current, h.hexdigest())))])

    return ordered.mapInArrow(digest, schema)


def slice_spans(spans: DataFrame, pieces: DataFrame) -> DataFrame:
    """Per span: ``n_samples`` and the SHA-256 of its PCM bytes in order (streamed, see ``ordered_digests``)."""
    digests = ordered_digests(pieces, ["file_id", "span_idx"], "out_f0")
    return (spans.select("file_id", "span_idx", "_nf").join(digests, ["file_id", "span_idx"], "left")
            .select("file_id", "span_idx", F.col("_nf").cast("long").alias("n_samples"),
                    F.coalesce(F.col("sha256"), F.lit(EMPTY_SHA256)).alias("sha256")))


def output_chunks(pieces: DataFrame, files: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Condensed PCM cut at output chunk edges: ``(file_id, chunk_idx, start_sample, n_samples, pcm)``."""
    rated = pieces.join(files.select("file_id", "sample_rate"), "file_id").withColumn(
        "_cs", (F.lit(chunk_ms) * F.col("sample_rate") / F.lit(1000)).cast("long"))
    end = F.col("out_f0") + F.col("n_frames")
    parts = rated.withColumn("chunk_idx", F.explode(F.sequence(
        F.floor(F.col("out_f0") / F.col("_cs")).cast("long"), F.floor((end - 1) / F.col("_cs")).cast("long"))))
    lo = F.greatest(F.col("out_f0"), F.col("chunk_idx") * F.col("_cs"))
    hi = F.least(end, (F.col("chunk_idx") + 1) * F.col("_cs"))
    cut = parts.select(
        "file_id", "chunk_idx", "_cs", lo.alias("_lo"), (hi - lo).alias("_n"),
        F.substring(F.col("pcm"), ((lo - F.col("out_f0")) * F.col("bpf") + 1).cast("int"),
                    ((hi - lo) * F.col("bpf")).cast("int")).alias("pcm"))
    return (cut.groupBy("file_id", "chunk_idx")
            .agg(F.min(F.col("chunk_idx") * F.col("_cs")).cast("long").alias("start_sample"),
                 F.sum("_n").cast("long").alias("n_samples"),
                 F.expr("listagg(pcm) WITHIN GROUP (ORDER BY _lo)").alias("pcm")))
