"""Cue intervals: padding, merging into speech spans, and placement in a condensed track.

Merging is a per-delivery scan: intervals sorted by start, a running maximum
of earlier ends, a new span wherever an interval starts at or after that
maximum, and a running count of span starts as the span number.  Windows
are partitioned by delivery (or media), whose cue count is bounded by one
subtitle file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import paths
from .ranking import blocked_prefix_sum

DEFAULT_PADDING_MS = 1000


def pad_intervals(cues: DataFrame, padding_ms: int = DEFAULT_PADDING_MS, key: str = "sub_id") -> DataFrame:
    """``[max(0, start - pad), end + pad]`` per cue; reversed cues are dropped, the end is not clamped."""
    return (cues.filter(F.col("start_ms") <= F.col("end_ms"))
            .select(key, "cue_idx",
                    F.greatest(F.lit(0), F.col("start_ms") - F.lit(padding_ms)).cast("long").alias("pad_start_ms"),
                    (F.col("end_ms") + F.lit(padding_ms)).cast("long").alias("pad_end_ms")))


def number_spans(intervals: DataFrame, key: str = "sub_id", start: str = "pad_start_ms",
                 end: str = "pad_end_ms", order_tie: str = "cue_idx") -> DataFrame:
    """``intervals`` with ``span_idx``, the span of strictly overlapping intervals that each belongs to.

    An interval joins the current span when it starts before the largest end
    seen so far; touching intervals stay apart.
    """
    ordered = Window.partitionBy(key).orderBy(start, order_tie)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    flagged = intervals.withColumn("_prev_end", F.max(end).over(before)).withColumn(
        "_new", F.when(F.col("_prev_end").isNull() | (F.col(start) >= F.col("_prev_end")), 1).otherwise(0))
    return flagged.withColumn(
        "span_idx", (F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - 1).cast("long"))


def merge_intervals(intervals: DataFrame, key: str = "sub_id", start: str = "pad_start_ms",
                    end: str = "pad_end_ms", order_tie: str = "cue_idx") -> DataFrame:
    """Spans ``(key, span_idx, start_ms, end_ms, n_cues)`` of strictly overlapping intervals; see ``number_spans``."""
    return (number_spans(intervals, key, start, end, order_tie).groupBy(key, "span_idx")
            .agg(F.min(start).cast("long").alias("start_ms"), F.max(end).cast("long").alias("end_ms"),
                 F.count(F.lit(1)).cast("long").alias("n_cues")))


OVERLAP_BUCKET_MS = 60_000


def overlapping(a: DataFrame, b: DataFrame, key: str = "file_id", bucket_ms: int = OVERLAP_BUCKET_MS) -> DataFrame:
    """Pairs of intervals of one ``key`` that share time, with ``shared_ms``.

    Both sides have ``key``, ``start_ms`` and ``end_ms``; columns besides
    these are kept and must differ.  An equi-join on fixed stretches of time:
    a pair meets in the stretch that holds the start of what it shares.
    """
    def spread(df, tag):
        first, last = F.floor(F.col("start_ms") / bucket_ms), F.floor((F.col("end_ms") - 1) / bucket_ms)
        return (df.where("end_ms > start_ms").withColumn("_b", F.explode(F.sequence(first.cast("long"), last.cast("long"))))
                .withColumnsRenamed({"start_ms": f"_{tag}0", "end_ms": f"_{tag}1"}))

    low = F.greatest("_a0", "_b0")
    return (spread(a, "a").join(spread(b, "b"), [key, "_b"]).withColumn("shared_ms", F.least("_a1", "_b1") - low)
            .where((F.col("shared_ms") > 0) & (F.floor(low / bucket_ms) == F.col("_b"))).drop("_b", "_a0", "_a1", "_b0", "_b1"))


def media_of_deliveries(media: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``(file_id, sub_id)``: a delivery ``<dir>/<stem>.srt`` belongs to every media ``<dir>/<stem>.<ext>``."""
    keyed = deliveries.select("sub_id", paths.folder(F.col("path")).alias("folder"),
                              paths.srt_stem(F.col("path")).alias("stem"))
    return media.select("file_id", "folder", "stem").join(keyed, ["folder", "stem"]).select("file_id", "sub_id")


def condensed_timeline(spans: DataFrame, durations: DataFrame) -> DataFrame:
    """Clamp spans to the audio length and lay them end to end.

    ``spans`` has ``(file_id, span_idx, start_ms, end_ms)``; ``durations``
    ``(file_id, duration_ms)``.  Spans starting at or after the duration are
    dropped.  The running sum of clamped lengths is a blocked prefix sum, so
    one very long media does not put all its spans into one task.
    """
    clamped = (spans.join(durations.select("file_id", "duration_ms"), "file_id")
               .filter(F.col("start_ms") < F.col("duration_ms"))
               .select("file_id", "span_idx", "start_ms",
                       F.least(F.col("end_ms"), F.col("duration_ms")).alias("end_ms"))
               .withColumn("_len", F.col("end_ms") - F.col("start_ms")))
    placed = blocked_prefix_sum(clamped, ["file_id"], "span_idx", "_len", "out_start_ms")
    return placed.select("file_id", "span_idx", "start_ms", "end_ms", "out_start_ms",
                         (F.col("out_start_ms") + F.col("_len")).cast("long").alias("out_end_ms"))
