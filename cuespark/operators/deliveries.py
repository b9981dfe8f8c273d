"""Subtitle deliveries: current versions, load order, repeats, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import paths
from ..functions.text import WHITESPACE_CLASS
from ..sources.srt import BLOCK_PATTERN, normalize_content, srt_blocks
from .ranking import dense_rank_by


def current_delivery_ids(subtitle_files: DataFrame) -> DataFrame:
    """``(sub_id, path, received_at)`` of the current delivery of each path.

    The current delivery has the latest ``received_at``, ties going to the
    larger ``sub_id``.  Only the three narrow columns are shuffled, with a
    partial aggregate per path.
    """
    latest = (subtitle_files.groupBy("path")
              .agg(F.max(F.struct("received_at", "sub_id")).alias("_m")))
    return latest.select(F.col("_m.sub_id").alias("sub_id"), "path", F.col("_m.received_at").alias("received_at"))


def load_order(ids: DataFrame) -> DataFrame:
    """Add ``batch_seq``: rank by ``(received_at, sub_id)`` from 0."""
    return dense_rank_by(ids, ["received_at", "sub_id"], "batch_seq")


def current_deliveries(subtitle_files: DataFrame, ranked: bool = True) -> DataFrame:
    """Current deliveries with all their columns, and ``batch_seq`` when ``ranked``.

    Ranking is a global order over deliveries; jobs that do not depend on
    load order skip it.
    """
    ids = current_delivery_ids(subtitle_files)
    if not ranked:
        return subtitle_files.join(ids.select("sub_id"), "sub_id", "left_semi")
    order = load_order(ids).select("sub_id", "batch_seq")
    return subtitle_files.join(order, "sub_id")


def earliest_same_content(subtitle_files: DataFrame) -> DataFrame:
    """``(sub_id, first_sub_id)``: earliest delivery, by ``(received_at, sub_id)``, of the same path and content.

    Content is compared through its SHA-256 digest, so the shuffle carries
    32-byte digests instead of whole files.
    """
    keyed = subtitle_files.select("sub_id", "path", "received_at", F.sha2("content", 256).alias("_digest"))
    first = (keyed.groupBy("path", "_digest")
             .agg(F.min(F.struct("received_at", "sub_id")).alias("_first")))
    return (keyed.join(first, ["path", "_digest"])
            .select("sub_id", F.col("_first.sub_id").alias("first_sub_id")))


def duplicate_deliveries(subtitle_files: DataFrame) -> DataFrame:
    """Deliveries repeating an earlier delivery of the same path byte for byte."""
    return earliest_same_content(subtitle_files).filter(F.col("sub_id") != F.col("first_sub_id"))


def current_subtitle_versions(subtitle_files: DataFrame) -> DataFrame:
    """One row per path: current ``sub_id`` and ``received_at``, distinct contents, deliveries."""
    return (subtitle_files
            .groupBy("path")
            .agg(F.max(F.struct("received_at", "sub_id")).alias("_m"),
                 F.count_distinct(F.sha2("content", 256)).alias("n_versions"),
                 F.count(F.lit(1)).alias("n_deliveries"))
            .select("path", F.col("_m.sub_id").alias("sub_id"), F.col("_m.received_at").alias("received_at"),
                    "n_versions", "n_deliveries"))


# A line holding a character outside the whitespace class; maximal runs of
# such lines are the blocks of a delivery.  The repeat is possessive: it needs
# no backtracking, and so no stack that grows with the number of lines.
_NON_BLANK_LINE = rf"[^\n]*[^{WHITESPACE_CLASS}][^\n]*"
NON_BLANK_RUN = rf"(?m)^{_NON_BLANK_LINE}(?:\n{_NON_BLANK_LINE})*+"


def _runs(text):
    return F.regexp_count(text, F.lit(NON_BLANK_RUN))


def delivery_checks(subtitle_files: DataFrame) -> DataFrame:
    """Per delivery, what can be told from its own content: quirks, blocks, cues, empty and reversed cues.

    Row-local (no shuffle), so it also runs on a stream.  ``_blank`` marks
    a delivery whose content is only whitespace.
    """
    from ..sources.srt import block_fields

    def cue(b):
        _, start, end, text = block_fields(b)
        return F.struct(start.alias("s"), end.alias("e"), text.alias("t"), _runs(b).alias("r"))

    normalized = F.regexp_replace(F.regexp_replace(F.col("content"), r"^\x{FEFF}", ""), "\r\n", "\n")
    parsed = subtitle_files.select(
        "sub_id", "path", "received_at", F.sha2("content", 256).alias("digest"),
        F.col("content").startswith("\ufeff").alias("has_bom"),
        F.col("content").contains("\r\n").alias("crlf"),
        F.transform(srt_blocks(F.col("content")), cue).alias("_cues"),
        _runs(normalized).cast("long").alias("n_blocks"),
        (F.length(normalize_content(F.col("content"))) == 0).alias("_blank"),
    )
    consumed = F.aggregate(F.col("_cues"), F.lit(0).cast("long"), lambda acc, c: acc + c["r"])
    return parsed.select(
        "sub_id", "path", "received_at", "digest", "has_bom", "crlf", "_blank",
        F.size("_cues").cast("long").alias("n_cues"),
        "n_blocks",
        F.greatest(F.col("n_blocks") - consumed, F.lit(0)).cast("long").alias("n_skipped"),
        F.size(F.filter("_cues", lambda c: c["t"] == "")).cast("long").alias("empty_cues"),
        F.size(F.filter("_cues", lambda c: c["e"] < c["s"])).cast("long").alias("reversed"),
    )


VALIDATION_COLUMNS = ["sub_id", "status", "has_bom", "crlf", "n_cues", "n_blocks", "n_skipped", "empty_cues",
                      "reversed"]


def delivery_status(checks: DataFrame, duplicate: F.Column) -> F.Column:
    return (F.when(checks["_blank"], F.lit("empty"))
            .when(checks["n_cues"] == 0, F.lit("not_srt"))
            .when(duplicate, F.lit("duplicate"))
            .otherwise(F.lit("ok")))


def validate_deliveries(subtitle_files: DataFrame) -> DataFrame:
    """Per delivery: status, encoding quirks, parsed and skipped blocks, empty and reversed cues.

    Block statistics are computed on each delivery's array of blocks, so no
    shuffle is needed beyond the one that finds repeated contents.
    """
    checks = delivery_checks(subtitle_files)
    dup = earliest_same_content(subtitle_files)
    joined = checks.join(dup, "sub_id")
    return joined.select("sub_id", delivery_status(joined, F.col("first_sub_id") != F.col("sub_id")).alias("status"),
                         *VALIDATION_COLUMNS[2:])


QUARANTINE_STATUSES = ("empty", "not_srt")


def quarantined(validation: DataFrame) -> DataFrame:
    """Deliveries that cannot be used, with the reason."""
    return (validation.filter(F.col("status").isin(*QUARANTINE_STATUSES))
            .select("sub_id", F.col("status").alias("reason"), "n_blocks", "n_skipped"))


def unusable_deliveries(subtitle_files: DataFrame) -> DataFrame:
    """The rows of ``quarantined`` without validating the others.

    The search for a valid block ends at the first one, so only deliveries
    that have none are read to their end and counted.
    """
    checks = delivery_checks(subtitle_files.filter(~normalize_content(F.col("content")).rlike(BLOCK_PATTERN)))
    return quarantined(checks.select("sub_id", delivery_status(checks, F.lit(False)).alias("status"), "n_blocks", "n_skipped"))


LATENESS_BANDS = [(3600, "<1h"), (86400, "1h-1d"), (7 * 86400, "1d-7d")]


def merge_versions(spark, versions: DataFrame, table_dir: str) -> DataFrame:
    """Upsert ``versions`` into the current-version table at ``table_dir``, keyed by path.

    Each merge writes a new ``version=<n>`` folder; readers take the highest
    committed one, so a failed merge leaves the previous table in place.
    Rows for paths not in ``versions`` are kept; a path's row is replaced
    when the incoming current delivery is at least as recent.
    """
    from ..sources import fs

    done = [int(n.split("=", 1)[1]) for n in fs.list_names(spark, table_dir)
            if n.startswith("version=") and fs.is_committed(spark, f"{table_dir}/{n}")]
    merged = versions
    if done:
        old = spark.read.parquet(f"{table_dir}/version={max(done)}")
        # The counts of a path cover all deliveries seen, so a load must bring the path's whole history.
        incoming = versions.select("path", F.struct("received_at", "sub_id").alias("_new"))
        kept = (old.join(incoming, "path", "left")
                .filter(F.col("_new").isNull() | (F.struct("received_at", "sub_id") > F.col("_new")))
                .drop("_new"))
        replaced = versions.join(kept.select("path"), "path", "left_anti")
        merged = kept.unionByName(replaced)
    target = f"{table_dir}/version={(max(done) + 1) if done else 0}"
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def late_deliveries(subtitle_files: DataFrame) -> DataFrame:
    """Deliveries per show and lateness band (``received_at - written_at``)."""
    lag_s = F.unix_micros("received_at") - F.unix_micros("written_at")
    band = F.when(lag_s < 0, F.lit("clock skew"))
    for limit, name in LATENESS_BANDS:
        band = band.when(lag_s < F.lit(limit * 1_000_000), F.lit(name))
    band = band.otherwise(F.lit(">=7d"))
    return (subtitle_files.select(paths.show(F.col("path")).alias("show"), band.alias("band"))
            .groupBy("show", "band").agg(F.count(F.lit(1)).alias("n")))
