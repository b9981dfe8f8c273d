"""Subtitle delivery jobs: validation, repeats, current versions and lateness."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..functions.text import WHITESPACE_CLASS
from ..operators import deliveries as D
from ..session import new_output_dir
from ..sources.tables import Tables
from .vocabulary import CURRENT_CUES_CTE


def validate_subtitle_deliveries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every delivery; write ``checks`` and, for the unusable ones, ``quarantine`` under ``out_dir``."""
    out_dir = out_dir or new_output_dir(spark, "validate-deliveries")
    checks = os.path.join(out_dir, "checks")
    D.validate_deliveries(Tables(spark, tables_dir).subtitle_files).write.mode("overwrite").parquet(checks)
    D.quarantined(spark.read.parquet(checks)).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    return spark.read.parquet(checks)


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.duplicate_deliveries(Tables(spark, tables_dir).subtitle_files)


def current_subtitle_versions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current version per path; merged into the versioned table at ``out_dir``."""
    versions = D.current_subtitle_versions(Tables(spark, tables_dir).subtitle_files)
    return D.merge_versions(spark, versions, out_dir or new_output_dir(spark, "current-versions"))


def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.late_deliveries(Tables(spark, tables_dir).subtitle_files)


# ---------------------------------------------------------------- reference SQL

_ALL_CUES_CTE = CURRENT_CUES_CTE.replace("FROM current_deliveries)",
                                         "FROM (SELECT *, 0 AS batch_seq FROM subtitle_files))")
_LINE = f"[^\\n]*[^{WHITESPACE_CLASS}][^\\n]*"
_RUN = f"(?m)^{_LINE}(?:\\n{_LINE})*"

VALIDATE_SUBTITLE_DELIVERIES_SQL = "WITH " + _ALL_CUES_CTE + f""",
_norm AS (
  SELECT sub_id, path, content, received_at,
         replace(regexp_replace(content, '^\\x{{FEFF}}', ''), chr(13) || chr(10), chr(10)) AS norm
  FROM subtitle_files
),
_per_cue AS (
  SELECT sub_id, count(*) AS n_cues, sum(len(regexp_extract_all(block, '{_RUN}', 0))) AS consumed,
         count(*) FILTER (WHERE text = '') AS empty_cues, count(*) FILTER (WHERE end_ms < start_ms) AS reversed
  FROM (SELECT b.*, c.text, c.start_ms, c.end_ms FROM _blocks b JOIN cues c USING (sub_id, cue_idx))
  GROUP BY sub_id
),
_first AS (
  SELECT sub_id, first_value(sub_id) OVER (PARTITION BY path, content ORDER BY received_at, sub_id) AS first_sub_id
  FROM subtitle_files
)
SELECT n.sub_id,
       CASE WHEN regexp_full_match(n.norm, '[{WHITESPACE_CLASS}]*') THEN 'empty'
            WHEN coalesce(p.n_cues, 0) = 0 THEN 'not_srt'
            WHEN f.first_sub_id <> n.sub_id THEN 'duplicate' ELSE 'ok' END AS status,
       starts_with(n.content, chr(65279)) AS has_bom,
       contains(n.content, chr(13) || chr(10)) AS crlf,
       CAST(coalesce(p.n_cues, 0) AS BIGINT) AS n_cues,
       CAST(len(regexp_extract_all(n.norm, '{_RUN}', 0)) AS BIGINT) AS n_blocks,
       CAST(greatest(len(regexp_extract_all(n.norm, '{_RUN}', 0)) - coalesce(p.consumed, 0), 0) AS BIGINT) AS n_skipped,
       CAST(coalesce(p.empty_cues, 0) AS BIGINT) AS empty_cues,
       CAST(coalesce(p.reversed, 0) AS BIGINT) AS reversed
FROM _norm n LEFT JOIN _per_cue p USING (sub_id) JOIN _first f USING (sub_id)"""

DUPLICATE_DELIVERIES_SQL = """
SELECT sub_id, first_sub_id FROM (
  SELECT sub_id, first_value(sub_id) OVER (PARTITION BY path, content ORDER BY received_at, sub_id) AS first_sub_id
  FROM subtitle_files)
WHERE sub_id <> first_sub_id"""

CURRENT_SUBTITLE_VERSIONS_SQL = """
SELECT path, arg_max(sub_id, (received_at, sub_id)) AS sub_id, max(received_at) AS received_at,
       CAST(count(DISTINCT content) AS BIGINT) AS n_versions, CAST(count(*) AS BIGINT) AS n_deliveries
FROM subtitle_files GROUP BY path"""

LATE_DELIVERIES_SQL = """
SELECT "show", band, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT CASE WHEN starts_with(path, '/srv/media/')
              THEN nullif(regexp_extract(path, '^/srv/media/([^/]+)/', 1), '') END AS "show",
         CASE WHEN lag_us < 0 THEN 'clock skew' WHEN lag_us < 3600000000 THEN '<1h'
              WHEN lag_us < 86400000000 THEN '1h-1d' WHEN lag_us < 604800000000 THEN '1d-7d' ELSE '>=7d' END AS band
  FROM (SELECT path, epoch_us(received_at) - epoch_us(written_at) AS lag_us FROM subtitle_files))
GROUP BY "show", band"""

# Streamed validation ends with the same statuses and cue counts.
STREAM_DELIVERY_VALIDATION_SQL = ("SELECT sub_id, status, n_cues FROM ("
                                  + VALIDATE_SUBTITLE_DELIVERIES_SQL + ")")
