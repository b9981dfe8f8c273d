"""SubRip text: parsing deliveries into cues and rendering cues back.

Block rules.  A delivery loses a leading U+FEFF, has CR LF turned into LF and
is stripped of surrounding whitespace.  A block is a number line (digits,
optional spaces), a time line ``HH:MM:SS,mmm --> HH:MM:SS,mmm`` (exactly two,
two, two and three digits, optional whitespace around the arrow and before
the line feed), then text up to the first blank line or the end.  Blocks are
found left to right without overlap; anything else is skipped silently.  The
printed number is not kept: cues are numbered in file order from 0.

Parsing is one ``regexp_extract_all`` per delivery and an anchored
``regexp_extract`` per block, all inside whole-stage code generation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import lstrip, strip
from ..functions.timecode import ms_to_time_code, time_parts_to_ms

_TIME = r"(\d{2}):(\d{2}):(\d{2}),(\d{3})"
# One whole block; the text runs up to a blank line or the end.  Its repeat is possessive: whole lines are taken at once.
BLOCK_PATTERN = r"\d+ *\n" + _TIME + r"\s*-->\s*" + _TIME + r"[^\S\n]*\n(?:[^\n]++|\n(?!\n))*+"
# The number and time lines of a block, anchored; the text is what follows.
_BLOCK_HEAD = r"^\d+ *\n\d{2}:\d{2}:\d{2},\d{3}\s*-->\s*\d{2}:\d{2}:\d{2},\d{3}[^\S\n]*\n"
_HEAD_NUMBER = r"^(\d+)"

CUE_COLUMNS = ["sub_id", "path", "lang", "cue_idx", "start_ms", "end_ms", "text"]


def normalize_content(content: Column) -> Column:
    """Drop a leading BOM, turn CR LF into LF, strip surrounding whitespace."""
    no_bom = F.when(content.startswith("\ufeff"), F.substring(content, 2, 2 ** 31 - 1)).otherwise(content)
    return strip(F.replace(no_bom, F.lit("\r\n"), F.lit("\n")))


def srt_blocks(content: Column) -> Column:
    """Array of the raw blocks of a delivery, in file order."""
    return F.regexp_extract_all(normalize_content(content), F.lit(BLOCK_PATTERN), 0)


def _code_to_ms(code: Column) -> Column:
    """``HH:MM:SS,mmm`` (fixed width) to milliseconds."""
    return time_parts_to_ms(F.substring(code, 1, 2), F.substring(code, 4, 2), F.substring(code, 7, 2),
                            F.substring(code, 10, 3))


def block_fields(block: Column) -> list[Column]:
    """``number``, ``start_ms``, ``end_ms`` and stripped ``text`` of one raw block.

    One anchored match finds the head (number and time lines); the small
    head is then read with fixed-width substrings, and the text is the rest.
    The first time code follows the number line, the second one ends the head.
    """
    head = F.regexp_extract(block, _BLOCK_HEAD, 0)
    start = F.substring(head, F.instr(head, "\n") + 1, F.lit(12))
    end = F.right(F.rtrim(head, F.lit(" \t\n\x0b\f\r")), F.lit(12))
    return [
        F.regexp_extract(head, _HEAD_NUMBER, 1).try_cast("long").alias("number"),
        _code_to_ms(start).alias("start_ms"),
        _code_to_ms(end).alias("end_ms"),
        strip(F.substring(block, F.length(head) + 1, F.lit(2 ** 31 - 1))).alias("text"),
    ]


def explode_blocks(df: DataFrame, content_col: str = "content", keep: list[str] | None = None,
                   with_number: bool = False) -> DataFrame:
    """One row per parsed block of ``content_col``, numbered ``cue_idx`` from 0."""
    keep = keep if keep is not None else [c for c in df.columns if c != content_col]
    exploded = df.select(*keep, F.posexplode(srt_blocks(F.col(content_col))).alias("cue_idx", "_block"))
    fields = block_fields(F.col("_block"))
    if not with_number:
        fields = fields[1:]
    return exploded.select(*keep, F.col("cue_idx").cast("long").alias("cue_idx"), *fields)


def read_srt(deliveries: DataFrame) -> DataFrame:
    """Cue rows ``(sub_id, path, lang, cue_idx, start_ms, end_ms, text)`` of subtitle deliveries.

    ``lang`` is lower-cased.  Extra columns of ``deliveries`` (such as
    ``batch_seq``) are carried along after the cue columns.
    """
    extra = [c for c in deliveries.columns
             if c not in ("sub_id", "path", "lang", "content", "written_at", "received_at")]
    base = deliveries.select("sub_id", "path", F.lower("lang").alias("lang"), "content", *extra)
    cues = explode_blocks(base, keep=["sub_id", "path", "lang", *extra])
    return cues.select(*CUE_COLUMNS, *extra)


def render_srt(cues: DataFrame, key: str = "sub_id") -> DataFrame:
    """One normalized SubRip document per ``key``: ``(key, srt_text)``.

    Blocks are numbered ``cue_idx + 1``; the text loses leading whitespace;
    every block, the last included, ends with a blank line.
    """
    block = F.concat(
        (F.col("cue_idx") + 1).cast("string"), F.lit("\n"),
        ms_to_time_code(F.col("start_ms")), F.lit(" --> "), ms_to_time_code(F.col("end_ms")), F.lit("\n"),
        lstrip(F.col("text")), F.lit("\n\n"),
    )
    blocks = cues.select(key, "cue_idx", block.alias("_block"))
    return (blocks.groupBy(key)
            .agg(F.expr("listagg(_block, '') WITHIN GROUP (ORDER BY cue_idx)").alias("srt_text")))


def write_srt_files(docs: DataFrame, out_dir: str, name_col: str, text_col: str = "srt_text",
                    overwrite: bool = False) -> DataFrame:
    """Write each document (text or bytes) as ``<out_dir>/<name>``; return ``(name, path, n_bytes, written)``.

    Existing files are kept unless ``overwrite`` is set.  Runs in the
    executors, one Arrow batch at a time, so re-running a failed task
    rewrites the same files.
    """
    schema = f"{name_col} string, path string, n_bytes long, written boolean"

    def write(batches):
        import pandas as pd
        os.makedirs(out_dir, exist_ok=True)
        for pdf in batches:
            rows = []
            for name, text in zip(pdf[name_col], pdf[text_col]):
                target = os.path.join(out_dir, str(name))
                data = text.encode("utf-8") if isinstance(text, str) else bytes(text)
                written = False
                if overwrite or not os.path.exists(target):
                    os.makedirs(os.path.dirname(target), exist_ok=True)
                    tmp = f"{target}.{os.getpid()}.partial"
                    with open(tmp, "wb") as fh:
                        fh.write(data)
                    os.replace(tmp, target)
                    written = True
                rows.append((str(name), target, len(data), written))
            yield pd.DataFrame(rows, columns=[name_col, "path", "n_bytes", "written"])

    return docs.select(F.col(name_col).cast("string").alias(name_col), text_col).mapInPandas(write, schema)
