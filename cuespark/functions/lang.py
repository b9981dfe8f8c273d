"""Language tags of subtitle deliveries and audio tracks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three-letter codes (bibliographic ISO 639-2) and the tags that mean them.
TAG_EQUIVALENTS = {
    "fre": ("fre", "fra", "fr"),
    "eng": ("eng", "en"),
    "ger": ("ger", "deu", "de"),
    "spa": ("spa", "es"),
}


def equivalents(language: str) -> tuple[str, ...]:
    """Tags that match ``language``: its known equivalents, or the tag itself."""
    key = language.strip().lower()
    for code, tags in TAG_EQUIVALENTS.items():
        if key in tags:
            return tags
    return (key,)


def clean_tag(tag: Column) -> Column:
    return F.lower(F.trim(tag))


def track_language(tag: Column) -> Column:
    """One three-letter code per tag; ``und``, null and unknown shapes give null."""
    t = clean_tag(tag)
    expr = None
    for code, tags in TAG_EQUIVALENTS.items():
        cond = t.isin(*tags)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.when((t != "und") & t.rlike("^[a-z]{3}$"), t).otherwise(F.lit(None).cast("string"))
