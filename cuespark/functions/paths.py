"""Path pieces of library files: folder, file name, stem, extension, show."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LIBRARY_ROOT = "/srv/media/"


def folder(path: Column) -> Column:
    """Everything before the last ``/``."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def parent_name(path: Column) -> Column:
    """Name of the folder holding the file."""
    return F.regexp_extract(path, r"(?:^|/)([^/]*)/[^/]*$", 1)


def extension(path: Column) -> Column:
    """Text after the last dot of the file name, or empty."""
    return F.regexp_extract(file_name(path), r"\.([^.]*)$", 1)


def stem(path: Column) -> Column:
    """File name without its final extension."""
    name = file_name(path)
    return F.when(name.contains("."), F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)


def srt_stem(path: Column) -> Column:
    """File name without a trailing ``.srt``."""
    return F.regexp_replace(file_name(path), r"\.srt$", "")


def show(path: Column, root: str = LIBRARY_ROOT) -> Column:
    """The path segment right below the library root, null outside it."""
    return F.when(path.startswith(root),
                  F.nullif(F.regexp_extract(path, "^" + root.replace(".", r"\.") + r"([^/]+)/", 1), F.lit("")))


def episode_number(stem_col: Column) -> Column:
    """The stem as an integer when it is ASCII digits only, else 0."""
    return F.when(stem_col.rlike(r"^[0-9]+$"), F.coalesce(stem_col.try_cast("long"), F.lit(0))).otherwise(F.lit(0))
