"""SubRip time codes as integer milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_parts_to_ms(hours: Column, minutes: Column, seconds: Column, millis: Column) -> Column:
    """``HH``, ``MM``, ``SS``, ``mmm`` digit strings to milliseconds, ranges unchecked."""
    return (hours.cast("long") * 3_600_000 + minutes.cast("long") * 60_000
            + seconds.cast("long") * 1_000 + millis.cast("long"))


def ms_to_time_code(ms: Column) -> Column:
    """Milliseconds to ``HH:MM:SS,mmm``; hours are not wrapped and keep at least two digits."""
    ms = ms.cast("long")
    return F.format_string(
        "%02d:%02d:%02d,%03d",
        F.floor(ms / 3_600_000), F.pmod(F.floor(ms / 60_000), F.lit(60)),
        F.pmod(F.floor(ms / 1_000), F.lit(60)), F.pmod(ms, F.lit(1_000)),
    )


def seconds_to_ms(seconds: Column) -> Column:
    """Model output in seconds to ms: round to microseconds, then truncate to ms."""
    return F.floor(F.bround(seconds.cast("double") * 1_000_000).cast("long") / 1_000).cast("long")
