"""Zone-free timestamp text and calendar dates.

Snapshot times are ``timestamp_ntz`` holding UTC.  Casting such a value to a
string or a date never consults the session time zone, so every expression
here gives the same answer in any session; ``date_format`` and
``date_trunc`` are avoided because they pass through a zoned type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(ts) -> Column:
    """Calendar date of a ``timestamp_ntz``, without any zone shift."""
    return F.to_date(_col(ts))


def iso_text(ts) -> Column:
    """ISO-8601 text ``YYYY-MM-DDTHH:MM:SS`` plus ``.ffffff`` unless the microseconds are zero."""
    s = _col(ts).cast("string")
    base = F.translate(F.substring(s, 1, 19), " ", "T")
    fraction = F.when(F.length(s) > 19, F.concat(F.lit("."), F.rpad(F.substring(s, 21, 6), 6, "0")))
    return F.concat(base, F.coalesce(fraction, F.lit("")))


def compact_stamp(ts) -> Column:
    """``YYYYMMDDTHHMMSS``; the fraction is dropped without rounding."""
    return F.translate(F.substring(_col(ts).cast("string"), 1, 19), " -:", "T")


def parse_iso(text) -> Column:
    """Parse ISO text (with or without a fraction) to ``timestamp_ntz``.

    Under ANSI mode a text that is not a timestamp raises instead of
    becoming null.
    """
    return _col(text).cast("timestamp_ntz")


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz``, zone-free."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(ts))


def date_text(ts) -> Column:
    """``YYYY-MM-DD`` of a ``timestamp_ntz``."""
    return calendar_date(ts).cast("string")
