"""ISO-8601 time text in, UTC instants and UTC text out.

Payload times travel as text. A value is accepted when it is
``yyyy-MM-ddTHH:mm:ss``, optionally with a decimal fraction, followed by ``Z`` or
a ``+HH:MM`` / ``-HH:MM`` offset, and names a real calendar date and time.
Parsing keeps the fraction (microsecond precision) so ordering is exact; output
text drops it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of an accepted time text: date, 'T', a 24-hour clock time, optional
# fraction, then 'Z' or an offset of at most 18 hours.
ISO_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    r"(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)$"
)
# Spark datetime pattern for the accepted layout once the fraction is cut to 6 digits.
SPARK_PARSE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
# Output form of every time: UTC, whole seconds, 'Z' suffix.
UTC_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_time(text: Column | str) -> Column:
    """True when the text has the accepted layout (calendar validity not checked)."""
    return _col(text).rlike(ISO_TIME_PATTERN)


def parse_iso_time(text: Column | str) -> Column:
    """Parse accepted time text to a UTC timestamp; NULL when it does not parse.

    Fractions longer than microseconds are truncated before parsing, the strict
    resolver rejects impossible dates such as February 30 or hour 24.
    """
    t = _col(text)
    trimmed = F.regexp_replace(t, r"(\.\d{1,6})\d*", "$1")
    return F.when(is_iso_time(t), F.try_to_timestamp(trimmed, F.lit(SPARK_PARSE_FORMAT)))


def parse_iso_time_sql(expr: str) -> str:
    """Spark SQL text of ``parse_iso_time`` applied to the SQL expression ``expr``."""
    return (
        f"CASE WHEN {expr} RLIKE r'{ISO_TIME_PATTERN}' THEN try_to_timestamp("
        f"regexp_replace({expr}, r'(\\.\\d{{1,6}})\\d*', '$1'), \"{SPARK_PARSE_FORMAT}\") END"
    )


def utc_text(ts: Column | str) -> Column:
    """Format a timestamp as UTC text ``yyyy-MM-ddTHH:mm:ssZ`` (fraction dropped).

    Requires the session time zone to be UTC (see ``claimguard.session.ensure_utc``).
    """
    return F.date_format(_col(ts), UTC_TEXT_FORMAT)


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed hours from ``earlier`` to ``later`` as a double, microsecond exact."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return micros.cast("double") / F.lit(3_600_000_000.0)
