"""Feed date parsing as Column expressions: RFC 822/1123 and ISO 8601 text to epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone names RFC 822 dates may carry, and their offsets from UTC.
ZONE_OFFSETS = {
    "GMT": "+0000", "UT": "+0000", "UTC": "+0000", "Z": "+0000",
    "EST": "-0500", "EDT": "-0400",
    "CST": "-0600", "CDT": "-0500",
    "MST": "-0700", "MDT": "-0600",
    "PST": "-0800", "PDT": "-0700",
}
# Two-digit years are years of this century.
RFC822_PATTERNS = ("d MMM yyyy HH:mm:ss Z", "d MMM yyyy HH:mm Z", "d MMM yy HH:mm:ss Z", "d MMM yy HH:mm Z")
ISO_ZONED = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})\z"


def _rfc822(s: Column) -> Column:
    t = F.regexp_replace(s, r"^[A-Za-z]{3},?\s*", "")
    t = F.regexp_replace(t, r"\s+", " ")
    for name, offset in ZONE_OFFSETS.items():
        t = F.regexp_replace(t, rf" {name}\z", f" {offset}")
    # Java's offset pattern 'Z' reads +hhmm.
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(p)) for p in RFC822_PATTERNS])


def _iso(s: Column) -> Column:
    return F.when(s.rlike(ISO_ZONED), F.try_to_timestamp(s))


def epoch_ms(c: Column | str) -> Column:
    """Epoch milliseconds (UTC) of a feed date, or null when missing or unparseable."""
    s = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.unix_millis(F.coalesce(_iso(s), _rfc822(s)))
