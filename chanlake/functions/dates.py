"""Instants and calendar days, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# ISO 8601 calendar date, extended or basic, optionally followed by 'T' or a
# space and a time (extended or basic, optional fraction) and an offset.
# Groups: 1-3 extended date, 4-6 basic date, 7-10 extended time,
# 11-14 basic time, 15 offset.
ISO_INSTANT = (
    r"^(?:([0-9]{4})-([0-9]{2})-([0-9]{2})|([0-9]{4})([0-9]{2})([0-9]{2}))"
    r"(?:[T ](?:([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:[.,]([0-9]+))?)?"
    r"|([0-9]{2})(?:([0-9]{2})(?:([0-9]{2})(?:[.,]([0-9]+))?)?)?)"
    r"(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$"
)


# The instant's parts, '|'-separated: year, month, day, hour, minute, second,
# fraction, offset (empty when absent).
_PARTS = "$1$4|$2$5|$3$6|$7$11|$8$12|$9$13|$10$14|$15"


def iso_parts(text: Column) -> Column:
    """The parts of an ISO 8601 date or date-time string, or null when it is not one.

    An array of year, month, day, hour, minute, second, fraction and offset,
    empty where absent, from one regex rewrite.  Compute it in its own
    projection and pass it to ``instant_from_parts``.
    """
    return F.when(text.rlike(ISO_INSTANT), F.split(F.regexp_replace(text, ISO_INSTANT, _PARTS), "[|]", -1))


def instant_from_parts(parts: Column) -> Column:
    """The instant named by ``iso_parts``; a missing offset means UTC, invalid fields give null."""
    def part(i: int, default: str) -> Column:
        p = F.get(parts, i)
        return F.when(p != "", p).otherwise(F.lit(default))

    offset = F.regexp_replace(F.get(parts, 7), ":", "")
    offset = (F.when(offset.isin("", "Z"), F.lit("+00:00"))
              .otherwise(F.concat(F.substring(offset, 1, 3), F.lit(":"),
                                  F.when(F.length(offset) == 5, F.substring(offset, 4, 2))
                                  .otherwise(F.lit("00")))))
    fraction = F.rpad(F.substring(F.get(parts, 6), 1, 6), 6, "0")
    canonical = F.format_string("%s-%s-%sT%s:%s:%s.%s%s", F.get(parts, 0), F.get(parts, 1), F.get(parts, 2),
                                part(3, "00"), part(4, "00"), part(5, "00"), fraction, offset)
    return canonical.try_cast("timestamp")


def parse_iso_instant(text: Column) -> Column:
    """The instant an ISO 8601 date or date-time string names, or null.

    A missing offset means UTC.  Week dates, ordinal dates and anything else
    give null, and so do out-of-range fields such as February 30.
    """
    return instant_from_parts(iso_parts(text))


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_iso_seconds(ts: Column) -> Column:
    """An instant as ``yyyy-MM-ddTHH:mm:ss+00:00`` in UTC."""
    seconds = F.pmod(F.floor(F.unix_micros(ts) / 1_000_000), 86_400)
    return F.format_string("%sT%02d:%02d:%02d+00:00", utc_date(ts).cast("string"),
                           (seconds / 3600).cast("int"), ((seconds % 3600) / 60).cast("int"),
                           (seconds % 60).cast("int"))
