"""Date readers and the ISO text form used on output.

Every reader takes an explicit pattern behind a shape check, so no value is
guessed, and all instants are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from autolot.functions.text import strip_ws


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _at_utc(text: Column, pattern: str) -> Column:
    """Parse ``text`` with ``pattern`` as a UTC wall time, whatever the session zone."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))


def posted_date(c) -> Column:
    """Posting date written ``day.month.year``: one- or two-digit day and
    month, four-digit year, a real calendar date; midnight UTC, else null."""
    t = strip_ws(_col(c))
    return F.when(t.rlike(r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"), _at_utc(t, "d.M.yyyy"))


_ISO_RE = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
           r"(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?)?"
           r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$")


def general_date(c) -> Column:
    """Timestamp from a date in a common written form, first that fits:

    ISO 8601 date or date-time (offset applied, UTC when absent), then
    ``month/day/yyyy``, then ``day/month/yyyy``.  Null for anything else.
    """
    t = strip_ws(_col(c))
    # The cast honours an explicit offset or Z and reads the rest in the
    # session zone, which the jobs pin to UTC.
    iso = F.when(t.rlike(_ISO_RE), F.try_to_timestamp(F.regexp_replace(t, " ", "T")))
    slash = t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
    month_first = F.when(slash, _at_utc(t, "M/d/yyyy"))
    day_first = F.when(slash, _at_utc(t, "d/M/yyyy"))
    return F.coalesce(iso, month_first, day_first)


def iso_utc_text(ts) -> Column:
    """``yyyy-MM-ddTHH:mm:ss+00:00``, with ``.ffffff`` only when the fraction is
    not zero (Python's ``isoformat`` of an aware UTC datetime)."""
    ts = _col(ts)
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'+00:00'")
    fractional = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
    return F.when(F.unix_micros(ts) % 1_000_000 != 0, fractional).otherwise(whole)


def iso_utc_seconds(ts) -> Column:
    """``yyyy-MM-ddTHH:mm:ss+00:00`` in UTC, fraction dropped."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss'+00:00'")


def utc_month(ts) -> Column:
    """First day of the UTC month of ``ts``, as a DATE (session zone is UTC)."""
    return F.trunc(F.to_date(_col(ts)), "month")
