"""Parsing the retail export's unpadded ``M/D/YYYY H:MM`` timestamps, and UTC calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INVOICE_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"


def parse_invoice_ts(text: Column) -> Column:
    """UTC timestamp of an ``M/D/YYYY H:MM`` string; NULL when malformed or out of range.

    One regular-expression check fixes the shape (1-2 digit month, day and hour, four
    digit year, two digit minute); the datetime parser then rejects impossible values
    (month 13, February 30, hour 24).  The text is parsed with an explicit ``+0000``
    offset, so the session time zone never shifts the result.
    """
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("M/d/yyyy H:mm Z"))
    return F.when(text.rlike(INVOICE_DATE_PATTERN), parsed)


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
