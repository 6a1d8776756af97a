"""Strict parsing of claim text fields.

Claim extracts arrive as text.  An amount is valid only as an optional '-',
one or more digits and optionally '.' with one or two digits - nothing else
(no blanks, thousands separators or currency symbols).  A service date is
valid only as ``YYYY-MM-DD`` naming a real calendar day.  Invalid values are
reported, never silently turned into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.schemas import MONEY

AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(text: Column | str) -> Column:
    """decimal(18,2) of a valid amount text; NULL for NULL or invalid text."""
    t = _col(text)
    return F.when(t.rlike(AMOUNT_PATTERN), t.try_cast(MONEY))


def amount_is_valid(text: Column | str) -> Column:
    """True for NULL (nothing to parse) or text that parses as an amount within decimal(18,2)."""
    t = _col(text)
    return t.isNull() | parse_amount(t).isNotNull()


def parse_iso_date(text: Column | str) -> Column:
    """Date of ``YYYY-MM-DD`` text naming a real day; NULL otherwise."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def iso_date_is_valid(text: Column | str) -> Column:
    t = _col(text)
    return t.isNull() | parse_iso_date(t).isNotNull()
