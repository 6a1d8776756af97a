"""Text normal forms used to compare keys and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(text: Column | str) -> Column:
    """Remove white space at both ends (not only blanks)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def normal_key(text: Column | str) -> Column:
    """Patient key normal form: white space trimmed at both ends, then lower-cased."""
    return F.lower(strip_ws(text))


def label_form(text: Column | str) -> Column:
    """Display label form: trimmed, inner white-space runs collapsed to one blank."""
    return F.regexp_replace(strip_ws(text), r"\s+", " ")


def size_or_zero(array: Column | str) -> Column:
    """Number of elements, 0 for a NULL array, whatever the session's legacy size-of-NULL setting."""
    return F.size(F.coalesce(_col(array), F.array()))


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row's values (field names included, so NULL and empty text differ).

    Grouping by the digest instead of by every column moves 32 bytes per row
    through a shuffle instead of the whole row.  Timestamps count to the microsecond.
    """
    exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]), exact), 256)
