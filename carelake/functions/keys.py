"""The file-name patient key.

A clinical file is named ``<patient id>_<hash>_masked.xml``.  The patient key is
the file name (text after the last ``/``) without its last extension, cut at the
first ``_``; a stem without ``_`` is the key as a whole.  Text is kept exactly:
no case folding, trimming or percent-decoding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """Text after the last '/' (the whole path when there is none)."""
    return F.substring_index(_col(path), "/", -1)


def file_stem(path: Column | str) -> Column:
    """File name without its last '.' and what follows; unchanged when it has no '.'."""
    return F.regexp_replace(file_name(path), r"\.[^.]*$", "")


def patient_id_from_path(path: Column | str) -> Column:
    """Stem text before the first '_', or the whole stem."""
    return F.substring_index(file_stem(path), "_", 1)


def stem_has_underscore(path: Column | str) -> Column:
    return file_stem(path).contains("_")
