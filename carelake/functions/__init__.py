"""Column expressions (JVM-side, codegen-friendly) shared by all jobs."""

from carelake.functions.keys import file_name, file_stem, patient_id_from_path, stem_has_underscore
from carelake.functions.parsing import amount_is_valid, iso_date_is_valid, parse_amount, parse_iso_date
from carelake.functions.text import normal_key, strip_ws

__all__ = [
    "amount_is_valid",
    "file_name",
    "file_stem",
    "iso_date_is_valid",
    "normal_key",
    "parse_amount",
    "parse_iso_date",
    "patient_id_from_path",
    "stem_has_underscore",
    "strip_ws",
]
