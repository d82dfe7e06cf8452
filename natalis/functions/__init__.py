"""Column expressions: text normalisation, identifiers and cleaning rules."""

from natalis.functions.text import (
    canonical_id,
    composite_key,
    normalize_name,
    strip_check_digit,
    suffix_labels,
    trim_ws,
)
from natalis.functions.clean import (
    band,
    blank_to_null,
    classify_preterm,
    collapse_levels,
    decode,
    label_flag,
    null_out_of_range,
    null_sentinels,
    parse_int,
)

__all__ = [
    "band", "blank_to_null", "collapse_levels", "canonical_id", "classify_preterm", "composite_key",
    "decode", "label_flag", "normalize_name", "null_out_of_range", "null_sentinels",
    "parse_int", "strip_check_digit", "suffix_labels", "trim_ws",
]
