"""Column expressions shared by the operators."""

from revlens.functions.dates import calendar_parts, parse_timestamp
from revlens.functions.numeric import guarded_percentage, lookup, nan_to_null, round_half_even
from revlens.functions.text import UNICODE_WHITESPACE, normalize_name, normalized_key, strip_unicode

__all__ = [
    "UNICODE_WHITESPACE",
    "calendar_parts",
    "guarded_percentage",
    "lookup",
    "nan_to_null",
    "normalize_name",
    "normalized_key",
    "parse_timestamp",
    "round_half_even",
    "strip_unicode",
]
