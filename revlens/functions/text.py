"""Text expressions: Unicode-aware trimming and field-name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes by default (str.isspace() is true):
# tab, line feed, vertical tab, form feed, carriage return, the separators
# U+001C..U+001F, space, next line U+0085, no-break space U+00A0, ogham space
# U+1680, the spaces U+2000..U+200A, line and paragraph separators U+2028 and
# U+2029, narrow no-break space U+202F, medium mathematical space U+205F and
# ideographic space U+3000.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a DuckDB string expression, for the SQL statements that check
# results in DuckDB.
DUCKDB_WHITESPACE = (
    "chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32)"
    " || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196)"
    " || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233)"
    " || chr(8239) || chr(8287) || chr(12288)"
)


def strip_unicode(col: Column | str) -> Column:
    """Remove surrounding Unicode whitespace; case and inner text are kept.

    Spark's ``trim`` removes only spaces, so the full whitespace set is passed
    to ``btrim``, which stays a generated-code string kernel.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(UNICODE_WHITESPACE))


def normalize_name(name: str) -> str:
    """Tidy a column or field name: strip, lower-case, spaces to underscores."""
    return name.strip().lower().replace(" ", "_")


def normalized_key(col: Column) -> Column:
    """The same normalisation as :func:`normalize_name`, as an expression."""
    return F.replace(F.lower(strip_unicode(col)), F.lit(" "), F.lit("_"))
