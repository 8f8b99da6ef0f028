"""Parsing of ``;``-delimited lines whose schema varies between files.

Spark's CSV reader applies one column order to all files and does not expose per-line field counts.
These expressions keep the fields as an array alongside each file's headers, so a single scan can
read every schema and detect lines with too few or too many fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverbook.functions.text import as_column, trimmed

SEPARATOR = ";"

# Match a separator and capture the next field: either its quoted content or everything up to the
# next separator. Possessive quantifiers prevent stack overflows on long fields.
_BETWEEN_QUOTES = r'(?<=")[^"]*+(?:""[^"]*+)*+(?="?(?:;|\z))'
_FIELD = rf';"?({_BETWEEN_QUOTES}|(?<=;)[^;]*+)'


def split_fields(line: Column | str) -> Column:
    """Split a line on unquoted separators. Quotes inside a field remain escaped (doubled)."""
    line = as_column(line)
    regex_fields = F.regexp_extract_all(F.concat(F.lit(SEPARATOR), line), F.lit(_FIELD))
    return F.when(line.contains('"'), regex_fields).otherwise(F.split(line, SEPARATOR))


def _unescape_quotes(raw_field: Column) -> Column:
    return F.replace(raw_field, F.lit('""'), F.lit('"'))


def field_value(raw_field: Column) -> Column:
    """Return a field's unescaped value, or null if it is empty (quoted or not)."""
    return F.nullif(_unescape_quotes(raw_field), F.lit(""))


def parse_raw_headers(header: Column | str) -> Column:
    """Parse a header line into column names, preserving case and whitespace."""
    return F.transform(split_fields(header), _unescape_quotes)


def parse_normalized_headers(header: Column | str, upper_case: bool = True) -> Column:
    """Parse a header line into trimmed column names, uppercased by default."""
    return F.transform(
        parse_raw_headers(F.upper(header) if upper_case else header), trimmed
    )


def find_header_position(headers: Column | str, *names: str) -> Column:
    """Return the 1-based position of the first of ``names`` found in ``headers``, or null."""
    positions = (F.nullif(F.array_position(headers, name), F.lit(0)) for name in names)
    return F.coalesce(*positions).cast("int")
