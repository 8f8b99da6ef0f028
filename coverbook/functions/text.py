"""Trimming, normalization and matching of manually entered text."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters with the Unicode White_Space property. Spark's default trim only removes spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted_column(name: str) -> Column:
    """Reference a column by its quoted name, since file headers may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean_text(text: Column | str) -> Column:
    """Trim a key or code, converting blank values to null.

    Nearly every value starts and ends with a visible ASCII character. Checking for this fast path
    is several times cheaper than trimming, and this runs on every row of the largest tables.
    """
    text = as_column(text)
    last_byte = F.substring(text.cast("binary"), -1, 1).cast("string")
    is_trimmed = text.between("!", "~") & last_byte.between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.nullif(trimmed(text), F.lit("")))


def file_name(url: Column | str) -> Column:
    """Return the part of a URL after the last slash."""
    return F.substring_index(url, "/", -1)


def matches_glob(name: Column | str, pattern: str) -> Column:
    """Check whether a name fully matches a case-sensitive glob; ``*`` is the only wildcard."""
    return as_column(name).like(
        re.sub(r"[\\%_]", r"\\\g<0>", pattern).replace("*", "%")
    )


def look_up(text: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up values in a small static mapping; return null if there is no exact match."""
    lookup_map = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.try_element_at(lookup_map, as_column(text))


def normalize_label(label: str) -> str:
    """Lowercase a Python string and strip its accents, as :func:`folded` does for a column."""
    decomposed = unicodedata.normalize("NFD", label.lower())
    return "".join(char for char in decomposed if not unicodedata.combining(char))


_ACCENTED_LETTERS = "".join(
    letter
    for letter in map(chr, chain(range(0xC0, 0x250), range(0x1E00, 0x1F00)))
    if letter.islower() and normalize_label(letter).isascii()
)


def folded(text: Column | str) -> Column:
    """Trim, lowercase and strip accents from Latin letters, whether precomposed or decomposed."""
    without_marks = F.regexp_replace(F.lower(trimmed(text)), r"\p{Mn}", "")
    return F.translate(
        without_marks, _ACCENTED_LETTERS, normalize_label(_ACCENTED_LETTERS)
    )
