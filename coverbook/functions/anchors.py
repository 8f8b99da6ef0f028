"""Link extraction from HTML index pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverbook.functions import entities

# Quoted attribute values can contain ">" or even entire tags, so consume each as a single token.
_TAG_BODY = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>"""

# Also match comments, scripts and other tags, so that anchors embedded in them are skipped.
_COMMENT = r"!--.*?(?:-->|\z)"
_ANCHOR = rf"a([\s/]{_TAG_BODY})"
_SCRIPT = r"(script|style)(?=[\s/>]).*?(?:</\2|\z)"
_MARKUP = rf"(?is)<(?:{_COMMENT}|{_ANCHOR}|{_SCRIPT}|[a-z]{_TAG_BODY})"

_HREF_NAME = r"href(?=[\s/>=])"
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_OTHER_ATTRIBUTE = rf"(?!{_HREF_NAME})[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+"
_HREF_ATTRIBUTE = (
    rf"(?i)\A(?:[\s/]|{_OTHER_ATTRIBUTE})*+({_HREF_NAME}(?:\s*+=\s*+{_VALUE})?+)"
)
_ATTRIBUTE_VALUE = r"""(?s)=\s*+(["']?)(.*)\1\z"""


def anchor_targets(html: Column | str) -> Column:
    """Extract the ``href`` values of a page's anchors in document order, still HTML-escaped."""
    anchors = F.array_remove(F.regexp_extract_all(html, F.lit(_MARKUP)), "")
    attributes = F.transform(
        anchors, lambda tag: F.regexp_extract(tag, _HREF_ATTRIBUTE, 1)
    )
    return F.transform(
        F.array_remove(attributes, ""),
        lambda href: F.regexp_extract(href, _ATTRIBUTE_VALUE, 2),
    )


def unescaped(value: Column) -> Column:
    """Decode HTML entities. Only the few values containing ``&`` are sent to the Python UDF."""
    decode_udf = F.arrow_udf(entities.decode_attributes, "string")
    return F.coalesce(decode_udf(F.when(value.contains("&"), value)), value)
