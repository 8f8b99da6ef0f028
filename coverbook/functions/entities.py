"""HTML entity decoding. Runs in Python on executors because Spark has no built-in equivalent."""

import html
import re
import sys
from html.entities import html5

import pyarrow as pa
from pyspark import cloudpickle

# Serialize this module with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTITY_PATTERN = re.compile(r"&(#[0-9]{1,32};?|#[xX][0-9a-fA-F]+;?|[a-zA-Z0-9]+[;=]?)")


def _decode_entity(escape: re.Match) -> str:
    """Decode only numeric references and complete entity names, preserving ``?a=1&copy=2``."""
    return (
        html.unescape(escape[0])
        if escape[1][0] == "#"
        else html5.get(escape[1], escape[0])
    )


def decode_attributes(values: pa.Array) -> pa.Array:
    """Decode a batch of attribute values, processing each distinct value only once."""
    encoded = values.dictionary_encode()
    decoded = [
        _ENTITY_PATTERN.sub(_decode_entity, value)
        for value in encoded.dictionary.to_pylist()
    ]
    return pa.array(decoded, values.type).take(encoded.indices)
