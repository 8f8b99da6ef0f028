"""Shared storage access for Python tasks, where Spark's Hadoop file systems are unavailable."""

from __future__ import annotations

import sys
from urllib.parse import quote, urlsplit

from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hadoop URI schemes and their PyArrow equivalents.
_HADOOP_TO_ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
    "wasb": "abfs",
    "wasbs": "abfss",
}


def to_arrow_uri(path: str) -> str:
    """Convert an absolute Hadoop path to a PyArrow URI. Raise ValueError for an unknown scheme."""
    scheme = urlsplit(path).scheme
    if scheme and scheme not in _HADOOP_TO_ARROW_SCHEMES:
        raise ValueError(
            f"tasks cannot open {path}; they can open {', '.join(_HADOOP_TO_ARROW_SCHEMES)}"
        )
    schemeless_path = path[len(scheme) + 1 :] if scheme else path
    return f"{_HADOOP_TO_ARROW_SCHEMES[scheme or 'file']}:{quote(schemeless_path, safe=':/@')}"


def locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to a PyArrow file system and the path within it."""
    return FileSystem.from_uri(to_arrow_uri(path))
