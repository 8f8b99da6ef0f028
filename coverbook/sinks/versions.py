"""Output versioning with atomic commits.

Spark's overwrite mode empties a folder before writing, so an interrupted job loses the old data
and a job cannot overwrite a table it is reading. Instead, each write goes to a new numbered
folder and ends with a small commit file. The latest committed folder is the current version.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from coverbook.filesystem import Folder

_VERSION_PREFIX = "version="
_COMMIT_FILE = "_commit.json"


class VersionStore:
    """The numbered versions of a table or report. Concurrent writers are not supported.

    ``tag`` is an idempotency key for a unit of work, such as a streaming micro-batch. It is stored
    in the commit so that a retry can detect that its output has already been written.
    """

    def __init__(self, spark: SparkSession, root: str, tag: str | None = None):
        self.root = root
        self._tag = tag
        self._folder = Folder(spark, root)

    def _numbers(self) -> list[int]:
        names = (
            name for name in self._folder.names() if name.startswith(_VERSION_PREFIX)
        )
        return sorted(int(name.removeprefix(_VERSION_PREFIX)) for name in names)

    def current(self) -> dict[str, Any] | None:
        """Return the latest commit, ignoring incomplete writes, or None if there is none."""
        for number in reversed(self._numbers()):
            commit_file = f"{_VERSION_PREFIX}{number}/{_COMMIT_FILE}"
            if self._folder.has(commit_file):
                return json.loads(self._folder.read_text(commit_file))
        return None

    def is_written(self) -> bool:
        """Return whether the current version was committed with this store's tag."""
        return self._tag is not None and (self.current() or {}).get("tag") == self._tag

    def next_version(self) -> str:
        """Return the next unused version folder name."""
        return f"{_VERSION_PREFIX}{max(self._numbers(), default=0) + 1}"

    def contents(self, version: str) -> list[str]:
        """List the entries in a version folder."""
        return self._folder.names(version)

    def commit(self, version: str, **metadata: Any) -> None:
        """Commit a fully written version, making it current."""
        record = {"version": version, "tag": self._tag, **metadata}
        self._folder.create_text(f"{version}/{_COMMIT_FILE}", json.dumps(record))
