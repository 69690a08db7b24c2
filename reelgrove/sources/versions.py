"""Replace an output atomically by writing a new version, followed by a commit marker.

Readers only see committed versions, so an interrupted run leaves the previous output intact.
Nothing is renamed, overwritten or deleted, so the protocol is also safe on object stores. Only one
job may write to an output at a time.
"""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from reelgrove.sources import files

COMMIT_MARKER_DIR = "_complete"
_VERSION_NAME = re.compile(r"v(?P<number>\d+)-\w+")


class VersionedOutput:
    """An output stored as numbered version directories under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = str(root).rstrip("/")
        self._known: dict[int, str] | None = None

    def complete(self) -> dict[int, str]:
        """Return the path of each committed version, keyed by version number."""
        marker_names = files.list_names(
            self._spark, f"{self._root}/{COMMIT_MARKER_DIR}"
        )
        matches = filter(None, map(_VERSION_NAME.fullmatch, marker_names))
        return {
            int(match["number"]): f"{self._root}/{match.string}" for match in matches
        }

    def known(self) -> Mapping[int, str]:
        """Return a cached :meth:`complete` result; the single writer only needs to list once."""
        if self._known is None:
            self._known = self.complete()
        return self._known

    def current(self) -> str:
        """Return the path of the latest committed version."""
        paths_by_version = self.complete()
        if not paths_by_version:
            raise FileNotFoundError(f"Nothing has been published at {self._root}.")
        return paths_by_version[max(paths_by_version)]

    @contextmanager
    def publish(self, version: int | None = None) -> Iterator[str]:
        """Yield a new version path to write to, and commit it if the block succeeds."""
        path = self.new_folder(version)
        yield path
        self.mark_complete(path)

    def new_folder(self, version: int | None = None) -> str:
        """Return a unique path for ``version``, which defaults to the next version number."""
        if version is None:
            version = max(self.known(), default=0) + 1
        # The random suffix isolates a retry from partial output left by an interrupted attempt.
        return f"{self._root}/v{version:06d}-{uuid.uuid4().hex[:8]}"

    def mark_complete(self, path: str) -> None:
        """Commit a path from :meth:`new_folder`, making the version visible to readers."""
        name = path.rpartition("/")[2]
        files.write_text(self._spark, f"{self._root}/{COMMIT_MARKER_DIR}/{name}", "")
        self._known = {
            **self.known(),
            int(_VERSION_NAME.fullmatch(name)["number"]): path,
        }
