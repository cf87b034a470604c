"""Versioned folders with atomic commits.

Each write goes to a new subfolder and is committed by creating a marker file. Nothing is renamed,
overwritten or deleted, so this is safe on object stores, readers never see partial writes, and an
interrupted run can be recovered by rerunning it. A folder must have only one writer at a time.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from bounceback.sources import files

_COMMIT_MARKER_DIR = "_committed"


@dataclass(frozen=True)
class VersionedFolder:
    """A folder of numbered versions stored under ``path``."""

    spark: SparkSession
    path: str

    def versions(self, before: int | None = None) -> dict[int, str]:
        """Map committed versions (below ``before``, if given) to their folders, oldest first."""
        names = files.list_names(self.spark, files.join(self.path, _COMMIT_MARKER_DIR))
        folders = {
            int(name.partition("-")[0]): files.join(self.path, name) for name in names
        }
        return {
            version: folder
            for version, folder in folders.items()
            if before is None or version < before
        }

    def latest(self) -> str:
        """Return the folder of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return versions[max(versions)]

    @contextmanager
    def writing(self, version: int | None = None) -> Iterator[str]:
        """Yield a new folder and, on success, commit it as ``version`` (default: the next one)."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        name = f"{version:010d}-{uuid.uuid4().hex[:12]}"
        yield files.join(self.path, name)
        files.write_text(
            self.spark, files.join(self.path, _COMMIT_MARKER_DIR, name), ""
        )
