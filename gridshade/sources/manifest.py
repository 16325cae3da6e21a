"""A small, versioned JSON manifest with atomic commits and optimistic concurrency control."""

from collections.abc import Callable, Iterator
from uuid import uuid4

from pyspark.sql import SparkSession

from gridshade.sources.storage import Storage

_MAX_COMMIT_ATTEMPTS = 50
_VERSION_FILE = "version.json"


class CommitConflict(RuntimeError):
    """Raised when a commit runs out of retries because of conflicts with concurrent writers."""


class Manifest:
    """An append-only log of immutable versions under `folder`, numbered from 1.

    Each version is written to its own staging folder, which is then renamed to the next version
    number. A rename never replaces a non-empty folder, so exactly one writer wins each version
    and readers never see a partial one. Storage without atomic renames, such as S3, supports only
    one writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self._storage = Storage(spark, folder)

    def versions(self) -> list[int]:
        """Return the existing version numbers in ascending order."""
        return [
            int(name) for name in self._storage.names(self.folder) if name.isdigit()
        ]

    def read(self, version: int | None = None) -> dict:
        """Read the document as of `version` (default: latest). Version 0 is the empty document."""
        versions = self.versions()
        if version and version not in versions:
            raise LookupError(f"{self.folder} has no version {version}")
        for candidate in reversed(versions):
            if (version is None or candidate <= version) and (
                payload := self._stored(candidate)
            ):
                return payload["document"]
        return {}

    def documents(self) -> Iterator[dict]:
        """Yield the document of every version, oldest first, listing the folder only once."""
        for version in self.versions():
            if payload := self._stored(version):
                yield payload["document"]

    def commit(self, update: Callable[[dict], dict]) -> int:
        """Apply `update` to the latest document, commit the result and return its version number.

        If another writer commits first, `update` is retried on that writer's document.
        """
        for _ in range(_MAX_COMMIT_ATTEMPTS):
            latest_version = max(self.versions(), default=0)
            writer_id = uuid4().hex
            staging_path = f"{self.folder}/_{writer_id}"
            document = update(self.read(latest_version))
            self._storage.write_json(
                f"{staging_path}/{_VERSION_FILE}",
                {"writer": writer_id, "document": document},
            )
            self._storage.rename(staging_path, self._folder_of(latest_version + 1))
            # Check the writer ID: a losing rename can succeed by moving into the winner's folder.
            if (self._stored(latest_version + 1) or {}).get("writer") == writer_id:
                return latest_version + 1
        raise CommitConflict(
            f"gave up on {self.folder} after {_MAX_COMMIT_ATTEMPTS} attempts"
        )

    def _folder_of(self, version: int) -> str:
        return f"{self.folder}/{version:08d}"

    def _stored(self, version: int) -> dict | None:
        return self._storage.read_json(f"{self._folder_of(version)}/{_VERSION_FILE}")
