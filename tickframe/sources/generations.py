"""Versioned outputs, published atomically by updating a pointer file.

Each run writes to a new folder (a generation) and records it in ``_CURRENT`` only once complete.
Readers follow that pointer, so they never see partial output, and in-progress reads of an earlier
generation are unaffected. Generations are never overwritten or deleted, so an interrupted run is
safe to retry.
"""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from tickframe.errors import MissingInputError, OccupiedOutputError
from tickframe.sources.folders import (
    arrow_uri,
    is_folder,
    join_path,
    list_names,
    make_folder,
    read_metadata_file,
    write_file_atomically,
)

POINTER_FILE = "_CURRENT"


@dataclass(frozen=True)
class VersionedFolder:
    """Manage the generations under ``root``. Incremental outputs have several published at once."""

    spark: SparkSession
    root: str

    def published(self) -> list[str]:
        """Return the published generation folders, oldest first, or ``[]`` before the first run."""
        if not is_folder(self.spark, self.root):
            return []
        names = read_metadata_file(
            self.spark, join_path(self.root, POINTER_FILE)
        ).split()
        return [join_path(self.root, name) for name in names]

    def require(self, description: str) -> list[str]:
        """Return ``published()``; if empty, raise ``MissingInputError`` with ``description``."""
        if folders := self.published():
            return folders
        raise MissingInputError(
            f"Cannot find {description} at {self.root}. Run the job that writes it."
        )

    @contextmanager
    def publishing(self, retained_folders: Sequence[str] = ()) -> Iterator[str]:
        """Yield a new generation folder. On success, publish it appended to ``retained_folders``.

        Assumes a single writer. If another run has published in the meantime, raises
        ``OccupiedOutputError`` to avoid a lost update.
        """
        previously_published = self.published()
        name = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        make_folder(self.spark, folder := join_path(self.root, name))
        yield folder
        if self.published() != previously_published:
            raise OccupiedOutputError(
                f"Another run has published {self.root}; run this one again."
            )
        self.point_to([*retained_folders, folder])

    def point_to(self, folders: Sequence[str]) -> None:
        """Publish complete generations. Pass an earlier ``published()`` result to roll back."""
        file_system, root = FileSystem.from_uri(arrow_uri(self.spark, self.root))
        lines = [f"{posixpath.basename(folder)}\n" for folder in folders]
        write_file_atomically(file_system, root, POINTER_FILE, lines)

    def superseded(self) -> list[str]:
        """Return superseded and abandoned generations, which can be deleted once not in use."""
        paths = (
            join_path(self.root, name)
            for name in list_names(self.spark, self.root, "2*T*-*")
        )
        published_folders = tuple(self.published())
        return [path for path in paths if not path.startswith(published_folders)]


def resolve_published_folder(spark: SparkSession, path: str) -> str:
    """Return the latest published generation under ``path``, or ``path`` if there is none."""
    return (VersionedFolder(spark, path).published() or [path])[-1]
